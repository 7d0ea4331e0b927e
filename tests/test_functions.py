"""Scalar parsing, text keys, formatting and decision rules on hand-written rows."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake import functions as fn


def _eval(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_to_number(spark):
    got = _eval(spark, fn.to_number, [" 7 ", "1e3", "1,234.50", "12%", "12.5.1", "1d", "inf", "nan", "NaN", "1e400",
                                      "-", "", None, "+.5", "-3.", "1E-2", "\t42\n"])
    assert got == [7.0, 1000.0, None, None, None, None, None, None, None, None, None, None, None, 0.5, -3.0, 0.01, 42.0]


def test_to_int_or_zero(spark):
    got = _eval(spark, fn.to_int_or_zero, ["12.9", "13225.0", "13,225", "c. 1940", None, "-7.9", "1e19", "1940"])
    assert got == [12, 13225, 0, 0, 0, -7, 0, 1940]


def test_to_number_lenient(spark):
    got = _eval(spark, fn.to_number_lenient, ["12%", "1,200", "81%", "$5", "26th percentile", " N/A ", "none", "NaN", " 4.5 ", ""])
    assert got == [12.0, 1200.0, 81.0, None, None, None, None, None, 4.5, None]


def test_to_day(spark):
    got = _eval(spark, fn.to_day, ["3/2/2020", "20190304", "#N/A", "2019-02-30", "2021-04-13 00:00:00", " 2020-01-02 ",
                                   "12/31/2020", "not a date", None])
    d = datetime.date
    assert got == [d(2020, 3, 2), d(2019, 3, 4), None, None, d(2021, 4, 13), d(2020, 1, 2), d(2020, 12, 31), None, None]


def test_to_utc_day(spark):
    got = _eval(spark, fn.to_utc_day, ["2020-03-02 22:00:00-05:00", "2020-03-02 00:00:00-05:00", "2020-03-02",
                                       "2020-03-02 23:30:00.5", "junk", None])
    dt = datetime.datetime
    assert got == [dt(2020, 3, 3), dt(2020, 3, 2), dt(2020, 3, 2), dt(2020, 3, 2), None, None]


def test_to_utc_day_does_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _eval(spark, fn.to_utc_day, ["2020-03-02 22:00:00-05:00", "2020-03-02"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [datetime.datetime(2020, 3, 3), datetime.datetime(2020, 3, 2)]


def test_title_case_examples(spark):
    got = _eval(spark, fn.title_case, ["at&t", "3m co", "o'reilly auto", "software—application", "SÃO VERIDIA", "ß", "", None])
    assert got == ["At&T", "3M Co", "O'Reilly Auto", "Software—Application", "São Veridia", "Ss", "", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ é'&-1 .çÑ", max_size=12), min_size=1, max_size=8))
def test_title_case_matches_python(spark, texts):
    assert _eval(spark, fn.title_case, texts) == [t.title() for t in texts]


def test_strip_and_symbol_key(spark):
    got = _eval(spark, fn.symbol_key, [" abc\t", "brk.b", " x y\n", "  ", None])
    assert got == ["ABC", "BRK.B", "X Y", None, None]


def test_null_missing_tokens(spark):
    got = _eval(spark, fn.null_missing, ["NA", "None", "-", " nan", "nan", "", "#N/A", "ok"])
    assert got == [None, "None", "-", " nan", None, None, None, "ok"]


def test_review_null_sentinels(spark):
    got = _eval(spark, fn.null_sentinels, ["NaN", "None", "NONE", " 2.3K ", "About a week", None])
    assert got == [None, None, None, "2.3K", "About a week", None]


def test_name_keys(spark):
    review = _eval(spark, fn.review_name_key, ["Acme, Inc.", "Acme", "Acme inc", "Delta services", "Delta Services",
                                               "Bolt & Nut", "Zeta corporation"])
    assert review == ["acme inc", "acme", "acme", "delta", "delta services", "boltandnut", "zetaoration"]
    company = _eval(spark, fn.company_name_key, ["Acme Inc.", "Acme", "Delta", "Bolt & Nut", "Zeta"])
    assert company == ["acme inc", "acme", "delta", "bolt & nut", "zeta"]


def test_formatting(spark):
    assert _eval(spark, fn.return_text, [2.675, -0.0, None, 1234567.891], "double") == ["2.67%", "-0.00%", "N/A", "1234567.89%"]
    assert _eval(spark, fn.rating_text, [4.25, None], "double") == ["4.2 / 5.0", "N/A / 5.0"]
    assert _eval(spark, fn.price_text, [None, 10.0], "double") == ["$N/A", "$10.00"]
    assert _eval(spark, fn.esg_text, [30.05, None], "double") == ["30.1", "N/A"]


def _decide(spark, rows):
    df = spark.createDataFrame(rows, "trend string, ret double, esg double")
    d = fn.recommend(F.col("trend"), F.col("ret"), F.col("esg"))
    return [r[0] for r in df.select(d.recommendation).collect()]


@pytest.mark.parametrize(
    "trend,cases",
    [
        ("NEUTRA", [((11, 19), "COMPRA"), ((11, None), "COMPRA"), ((10, 19), "NEUTRA"), ((11, 20), "NEUTRA"),
                    ((0, 35), "NEUTRA"), ((None, None), "NEUTRA"), ((-1, 10), "EVITAR"), ((None, 36), "EVITAR"),
                    ((11, 36), "EVITAR")]),
        (None, [((11, 19), "COMPRA"), ((None, None), "NEUTRA"), ((-1, 10), "EVITAR")]),
        ("ALCISTA", [((21, 29), "COMPRA FUERTE"), ((21, None), "COMPRA FUERTE"), ((20, 29), "MANTENER"),
                     ((21, 30), "MANTENER"), ((None, 10), "MANTENER")]),
        ("BAJISTA", [((-1, 31), "VENTA / EVITAR"), ((None, 31), "VENTA / EVITAR"), ((0, 31), "MANTENER"),
                     ((-1, 30), "MANTENER"), ((-1, None), "MANTENER")]),
    ],
)
def test_recommend_branches(spark, trend, cases):
    rows = [(trend, None if r is None else float(r), None if e is None else float(e)) for (r, e), _ in cases]
    assert _decide(spark, rows) == [label for _, label in cases]


def test_recommend_with_sentiment_bands(spark):
    cases = [("MANTENER", 75.0, "COMPRA FUERTE"), ("MANTENER", 61.0, "COMPRA MODERADA"), ("MANTENER", 60.0, "MANTENER"),
             ("MANTENER", 26.0, "MANTENER"), ("MANTENER", 25.0, "VENTA / EVITAR"), ("COMPRA FUERTE", 40.0, "COMPRA FUERTE"),
             ("COMPRA FUERTE", 39.0, "MANTENER"), ("COMPRA FUERTE", 25.0, "MANTENER"), ("NEUTRA", 75.0, "COMPRA"),
             ("COMPRA", 75.0, "COMPRA FUERTE"), ("COMPRA", 10.0, "COMPRA"), ("EVITAR", 90.0, "EVITAR"),
             ("EVITAR", 10.0, "EVITAR"), ("MANTENER", None, "MANTENER")]
    df = spark.createDataFrame([(b, "c", "r", p) for b, p, _ in cases], "b string, c string, r string, p double")
    d = fn.recommend_with_sentiment(F.col("b"), F.col("c"), F.col("r"), F.col("p"))
    assert [r[0] for r in df.select(d.recommendation).collect()] == [x for _, _, x in cases]


def test_bands(spark):
    assert _eval(spark, fn.rating_band, [4.5, 3.0, 2.9, None], "double") == ["Compra Fuerte", "Mantener", "Venta", None]
    assert _eval(spark, fn.esg_band, [30.0, 30.1, None], "double") == ["Riesgo Moderado", "Riesgo Alto", None]
    assert _eval(spark, fn.return_direction, [0.0, 1.0, -1.0, None], "double") == [None, "Crecimiento", "Caída", None]
    assert _eval(spark, fn.trend_label, [5.0, (105 / 100 - 1) * 100, 4.99, -5.0, None], "double") == [
        "ALCISTA", "ALCISTA", "NEUTRA", "BAJISTA", None]
