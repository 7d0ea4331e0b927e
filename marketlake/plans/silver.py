"""Silver builds: raw text tables into validated star schemas.

Each build is one lazy plan over its raw table (which carries ``_row``, its
table order).  Cleaning is a single projection of native expressions; the only
shuffles are the distinct values of the dimensions and the dense fact keys
(see ``operators.keys.number_rows``).  Each build types its rows first and then
drops those that lack a required value; ``rejected_rows`` in ``plans.rejects``
keeps what is dropped.  A ``Star`` holds the fact, its
dimensions, and the key declarations that ``plans.checks`` validates before
``plans.jobs`` publishes it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.parsing import to_day, to_int_or_zero, to_long, to_number, utc_date
from marketlake.functions.text import fill_unknown, null_sentinels, strip_text, symbol_key, title_case
from marketlake.operators.columns import drop_incomplete, normalize_headers, null_missing_text, select_existing
from marketlake.operators.documents import split_packed_metrics, unnest_price_documents, valid_price_cells
from marketlake.operators.keys import Group, attach_key, first_seen_dimension, number_rows
from marketlake.operators.matching import match_reviews_to_companies
from marketlake.sources.documents import document_map
from marketlake.sources.tables import ROW, order_block, with_table_order


@dataclass
class Star:
    """A fact, its dimensions and key declarations.

    ``fact`` carries the declared fact columns plus helper columns (such as
    ``_row``); ``fact_columns`` is what is stored.  ``resolved`` is the fact with
    its natural keys resolved, as the analytic views use it."""

    name: str
    fact_name: str
    fact: DataFrame
    fact_columns: list[str]
    dimensions: dict[str, DataFrame]
    primary_keys: dict[str, str]
    foreign_keys: list[tuple[str, str, str, str]]
    extracted: DataFrame
    write_order: list[str] = field(default_factory=list)
    resolved_columns: list[str] = field(default_factory=list)
    cleaned: DataFrame | None = None

    def fact_table(self) -> DataFrame:
        return self.fact.select(*self.fact_columns)

    def resolved(self) -> DataFrame:
        return self.fact.select(*(self.resolved_columns or self.fact_columns))

    def tables(self) -> dict[str, DataFrame]:
        """Dimensions, then the fact, as stored."""
        out = dict(self.dimensions)
        out[self.fact_name] = self.fact_table()
        return out


def _ensure(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add absent optional columns as typed nulls."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def _helpers(df: DataFrame) -> list[str]:
    """Columns that a build passes on untouched: the table order and others that begin with an underscore."""
    return [c for c in df.columns if c.startswith("_")]


def _symbol_stretch(symbol: Column) -> Group:
    """Symbols by their first three letters: few values, in the same order."""
    return Group(F.substring(symbol, 1, 3))


# ---------------------------------------------------------------- company star

COMPANY_CATEGORIES = ["sector", "industry", "location", "exchange"]
COMPANY_FACT = [
    "company_id",
    "symbol",
    "company_name",
    "shortname",
    "ceo",
    "founded",
    "employees",
    "description",
    "isin",
    "marketcap",
    "sector_id",
    "industry_id",
    "location_id",
    "exchange_id",
]


def clean_company_rows(raw: DataFrame) -> DataFrame:
    """Cleaned company profile rows (fact columns, category values and ``_row``).

    Missing tokens become null; company_id is the numeric id (or 1..n in table
    order when no row has an id); categories are stripped, 'Unknown' when
    missing, then title-cased; founded and employees are whole numbers (bad
    text 0); marketcap is numeric.  No row is dropped."""
    df = normalize_headers(null_missing_text(raw), "company_info")
    df = _ensure(df, {c: "string" for c in ["company_id", "symbol", "company_name", "shortname", "ceo", "founded",
                                             "employees", "description", "isin", "marketcap"]})
    has_ids = df.where(F.col("company_id").isNotNull()).limit(1).count() > 0
    cleaned = {c: (title_case(fill_unknown(strip_text(F.col(c)))) if c in df.columns else F.lit("Unknown"))
               for c in COMPANY_CATEGORIES}
    cleaned.update(
        founded=to_int_or_zero(F.col("founded")),
        employees=to_int_or_zero(F.col("employees")),
        marketcap=to_number(F.col("marketcap")),
        company_id=to_long(F.col("company_id")),
    )
    df = df.withColumns(cleaned)
    if not has_ids:
        df = number_rows(df.drop("company_id"), "company_id", [Group(order_block(df))], [F.col(ROW)])
    keep = [c for c in COMPANY_FACT if not c.endswith("_id") or c == "company_id"]
    return df.select(*keep, *COMPANY_CATEGORIES, ROW)


def company_star(raw: DataFrame) -> Star:
    """Company profiles into fact_company_info with sector, industry, location
    and exchange dimensions, numbered by first appearance in table order."""
    df = clean_company_rows(raw)
    growing = {"location": lambda first: order_block(df, position=first)}
    dims = {f"dim_{c}": first_seen_dimension(df, c, F.col(ROW), f"{c}_id", stretch=growing.get(c)) for c in COMPANY_CATEGORIES}
    fact = df
    for c in COMPANY_CATEGORIES:
        fact = attach_key(fact, dims[f"dim_{c}"], c, f"{c}_id")
    return Star(
        name="company",
        fact_name="fact_company_info",
        fact=fact.select(*COMPANY_FACT, ROW, *COMPANY_CATEGORIES),
        fact_columns=COMPANY_FACT,
        dimensions=dims,
        primary_keys={"fact_company_info": "company_id", **{f"dim_{c}": f"{c}_id" for c in COMPANY_CATEGORIES}},
        foreign_keys=[("fact_company_info", f"{c}_id", f"dim_{c}", f"{c}_id") for c in COMPANY_CATEGORIES],
        extracted=raw,
        write_order=[ROW],
        cleaned=df,
    )


# ----------------------------------------------------------------- review star

REVIEW_TITLED = ["name", "industry", "ceo_approval", "headquarters", "revenue"]
REVIEW_SENTINEL = [
    "reviews",
    "ceo_count",
    "interview_count",
    "salary",
    "locations",
    "roles",
    "employees",
    "interview_difficulty",
    "interview_duration",
]
REVIEW_TEXT = [
    "name",
    "link",
    "description",
    "reviews",
    "ceo_count",
    "interview_count",
    "salary",
    "happiness",
    "ratings",
    "locations",
    "roles",
    "interview_experience",
    "interview_difficulty",
    "interview_duration",
    "employees",
    "revenue",
    "website",
    "industry",
    "headquarters",
    "ceo_approval",
]
REVIEW_REQUIRED = ["company_id", "rating"]
REVIEW_DIMENSIONS = [
    ("dim_review_industry", "industry", "review_industry_id"),
    ("dim_headquarters", "headquarters", "headquarters_id"),
    ("dim_ceo_approval", "ceo_approval", "ceo_approval_id"),
]
REVIEW_FACT = [
    "review_id",
    "company_id",
    "rating",
    "reviews",
    "ceo_count",
    "interview_count",
    "salary",
    "description",
    "happiness",
    "ratings",
    "locations",
    "roles",
    "interview_experience",
    "interview_difficulty",
    "interview_duration",
    "employees",
    "revenue",
    "website",
    "review_industry_id",
    "headquarters_id",
    "ceo_approval_id",
]


def matched_reviews(raw: DataFrame, company_fact: DataFrame) -> DataFrame:
    """Reviews matched to companies by their raw names."""
    reviews = _ensure(normalize_headers(raw, "company_reviews"), {c: "string" for c in REVIEW_TEXT + ["rating"]})
    return match_reviews_to_companies(reviews, company_fact)


def typed_review_rows(matched: DataFrame) -> DataFrame:
    """Matched reviews with missing tokens as null, a numeric rating and other
    text stripped (some columns title-cased, count columns with 'nan'/'none' as null)."""
    df = null_missing_text(matched)
    cleaned: dict[str, Column] = {}
    for c in REVIEW_TEXT:
        s = strip_text(F.col(c))
        if c in REVIEW_TITLED:
            s = title_case(s)
        if c in REVIEW_SENTINEL:
            s = null_sentinels(F.col(c))
        cleaned[c] = s
    cleaned["rating"] = to_number(F.col("rating"))
    return df.withColumns(cleaned)


def clean_review_rows(raw: DataFrame, company_fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched, kept): reviews matched to companies, and the typed ones that have a company_id and a rating."""
    matched = matched_reviews(raw, company_fact)
    return matched, drop_incomplete(typed_review_rows(matched), REVIEW_REQUIRED)


def review_star(raw: DataFrame, company_fact: DataFrame) -> Star:
    """Employer reviews matched to listed companies into fact_company_reviews.

    review_id follows rating descending, then review table order and
    company_id; the three dimensions number values by first appearance in
    that order."""
    matched, df = clean_review_rows(raw, company_fact)
    first = F.struct(F.col(ROW), F.col("company_id"))
    growing = {"headquarters": lambda seen: order_block(df, position=seen[ROW])}
    dims = {
        name: first_seen_dimension(df, value, first, id_col, stretch=growing.get(value))
        for name, value, id_col in REVIEW_DIMENSIONS
    }
    fact = df
    for name, value, id_col in REVIEW_DIMENSIONS:
        fact = attach_key(fact, dims[name], value, id_col)
    fact = number_rows(
        fact,
        "review_id",
        [Group(F.col("rating"), descending=True), Group(order_block(fact))],
        [F.col("rating").desc(), F.col(ROW).asc(), F.col("company_id").asc()],
    )
    return Star(
        name="reviews",
        fact_name="fact_company_reviews",
        fact=fact.select(*REVIEW_FACT, ROW),
        fact_columns=REVIEW_FACT,
        dimensions=dims,
        primary_keys={"fact_company_reviews": "review_id", **{n: i for n, _, i in REVIEW_DIMENSIONS}},
        foreign_keys=[("fact_company_reviews", i, n, i) for n, _, i in REVIEW_DIMENSIONS]
        + [("fact_company_reviews", "company_id", "fact_company_info", "company_id")],
        extracted=matched,
        cleaned=df,
    )


# ------------------------------------------------------------------- risk star

RISK_MEASURES = [
    "full_time_employees",
    "esg_risk_score",
    "env_risk_score",
    "gov_risk_score",
    "soc_risk_score",
    "controversy_score",
    "esg_percentile",
]
RISK_TITLED = ["name", "sector", "industry", "esg_level", "controversy_level"]
RISK_REQUIRED = ["symbol", "esg_risk_score", "sector", "industry"]
RISK_DIMENSIONS = [
    ("dim_sector_risk", "sector", "sector_id"),
    ("dim_industry_risk", "industry", "industry_id"),
    ("dim_esg_level", "esg_level", "esg_level_id"),
    ("dim_controversy_level", "controversy_level", "controversy_level_id"),
]
RISK_FACT = [
    "risk_id",
    "symbol",
    "name",
    "full_time_employees",
    "esg_risk_score",
    "env_risk_score",
    "gov_risk_score",
    "soc_risk_score",
    "controversy_score",
    "esg_percentile",
    "sector_id",
    "industry_id",
    "esg_level_id",
    "controversy_level_id",
]


def typed_risk_rows(raw: DataFrame) -> DataFrame:
    """ESG risk rows with strict numbers, stripped text (some columns title-cased) and upper-case symbols."""
    df = normalize_headers(null_missing_text(raw), "company_risk_analysis")
    df = select_existing(df, [*RISK_MEASURES, *RISK_TITLED, "symbol", *_helpers(df)])
    df = _ensure(df, {c: "string" for c in RISK_MEASURES + RISK_TITLED + ["symbol"]})
    cleaned: dict[str, Column] = {c: to_number(F.col(c)) for c in RISK_MEASURES}
    for c in df.columns:
        if c in RISK_MEASURES or c.startswith("_"):
            continue
        s = strip_text(F.col(c))
        if c in RISK_TITLED:
            s = title_case(s)
        if c == "symbol":
            s = F.upper(s)
        cleaned[c] = s
    return df.withColumns(cleaned)


def clean_risk_rows(raw: DataFrame) -> DataFrame:
    """Typed ESG risk rows kept by the risk star (with ``_row``): those with
    symbol, score, sector and industry.  Second rows per symbol stay."""
    return drop_incomplete(typed_risk_rows(raw), RISK_REQUIRED, empty_is_missing=True)


def risk_star(raw: DataFrame) -> Star:
    """ESG risk scores into fact_company_risk with sector, industry, ESG-level
    and controversy-level dimensions; risk_id follows symbol, then table order."""
    df = clean_risk_rows(raw)
    dims = {name: first_seen_dimension(df, value, F.col(ROW), id_col) for name, value, id_col in RISK_DIMENSIONS}
    fact = df
    for name, value, id_col in RISK_DIMENSIONS:
        fact = attach_key(fact, dims[name], value, id_col)
    fact = number_rows(fact, "risk_id", [_symbol_stretch(F.col("symbol"))], [F.col("symbol").asc(), F.col(ROW).asc()])
    return Star(
        name="risk",
        fact_name="fact_company_risk",
        fact=fact.select(*RISK_FACT, ROW),
        fact_columns=RISK_FACT,
        dimensions=dims,
        primary_keys={"fact_company_risk": "risk_id", **{n: i for n, _, i in RISK_DIMENSIONS}},
        foreign_keys=[("fact_company_risk", i, n, i) for n, _, i in RISK_DIMENSIONS],
        extracted=raw,
        cleaned=df,
    )


# ------------------------------------------------------------------ price star

PRICE_MEASURES = ["adj_close", "close", "high", "low", "open", "volume"]
PRICE_REQUIRED = ["date", "symbol", "adj_close"]
PRICE_FACT = ["stock_price_id", "date_id", "symbol_id", "adj_close", "close", "high", "low", "open", "volume"]
PRICE_RESOLVED = ["stock_price_id", "date_id", "symbol_id", "symbol", "date", *PRICE_MEASURES]


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, month, day, quarter, day of week (Monday 0 .. Sunday 6) and weekend flag."""
    dow = F.weekday(date)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": dow,
        "quarter": F.quarter(date),
        "is_weekend": dow >= 5,
    }


def typed_price_rows(raw: DataFrame) -> DataFrame:
    """Daily bars as (symbol, date, measures..., _row): strict numbers, parsed dates, canonical symbols."""
    df = normalize_headers(null_missing_text(raw), "company_stocks")
    df = _ensure(df, {c: "string" for c in PRICE_MEASURES + ["date", "symbol"]})
    return df.select(
        symbol_key(F.col("symbol")).alias("symbol"),
        to_day(F.col("date")).alias("date"),
        *[to_number(F.col(c)).alias(c) for c in PRICE_MEASURES],
        *_helpers(df),
    )


def clean_price_rows(raw: DataFrame) -> DataFrame:
    """Typed daily bars kept by the price star: those with date, symbol and
    adj_close.  Repeats and restatements stay."""
    return drop_incomplete(typed_price_rows(raw), PRICE_REQUIRED)


def price_star(raw: DataFrame) -> Star:
    """The long daily-bar feed into fact_stock_prices with dim_date and dim_symbol.

    stock_price_id follows symbol, date, then table order; it is numbered symbol by
    symbol, and a symbol has one bar per trading day, repeats aside."""
    rows = clean_price_rows(raw)
    dim_date = first_seen_dimension(rows, "date", F.col(ROW), "date_id")
    dim_date = dim_date.select("date_id", "date", *[v.alias(k) for k, v in calendar_parts(F.col("date")).items()])
    dim_symbol = first_seen_dimension(rows, "symbol", F.col(ROW), "symbol_id", stretch=lambda first: order_block(rows, position=first))
    fact = attach_key(attach_key(rows, dim_date, "date", "date_id"), dim_symbol, "symbol", "symbol_id")
    fact = number_rows(
        fact,
        "stock_price_id",
        [_symbol_stretch(F.col("symbol")), Group(F.col("symbol"))],
        [F.col("symbol").asc(), F.col("date").asc(), F.col(ROW).asc()],
    )
    return Star(
        name="prices",
        fact_name="fact_stock_prices",
        fact=fact.select(*PRICE_RESOLVED, ROW),
        fact_columns=PRICE_FACT,
        dimensions={"dim_date": dim_date, "dim_symbol": dim_symbol},
        primary_keys={"fact_stock_prices": "stock_price_id", "dim_date": "date_id", "dim_symbol": "symbol_id"},
        foreign_keys=[
            ("fact_stock_prices", "date_id", "dim_date", "date_id"),
            ("fact_stock_prices", "symbol_id", "dim_symbol", "symbol_id"),
        ],
        extracted=raw,
        resolved_columns=PRICE_RESOLVED,
        cleaned=rows,
    )


# ---------------------------------------------------------------- history star

HISTORY_FACT = ["stock_id", "date_id", "ticker_id", "open", "high", "low", "close", "volume"]
HISTORY_RESOLVED = ["stock_id", "date_id", "ticker_id", "ticker", "date_only", "open", "high", "low", "close", "volume"]


def document_rows(raw: DataFrame, dense: bool = True) -> DataFrame:
    """Stored documents with ``doc_row`` and ``data_map``.

    ``doc_row`` is the 0-based table position; with ``dense=False`` it only grows
    with it, which spares a count of all files."""
    docs = raw if "doc_row" in raw.columns else with_table_order(raw.select("data"), dense=dense, name="doc_row")
    return docs.select("doc_row", document_map(F.col("data")).alias("data_map"))


def price_cells(raw: DataFrame) -> DataFrame:
    """Typed cells of the stored documents (split_packed_metrics over valid cells),
    with ``_cell``, the order of cells: document, then key length, then key."""
    cells = split_packed_metrics(valid_price_cells(unnest_price_documents(document_rows(raw, dense=False))))
    return cells.withColumn("_cell", F.struct("doc_row", F.length("key").alias("key_length"), "key"))


def history_star(raw: DataFrame) -> Star:
    """Packed price documents into fact_historical_stocks with dim_stock_date and dim_stock_ticker.

    Cells without close are dropped; repeated documents give repeated rows.
    stock_id follows ticker, trade_date, then cell order."""
    cells = price_cells(raw).where(F.col("close").isNotNull())
    dim_date = first_seen_dimension(cells, "trade_date", F.col("_cell"), "date_id")
    only = utc_date(F.col("trade_date"))
    dim_date = dim_date.select(
        "date_id", "trade_date", only.alias("date_only"), F.year(only).alias("year"),
        F.month(only).alias("month"), F.dayofmonth(only).alias("day"),
    )
    dim_ticker = first_seen_dimension(
        cells, "ticker", F.col("_cell"), "ticker_id", stretch=lambda first: order_block(cells, "doc_row", first["doc_row"])
    )
    fact = attach_key(attach_key(cells, dim_date, "trade_date", "date_id"), dim_ticker, "ticker", "ticker_id")
    fact = fact.withColumn("date_only", only)
    fact = number_rows(
        fact,
        "stock_id",
        [_symbol_stretch(F.col("ticker")), Group(F.col("ticker"))],
        [F.col("ticker").asc(), F.col("trade_date").asc(), F.col("_cell").asc()],
    )
    return Star(
        name="history",
        fact_name="fact_historical_stocks",
        fact=fact.select(*HISTORY_RESOLVED, "trade_date", "_cell"),
        fact_columns=HISTORY_FACT,
        dimensions={"dim_stock_date": dim_date, "dim_stock_ticker": dim_ticker},
        primary_keys={"fact_historical_stocks": "stock_id", "dim_stock_date": "date_id", "dim_stock_ticker": "ticker_id"},
        foreign_keys=[
            ("fact_historical_stocks", "date_id", "dim_stock_date", "date_id"),
            ("fact_historical_stocks", "ticker_id", "dim_stock_ticker", "ticker_id"),
        ],
        extracted=unnest_price_documents(document_rows(raw, dense=False)),
        resolved_columns=HISTORY_RESOLVED,
        cleaned=cells,
    )


# ----------------------------------------------------------------- index clean

INDEX_COLUMNS = ["date", "sp500_index", "dividend", "earnings"]
INDEX_REQUIRED = ["date", "sp500_index"]


def typed_index_rows(raw: DataFrame) -> DataFrame:
    """Benchmark rows with strict numbers and dates."""
    df = normalize_headers(null_missing_text(raw), "company_index")
    df = _ensure(df, {c: "string" for c in INDEX_COLUMNS})
    return df.select(
        to_day(F.col("date")).alias("date"),
        *[to_number(F.col(c)).alias(c) for c in INDEX_COLUMNS[1:]],
        *_helpers(df),
    )


def index_clean(raw: DataFrame) -> DataFrame:
    """Benchmark feed into a flat daily series (date, sp500_index, dividend, earnings, _row).

    Rows without date or level are dropped; repeats stay and table order is kept
    in ``_row``."""
    return drop_incomplete(typed_index_rows(raw), INDEX_REQUIRED)
