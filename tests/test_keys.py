"""Surrogate keys and dimensions: dense, first-seen, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators.keys import Group, first_seen_dimension, foreign_key_orphans, number_rows, primary_key_violations


def _rows(spark, n=500, partitions=7):
    df = spark.range(n).select(
        (F.col("id") % 13).cast("string").alias("sym"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") * 7 % 400).cast("int")).alias("date"),
        F.col("id").alias("_row"),
    )
    return df.repartition(partitions)


def test_number_rows_equals_global_row_number(spark):
    df = _rows(spark)
    order = [F.col("sym").asc(), F.col("date").asc(), F.col("_row").asc()]
    got = number_rows(df, "k", [Group(F.col("sym")), Group(F.year("date"))], order)
    want = df.withColumn("want", F.row_number().over(Window.orderBy(*order)))
    joined = got.join(want, ["sym", "date", "_row"])
    assert joined.count() == 500
    assert joined.where(F.col("k") != F.col("want")).count() == 0
    assert sorted(r.k for r in got.select("k").collect()) == list(range(1, 501))


def test_number_rows_descending_groups(spark):
    df = spark.createDataFrame([(5.0, 3), (4.0, 1), (5.0, 1), (None, 0), (4.0, 2)], "rating double, _row long")
    got = number_rows(df, "k", [Group(F.col("rating"), descending=True)], [F.col("rating").desc(), F.col("_row").asc()])
    assert [(r.rating, r._row) for r in got.orderBy("k").collect()] == [(5.0, 1), (5.0, 3), (4.0, 1), (4.0, 2), (None, 0)]


def test_number_rows_independent_of_partitions(spark):
    order = [F.col("sym").asc(), F.col("date").asc(), F.col("_row").asc()]
    a = number_rows(_rows(spark, partitions=1), "k", [Group(F.col("sym"))], order).orderBy("k").collect()
    b = number_rows(_rows(spark, partitions=11), "k", [Group(F.col("sym"))], order).orderBy("k").collect()
    assert a == b


def test_first_seen_dimension(spark):
    df = spark.createDataFrame([("b", 3), ("a", 1), (None, 0), ("b", 2), ("c", 5), ("a", 4)], "v string, _row long")
    dim = first_seen_dimension(df, "v", F.col("_row"), "v_id").orderBy("v_id").collect()
    assert [(r.v_id, r.v) for r in dim] == [(1, "a"), (2, "b"), (3, "c")]


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,)], "k long")
    assert primary_key_violations(df, "k", "t.k").collect()[0].violations == 3
    parent = spark.createDataFrame([(1,), (3,)], "k long")
    assert foreign_key_orphans(df, "k", parent, "k", "t.k->p.k").collect()[0].violations == 2
