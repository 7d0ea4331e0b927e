"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root, scratch_folder

WHITESPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Buckets per group for running totals: the summary that one window sees has
#: at most this many rows a group, and each bucket is summed in a task of its own.
BUCKETS = 1024


def text_of(column: str) -> Column:
    """The column as text, null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def source_key(column: str) -> Column:
    """A never-null key of a source that sorts by code point, with null last."""
    return F.when(F.col(column).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(column).cast("string")))


def without_names(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` without columns that clash with an operator's own: those in ``names`` and all that begin with an underscore."""
    taken = {n.lower() for n in names}
    return docs.drop(*[c for c in docs.columns if c.startswith("_") or c.lower() in taken])


def columns_of(df: DataFrame) -> list[Column]:
    """The columns of ``df``, safe to select whatever characters their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``checkpointed``, but as compressed Parquet: for tables about as large as the input."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def one_of_each(df: DataFrame, *group: Column) -> DataFrame:
    """One row of each group of ``df``: always the same, unless rows are equal in all columns.

    Rows are numbered before they are dealt out too, so a group sends at most one row from each task."""
    sortable = [F.col("`" + f.name.replace("`", "``") + "`") for f in df.schema if "map<" not in f.dataType.simpleString()]
    nth = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64(*sortable)))
    return df.withColumn("_nth", nth).where("_nth = 1").drop("_nth")


def bucket_totals(df: DataFrame, group: list[str], bucket: str, value: str) -> DataFrame:
    """Per group and bucket, ``before``: the sum of ``value`` over the group's earlier buckets, and ``total``: its own."""
    totals = df.groupBy(*group, bucket).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))


def running_total(
    df: DataFrame, group: list[str], bucket: str, order: list[str], value: str, out: str, totals: DataFrame | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before each one in its group.

    Rows are ordered by ``bucket``, then by ``order``.  Only the bucket totals
    meet in one window; the rows themselves are summed bucket by bucket, so a
    group that holds most of the table is still spread over many tasks."""
    totals = bucket_totals(df, group, bucket, value) if totals is None else totals
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        summed.join(totals.select(*group, bucket, F.col("before").alias("_before")), [*group, bucket])
        .withColumn(out, F.col(out) + F.col("_before"))
        .drop("_before")
    )
