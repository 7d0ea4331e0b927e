"""Top-k rankings per year and shares of a top-k total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_year(values: DataFrame, label: str, value: str = "annual_return", k: int = 5) -> DataFrame:
    """Per year, the ``k`` rows with the highest non-null ``value``, ties by
    ``label`` ascending (code-point order), with ``rank`` 1..k.

    The rank filter is planned as a group limit, so each task keeps only its
    own top k per year before the shuffle."""
    w = Window.partitionBy("year").orderBy(F.col(value).desc(), F.col(label).asc())
    return (
        values.where(F.col(value).isNotNull() & F.col(label).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", F.col("rank").cast("int").alias("rank"), label, value)
    )


def group_mean_returns(values: DataFrame, groups: DataFrame, label: str) -> DataFrame:
    """Plain mean of the non-null returns of each (year, ``label``) group.

    ``groups`` maps each symbol to one ``label``; symbols without one are left
    out, and groups without any non-null return are dropped."""
    joined = values.join(groups.select("symbol", label), "symbol", "inner")
    return (
        joined.groupBy("year", label)
        .agg(F.avg("annual_return").alias("annual_return"))
        .where(F.col("annual_return").isNotNull())
    )


def top_share(top: DataFrame, label: str, value: str = "annual_return") -> DataFrame:
    """Each row's share of the positive part of the ``value`` total, in percent.

    w = value if > 0 else 0; share_pct = 100 * w / sum(w), null for every row
    when the sum is 0.  ``top`` is a top-k result (a handful of rows), so the
    total is a window over the whole of it."""
    w = F.when(F.col(value) > 0, F.col(value)).otherwise(F.lit(0.0))
    total = F.sum(w).over(Window.partitionBy())
    share = F.when(total != 0, F.lit(100.0) * w / total)
    return top.select(label, value, share.alias("share_pct"))
