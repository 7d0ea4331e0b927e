"""Surrogate keys, dimensions and key checks of the star schemas.

Dense 1..n numbering never sends all rows, groups or distinct values through one
task.  ``number_rows`` counts rows per *group*, a prefix of the sort order, and
adds up the counts in two steps: over the first key, which is chosen coarse
enough to have few values whatever the table's size (the first letters of a
symbol, a block of a million neighbouring rows), and then over the groups inside
each of its values.  The rows themselves are numbered inside their group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Group:
    """One leading sort key: an expression and its direction."""

    expr: Column
    descending: bool = False

    def sort(self, name: str) -> Column:
        c = F.col(name)
        return c.desc() if self.descending else c.asc()


def number_rows(df: DataFrame, id_col: str, groups: list[Group], order: list[Column], within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order``, starting anew for each value of the columns ``within``.

    ``groups`` must agree with ``order``: rows are first ordered by group, then
    by ``order`` inside a group.  The first group key may coarsen the second
    (such as ``substring(symbol, 1, 3)`` before ``symbol``); only its values meet
    in one task."""
    names = [f"_g{i}" for i in range(len(groups))]
    sorting = [g.sort(n) for n, g in zip(names, groups, strict=True)]
    tagged = df.withColumns({n: g.expr for n, g in zip(names, groups, strict=True)})
    keys = [*within, *names]
    offsets = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    coarse = [*within, names[0]]
    if len(names) > 1:
        inside = _before(Window.partitionBy(*coarse).orderBy(*sorting[1:]))
        totals = _named(offsets.groupBy(*coarse).agg(F.sum("_n").alias("_n")), coarse, "_c")
        totals = totals.withColumn("_start", _before(_window(within, "_c").orderBy(groups[0].sort(f"{names[0]}_c"))))
        offsets = offsets.withColumn("_offset", inside).join(totals.drop("_n"), _same(coarse, "_c"))
        offsets = offsets.select(*keys, (F.col("_offset") + F.col("_start")).alias("_offset"))
    else:
        offsets = offsets.select(*keys, _before(_window(within).orderBy(sorting[0])).alias("_offset"))
    numbered = tagged.join(_named(offsets, keys, "_o"), _same(keys, "_o"))
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return numbered.withColumn(id_col, (F.col("_offset") + nth).cast("long")).select(*df.columns, id_col)


def _before(window) -> Column:
    """The sum of ``_n`` over the window's earlier rows."""
    return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _window(within: tuple[str, ...], suffix: str = ""):
    return Window.partitionBy(*[f"{c}{suffix}" for c in within])


def _named(df: DataFrame, columns: list[str], suffix: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in columns})


def _same(columns: list[str], suffix: str) -> Column:
    """Equality, nulls included, of each column with its namesake that ends in ``suffix``."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}{suffix}")) for c in columns])


def first_seen_dimension(
    rows: DataFrame, value: str, first: Column, id_col: str, name: str | None = None, stretch: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Distinct non-null ``value`` numbered 1..n by first appearance.

    ``first`` is the order of appearance of each row (a number or a struct);
    the dimension holds (``id_col``, ``name``).  ``stretch`` cuts that order into
    stretches of neighbouring rows, each numbered in a task of its own; without
    it, all distinct values are numbered in one task."""
    name = name or value
    firsts = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias(name)).agg(F.min(first).alias("_first"))
    if stretch is None:
        return firsts.select(F.row_number().over(Window.orderBy("_first")).cast("long").alias(id_col), name)
    return number_rows(firsts, id_col, [Group(stretch(F.col("_first")))], [F.col("_first")]).select(id_col, name)


def attach_key(fact: DataFrame, dim: DataFrame, value: str, id_col: str, dim_value: str | None = None) -> DataFrame:
    """Left join adding the dimension's surrogate key for ``value`` (null value, null key).

    Dimensions hold one row per distinct value, so the join never changes the
    fact's row count; AQE turns it into a broadcast join when the dimension
    is small enough, and keeps a shuffle join otherwise."""
    dim_value = dim_value or value
    d = dim.select(F.col(dim_value).alias("_dim_value"), F.col(id_col))
    return fact.join(d, fact[value] == d["_dim_value"], "left").drop("_dim_value")


def primary_key_violations(df: DataFrame, key: str, constraint: str) -> DataFrame:
    """One row (constraint, violations): rows with a null key plus all rows whose key occurs more than once."""
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col("_k").isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(constraint).alias("constraint"), "violations"
    )


def foreign_key_orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, constraint: str) -> DataFrame:
    """One row (constraint, violations): child rows whose non-null key matches no parent key."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = child.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(constraint).alias("constraint"), "violations"
    )
