"""Daily price operators over the long (symbol, date) panel.

Prices stay in long form; every per-symbol window is partitioned by symbol, and
a symbol has at most one bar per trading day, so window groups are bounded by
the calendar rather than by the data size (the hot symbol included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.rules import trend_label
from marketlake.functions.text import symbol_key

BENCHMARK = "S&P 500"
DEFAULT_EXCLUDED = ("BRK.B", "BF.B")
DEFAULT_START = "2020-01-01"
BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
OHLC = ["open", "high", "low", "close"]


def latest_bar_per_day(bars: DataFrame, order: str) -> DataFrame:
    """One bar per (symbol, date): the one latest in ``order`` (table order or
    the fact key), all its values as they are; values of other deliveries of
    that day are never mixed in.  A map-side partial aggregation keeps the
    shuffle to one row per (symbol, date) per task."""
    latest = F.max_by(F.struct(*[F.col(c) for c in BAR_FIELDS]), F.col(order))
    return bars.groupBy("symbol", "date").agg(latest.alias("_bar")).select("symbol", "date", "_bar.*")


def index_members(members: DataFrame, exclude: tuple[str, ...] = DEFAULT_EXCLUDED) -> DataFrame:
    """Member symbols, stripped and upper-cased, minus ``exclude``; one row each."""
    s = symbol_key(F.col("symbol"))
    return members.select(s.alias("symbol")).where(F.col("symbol").isNotNull() & ~F.col("symbol").isin(list(exclude))).distinct()


def benchmark_closes(index_rows: DataFrame, start: str = DEFAULT_START, order: str = "_row") -> DataFrame:
    """Benchmark rows of the panel: for each date from ``start``, the level of
    that date's last row in ``order`` as close; open, high and low are null."""
    last = F.max_by(F.col("sp500_index"), F.col(order))
    return (
        index_rows.where(F.col("date") >= F.lit(start).cast("date"))
        .groupBy("date")
        .agg(last.alias("close"))
        .select(
            F.lit(BENCHMARK).alias("symbol"),
            "date",
            *[F.lit(None).cast("double").alias(c) for c in ("open", "high", "low")],
            "close",
        )
    )


def price_universe(
    latest: DataFrame,
    members: DataFrame,
    benchmark: DataFrame,
    start: str = DEFAULT_START,
) -> DataFrame:
    """Long OHLC panel of member symbols from ``start`` plus the benchmark rows.

    ``latest`` is latest_bar_per_day, ``members`` is index_members and
    ``benchmark`` is benchmark_closes.  Rows with null prices stay."""
    stocks = (
        latest.where(F.col("date") >= F.lit(start).cast("date"))
        .join(members, "symbol", "left_semi")
        .select("symbol", "date", *OHLC)
    )
    return stocks.unionByName(benchmark.select("symbol", "date", *OHLC))


def priced_symbols(universe: DataFrame, members: DataFrame) -> DataFrame:
    """Members with at least one non-null close in the panel (never the benchmark)."""
    closes = _known_values(universe).where((F.col("_close") > 0) & (F.col("symbol") != BENCHMARK)).select("symbol")
    return members.join(closes, "symbol", "left_semi")


def _known_values(universe: DataFrame) -> DataFrame:
    """How many non-null open, high, low and close each symbol has; plans that ask for several of them share one shuffle."""
    return universe.groupBy("symbol").agg(*[F.count(c).alias(f"_{c}") for c in OHLC])


def index_series(universe: DataFrame) -> DataFrame:
    """Benchmark level by date, ascending."""
    return universe.where(F.col("symbol") == BENCHMARK).select("date", F.col("close").alias("level")).orderBy("date")


def close_matrix(universe: DataFrame, symbols: list[str]) -> DataFrame:
    """Date-by-symbol matrix of closes for ``symbols`` (one column each, in the
    given order; one symbol gives a single column).  Dates without any of the
    symbols do not appear."""
    chosen = universe.where(F.col("symbol").isin(symbols))
    return chosen.groupBy("date").pivot("symbol", symbols).agg(F.max("close")).orderBy("date")


def aligned_dates(universe: DataFrame, symbols: DataFrame, n_symbols: int) -> DataFrame:
    """Dates on which every one of ``symbols`` (``n_symbols`` of them) has a non-null close."""
    closes = universe.where(F.col("close").isNotNull()).join(symbols, "symbol", "left_semi")
    per_date = closes.groupBy("date").agg(F.count_distinct("symbol").alias("_n"))
    return per_date.where(F.col("_n") == F.lit(n_symbols)).select("date")


def latest_rows(df: DataFrame, n: int, value_filter: Column | None = None) -> DataFrame:
    """The ``n`` rows with the latest dates of each symbol (all if fewer), by row
    count rather than calendar time; ``value_filter`` restricts the rows first.
    Spark plans the rank filter as a per-partition group limit before the shuffle."""
    rows = df if value_filter is None else df.where(value_filter)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def trailing_closes(universe: DataFrame, n: int = 252) -> DataFrame:
    """Last ``n`` non-null closes of each panel symbol (benchmark included)."""
    return latest_rows(universe.select("symbol", "date", "close"), n, F.col("close").isNotNull())


def recent_ohlc(universe: DataFrame, n: int = 30) -> DataFrame:
    """Last ``n`` bars of each panel symbol, whatever their nulls."""
    return latest_rows(universe.select("symbol", "date", *OHLC), n)


def price_trend(closes: DataFrame, symbols: DataFrame, window: int = 60, threshold: float = 5.0) -> DataFrame:
    """Trend over each symbol's ``window`` latest non-null closes.

    trend_pct = (newest / oldest - 1) * 100 in that order; trend is 'ALCISTA' at
    >= threshold, 'BAJISTA' at <= -threshold, else 'NEUTRA'.  Both are null with
    fewer than 2 closes or an oldest close of 0.  ``symbols`` lists the symbols
    that get a row."""
    last = latest_rows(closes.select("symbol", "date", "close"), window, F.col("close").isNotNull())
    stats = last.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("close", "date").alias("_first"),
        F.max_by("close", "date").alias("_last"),
    )
    pct = (F.try_divide(F.col("_last"), F.col("_first")) - F.lit(1.0)) * F.lit(100.0)
    trend_pct = F.when((F.col("_n") >= 2) & (F.col("_first") != 0), pct)
    return (
        symbols.select("symbol")
        .join(stats, "symbol", "left")
        .select("symbol", trend_pct.alias("trend_pct"))
        .withColumn("trend", trend_label(F.col("trend_pct"), threshold))
    )


def ohlc_complete_symbols(universe: DataFrame) -> DataFrame:
    """Symbols with at least one non-null open, high, low and close (not necessarily the same day)."""
    return _known_values(universe).where(" and ".join(f"_{c} > 0" for c in OHLC)).select("symbol")
