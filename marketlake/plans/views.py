"""Analytic views over the silver stars: the relations the report pages read.

``Silver`` gathers the silver relations either straight from the raw tables
(one lazy plan, nothing written) or from the last published silver run.  Every
"first row" or "latest row" rule uses an explicit order column: ``_row`` (table
order) for the company and index tables, and the fact key (or, before keys are
assigned, the table order it encodes) for prices, risk and history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.parsing import utc_date
from marketlake.functions.text import name_key, symbol_key
from marketlake.operators import prices as P
from marketlake.operators.ranking import group_mean_returns, top_k_per_year
from marketlake.operators.series import annual_volatility, with_change
from marketlake.plans import silver as S
from marketlake.sources.tables import ROW

ORDER = "_order"


class Silver:
    """Silver relations used by the views, each built on first use.

    company: company fact columns, sector and industry names and ``_row``;
    dim_sector, dim_industry (store-backed only); reviews: (company_id,
    rating, ...) of kept reviews; risk, prices and history: cleaned rows with
    natural keys and ``_order``; index: the cleaned series with ``_row``."""

    FIELDS = ("company", "dim_sector", "dim_industry", "reviews", "risk", "prices", "history", "index")

    def __init__(self, **builders):
        self._builders = {k: (v if callable(v) else (lambda v=v: v)) for k, v in builders.items()}
        self._built: dict[str, DataFrame | None] = {}

    def __getattr__(self, name: str):
        if name.startswith("_") or name not in Silver.FIELDS:
            raise AttributeError(name)
        if name not in self._built:
            builder = self._builders.get(name)
            self._built[name] = builder() if builder else None
        return self._built[name]

    @staticmethod
    def from_raw(tables) -> "Silver":
        """Silver relations built lazily from raw tables (``read_ordered(name)``)."""
        memo: dict[str, DataFrame] = {}

        def company():
            if "company" not in memo:
                memo["company"] = S.clean_company_rows(tables.read_ordered("company_info"))
            return memo["company"]

        def reviews():
            _, kept = S.clean_review_rows(tables.read_ordered("company_reviews"), company())
            return kept.select("company_id", "rating")

        def history():
            cells = S.price_cells(tables.read("company_historical_stocks")).where(F.col("close").isNotNull())
            return cells.select(
                "ticker", F.col("trade_date"), utc_date(F.col("trade_date")).alias("date_only"),
                "open", "high", "low", "close", "volume", F.col("_cell").alias(ORDER),
            )

        return Silver(
            company=company,
            reviews=reviews,
            risk=lambda: S.clean_risk_rows(tables.read_ordered("company_risk_analysis")).withColumn(ORDER, F.col(ROW)),
            prices=lambda: S.clean_price_rows(tables.read_ordered("company_stocks")).withColumn(ORDER, F.col(ROW)),
            history=history,
            index=lambda: S.index_clean(tables.read_ordered("company_index")),
        )

    @staticmethod
    def from_stars(stars: dict[str, S.Star], index: DataFrame) -> "Silver":
        """Silver relations from freshly built stars (before or without publishing)."""
        c = stars["company"]
        return Silver(
            company=c.fact,
            dim_sector=c.dimensions["dim_sector"],
            dim_industry=c.dimensions["dim_industry"],
            reviews=stars["reviews"].fact_table(),
            risk=stars["risk"].fact.withColumn(ORDER, F.col("risk_id")),
            prices=stars["prices"].resolved().withColumn(ORDER, F.col("stock_price_id")),
            history=stars["history"].fact.withColumn(ORDER, F.col("stock_id")),
            index=index,
        )

    @staticmethod
    def from_store(store, kind: str = "published") -> "Silver":
        """Silver relations from a TableStore: the last published tables, or with
        ``kind='run'`` the tables of the last complete build run."""
        def read(name):
            return store.read(name, kind)

        dim_sector = read("dim_sector")
        dim_industry = read("dim_industry")
        company = (
            store.read_ordered("fact_company_info", kind)
            .join(dim_sector, "sector_id", "left")
            .join(dim_industry, "industry_id", "left")
        )
        prices = (
            read("fact_stock_prices")
            .join(read("dim_date").select("date_id", "date"), "date_id", "left")
            .join(read("dim_symbol"), "symbol_id", "left")
            .withColumn(ORDER, F.col("stock_price_id"))
        )
        history = (
            read("fact_historical_stocks")
            .join(read("dim_stock_date").select("date_id", "trade_date", "date_only"), "date_id", "left")
            .join(read("dim_stock_ticker"), "ticker_id", "left")
            .withColumn(ORDER, F.col("stock_id"))
        )
        return Silver(
            company=company,
            dim_sector=dim_sector,
            dim_industry=dim_industry,
            reviews=read("fact_company_reviews"),
            risk=read("fact_company_risk").withColumn(ORDER, F.col("risk_id")),
            prices=prices,
            history=history,
            index=store.read_ordered("sp500_index_silver", kind),
        )


# ------------------------------------------------------------------ price views


def latest_bars(silver: Silver) -> DataFrame:
    """One bar per (symbol, date), the latest delivery winning."""
    return P.latest_bar_per_day(silver.prices, ORDER)


def company_value_year(silver: Silver, latest: DataFrame | None = None) -> DataFrame:
    """Yearly high, low and percent return per (symbol, year) of the latest bars.

    annual_return = (last / first adj_close - 1) * 100 over the year's earliest
    and latest dates; 0 with one bar, null when the first is 0."""
    bars = (latest if latest is not None else latest_bars(silver)).withColumn("year", F.year("date"))
    stats = bars.groupBy("symbol", "year").agg(
        F.max("high").alias("year_high"),
        F.min("low").alias("year_low"),
        F.min_by("adj_close", "date").alias("_first"),
        F.max_by("adj_close", "date").alias("_last"),
    )
    ret = (F.try_divide(F.col("_last"), F.col("_first")) - F.lit(1.0)) * F.lit(100.0)
    return stats.select("symbol", F.col("year").cast("int").alias("year"), "year_high", "year_low", ret.alias("annual_return"))


def members(raw_members: DataFrame, exclude: tuple[str, ...] = P.DEFAULT_EXCLUDED) -> DataFrame:
    return P.index_members(raw_members, exclude)


def price_universe(silver: Silver, raw_members: DataFrame, start: str = P.DEFAULT_START,
                   exclude: tuple[str, ...] = P.DEFAULT_EXCLUDED, latest: DataFrame | None = None) -> DataFrame:
    """Daily OHLC panel of index members plus the benchmark, from ``start``."""
    bars = latest if latest is not None else latest_bars(silver)
    return P.price_universe(bars, members(raw_members, exclude), P.benchmark_closes(silver.index, start, ROW), start)


def benchmark_return_year(silver: Silver) -> DataFrame:
    """Yearly percent return of the benchmark index: (last / first level - 1) * 100
    over the year's earliest and latest dates, each date taking its last row in
    table order; 0 with one date, null when the first level is 0."""
    levels = silver.index.groupBy("date").agg(F.max_by("sp500_index", ROW).alias("level"))
    stats = levels.groupBy(F.year("date").alias("year")).agg(
        F.min_by("level", "date").alias("_first"), F.max_by("level", "date").alias("_last")
    )
    ret = (F.try_divide(F.col("_last"), F.col("_first")) - F.lit(1.0)) * F.lit(100.0)
    return stats.select(F.col("year").cast("int").alias("year"), ret.alias("benchmark_return"))


def excess_return_year(silver: Silver) -> DataFrame:
    """Each symbol's yearly return beside the benchmark's, and their difference.

    The benchmark table has one row per calendar year, so it is broadcast."""
    bench = benchmark_return_year(silver)
    return (
        company_value_year(silver)
        .join(F.broadcast(bench), "year", "left")
        .select(
            "symbol", "year", "annual_return", "benchmark_return",
            (F.col("annual_return") - F.col("benchmark_return")).alias("excess_return"),
        )
    )


# ---------------------------------------------------------------- company views


def company_overview(silver: Silver) -> DataFrame:
    """Each company fact row with sector and industry names resolved (plus ``_row``)."""
    fact = silver.company
    if "sector" not in fact.columns:
        fact = fact.join(silver.dim_sector, "sector_id", "left")
    if "industry" not in fact.columns:
        fact = fact.join(silver.dim_industry, "industry_id", "left")
    return fact.select(
        "symbol",
        "company_name",
        F.col("sector").alias("sector_name"),
        F.col("industry").alias("industry_name"),
        "employees",
        F.col("description").alias("company_description"),
        ROW,
    )


OVERVIEW_COLUMNS = ["company_name", "sector_name", "industry_name", "employees", "company_description"]


def first_overview_per_symbol(overview: DataFrame) -> DataFrame:
    """One row per symbol key (stripped, upper-cased, empty excluded): its first overview row in table order."""
    first = F.min_by(F.struct(*OVERVIEW_COLUMNS), F.col(ROW))
    return (
        overview.withColumn("_sym", symbol_key(F.col("symbol")))
        .where(F.col("_sym").isNotNull())
        .groupBy(F.col("_sym").alias("symbol"))
        .agg(first.alias("_o"))
        .select("symbol", "_o.*")
    )


def company_review_rating(silver: Silver) -> DataFrame:
    """Mean review rating per exact company name of the matched companies."""
    companies = silver.company.select("company_id", "company_name").where(F.col("company_id").isNotNull())
    joined = silver.reviews.select("company_id", "rating").join(companies, "company_id", "inner")
    return joined.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(F.avg("rating").alias("rating"))


def company_risk_lookup(silver: Silver) -> DataFrame:
    """One ESG risk score per symbol: the symbol's first risk row (lowest risk_id)."""
    return silver.risk.groupBy("symbol").agg(F.min_by("esg_risk_score", ORDER).alias("esg_risk_score"))


def top5_symbols(value_year: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_year(value_year, "symbol", k=k).select("year", "rank", "symbol", "annual_return")


def _top5_groups(value_year: DataFrame, overview: DataFrame, label: str, column: str, k: int) -> DataFrame:
    groups = first_overview_per_symbol(overview).select("symbol", F.col(column).alias(label))
    means = group_mean_returns(value_year, groups, label)
    return top_k_per_year(means, label, k=k).select("year", "rank", label, "annual_return")


def top5_industries(value_year: DataFrame, overview: DataFrame, k: int = 5) -> DataFrame:
    return _top5_groups(value_year, overview, "industry", "industry_name", k)


def top5_sectors(value_year: DataFrame, overview: DataFrame, k: int = 5) -> DataFrame:
    return _top5_groups(value_year, overview, "sector", "sector_name", k)


def company_profile(silver: Silver, values: DataFrame | None = None) -> DataFrame:
    """One record per company symbol: first overview row, ESG score, the latest
    year's value row and the average review rating of the company name.

    The rating is matched on stripped, lower-cased names; when several rated
    names collide on that key, the lowest name in code-point order wins."""
    overview = first_overview_per_symbol(company_overview(silver))
    risk = company_risk_lookup(silver)
    values = values if values is not None else company_value_year(silver)
    latest_year = values.groupBy("symbol").agg(F.max_by(F.struct("year", "year_high", "year_low", "annual_return"), "year").alias("_v"))
    ratings = (
        company_review_rating(silver)
        .withColumn("_nk", name_key(F.col("company_name")))
        .groupBy("_nk")
        .agg(F.min_by("rating", "company_name").alias("rating"))
    )
    return (
        overview.withColumn("_nk", name_key(F.col("company_name")))
        .join(risk, "symbol", "left")
        .join(latest_year, "symbol", "left")
        .join(ratings, "_nk", "left")
        .select(
            "symbol", "company_name", "sector_name", "industry_name", "employees", "company_description",
            "esg_risk_score", F.col("_v.year").alias("year"), F.col("_v.year_high").alias("year_high"),
            F.col("_v.year_low").alias("year_low"), F.col("_v.annual_return").alias("annual_return"), "rating",
        )
    )


def eligible_symbols(profile: DataFrame, priced: DataFrame, ohlc_complete: DataFrame) -> DataFrame:
    """Company symbols with a name, a return, an ESG score, a rating, closing
    prices and OHLC data, ordered by symbol."""
    complete = (
        F.col("company_name").isNotNull()
        & (F.col("company_name") != "")
        & F.col("annual_return").isNotNull()
        & F.col("esg_risk_score").isNotNull()
        & F.col("rating").isNotNull()
    )
    return (
        profile.where(complete)
        .select("symbol")
        .join(priced, "symbol", "left_semi")
        .join(ohlc_complete, "symbol", "left_semi")
        .orderBy("symbol")
    )


def history_by_day(silver: Silver) -> DataFrame:
    """One historical bar per (ticker, date_only), the last one in cell order (highest stock_id)."""
    last = F.max_by(F.struct("open", "high", "low", "close", "volume"), ORDER)
    return silver.history.groupBy("ticker", "date_only").agg(last.alias("_b")).select("ticker", "date_only", "_b.*")


def _daily_and_history_closes(silver: Silver) -> tuple[DataFrame, DataFrame]:
    """(symbol, date, close) of the daily and of the historical feed."""
    daily = latest_bars(silver).select("symbol", "date", F.col("close").alias("daily_close"))
    hist = history_by_day(silver).select(
        F.col("ticker").alias("symbol"), F.col("date_only").alias("date"), F.col("close").alias("history_close")
    )
    return daily, hist


def reconcile_summary(silver: Silver, tolerance: float = 0.005001) -> DataFrame:
    """Per symbol, the dates on which the two price feeds agree, differ, can't be compared, or stand alone.

    Closes agree when at most ``tolerance`` apart; the default allows for a feed
    that is rounded to cents."""
    daily, hist = _daily_and_history_closes(silver)
    days = daily.withColumn("_daily", F.lit(True)).join(hist.withColumn("_history", F.lit(True)), ["symbol", "date"], "full")
    both = F.col("_daily").isNotNull() & F.col("_history").isNotNull()
    apart = F.abs(F.col("history_close") - F.col("daily_close"))
    return days.groupBy("symbol").agg(
        F.count_if(both & (apart <= tolerance)).alias("agree"),
        F.count_if(both & (apart > tolerance)).alias("differ"),
        F.count_if(both & apart.isNull()).alias("undecided"),
        F.count_if(F.col("_history").isNull()).alias("daily_only"),
        F.count_if(F.col("_daily").isNull()).alias("history_only"),
    )


def symbol_levels(silver: Silver) -> DataFrame:
    """(symbol, date, level): the adjusted close of each symbol's latest bars, if above 0."""
    return latest_bars(silver).select("symbol", "date", F.col("adj_close").alias("level")).where("level > 0")


def benchmark_levels(silver: Silver) -> DataFrame:
    """(date, level): the benchmark's last level of each date in table order, if above 0."""
    return silver.index.groupBy("date").agg(F.max_by("sp500_index", ROW).alias("level")).where("level > 0")


def all_levels(silver: Silver) -> DataFrame:
    """``symbol_levels``, and ``benchmark_levels`` as one more symbol."""
    return symbol_levels(silver).unionByName(benchmark_levels(silver).withColumn("symbol", F.lit(P.BENCHMARK)))


def yearly_volatility(silver: Silver, max_gap: int = 10) -> DataFrame:
    """Annualised volatility in percent of each symbol and of the benchmark, per calendar year.

    The sample standard deviation of the daily returns, times the square root of
    252 trading days.  Levels that are not above 0 are passed over, and a return
    over more than ``max_gap`` calendar days is left out."""
    returns = with_change(all_levels(silver), max_gap).where("change is not null")
    return returns.groupBy("symbol", F.year("date").alias("year")).agg(
        F.count("change").alias("returns"), annual_volatility(F.col("change")).alias("volatility")
    )


def history_vs_daily(silver: Silver) -> DataFrame:
    """Closes of the historical and daily feeds for (symbol, date) pairs present in both."""
    daily, hist = _daily_and_history_closes(silver)
    return daily.join(hist, ["symbol", "date"], "inner").select(
        "symbol", "date", "daily_close", "history_close",
        (F.col("history_close") - F.col("daily_close")).alias("diff"),
    )


__all__ = [
    "Silver",
    "company_overview",
    "company_profile",
    "company_review_rating",
    "company_risk_lookup",
    "benchmark_return_year",
    "company_value_year",
    "excess_return_year",
    "eligible_symbols",
    "first_overview_per_symbol",
    "history_by_day",
    "history_vs_daily",
    "reconcile_summary",
    "yearly_volatility",
    "latest_bars",
    "members",
    "price_universe",
    "top5_industries",
    "top5_sectors",
    "top5_symbols",
]
