"""Report pages computed for every symbol at once.

The market page ranks the latest year's top symbols, industries and sectors;
the company page joins profile, bands, trend and the rule-based decision for
every eligible symbol; the sentiment page adds the headline mix and the
sentiment-adjusted decision.  Selecting one company is a filter on these.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import formatting as fmt
from marketlake.functions import rules
from marketlake.operators import prices as P
from marketlake.operators.ranking import top_share
from marketlake.operators.sentiment import sentiment_mix
from marketlake.plans import views as V


def _once(method):
    """Build a relation once per ReportInputs; later calls reuse the same DataFrame."""

    @wraps(method)
    def wrapper(self):
        if method.__name__ not in self._built:
            self._built[method.__name__] = method(self)
        return self._built[method.__name__]

    return wrapper


@dataclass
class ReportInputs:
    """The silver relations plus the member list and headlines the pages read."""

    silver: V.Silver
    members: DataFrame
    headlines: DataFrame | None = None
    start: str = P.DEFAULT_START
    exclude: tuple[str, ...] = P.DEFAULT_EXCLUDED
    trend_window: int = 60
    trend_threshold: float = 5.0
    _built: dict = field(default_factory=dict, repr=False, compare=False)

    def replace(self, name: str, relation: DataFrame) -> None:
        """Use ``relation`` for a relation of this name from now on, such as a written copy that several pages read."""
        self._built[name] = relation

    @_once
    def latest(self) -> DataFrame:
        """Latest bar per (symbol, date); feeds both the yearly values and the panel,
        so the bar cleaning runs once."""
        return V.latest_bars(self.silver)

    @_once
    def universe(self) -> DataFrame:
        return V.price_universe(self.silver, self.members, self.start, self.exclude, self.latest())

    @_once
    def member_symbols(self) -> DataFrame:
        return V.members(self.members, self.exclude)

    @_once
    def priced(self) -> DataFrame:
        return P.priced_symbols(self.universe(), self.member_symbols())

    @_once
    def trend(self) -> DataFrame:
        u = self.universe()
        return P.price_trend(u, u.select("symbol").distinct(), self.trend_window, self.trend_threshold)

    @_once
    def profile(self) -> DataFrame:
        return V.company_profile(self.silver, self.value_year())

    @_once
    def eligible(self) -> DataFrame:
        return V.eligible_symbols(self.profile(), self.priced(), P.ohlc_complete_symbols(self.universe()))

    @_once
    def value_year(self) -> DataFrame:
        return V.company_value_year(self.silver, self.latest())


def market_report(inputs: ReportInputs, k: int = 5) -> DataFrame:
    """(level, rank, label, annual_return, year): the top ``k`` symbols, industries
    and sectors of the latest year Y of the value view (found before null
    returns are dropped).  A level with nothing usable in Y has no rows."""
    every_year = inputs.value_year()
    overview = V.company_overview(inputs.silver)
    values = every_year.join(F.broadcast(every_year.agg(F.max("year").alias("year"))), "year", "left_semi")
    parts = [
        V.top5_symbols(values, k).select(F.lit("symbol").alias("level"), "rank", F.col("symbol").alias("label"), "annual_return", "year"),
        V.top5_industries(values, overview, k).select(F.lit("industry").alias("level"), "rank", F.col("industry").alias("label"), "annual_return", "year"),
        V.top5_sectors(values, overview, k).select(F.lit("sector").alias("level"), "rank", F.col("sector").alias("label"), "annual_return", "year"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def industry_share(market: DataFrame) -> DataFrame:
    """Each top industry's share of the positive top-five return total, in percent."""
    top = market.where(F.col("level") == "industry").select(F.col("label").alias("industry"), "annual_return")
    return top_share(top, "industry")


def recommendations(inputs: ReportInputs) -> DataFrame:
    """Base decision for every company-profile symbol from trend, annual return and ESG score."""
    profile = inputs.profile().select("symbol", "annual_return", "esg_risk_score")
    trend = inputs.trend().select("symbol", "trend")
    d = rules.recommend(F.col("trend"), F.col("annual_return"), F.col("esg_risk_score"))
    return profile.join(trend, "symbol", "left").select("symbol", d.alias("_d")).select("symbol", "_d.*")


def eligibility_gaps(inputs: ReportInputs) -> DataFrame:
    """(symbol, missing, company_name): every requirement of the report pages that a company fails.

    'member' (of the index), 'prices', 'ohlc', 'name', 'return', 'esg' and 'rating'
    can each apply to a profiled company; a member without a profile only lacks that."""
    profile, members = inputs.profile(), inputs.member_symbols()
    held = [(members, "member"), (inputs.priced(), "prices"), (P.ohlc_complete_symbols(inputs.universe()), "ohlc")]
    known = profile.select("symbol", "company_name", "annual_return", "esg_risk_score", "rating")
    for symbols, name in held:
        known = known.join(symbols.select("symbol", F.lit(True).alias(name)), "symbol", "left")
    member = F.col("member").isNotNull()
    name = F.col("company_name")
    gaps = {
        "member": ~member,
        "prices": member & F.col("prices").isNull(),
        "ohlc": member & F.col("ohlc").isNull(),
        "name": name.isNull() | (name == ""),
        "return": F.col("annual_return").isNull(),
        "esg": F.col("esg_risk_score").isNull(),
        "rating": F.col("rating").isNull(),
    }
    missing = F.array_compact(F.array(*[F.when(fails, gap) for gap, fails in gaps.items()]))
    unprofiled = members.join(profile, "symbol", "left_anti").select("symbol", F.lit("profile").alias("missing"), F.lit(None).cast("string").alias("company_name"))
    return known.select("symbol", F.explode(missing).alias("missing"), "company_name").unionByName(unprofiled)


STOCK_REPORT_COLUMNS = [
    "symbol", "company_name", "sector", "industry", "employees", "description", "rating", "rating_band",
    "esg_risk_score", "esg_band", "year_high", "year_low", "annual_return", "trend_pct", "trend",
    "recommendation", "color", "reason",
]


def stock_report(inputs: ReportInputs) -> DataFrame:
    """Company page for every eligible symbol: profile, rating and ESG bands,
    yearly range and return, price trend and the base recommendation."""
    profile = inputs.profile()
    eligible = inputs.eligible()
    trend = inputs.trend()
    rows = profile.join(eligible, "symbol", "left_semi").join(trend, "symbol", "left")
    d = rules.recommend(F.col("trend"), F.col("annual_return"), F.col("esg_risk_score"))
    return rows.select(
        "symbol", "company_name", F.col("sector_name").alias("sector"), F.col("industry_name").alias("industry"),
        "employees", F.col("company_description").alias("description"), "rating",
        rules.rating_band(F.col("rating")).alias("rating_band"), "esg_risk_score",
        rules.esg_band(F.col("esg_risk_score")).alias("esg_band"), "year_high", "year_low", "annual_return",
        "trend_pct", "trend", d.alias("_d"),
    ).select(*STOCK_REPORT_COLUMNS[:-3], "_d.*")


def stock_report_texts(report: DataFrame) -> DataFrame:
    """Display texts of the company page (rating, ESG, yearly high and low, return)."""
    return report.select(
        "symbol",
        fmt.rating_text(F.col("rating")).alias("rating_text"),
        fmt.esg_text(F.col("esg_risk_score")).alias("esg_text"),
        fmt.price_text(F.col("year_high")).alias("high_text"),
        fmt.price_text(F.col("year_low")).alias("low_text"),
        fmt.return_text(F.col("annual_return")).alias("return_text"),
    )


def adjusted_recommendations(report: DataFrame, mix: DataFrame) -> DataFrame:
    """Sentiment-adjusted decision for each stock-report symbol."""
    joined = report.select("symbol", "recommendation", "color", "reason").join(
        mix.select("symbol", "positive_pct"), "symbol", "left"
    )
    d = rules.recommend_with_sentiment(F.col("recommendation"), F.col("color"), F.col("reason"), F.col("positive_pct"))
    return joined.select("symbol", d.alias("_d")).select("symbol", "_d.*")


SENTIMENT_REPORT_COLUMNS = [
    "symbol", "annual_return", "return_direction", "esg_risk_score", "esg_band", "positive_pct", "negative_pct",
    "neutral_pct", "base_recommendation", "recommendation", "color", "reason",
]


def sentiment_report(inputs: ReportInputs, report: DataFrame | None = None) -> DataFrame:
    """Live page for every stock-report symbol: return direction, ESG band,
    headline sentiment mix and the sentiment-adjusted recommendation."""
    report = report if report is not None else stock_report(inputs)
    mix = sentiment_mix(inputs.headlines)
    rows = report.join(mix, "symbol", "left")
    d = rules.recommend_with_sentiment(F.col("recommendation"), F.col("color"), F.col("reason"), F.col("positive_pct"))
    return rows.select(
        "symbol", "annual_return", rules.return_direction(F.col("annual_return")).alias("return_direction"),
        "esg_risk_score", "esg_band", "positive_pct", "negative_pct", "neutral_pct",
        F.col("recommendation").alias("base_recommendation"), d.alias("_d"),
    ).select(*SENTIMENT_REPORT_COLUMNS[:-3], "_d.*")
