"""End-to-end jobs: publish stars, refresh silver, refresh the reports.

Publishing follows write, validate, commit: a star's tables are written to a
new version folder, the key checks run on the written Parquet (cheap scans,
no recomputation of the build), and only a star whose checks all pass is
committed as published, in one commit, so all its tables change together or
not at all.  Every table of a run is also committed as part of that *run*,
which is what the report job reads ("the last complete silver run").
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.keys import foreign_key_orphans, primary_key_violations
from marketlake.plans import checks
from marketlake.plans import silver as S
from marketlake.plans.reports import ReportInputs, market_report, sentiment_report, stock_report
from marketlake.plans.views import Silver
from marketlake.operators import prices as P
from marketlake.sources.tables import PUBLISHED, ROW, RUN, TableStore, ensure_table_order, new_version

STAR_ORDER = ["company", "reviews", "risk", "prices", "history"]
INDEX_TABLE = "sp500_index_silver"


@dataclass
class PublishOutcome:
    star: str
    tables: dict[str, int]
    published: bool


def _written_star(star: S.Star, store: TableStore, version: str) -> dict[str, DataFrame]:
    return {name: store.read_version(name, version) for name in star.tables()}


def write_star(star: S.Star, store: TableStore, version: str) -> dict[str, int]:
    """Write the star's dimensions, then its fact.

    Facts keyed by a dense id carry their order in the key and are written
    without a global sort; a fact whose table order matters (the company
    profiles) is sorted by it.  Dimensions come out of their numbering window
    already in id order."""
    counts = {}
    for name, dim in star.dimensions.items():
        counts[name] = store.write(name, dim, version)
    fact = star.fact.select(*star.fact_columns, *[c for c in star.write_order if c not in star.fact_columns])
    helpers = [c for c in star.write_order if c not in star.fact_columns]
    counts[star.fact_name] = store.write(star.fact_name, fact, version, order=star.write_order, drop=helpers)
    return counts


def validate_written(star: S.Star, written: dict[str, DataFrame], parents: dict[str, DataFrame]) -> bool:
    """True when every primary and foreign key of the written star has 0 violations."""
    pk = [primary_key_violations(written[t], k, f"{t}.{k}") for t, k in star.primary_keys.items()]
    tables = dict(parents)
    tables.update(written)
    fk = [
        foreign_key_orphans(tables[c], col, tables[p], pcol, f"{c}.{col}->{p}.{pcol}")
        for c, col, p, pcol in star.foreign_keys
    ]
    total = checks.union_all(pk + fk).agg(F.sum("violations").alias("v")).collect()[0]["v"]
    return (total or 0) == 0


def build_star(star: S.Star, store: TableStore, version: str, parents: dict[str, DataFrame] | None = None) -> PublishOutcome:
    """Write and validate one star without committing it; an empty star writes nothing.

    The star's cleaned rows feed every dimension and the fact, so they are
    persisted for the duration of the writes and computed once."""
    rows = star.fact if star.cleaned is None else star.cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            return PublishOutcome(star.name, dict.fromkeys(star.tables(), 0), False)
        counts = write_star(star, store, version)
    finally:
        if star.cleaned is not None:
            star.cleaned.unpersist()
    ok = counts[star.fact_name] > 0 and validate_written(star, _written_star(star, store, version), parents or {})
    return PublishOutcome(star.name, counts, ok)


def commit_run(store: TableStore, version: str, outcomes: list[PublishOutcome]) -> None:
    """Commit all outcomes of one run at once: every built star as part of the run, valid ones also as published."""
    rows = []
    for outcome in outcomes:
        if any(outcome.tables.values()):
            for kind in (RUN, PUBLISHED) if outcome.published else (RUN,):
                rows += [(name, version, kind, outcome.star, n) for name, n in outcome.tables.items()]
    store.commit_rows(rows)


def publish_star(star: S.Star, store: TableStore, version: str, parents: dict[str, DataFrame] | None = None) -> PublishOutcome:
    """Write, validate and (when valid and non-empty) publish one star."""
    outcome = build_star(star, store, version, parents)
    commit_run(store, version, [outcome])
    return outcome


def outcomes_frame(spark: SparkSession, outcomes: list[PublishOutcome]) -> DataFrame:
    rows = [(o.star, name, n, o.published) for o in outcomes for name, n in o.tables.items()]
    return spark.createDataFrame(rows, "star string, table_name string, rows long, published boolean")


def build_stars(raw, company_fact: DataFrame | None = None) -> dict[str, S.Star]:
    """All five stars, lazily, from raw tables (``read_ordered(name)`` / ``read(name)``)."""
    company = S.company_star(raw.read_ordered("company_info"))
    return {
        "company": company,
        "reviews": S.review_star(raw.read_ordered("company_reviews"), company_fact if company_fact is not None else company.fact),
        "risk": S.risk_star(raw.read_ordered("company_risk_analysis")),
        "prices": S.price_star(raw.read_ordered("company_stocks")),
        "history": S.history_star(raw.read("company_historical_stocks")),
    }


def star_publish(spark: SparkSession, raw, store: TableStore, version: str | None = None,
                 parallelism: int = 4) -> DataFrame:
    """Build all stars and publish the valid ones together; one row per table: (star, table_name, rows, published)."""
    version = version or new_version()
    outcomes = build_all_stars(raw, store, version, parallelism)
    commit_run(store, version, outcomes)
    return outcomes_frame(spark, outcomes)


def build_all_stars(raw, store: TableStore, version: str, parallelism: int = 4) -> list[PublishOutcome]:
    """Write and validate all five stars without committing them.

    The review star needs the company fact as built, so company and reviews
    run in that order; the risk, price and history stars are independent and
    are built as concurrent Spark jobs beside them."""

    def company_then_reviews() -> list[PublishOutcome]:
        company = build_star(S.company_star(raw.read_ordered("company_info")), store, version)
        if not any(company.tables.values()):
            return [company, PublishOutcome("reviews", {}, False)]
        company_written = store.read_version("fact_company_info", version).transform(ensure_table_order)
        reviews = S.review_star(raw.read_ordered("company_reviews"), company_written)
        return [company, build_star(reviews, store, version, {"fact_company_info": company_written})]

    def one(build) -> Callable[[], list[PublishOutcome]]:
        return lambda: [build_star(build(), store, version)]

    tasks = [
        company_then_reviews,
        one(lambda: S.risk_star(raw.read_ordered("company_risk_analysis"))),
        one(lambda: S.price_star(raw.read_ordered("company_stocks"))),
        one(lambda: S.history_star(raw.read("company_historical_stocks"))),
    ]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = [f.result() for f in [pool.submit(t) for t in tasks]]
    return [o for r in results for o in r]


def written_stars(raw, store: TableStore) -> dict[str, DataFrame]:
    """All star tables, built and written once without being committed; tables of empty stars are left out."""
    version = new_version()
    outcomes = build_all_stars(raw, store, version)
    return {name: store.read_version(name, version) for o in outcomes if any(o.tables.values()) for name in o.tables}


def silver_refresh(spark: SparkSession, raw, store: TableStore, version: str | None = None) -> DataFrame:
    """Rebuild all silver outputs in dependency order into a new run.

    Company before reviews; each star published through its key checks; the
    cleaned index written when it kept rows.  Everything is committed at once
    when the whole run is finished, so readers never see a mixture of runs.  Returns (table_name, rows,
    written) for the 20 star tables and sp500_index_silver.  A rerun, or a
    restart after a stop, writes a new run with identical tables."""
    version = version or new_version()
    outcomes = build_all_stars(raw, store, version)
    index = S.index_clean(raw.read_ordered("company_index"))
    rows = 0 if index.isEmpty() else store.write(INDEX_TABLE, index, version, order=[ROW], drop=[ROW])
    outcomes.append(PublishOutcome("index", {INDEX_TABLE: rows}, rows > 0))
    commit_run(store, version, outcomes)
    return outcomes_frame(spark, outcomes).select("table_name", "rows", F.col("published").alias("written"))


REPORTS = ["market_report", "stock_report", "sentiment_report", "index_series", "trailing_closes", "recent_ohlc"]


def report_outputs(inputs: ReportInputs) -> dict[str, DataFrame]:
    """The three report pages and their display companions."""
    universe = inputs.universe()
    stock = stock_report(inputs)
    return {
        "market_report": market_report(inputs),
        "stock_report": stock,
        "sentiment_report": sentiment_report(inputs, stock),
        "index_series": P.index_series(universe),
        "trailing_closes": P.trailing_closes(universe),
        "recent_ohlc": P.recent_ohlc(universe),
    }


def report_refresh(
    spark: SparkSession,
    raw,
    members: DataFrame,
    headlines: DataFrame,
    silver_store: TableStore,
    report_store: TableStore,
) -> DataFrame:
    """Refresh silver, then compute and write every report from that run.

    Reports read only the tables of the silver run just completed; each
    report output is written and all of them are committed together.  Any error
    fails the job.  Returns (report, rows)."""
    version = new_version()
    silver_refresh(spark, raw, silver_store, version)
    silver = Silver.from_store(silver_store, kind=RUN)
    inputs = ReportInputs(silver=silver, members=members, headlines=headlines)
    # Relations that several reports read are written once, beside the reports, and read back.
    for name in ("latest", "universe", "profile"):
        report_store.write(f"shared_{name}", getattr(inputs, name)(), version)
        inputs.replace(name, report_store.read_version(f"shared_{name}", version))
    outputs = report_outputs(inputs)
    counts = report_store.publish(outputs, group="reports", version=version)
    return spark.createDataFrame([(name, counts[name]) for name in REPORTS], "report string, rows long")
