"""Named queries over a folder of raw tables.

Each function takes a SparkSession and a folder holding one ``<table>.parquet``
per raw feed (company_stocks, company_index, company_info, company_reviews,
company_risk_analysis, company_historical_stocks, index_members, headlines)
and returns a DataFrame.  Read-only queries build the silver relations lazily
from the raw tables, so each is one Spark plan; the job queries (star_publish,
silver_refresh, report_refresh) also write their outputs to a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import functions as fn
from marketlake.operators import prices as P
from marketlake.operators import employers
from marketlake.operators.columns import silver_header
from marketlake.operators.documents import split_packed_metrics as _split
from marketlake.operators.documents import unnest_price_documents as _unnest
from marketlake.operators.documents import valid_price_cells as _valid
from marketlake.operators.matching import match_reviews_to_companies as _match
from marketlake.plans import checks, jobs, rejects, reports, silver as S, views as V
from marketlake.plans.reports import ReportInputs
from marketlake.session import scratch_folder
from marketlake.sources.documents import scan_documents
from marketlake.sources.tables import ROW, ParquetFolder, TableStore

RAW_FEEDS = ["company_stocks", "company_index", "company_info", "company_reviews", "company_risk_analysis"]


def _raw(spark: SparkSession, tables_dir: str) -> ParquetFolder:
    return ParquetFolder(spark, tables_dir)


def _silver(spark: SparkSession, tables_dir: str) -> V.Silver:
    return V.Silver.from_raw(_raw(spark, tables_dir))


def _inputs(spark: SparkSession, tables_dir: str) -> ReportInputs:
    raw = _raw(spark, tables_dir)
    return ReportInputs(silver=V.Silver.from_raw(raw), members=raw.read("index_members"), headlines=raw.read("headlines"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _distinct_texts(frames: list[DataFrame]) -> DataFrame:
    """Distinct non-null texts of several single-column ('text') frames."""
    return _union(frames).where(F.col("text").isNotNull()).distinct()


# ----------------------------------------------------------- documents (history)


def history_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored price documents read back as text maps, one per stored row."""
    return scan_documents(_raw(spark, tables_dir).read("company_historical_stocks")).select("data_map")


def unnest_price_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ticker key of every document: (doc_row, date_text, ticker, cell)."""
    return _unnest(S.document_rows(_raw(spark, tables_dir).read("company_historical_stocks")))


def valid_price_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed cells with a parseable date, a ticker of 2+ characters and 4+ parts."""
    return _valid(unnest_price_documents(spark, tables_dir))


def split_packed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed OHLCV per valid cell with the UTC trade day and the clean ticker."""
    return _split(valid_price_cells(spark, tables_dir)).select(
        "doc_row", "ticker", "trade_date", "open", "high", "low", "close", "volume"
    )


# --------------------------------------------------------------------- stars


def company_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_company_info built from the company profiles."""
    return S.company_star(_raw(spark, tables_dir).read_ordered("company_info")).fact_table()


def match_reviews_to_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer reviews joined to listed companies by the asymmetric name keys."""
    raw = _raw(spark, tables_dir)
    companies = S.company_star(raw.read_ordered("company_info")).fact
    return _match(raw.read("company_reviews"), companies)


def review_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_company_reviews built from reviews matched to the company fact."""
    raw = _raw(spark, tables_dir)
    companies = S.company_star(raw.read_ordered("company_info")).fact
    return S.review_star(raw.read_ordered("company_reviews"), companies).fact_table()


def risk_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_company_risk built from the ESG risk feed."""
    return S.risk_star(_raw(spark, tables_dir).read_ordered("company_risk_analysis")).fact_table()


def price_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_stock_prices with symbol and date resolved."""
    return S.price_star(_raw(spark, tables_dir).read_ordered("company_stocks")).resolved()


def history_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_historical_stocks with ticker and date_only resolved."""
    return S.history_star(_raw(spark, tables_dir).read("company_historical_stocks")).resolved()


def index_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark index as a flat daily series."""
    return S.index_clean(_raw(spark, tables_dir).read_ordered("company_index")).select(*S.INDEX_COLUMNS)


def build_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_date of the price star: observed dates in first-seen order with calendar parts."""
    return S.price_star(_raw(spark, tables_dir).read_ordered("company_stocks")).dimensions["dim_date"]


def build_trade_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_stock_date of the historical star: observed UTC trade days."""
    return S.history_star(_raw(spark, tables_dir).read("company_historical_stocks")).dimensions["dim_stock_date"]


def _all_stars(spark: SparkSession, tables_dir: str) -> list[S.Star]:
    return list(jobs.build_stars(_raw(spark, tables_dir)).values())


def _written_stars(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return jobs.written_stars(_raw(spark, tables_dir), TableStore(spark, scratch_folder(spark, "checks")))


def build_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of the thirteen text dimensions: (dimension, id, value)."""
    stars = jobs.build_stars(_raw(spark, tables_dir))
    text_dims = {
        "company": ["dim_sector", "dim_industry", "dim_location", "dim_exchange"],
        "reviews": ["dim_review_industry", "dim_headquarters", "dim_ceo_approval"],
        "risk": ["dim_sector_risk", "dim_industry_risk", "dim_esg_level", "dim_controversy_level"],
        "prices": ["dim_symbol"],
        "history": ["dim_stock_ticker"],
    }
    frames = []
    for star, names in text_dims.items():
        for name in names:
            dim = stars[star].dimensions[name]
            frames.append(dim.select(F.lit(name).alias("dimension"), F.col(dim.columns[0]).alias("id"),
                                     F.col(dim.columns[1]).alias("value")))
    return _union(frames)


def primary_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key violations of every fact and dimension of the five stars, which are written once for it."""
    return checks.primary_key_checks(_all_stars(spark, tables_dir), _written_stars(spark, tables_dir))


def foreign_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key orphans of the five stars, which are written once for it."""
    return checks.foreign_key_checks(_all_stars(spark, tables_dir), _written_stars(spark, tables_dir))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows extracted and kept by every silver build."""
    raw = _raw(spark, tables_dir)
    index_raw = raw.read("company_index")
    return checks.stage_counts(_all_stars(spark, tables_dir), index_raw, S.index_clean(raw.read_ordered("company_index")))


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the silver builds drop, written to a quarantine table and counted by reason."""
    return rejects.silver_rejects(_raw(spark, tables_dir), TableStore(spark, scratch_folder(spark, "rejects")))


def lost_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that strict parsing turns into missing values, and how often."""
    return rejects.lost_values(_raw(spark, tables_dir))


def header_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver column name of every raw header of the five flat feeds."""
    raw = _raw(spark, tables_dir)
    rows = [(t, c, silver_header(t, c)) for t in RAW_FEEDS for c in raw.read(t).columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, silver_name string")


def star_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, check and publish each star into a fresh store; one row per table."""
    store = TableStore(spark, scratch_folder(spark, "silver"))
    return jobs.star_publish(spark, _raw(spark, tables_dir), store)


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish all silver outputs into a fresh store; one row per table."""
    store = TableStore(spark, scratch_folder(spark, "silver"))
    return jobs.silver_refresh(spark, _raw(spark, tables_dir), store)


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver refresh, then every report output written from that run; (report, rows)."""
    raw = _raw(spark, tables_dir)
    root = scratch_folder(spark, "reports")
    return jobs.report_refresh(
        spark, raw, raw.read("index_members"), raw.read("headlines"),
        TableStore(spark, f"{root}/silver"), TableStore(spark, f"{root}/reports"),
    )


# --------------------------------------------------------------- price views


def latest_bar_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per (symbol, date), the latest delivery winning."""
    return V.latest_bars(_silver(spark, tables_dir)).select(
        "symbol", "date", "open", "high", "low", "close", "adj_close", "volume"
    )


def company_value_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly high, low and percent return per symbol."""
    return V.company_value_year(_silver(spark, tables_dir))


def benchmark_return_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly percent return of the benchmark index."""
    return V.benchmark_return_year(_silver(spark, tables_dir))


def excess_return_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's yearly return minus the benchmark's return for that year."""
    return V.excess_return_year(_silver(spark, tables_dir))


def yearly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the benchmark and every symbol fluctuated in each year."""
    return V.yearly_volatility(_silver(spark, tables_dir))


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On how many days the historical and the daily feed agree, per symbol."""
    return V.reconcile_summary(_silver(spark, tables_dir))


def return_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth or decline label of every yearly return."""
    return company_value_year(spark, tables_dir).select(
        "symbol", "year", fn.return_direction(F.col("annual_return")).alias("direction")
    )


def top5_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five symbols with the highest annual return per year."""
    return V.top5_symbols(company_value_year(spark, tables_dir))


def top5_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five industries with the highest mean annual return per year."""
    silver = _silver(spark, tables_dir)
    return V.top5_industries(V.company_value_year(silver), V.company_overview(silver))


def top5_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five sectors with the highest mean annual return per year."""
    silver = _silver(spark, tables_dir)
    return V.top5_sectors(V.company_value_year(silver), V.company_overview(silver))


def price_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLC panel of index members plus the benchmark from 2020-01-01."""
    return _inputs(spark, tables_dir).universe()


def priced_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index members (minus exclusions) that have closing prices."""
    return _inputs(spark, tables_dir).priced()


def index_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark level by date, ascending."""
    return P.index_series(P.benchmark_closes(_silver(spark, tables_dir).index))


def close_matrix(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Date-by-symbol close matrix of the chosen ``symbols``, in their order.

    Without a choice: the five priced symbols with the highest return in their
    latest year, and the benchmark."""
    inputs = _inputs(spark, tables_dir)
    if symbols is None:
        latest = inputs.value_year().groupBy("symbol").agg(F.max_by("annual_return", "year").alias("annual_return"))
        leaders = latest.join(inputs.priced(), "symbol", "left_semi").orderBy(F.desc_nulls_last("annual_return"), "symbol")
        symbols = [r.symbol for r in leaders.limit(5).collect()] + [P.BENCHMARK]
    return P.close_matrix(inputs.universe(), symbols)


def _aligned_symbols(inputs: ReportInputs) -> tuple[DataFrame, int]:
    """Priced symbols plus the benchmark, and how many they are (one small count)."""
    priced = inputs.priced()
    bench = priced.sparkSession.createDataFrame([(P.BENCHMARK,)], "symbol string")
    symbols = priced.unionByName(bench)
    return symbols, priced.count() + 1


def aligned_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which every priced symbol and the benchmark have a close."""
    inputs = _inputs(spark, tables_dir)
    symbols, n = _aligned_symbols(inputs)
    return P.aligned_dates(inputs.universe(), symbols, n)


def trailing_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last 252 closes per panel symbol."""
    return P.trailing_closes(price_universe(spark, tables_dir))


def recent_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last 30 OHLC bars per panel symbol."""
    return P.recent_ohlc(price_universe(spark, tables_dir))


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-close trend per panel symbol."""
    return _inputs(spark, tables_dir).trend()


def price_trend_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-close trend on the strictly aligned panel, for every priced symbol and the benchmark."""
    inputs = _inputs(spark, tables_dir)
    universe = inputs.universe()
    symbols, n = _aligned_symbols(inputs)
    dates = P.aligned_dates(universe, symbols, n)
    closes = universe.join(dates, "date", "left_semi")
    return P.price_trend(closes, symbols, inputs.trend_window, inputs.trend_threshold)


def ohlc_complete_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel symbols with open, high, low and close data."""
    return P.ohlc_complete_symbols(price_universe(spark, tables_dir))


def history_vs_daily_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes of the packed historical feed beside the daily bars, per (symbol, date)."""
    return V.history_vs_daily(_silver(spark, tables_dir))


# ------------------------------------------------------------- company views


def company_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company profiles with sector and industry names."""
    return V.company_overview(_silver(spark, tables_dir)).drop(ROW)


def symbol_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One company name per symbol, the last profile row winning."""
    fact = _silver(spark, tables_dir).company
    keyed = fact.withColumn("_sym", fn.symbol_key(F.col("symbol"))).where(F.col("_sym").isNotNull())
    return keyed.groupBy(F.col("_sym").alias("symbol")).agg(F.max_by("company_name", ROW).alias("company_name"))


def company_review_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review rating per listed company name."""
    return V.company_review_rating(_silver(spark, tables_dir))


def rating_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating band of every company's mean review rating."""
    return company_review_rating(spark, tables_dir).withColumn("rating_band", fn.rating_band(F.col("rating")))


def company_risk_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ESG risk score per symbol."""
    return V.company_risk_lookup(_silver(spark, tables_dir))


def esg_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ESG band of every symbol's risk score."""
    return company_risk_lookup(spark, tables_dir).withColumn("esg_band", fn.esg_band(F.col("esg_risk_score")))


def company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile record per company symbol."""
    return V.company_profile(_silver(spark, tables_dir))


def eligible_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with complete data for the company pages, ordered."""
    return _inputs(spark, tables_dir).eligible()


def employer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How employees judge each listed company, beside all reviewed employers."""
    return employers.employer_scores(_raw(spark, tables_dir).read("company_reviews"), _silver(spark, tables_dir).company)


# ------------------------------------------------------------------- reports


def eligibility_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requirement of the report pages that a company fails."""
    return reports.eligibility_gaps(_inputs(spark, tables_dir))


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest year's top five symbols, industries and sectors."""
    return reports.market_report(_inputs(spark, tables_dir))


def top_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top industry's share of the positive top-five return total."""
    return reports.industry_share(market_report(spark, tables_dir))


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base recommendation for every company-profile symbol."""
    return reports.recommendations(_inputs(spark, tables_dir))


def stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company page rows for every eligible symbol."""
    return reports.stock_report(_inputs(spark, tables_dir))


def format_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display texts of the company page for every eligible symbol."""
    return reports.stock_report_texts(stock_report(spark, tables_dir))


def sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live page rows for every eligible symbol."""
    return reports.sentiment_report(_inputs(spark, tables_dir))


# ----------------------------------------------------------- scalar functions


def to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict numeric value of every distinct price and volume text."""
    bars = _raw(spark, tables_dir).read("company_stocks")
    texts = _distinct_texts([bars.select(F.col(c).alias("text")) for c in S.PRICE_MEASURES])
    return texts.select("text", fn.to_number(F.col("text")).alias("value"))


def to_int_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number value of every distinct employees and founded text, plus null."""
    info = _raw(spark, tables_dir).read("company_info")
    texts = _union([info.select(F.col(c).alias("text")) for c in ("employees", "founded")])
    texts = texts.where(F.col("text").isNotNull()).unionByName(spark.createDataFrame([(None,)], "text string")).distinct()
    return texts.select("text", fn.to_int_or_zero(F.col("text")).alias("value"))


def to_number_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient numeric value of ratings, approvals, percentiles and ESG scores."""
    raw = _raw(spark, tables_dir)
    rev, risk = raw.read("company_reviews"), raw.read("company_risk_analysis")
    texts = _distinct_texts(
        [rev.select(F.col(c).alias("text")) for c in ("ceo_approval", "rating")]
        + [risk.select(F.col(c).alias("text")) for c in ("esg_risk_percentile", "total_esg_risk_score")]
    )
    return texts.select("text", fn.to_number_lenient(F.col("text")).alias("value"))


def to_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date of every distinct daily date text."""
    raw = _raw(spark, tables_dir)
    texts = _distinct_texts([raw.read(t).select(F.col("date").alias("text")) for t in ("company_stocks", "company_index")])
    return texts.select("text", fn.to_day(F.col("text")).alias("value"))


def to_utc_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC-midnight day of every distinct document Date value."""
    docs = history_json_scan(spark, tables_dir)
    texts = _distinct_texts([docs.select(F.col("data_map").getItem("Date").alias("text"))])
    return texts.select("text", fn.to_utc_day(F.col("text")).alias("value"))


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-cased form of every distinct stripped category and name text."""
    raw = _raw(spark, tables_dir)
    sources = {
        "company_info": ["sector", "industry", "location", "exchange"],
        "company_reviews": ["name", "headquarters"],
        "company_risk_analysis": ["sector", "industry", "esg_risk_level", "controversy_level"],
    }
    texts = _distinct_texts(
        [raw.read(t).select(fn.strip_text(F.col(c)).alias("text")) for t, cols in sources.items() for c in cols]
    )
    return texts.select("text", fn.title_case(F.col("text")).alias("value"))


def symbol_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical key of every distinct symbol text."""
    raw = _raw(spark, tables_dir)
    tables = ["company_stocks", "company_risk_analysis", "index_members", "headlines"]
    texts = _distinct_texts([raw.read(t).select(F.col("symbol").alias("text")) for t in tables])
    return texts.select("text", fn.symbol_key(F.col("text")).alias("value"))


def review_null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped review count and interview texts, with 'nan'/'none' as null."""
    rev = _raw(spark, tables_dir).read("company_reviews")
    cols = ["reviews", "ceo_count", "interview_count", "salary", "locations", "roles", "employees",
            "interview_difficulty", "interview_duration"]
    texts = _distinct_texts([rev.select(F.col(c).alias("text")) for c in cols])
    return texts.select("text", fn.null_sentinels(F.col("text")).alias("value"))


def name_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review and company name keys of every distinct name."""
    raw = _raw(spark, tables_dir)
    info = raw.read("company_info")
    review = _distinct_texts([raw.read("company_reviews").select(F.col("name").alias("text"))])
    company = _distinct_texts([info.select(F.col(c).alias("text")) for c in ("shortname", "company_name")])
    return review.select(F.lit("review").alias("side"), "text", fn.review_name_key(F.col("text")).alias("name_key")).unionByName(
        company.select(F.lit("company").alias("side"), "text", fn.company_name_key(F.col("text")).alias("name_key"))
    )
