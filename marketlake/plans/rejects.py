"""Rows that the silver builds drop, kept aside with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.parsing import null_missing, to_day, to_number
from marketlake.operators.columns import first_missing
from marketlake.operators.documents import cell_fault, unnest_price_documents
from marketlake.plans import silver as S
from marketlake.sources.tables import TableStore

QUARANTINE = "rejected_rows"


def _with_source(rows: DataFrame) -> DataFrame:
    """Add ``_source``: all values of a row as text, by column name, untouched by the cleaning."""
    pairs = [x for c in rows.columns for x in (F.lit(c), F.col(f"`{c}`").cast("string"))]
    return rows.withColumn("_source", F.create_map(*pairs))


def _set_aside(job: str, typed: DataFrame, reason: Column) -> DataFrame:
    found = typed.select(F.lit(job).alias("job"), reason.alias("reason"), F.col("_source").alias("row_values"))
    return found.where("reason is not null")


def rejected_rows(raw) -> DataFrame:
    """(job, reason, row_values) for every row that a silver build reads but doesn't keep, repeated rows each time.

    The reason is the first required value that a row lacks after cleaning.  Each
    raw table is read and typed once.  The company build keeps every row."""
    companies = S.clean_company_rows(raw.read_ordered("company_info"))
    prices = S.typed_price_rows(_with_source(raw.read("company_stocks")))
    index = S.typed_index_rows(_with_source(raw.read("company_index")))
    reviews = S.typed_review_rows(_with_source(S.matched_reviews(raw.read("company_reviews"), companies)))
    risk = S.typed_risk_rows(_with_source(raw.read("company_risk_analysis")))
    cells = _with_source(unnest_price_documents(S.document_rows(raw.read("company_historical_stocks"))))
    parts = [
        _set_aside("price_star", prices, first_missing(prices, S.PRICE_REQUIRED)),
        _set_aside("index_clean", index, first_missing(index, S.INDEX_REQUIRED)),
        _set_aside("review_star", reviews, first_missing(reviews, S.REVIEW_REQUIRED)),
        _set_aside("risk_star", risk, first_missing(risk, S.RISK_REQUIRED, empty_is_missing=True)),
        _set_aside("history_star", cells, cell_fault()),
    ]
    return reduce(DataFrame.unionByName, parts)


#: Text columns that the builds read as dates or numbers.
PARSED = {
    "company_stocks": ["date", *S.PRICE_MEASURES],
    "company_index": S.INDEX_COLUMNS,
    "company_info": ["id", "founded", "employees", "marketcap"],
    "company_reviews": ["rating"],
    "company_risk_analysis": [
        "full_time_employees",
        "total_esg_risk_score",
        "environment_risk_score",
        "governance_risk_score",
        "social_risk_score",
        "controversy_score",
        "esg_risk_percentile",
    ],
}


def lost_values(raw) -> DataFrame:
    """(table_name, column_name, text, rows): texts that look like a value but are read as missing, and how often they occur.

    Texts that stand for a missing value aren't lost.  Each table is read once."""

    def lost(column: str) -> Column:
        text = F.col(column)
        value = to_day(text) if column == "date" else to_number(text)
        return F.struct(F.lit(column).alias("column_name"), F.when(value.isNull(), null_missing(text)).alias("text"))

    parts = [
        raw.read(table).select(F.lit(table).alias("table_name"), F.inline(F.array(*map(lost, columns)))).where("text is not null")
        for table, columns in PARSED.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name", "text").agg(F.count("*").alias("rows"))


def silver_rejects(raw, store: TableStore) -> DataFrame:
    """Write all rejected rows to the table ``rejected_rows`` and count them: (job, reason, rows)."""
    store.publish({QUARANTINE: rejected_rows(raw)}, group="rejects")
    return store.read(QUARANTINE).groupBy("job", "reason").agg(F.count("*").alias("rows"))
