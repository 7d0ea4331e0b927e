"""Column-level frame operators: header normalisation, renames, projections, row filters."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.functions.parsing import MISSING_ARRAY_SQL

# Whole-name renames of the company-profile feed.
INFO_RENAMES = {"company_ticker": "symbol", "id": "company_id"}

# Raw benchmark headers read as the index level.
INDEX_LEVEL_HEADERS = ["S&P 500", "S&P500"]

# Substring renames of the ESG risk feed, applied in this order.
ESG_RENAMES = [
    ("total_esg_risk_score", "esg_risk_score"),
    ("environment_risk_score", "env_risk_score"),
    ("governance_risk_score", "gov_risk_score"),
    ("social_risk_score", "soc_risk_score"),
    ("esg_risk_percentile", "esg_percentile"),
    ("esg_risk_level", "esg_level"),
]


def default_header(name: str) -> str:
    """Default style: lower-case, space to '_', drop '.', '-' to '_'."""
    return name.lower().replace(" ", "_").replace(".", "").replace("-", "_")


def index_header(name: str) -> str:
    """Benchmark style: the level header becomes sp500_index; then lower-case,
    space, '-' and '.' to '_', and '&' dropped."""
    if name in INDEX_LEVEL_HEADERS:
        name = "sp500_index"
    return name.lower().replace(" ", "_").replace("-", "_").replace(".", "_").replace("&", "")


def silver_header(table: str, name: str) -> str:
    """Silver column name of raw header ``name`` of feed ``table``."""
    if table == "company_index":
        return index_header(name)
    out = default_header(name)
    if table == "company_info":
        out = INFO_RENAMES.get(out, out)
    elif table == "company_risk_analysis":
        for old, new in ESG_RENAMES:
            out = out.replace(old, new)
    return out


def normalize_headers(df: DataFrame, table: str) -> DataFrame:
    """Rename every column of raw feed ``table`` to its silver name (helper columns, which begin with an underscore, stay)."""
    return df.select(*[F.col(f"`{c}`").alias(c if c.startswith("_") else silver_header(table, c)) for c in df.columns])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_missing_text(df: DataFrame, keep: tuple[str, ...] = ("_row",)) -> DataFrame:
    """Null every whole text value that is a standard missing token.

    Written as one SQL projection, so it is a single call however wide the table."""
    exprs = []
    for field in df.schema.fields:
        q = _quote(field.name)
        if field.name not in keep and field.dataType.simpleString() == "string":
            exprs.append(f"CASE WHEN array_contains({MISSING_ARRAY_SQL}, {q}) THEN NULL ELSE {q} END AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)


def select_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project the listed columns in order, skipping absent ones."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def is_missing(df: DataFrame, column: str, empty_is_missing: bool = False) -> Column:
    """Whether a value is null (or, optionally, the empty text)."""
    c = F.col(column)
    if empty_is_missing and isinstance(df.schema[column].dataType, StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def drop_incomplete(df: DataFrame, required: list[str], empty_is_missing: bool = False) -> DataFrame:
    """Drop rows missing any required value (optionally treating '' as missing)."""
    return df.where(~reduce(or_, [is_missing(df, c, empty_is_missing) for c in required]))


def first_missing(df: DataFrame, required: list[str], empty_is_missing: bool = False) -> Column:
    """The first of the ``required`` columns that a row lacks, or null: why ``drop_incomplete`` drops it."""
    return F.coalesce(*[F.when(is_missing(df, c, empty_is_missing), c) for c in required])
