"""Every query that has reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_rows
from marketlake import queries
from marketlake.queries.reference_sql import REFERENCE_SQL

ORDERED = {"index_series", "eligible_symbols"}
NAMES = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    df = getattr(queries, name)(spark, tables)
    rows = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(tables, REFERENCE_SQL[name])
    assert compare(df.columns, rows, cols, want, ordered=name in ORDERED) == []
