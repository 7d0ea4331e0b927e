"""Comparison of Spark query results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = [
    "company_stocks",
    "company_index",
    "company_info",
    "company_reviews",
    "company_risk_analysis",
    "company_historical_stocks",
    "index_members",
    "headlines",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append(("f", round(n[1], 6) if abs(n[1]) < 1e12 else n[1]))
        else:
            out.append((n[0], repr(n[1])))
    return tuple(out)


def _close(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        x, y = na[1], nb[1]
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if a is None or b is None:
        return a is None and b is None
    return na == nb


def compare(spark_cols: list[str], spark_rows: list[tuple], sql_cols: list[str], sql_rows: list[tuple],
            ordered: bool = False) -> list[str]:
    """Differences between two results (as multisets unless ``ordered``); empty when equal."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        return [f"columns differ: {spark_cols} vs {sql_cols}"]
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}")
    a = list(spark_rows) if ordered else sorted(spark_rows, key=_key)
    b = list(sql_rows) if ordered else sorted(sql_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(u, v) for u, v in zip(x, y)):
            problems.append(f"row {i} differs: spark {tuple(x)} vs sql {tuple(y)}")
            if len(problems) > 5:
                break
    return problems
