"""Plan checks: native expressions only, pushed-down scans, no single-task windows over facts."""

from __future__ import annotations

import pytest

from marketlake import queries
from marketlake.plans import checks, jobs
from marketlake.sources.tables import ParquetFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stock_report", "sentiment_report", "price_star", "history_star", "market_report"])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["latest_bar_per_day", "company_value_year", "price_trend", "trailing_closes"])
def test_no_single_partition_exchange(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan


def test_close_matrix_of_chosen_symbols(spark, data_dir):
    matrix = queries.close_matrix(spark, f"{data_dir}/sf0.001", ["S&P 500"])
    assert matrix.columns == ["date", "S&P 500"] and matrix.count() > 0
    leaders = queries.close_matrix(spark, f"{data_dir}/sf0.001")
    assert len(leaders.columns) == 7 and leaders.columns[-1] == "S&P 500"


def test_key_checks_of_written_stars_equal_those_of_built_ones(spark, data_dir):
    stars = list(jobs.build_stars(ParquetFolder(spark, f"{data_dir}/odd")).values())
    for name in ("primary_key_checks", "foreign_key_checks"):
        built = getattr(checks, name)(stars)
        assert sorted(map(tuple, getattr(queries, name)(spark, f"{data_dir}/odd").collect())) == sorted(map(tuple, built.collect()))
