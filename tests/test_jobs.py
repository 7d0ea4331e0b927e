"""Publishing stars as units, silver refresh reruns, and the report refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake import queries
from marketlake.plans import jobs
from marketlake.sources import ParquetFolder, TableStore
from marketlake.sources.tables import RUN


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_star_publish_follows_key_checks(spark, data_dir, workdir):
    tables = f"{data_dir}/sf0.001"
    store = TableStore(spark, f"{workdir}/silver")
    out = jobs.star_publish(spark, ParquetFolder(spark, tables), store).collect()
    assert len(out) == 20
    pk = {r.constraint: r.violations for r in queries.primary_key_checks(spark, tables).collect()}
    fk = {r.constraint: r.violations for r in queries.foreign_key_checks(spark, tables).collect()}
    assert len(pk) == 20 and len(fk) == 16
    for star in {r.star for r in out}:
        names = {r.table_name for r in out if r.star == star}
        bad = sum(v for c, v in {**pk, **fk}.items() if c.split(".")[0] in names)
        published = {r.published for r in out if r.star == star}
        assert published == {bad == 0}
        assert all(store.has(n) == (bad == 0) for n in names)
        assert all(store.has(n, RUN) for n in names)


def test_silver_refresh_rerun_is_identical(spark, data_dir, workdir):
    raw = ParquetFolder(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, f"{workdir}/silver")
    first = _rows(jobs.silver_refresh(spark, raw, store))
    tables_a = {n: _rows(store.read(n, RUN)) for n in store.versions(RUN)}
    second = _rows(jobs.silver_refresh(spark, raw, store))
    tables_b = {n: _rows(store.read(n, RUN)) for n in store.versions(RUN)}
    assert first == second and len(first) == 21
    assert tables_a == tables_b


def test_failed_star_keeps_previous_tables(spark, data_dir, workdir):
    raw = ParquetFolder(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, f"{workdir}/silver")
    good = jobs.publish_star(jobs.S.risk_star(raw.read_ordered("company_risk_analysis")), store, "v1")
    assert good.published
    before = _rows(store.read("fact_company_risk"))
    faulty = jobs.S.risk_star(raw.read_ordered("company_risk_analysis"))
    faulty.fact = faulty.fact.withColumn("risk_id", F.lit(1).cast("long"))  # made-up key fault
    outcome = jobs.publish_star(faulty, store, "v2")
    assert outcome.published is False
    assert store.versions()["fact_company_risk"][0] == "v1"
    assert _rows(store.read("fact_company_risk")) == before
    assert store.versions(RUN)["fact_company_risk"][0] == "v2"


def test_report_refresh_rows(spark, data_dir):
    out = {r.report: r.rows for r in queries.report_refresh(spark, f"{data_dir}/sf0.001").collect()}
    tables = f"{data_dir}/sf0.001"
    assert out["market_report"] == queries.market_report(spark, tables).count()
    assert out["stock_report"] == queries.stock_report(spark, tables).count()
    assert out["trailing_closes"] == queries.trailing_closes(spark, tables).count()


class _Raw:
    """Raw tables of which one can't be read, or is empty."""

    def __init__(self, folder, broken=None, empty=None):
        self.folder, self.broken, self.empty = folder, broken, empty

    def read(self, name):
        if name == self.broken:
            raise OSError(f"{name} can't be read")
        rows = self.folder.read(name)
        return rows.limit(0) if name == self.empty else rows

    def read_ordered(self, name):
        self.read(name)
        rows = self.folder.read_ordered(name)
        return rows.where("false") if name == self.empty else rows


def test_a_stopped_run_changes_nothing(spark, data_dir, workdir):
    raw = ParquetFolder(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, f"{workdir}/silver")
    jobs.silver_refresh(spark, raw, store, "v1")
    with pytest.raises(OSError):
        jobs.silver_refresh(spark, _Raw(raw, broken="company_index"), store, "v2")
    store.refresh()
    assert {v for v, _ in store.versions(RUN).values()} == {"v1"}


def test_an_empty_star_leaves_its_old_tables(spark, data_dir, workdir):
    raw = ParquetFolder(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, f"{workdir}/silver")
    jobs.silver_refresh(spark, raw, store, "v1")
    out = {r.table_name: r for r in jobs.silver_refresh(spark, _Raw(raw, empty="company_risk_analysis"), store, "v2").collect()}
    assert (out["fact_company_risk"].rows, out["fact_company_risk"].written) == (0, False)
    assert store.versions(RUN)["fact_company_risk"][0] == "v1" and store.read("fact_company_risk", RUN).count() > 0
    assert store.versions(RUN)["fact_company_info"][0] == "v2"


def test_replaced_inputs_give_new_results(spark, data_dir, workdir):
    bars = spark.read.parquet(f"{data_dir}/sf0.001/company_stocks.parquet")
    path = f"{workdir}/company_stocks.parquet"
    bars.limit(50).write.parquet(path)
    before = queries.price_star(spark, workdir).count()
    bars.write.mode("overwrite").parquet(path)
    assert queries.price_star(spark, workdir).count() > before
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
