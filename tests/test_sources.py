"""Raw CSV loads, the wide price feed and the versioned table store."""

from __future__ import annotations

import json
import os

from marketlake.sources import TableStore
from marketlake.sources.documents import scan_documents
from marketlake.sources.tables import RUN


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_store_commits_groups_together(spark, workdir):
    store = TableStore(spark, f"{workdir}/store")
    a = spark.range(3).toDF("x")
    store.publish({"t1": a, "t2": a}, group="g", version="v1")
    store.write("t1", spark.range(5).toDF("x"), "v2")
    assert store.read("t1").count() == 3
    store.commit([("t1", "v2", 5)], RUN, "g")
    assert store.read("t1").count() == 3
    assert store.read("t1", RUN).count() == 5


def test_table_order_across_files(spark, workdir):
    from marketlake.sources import with_table_order

    # Three files written in name order; table order is files by name, then rows.
    for i, values in enumerate([[5, 3], [9], [1, 8, 2]]):
        spark.createDataFrame([(v,) for v in values], "v long").coalesce(1).write.parquet(f"{workdir}/t/part-{i}")
    df = spark.read.parquet(f"{workdir}/t/part-*")
    dense = [r.v for r in with_table_order(df, dense=True).orderBy("_row").collect()]
    assert dense == [5, 3, 9, 1, 8, 2]
    assert sorted(r._row for r in with_table_order(df, dense=True).collect()) == list(range(6))
    sparse = [r.v for r in with_table_order(df).orderBy("_row").collect()]
    assert sparse == [5, 3, 9, 1, 8, 2]


def test_tables_of_many_files_keep_their_order(spark, data_dir, workdir):
    from marketlake import queries

    names = ["company_info", "company_reviews", "company_historical_stocks", "company_stocks"]
    for name in names:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").coalesce(1).write.option("maxRecordsPerFile", 7 if name == "company_info" else 400).parquet(f"{workdir}/{name}.parquet")
    for query in (queries.company_star, queries.review_star, queries.symbol_name_map, queries.unnest_price_documents, queries.price_star):
        one, many = query(spark, f"{data_dir}/sf0.001"), query(spark, workdir)
        assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect())), query.__name__


def test_document_numbers_stay_as_written(spark):
    texts = {
        '{"a": 1.50, "b":1e2,"c" : -0.0}': {"a": "1.50", "b": "1e2", "c": "-0.0"},
        r'{"a": "x: 1.50, \": 2.0}", "2:3": 7}': {"a": 'x: 1.50, ": 2.0}', "2:3": "7"},
        '{"a": null, "b": "", "c": 10}': {"a": None, "b": "", "c": "10"},
        '{"a": 01}': None,
        '{"a": 1} x': None,
        "[1.50]": None,
        "{}": {},
        None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "data string")
    assert [r.data_map for r in scan_documents(rows).collect()] == list(texts.values())
