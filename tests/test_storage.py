"""The clustered orders table and the removal of replaced copies."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import clustering
from stockflow.plans.storage import TableStore


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clustered_orders_need_few_files(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = jobs.clustered_orders(spark, tables).collect()
    refined, stored = jobs.refine_orders(spark, tables), spark.table("refined.clustered_orders")
    assert stored.exceptAll(refined).isEmpty() and refined.exceptAll(stored).isEmpty()
    files = stored.groupBy(F.input_file_name().alias("f")).agg(
        F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("store_id", "sku_id")
                                   for f in (F.min, F.max)]).collect()
    assert len(files) >= 16 and 4 * max(f.n for f in files) <= sum(f.n for f in files)
    for column in ("store_id", "sku_id"):
        counts = Counter(r[0] for r in refined.select(column).collect() if r[0] is not None)
        got = {r.value: r for r in rows if r.column_name == column}
        assert {v: r.row_count for v, r in got.items()} == counts
        for value, row in got.items():
            hits = [f for f in files if f[f"min_{column}"] is not None
                    and f[f"min_{column}"] <= value <= f[f"max_{column}"]]
            assert (row.files_to_read, row.file_count) == (len(hits), len(files))
        assert 2 * sum(r.files_to_read for r in got.values()) <= len(files) * len(got)


def test_interleaved_bits(spark):
    rows = spark.createDataFrame([(0b1010, 0b0110), (15, 0), (0, 15)], "a int, b int")
    got = [r[0] for r in rows.select(clustering.interleaved(F.col("a"), F.col("b"))).collect()]
    assert got == [0b10011100, 0b10101010, 0b01010101]


def test_cleanup_leaves_one_copy(spark, tables_dir):
    rows = {r.table_name: r for r in jobs.unused_folder_cleanup(spark, tables_dir).collect()}
    assert set(rows) == {"deliveries", "inventory", "orders", "products", "stores"}
    for name, row in rows.items():
        refined = getattr(jobs, f"refine_{name}")(spark, tables_dir)
        assert row.row_count == refined.count() and row.unused_file_count == 0
        assert row.deleted_file_count > 0


def test_cleanup_keeps_what_is_young_or_used(spark):
    store = TableStore(spark, "cleanup_test")
    for n in (1, 2, 3):
        store.replace({"t": spark.range(n)})
    first, second, third = store.written["t"]
    spark.sql(f"CREATE TABLE cleanup_test.other USING parquet LOCATION '{first}'")
    assert store.remove_unused(min_age=3600) == {"t": 0} and store.unused_files("t") > 0
    assert spark.read.parquet(second).count() == 2
    assert store.remove_unused(min_age=0)["t"] > 0 and store.unused_files("t") == 0
    assert store.remove_unused(min_age=0) == {"t": 0}
    assert spark.table("cleanup_test.t").count() == 3 and spark.table("cleanup_test.other").count() == 1
    assert store.written["t"] == [first, third]
