"""Approximate reports against exact brute-force counts, and the feed readers.

Files written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from stockflow import jobs
from stockflow.plans import fill_rate, quality, suppliers
from stockflow.schemas import RAW_COLUMNS
from stockflow.sources import landing
from tests.compare import duckdb_rows


def test_approx_fill_rate_within_five_percent(spark, tables_dir):
    approx = {r.store_id: r for r in jobs.approx_store_fill_rate(spark, tables_dir).collect()}
    exact = {r.store_id: r for r in jobs.store_fill_rate_ratio(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for store, e in exact.items():
        a = approx[store]
        for col in ("order_count", "delivered_order_count"):
            want, got = getattr(e, col), getattr(a, col)
            if want < 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want
        if e.fill_rate is not None:
            assert abs(a.fill_rate - e.fill_rate) <= 0.1


@pytest.mark.parametrize("n", [1, 2, 7, 50, 99])
def test_sketch_counts_are_exact_for_small_groups(spark, n):
    df = spark.createDataFrame([(f"ORD-{i}", "S", "Delivered") for i in range(n)] * 2,
                               "order_id string, store_id string, status string")
    r = fill_rate.approx_store_fill_rate(df).first()
    assert (r.order_count, r.delivered_order_count, r.fill_rate) == (n, n, 1.0)


def test_approx_key_cardinality_within_five_percent(spark, tables_dir):
    exact = {r.table_name: r for r in jobs.raw_key_uniqueness(spark, tables_dir).collect()}
    for r in jobs.approx_feed_key_cardinality(spark, tables_dir).collect():
        e = exact[r.table_name]
        assert r.row_count == e.row_count and r.key_column == e.key_column
        assert abs(r.approx_distinct_key_count - e.distinct_key_count) <= \
            0.05 * e.distinct_key_count


def test_lead_time_percentiles_rank_tolerance(spark, tables_dir):
    from stockflow.operators.refine_sql import REFINED_CTES_SQL
    _, rows = duckdb_rows(tables_dir, f"""
        WITH {REFINED_CTES_SQL}
        SELECT DISTINCT o.supplier_id, d.delivery_id, o.order_date_refined,
               d.actual_delivery_date,
               datediff('day', o.order_date_refined, d.actual_delivery_date) AS lead
        FROM refined_orders o JOIN refined_deliveries d ON o.order_id = d.order_id
        WHERE o.order_date_refined IS NOT NULL AND d.actual_delivery_date IS NOT NULL""")
    leads: dict = {}
    for supplier, *_rest, lead in rows:
        leads.setdefault(supplier, []).append(lead)
    got = {r.supplier_id: r for r in jobs.lead_time_percentiles(spark, tables_dir).collect()}
    assert set(got) == set(leads)
    for supplier, values in leads.items():
        values.sort()
        n = len(values)
        r = got[supplier]
        assert r.pair_count == n
        tol = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, r.p50_lead_days), (0.9, r.p90_lead_days)):
            exact_rank = math.ceil(p * n)  # 1-based rank of the exact quantile
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (supplier, p, v)
            assert min(abs(k - exact_rank) for k in ranks) <= tol, (supplier, p, v)


def test_alternate_formats_give_the_same_rows(spark, tables_dir):
    root = tempfile.mkdtemp()
    rows = spark.read.parquet(f"{tables_dir}/raw_inventory.parquet").select(
        *RAW_COLUMNS["inventory"])
    expected = sorted(map(tuple, rows.collect()), key=str)
    for fmt in ("json", "parquet", "orc"):
        rows.write.format(fmt).save(f"{root}/{fmt}")
        got = landing.alternate_format_scan(spark, f"{root}/{fmt}", fmt, "inventory")
        assert got.dtypes == [(c, "string") for c in RAW_COLUMNS["inventory"]]
        assert sorted(map(tuple, got.collect()), key=str) == expected


def test_typed_parquet_feed_is_read_as_text(spark):
    root = tempfile.mkdtemp()
    spark.createDataFrame([("INV-1", 5, 3)], "inventory_id string, quantity_on_hand int, "
                          "reorder_level long").write.parquet(f"{root}/p")
    r = landing.alternate_format_scan(spark, f"{root}/p", "parquet", "inventory").first()
    assert (r.inventory_id, r.quantity_on_hand, r.reorder_level, r.store_id) == \
        ("INV-1", "5", "3", None)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_landing_keeps_text_and_malformed_lines(spark):
    root = tempfile.mkdtemp()
    header = ",".join(RAW_COLUMNS["products"])
    _write(f"{root}/products/2025/01/01/p.csv",
           f'{header}\nSKU-1,"Soap, 2 bars 100g",Home,"₱1,234.50",,unit\n'
           'SKU-2,Short line\n'
           'SKU-3,Long,Home,1.00,5,unit,extra\n'
           'SKU-4,"Say ""hi"" 5g",Home, 2.00 ,null,unit\n')
    tables = landing.land_raw_feeds(spark, root, "raw_test", f"{root}/_catalog")
    got = {r.sku_id: r for r in tables["products"].collect()}
    assert got["SKU-1"].product_name == "Soap, 2 bars 100g"
    assert got["SKU-1"].unit_cost == "₱1,234.50" and got["SKU-1"].shelf_life_days is None
    assert got["SKU-2"].product_name == "Short line" and got["SKU-2"].uom is None
    assert got["SKU-3"].uom == "unit"
    assert got["SKU-4"].product_name == 'Say "hi" 5g'
    assert got["SKU-4"].unit_cost == " 2.00 " and got["SKU-4"].shelf_life_days == "null"
    assert {r.landing_date for r in got.values()} == {dt.date(2025, 1, 1)}
    assert spark.table("raw_test.products").count() == 4


def test_dated_folder_scan_reads_one_day_only(spark):
    root = tempfile.mkdtemp()
    header = ",".join(RAW_COLUMNS["deliveries"])
    _write(f"{root}/deliveries/2025/06/15/a.csv", f"{header}\nDEL-1,ORD-1,2025-06-14,A,Late\n")
    _write(f"{root}/deliveries/2025/06/15/b.csv", f"{header}\n,DEL-2,ORD-2,2025-06-14,B\n")
    _write(f"{root}/deliveries/2025/06/16/a.csv", f"{header}\nDEL-3,ORD-3,2025-06-16,A,Late\n")
    rows = landing.dated_folder_scan(spark, root, "deliveries", dt.date(2025, 6, 15)).collect()
    assert sorted((r.delivery_id or "", r.order_id) for r in rows) == [("", "DEL-2"),
                                                                      ("DEL-1", "ORD-1")]
    assert {r.landing_date for r in rows} == {dt.date(2025, 6, 15)}
    empty = landing.dated_folder_scan(spark, root, "deliveries", dt.date(2025, 6, 17))
    assert empty.count() == 0 and "landing_date" in empty.columns


def test_key_cardinality_sketch_precision_is_a_parameter(spark):
    df = spark.createDataFrame([("a",), ("b",)], "sku_id string")
    r = quality.approx_key_cardinality({"products": df}, lg_k=12).first()
    assert (r.row_count, r.approx_distinct_key_count) == (2, 2)


def test_supplier_lead_trend_months(spark):
    o = spark.createDataFrame([("o1", "P", dt.date(2025, 1, 30)), ("o2", "P", dt.date(2025, 2, 1))],
                              "order_id string, supplier_id string, order_date_refined date")
    d = spark.createDataFrame([("d1", "o1", dt.date(2025, 2, 2)), ("d2", "o2", dt.date(2025, 2, 9))],
                              "delivery_id string, order_id string, actual_delivery_date date")
    got = sorted((r.month, r.delivery_count, r.mean_lead_days, r.on_time_count)
                 for r in suppliers.supplier_lead_time_trend(o, d).collect())
    assert got == [(dt.date(2025, 1, 1), 1, 3.0, 1), (dt.date(2025, 2, 1), 1, 8.0, 0)]
