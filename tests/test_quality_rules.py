"""Quality checks and dimensions on small rows built by each test.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from stockflow.plans import dimensions, quality

D = dt.date
LINEAGE = "landing_path string, landed_at timestamp_ntz"


def _loads(spark, rows):
    return spark.createDataFrame(rows, f"order_id string, {LINEAGE}")


def test_load_completeness_marks_missing_and_short_days(spark):
    t = dt.datetime(2025, 1, 1, 3)
    orders = _loads(spark, [("a", "orders/2025/01/01/x.csv", t), ("b", "orders/2025/01/01/y.csv", t),
                            ("c", "orders/2025/01/03/x.csv", t),
                            ("d", "orders/2024/12/31/x.csv", t)])
    out = quality.load_completeness(spark, {"orders": orders}, D(2025, 1, 1), D(2025, 1, 3),
                                    min_rows=2)
    got = sorted((r.landing_date, r.row_count, r.status) for r in out.collect())
    assert got == [(D(2025, 1, 1), 2, "OK"), (D(2025, 1, 2), 0, "MISSING"),
                   (D(2025, 1, 3), 1, "SHORT")]


def test_late_load_report_lists_files_a_day_or_more_late(spark):
    orders = _loads(spark, [
        ("a", "orders/2025/01/01/x.csv", dt.datetime(2025, 1, 1, 23, 59)),
        ("b", "orders/2025/01/01/late.csv", dt.datetime(2025, 1, 2, 0, 1)),
        ("c", "orders/2025/01/01/late.csv", dt.datetime(2025, 1, 2, 0, 1)),
        ("d", "orders/2025/01/05/later.csv", dt.datetime(2025, 2, 5, 1, 0))])
    got = sorted((r.feed, r.landing_path, r.lag_days, r.row_count)
                 for r in quality.late_load_report({"orders": orders}).collect())
    assert got == [("orders", "orders/2025/01/01/late.csv", 1, 2),
                   ("orders", "orders/2025/01/05/later.csv", 31, 1)]


def test_store_versions_order_ties_and_skip_undated_rows(spark):
    rows = [("ST-1", "B", "C", "R", "Market", "2020-01-01", "SUP-1"),
            ("ST-1", "A", "C", "R", "Market", "2020-01-01", "SUP-1"),
            ("ST-1", "A", "C", "R", "Market", "2020-01-01", "SUP-1"),
            ("ST-1", "A", "C", "R", "Express", "2021-06-01", "SUP-2"),
            ("ST-1", "Z", "C", "R", "Depot", None, "SUP-3")]
    raw = spark.createDataFrame(rows, "store_id string, store_name string, city string, "
                                      "region string, format string, opened_date string, "
                                      "primary_supplier string")
    got = sorted((r.version, r.store_name, r.format, r.valid_from, r.valid_to, r.is_current)
                 for r in dimensions.store_versions(raw).collect())
    assert got == [(1, "B", "Market", D(2020, 1, 1), D(2020, 1, 1), False),
                   (2, "A", "Market", D(2020, 1, 1), D(2021, 6, 1), False),
                   (3, "A", "Express", D(2021, 6, 1), None, True)]


def test_constant_column_profile_counts_nulls_apart(spark):
    products = spark.createDataFrame(
        [("SKU-1", "n1", "c", "1", "5", "unit"), ("SKU-2", "n2", "c", "2", None, "unit"),
         ("SKU-2", "n2", None, "2", None, "unit")],
        "sku_id string, product_name string, category string, unit_cost string, "
        "shelf_life_days string, uom string")
    got = {r.column_name: (r.distinct_count, r.null_count, r.is_constant)
           for r in quality.constant_column_profile({"products": products}).collect()}
    assert got == {"sku_id": (2, 0, False), "product_name": (2, 0, False),
                   "category": (1, 1, True), "unit_cost": (2, 0, False),
                   "shelf_life_days": (1, 2, True), "uom": (1, 0, True)}


def test_order_status_transitions_collapse_repeats(spark):
    from stockflow.plans.orders import order_status_transitions
    t1, t2, t3 = (dt.datetime(2025, 1, d, 3) for d in (1, 3, 5))
    rows = ([("o1", "Pending", "orders/2025/01/01/a.csv", t1)] * 500
            + [("o1", "Delivered", "orders/2025/01/03/a.csv", t2)] * 3
            + [("o2", "Pending", "orders/2025/01/01/a.csv", t1),
               ("o2", None, "orders/2025/01/03/a.csv", t2),
               ("o2", "Cancelled", "orders/2025/01/05/a.csv", t3),
               ("o3", "Pending", "orders/2025/01/01/a.csv", t1),
               ("o3", "Pending", "orders/2025/01/03/a.csv", t2)])
    raw = spark.createDataFrame(rows, f"order_id string, status string, {LINEAGE}")
    got = sorted(((r.from_status or ""), (r.to_status or ""), r.transition_count, r.order_count)
                 for r in order_status_transitions(raw).collect())
    assert got == [("", "Cancelled", 1, 1), ("Pending", "", 1, 1), ("Pending", "Delivered", 1, 1)]
