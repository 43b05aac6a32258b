"""Open orders, purchase proposals and received units on built rows, and over the test tables."""

from __future__ import annotations

import datetime as dt

from stockflow import jobs
from stockflow.plans import purchasing

DAY = dt.date(2025, 5, 1)
CURRENT = ("order_id string, store_id string, sku_id string, supplier_id string, "
           "quantity_ordered long, unit_cost double, expected_delivery_date date, status string")
LINKS = "delivery_id string, order_id string"


def _order(number, units=10, expected=DAY, status="Pending"):
    return (f"ORD-{number}", "ST-1", "SKU-1", "SUP-1", units, 2.5, expected, status)


def test_overdue_orders(spark):
    current = spark.createDataFrame(
        [_order(1), _order(2, status=None), _order(3, status=" delivered\t"), _order(4),
         _order(5, expected=None), _order(6, expected=dt.date(2025, 5, 4)), _order(7, None)], CURRENT)
    named = spark.createDataFrame([("DEL-1", "ORD-4"), ("DEL-2", None)], LINKS)
    found = purchasing.overdue_orders(current, named, dt.date(2025, 5, 4)).collect()
    assert {(r.order_id, r.days_overdue, r.open_value) for r in found} == {
        ("ORD-1", 3, 25.0), ("ORD-2", 3, 25.0), ("ORD-7", 3, None)}


def test_recounts_replace_and_split_deliveries_add_up(spark):
    current = spark.createDataFrame([_order(1, 10), _order(2, 30), _order(3, -5)], CURRENT)
    named = spark.createDataFrame(
        [("DEL-1", "ORD-1"), ("DEL-1", "ORD-1"), ("DEL-2", "ORD-1"), ("DEL-3", "ORD-2")], LINKS)
    early, late = "receipts/2025/05/01/a.csv", "receipts/2025/05/02/a.csv"
    receipts = spark.createDataFrame(
        [("DEL-1", "9", early, DAY), ("DEL-1", "4", late, DAY), ("DEL-1", "4", late, DAY),
         ("DEL-2", "5", early, DAY), ("DEL-3", None, early, DAY), (None, "7", early, DAY)],
        "delivery_id string, quantity_received string, landing_path string, landed_at date")
    row, = purchasing.unit_fill_rate(current, named, receipts).collect()
    assert tuple(row) == ("ST-1", 2, 40, 9, 9 / 40)


def test_purchase_proposal_counts_open_orders(spark, tables_dir):
    found = jobs.purchase_proposal(spark, tables_dir).toPandas()
    assert len(found) and not found.duplicated(["store_id", "sku_id"]).any()
    stock = found["quantity_on_hand"] + found["units_on_order"]
    assert (found["proposed_units"] == found["reorder_level"] - stock).all()
    assert (found["proposed_units"] > 0).all() and (found["units_on_order"] > 0).any()
    short = jobs.reorder_list(spark, tables_dir).where("shortfall > 0").toPandas()
    assert set(zip(found.store_id, found.sku_id)) <= set(zip(short.store_id, short.sku_id))
