"""Spend classes, dashboard subtotals and stock transfers on built rows."""

from __future__ import annotations

import datetime as dt
import random

from stockflow.plans import spend, transfers

DAY = dt.date(2025, 5, 9)
CURRENT = ("order_id string, store_id string, sku_id string, quantity_ordered long, unit_cost double, "
           "order_date_refined date, status string")
STORES = "store_id string, region string"
PRODUCTS = "sku_id string, category string, unit_cost double"
LINKS = "delivery_id string, order_id string, delivery_status string"
STOCK = ("store_id string, sku_id string, inventory_id string, snapshot_date date, "
         "quantity_on_hand long, reorder_level long, last_updated timestamp")


def _order(number, sku, units, cost, status="Pending", store="ST-1", day=DAY):
    return f"ORD-{number}", store, sku, units, cost, day, status


def test_spend_classes(spark):
    current = spark.createDataFrame(
        [_order(1, "A", 8, 10.0), _order(2, "B", 1, 10.0), _order(3, "C", 1, 5.0), _order(4, "D", 1, 5.0),
         _order(5, "D", 9, 9.0, " cancelled"), _order(6, "D", -9, 9.0), _order(7, "E", 1, None),
         _order(8, None, 1, 99.0), _order(9, "F", 3, 0.0, None)], CURRENT)
    rows = spend.abc_sku_classes(current).orderBy("spend_rank").collect()
    assert [tuple(r) for r in rows] == [
        ("A", 80.0, 1, 0.8, "A"), ("B", 10.0, 2, 0.9, "B"), ("C", 5.0, 3, 0.95, "B"),
        ("D", 5.0, 4, 1.0, "C"), ("F", 0.0, 5, 1.0, "C")]
    free = spend.abc_sku_classes(current.where("sku_id = 'F'")).collect()
    assert [tuple(r) for r in free] == [("F", 0.0, 1, 1.0, "A")]
    assert spend.abc_sku_classes(current.limit(0)).count() == 0


def test_ranks_run_on_over_many_ranges(spark):
    rng = random.Random(5)
    costs = {f"SKU-{i}": float(rng.choice([1, 2, 3, rng.randrange(500)])) for i in range(3000)}
    current = spark.createDataFrame([_order(i, sku, 1, c) for i, (sku, c) in enumerate(costs.items())],
                                    CURRENT)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # Small ranges would be joined into one.
    try:
        found = spend.abc_sku_classes(current).orderBy("spend_rank").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert [r.sku_id for r in found] == sorted(costs, key=lambda sku: (-costs[sku], sku))
    assert [r.spend_rank for r in found] == list(range(1, 3001))
    held, total = 0.0, sum(costs.values())
    for row in found:
        assert row.abc_class == ("A" if held / total < 0.8 else "B" if held / total < 0.95 else "C")
        held += row.spend
        assert row.cumulative_share == held / total


def test_subtotals_count_a_shared_delivery_once(spark):
    current = spark.createDataFrame(
        [_order(1, "A", 2, 10.0, "delivered"), _order(2, "A", 1, 10.0, store="ST-2"),
         _order(3, "B", -1, 10.0, "Delivered ", store="ST-9", day=None)], CURRENT)
    deliveries = spark.createDataFrame(
        [("DEL-1", "ORD-1", "Late"), ("DEL-1", "ORD-2", "on time"), ("DEL-1", "ORD-2", "on time"),
         ("DEL-2", "ORD-2", "Late"), ("DEL-3", "ORD-2", None), ("DEL-4", "ORD-8", "Late")], LINKS)
    stores = spark.createDataFrame([("ST-1", "North"), ("ST-2", "South")], STORES)
    products = spark.createDataFrame([("A", "Drinks", 1.0), ("A", None, 1.0)], PRODUCTS)
    cube = spend.dashboard_kpi_cube(current, deliveries, stores, products).collect()
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in cube}
    month = dt.date(2025, 5, 1)
    assert len(rows) == len(cube) == 3 + 3 + 2 + 3 + 2 + 3 + 2 + 1
    assert rows[False, False, False, None, None, None] == (3, 1, 1 / 3, 30.0, 2, 1, 0.5)
    assert rows[True, False, False, month, None, None] == (2, 1, 0.5, 30.0, 2, 1, 0.5)
    assert rows[False, True, False, None, "North", None] == (1, 1, 1.0, 20.0, 1, 0, 0.0)
    assert rows[True, True, True, month, "South", "Drinks"] == (1, 0, 0.0, 10.0, 2, 1, 0.5)
    assert rows[True, True, True, None, None, None] == (1, 0, 0.0, 0.0, 0, 0, None)


def _stock(store, units, level, sku="A"):
    return store, sku, "INV-1", DAY, units, level, None


def test_spare_units_fill_missing_ones_in_order(spark):
    inventory = spark.createDataFrame(
        [_stock("ST-1", 15, 5), _stock("ST-2", 9, 5), _stock("ST-3", -2, 5), _stock("ST-4", 2, 5),
         _stock("ST-5", 0, 50), _stock("ST-6", 0, 9), _stock("ST-7", 5, 5), _stock("ST-8", 9, None)], STOCK)
    stores = spark.createDataFrame([(f"ST-{i}", {5: "South", 6: None}.get(i, "North"))
                                    for i in range(1, 9)], STORES)
    products = spark.createDataFrame([("A", None, 2.0), ("A", None, 1.0)], PRODUCTS)
    found = transfers.stock_transfer_proposal(inventory, products, stores).collect()
    assert {tuple(r) for r in found} == {
        ("North", "A", "ST-1", "ST-3", 7, 14.0), ("North", "A", "ST-1", "ST-4", 3, 6.0)}
    assert len(found) == 2


def test_transfers_against_single_units(spark):
    rng = random.Random(7)
    balance = {(f"ST-{i:02}", sku): rng.randrange(-6, 7) for i in range(30) for sku in ("A", "B")}
    inventory = spark.createDataFrame([_stock(s, 10 + b, 10, sku) for (s, sku), b in balance.items()], STOCK)
    stores = spark.createDataFrame([(f"ST-{i:02}", f"R{i % 3}") for i in range(30)], STORES)
    products = spark.createDataFrame([], PRODUCTS)
    expected = {}
    for region in range(3):
        for sku in ("A", "B"):
            own = {s: b for (s, k), b in balance.items() if k == sku and int(s[3:]) % 3 == region}
            spare, missing = ([s for s in sorted(own, key=lambda s: (-sign * own[s], s))
                               for _ in range(sign * own[s])] for sign in (1, -1))
            for pair in zip(spare, missing):
                expected[sku, *pair] = expected.get((sku, *pair), 0) + 1
    found = transfers.stock_transfer_proposal(inventory, products, stores).collect()
    assert {(r.sku_id, r.from_store_id, r.to_store_id): r.units for r in found} == expected
    assert len(found) == len(expected) and {r.transfer_value for r in found} == {None}
