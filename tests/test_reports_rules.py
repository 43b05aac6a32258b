"""Hand-computed report cases on small refined rows built by each test.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest

from stockflow.plans import fill_rate, inventory, suppliers

ORDERS = ("order_id string, store_id string, sku_id string, supplier_id string, "
          "quantity_ordered bigint, status string")


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_fill_rate_groups_by_status_as_written(spark):
    df = orders(spark, [
        ("o1", "S", "K", "P", 1, "Delivered"), ("o1", "S", "K", "P", 1, "Delivered"),
        ("o2", "S", "K", "P", 1, "DELIVERED"), ("o3", "S", "K", "P", 1, "Pending"),
        ("o4", "S", "K", "P", 1, None), ("o5", "S", "K", "P", 1, " Delivered")])
    out = sorted((r.status or "", r.order_count, r.delivered_order_count)
                 for r in fill_rate.store_fill_rate(df).collect())
    assert out == [("", 1, 0), (" Delivered", 1, 0), ("DELIVERED", 1, 1), ("Delivered", 1, 1),
                   ("Pending", 1, 0)]
    ratio = fill_rate.store_fill_rate_ratio(df).first()
    assert (ratio.order_count, ratio.delivered_order_count) == (5, 2)
    assert ratio.fill_rate == pytest.approx(0.4)


def test_order_with_pending_and_delivered_rows_counts_delivered(spark):
    df = orders(spark, [("o1", "S", "K", "P", 1, "Pending"), ("o1", "S", "K", "P", 1, "delivered"),
                        (None, "S", "K", "P", 1, "Delivered")])
    r = fill_rate.store_fill_rate_ratio(df).first()
    assert (r.order_count, r.delivered_order_count, r.fill_rate) == (1, 1, 1.0)


DELIVERIES = ("delivery_id string, order_id string, actual_delivery_date date, carrier string, "
              "delivery_status string")


def test_reliability_counts(spark):
    o = orders(spark, [("o1", "S", "K", "P", 1, "x"), ("o2", "S", "K", "P", 1, "x"),
                       ("o3", "S", "K", "P", 1, "x"), ("o4", "S", "K", "P", 1, "x"),
                       ("o1", "S", "K", "P", 1, "x")])
    d = spark.createDataFrame([("d1", "o1", None, "A", "On Time"), ("d1", "o1", None, "A", "On Time"),
                               ("d2", "o2", None, "A", "Late"), ("d3", "o3", None, "A", None),
                               ("d9", "o9", None, "A", "On Time "),
                               ("d5", "o4", None, "A", "On Time ")], DELIVERIES)
    score = sorted((r.delivery_status, r.delivery_count, r.on_time_delivery_count)
                   for r in suppliers.supplier_reliability_score(o, d).collect())
    assert score == [("Late", 1, 0), ("On Time", 1, 1), ("On Time ", 1, 0)]
    rate = suppliers.supplier_on_time_rate(o, d).first()
    assert (rate.delivery_count, rate.on_time_delivery_count) == (3, 1)
    assert rate.on_time_rate == pytest.approx(1 / 3)


INVENTORY = ("inventory_id string, store_id string, sku_id string, snapshot_date date, "
             "quantity_on_hand bigint, reorder_level bigint, last_updated timestamp_ntz")
PRODUCTS = ("sku_id string, product_name string, category string, unit_cost double, "
            "shelf_life_days bigint, uom string")

# (case, order quantities, snapshots (stock, level), product rows, days, reorder, remaining, risk)
METRIC_CASES = [
    ("plain", [10], [(20, 5)], 1, 2.0, "NO", 3.0, "LOW RISK"),
    ("ties", [10], [(50, 50)], 1, 5.0, "YES", 0.0, "HIGH RISK"),
    ("fanout", [10, 30], [(40, 10), (20, 10)], 1, 6.0, "NO", -1.0, "HIGH RISK"),
    ("reversal", [10, -10], [(10, 5)], 1, 4.0, "NO", 1.0, "LOW RISK"),
    ("nullqty", [10, None], [(10, 5)], 1, 2.0, "NO", 3.0, "LOW RISK"),
    ("nodemand", [-3], [(0, 5)], 1, None, "YES", None, "HIGH RISK (NO DEMAND)"),
    ("nulllevel", [10], [(20, None)], 1, 2.0, "YES", 3.0, "LOW RISK"),
    ("unknown", [10], [(20, 5), (None, 99)], 1, 2.0, "NO", 3.0, "LOW RISK"),
    ("twice", [10], [(20, 5)], 2, 4.0, "NO", 1.0, "LOW RISK"),
]


def test_store_sku_metrics_with_fan_out(spark):
    o_rows, i_rows, p_rows = [], [], []
    for n, (case, qtys, snaps, products, *_rest) in enumerate(METRIC_CASES):
        for j, q in enumerate(qtys):
            o_rows.append((f"o{n}-{j}", "S", case, "P", q, "x"))
        for j, (stock, level) in enumerate(snaps):
            i_rows.append((f"i{n}-{j}", "S", case, None, stock, level, None))
        p_rows += [(case, "n", "c", 1.0, 5, "unit")] * products
    # pairs that must give no row: only unknown stock, no shelf life, no snapshot, no order
    o_rows += [("x1", "S", "onlynull", "P", 1, "x"), ("x2", "S", "noshelf", "P", 1, "x"),
               ("x3", "S", "nosnap", "P", 1, "x")]
    i_rows += [("y1", "S", "onlynull", None, None, 1, None), ("y2", "S", "noshelf", None, 5, 1, None),
               ("y3", "S", "noorder", None, 5, 1, None)]
    p_rows += [("onlynull", "n", "c", 1.0, 5, "unit"), ("noshelf", "n", "c", 1.0, None, "unit"),
               ("nosnap", "n", "c", 1.0, 5, "unit"), ("noorder", "n", "c", 1.0, 5, "unit")]
    out = inventory.store_sku_metrics(orders(spark, o_rows), spark.createDataFrame(p_rows, PRODUCTS),
                                      spark.createDataFrame(i_rows, INVENTORY))
    got = {r.sku_id: r for r in out.collect()}
    assert set(got) == {c[0] for c in METRIC_CASES}
    for case, _q, _s, _p, days, flag, remaining, risk in METRIC_CASES:
        r = got[case]
        assert r.shelf_life_days == 5
        assert r.days_of_inventory == (pytest.approx(days) if days is not None else None), case
        assert r.reorder_flag == flag, case
        assert r.remaining_shelf_life == (pytest.approx(remaining)
                                          if remaining is not None else None), case
        assert r.spoilage_risk == risk, case


def test_net_metrics_use_latest_snapshot(spark):
    import datetime as dt
    o = orders(spark, [("o1", "S", "K", "P", 10, "x"), ("o2", "S", "K", "P", -5, "x")])
    i = spark.createDataFrame([
        ("i1", "S", "K", dt.date(2025, 1, 1), 100, 5, None),
        ("i2", "S", "K", dt.date(2025, 1, 3), 30, 40, None),
        ("i3", "S", "K", dt.date(2025, 1, 4), None, 1, None)], INVENTORY)
    p = spark.createDataFrame([("K", "n", "c", 1.0, 2, "unit"), ("K", "n", "c", 1.0, 7, "unit")],
                              PRODUCTS)
    r = inventory.store_sku_metrics_net(o, p, i).first()
    assert (r.shelf_life_days, r.days_of_inventory, r.reorder_flag) == (7, 3.0, "YES")
    assert r.spoilage_risk == "LOW RISK"
    listed = inventory.reorder_list(i).first()
    assert (listed.quantity_on_hand, listed.reorder_level, listed.shortfall) == (30, 40, 10)
