"""Hand-computed cases for the cleaning rules, on small rows built by each test.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockflow.functions.casts import id_in_range, strict_date, strict_long, strict_timestamp_ntz
from stockflow.functions.products import pack_size, pack_uom
from stockflow.operators import refine as R
from stockflow.schemas import RAW_COLUMNS

D = dt.date


def raw(spark, feed, rows):
    cols = RAW_COLUMNS[feed]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def order_row(order_date, expected="2025-01-01", qty="1", cost="1.0", status="Pending"):
    return ("ORD-1", "ST-1", "SKU-1", "SUP-1", qty, cost, order_date, expected, status)


@pytest.mark.parametrize("text,date,flag", [
    ("2025-04-05", D(2025, 4, 5), "NO"),
    ("05-Apr-2025", D(2025, 4, 5), "NO"),
    ("05-APR-2025", D(2025, 4, 5), "NO"),
    ("2025-4-5", D(2025, 4, 5), "NO"),
    (" 2025-04-05 ", D(2025, 4, 5), "NO"),
    ("04/13/2025", D(2025, 4, 13), "NO"),
    ("13/04/2025", D(2025, 4, 13), "NO"),
    ("4/13/2025", D(2025, 4, 13), "NO"),
    ("04/05/2025", None, "YES"),
    ("05/05/2025", None, "YES"),
    ("02/30/2025", None, "NO"),
    ("13/13/2025", None, "NO"),
    ("31/31/2025", None, "NO"),
    ("00/00/0000", None, "NO"),
    ("TBD", None, "NO"),
    ("3/4/25", None, "NO"),
    ("04-April-2025", None, "NO"),
    ("2025/03/04", None, "NO"),
    (None, None, "NO"),
])
def test_mixed_dates(spark, text, date, flag):
    out = R.refine_orders(raw(spark, "orders", [order_row(text)])).first()
    assert out.order_date_refined == date
    assert out.is_ambiguous_order_date == flag
    assert out.order_date_raw == text


@pytest.mark.parametrize("text,value", [
    ("wala", 0), ("N/A", None), ("null", None), (None, None), ("-4", -4), ("17", 17)])
def test_stock_sentinels(spark, text, value):
    row = ("INV-1", "ST-1", "SKU-1", "2025-01-01", text, "5", "2025-01-01 08:30:00")
    out = R.refine_inventory(raw(spark, "inventory", [row])).first()
    assert out.quantity_on_hand == value
    assert out.last_updated == dt.datetime(2025, 1, 1, 8, 30)


@pytest.mark.parametrize("text", ["Wala", "12.5", " wala"])
def test_stock_unreadable_fails(spark, text):
    row = ("INV-1", "ST-1", "SKU-1", "2025-01-01", text, "5", None)
    with pytest.raises(PySparkException):
        R.refine_inventory(raw(spark, "inventory", [row])).collect()


@pytest.mark.parametrize("text,value", [
    ("₱2,450.75", 2450.75), ("8.5", 8.5), ("-3.00", 3.0), (" ₱ 45.10", 45.1),
    ("₱1,234.50", 1234.5), (None, None)])
def test_price_cleaning(spark, text, value):
    row = ("SKU-1", "Soap 100g", "Home", text, "30", "unit")
    assert R.refine_products(raw(spark, "products", [row])).first().unit_cost == value


@pytest.mark.parametrize("text", ["free", "1.2.3", "₱"])
def test_price_unreadable_fails(spark, text):
    row = ("SKU-1", "Soap 100g", "Home", text, "30", "unit")
    with pytest.raises(PySparkException):
        R.refine_products(raw(spark, "products", [row])).collect()


def test_order_quantity_unreadable_fails(spark):
    with pytest.raises(PySparkException):
        R.refine_orders(raw(spark, "orders", [order_row("2025-01-01", qty="12.5")])).collect()


DELIVERIES = [
    ("DEL-200", "ORD-1", "2025-01-02", "A", "Late"),
    (None, "DEL-201", "ORD-2", "2025-01-03", "B"),
    ("DEL-202", "ORD-3", "2025-01-04", "A", "Late"),
    (None, "DEL-7", "ORD-4", "2025-01-05", "B"),
    ("TMP-9", "ORD-5", "2025-01-06", "C", "On Time"),
    (None, None, None, None, None),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_realignment_with_threshold(spark):
    out = R.refine_deliveries(raw(spark, "deliveries", DELIVERIES), threshold=200)
    assert _rows(out) == [
        ("DEL-200", "ORD-1", D(2025, 1, 2), "A", "Late"),
        ("DEL-201", "ORD-2", D(2025, 1, 3), "B", None),
    ]


def test_realignment_by_pattern(spark):
    out = R.refine_deliveries(raw(spark, "deliveries", DELIVERIES))
    assert _rows(out) == [
        ("DEL-200", "ORD-1", D(2025, 1, 2), "A", "Late"),
        ("DEL-201", "ORD-2", D(2025, 1, 3), "B", None),
        ("DEL-202", "ORD-3", D(2025, 1, 4), "A", "Late"),
        ("DEL-7", "ORD-4", D(2025, 1, 5), "B", None),
    ]


def test_row_with_two_delivery_ids_counts_as_shifted(spark):
    row = ("DEL-5", "DEL-6", "2025-01-02", "2025-01-03", "A")
    out = R.realign_deliveries(raw(spark, "deliveries", [row]))
    assert _rows(out) == [("DEL-6", "2025-01-02", "2025-01-03", "A", None)]


def test_delivery_date_unreadable_fails(spark):
    row = ("DEL-1", "ORD-1", "02/01/2025", "A", "Late")
    with pytest.raises(PySparkException):
        R.refine_deliveries(raw(spark, "deliveries", [row])).collect()


STORES = [
    ("ST-1", "Old", "C", "R", "Market", "2020-01-01", "SUP-1"),
    ("ST-1", "New", "C", "R", "Express", "2021-01-01", "SUP-2"),
    ("ST-1", "Undated", "C", "R", "Depot", None, "SUP-3"),
    ("ST-2", "Beta", "C", "R", "Market", "2019-05-05", "SUP-1"),
    ("ST-2", "Alpha", "C", "R", "Depot", "2019-05-05", "SUP-1"),
    ("ST-3", "Only undated", "C", "R", "Depot", None, "SUP-1"),
    (None, "No id", "C", "R", "Depot", "2018-01-01", None),
]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_store_winner_independent_of_partitioning(spark, partitions):
    df = raw(spark, "stores", STORES).repartition(partitions)
    out = {r.store_id: (r.store_name, r.opened_date) for r in R.refine_stores(df).collect()}
    assert out == {"ST-1": ("New", D(2021, 1, 1)), "ST-2": ("Alpha", D(2019, 5, 5)),
                   "ST-3": ("Only undated", None), None: ("No id", D(2018, 1, 1))}


def test_store_refine_is_idempotent(spark):
    once = R.refine_stores(raw(spark, "stores", STORES))
    again = R.refine_stores(once.withColumn("opened_date", F.col("opened_date").cast("string")))
    assert _rows(once) == _rows(again)


@pytest.mark.parametrize("name,units,uom", [
    ("Longganisa 2KG", 2.0, "kg"), ("Water 16.5L", 16.5, "L"), ("Milk 250ml", 250.0, "ml"),
    ("Juice 12oz (6pcs)", 6.0, "pcs"), ("Rice 700g", 700.0, "g"), ("Bread", 1.0, "pcs"),
    (None, 1.0, "pcs"), ("Pack 5kgs then 3g", 3.0, "g"), ("Salt 1kg—fine", 1.0, "kg"),
])
def test_pack_size(spark, name, units, uom):
    df = spark.createDataFrame([(name,)], "product_name string")
    out = df.select(pack_size(F.col("product_name")).alias("n"),
                    pack_uom(F.col("product_name")).alias("u")).first()
    assert (out.n, out.u) == (units, uom)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("refine,feed", [
    (R.refine_orders, "orders"), (R.refine_deliveries, "deliveries"),
    (R.refine_inventory, "inventory"), (R.refine_products, "products")])
def test_refine_plans_have_no_shuffle_and_no_python(spark, tables_dir, refine, feed):
    df = refine(spark.read.parquet(f"{tables_dir}/raw_{feed}.parquet"))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


@pytest.mark.parametrize("text,low,high,inside", [
    ("DEL-5", None, None, True), ("DEL-5", 5, 5, True), ("DEL-5", 6, None, False),
    ("DEL-5", None, 4, False), ("x DEL-12 y", 10, 20, True), ("DEL-", None, None, False),
    ("TMP-5", None, None, False), (None, None, None, False),
    ("DEL-99999999999999999999999", 1, None, True),
])
def test_id_in_range(spark, text, low, high, inside):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(id_in_range(F.col("t"), "DEL-", low, high).alias("x")).first().x is inside


def test_command_line_lists_every_job(capsys):
    from stockflow.__main__ import available_jobs, main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    names = available_jobs()
    assert len(names) >= 55
    for name in ("refine_orders", "store_sku_metrics", "multi_day_reprocess"):
        assert name in names and name in listed


def test_strict_readers_read_each_value_once(spark):
    df = spark.createDataFrame([("1",)], "t string").select(strict_long(F.col("t")).alias("x"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(") == 1


@pytest.mark.parametrize("text", [
    "2025-01-02", "2025-1-2", "2024-02-29", "2025-02-29", "2025-13-01", "2025-00-10", "0000-01-01",
    "9999-12-31", "2025-01", "2025", "2025-01-02 ", " 2025-01-02", "2025-01-02\n", "2025-01-02T",
    "02025-01-02", "+2025-01-02", "2025-01-002", "2025/01/02", "", None])
def test_strict_dates_and_datetimes_read_as_their_patterns_say(spark, text):
    df = spark.createDataFrame([(text, None if text is None else f"{text} 7:05:9")], "d string, t string")
    for read, column, pattern, name in (
            (strict_date, "d", "yyyy-M-d", "to_date"),
            (strict_timestamp_ntz, "t", "yyyy-M-d H:m:s", "to_timestamp_ntz")):
        def result(value):
            try:
                return df.select(value.alias("x")).first().x
            except Exception:
                return "fails"
        by_pattern = F.expr(f"{name}({column}, '{pattern}')")
        assert result(read(F.col(column))) == result(by_pattern)
