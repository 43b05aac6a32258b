"""Stock lots, the order fact table, orphan rows and the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import forecast, lots

DAY = dt.date(2025, 5, 10)


def _day(n: int) -> dt.date:
    return DAY - dt.timedelta(days=n)


def test_newest_lots_make_up_the_stock(spark):
    received = spark.createDataFrame(
        [("ST-1", "SKU-1", _day(2), 5), ("ST-1", "SKU-1", _day(10), 8), ("ST-1", "SKU-1", _day(30), 9),
         ("ST-1", "SKU-1", _day(-1), 99), ("ST-1", "SKU-2", _day(1), 1)],
        "store_id string, sku_id string, lot_date date, units long")
    inventory = spark.createDataFrame(
        [("INV-1", "ST-1", "SKU-1", DAY, 10, 1, None), ("INV-2", "ST-1", "SKU-2", DAY, 4, 1, None),
         ("INV-3", "ST-2", "SKU-1", DAY, 3, 1, None), ("INV-4", "ST-3", "SKU-1", DAY, 0, 1, None)],
        "inventory_id string, store_id string, sku_id string, snapshot_date date, "
        "quantity_on_hand long, reorder_level long, last_updated timestamp_ntz")
    products = spark.createDataFrame([("SKU-1", 7), ("SKU-2", None)],
                                     "sku_id string, shelf_life_days long")
    found = {(r.store_id, r.sku_id): tuple(r)[4:]
             for r in lots.stock_ageing(received, inventory, products).collect()}
    assert found == {("ST-1", "SKU-1"): (10, 0, 6.0, 5), ("ST-1", "SKU-2"): (1, 3, 1.0, None),
                     ("ST-2", "SKU-1"): (0, 3, None, 0)}


def test_fact_table_has_a_lasting_name(spark, tables_dir):
    written = jobs.order_fulfilment_fact(spark, tables_dir)
    named = spark.table("refined.order_fulfilment")
    assert named.schema.simpleString() == written.schema.simpleString()
    assert named.exceptAll(written).isEmpty() and named.count() == written.count()
    assert named.where("order_date IS NULL").count() > 0
    plan = named.where("order_date = DATE'2025-05-20'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan


def test_orphans_are_kept_in_quarantine(spark, tables_dir):
    report = jobs.reference_integrity_check(spark, tables_dir)
    kept = spark.table("quarantine.orphans")
    assert report.count() == 6
    assert kept.count() == report.agg(F.sum("orphan_row_count")).first()[0] > 0


@pytest.fixture(scope="module")
def demand(spark, tables_dir):
    return jobs.weekly_demand_forecast(spark, tables_dir).toPandas()


def test_forecast_beats_the_mean_of_eight_weeks(spark, tables_dir, demand):
    assert demand["forecast_units"].notna().all() and (demand["forecast_units"] >= 0).all()
    assert not demand.duplicated(["store_id", "category", "week_start"]).any()
    start = jobs.FORECAST_START
    days = forecast.daily_demand(jobs._current(spark, tables_dir),
                                 jobs.read_raw(spark, tables_dir, "products"))
    mean = (days.where(F.col("day").between(start - dt.timedelta(weeks=8), start - dt.timedelta(1)))
            .groupBy("store_id", "category").agg((F.sum("units") / 8).alias("mean")).toPandas())
    both = demand.merge(mean, how="left").fillna({"mean": 0})
    error = ((both["forecast_units"] - both["actual_units"]) ** 2).sum()
    assert error < ((both["mean"] - both["actual_units"]) ** 2).sum()
    assert abs(both["forecast_units"].sum() / both["actual_units"].sum() - 1) < 0.2


def test_later_orders_change_no_forecast(spark):
    start = dt.date(2025, 12, 1)
    rows = [("ST-1", "Dairy", start - dt.timedelta(n), 3 + n % 5) for n in range(1, 90)]
    rows += [("ST-2", "Dairy", start - dt.timedelta(weeks=80), 4)]
    later = [("ST-1", "Dairy", start, 1000), ("ST-3", "Dairy", start, 7)]
    schema = "store_id string, category string, day date, units long"

    def forecasts(data):
        found = forecast.weekly_demand_forecast(spark.createDataFrame(data, schema), start)
        return {(r.store_id, r.week_start): round(r.forecast_units, 9) for r in found.collect()}

    found = forecasts(rows)
    assert found == forecasts(rows + later) and len(found) == 8
    assert {v for (store, _), v in found.items() if store == "ST-2"} == {0.0}
