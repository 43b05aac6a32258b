"""Physical plans: built-in expressions only, partial aggregation before shuffles, and
hot keys reduced before they reach a single task."""

from __future__ import annotations

import re

import pytest

from stockflow import jobs
from stockflow.operators.refine import refine_stores
from stockflow.sources.tables import read_raw

# Jobs that only build a plan (the others write tables when called).
PLANNED_JOBS = [
    "store_fill_rate", "supplier_reliability_score", "store_sku_metrics",
    "store_fill_rate_ratio", "approx_store_fill_rate", "fill_rate_by_region",
    "supplier_on_time_rate", "supplier_reliability_by_carrier",
    "supplier_on_time_by_lead_days", "lead_time_percentiles", "supplier_delay_vs_expected",
    "supplier_scorecard", "supplier_lead_time_trend", "carrier_on_time_rate",
    "delivery_delay_by_carrier",
    "delivery_order_reconciliation", "store_sku_metrics_net", "latest_inventory_snapshot",
    "reorder_list", "inventory_value_by_store", "stockout_days", "spoilage_risk_by_category",
    "store_stock_cover_by_category", "store_scorecard", "order_current_status",
    "daily_order_volume", "order_status_summary", "top_ordered_skus",
    "monthly_spend_by_category", "order_price_deviation", "order_duplicate_profile",
    "order_status_transitions",
    "off_primary_supplier_orders", "stock_ageing", "actual_stock_usage", "weekly_demand_forecast",
    "supplier_dimension", "product_pack_size", "store_versions",
    "raw_key_uniqueness", "refined_key_uniqueness", "approx_feed_key_cardinality",
    "constant_column_profile", "load_completeness", "late_load_report",
    "inventory_sentinel_profile", "date_quality_summary", "ambiguous_date_order_inference",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_python_in_plans(spark, tables_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir))
    for node in ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, name


def test_distinct_orders_shuffle_on_the_order_id(spark, tables_dir):
    plan = plan_of(jobs.store_fill_rate_ratio(spark, tables_dir))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("order_id" in k and "store_id" in k for k in keys), keys


@pytest.mark.parametrize("name", ["latest_inventory_snapshot", "order_current_status",
                                  "stockout_days", "store_sku_metrics"])
def test_per_key_aggregates_combine_before_the_shuffle(spark, tables_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir))
    assert re.search(r"functions=\[partial_", plan), name


def test_first_row_per_store_is_limited_on_both_sides_of_the_shuffle(spark, tables_dir):
    plan = plan_of(refine_stores(read_raw(spark, tables_dir, "stores")))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_filters_and_columns_reach_the_scan(spark, tables_dir):
    plan = plan_of(jobs.order_status_summary(spark, tables_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "order_id" in scan and "status" in scan and "unit_cost" not in scan
    plan = plan_of(jobs.supplier_dimension(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(supplier_id)]" in plan


def _scans(plan: str, column: str) -> int:
    return sum("FileScan parquet" in line and column in line for line in plan.splitlines())


def test_scorecards_read_each_feed_no_more_than_needed(spark, tables_dir):
    assert _scans(plan_of(jobs.fill_rate_by_region(spark, tables_dir)), "order_id") == 1
    assert _scans(plan_of(jobs.supplier_scorecard(spark, tables_dir)), "delivery_id") == 1
    assert _scans(plan_of(jobs.store_scorecard(spark, tables_dir)), "snapshot_date") == 1
