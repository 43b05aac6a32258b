"""Each job against its check SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from stockflow import jobs
from stockflow.operators import refine_sql
from stockflow.plans import dimensions, fill_rate, inventory, orders, quality, reconciliation
from stockflow.plans import date_resolution, facts, loads, lots, order_history, references
from stockflow.plans import spend, stock_history, suppliers, table_diff, transfers
from tests.compare import assert_same_rows

CASES = {
    "refine_orders": (jobs.refine_orders, refine_sql.REFINED_ORDERS_SQL),
    "refine_deliveries": (jobs.refine_deliveries, refine_sql.REFINED_DELIVERIES_SQL),
    "refine_inventory": (jobs.refine_inventory, refine_sql.REFINED_INVENTORY_SQL),
    "refine_products": (jobs.refine_products, refine_sql.REFINED_PRODUCTS_SQL),
    "refine_stores": (jobs.refine_stores, refine_sql.REFINED_STORES_SQL),
    "store_fill_rate": (jobs.store_fill_rate, fill_rate.STORE_FILL_RATE_SQL),
    "store_fill_rate_ratio": (jobs.store_fill_rate_ratio, fill_rate.STORE_FILL_RATE_RATIO_SQL),
    "fill_rate_by_region": (jobs.fill_rate_by_region, fill_rate.FILL_RATE_BY_REGION_SQL),
    "supplier_reliability_score": (jobs.supplier_reliability_score,
                                   suppliers.SUPPLIER_RELIABILITY_SCORE_SQL),
    "supplier_on_time_rate": (jobs.supplier_on_time_rate, suppliers.SUPPLIER_ON_TIME_RATE_SQL),
    "supplier_reliability_by_carrier": (jobs.supplier_reliability_by_carrier,
                                        suppliers.SUPPLIER_RELIABILITY_BY_CARRIER_SQL),
    "supplier_on_time_by_lead_days": (jobs.supplier_on_time_by_lead_days,
                                      suppliers.SUPPLIER_ON_TIME_BY_LEAD_DAYS_SQL),
    "supplier_delay_vs_expected": (jobs.supplier_delay_vs_expected,
                                   suppliers.SUPPLIER_DELAY_VS_EXPECTED_SQL),
    "supplier_scorecard": (jobs.supplier_scorecard, suppliers.SUPPLIER_SCORECARD_SQL),
    "carrier_on_time_rate": (jobs.carrier_on_time_rate, suppliers.CARRIER_ON_TIME_RATE_SQL),
    "delivery_delay_by_carrier": (jobs.delivery_delay_by_carrier,
                                  suppliers.DELIVERY_DELAY_BY_CARRIER_SQL),
    "supplier_lead_time_trend": (jobs.supplier_lead_time_trend,
                                 suppliers.SUPPLIER_LEAD_TIME_TREND_SQL),
    "delivery_order_reconciliation": (jobs.delivery_order_reconciliation,
                                      reconciliation.DELIVERY_ORDER_RECONCILIATION_SQL),
    "store_sku_metrics": (jobs.store_sku_metrics, inventory.STORE_SKU_METRICS_SQL),
    "store_sku_metrics_net": (jobs.store_sku_metrics_net, inventory.STORE_SKU_METRICS_NET_SQL),
    "latest_inventory_snapshot": (jobs.latest_inventory_snapshot,
                                  inventory.LATEST_INVENTORY_SNAPSHOT_SQL),
    "reorder_list": (jobs.reorder_list, inventory.REORDER_LIST_SQL),
    "inventory_value_by_store": (jobs.inventory_value_by_store,
                                 inventory.INVENTORY_VALUE_BY_STORE_SQL),
    "stockout_days": (jobs.stockout_days, inventory.STOCKOUT_DAYS_SQL),
    "spoilage_risk_by_category": (jobs.spoilage_risk_by_category,
                                  inventory.SPOILAGE_RISK_BY_CATEGORY_SQL),
    "store_scorecard": (jobs.store_scorecard, inventory.STORE_SCORECARD_SQL),
    "store_stock_cover_by_category": (jobs.store_stock_cover_by_category,
                                      inventory.STORE_STOCK_COVER_BY_CATEGORY_SQL),
    "order_current_status": (jobs.order_current_status, orders.ORDER_CURRENT_STATUS_SQL),
    "daily_order_volume": (jobs.daily_order_volume, orders.DAILY_ORDER_VOLUME_SQL),
    "order_status_summary": (jobs.order_status_summary, orders.ORDER_STATUS_SUMMARY_SQL),
    "top_ordered_skus": (jobs.top_ordered_skus, orders.TOP_ORDERED_SKUS_SQL),
    "monthly_spend_by_category": (jobs.monthly_spend_by_category,
                                  orders.MONTHLY_SPEND_BY_CATEGORY_SQL),
    "order_price_deviation": (jobs.order_price_deviation, orders.ORDER_PRICE_DEVIATION_SQL),
    "order_duplicate_profile": (jobs.order_duplicate_profile, orders.ORDER_DUPLICATE_PROFILE_SQL),
    "order_status_transitions": (jobs.order_status_transitions,
                                 orders.ORDER_STATUS_TRANSITIONS_SQL),
    "off_primary_supplier_orders": (jobs.off_primary_supplier_orders,
                                    orders.OFF_PRIMARY_SUPPLIER_ORDERS_SQL),
    "stock_ageing": (jobs.stock_ageing, lots.STOCK_AGEING_SQL),
    "actual_stock_usage": (jobs.actual_stock_usage, lots.ACTUAL_STOCK_USAGE_SQL),
    "order_fulfilment_fact": (jobs.order_fulfilment_fact, facts.ORDER_FULFILMENT_FACT_SQL),
    "reference_integrity_check": (jobs.reference_integrity_check,
                                  references.REFERENCE_INTEGRITY_SQL),
    "supplier_dimension": (jobs.supplier_dimension, dimensions.SUPPLIER_DIMENSION_SQL),
    "product_dimension": (jobs.product_dimension, dimensions.PRODUCT_DIMENSION_SQL),
    "product_pack_size": (jobs.product_pack_size, dimensions.PRODUCT_PACK_SIZE_SQL),
    "store_versions": (jobs.store_versions, dimensions.STORE_VERSIONS_SQL),
    "store_dimension_upsert": (jobs.store_dimension_upsert, refine_sql.REFINED_STORES_SQL),
    "raw_key_uniqueness": (jobs.raw_key_uniqueness, quality.RAW_KEY_UNIQUENESS_SQL),
    "refined_key_uniqueness": (jobs.refined_key_uniqueness, quality.REFINED_KEY_UNIQUENESS_SQL),
    "constant_column_profile": (jobs.constant_column_profile,
                                quality.CONSTANT_COLUMN_PROFILE_SQL),
    "quality_exceptions": (jobs.quality_exceptions, quality.QUALITY_EXCEPTIONS_SQL),
    "load_completeness": (jobs.load_completeness, quality.LOAD_COMPLETENESS_SQL),
    "late_load_report": (jobs.late_load_report, quality.LATE_LOAD_REPORT_SQL),
    "inventory_sentinel_profile": (jobs.inventory_sentinel_profile,
                                   quality.INVENTORY_SENTINEL_PROFILE_SQL),
    "date_quality_summary": (jobs.date_quality_summary, quality.DATE_QUALITY_SUMMARY_SQL),
    "ambiguous_date_order_inference": (jobs.ambiguous_date_order_inference,
                                       quality.AMBIGUOUS_DATE_ORDER_INFERENCE_SQL),
    "stock_at_order_time": (jobs.stock_at_order_time, stock_history.STOCK_AT_ORDER_TIME_SQL),
    "stockout_spells": (jobs.stockout_spells, stock_history.STOCKOUT_SPELLS_SQL),
    "orders_as_known_at": (jobs.orders_as_known_at, order_history.ORDERS_AS_KNOWN_AT_SQL),
    "ambiguous_date_resolution": (jobs.ambiguous_date_resolution,
                                  date_resolution.AMBIGUOUS_DATE_RESOLUTION_SQL),
    "refined_table_diff": (jobs.refined_table_diff, table_diff.table_diff_sql(jobs.COMPARED_RUN)),
    "abc_sku_classes": (jobs.abc_sku_classes, spend.ABC_SKU_CLASSES_SQL),
    "dashboard_kpi_cube": (jobs.dashboard_kpi_cube, spend.DASHBOARD_KPI_CUBE_SQL),
    "stock_transfer_proposal": (jobs.stock_transfer_proposal, transfers.STOCK_TRANSFER_PROPOSAL_SQL),
    "load_anomalies": (jobs.load_anomalies, loads.LOAD_ANOMALIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
