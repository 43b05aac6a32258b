"""Named jobs: each reads the raw tables under ``tables_dir`` and returns its result.

``tables_dir`` holds one Parquet table per feed (``raw_orders.parquet``,
``raw_deliveries.parquet``, ``raw_inventory.parquet``, ``raw_products.parquet``,
``raw_stores.parquet``; ``raw_receipts.parquet`` for received units), every
business column text plus ``landing_path`` and ``landed_at``.  Jobs that publish a table write it under the session's shared
checkpoint folder (see ``stockflow.session``) and return it read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import refine as R
from stockflow.plans import dimensions, fill_rate, inventory, orders, quality, reconciliation
from stockflow.plans import clustering, date_resolution, dependencies, facts, forecast, linkage
from stockflow.plans import loads, lots, order_history, purchasing, references, reporting
from stockflow.plans import spend, stock_history, storage, suppliers, table_diff, transfers, writes
from stockflow.plans.publish import ensure_namespace, register_table
from stockflow.plans.reporting import replace_table
from stockflow.schemas import RAW_COLUMNS
from stockflow.session import lasting_dir, new_work_dir
from stockflow.sources.tables import read_all_raw, read_raw

# Landing year covered by the load completeness check.
COMPLETENESS_START = dt.date(2025, 1, 1)
COMPLETENESS_END = dt.date(2025, 12, 31)

# Landing days rebuilt by the reprocessing job.
REPROCESS_START = dt.date(2025, 3, 1)
REPROCESS_END = dt.date(2025, 3, 7)

# The earlier run that refined tables are compared with had seen what landed before this.
COMPARED_RUN = "2025-12-01 00:00:00"

# Files of the orders table that is clustered by store and SKU.
CLUSTERED_FILES = 64

# The day on which open orders are checked for being overdue.
OVERDUE_AS_OF = dt.date(2025, 12, 31)

# The Monday from which demand is forecast.
FORECAST_START = dt.date(2025, 12, 1)


def _lasting(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder of a table that lasts between runs, one per feed folder."""
    feed = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return lasting_dir(spark, f"{name}/{feed}")


def _orders(spark, d):
    return R.refine_orders(read_raw(spark, d, "orders"))


def _deliveries(spark, d, threshold=None):
    return R.refine_deliveries(read_raw(spark, d, "deliveries"), threshold=threshold)


def _inventory(spark, d):
    return R.refine_inventory(read_raw(spark, d, "inventory"))


def _products(spark, d):
    return R.refine_products(read_raw(spark, d, "products"))


def _stores(spark, d):
    return R.refine_stores(read_raw(spark, d, "stores"))


def _refined_all(spark, d) -> dict[str, DataFrame]:
    return {"deliveries": _deliveries(spark, d), "inventory": _inventory(spark, d),
            "orders": _orders(spark, d), "products": _products(spark, d),
            "stores": _stores(spark, d)}


# Refine jobs: replace each refined table whole and return the rows just written.

def refine_deliveries(spark: SparkSession, tables_dir: str,
                      threshold: int | None = None) -> DataFrame:
    """Refined deliveries: shifted rows realigned, rows without a delivery id dropped.

    With ``threshold``, ids up to it are read as aligned and those above it as shifted.
    """
    return replace_table(_deliveries(spark, tables_dir, threshold), "deliveries")


def refine_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined inventory snapshots with stock sentinels mapped."""
    return replace_table(_inventory(spark, tables_dir), "inventory")


def refine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined orders with both mixed-format dates resolved and flagged."""
    return replace_table(_orders(spark, tables_dir), "orders")


def refine_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined product list with cleaned prices."""
    return replace_table(_products(spark, tables_dir), "products")


def refine_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined store list, one row per store (latest opening date)."""
    return replace_table(_stores(spark, tables_dir), "stores")


# Published reports: views in the reporting namespace over the stored refined tables.
# Each job returns the report over the tables it has just written.

def publish_reporting_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five refined tables replaced and all three report views published, with row counts."""
    tables = reporting.replace_tables(_refined_all(spark, tables_dir))
    for name in reporting.REPORT_VIEWS:
        reporting.publish_report(spark, name)
    return reporting.published_objects(spark, list(tables))


def store_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and delivered orders per store and status (published view)."""
    stored = refine_orders(spark, tables_dir)
    reporting.publish_report(spark, "store_fill_rate")
    return fill_rate.store_fill_rate(stored)


def supplier_reliability_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and on-time deliveries per supplier and status (published view)."""
    stored = reporting.replace_tables({"orders": _orders(spark, tables_dir),
                                       "deliveries": _deliveries(spark, tables_dir)})
    reporting.publish_report(spark, "supplier_reliability_score")
    return suppliers.supplier_reliability_score(stored["orders"], stored["deliveries"])


def store_sku_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-SKU inventory metrics with the view's join fan-out (published view)."""
    stored = reporting.replace_tables({"orders": _orders(spark, tables_dir),
                                       "products": _products(spark, tables_dir),
                                       "inventory": _inventory(spark, tables_dir)})
    reporting.publish_report(spark, "store_sku_metrics")
    return inventory.store_sku_metrics(stored["orders"], stored["products"], stored["inventory"])


# Fill rate.

def store_fill_rate_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate per store."""
    return fill_rate.store_fill_rate_ratio(_orders(spark, tables_dir))


def approx_store_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate per store from HLL sketches."""
    return fill_rate.approx_store_fill_rate(_orders(spark, tables_dir))


def fill_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate per store region and format."""
    return fill_rate.fill_rate_by_region(_orders(spark, tables_dir), _stores(spark, tables_dir))


# Suppliers.

def supplier_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time share of deliveries with a status, per supplier."""
    return suppliers.supplier_on_time_rate(_orders(spark, tables_dir),
                                           _deliveries(spark, tables_dir))


def supplier_reliability_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time share per supplier and carrier."""
    return suppliers.supplier_reliability_by_carrier(_orders(spark, tables_dir),
                                                     _deliveries(spark, tables_dir))


def supplier_on_time_by_lead_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of deliveries within three days of the order date, per supplier."""
    return suppliers.supplier_on_time_by_lead_days(_orders(spark, tables_dir),
                                                   _deliveries(spark, tables_dir))


def lead_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lead days per supplier."""
    return suppliers.lead_time_percentiles(_orders(spark, tables_dir),
                                           _deliveries(spark, tables_dir))


def supplier_delay_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries after the expected date, per supplier."""
    return suppliers.supplier_delay_vs_expected(_orders(spark, tables_dir),
                                                _deliveries(spark, tables_dir))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per supplier combining volume, fill rate and on-time rates."""
    return suppliers.supplier_scorecard(_orders(spark, tables_dir),
                                        _deliveries(spark, tables_dir))


def carrier_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time share of deliveries with a status, per carrier."""
    return suppliers.carrier_on_time_rate(_deliveries(spark, tables_dir))


def supplier_lead_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, mean lead days and on-time share per supplier and order month."""
    return suppliers.supplier_lead_time_trend(_orders(spark, tables_dir),
                                              _deliveries(spark, tables_dir))


def delivery_delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per carrier and delay bucket against the expected date."""
    return suppliers.delivery_delay_by_carrier(_orders(spark, tables_dir),
                                               _deliveries(spark, tables_dir))


def delivery_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without deliveries and deliveries without orders."""
    return reconciliation.delivery_order_reconciliation(_orders(spark, tables_dir),
                                                        _deliveries(spark, tables_dir))


# Inventory.

def store_sku_metrics_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-SKU metrics without fan-out."""
    return inventory.store_sku_metrics_net(_orders(spark, tables_dir),
                                           _products(spark, tables_dir),
                                           _inventory(spark, tables_dir))


def latest_inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot of every store and SKU."""
    return inventory.latest_inventory_snapshot(_inventory(spark, tables_dir))


def reorder_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs at or below their reorder level, with the shortfall."""
    return inventory.reorder_list(_inventory(spark, tables_dir))


def inventory_value_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peso value of each store's latest stock."""
    return inventory.inventory_value_by_store(_inventory(spark, tables_dir),
                                              _products(spark, tables_dir))


def stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot days with stock out, per store and SKU."""
    return inventory.stockout_days(_inventory(spark, tables_dir))


def spoilage_risk_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-SKU pairs per category and spoilage-risk class."""
    net = inventory.store_sku_metrics_net(_orders(spark, tables_dir),
                                          _products(spark, tables_dir),
                                          _inventory(spark, tables_dir))
    return inventory.spoilage_risk_by_category(net, read_raw(spark, tables_dir, "products"))


def store_stock_cover_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of stock cover per store and product category."""
    return inventory.store_stock_cover_by_category(_orders(spark, tables_dir),
                                                   _inventory(spark, tables_dir),
                                                   read_raw(spark, tables_dir, "products"))


def store_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store: fill rate, at-risk and to-reorder SKU counts."""
    o = _orders(spark, tables_dir)
    return inventory.store_scorecard(_stores(spark, tables_dir), fill_rate.store_fill_rate_ratio(o),
                                     o, _products(spark, tables_dir), _inventory(spark, tables_dir))


# Orders.

def _current(spark, d):
    return orders.current_order_rows(read_raw(spark, d, "orders"))


def order_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each order."""
    return orders.order_current_status(read_raw(spark, tables_dir, "orders"))


def daily_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and units per store and order date, each order once."""
    return orders.daily_order_volume(_current(spark, tables_dir))


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and orders per normalised status."""
    return orders.order_status_summary(read_raw(spark, tables_dir, "orders"))


def top_ordered_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most ordered SKUs per store."""
    return orders.top_ordered_skus(_current(spark, tables_dir))


def monthly_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peso spend per month and category."""
    return orders.monthly_spend_by_category(_current(spark, tables_dir),
                                            read_raw(spark, tables_dir, "products"))


def abc_sku_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs ranked by spend, in classes A, B and C."""
    return spend.abc_sku_classes(_current(spark, tables_dir))


def dashboard_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate, punctuality and spend by month, region and category, with every subtotal.

    The table ``reporting.dashboard_kpis`` is replaced with it.
    """
    cube = spend.dashboard_kpi_cube(_current(spark, tables_dir), _deliveries(spark, tables_dir),
                                    _stores(spark, tables_dir), read_raw(spark, tables_dir, "products"))
    return replace_table(cube, "dashboard_kpis", reporting.REPORTING)


def order_price_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order prices against catalogue cost, per SKU."""
    return orders.order_price_deviation(_current(spark, tables_dir),
                                        _products(spark, tables_dir))


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between consecutive landed versions of orders."""
    return orders.order_status_transitions(read_raw(spark, tables_dir, "orders"))


def order_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and conflicting statuses per store."""
    return orders.order_duplicate_profile(read_raw(spark, tables_dir, "orders"))


def off_primary_supplier_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each store's orders placed off its primary supplier."""
    return orders.off_primary_supplier_orders(_current(spark, tables_dir),
                                              _stores(spark, tables_dir))


def orders_as_known_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each order was known in, with the period it was known for."""
    return order_history.orders_as_known_at(read_raw(spark, tables_dir, "orders"))


def ambiguous_date_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ambiguous order dates settled by the order's other dates.

    What stays open or impossible also goes to the table ``quarantine.date_escalations``.
    """
    found = date_resolution.resolve_ambiguous_dates(read_raw(spark, tables_dir, "orders"),
                                                    _deliveries(spark, tables_dir))
    path = f"{new_work_dir(spark, 'date_resolution')}/found"
    found.write.parquet(path)
    found = spark.read.parquet(path)
    replace_table(found.where("outcome <> 'RESOLVED'"), "date_escalations", "quarantine")
    return found


# Purchasing.

def overdue_orders(spark: SparkSession, tables_dir: str,
                   as_of: dt.date = OVERDUE_AS_OF) -> DataFrame:
    """Orders still open after their expected delivery date."""
    return purchasing.overdue_orders(orders.current_order_rows(read_raw(spark, tables_dir, "orders")),
                                     _deliveries(spark, tables_dir), as_of)


def purchase_proposal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to buy now: pairs short of their reorder level even after open orders arrive."""
    return purchasing.purchase_proposal(
        orders.current_order_rows(read_raw(spark, tables_dir, "orders")),
        _deliveries(spark, tables_dir), _inventory(spark, tables_dir),
        _products(spark, tables_dir), _stores(spark, tables_dir))


def stock_transfer_proposal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus stock that stores can pass to short stores of their region."""
    return transfers.stock_transfer_proposal(_inventory(spark, tables_dir), _products(spark, tables_dir),
                                             _stores(spark, tables_dir))


def unit_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units received over units ordered per store."""
    return purchasing.unit_fill_rate(
        orders.current_order_rows(read_raw(spark, tables_dir, "orders")),
        _deliveries(spark, tables_dir), read_raw(spark, tables_dir, "receipts"))


# Stock flow.

def _lots(spark, d):
    return lots.daily_lots(_current(spark, d), _deliveries(spark, d), read_raw(spark, d, "receipts"))


def stock_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the stock on the shelves, first in first out, and units past their shelf life."""
    return lots.stock_ageing(_lots(spark, tables_dir), _inventory(spark, tables_dir),
                             _products(spark, tables_dir))


def actual_stock_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per store and SKU from stock counts and goods received."""
    return lots.actual_stock_usage(_lots(spark, tables_dir), _inventory(spark, tables_dir))


def stock_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each store had on its shelf on the day it placed an order."""
    return stock_history.stock_at_order_time(_current(spark, tables_dir), _inventory(spark, tables_dir))


def stockout_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and length of each unbroken stockout."""
    return stock_history.stockout_spells(_inventory(spark, tables_dir))


def weekly_demand_forecast(spark: SparkSession, tables_dir: str,
                           start: dt.date = FORECAST_START) -> DataFrame:
    """Units per store, category and week for four weeks ahead, beside what was ordered."""
    demand = forecast.daily_demand(_current(spark, tables_dir),
                                   read_raw(spark, tables_dir, "products"))
    return forecast.weekly_demand_forecast(demand, start)


def order_fulfilment_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact table, replaced whole and partitioned by order date."""
    fact = facts.order_fulfilment_fact(
        _current(spark, tables_dir), _deliveries(spark, tables_dir),
        read_raw(spark, tables_dir, "receipts"),
        dimensions.store_versions(read_raw(spark, tables_dir, "stores")))
    return reporting.replace_partitioned_table(fact, "order_fulfilment", "order_date")


# Dimensions.

def supplier_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per supplier seen on orders or as a primary supplier."""
    return dimensions.supplier_dimension(read_raw(spark, tables_dir, "orders"),
                                         _stores(spark, tables_dir))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest listing per SKU, replacing the product dimension table whole."""
    df = dimensions.product_dimension(read_raw(spark, tables_dir, "products"))
    return replace_table(df, "product_dimension")


def product_pack_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack quantity and unit read from product names."""
    return dimensions.product_pack_size(read_raw(spark, tables_dir, "products"))


def store_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of each store's attributes."""
    return dimensions.store_versions(read_raw(spark, tables_dir, "stores"))


def store_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store sites registered more than once under different ids."""
    return linkage.link_store_records(read_raw(spark, tables_dir, "registrations"))


def store_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting store dimension after merging what landed since the last run, day by day."""
    root = _lasting(spark, tables_dir, "store_dimension")
    return writes.store_dimension_upsert(spark, read_raw(spark, tables_dir, "stores"), root)


# Quality.

def raw_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against distinct keys per raw feed."""
    return quality.key_uniqueness(read_all_raw(spark, tables_dir))


def refined_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against distinct keys per refined table."""
    return quality.key_uniqueness(_refined_all(spark, tables_dir))


def approx_feed_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per raw feed."""
    return quality.approx_key_cardinality(read_all_raw(spark, tables_dir))


def raw_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns and types of the raw feeds."""
    return quality.schema_report(spark, read_all_raw(spark, tables_dir), RAW_COLUMNS)


def refined_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the refined tables."""
    return quality.schema_report(spark, _refined_all(spark, tables_dir))


def constant_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw columns holding a single value."""
    return quality.constant_column_profile(read_all_raw(spark, tables_dir))


def quality_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows needing follow-up, written to a quarantine table."""
    df = quality.quality_exceptions(read_raw(spark, tables_dir, "orders"),
                                    read_raw(spark, tables_dir, "deliveries"))
    return replace_table(df, "exceptions", "quarantine")


def reference_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that refer to unknown stores, SKUs, orders or deliveries; they go to quarantine."""
    tables = _refined_all(spark, tables_dir) | {"receipts": read_raw(spark, tables_dir, "receipts")}
    orphans = replace_table(references.orphan_rows(tables), "orphans", "quarantine")
    return references.reference_integrity(tables, orphans)


def load_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed and landing day over the landing year."""
    return quality.load_completeness(spark, read_all_raw(spark, tables_dir),
                                     COMPLETENESS_START, COMPLETENESS_END)


def refined_table_diff(spark: SparkSession, tables_dir: str, before: str = COMPARED_RUN) -> DataFrame:
    """What the refined tables gained, lost or changed since a run at ``before``."""
    def refined(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {name: getattr(R, f"refine_{name}")(df) for name, df in raw.items()}

    raw = read_all_raw(spark, tables_dir)
    earlier = {name: df.where(F.col("landed_at") < F.lit(before).cast("timestamp_ntz"))
               for name, df in raw.items()}
    return table_diff.diff_tables(refined(earlier), refined(raw))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the raw feeds that one or two others determine."""
    return reduce(DataFrame.unionByName, [
        dependencies.column_dependencies(df.drop("landing_path", "landed_at"), name)
        for name, df in read_all_raw(spark, tables_dir).items()])


def load_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads that are unusually small or large for their weekday."""
    feeds = {feed: read_raw(spark, tables_dir, feed) for feed in loads.ANOMALY_FEEDS}
    return loads.load_anomalies(spark, feeds, COMPLETENESS_START, COMPLETENESS_END)


def late_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that arrived a day or more late."""
    return quality.late_load_report(read_all_raw(spark, tables_dir))


def inventory_sentinel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock sentinels, NULLs and negatives per store."""
    return quality.inventory_sentinel_profile(read_raw(spark, tables_dir, "inventory"))


def date_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per date class, for both order date columns."""
    return quality.date_quality_summary(read_raw(spark, tables_dir, "orders"))


def ambiguous_date_order_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-first or day-first habit of each supplier."""
    return quality.ambiguous_date_order_inference(read_raw(spark, tables_dir, "orders"))


# Day-partitioned refined orders.

def _orders_by_day(spark: SparkSession, tables_dir: str) -> str:
    return _lasting(spark, tables_dir, "refined_orders_by_day")


def partitioned_refined_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined orders written partitioned by landing day, read back whole."""
    root = _orders_by_day(spark, tables_dir)
    writes.write_all_days(read_raw(spark, tables_dir, "orders"), root)
    return writes.read_days(spark, root)


def multi_day_reprocess(spark: SparkSession, tables_dir: str, start: dt.date = REPROCESS_START,
                        end: dt.date = REPROCESS_END) -> DataFrame:
    """A range of landing days rebuilt in the table of ``partitioned_refined_write``.

    The table is written whole if it is absent; otherwise only these days are.
    """
    root, raw = _orders_by_day(spark, tables_dir), read_raw(spark, tables_dir, "orders")
    if writes.has_days(spark, root):
        writes.reprocess_days(raw, root, start, end)
    else:
        writes.write_all_days(raw, root)
    return writes.read_days(spark, root, start, end)


# Storage.

def clustered_orders(spark: SparkSession, tables_dir: str, files: int = CLUSTERED_FILES) -> DataFrame:
    """Refined orders stored so that a filter on store or SKU alone reads few files.

    Returns how many files each store and each SKU needs.
    """
    path = f"{new_work_dir(spark, 'clustered_orders')}/orders"
    raw = read_raw(spark, tables_dir, "orders")
    clustering.write_clustered(R.refine_orders(raw), path, writes.CLUSTER_COLUMNS, files)
    ensure_namespace(spark, reporting.REFINED)
    register_table(spark, f"{reporting.REFINED}.clustered_orders", path)
    return clustering.files_to_read(spark.read.parquet(path), writes.CLUSTER_COLUMNS)


def unused_folder_cleanup(spark: SparkSession, tables_dir: str, min_age: float = 0,
                          refreshes: int = 3) -> DataFrame:
    """Refresh the refined tables several times and remove the copies that no table uses.

    Unused files younger than ``min_age`` seconds stay for their readers.
    """
    return storage.refresh_and_clean(storage.TableStore(spark), _refined_all(spark, tables_dir),
                                     refreshes, min_age)
