"""Open orders, what to buy next, and units received against units ordered.

An order is open until its status says delivered or cancelled or a delivery
names it.  Orders and deliveries meet on the order id only, after each side
has been reduced to one row per order, so repeated feed lines never multiply.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.casts import strict_long
from stockflow.functions.lineage import landing_date_from_path
from stockflow.plans.inventory import latest_snapshots, sku_catalogue_cost
from stockflow.plans.orders import CANCELLED, normalized_status

DELIVERED = "DELIVERED"


def open_orders(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of ``current`` neither delivered nor cancelled by status, nor named by a delivery."""
    closed = F.coalesce(normalized_status(F.col("status")).isin(DELIVERED, CANCELLED),
                        F.lit(False))
    named = deliveries.select("order_id").where(F.col("order_id").isNotNull())
    return current.where(~closed).join(named, "order_id", "left_anti")


def overdue_orders(current: DataFrame, deliveries: DataFrame, as_of: dt.date) -> DataFrame:
    """Open orders expected before ``as_of``, with days overdue and value.

    Orders whose expected date is missing, ambiguous or unreadable are left out.
    """
    late = current.where(F.col("expected_delivery_date") < F.lit(as_of))
    return open_orders(late, deliveries).select(
        "order_id", "supplier_id", "store_id", "sku_id", "expected_delivery_date",
        F.date_diff(F.lit(as_of), "expected_delivery_date").alias("days_overdue"),
        "quantity_ordered", (F.col("quantity_ordered") * F.col("unit_cost")).alias("open_value"))


def purchase_proposal(current: DataFrame, deliveries: DataFrame, inventory: DataFrame,
                      products: DataFrame, stores: DataFrame) -> DataFrame:
    """Pairs whose latest known stock and open orders stay below the reorder level.

    Reversals (negative orders) don't count as units on order.
    """
    latest = (latest_snapshots(inventory, known_quantity=True)
              .where(F.col("reorder_level").isNotNull())
              .select("store_id", "sku_id", "quantity_on_hand", "reorder_level"))
    on_order = (open_orders(current.where(F.col("quantity_ordered") > 0), deliveries)
                .groupBy("store_id", "sku_id")
                .agg(F.sum("quantity_ordered").alias("units_on_order")))
    missing = F.col("reorder_level") - F.col("quantity_on_hand") - F.col("units_on_order")
    short = (latest.join(on_order, ["store_id", "sku_id"], "left")
             .withColumn("units_on_order", F.coalesce("units_on_order", F.lit(0).cast("long")))
             .withColumn("proposed_units", missing).where(F.col("proposed_units") > 0))
    supplied = stores.select("store_id", F.col("primary_supplier").alias("supplier_id"))
    return (short.join(supplied, "store_id", "left")
            .join(sku_catalogue_cost(products), "sku_id", "left")
            .select("store_id", "sku_id", "quantity_on_hand", "units_on_order", "reorder_level",
                    "proposed_units", "supplier_id", F.col("catalogue_cost").alias("unit_cost"),
                    (F.col("proposed_units") * F.col("catalogue_cost")).alias("proposed_value")))


def received_quantities(raw_receipts: DataFrame) -> DataFrame:
    """Units counted in per delivery: the last landed count, the greatest of those landed together."""
    count = F.struct(landing_date_from_path(F.col("landing_path")).alias("landing_date"),
                     "landed_at",
                     strict_long(F.col("quantity_received"), "quantity_received").alias("units"))
    return (raw_receipts.where(F.col("delivery_id").isNotNull())
            .groupBy("delivery_id").agg(F.max(count).alias("last"))
            .select("delivery_id", F.col("last.units").alias("units")))


def order_deliveries(deliveries: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Each delivery of each order once: its units (null if not counted) and its dates.

    Repeated delivery lines with different dates give the earliest as
    first_date and the latest as last_date.
    """
    paired = (deliveries.where(F.col("order_id").isNotNull()).groupBy("order_id", "delivery_id")
              .agg(F.min("actual_delivery_date").alias("first_date"),
                   F.max("actual_delivery_date").alias("last_date")))
    return paired.join(received_quantities(raw_receipts), "delivery_id", "left")


def unit_fill_rate(current: DataFrame, deliveries: DataFrame,
                   raw_receipts: DataFrame) -> DataFrame:
    """Units received over units ordered per store, whatever the orders' status.

    A delivery that names several orders counts for each of them.
    """
    received = (deliveries.select("order_id", "delivery_id").where(F.col("order_id").isNotNull())
                .distinct().join(received_quantities(raw_receipts), "delivery_id")
                .groupBy("order_id").agg(F.sum("units").alias("units")))
    totals = (current.where(F.col("quantity_ordered") > 0).join(received, "order_id", "left")
              .groupBy("store_id")
              .agg(F.count("*").alias("order_count"),
                   F.sum("quantity_ordered").alias("units_ordered"),
                   F.coalesce(F.sum("units"), F.lit(0).cast("long")).alias("units_received")))
    return totals.withColumn("unit_fill_rate", F.col("units_received") / F.col("units_ordered"))
