"""The order fact table: one row per order with its dimension keys and how it was fulfilled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.refine_sql import REFINED_CTES_SQL
from stockflow.plans.dimensions import STORE_VERSIONS_SQL
from stockflow.plans.lots import LOTS_SQL
from stockflow.plans.purchasing import order_deliveries


def order_fulfilment_fact(current: DataFrame, deliveries: DataFrame, raw_receipts: DataFrame,
                          versions: DataFrame) -> DataFrame:
    """Current orders with store version, deliveries, units received and days late.

    ``versions`` is the store history.  It is folded to one row per store, so
    the version current on the order date is looked up without a range join.
    units_received is null as long as no delivery of the order was counted.
    """
    history = versions.groupBy("store_id").agg(
        F.collect_list(F.struct("version", "valid_from")).alias("history"))
    begun = F.filter("history", lambda v: v["valid_from"] <= F.col("order_date_refined"))
    arrived = (order_deliveries(deliveries, raw_receipts).groupBy("order_id")
               .agg(F.count("*").alias("delivery_count"), F.sum("units").alias("units_received"),
                    F.min("first_date").alias("first_delivery_date"),
                    F.max("last_date").alias("last_delivery_date")))
    return (current.join(history, "store_id", "left").join(arrived, "order_id", "left")
            .select("order_id", "store_id", "sku_id", "supplier_id",
                    F.array_max(F.transform(begun, lambda v: v["version"])).alias("store_version"),
                    F.col("order_date_refined").alias("order_date"), "expected_delivery_date",
                    "status", "quantity_ordered",
                    F.coalesce("delivery_count", F.lit(0).cast("long")).alias("delivery_count"),
                    "units_received", "first_delivery_date", "last_delivery_date",
                    F.date_diff("last_delivery_date", "expected_delivery_date").alias("days_late")))


ORDER_FULFILMENT_FACT_SQL = f"""
WITH {REFINED_CTES_SQL}, {LOTS_SQL},
versions AS ({STORE_VERSIONS_SQL}),
arrived AS (
    SELECT order_id, count(DISTINCT delivery_id) AS delivery_count,
           min(actual_delivery_date) AS first_delivery_date,
           max(actual_delivery_date) AS last_delivery_date
    FROM refined_deliveries GROUP BY 1),
counted AS (
    SELECT order_id, CAST(sum(units) AS BIGINT) AS units_received
    FROM (SELECT DISTINCT order_id, delivery_id FROM refined_deliveries) JOIN receipts USING (delivery_id)
    GROUP BY 1)
SELECT o.order_id, o.store_id, o.sku_id, o.supplier_id,
       (SELECT max(v.version) FROM versions v
        WHERE v.store_id = o.store_id AND v.valid_from <= o.order_date_refined) AS store_version,
       o.order_date_refined AS order_date, o.expected_delivery_date, o.status, o.quantity_ordered,
       coalesce(a.delivery_count, 0) AS delivery_count, c.units_received, a.first_delivery_date,
       a.last_delivery_date,
       date_diff('day', o.expected_delivery_date, a.last_delivery_date) AS days_late
FROM current_rows o LEFT JOIN arrived a ON o.order_id = a.order_id
LEFT JOIN counted c ON o.order_id = c.order_id
"""
