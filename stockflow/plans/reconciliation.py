"""Orders and deliveries that do not find each other.

Both sides are reduced to their distinct ids before the anti-joins, so a
repeated line never adds shuffle volume and each id is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.refine_sql import REFINED_CTES_SQL


def delivery_order_reconciliation(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders never delivered and deliveries naming no known order, as (kind, record_id)."""
    order_ids = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    named = (deliveries.where(F.col("order_id").isNotNull())
             .select("order_id").distinct())
    undelivered = order_ids.join(named, "order_id", "left_anti").select(
        F.lit("order_without_delivery").alias("kind"), F.col("order_id").alias("record_id"))
    links = deliveries.where(F.col("delivery_id").isNotNull()).select(
        "delivery_id", "order_id").distinct()
    orphan = (links.join(order_ids, "order_id", "left_anti")
              .select(F.lit("delivery_without_order").alias("kind"),
                      F.col("delivery_id").alias("record_id"))
              .distinct())
    return undelivered.unionByName(orphan)


DELIVERY_ORDER_RECONCILIATION_SQL = f"""
WITH {REFINED_CTES_SQL}
SELECT DISTINCT 'order_without_delivery' AS kind, o.order_id AS record_id
FROM refined_orders o
WHERE o.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM refined_deliveries d WHERE d.order_id = o.order_id)
UNION ALL
SELECT DISTINCT 'delivery_without_order', d.delivery_id
FROM refined_deliveries d
WHERE d.delivery_id IS NOT NULL
  AND (d.order_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM refined_orders o WHERE o.order_id = d.order_id))
"""
