"""Store fill rate: how many of a store's orders were delivered.

An order counts once however many rows (repeats, status updates) it has; it
counts as delivered when any of its rows has the status DELIVERED in any case
(surrounding spaces are not removed, so ' Delivered' does not count).

At scale every report first reduces the orders to one row per (store, order)
with a delivered flag.  That shuffle is keyed on the order id too, so a store
holding a large share of the rows is spread over many tasks; the following
per-store aggregate only sees one row per order and runs partially before
its own (small) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.metrics import safe_ratio
from stockflow.operators.refine_sql import REFINED_CTES_SQL

DELIVERED = "DELIVERED"

# Sketch precision for approximate distinct counts (2^14 registers, ~0.8% error).
SKETCH_LG_K = 14


def is_delivered(status) -> F.Column:
    """True for the status DELIVERED in any case, untrimmed; NULL status is not delivered."""
    return F.coalesce(F.upper(status) == DELIVERED, F.lit(False))


def store_fill_rate(orders: DataFrame) -> DataFrame:
    """Distinct orders and distinct delivered orders per store and status as written.

    The status is a grouping key, so within a group the delivered count is
    either 0 or the whole group: it is derived from the group's status rather
    than counted a second time, which keeps the plan to a single distinct count.
    """
    counted = orders.groupBy("store_id", "status").agg(
        F.count_distinct("order_id").alias("order_count"))
    return counted.select(
        "store_id", "status", "order_count",
        F.when(is_delivered(F.col("status")), F.col("order_count"))
        .otherwise(F.lit(0)).cast("bigint").alias("delivered_order_count"))


def orders_delivered_flag(orders: DataFrame, keys: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """One row per (keys, order_id) with ``delivered``: any of its rows delivered."""
    return (orders.groupBy(*keys, "order_id")
                  .agg(F.max(is_delivered(F.col("status"))).alias("delivered")))


def fill_rate_by(orders: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct orders, distinct delivered orders and their ratio per ``keys``."""
    per_order = orders_delivered_flag(orders, keys)
    has_id = F.col("order_id").isNotNull()
    counted = per_order.groupBy(*keys).agg(
        F.count("order_id").alias("order_count"),
        F.count(F.when(has_id & F.col("delivered"), True)).alias("delivered_order_count"))
    return counted.withColumn(
        "fill_rate", safe_ratio(F.col("delivered_order_count"), F.col("order_count")))


def store_fill_rate_ratio(orders: DataFrame) -> DataFrame:
    """Fill rate per store: distinct delivered orders over distinct orders (NULL for none)."""
    return fill_rate_by(orders, ("store_id",))


def store_order_sketches(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Mergeable HLL sketches of each store's order ids and delivered order ids.

    Sketches of different periods can be stored and combined with
    ``hll_union_agg``, so a dashboard refresh only sketches new rows.
    """
    delivered_id = F.when(is_delivered(F.col("status")), F.col("order_id"))
    return orders.groupBy("store_id").agg(
        F.hll_sketch_agg("order_id", lg_k).alias("order_sketch"),
        F.hll_sketch_agg(delivered_id, lg_k).alias("delivered_sketch"))


def approx_store_fill_rate(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Store fill rate from approximate distinct counts (HLL sketches)."""
    sketches = store_order_sketches(orders, lg_k)
    counted = sketches.select(
        "store_id",
        F.hll_sketch_estimate("order_sketch").alias("order_count"),
        F.hll_sketch_estimate("delivered_sketch").alias("delivered_order_count"))
    return counted.withColumn(
        "fill_rate", safe_ratio(F.col("delivered_order_count"), F.col("order_count")))


def fill_rate_by_region(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Fill rate per store region and format, over orders of known (refined) stores.

    Orders are reduced to one row per (store, order) before meeting the store
    dimension, so the join sees far fewer rows than the order feed; distinct
    orders are then counted per (region, format), where one order id seen
    under two stores of the group still counts once.
    """
    per_order = orders_delivered_flag(orders.where(F.col("store_id").isNotNull()))
    counted = (per_order.join(stores.select("store_id", "region", "format"), "store_id")
               .groupBy("region", "format").agg(
                   F.count_distinct("store_id").alias("store_count"),
                   F.count_distinct("order_id").alias("order_count"),
                   F.count_distinct(F.when(F.col("delivered"), F.col("order_id")))
                   .alias("delivered_order_count")))
    return counted.withColumn(
        "fill_rate", safe_ratio(F.col("delivered_order_count"), F.col("order_count")))


STORE_FILL_RATE_SQL = f"""
WITH {REFINED_CTES_SQL}
SELECT store_id, status, count(DISTINCT order_id) AS order_count,
       count(DISTINCT CASE WHEN upper(status) = 'DELIVERED' THEN order_id END)
           AS delivered_order_count
FROM refined_orders GROUP BY 1, 2
"""

STORE_FILL_RATE_RATIO_SQL = f"""
WITH {REFINED_CTES_SQL}
SELECT store_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT CASE WHEN upper(status) = 'DELIVERED' THEN order_id END)
           AS delivered_order_count,
       count(DISTINCT CASE WHEN upper(status) = 'DELIVERED' THEN order_id END)::DOUBLE
           / nullif(count(DISTINCT order_id), 0) AS fill_rate
FROM refined_orders GROUP BY 1
"""

FILL_RATE_BY_REGION_SQL = f"""
WITH {REFINED_CTES_SQL},
joined AS (
    SELECT s.region, s.format, o.store_id, o.order_id, o.status
    FROM refined_orders o JOIN refined_stores s ON o.store_id = s.store_id)
SELECT region, format, count(DISTINCT store_id) AS store_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT CASE WHEN upper(status) = 'DELIVERED' THEN order_id END)
           AS delivered_order_count,
       count(DISTINCT CASE WHEN upper(status) = 'DELIVERED' THEN order_id END)::DOUBLE
           / nullif(count(DISTINCT order_id), 0) AS fill_rate
FROM joined GROUP BY 1, 2
"""
