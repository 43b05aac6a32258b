"""Store-SKU inventory reports: days of inventory, reorder need, spoilage risk, stock value.

``store_sku_metrics`` reproduces the published view exactly, including the
fan-out of its joins: every order row of a store and SKU meets every product
row of the SKU and every snapshot of the pair, so summed stock and reorder
level are multiplied by (order rows x product rows).  Rather than building
that product, each table is aggregated to one row per key first and the
multiplication is applied to the sums, which gives the same numbers with
joins over small per-key tables.

``store_sku_metrics_net`` is the corrected report: reversals excluded from
demand, only the latest snapshot per pair, one shelf life per SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.casts import clamp_negative
from stockflow.functions.metrics import (
    HIGH_RISK,
    days_of_inventory,
    remaining_shelf_life,
    reorder_flag,
    spoilage_risk,
)
from stockflow.operators.latest import latest_by_max
from stockflow.operators.refine_sql import REFINED_CTES_SQL

PAIR = ("store_id", "sku_id")

# Ordering of snapshots of a pair, newest first wins (NULLs lowest at every step).
SNAPSHOT_ORDER = ("snapshot_date", "last_updated", "inventory_id", "quantity_on_hand",
                  "reorder_level")


def _metrics(df: DataFrame, stock: str, level: str, demand: str) -> DataFrame:
    days = days_of_inventory(F.col(stock), F.col(demand))
    return df.select(
        "store_id", "sku_id", "shelf_life_days",
        days.alias("days_of_inventory"),
        reorder_flag(F.col(stock), F.col(level)).alias("reorder_flag"),
        remaining_shelf_life(F.col("shelf_life_days"), days).alias("remaining_shelf_life"),
        spoilage_risk(days, F.col("shelf_life_days"), F.col(stock), F.col(demand))
        .alias("spoilage_risk"))


def store_sku_metrics(orders: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Days of inventory, reorder flag, remaining shelf life and spoilage risk per store, SKU
    and shelf life, with the published view's join fan-out.

    Per pair: ``n`` order rows (NULL quantities included) and the mean clamped
    quantity; per SKU and shelf life: ``p`` product rows; per pair: summed known
    stock and reorder level.  Stock and level are then ``n * p`` times those sums.
    """
    order_agg = (orders.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
                 .groupBy(*PAIR).agg(
                     F.count("*").alias("n"),
                     F.avg(clamp_negative(F.col("quantity_ordered"))).alias("demand")))
    product_agg = (products.where(F.col("sku_id").isNotNull()
                                  & F.col("shelf_life_days").isNotNull())
                   .groupBy("sku_id", "shelf_life_days").agg(F.count("*").alias("p")))
    stock_agg = (inventory.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull()
                                 & F.col("quantity_on_hand").isNotNull())
                 .groupBy(*PAIR).agg(F.sum("quantity_on_hand").alias("stock_sum"),
                                     F.sum("reorder_level").alias("level_sum")))
    fan = F.col("n") * F.col("p")
    joined = (order_agg.join(stock_agg, list(PAIR)).join(product_agg, "sku_id")
              .withColumn("stock", F.col("stock_sum") * fan)
              .withColumn("level", F.col("level_sum") * fan))
    return _metrics(joined, "stock", "level", "demand")


def latest_snapshots(inventory: DataFrame, known_quantity: bool) -> DataFrame:
    """The newest snapshot of each store and SKU, with ``snapshot_count``.

    Rows need a store, SKU and snapshot date; with ``known_quantity`` also a
    stock figure.  Newest is the greatest snapshot date, then last update,
    inventory id, quantity and level (NULLs lowest).  The files' landing order
    plays no part.  ``snapshot_count`` counts the rows considered.
    """
    cond = (F.col("snapshot_date").isNotNull() & F.col("store_id").isNotNull()
            & F.col("sku_id").isNotNull())
    if known_quantity:
        cond = cond & F.col("quantity_on_hand").isNotNull()
    return latest_by_max(inventory.where(cond), PAIR, SNAPSHOT_ORDER,
                         extra_aggs=[F.count("*").alias("snapshot_count")])


def latest_inventory_snapshot(inventory: DataFrame) -> DataFrame:
    """The newest snapshot of every store and SKU (its quantity may be unknown)."""
    return latest_snapshots(inventory, known_quantity=False).select(
        "store_id", "sku_id", "inventory_id", "snapshot_date", "quantity_on_hand",
        "reorder_level", "last_updated", "snapshot_count")


def sku_shelf_life(products: DataFrame) -> DataFrame:
    """One shelf life per SKU: the largest known among its product rows."""
    return (products.where(F.col("sku_id").isNotNull())
            .groupBy("sku_id").agg(F.max("shelf_life_days").alias("shelf_life_days"))
            .where(F.col("shelf_life_days").isNotNull()))


def sku_catalogue_cost(products: DataFrame) -> DataFrame:
    """One catalogue cost per SKU: the largest known among its product rows."""
    return (products.where(F.col("sku_id").isNotNull())
            .groupBy("sku_id").agg(F.max("unit_cost").alias("catalogue_cost"))
            .where(F.col("catalogue_cost").isNotNull()))


def sku_category(raw_products: DataFrame) -> DataFrame:
    """One category per SKU: the smallest known text among its product rows."""
    return (raw_products.where(F.col("sku_id").isNotNull())
            .groupBy("sku_id").agg(F.min("category").alias("category")))


def store_sku_metrics_net(orders: DataFrame, products: DataFrame,
                          inventory: DataFrame) -> DataFrame:
    """Store-SKU metrics without fan-out: demand from non-negative quantities only, stock
    and level from the latest known snapshot, the SKU's largest shelf life."""
    joined = _stocked_pairs(orders, products, inventory, "inner")
    return _metrics(joined, "stock", "level", "demand")


def _stocked_pairs(orders: DataFrame, products: DataFrame, inventory: DataFrame,
                   how: str) -> DataFrame:
    """Pairs with a known stock: stock, level, demand, ``ordered`` and shelf_life_days.

    ``how`` joins orders and shelf lives; with "left", pairs without them stay, with nulls.
    """
    qty = F.col("quantity_ordered")
    demand = (orders.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
              .groupBy(*PAIR).agg(F.avg(F.when(qty >= 0, qty)).alias("demand"),
                                  F.count("*").alias("ordered")))
    latest = latest_snapshots(inventory, known_quantity=True).select(
        *PAIR, F.col("quantity_on_hand").alias("stock"), F.col("reorder_level").alias("level"))
    return latest.join(demand, list(PAIR), how).join(sku_shelf_life(products), "sku_id", how)


def reorder_list(inventory: DataFrame) -> DataFrame:
    """Pairs whose latest known stock is at or below the reorder level (or the level is
    unknown), with the shortfall to bring stock up to the level."""
    latest = latest_snapshots(inventory, known_quantity=True)
    listed = latest.where(F.coalesce(F.col("quantity_on_hand") <= F.col("reorder_level"),
                                     F.lit(True)))
    return listed.select(
        "store_id", "sku_id", "snapshot_date", "quantity_on_hand", "reorder_level",
        (F.col("reorder_level") - F.col("quantity_on_hand")).alias("shortfall"))


def inventory_value_by_store(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Peso value of each store's latest known stock at catalogue cost."""
    latest = latest_snapshots(inventory, known_quantity=True)
    priced = latest.join(sku_catalogue_cost(products), "sku_id")
    return priced.groupBy("store_id").agg(
        F.count("*").alias("sku_count"),
        F.sum("quantity_on_hand").alias("units_on_hand"),
        F.sum(F.col("quantity_on_hand") * F.col("catalogue_cost")).alias("stock_value"))


def stockout_days(inventory: DataFrame) -> DataFrame:
    """Per store and SKU, snapshot days and days with stock out (at or below zero)."""
    known = inventory.where(F.col("snapshot_date").isNotNull()
                            & F.col("quantity_on_hand").isNotNull())
    per_day = known.groupBy(*PAIR, "snapshot_date").agg(
        F.min("quantity_on_hand").alias("lowest"))
    counted = per_day.groupBy(*PAIR).agg(
        F.count("*").alias("snapshot_days"),
        F.count(F.when(F.col("lowest") <= 0, True)).alias("stockout_days"))
    return counted.withColumn(
        "stockout_share", F.col("stockout_days").cast("double") / F.col("snapshot_days"))


def spoilage_risk_by_category(net_metrics: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Store-SKU pairs per product category and spoilage-risk class."""
    with_cat = net_metrics.join(sku_category(raw_products), "sku_id", "left")
    return with_cat.groupBy("category", "spoilage_risk").agg(
        F.count("*").alias("pair_count"),
        F.avg("days_of_inventory").alias("mean_days_of_inventory"))


def store_stock_cover_by_category(orders: DataFrame, inventory: DataFrame,
                                  raw_products: DataFrame) -> DataFrame:
    """Days of stock cover per store and product category, for category replenishment.

    Per pair: stock is the latest known snapshot's quantity and demand the
    mean non-negative order quantity (as in the net metrics).  Per store and
    category: pairs with a latest snapshot, their summed stock, the summed
    demand of pairs that have one, and cover = stock / demand (NULL without
    demand).  Pre-aggregation keeps every join at one row per pair.
    """
    qty = F.col("quantity_ordered")
    demand = (orders.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
              .groupBy(*PAIR).agg(F.avg(F.when(qty >= 0, qty)).alias("demand")))
    latest = latest_snapshots(inventory, known_quantity=True).select(
        *PAIR, F.col("quantity_on_hand").alias("stock"))
    pairs = (latest.join(demand, list(PAIR), "left")
             .join(sku_category(raw_products), "sku_id", "left"))
    counted = pairs.groupBy("store_id", "category").agg(
        F.count("*").alias("pair_count"), F.sum("stock").alias("units_on_hand"),
        F.sum("demand").alias("demand"))
    return counted.withColumn(
        "days_of_cover", days_of_inventory(F.col("units_on_hand"), F.col("demand")))


def store_scorecard(stores: DataFrame, fill_rates: DataFrame, orders: DataFrame,
                    products: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per store: fill rate and counts of at-risk and to-reorder SKUs.

    Both counts come from one pass over the latest snapshots.  Risk needs
    orders and a shelf life; the need to reorder doesn't.
    """
    pairs = _stocked_pairs(orders, products, inventory, "left")
    judged = F.col("ordered").isNotNull() & F.col("shelf_life_days").isNotNull()
    risk = spoilage_risk(days_of_inventory(F.col("stock"), F.col("demand")),
                         F.col("shelf_life_days"), F.col("stock"), F.col("demand"))
    counts = pairs.groupBy("store_id").agg(
        F.count_if(judged).alias("pair_count"),
        F.count_if(judged & risk.startswith(HIGH_RISK)).alias("high_risk_count"),
        F.count_if(F.coalesce(F.col("stock") <= F.col("level"), F.lit(True))).alias("reorder_count"))
    return (stores.select("store_id", "region", "format")
            .join(fill_rates.select("store_id", "fill_rate"), "store_id", "left")
            .join(counts, "store_id", "left")
            .select("store_id", "region", "format", "fill_rate",
                    F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
                    F.coalesce("high_risk_count", F.lit(0)).alias("high_risk_count"),
                    F.coalesce("reorder_count", F.lit(0)).alias("reorder_count")))


LATEST_KNOWN_SQL = """
latest_known AS (
    SELECT * FROM refined_inventory
    WHERE quantity_on_hand IS NOT NULL AND snapshot_date IS NOT NULL
      AND store_id IS NOT NULL AND sku_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, sku_id
        ORDER BY snapshot_date DESC, last_updated DESC NULLS LAST, inventory_id DESC NULLS LAST,
                 quantity_on_hand DESC, reorder_level DESC NULLS LAST) = 1)
"""

# Metrics from per-pair (stock, level, demand, shelf_life_days), as an SQL select list.
_METRIC_COLUMNS_SQL = """
    store_id, sku_id, shelf_life_days,
    days AS days_of_inventory,
    CASE WHEN stock > level THEN 'NO' ELSE 'YES' END AS reorder_flag,
    shelf_life_days - days AS remaining_shelf_life,
    CASE WHEN days < shelf_life_days THEN 'LOW RISK'
         WHEN days >= shelf_life_days THEN 'HIGH RISK'
         WHEN stock IS NULL THEN 'INVALID DATA'
         ELSE 'HIGH RISK (NO DEMAND)' END AS spoilage_risk"""

_NET_SQL = f"""
{LATEST_KNOWN_SQL},
demand AS (
    SELECT store_id, sku_id,
           avg(CASE WHEN quantity_ordered >= 0 THEN quantity_ordered END) AS demand
    FROM refined_orders GROUP BY 1, 2),
shelf AS (SELECT sku_id, max(shelf_life_days) AS shelf_life_days
          FROM refined_products GROUP BY 1 HAVING max(shelf_life_days) IS NOT NULL),
net_base AS (
    SELECT d.store_id, d.sku_id, s.shelf_life_days, l.quantity_on_hand AS stock,
           l.reorder_level AS level, d.demand,
           l.quantity_on_hand / nullif(d.demand, 0) AS days
    FROM demand d
    JOIN latest_known l ON l.store_id = d.store_id AND l.sku_id = d.sku_id
    JOIN shelf s ON s.sku_id = d.sku_id),
net AS (SELECT {_METRIC_COLUMNS_SQL} FROM net_base)
"""

STORE_SKU_METRICS_SQL = f"""
WITH {REFINED_CTES_SQL},
combos AS (
    SELECT o.store_id, o.sku_id, p.shelf_life_days,
           CASE WHEN o.quantity_ordered < 0 THEN 0 ELSE o.quantity_ordered END AS clamped,
           i.quantity_on_hand, i.reorder_level
    FROM refined_orders o
    JOIN refined_products p ON p.sku_id = o.sku_id
    JOIN refined_inventory i ON i.store_id = o.store_id AND i.sku_id = o.sku_id
    WHERE p.shelf_life_days IS NOT NULL AND i.quantity_on_hand IS NOT NULL),
per_pair AS (
    SELECT store_id, sku_id, shelf_life_days, avg(clamped) AS demand,
           CAST(sum(quantity_on_hand) AS BIGINT) AS stock,
           CAST(sum(reorder_level) AS BIGINT) AS level
    FROM combos GROUP BY store_id, sku_id, shelf_life_days),
with_days AS (SELECT *, stock / nullif(demand, 0) AS days FROM per_pair)
SELECT {_METRIC_COLUMNS_SQL} FROM with_days
"""

STORE_SKU_METRICS_NET_SQL = f"""
WITH {REFINED_CTES_SQL}, {_NET_SQL}
SELECT * FROM net
"""

LATEST_INVENTORY_SNAPSHOT_SQL = f"""
WITH {REFINED_CTES_SQL},
dated AS (SELECT * FROM refined_inventory
          WHERE snapshot_date IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL)
SELECT store_id, sku_id, inventory_id, snapshot_date, quantity_on_hand, reorder_level,
       last_updated, count(*) OVER (PARTITION BY store_id, sku_id) AS snapshot_count
FROM dated
QUALIFY row_number() OVER (
    PARTITION BY store_id, sku_id
    ORDER BY snapshot_date DESC, last_updated DESC NULLS LAST, inventory_id DESC NULLS LAST,
             quantity_on_hand DESC NULLS LAST, reorder_level DESC NULLS LAST) = 1
"""

REORDER_LIST_SQL = f"""
WITH {REFINED_CTES_SQL}, {LATEST_KNOWN_SQL}
SELECT store_id, sku_id, snapshot_date, quantity_on_hand, reorder_level,
       reorder_level - quantity_on_hand AS shortfall
FROM latest_known
WHERE reorder_level IS NULL OR quantity_on_hand <= reorder_level
"""

INVENTORY_VALUE_BY_STORE_SQL = f"""
WITH {REFINED_CTES_SQL}, {LATEST_KNOWN_SQL},
cost AS (SELECT sku_id, max(unit_cost) AS cost FROM refined_products
         WHERE sku_id IS NOT NULL GROUP BY 1 HAVING max(unit_cost) IS NOT NULL)
SELECT l.store_id, count(*) AS sku_count, CAST(sum(l.quantity_on_hand) AS BIGINT) AS units_on_hand,
       sum(l.quantity_on_hand * c.cost) AS stock_value
FROM latest_known l JOIN cost c ON c.sku_id = l.sku_id
GROUP BY 1
"""

STOCKOUT_DAYS_SQL = f"""
WITH {REFINED_CTES_SQL},
known AS (SELECT * FROM refined_inventory
          WHERE snapshot_date IS NOT NULL AND quantity_on_hand IS NOT NULL)
SELECT store_id, sku_id, count(DISTINCT snapshot_date) AS snapshot_days,
       count(DISTINCT CASE WHEN quantity_on_hand <= 0 THEN snapshot_date END) AS stockout_days,
       count(DISTINCT CASE WHEN quantity_on_hand <= 0 THEN snapshot_date END)::DOUBLE
           / count(DISTINCT snapshot_date) AS stockout_share
FROM known GROUP BY 1, 2
"""

SPOILAGE_RISK_BY_CATEGORY_SQL = f"""
WITH {REFINED_CTES_SQL}, {_NET_SQL},
category AS (SELECT sku_id, min(category) AS category FROM raw_products
             WHERE sku_id IS NOT NULL GROUP BY 1)
SELECT c.category, n.spoilage_risk, count(*) AS pair_count,
       avg(n.days_of_inventory) AS mean_days_of_inventory
FROM net n LEFT JOIN category c ON c.sku_id = n.sku_id
GROUP BY 1, 2
"""

STORE_SCORECARD_SQL = f"""
WITH {REFINED_CTES_SQL}, {_NET_SQL},
fill AS (
    SELECT store_id,
           count(DISTINCT CASE WHEN upper(status) = 'DELIVERED' THEN order_id END)::DOUBLE
               / nullif(count(DISTINCT order_id), 0) AS fill_rate
    FROM refined_orders GROUP BY 1),
risk AS (SELECT store_id, count(*) AS pair_count,
                count(*) FILTER (WHERE spoilage_risk LIKE 'HIGH RISK%') AS high_risk_count
         FROM net GROUP BY 1),
reorder AS (SELECT store_id, count(*) AS reorder_count FROM latest_known
            WHERE reorder_level IS NULL OR quantity_on_hand <= reorder_level GROUP BY 1)
SELECT s.store_id, s.region, s.format, f.fill_rate,
       coalesce(r.pair_count, 0) AS pair_count, coalesce(r.high_risk_count, 0) AS high_risk_count,
       coalesce(o.reorder_count, 0) AS reorder_count
FROM refined_stores s
LEFT JOIN fill f ON f.store_id = s.store_id
LEFT JOIN risk r ON r.store_id = s.store_id
LEFT JOIN reorder o ON o.store_id = s.store_id
"""

STORE_STOCK_COVER_BY_CATEGORY_SQL = f"""
WITH {REFINED_CTES_SQL}, {LATEST_KNOWN_SQL},
demand AS (
    SELECT store_id, sku_id,
           avg(CASE WHEN quantity_ordered >= 0 THEN quantity_ordered END) AS demand
    FROM refined_orders WHERE store_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1, 2),
category AS (SELECT sku_id, min(category) AS category FROM raw_products
             WHERE sku_id IS NOT NULL GROUP BY 1)
SELECT l.store_id, c.category, count(*) AS pair_count,
       CAST(sum(l.quantity_on_hand) AS BIGINT) AS units_on_hand, sum(d.demand) AS demand,
       sum(l.quantity_on_hand) / nullif(sum(d.demand), 0) AS days_of_cover
FROM latest_known l
LEFT JOIN demand d ON d.store_id = l.store_id AND d.sku_id = l.sku_id
LEFT JOIN category c ON c.sku_id = l.sku_id
GROUP BY 1, 2
"""
