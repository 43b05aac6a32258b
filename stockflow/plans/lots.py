"""What received lots tell about stock: how old it is, and how fast it is used.

A lot is what one delivery brought for one order.  Lots of a store and SKU
that arrived on the same day are alike, so they are added up per day before
they meet the stock counts; no store or SKU then has more rows than days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.latest import latest_by_max
from stockflow.operators.refine_sql import LANDING_DATE_SQL, REFINED_CTES_SQL
from stockflow.plans.inventory import PAIR, latest_snapshots, sku_shelf_life
from stockflow.plans.orders import CURRENT_ORDERS_SQL
from stockflow.plans.purchasing import order_deliveries


def daily_lots(current: DataFrame, deliveries: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Units received per store, SKU and day (lot_date); lots without a date or units are left out."""
    lots = (order_deliveries(deliveries, raw_receipts)
            .where((F.col("units") > 0) & F.col("last_date").isNotNull()))
    placed = current.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
    return (lots.join(placed.select("order_id", *PAIR), "order_id")
            .groupBy(*PAIR, F.col("last_date").alias("lot_date"))
            .agg(F.sum("units").alias("units")))


def stock_ageing(lots: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Age of each pair's latest known stock and the units past their shelf life.

    The oldest goods leave first, so the stock is made of the newest lots.
    What they don't cover has no known age (undated_units).
    """
    stock = (latest_snapshots(inventory, known_quantity=True).where("quantity_on_hand > 0")
             .select(*PAIR, "snapshot_date", "quantity_on_hand"))
    newer = (Window.partitionBy(*PAIR).orderBy(F.desc("lot_date"))
             .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("quantity_on_hand") - F.coalesce(F.sum("units").over(newer), F.lit(0))
    supplied = (stock.join(lots, list(PAIR)).where("lot_date <= snapshot_date")
                .withColumn("used", F.greatest(F.least("units", left), F.lit(0)))
                .withColumn("age", F.date_diff("snapshot_date", "lot_date"))
                .join(sku_shelf_life(products), "sku_id", "left"))
    ages = supplied.groupBy(*PAIR).agg(
        F.sum("used").alias("dated_units"),
        F.sum(F.col("used") * F.col("age")).alias("unit_days"),
        F.sum(F.when(F.col("age") > F.col("shelf_life_days"), F.col("used")).otherwise(0))
        .alias("expired"))
    dated = F.coalesce("dated_units", F.lit(0).cast("long"))
    return (stock.join(ages, list(PAIR), "left").join(sku_shelf_life(products), "sku_id", "left")
            .select(*PAIR, "snapshot_date", "quantity_on_hand", dated.alias("dated_units"),
                    (F.col("quantity_on_hand") - dated).alias("undated_units"),
                    (F.col("unit_days") / F.col("dated_units")).alias("mean_age_days"),
                    F.when(F.col("shelf_life_days").isNotNull(),
                           F.coalesce("expired", F.lit(0).cast("long"))).alias("expired_units")))


def actual_stock_usage(lots: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily usage per pair between its first and last stock count, from counts and receipts.

    Pairs counted on one day only are left out.  Stock that rose without a
    receipt shows as negative usage.
    """
    known = inventory.dropna(subset=[*PAIR, "snapshot_date", "quantity_on_hand"])
    counts = latest_by_max(known, [*PAIR, "snapshot_date"],
                           ["last_updated", "inventory_id", "quantity_on_hand"])
    count = F.struct("snapshot_date", "quantity_on_hand")
    spans = (counts.groupBy(*PAIR).agg(F.min(count).alias("first"), F.max(count).alias("last"))
             .where("first.snapshot_date < last.snapshot_date")
             .select(*PAIR, F.col("first.snapshot_date").alias("first_date"),
                     F.col("last.snapshot_date").alias("last_date"),
                     F.col("first.quantity_on_hand").alias("opening_units"),
                     F.col("last.quantity_on_hand").alias("closing_units")))
    received = (lots.join(spans.select(*PAIR, "first_date", "last_date"), list(PAIR))
                .where("lot_date > first_date AND lot_date <= last_date")
                .groupBy(*PAIR).agg(F.sum("units").alias("received_units")))
    daily = F.col("used_units") / F.date_diff("last_date", "first_date")
    return (spans.join(received, list(PAIR), "left")
            .withColumn("received_units", F.coalesce("received_units", F.lit(0).cast("long")))
            .withColumn("used_units", F.col("opening_units") + F.col("received_units")
                        - F.col("closing_units"))
            .withColumn("daily_usage", daily)
            .select(*PAIR, "first_date", "last_date", "opening_units", "received_units",
                    "closing_units", "used_units", "daily_usage",
                    F.when(F.col("daily_usage") > 0, F.col("closing_units") / F.col("daily_usage"))
                    .alias("days_of_stock")))


#: Last count of every delivery, and the lots of every current order.
LOTS_SQL = f"""
{CURRENT_ORDERS_SQL},
receipts AS (
    SELECT delivery_id, CAST(quantity_received AS BIGINT) AS units FROM raw_receipts
    WHERE delivery_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id
        ORDER BY {LANDING_DATE_SQL} DESC NULLS LAST, landed_at DESC NULLS LAST,
                 CAST(quantity_received AS BIGINT) DESC NULLS LAST) = 1),
lots AS (
    SELECT o.store_id, o.sku_id, o.order_id, d.delivery_id, any_value(r.units) AS units,
           max(d.actual_delivery_date) AS lot_date
    FROM current_rows o JOIN refined_deliveries d USING (order_id) JOIN receipts r USING (delivery_id)
    GROUP BY 1, 2, 3, 4 HAVING any_value(r.units) > 0 AND max(d.actual_delivery_date) IS NOT NULL)
"""

STOCK_AGEING_SQL = f"""
WITH {REFINED_CTES_SQL}, {LOTS_SQL},
stock AS (
    SELECT * FROM refined_inventory
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND snapshot_date IS NOT NULL
      AND quantity_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id
        ORDER BY snapshot_date DESC, last_updated DESC NULLS LAST, inventory_id DESC NULLS LAST,
                 quantity_on_hand DESC, reorder_level DESC NULLS LAST) = 1),
units AS (
    SELECT s.store_id, s.sku_id, date_diff('day', l.lot_date, s.snapshot_date) AS age,
           greatest(0, least(l.units, s.quantity_on_hand - coalesce(sum(l.units) OVER (
               PARTITION BY s.store_id, s.sku_id ORDER BY l.lot_date DESC, l.order_id, l.delivery_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS n
    FROM stock s JOIN lots l ON s.store_id = l.store_id AND s.sku_id = l.sku_id
     AND l.lot_date <= s.snapshot_date),
life AS (SELECT sku_id, max(shelf_life_days) AS days FROM refined_products GROUP BY 1)
SELECT s.store_id, s.sku_id, s.snapshot_date, s.quantity_on_hand,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS dated_units,
       CAST(s.quantity_on_hand - coalesce(sum(n), 0) AS BIGINT) AS undated_units,
       CAST(sum(n * age) AS DOUBLE) / nullif(sum(n), 0) AS mean_age_days,
       CAST(CASE WHEN any_value(days) IS NOT NULL
                 THEN coalesce(sum(CASE WHEN age > days THEN n END), 0) END AS BIGINT) AS expired_units
FROM stock s LEFT JOIN units u ON s.store_id = u.store_id AND s.sku_id = u.sku_id
LEFT JOIN life ON s.sku_id = life.sku_id
WHERE s.quantity_on_hand > 0
GROUP BY 1, 2, 3, 4
"""

ACTUAL_STOCK_USAGE_SQL = f"""
WITH {REFINED_CTES_SQL}, {LOTS_SQL},
counts AS (
    SELECT store_id, sku_id, snapshot_date, quantity_on_hand FROM refined_inventory
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND snapshot_date IS NOT NULL
      AND quantity_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, snapshot_date
        ORDER BY last_updated DESC NULLS LAST, inventory_id DESC NULLS LAST,
                 quantity_on_hand DESC) = 1),
spans AS (
    SELECT store_id, sku_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           arg_min(quantity_on_hand, snapshot_date) AS opening_units,
           arg_max(quantity_on_hand, snapshot_date) AS closing_units
    FROM counts GROUP BY 1, 2 HAVING count(*) > 1),
used AS (
    SELECT s.*, CAST(coalesce((SELECT sum(l.units) FROM lots l
                               WHERE l.store_id = s.store_id AND l.sku_id = s.sku_id
                                 AND l.lot_date > s.first_date AND l.lot_date <= s.last_date), 0)
                     AS BIGINT) AS received_units
    FROM spans s),
rates AS (
    SELECT *, opening_units + received_units - closing_units AS used_units,
           (opening_units + received_units - closing_units)::DOUBLE
               / date_diff('day', first_date, last_date) AS daily_usage
    FROM used)
SELECT store_id, sku_id, first_date, last_date, opening_units, received_units, closing_units,
       used_units, daily_usage,
       CASE WHEN daily_usage > 0 THEN closing_units / daily_usage END AS days_of_stock
FROM rates
"""
