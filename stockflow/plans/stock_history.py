"""Stock over time: what was on the shelf when an order was placed, and how long it ran out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.refine_sql import REFINED_CTES_SQL
from stockflow.plans.orders import CURRENT_ORDERS_SQL

PAIR = ["store_id", "sku_id"]


def stock_at_order_time(current_orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each dated order with the newest known stock count of its store and SKU up to that day.

    An as-of join without a range condition: counts and order days of a pair are
    put on one time line, and every order day takes the last count seen.  Both
    sides shrink to a row per pair and day first, so a pair's time line is never
    longer than its days, however many orders or counts it has.  Later counts
    change nothing.  Orders without a count keep their row with nulls.
    """
    counts = (inventory.where("quantity_on_hand IS NOT NULL AND snapshot_date IS NOT NULL")
              .dropna(subset=PAIR).groupBy(*PAIR, F.col("snapshot_date").alias("day"))
              .agg(F.max(F.struct("last_updated", "inventory_id", "quantity_on_hand",
                                  "reorder_level")).alias("count"))
              .withColumn("count", F.struct(F.col("day").alias("snapshot_date"),
                                            "count.quantity_on_hand", "count.reorder_level")))
    dated = (current_orders.where("order_date_refined IS NOT NULL")
             .select("order_id", *PAIR, F.col("order_date_refined").alias("order_date"),
                     "quantity_ordered"))
    days = dated.dropna(subset=PAIR).select(*PAIR, F.col("order_date").alias("day")).distinct()
    so_far = Window.partitionBy(*PAIR).orderBy("day")
    known = (counts.withColumn("asked", F.lit(False))
             .unionByName(days.withColumn("asked", F.lit(True)), allowMissingColumns=True)
             .withColumn("count", F.last("count", ignorenulls=True).over(so_far))
             .where("asked").select(*PAIR, F.col("day").alias("order_date"), "count.*"))
    flag = F.when(F.col("quantity_on_hand") > F.col("reorder_level"), "NO").otherwise("YES")
    return dated.join(known, [*PAIR, "order_date"], "left").select(
        "order_id", *PAIR, "order_date", "quantity_ordered", "snapshot_date", "quantity_on_hand",
        "reorder_level", F.datediff("order_date", "snapshot_date").alias("snapshot_age_days"),
        F.when(F.col("snapshot_date").isNotNull(), flag).alias("reorder_flag"))


def stockout_spells(inventory: DataFrame) -> DataFrame:
    """Each unbroken run of counted days on which a store was out of a SKU.

    A day is out when any of its counts is 0 or below; days without a count don't
    break a run.  The days in stock so far number the runs, so all rows of a run
    share a number.
    """
    days = (inventory.where("quantity_on_hand IS NOT NULL AND snapshot_date IS NOT NULL")
            .groupBy(*PAIR, "snapshot_date").agg(F.bool_or(F.col("quantity_on_hand") <= 0).alias("out")))
    in_order = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    runs = (days.withColumn("run", F.count_if(~F.col("out")).over(in_order))
            .withColumn("following", F.lead("snapshot_date").over(in_order)).where("out"))
    spells = runs.groupBy(*PAIR, "run").agg(
        F.min("snapshot_date").alias("start_date"), F.max("snapshot_date").alias("last_out_date"),
        F.max(F.struct("snapshot_date", "following")).alias("end"),
        F.count("*").alias("snapshot_days"))
    return spells.select(*PAIR, "start_date", "last_out_date",
                         F.col("end.following").alias("restocked_date"),
                         F.datediff("end.following", "start_date").alias("days_out"), "snapshot_days")


STOCK_AT_ORDER_TIME_SQL = f"""
WITH {CURRENT_ORDERS_SQL}, {REFINED_CTES_SQL}
SELECT o.order_id, o.store_id, o.sku_id, o.order_date_refined AS order_date, o.quantity_ordered,
       i.snapshot_date, i.quantity_on_hand, i.reorder_level,
       CAST(o.order_date_refined - i.snapshot_date AS INTEGER) AS snapshot_age_days,
       CASE WHEN i.snapshot_date IS NULL THEN NULL
            WHEN i.quantity_on_hand > i.reorder_level THEN 'NO' ELSE 'YES' END AS reorder_flag
FROM current_rows o
LEFT JOIN refined_inventory i
  ON i.store_id = o.store_id AND i.sku_id = o.sku_id AND i.quantity_on_hand IS NOT NULL
 AND i.snapshot_date <= o.order_date_refined
WHERE o.order_date_refined IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY o.order_id
    ORDER BY i.snapshot_date DESC NULLS LAST, i.last_updated DESC NULLS LAST,
             i.inventory_id DESC NULLS LAST, i.quantity_on_hand DESC NULLS LAST,
             i.reorder_level DESC NULLS LAST) = 1
"""

# A spell starts on an out day whose counted day before was not out; the first day in stock ends it.
STOCKOUT_SPELLS_SQL = f"""
WITH {REFINED_CTES_SQL},
days AS (
    SELECT store_id, sku_id, snapshot_date, min(quantity_on_hand) <= 0 AS out
    FROM refined_inventory
    WHERE quantity_on_hand IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY store_id, sku_id, snapshot_date),
first_days AS (
    SELECT store_id, sku_id, snapshot_date AS start_date
    FROM (SELECT *, lag(out) OVER (PARTITION BY store_id, sku_id ORDER BY snapshot_date) AS before
          FROM days)
    WHERE out AND before IS NOT true),
ended AS (
    SELECT f.store_id, f.sku_id, f.start_date, min(d.snapshot_date) AS restocked_date
    FROM first_days f
    LEFT JOIN days d ON d.store_id IS NOT DISTINCT FROM f.store_id
                    AND d.sku_id IS NOT DISTINCT FROM f.sku_id
                    AND d.snapshot_date > f.start_date AND NOT d.out
    GROUP BY f.store_id, f.sku_id, f.start_date)
SELECT e.store_id, e.sku_id, e.start_date, max(d.snapshot_date) AS last_out_date,
       e.restocked_date, CAST(e.restocked_date - e.start_date AS INTEGER) AS days_out,
       count(*) AS snapshot_days
FROM ended e
JOIN days d ON d.store_id IS NOT DISTINCT FROM e.store_id AND d.sku_id IS NOT DISTINCT FROM e.sku_id
           AND d.snapshot_date >= e.start_date
           AND (e.restocked_date IS NULL OR d.snapshot_date < e.restocked_date)
GROUP BY e.store_id, e.sku_id, e.start_date, e.restocked_date
"""
