"""Stock that stores can pass to short stores of their region before anything is bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.refine_sql import REFINED_CTES_SQL
from stockflow.plans.inventory import LATEST_KNOWN_SQL, latest_snapshots, sku_catalogue_cost

GROUP = ("region", "sku_id")


def stock_transfer_proposal(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Who gives how many units of which SKU to whom, and what they are worth.

    Within a region and SKU the spare units of all stores form one row, those of
    the store with most to spare first, and so do the missing units.  The nth
    spare unit fills the nth missing one.  Instead of comparing the stores'
    stretches of both rows with each other, all their ends are sorted together:
    between two ends neither the giving nor the taking store changes.

    Pairs without a known stock, reorder level or region take no part.  A group
    has two rows at most for each store of its region.
    """
    balance = F.col("quantity_on_hand") - F.col("reorder_level")
    located = stores.where(F.col("region").isNotNull()).select("store_id", "region")
    uneven = (latest_snapshots(inventory, known_quantity=True).join(located, "store_id")
              .withColumns({"gives": balance > 0, "amount": F.abs(balance)})
              .where(F.col("amount") > 0).select(*GROUP, "store_id", "gives", "amount"))
    in_row = Window.partitionBy(*GROUP, "gives").orderBy(F.desc("amount"), "store_id")
    ends = (uneven.repartition(*GROUP)
            .withColumn("end", F.sum("amount").over(in_row.rowsBetween(Window.unboundedPreceding, 0))))

    by_end = Window.partitionBy(*GROUP).orderBy("end")
    from_here = by_end.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    moved = ends.select(
        *GROUP,
        F.first(F.when(F.col("gives"), F.col("store_id")), True).over(from_here).alias("from_store_id"),
        F.first(F.when(~F.col("gives"), F.col("store_id")), True).over(from_here).alias("to_store_id"),
        (F.col("end") - F.lag("end", 1, 0).over(by_end)).alias("units"))
    return (moved.where("units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
            .join(sku_catalogue_cost(products), "sku_id", "left")
            .select(*GROUP, "from_store_id", "to_store_id", "units",
                    (F.col("units") * F.col("catalogue_cost")).alias("transfer_value")))


STOCK_TRANSFER_PROPOSAL_SQL = f"""
WITH {REFINED_CTES_SQL}, {LATEST_KNOWN_SQL},
uneven AS (
    SELECT s.region, l.sku_id, l.store_id, l.quantity_on_hand - l.reorder_level AS balance
    FROM latest_known l JOIN refined_stores s ON s.store_id = l.store_id
    WHERE s.region IS NOT NULL AND l.quantity_on_hand <> l.reorder_level),
stretches AS (
    SELECT *, sum(abs(balance)) OVER (PARTITION BY region, sku_id, balance > 0
                                      ORDER BY abs(balance) DESC, store_id
                                      ROWS UNBOUNDED PRECEDING) AS stop
    FROM uneven),
cost AS (SELECT sku_id, max(unit_cost) AS cost FROM refined_products GROUP BY 1),
moved AS (
    SELECT g.region, g.sku_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
           CAST(least(g.stop, t.stop) - greatest(g.stop - abs(g.balance), t.stop - abs(t.balance))
                AS BIGINT) AS units
    FROM stretches g JOIN stretches t ON t.region = g.region AND t.sku_id = g.sku_id
    WHERE g.balance > 0 AND t.balance < 0)
SELECT o.*, o.units * c.cost AS transfer_value
FROM moved o LEFT JOIN cost c ON c.sku_id = o.sku_id
WHERE o.units > 0
"""
