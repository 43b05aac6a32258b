"""Where the money goes: SKUs in classes of spend, and the figures of a dashboard with every subtotal.

Both work on each order's current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.metrics import safe_ratio
from stockflow.operators.refine_sql import REFINED_CTES_SQL
from stockflow.plans.inventory import sku_category
from stockflow.plans.orders import CANCELLED, CURRENT_ORDERS_SQL, normalized_status
from stockflow.plans.purchasing import DELIVERED
from stockflow.plans.suppliers import is_on_time
from stockflow.session import new_work_dir

#: SKUs are in class A until those before them hold this share of all spend, then in B until the next.
CLASS_A_SHARE = 0.8
CLASS_B_SHARE = 0.95

#: Spend is added up in exact millionths, so that equal sums stay equal in any order of adding.
MONEY = "decimal(38,6)"

DIMENSIONS = ("month", "region", "category")
COUNTS = ("order_count", "delivered_order_count", "delivery_count", "on_time_count")


def abc_sku_classes(current: DataFrame) -> DataFrame:
    """SKUs ranked by spend, with their running share of all spend and class A, B or C.

    Reversals, cancelled orders and orders without a cost don't count.  Where
    nothing cost anything, all SKUs are in class A with a share of 1.

    The ranking never passes through one task: SKUs are sorted into ranges,
    each is ranked by itself, and what the ranges before it hold is added.
    """
    amount = (F.col("quantity_ordered") * F.col("unit_cost")).try_cast(MONEY)
    spend = (current.where(F.col("sku_id").isNotNull() & (F.col("quantity_ordered") > 0)
                           & F.col("unit_cost").isNotNull()
                           & F.coalesce(normalized_status(F.col("status")) != CANCELLED, F.lit(True)))
             .groupBy("sku_id").agg(F.sum(amount).cast(MONEY).alias("amount")))
    path = f"{new_work_dir(current.sparkSession, 'abc_sku_classes')}/ranges"
    (spend.repartitionByRange(F.desc("amount"), "sku_id")
     .withColumn("range", F.spark_partition_id()).write.parquet(path))
    ranged = current.sparkSession.read.parquet(path)

    # A row per range.
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("amount").alias("sum"))
              .select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skus_before"),
                      F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("spend_before"),
                      F.nullif(F.sum("sum").over(every), F.lit(0)).cast("double").alias("total")))
    within = Window.partitionBy("range").orderBy(F.desc("amount"), "sku_id")
    running = F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = (ranged.withColumns({"position": F.row_number().over(within), "running": running})
              .join(ranges, "range")
              .withColumn("held", F.col("spend_before") + F.col("running")))
    before = F.coalesce((F.col("held") - F.col("amount")).cast("double") / F.col("total"), F.lit(0.0))
    return ranked.select(
        "sku_id", F.col("amount").cast("double").alias("spend"),
        (F.col("skus_before") + F.col("position")).alias("spend_rank"),
        F.coalesce(F.col("held").cast("double") / F.col("total"), F.lit(1.0)).alias("cumulative_share"),
        F.when(before < CLASS_A_SHARE, "A").when(before < CLASS_B_SHARE, "B").otherwise("C")
        .alias("abc_class"))


def _with_subtotals(cells: DataFrame, *keys: str) -> DataFrame:
    """Sums for all eight choices of dimensions, each within ``keys``; by_* tell which are split."""
    chosen = [[d for i, d in enumerate(DIMENSIONS) if level >> i & 1] for level in range(8)]
    split = [(F.grouping(d) == 0).alias(f"by_{d}") for d in DIMENSIONS]
    return cells.groupingSets([[F.col(c) for c in (*keys, *level)] for level in chosen],
                              *keys, *DIMENSIONS).agg(
        *split, *[F.sum(c).alias(c) for c in (*COUNTS, "spend")])


def dashboard_kpi_cube(current: DataFrame, deliveries: DataFrame, stores: DataFrame,
                       raw_products: DataFrame) -> DataFrame:
    """Fill rate, punctuality and spend by month, region and category, with every subtotal.

    by_month, by_region and by_category tell a subtotal (false, the column is
    null) from the row of an unknown value (true).  A delivery that names
    several orders counts once in each row.  Without orders there are no rows.

    Orders are summed per month, region and category before any subtotal is
    made.  So are deliveries whose orders share all three; only the others have
    to be told apart in each subtotal.
    """
    known = (current.join(stores.select("store_id", "region"), "store_id", "left")
             .join(sku_category(raw_products), "sku_id", "left")
             .withColumn("month", F.trunc("order_date_refined", "month")))
    paid = F.when(F.col("quantity_ordered") > 0, F.col("quantity_ordered") * F.col("unit_cost"))
    none = F.lit(0).cast("long")
    ordered = known.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("order_count"),
        F.count_if(F.upper("status") == DELIVERED).alias("delivered_order_count"),
        none.alias("delivery_count"), none.alias("on_time_count"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("spend"))

    named = deliveries.where("delivery_status IS NOT NULL AND order_id IS NOT NULL").select(
        "delivery_id", "order_id", is_on_time(F.col("delivery_status")).alias("on_time"))
    # As many cells at most as there are months, regions and categories.
    delivered = (named.join(known.select("order_id", *DIMENSIONS), "order_id").groupBy("delivery_id")
                 .agg(F.collect_set(F.struct(*DIMENSIONS, "on_time")).alias("cells")))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.select("delivery_id", F.explode("cells").alias("cell")).select(
            "delivery_id", *[f"cell.{d}" for d in DIMENSIONS],
            none.alias("order_count"), none.alias("delivered_order_count"),
            F.lit(1).cast("long").alias("delivery_count"),
            F.col("cell.on_time").cast("long").alias("on_time_count"), F.lit(0.0).alias("spend"))

    alone = (counted(delivered.where(F.size("cells") == 1)).groupBy(*DIMENSIONS)
             .agg(*[F.sum(c).alias(c) for c in (*COUNTS, "spend")]))
    several = _with_subtotals(counted(delivered.where(F.size("cells") > 1)), "delivery_id").withColumns(
        {c: F.least(F.col(c), F.lit(1)) for c in ("delivery_count", "on_time_count")})
    levels = [f"by_{d}" for d in DIMENSIONS]
    return (_with_subtotals(ordered.unionByName(alone)).unionByName(several.drop("delivery_id"))
            .groupBy(*levels, *DIMENSIONS).agg(*[F.sum(c).alias(c) for c in (*COUNTS, "spend")])
            .select(*levels, *DIMENSIONS, "order_count", "delivered_order_count",
                    safe_ratio(F.col("delivered_order_count"), F.col("order_count")).alias("fill_rate"),
                    "spend", "delivery_count", "on_time_count",
                    safe_ratio(F.col("on_time_count"), F.col("delivery_count")).alias("on_time_rate")))


ABC_SKU_CLASSES_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
spent AS (
    SELECT sku_id, sum(CAST(quantity_ordered * unit_cost AS DECIMAL(38, 6))) AS amount
    FROM current_rows
    WHERE sku_id IS NOT NULL AND quantity_ordered > 0 AND unit_cost IS NOT NULL
      AND upper(trim(status)) IS DISTINCT FROM 'CANCELLED'
    GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER w AS spend_rank, sum(amount) OVER w AS held,
           sum(amount) OVER () AS total
    FROM spent WINDOW w AS (ORDER BY amount DESC, sku_id ROWS UNBOUNDED PRECEDING))
SELECT sku_id, CAST(amount AS DOUBLE) AS spend, spend_rank,
       CAST(held AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN CAST(held - amount AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(held - amount AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

DASHBOARD_KPI_CUBE_SQL = f"""
WITH {REFINED_CTES_SQL}, {CURRENT_ORDERS_SQL},
category AS (SELECT sku_id, min(category) AS category FROM raw_products
             WHERE sku_id IS NOT NULL GROUP BY 1),
joined AS (
    SELECT CAST(date_trunc('month', o.order_date_refined) AS DATE) AS month, s.region, c.category,
           o.order_id, upper(o.status) = 'DELIVERED' AS delivered, d.delivery_id,
           upper(d.delivery_status) = 'ON TIME' AS on_time,
           CASE WHEN row_number() OVER (PARTITION BY o.order_id) = 1 AND o.quantity_ordered > 0
                THEN o.quantity_ordered * o.unit_cost END AS paid
    FROM current_rows o
    LEFT JOIN refined_stores s ON s.store_id = o.store_id
    LEFT JOIN category c ON c.sku_id = o.sku_id
    LEFT JOIN refined_deliveries d ON d.order_id = o.order_id AND d.delivery_status IS NOT NULL),
counted AS (
    SELECT grouping(month) = 0 AS by_month, grouping(region) = 0 AS by_region,
           grouping(category) = 0 AS by_category, month, region, category,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (WHERE delivered) AS delivered_order_count,
           coalesce(sum(paid), 0) AS spend, count(DISTINCT delivery_id) AS delivery_count,
           count(DISTINCT delivery_id) FILTER (WHERE on_time) AS on_time_count
    FROM joined GROUP BY CUBE (month, region, category))
SELECT by_month, by_region, by_category, month, region, category, order_count,
       delivered_order_count, delivered_order_count / order_count AS fill_rate, spend,
       delivery_count, on_time_count, on_time_count / nullif(delivery_count, 0) AS on_time_rate
FROM counted
"""
