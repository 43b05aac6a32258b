"""What was known about each order, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.lineage import landing_date_from_path
from stockflow.operators.refine import refine_orders
from stockflow.operators.refine_sql import EXPECTED_DATE_SQL, LANDING_DATE_SQL, ORDER_DATE_SQL
from stockflow.plans.orders import ORDER_VERSION_ORDER

STATE = ["store_id", "sku_id", "supplier_id", "quantity_ordered", "unit_cost", "order_date",
         "expected_delivery_date", "status"]


def orders_as_known_at(raw_orders: DataFrame) -> DataFrame:
    """Every state each order was known in, with the period it was known for.

    A row becomes known when its file lands.  The state at any moment is the current
    row among those known by then, so a late file for an older day changes nothing
    once a newer row is known.  Rows that land together shrink to the one that counts
    before an order's history is put in order.  To see the table of a past moment, keep
    the rows with known_from <= moment and known_to later or null (``known_at``).
    """
    landed = (raw_orders.where("order_id IS NOT NULL")
              .withColumn("landing_date", landing_date_from_path(F.col("landing_path")))
              .withColumn("known_from", F.col("landed_at").cast("timestamp_ntz")))
    so_far = Window.partitionBy("order_id").orderBy("known_from")
    current = (landed.groupBy("order_id", "known_from")
               .agg(F.max(F.struct(*ORDER_VERSION_ORDER)).alias("row"))
               .withColumn("row", F.max("row").over(so_far)))
    typed = refine_orders(current.select("order_id", "known_from", "row.*"), keep=("known_from",)).select(
        "order_id", "known_from", F.struct(
            "store_id", "sku_id", "supplier_id", "quantity_ordered", "unit_cost",
            F.col("order_date_refined").alias("order_date"),
            F.col("expected_delivery_date_refined").alias("expected_delivery_date"), "status")
        .alias("state"))
    changes = (typed.withColumn("before", F.lag("state").over(so_far))
               .where(~F.col("state").eqNullSafe(F.col("before"))))
    return changes.select(
        "order_id", F.row_number().over(so_far).alias("version"), "state.*", "known_from",
        F.lead("known_from").over(so_far).alias("known_to"))


def known_at(history: DataFrame, moment: str) -> DataFrame:
    """The orders of ``orders_as_known_at`` as they were known at ``moment`` (a timestamp text)."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("known_from") <= at)
                         & (F.col("known_to").isNull() | (F.col("known_to") > at)))


_LATEST_FIRST = ", ".join(f"r.{c} DESC NULLS LAST" for c in ORDER_VERSION_ORDER)

ORDERS_AS_KNOWN_AT_SQL = f"""
WITH landed AS (SELECT *, {LANDING_DATE_SQL} AS landing_date FROM raw_orders WHERE order_id IS NOT NULL),
moments AS (SELECT DISTINCT order_id, landed_at AS known_from FROM landed),
current AS (
    SELECT m.order_id, m.known_from, r.* EXCLUDE (order_id)
    FROM moments m JOIN landed r ON r.order_id = m.order_id AND r.landed_at <= m.known_from
    QUALIFY row_number() OVER (PARTITION BY m.order_id, m.known_from ORDER BY {_LATEST_FIRST}) = 1),
states AS (
    SELECT order_id, known_from, row(
        store_id, sku_id, supplier_id, CAST(quantity_ordered AS BIGINT), CAST(unit_cost AS DOUBLE),
        {ORDER_DATE_SQL}, {EXPECTED_DATE_SQL}, status) AS state
    FROM current),
changes AS (
    SELECT * FROM (SELECT *, row_number() OVER o AS n, lag(state) OVER o AS before
                   FROM states WINDOW o AS (PARTITION BY order_id ORDER BY known_from))
    WHERE n = 1 OR state IS DISTINCT FROM before)
SELECT order_id, CAST(row_number() OVER o AS INTEGER) AS version,
       {", ".join(f"state[{i}] AS {name}" for i, name in enumerate(STATE, 1))},
       known_from, lead(known_from) OVER o AS known_to
FROM changes WINDOW o AS (PARTITION BY order_id ORDER BY known_from)
"""
