"""Order-level reports built on each order's current row.

An order id repeats in the feed: exact duplicate lines and later rows for
the same order (status updates landing days later).  Its current row is the
most recently landed one: latest folder date, then latest ``landed_at``, then
the greatest status and remaining raw columns (NULLs lowest, text by code
points), so the choice is total and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.casts import strip
from stockflow.functions.casts import clamp_negative, strict_double, strict_long
from stockflow.functions.dates import date_candidates, resolve_mixed_date
from stockflow.functions.lineage import landing_date_from_path
from stockflow.operators.latest import latest_by_max, top_n_per_key
from stockflow.operators.refine_sql import (
    EXPECTED_DATE_SQL,
    LANDING_DATE_SQL,
    ORDER_DATE_SQL,
    REFINED_CTES_SQL,
)
from stockflow.plans.inventory import sku_catalogue_cost, sku_category

CANCELLED = "CANCELLED"

# Tie-breaking order of an order's rows after landing time, in table order.
ORDER_VERSION_ORDER = ("landing_date", "landed_at", "status", "store_id", "sku_id",
                       "supplier_id", "quantity_ordered", "unit_cost", "order_date",
                       "expected_delivery_date")

TOP_SKUS = 10


def normalized_status(status) -> F.Column:
    """Status with surrounding spaces removed and upper-cased; NULL stays NULL."""
    return F.upper(strip(status))


def current_order_rows(raw_orders: DataFrame) -> DataFrame:
    """One typed row per non-NULL order id: its current row, plus ``version_count``.

    Returns order_id, store_id, sku_id, supplier_id, quantity_ordered (bigint),
    unit_cost (double), order_date_refined and expected_delivery_date (dates), status
    (as written), landing_date and version_count (all rows of the order, duplicates included).
    """
    staged = (raw_orders.where(F.col("order_id").isNotNull())
              .withColumn("landing_date", landing_date_from_path(F.col("landing_path"))))
    current = latest_by_max(staged, ["order_id"], ORDER_VERSION_ORDER,
                            extra_aggs=[F.count("*").alias("version_count")])
    parsed = date_candidates(F.col("order_date"))
    expected = date_candidates(F.col("expected_delivery_date"))
    return current.select(
        "order_id", "store_id", "sku_id", "supplier_id",
        strict_long(F.col("quantity_ordered"), "quantity_ordered").alias("quantity_ordered"),
        strict_double(F.col("unit_cost"), "unit_cost").alias("unit_cost"),
        resolve_mixed_date(*parsed.values()).alias("order_date_refined"),
        resolve_mixed_date(*expected.values()).alias("expected_delivery_date"),
        "status", "landing_date", "version_count")


def order_current_status(raw_orders: DataFrame) -> DataFrame:
    """Current state of each order: the most recently landed of its rows."""
    return current_order_rows(raw_orders).select(
        "order_id", "store_id", "sku_id", "supplier_id", "quantity_ordered",
        "order_date_refined", "status", "landing_date", "version_count")


def daily_order_volume(current: DataFrame) -> DataFrame:
    """Orders, units and cancellations per store and business order date."""
    dated = current.where(F.col("order_date_refined").isNotNull())
    return dated.groupBy("store_id", "order_date_refined").agg(
        F.count("*").alias("order_count"),
        F.sum(clamp_negative(F.col("quantity_ordered"))).alias("units"),
        F.count(F.when(normalized_status(F.col("status")) == CANCELLED, True))
        .alias("cancelled_count"))


def order_status_summary(raw_orders: DataFrame) -> DataFrame:
    """Rows and distinct orders per status, ignoring case and surrounding spaces."""
    return (raw_orders.withColumn("status_norm", normalized_status(F.col("status")))
            .groupBy("status_norm")
            .agg(F.count("*").alias("row_count"),
                 F.count_distinct("order_id").alias("order_count")))


def top_ordered_skus(current: DataFrame, n: int = TOP_SKUS) -> DataFrame:
    """The ``n`` SKUs with the most ordered units in each store (reversals count 0)."""
    units = (current.groupBy("store_id", "sku_id")
             .agg(F.sum(clamp_negative(F.col("quantity_ordered"))).alias("units"))
             .where(F.col("units").isNotNull()))
    ranked = top_n_per_key(units, ["store_id"],
                           [F.col("units").desc(), F.col("sku_id").asc_nulls_last()], n)
    return ranked.select("store_id", F.col("rank").cast("int").alias("rank"), "sku_id", "units")


def monthly_spend_by_category(current: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Peso spend per month and product category, cancelled orders left out."""
    kept = current.where(
        F.coalesce(normalized_status(F.col("status")) != CANCELLED, F.lit(True))
        & F.col("order_date_refined").isNotNull() & F.col("quantity_ordered").isNotNull()
        & F.col("unit_cost").isNotNull())
    with_cat = kept.join(sku_category(raw_products), "sku_id", "left")
    return (with_cat.withColumn("month", F.trunc("order_date_refined", "month"))
            .groupBy("month", "category")
            .agg(F.count("*").alias("order_count"),
                 F.sum("quantity_ordered").alias("units"),
                 F.sum(F.col("quantity_ordered") * F.col("unit_cost")).alias("spend")))


def order_price_deviation(current: DataFrame, products: DataFrame) -> DataFrame:
    """Per SKU, how far prices paid on orders drift from the catalogue cost, in percent."""
    paid = (current.where(F.col("unit_cost").isNotNull() & F.col("sku_id").isNotNull())
            .groupBy("sku_id").agg(F.count("*").alias("order_count"),
                                   F.avg("unit_cost").alias("mean_order_cost")))
    cost = sku_catalogue_cost(products).where(F.col("catalogue_cost") > 0)
    joined = paid.join(cost, "sku_id")
    return joined.select(
        "sku_id", "order_count", "mean_order_cost", "catalogue_cost",
        ((F.col("mean_order_cost") - F.col("catalogue_cost")) / F.col("catalogue_cost") * 100)
        .alias("deviation_pct"))


def order_duplicate_profile(raw_orders: DataFrame) -> DataFrame:
    """Per store: exact repeated rows, and orders carrying conflicting statuses.

    Rows are first collapsed to distinct rows with their multiplicity (keyed
    on every column, so a hot store spreads over many tasks), then to one row
    per (store, order, status), per (store, order), and per store.
    """
    distinct_rows = raw_orders.groupBy(*raw_orders.columns).agg(F.count("*").alias("copies"))
    per_status = distinct_rows.groupBy("store_id", "order_id", "status").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
    per_order = per_status.groupBy("store_id", "order_id").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count("*").alias("statuses"))
    has_id = F.col("order_id").isNotNull()
    per_store = per_order.groupBy("store_id").agg(
        F.sum("rows").alias("row_count"), F.sum("distinct_rows").alias("distinct_row_count"),
        F.count("order_id").alias("order_count"),
        F.count(F.when(has_id & (F.col("statuses") >= 2), True))
        .alias("conflicting_status_orders"))
    return per_store.select(
        "store_id", "row_count", "distinct_row_count",
        (F.col("row_count") - F.col("distinct_row_count")).alias("exact_duplicate_rows"),
        "order_count", "conflicting_status_orders")


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """How orders move between statuses: changes between consecutive landed versions.

    An order's versions are its distinct (landing day, landed_at, status)
    rows, in landing order (status as written breaks ties within a file).
    Collapsing repeats first bounds an order's versions by the number of
    landing files rather than by its row count, so the window below never
    holds a hot order's raw rows.  A transition is a pair of consecutive
    versions whose status differs (NULL is a status).  Per (from_status,
    to_status): the transitions and the distinct orders making them.
    """
    versions = (raw_orders.where(F.col("order_id").isNotNull())
                .select("order_id", landing_date_from_path(F.col("landing_path"))
                        .alias("landing_date"), "landed_at", "status")
                .distinct())
    w = Window.partitionBy("order_id").orderBy(
        F.col("landing_date").asc_nulls_first(), F.col("landed_at").asc_nulls_first(),
        F.col("status").asc_nulls_first())
    steps = versions.select("order_id", F.lag("status").over(w).alias("from_status"),
                            F.col("status").alias("to_status"),
                            (F.row_number().over(w) > 1).alias("has_previous"))
    changes = steps.where(F.col("has_previous")
                          & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changes.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transition_count"),
        F.count_distinct("order_id").alias("order_count"))


def off_primary_supplier_orders(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store, the share of orders placed with a supplier other than its primary one.

    Orders are first counted per (store, supplier), so only that small table
    meets the store dimension.
    """
    per_supplier = current.groupBy("store_id", "supplier_id").agg(F.count("*").alias("n"))
    joined = per_supplier.join(stores.select("store_id", "primary_supplier"), "store_id")
    off = F.coalesce(F.col("supplier_id") != F.col("primary_supplier"), F.lit(True))
    counted = joined.groupBy("store_id", "primary_supplier").agg(
        F.sum("n").alias("order_count"),
        F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).alias("off_primary_count"))
    return counted.withColumn(
        "off_primary_share", F.col("off_primary_count").cast("double") / F.col("order_count"))


CURRENT_ORDERS_SQL = f"""
current_rows AS (
    SELECT order_id, store_id, sku_id, supplier_id,
           CAST(quantity_ordered AS BIGINT) AS quantity_ordered,
           CAST(unit_cost AS DOUBLE) AS unit_cost,
           {ORDER_DATE_SQL} AS order_date_refined,
           {EXPECTED_DATE_SQL} AS expected_delivery_date, status, landing_date, version_count
    FROM (SELECT *, {LANDING_DATE_SQL} AS landing_date,
                 count(*) OVER (PARTITION BY order_id) AS version_count
          FROM raw_orders WHERE order_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY landing_date DESC NULLS LAST, landed_at DESC NULLS LAST,
                 status DESC NULLS LAST, store_id DESC NULLS LAST, sku_id DESC NULLS LAST,
                 supplier_id DESC NULLS LAST, quantity_ordered DESC NULLS LAST,
                 unit_cost DESC NULLS LAST, order_date DESC NULLS LAST,
                 expected_delivery_date DESC NULLS LAST) = 1)
"""

ORDER_CURRENT_STATUS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, store_id, sku_id, supplier_id, quantity_ordered, order_date_refined, status,
       landing_date, version_count
FROM current_rows
"""

DAILY_ORDER_VOLUME_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT store_id, order_date_refined, count(*) AS order_count,
       CAST(sum(CASE WHEN quantity_ordered < 0 THEN 0 ELSE quantity_ordered END) AS BIGINT)
           AS units,
       count(*) FILTER (WHERE upper(trim(status)) = 'CANCELLED') AS cancelled_count
FROM current_rows WHERE order_date_refined IS NOT NULL
GROUP BY 1, 2
"""

ORDER_STATUS_SUMMARY_SQL = """
SELECT upper(trim(status)) AS status_norm, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count
FROM raw_orders GROUP BY 1
"""

TOP_ORDERED_SKUS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
units AS (
    SELECT store_id, sku_id,
           CAST(sum(CASE WHEN quantity_ordered < 0 THEN 0 ELSE quantity_ordered END) AS BIGINT)
               AS units
    FROM current_rows GROUP BY 1, 2),
ranked AS (
    SELECT store_id, CAST(row_number() OVER (
               PARTITION BY store_id ORDER BY units DESC, sku_id ASC NULLS LAST) AS INTEGER)
               AS rank, sku_id, units
    FROM units WHERE units IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10
"""

MONTHLY_SPEND_BY_CATEGORY_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
category AS (SELECT sku_id, min(category) AS category FROM raw_products
             WHERE sku_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', o.order_date_refined) AS DATE) AS month, c.category,
       count(*) AS order_count, CAST(sum(o.quantity_ordered) AS BIGINT) AS units,
       sum(o.quantity_ordered * o.unit_cost) AS spend
FROM current_rows o LEFT JOIN category c ON c.sku_id = o.sku_id
WHERE coalesce(upper(trim(o.status)) <> 'CANCELLED', true)
  AND o.order_date_refined IS NOT NULL AND o.quantity_ordered IS NOT NULL
  AND o.unit_cost IS NOT NULL
GROUP BY 1, 2
"""

ORDER_PRICE_DEVIATION_SQL = f"""
WITH {REFINED_CTES_SQL}, {CURRENT_ORDERS_SQL},
cost AS (SELECT sku_id, max(unit_cost) AS catalogue_cost FROM refined_products
         WHERE sku_id IS NOT NULL GROUP BY 1),
paid AS (SELECT sku_id, count(*) AS order_count, avg(unit_cost) AS mean_order_cost
         FROM current_rows WHERE unit_cost IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1)
SELECT p.sku_id, p.order_count, p.mean_order_cost, c.catalogue_cost,
       (p.mean_order_cost - c.catalogue_cost) / c.catalogue_cost * 100 AS deviation_pct
FROM paid p JOIN cost c ON c.sku_id = p.sku_id
WHERE c.catalogue_cost > 0
"""

ORDER_DUPLICATE_PROFILE_SQL = """
WITH rows_ AS (SELECT store_id, count(*) AS row_count FROM raw_orders GROUP BY 1),
distinct_ AS (SELECT store_id, count(*) AS distinct_row_count
              FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY 1),
statuses AS (SELECT store_id, order_id, count(*) AS n_status
             FROM (SELECT DISTINCT store_id, order_id, status FROM raw_orders
                   WHERE order_id IS NOT NULL) GROUP BY 1, 2),
orders_ AS (SELECT store_id, count(*) AS order_count,
                   count(*) FILTER (WHERE n_status >= 2) AS conflicting_status_orders
            FROM statuses GROUP BY 1)
SELECT r.store_id, r.row_count, d.distinct_row_count,
       r.row_count - d.distinct_row_count AS exact_duplicate_rows,
       coalesce(o.order_count, 0) AS order_count,
       coalesce(o.conflicting_status_orders, 0) AS conflicting_status_orders
FROM rows_ r
JOIN distinct_ d ON d.store_id IS NOT DISTINCT FROM r.store_id
LEFT JOIN orders_ o ON o.store_id IS NOT DISTINCT FROM r.store_id
"""

OFF_PRIMARY_SUPPLIER_ORDERS_SQL = f"""
WITH {REFINED_CTES_SQL}, {CURRENT_ORDERS_SQL}
SELECT s.store_id, s.primary_supplier, count(*) AS order_count,
       count(*) FILTER (WHERE coalesce(o.supplier_id <> s.primary_supplier, true))
           AS off_primary_count,
       count(*) FILTER (WHERE coalesce(o.supplier_id <> s.primary_supplier, true))::DOUBLE
           / count(*) AS off_primary_share
FROM current_rows o JOIN refined_stores s ON s.store_id = o.store_id
GROUP BY 1, 2
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH versions AS (
    SELECT DISTINCT order_id, {LANDING_DATE_SQL} AS landing_date, landed_at, status
    FROM raw_orders WHERE order_id IS NOT NULL),
steps AS (
    SELECT order_id, status AS to_status,
           lag(status) OVER w AS from_status, row_number() OVER w AS n
    FROM versions
    WINDOW w AS (PARTITION BY order_id
                 ORDER BY landing_date NULLS FIRST, landed_at NULLS FIRST, status NULLS FIRST))
SELECT from_status, to_status, count(*) AS transition_count,
       count(DISTINCT order_id) AS order_count
FROM steps WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""
