"""Dimensions derived from the feeds: suppliers, products and store history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.casts import clean_currency, strict_long
from stockflow.functions.lineage import landing_date_from_path
from stockflow.functions.products import pack_size, pack_uom
from stockflow.operators.latest import latest_by_max
from stockflow.operators.refine import STORE_TIE_BREAK, type_stores
from stockflow.operators.refine_sql import LANDING_DATE_SQL, REFINED_CTES_SQL

# Tie-breaking order of a SKU's listings after landing time, in table order.
PRODUCT_LISTING_ORDER = ("landing_date", "landed_at", "product_name", "category", "unit_cost",
                         "shelf_life_days", "uom")

STORE_ATTRIBUTES = ("store_name", "city", "region", "format", "primary_supplier")


def supplier_dimension(raw_orders: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per supplier id seen on an order or as a store's primary supplier.

    Order rows are counted per supplier before the (small) outer join, so
    the join never sees the order feed itself.
    """
    ordered = (raw_orders.where(F.col("supplier_id").isNotNull())
               .groupBy("supplier_id").agg(F.count("*").alias("order_row_count")))
    primary = (stores.where(F.col("primary_supplier").isNotNull())
               .groupBy(F.col("primary_supplier").alias("supplier_id"))
               .agg(F.count("*").alias("primary_store_count")))
    return (ordered.join(primary, "supplier_id", "full")
            .select("supplier_id",
                    F.coalesce("order_row_count", F.lit(0)).alias("order_row_count"),
                    F.coalesce("primary_store_count", F.lit(0)).alias("primary_store_count")))


def product_dimension(raw_products: DataFrame) -> DataFrame:
    """One typed row per SKU: its most recently landed listing, with ``listing_count``."""
    staged = (raw_products.where(F.col("sku_id").isNotNull())
              .withColumn("landing_date", landing_date_from_path(F.col("landing_path"))))
    latest = latest_by_max(staged, ["sku_id"], PRODUCT_LISTING_ORDER,
                           extra_aggs=[F.count("*").alias("listing_count")])
    return latest.select(
        "sku_id", "product_name", "category",
        clean_currency(F.col("unit_cost"), "unit_cost").alias("unit_cost"),
        strict_long(F.col("shelf_life_days"), "shelf_life_days").alias("shelf_life_days"),
        "uom", "listing_count")


def store_versions(raw_stores: DataFrame) -> DataFrame:
    """Every distinct version of each store's attributes with the period it was current.

    Versions are ordered by opening date, ties by the attributes descending
    (NULLs last) so the version the store dimension keeps comes last and is
    current.  A version is valid until the next version's opening date.
    """
    typed = type_stores(raw_stores).where(
        F.col("store_id").isNotNull() & F.col("opened_date").isNotNull())
    versions = typed.select("store_id", *STORE_ATTRIBUTES, "opened_date").distinct()
    order = [F.col("opened_date").asc(),
             *[F.col(c).desc_nulls_last() for c in STORE_TIE_BREAK]]
    w = Window.partitionBy("store_id").orderBy(*order)
    numbered = (versions.withColumn("version", F.row_number().over(w).cast("int"))
                .withColumn("valid_to", F.lead("opened_date").over(w)))
    return numbered.select(
        "store_id", "version", *[c for c in STORE_ATTRIBUTES if c != "primary_supplier"],
        "primary_supplier", F.col("opened_date").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


SUPPLIER_DIMENSION_SQL = f"""
WITH {REFINED_CTES_SQL},
o AS (SELECT supplier_id, count(*) AS n FROM raw_orders WHERE supplier_id IS NOT NULL GROUP BY 1),
s AS (SELECT primary_supplier AS supplier_id, count(*) AS n FROM refined_stores
      WHERE primary_supplier IS NOT NULL GROUP BY 1)
SELECT coalesce(o.supplier_id, s.supplier_id) AS supplier_id,
       coalesce(o.n, 0) AS order_row_count, coalesce(s.n, 0) AS primary_store_count
FROM o FULL JOIN s ON o.supplier_id = s.supplier_id
"""

PRODUCT_DIMENSION_SQL = f"""
SELECT sku_id, product_name, category,
       CAST(regexp_replace(unit_cost, '[^0-9.]', '', 'g') AS DOUBLE) AS unit_cost,
       CAST(shelf_life_days AS BIGINT) AS shelf_life_days, uom, listing_count
FROM (SELECT *, {LANDING_DATE_SQL} AS landing_date,
             count(*) OVER (PARTITION BY sku_id) AS listing_count
      FROM raw_products WHERE sku_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY sku_id
    ORDER BY landing_date DESC NULLS LAST, landed_at DESC NULLS LAST,
             product_name DESC NULLS LAST, category DESC NULLS LAST,
             unit_cost DESC NULLS LAST, shelf_life_days DESC NULLS LAST,
             uom DESC NULLS LAST) = 1
"""

STORE_VERSIONS_SQL = """
WITH v AS (
    SELECT DISTINCT store_id, store_name, city, region, format, primary_supplier,
           CAST(opened_date AS DATE) AS opened_date
    FROM raw_stores WHERE store_id IS NOT NULL AND opened_date IS NOT NULL),
n AS (
    SELECT *, CAST(row_number() OVER w AS INTEGER) AS version,
           lead(opened_date) OVER w AS valid_to
    FROM v
    WINDOW w AS (PARTITION BY store_id
                 ORDER BY opened_date, store_name DESC NULLS LAST, city DESC NULLS LAST,
                          region DESC NULLS LAST, format DESC NULLS LAST,
                          primary_supplier DESC NULLS LAST))
SELECT store_id, version, store_name, city, region, format, primary_supplier,
       opened_date AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM n
"""


def product_pack_size(raw_products: DataFrame) -> DataFrame:
    """Pack quantity and standard unit per product row, read from the product name.

    The feed's own ``uom`` column is always 'unit'; this replaces it with the
    unit the name states (ml, L, g, kg or pcs), 1 pcs when it states none.
    """
    name = F.col("product_name")
    return raw_products.select("sku_id", "product_name", pack_size(name).alias("no_of_units"),
                               pack_uom(name).alias("uom"))


PRODUCT_PACK_SIZE_SQL = r"""
WITH m AS (
    SELECT sku_id, product_name,
           regexp_extract(product_name, '(?i)([0-9]+(?:\.[0-9]+)?)(ml|kg|pcs|l|g)(?:[^\p{L}]|$)', 1)
               AS num,
           lower(regexp_extract(product_name,
                 '(?i)([0-9]+(?:\.[0-9]+)?)(ml|kg|pcs|l|g)(?:[^\p{L}]|$)', 2)) AS unit
    FROM raw_products)
SELECT sku_id, product_name, coalesce(CAST(nullif(num, '') AS DOUBLE), 1.0) AS no_of_units,
       CASE unit WHEN 'ml' THEN 'ml' WHEN 'l' THEN 'L' WHEN 'g' THEN 'g' WHEN 'kg' THEN 'kg'
                 WHEN 'pcs' THEN 'pcs' ELSE 'pcs' END AS uom
FROM m
"""
