"""Check SQL (DuckDB dialect) for the refined tables, used to test the refine jobs.

Each constant is one SELECT over the raw tables registered as views named
``raw_orders``, ``raw_deliveries``, ``raw_inventory``, ``raw_products`` and
``raw_stores``.  Date parsing is spelled out with regular expressions and
guarded casts so the rules do not depend on DuckDB's lenient ``strptime``.
Report SQL embeds these as common table expressions.
"""

from __future__ import annotations


def mixed_date_parts(col: str) -> dict[str, str]:
    """A text column read in each of the four date layouts, as SQL expressions."""
    t = f"trim({col})"
    iso = (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
           f"THEN try_cast({t} AS DATE) END")
    slash = "regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')".format(t=t)
    mdy = (f"CASE WHEN {slash} THEN try_cast(split_part({t}, '/', 3) || '-' || "
           f"split_part({t}, '/', 1) || '-' || split_part({t}, '/', 2) AS DATE) END")
    dmy = (f"CASE WHEN {slash} THEN try_cast(split_part({t}, '/', 3) || '-' || "
           f"split_part({t}, '/', 2) || '-' || split_part({t}, '/', 1) AS DATE) END")
    month = (f"list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT',"
             f"'NOV','DEC'], upper(split_part({t}, '-', 2)))")
    mon = (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
           f"AND {month} IS NOT NULL THEN try_cast(split_part({t}, '-', 3) || '-' || "
           f"{month} || '-' || split_part({t}, '-', 1) AS DATE) END")
    return {"iso": iso, "mdy": mdy, "dmy": dmy, "mon": mon}


def _resolved(col: str) -> str:
    p = mixed_date_parts(col)
    return (f"CASE WHEN ({p['iso']}) IS NOT NULL THEN ({p['iso']}) "
            f"WHEN ({p['mdy']}) IS NOT NULL AND ({p['dmy']}) IS NULL THEN ({p['mdy']}) "
            f"WHEN ({p['dmy']}) IS NOT NULL AND ({p['mdy']}) IS NULL THEN ({p['dmy']}) "
            f"WHEN ({p['mon']}) IS NOT NULL THEN ({p['mon']}) END")


def _flag(col: str) -> str:
    p = mixed_date_parts(col)
    return f"CASE WHEN ({p['mdy']}) IS NOT NULL AND ({p['dmy']}) IS NOT NULL THEN 'YES' ELSE 'NO' END"


def _date_class(col: str) -> str:
    p = mixed_date_parts(col)
    return (f"CASE WHEN {col} IS NULL THEN 'null' "
            f"WHEN ({p['iso']}) IS NOT NULL THEN 'iso' "
            f"WHEN ({p['mdy']}) IS NOT NULL AND ({p['dmy']}) IS NULL THEN 'month_first' "
            f"WHEN ({p['dmy']}) IS NOT NULL AND ({p['mdy']}) IS NULL THEN 'day_first' "
            f"WHEN ({p['mon']}) IS NOT NULL THEN 'month_name' "
            f"WHEN ({p['mdy']}) IS NOT NULL AND ({p['dmy']}) IS NOT NULL THEN 'ambiguous' "
            f"ELSE 'unparsed' END")


# Resolved order date, ambiguity flag and date class, as SQL expressions over raw_orders.
ORDER_DATE_SQL = _resolved("order_date")
ORDER_DATE_FLAG_SQL = _flag("order_date")
ORDER_DATE_CLASS_SQL = _date_class("order_date")
EXPECTED_DATE_SQL = _resolved("expected_delivery_date")
EXPECTED_DATE_FLAG_SQL = _flag("expected_delivery_date")
EXPECTED_DATE_CLASS_SQL = _date_class("expected_delivery_date")

# Folder date of a landing path, as an SQL expression.
LANDING_DATE_SQL = ("try_cast(replace(regexp_extract(landing_path, "
                    "'([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '/', '-') AS DATE)")

_REFINED_ORDER_COLUMNS_SQL = f"""
       order_id, store_id, sku_id, supplier_id,
       CAST(quantity_ordered AS BIGINT) AS quantity_ordered,
       CAST(unit_cost AS DOUBLE) AS unit_cost,
       order_date AS order_date_raw,
       {ORDER_DATE_SQL} AS order_date_refined,
       {ORDER_DATE_FLAG_SQL} AS is_ambiguous_order_date,
       expected_delivery_date AS expected_delivery_date_raw,
       {EXPECTED_DATE_SQL} AS expected_delivery_date_refined,
       {EXPECTED_DATE_FLAG_SQL} AS is_ambiguous_expected_delivery_date,
       status"""

REFINED_ORDERS_SQL = f"SELECT {_REFINED_ORDER_COLUMNS_SQL}\nFROM raw_orders"

REFINED_DELIVERIES_SQL = """
SELECT delivery_id, order_id, CAST(actual_delivery_date AS DATE) AS actual_delivery_date,
       carrier, delivery_status
FROM raw_deliveries
WHERE nullif(regexp_extract(delivery_id, 'DEL-([0-9]+)', 1), '') IS NOT NULL
  AND nullif(regexp_extract(order_id, 'DEL-([0-9]+)', 1), '') IS NULL
UNION ALL
SELECT order_id AS delivery_id, actual_delivery_date AS order_id,
       CAST(carrier AS DATE) AS actual_delivery_date, delivery_status AS carrier,
       CAST(NULL AS VARCHAR) AS delivery_status
FROM raw_deliveries
WHERE nullif(regexp_extract(order_id, 'DEL-([0-9]+)', 1), '') IS NOT NULL
"""

REFINED_INVENTORY_SQL = """
SELECT inventory_id, store_id, sku_id,
       CAST(snapshot_date AS DATE) AS snapshot_date,
       CAST(CASE WHEN quantity_on_hand = 'wala' THEN '0'
                 WHEN quantity_on_hand IN ('null', 'N/A') THEN NULL
                 ELSE quantity_on_hand END AS BIGINT) AS quantity_on_hand,
       CAST(reorder_level AS BIGINT) AS reorder_level,
       strptime(last_updated, '%Y-%m-%d %H:%M:%S') AS last_updated
FROM raw_inventory
"""

REFINED_PRODUCTS_SQL = """
SELECT sku_id, product_name, category,
       CAST(regexp_replace(unit_cost, '[^0-9.]', '', 'g') AS DOUBLE) AS unit_cost,
       CAST(shelf_life_days AS BIGINT) AS shelf_life_days, uom
FROM raw_products
"""

REFINED_STORES_SQL = """
SELECT store_id, store_name, city, region, format,
       CAST(opened_date AS DATE) AS opened_date, primary_supplier
FROM raw_stores
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY CAST(opened_date AS DATE) DESC NULLS LAST, store_name ASC NULLS FIRST,
             city ASC NULLS FIRST, region ASC NULLS FIRST, format ASC NULLS FIRST,
             primary_supplier ASC NULLS FIRST) = 1
"""

# Refined orders with the landing day of each row's file.
REFINED_ORDERS_BY_LANDING_DAY_SQL = (
    f"SELECT {_REFINED_ORDER_COLUMNS_SQL},\n       {LANDING_DATE_SQL} AS landing_date\n"
    "FROM raw_orders")

# Refined orders of landing days 2025-03-01 to 2025-03-07, as rebuilt by the reprocessing job.
REPROCESSED_ORDER_DAYS_SQL = (
    f"SELECT * FROM ({REFINED_ORDERS_BY_LANDING_DAY_SQL}) "
    "WHERE landing_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'")

# Common table expressions naming the five refined tables, for report SQL.
REFINED_CTES_SQL = f"""
refined_orders AS ({REFINED_ORDERS_SQL}),
refined_deliveries AS ({REFINED_DELIVERIES_SQL}),
refined_inventory AS ({REFINED_INVENTORY_SQL}),
refined_products AS ({REFINED_PRODUCTS_SQL}),
refined_stores AS ({REFINED_STORES_SQL})
"""
