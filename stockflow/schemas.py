"""Declared schemas of the five feeds, in file order, and their intended keys.

Raw feeds are all text: typing is the refine jobs' work.  The two lineage
columns (``landing_path`` and ``landed_at``) are added by landing, they are not
part of a feed file.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Feed names, in the order reports list them.
FEEDS = ("deliveries", "inventory", "orders", "products", "stores")

# Business columns of each feed file, in file order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "deliveries": ("delivery_id", "order_id", "actual_delivery_date", "carrier", "delivery_status"),
    "inventory": (
        "inventory_id", "store_id", "sku_id", "snapshot_date",
        "quantity_on_hand", "reorder_level", "last_updated",
    ),
    "orders": (
        "order_id", "store_id", "sku_id", "supplier_id", "quantity_ordered",
        "unit_cost", "order_date", "expected_delivery_date", "status",
    ),
    "products": ("sku_id", "product_name", "category", "unit_cost", "shelf_life_days", "uom"),
    "stores": ("store_id", "store_name", "city", "region", "format", "opened_date", "primary_supplier"),
}

# The intended (never enforced) key of each feed.
KEYS: dict[str, str] = {
    "deliveries": "delivery_id",
    "inventory": "inventory_id",
    "orders": "order_id",
    "products": "sku_id",
    "stores": "store_id",
}

LINEAGE_COLUMNS = ("landing_path", "landed_at")


def raw_schema(feed: str) -> StructType:
    """All-text schema of a feed file, bound by position when reading CSV."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[feed]])


def raw_table_name(feed: str) -> str:
    """Name of a feed's raw table (prefixed so it never clashes with other tables)."""
    return f"raw_{feed}"


# Refined tables: column name and Spark SQL type, in output order.
REFINED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "deliveries": (
        ("delivery_id", "string"), ("order_id", "string"), ("actual_delivery_date", "date"),
        ("carrier", "string"), ("delivery_status", "string"),
    ),
    "inventory": (
        ("inventory_id", "string"), ("store_id", "string"), ("sku_id", "string"),
        ("snapshot_date", "date"), ("quantity_on_hand", "bigint"), ("reorder_level", "bigint"),
        ("last_updated", "timestamp_ntz"),
    ),
    "orders": (
        ("order_id", "string"), ("store_id", "string"), ("sku_id", "string"),
        ("supplier_id", "string"), ("quantity_ordered", "bigint"), ("unit_cost", "double"),
        ("order_date_raw", "string"), ("order_date_refined", "date"),
        ("is_ambiguous_order_date", "string"), ("expected_delivery_date_raw", "string"),
        ("expected_delivery_date_refined", "date"),
        ("is_ambiguous_expected_delivery_date", "string"), ("status", "string"),
    ),
    "products": (
        ("sku_id", "string"), ("product_name", "string"), ("category", "string"),
        ("unit_cost", "double"), ("shelf_life_days", "bigint"), ("uom", "string"),
    ),
    "stores": (
        ("store_id", "string"), ("store_name", "string"), ("city", "string"),
        ("region", "string"), ("format", "string"), ("opened_date", "date"),
        ("primary_supplier", "string"),
    ),
}
