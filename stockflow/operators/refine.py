"""Refine jobs: each raw feed (all text) to its typed refined table.

All five are narrow projections (no shuffle) except ``refine_stores``, which
keeps one row per store.  Text columns keep their case, spaces and Unicode.
Every strict read fails the job on unreadable text; since Spark evaluates
lazily, the failure surfaces when the refined table is written in full.

Each function accepts ``keep``: extra input columns (such as ``landing_path``)
to carry through for lineage-aware callers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.casts import (
    clean_currency,
    id_in_range,
    map_stock_sentinels,
    strict_date,
    strict_double,
    strict_long,
    strict_timestamp_ntz,
)
from stockflow.functions.dates import ambiguous_flag, date_candidates, resolve_mixed_date
from stockflow.operators.latest import first_per_key

# Prefix of delivery ids, used to recognise aligned and shifted delivery rows.
DELIVERY_ID_PREFIX = "DEL-"

# Ordering that picks the store row kept by refine_stores: latest opening date
# (a NULL date loses), then the first by the descriptive columns.
STORE_TIE_BREAK = ("store_name", "city", "region", "format", "primary_supplier")


def _keep(keep: Sequence[str]) -> list:
    return [F.col(c) for c in keep]


def with_date_candidates(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Add the four parses of a mixed-format date column as ``{prefix}_iso`` ... columns.

    Projecting them once lets the resolved date, the ambiguity flag and the
    date class share the parses instead of re-parsing inside every branch.
    """
    parsed = date_candidates(F.col(column))
    return df.select("*", *[v.alias(f"{prefix}_{k}") for k, v in parsed.items()])


def _candidates(prefix: str) -> tuple:
    return tuple(F.col(f"{prefix}_{k}") for k in ("iso", "mdy", "dmy", "mon"))


def refine_orders(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the orders feed and resolve its two mixed-format date columns.

    Each date column becomes its raw text, the resolved date (NULL when
    ambiguous or unreadable) and a YES/NO ambiguity flag.
    """
    staged = with_date_candidates(raw, "order_date", "__od")
    staged = with_date_candidates(staged, "expected_delivery_date", "__ed")
    od, ed = _candidates("__od"), _candidates("__ed")
    return staged.select(
        "order_id", "store_id", "sku_id", "supplier_id",
        strict_long(F.col("quantity_ordered"), "quantity_ordered").alias("quantity_ordered"),
        strict_double(F.col("unit_cost"), "unit_cost").alias("unit_cost"),
        F.col("order_date").alias("order_date_raw"),
        resolve_mixed_date(*od).alias("order_date_refined"),
        ambiguous_flag(od[1], od[2]).alias("is_ambiguous_order_date"),
        F.col("expected_delivery_date").alias("expected_delivery_date_raw"),
        resolve_mixed_date(*ed).alias("expected_delivery_date_refined"),
        ambiguous_flag(ed[1], ed[2]).alias("is_ambiguous_expected_delivery_date"),
        "status",
        *_keep(keep),
    )


def delivery_row_tests(threshold: int | None = None) -> tuple[Column, Column]:
    """Whether a raw delivery row is aligned, and whether it is shifted one column right.

    ``shifted``: the order id column holds a delivery id (numbered above
    ``threshold`` when given), whatever the delivery id column holds.
    ``aligned``: any other row whose delivery id column holds one (numbered at
    most ``threshold`` when given).  A row that is neither is dropped.
    """
    above = None if threshold is None else threshold + 1
    shifted = F.coalesce(id_in_range(F.col("order_id"), DELIVERY_ID_PREFIX, low=above),
                         F.lit(False))
    aligned = F.coalesce(id_in_range(F.col("delivery_id"), DELIVERY_ID_PREFIX, high=threshold),
                         F.lit(False))
    return aligned & ~shifted, shifted


def realign_deliveries(raw: DataFrame, threshold: int | None = None,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Aligned rows as they are and shifted rows moved one column left, all text.

    Shifted rows lose their status.
    """
    aligned, shifted = delivery_row_tests(threshold)
    columns = ("delivery_id", "order_id", "actual_delivery_date", "carrier", "delivery_status")
    following = (*map(F.col, columns[1:]), F.lit(None).cast("string"))
    return raw.where(aligned | shifted).select(
        *[F.when(shifted, moved).otherwise(F.col(name)).alias(name)
          for name, moved in zip(columns, following)], *_keep(keep))


def refine_deliveries(raw: DataFrame, threshold: int | None = None,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Type the deliveries feed after moving shifted rows back into place.

    Rows with no recognisable delivery id in either id column are dropped.
    ``threshold`` reproduces a single-file rule where delivery ids up to it are
    trusted as aligned and ids above it as shifted; by default only the id
    pattern is tested.  The delivery date must be ISO text or NULL.
    """
    realigned = realign_deliveries(raw, threshold, keep)
    return realigned.select(
        "delivery_id", "order_id",
        strict_date(F.col("actual_delivery_date"), what="actual_delivery_date")
        .alias("actual_delivery_date"),
        "carrier", "delivery_status", *_keep(keep))


def refine_inventory(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the inventory snapshots, mapping stock sentinels ('wala' 0, 'N/A'/'null' unknown)."""
    return raw.select(
        "inventory_id", "store_id", "sku_id",
        strict_date(F.col("snapshot_date"), what="snapshot_date").alias("snapshot_date"),
        map_stock_sentinels(F.col("quantity_on_hand")).alias("quantity_on_hand"),
        strict_long(F.col("reorder_level"), "reorder_level").alias("reorder_level"),
        strict_timestamp_ntz(F.col("last_updated"), what="last_updated").alias("last_updated"),
        *_keep(keep),
    )


def refine_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the product list: prices stripped of currency text; repeated SKUs are kept."""
    return raw.select(
        "sku_id", "product_name", "category",
        clean_currency(F.col("unit_cost"), "unit_cost").alias("unit_cost"),
        strict_long(F.col("shelf_life_days"), "shelf_life_days").alias("shelf_life_days"),
        "uom",
        *_keep(keep),
    )


def type_stores(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Store rows with the opening date typed, not yet deduplicated."""
    return raw.select(
        "store_id", "store_name", "city", "region", "format",
        strict_date(F.col("opened_date"), what="opened_date").alias("opened_date"),
        "primary_supplier",
        *_keep(keep),
    )


def store_winner_order() -> list:
    """Ordering under which the first row of a store is the one refine_stores keeps."""
    return [F.col("opened_date").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in STORE_TIE_BREAK]]


def refine_stores(raw: DataFrame) -> DataFrame:
    """Type the store list and keep one row per store: the latest opening date wins.

    A NULL date loses to any date; ties go to the first row by store name,
    city, region, format and primary supplier (NULLs first), so the result
    does not depend on row order or partitioning.
    """
    return first_per_key(type_stores(raw), ["store_id"], store_winner_order())
