"""Store-SKU inventory metrics: days of inventory, reorder flag, shelf life and risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spoilage risk labels, in the order they are tested.
LOW_RISK = "LOW RISK"
HIGH_RISK = "HIGH RISK"
INVALID_DATA = "INVALID DATA"
NO_DEMAND = "HIGH RISK (NO DEMAND)"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator)


def days_of_inventory(stock: Column, demand: Column) -> Column:
    """How many demand units the stock covers: stock / demand, NULL for no demand."""
    return F.try_divide(stock, demand)


def reorder_flag(stock: Column, level: Column) -> Column:
    """'NO' only when stock exceeds the reorder level; 'YES' on equality or a NULL level."""
    return F.when(stock > level, F.lit("NO")).otherwise(F.lit("YES"))


def remaining_shelf_life(shelf_life_days: Column, days: Column) -> Column:
    """Shelf life minus days of inventory; negative when stock outlives the product."""
    return shelf_life_days - days


def spoilage_risk(days: Column, shelf_life_days: Column, stock: Column, demand: Column) -> Column:
    """Four-way risk label, tested in order on unrounded values.

    Stock lasting less than the shelf life is low risk, otherwise high risk; with
    no stock figure the row is invalid; with no demand the stock cannot sell.
    """
    return (F.when(days < shelf_life_days, F.lit(LOW_RISK))
            .when(days >= shelf_life_days, F.lit(HIGH_RISK))
            .when(stock.isNull(), F.lit(INVALID_DATA))
            .when(demand.isNull() | (demand == 0), F.lit(NO_DEMAND)))
