"""Column -> Column building blocks shared by the refine jobs and reports."""

from stockflow.functions.casts import (
    clamp_negative,
    clean_currency,
    id_in_range,
    id_number,
    map_stock_sentinels,
    strict_date,
    strict_double,
    strict_long,
    strict_timestamp_ntz,
)
from stockflow.functions.dates import (
    ambiguous_flag,
    date_candidates,
    date_class,
    resolve_mixed_date,
)
from stockflow.functions.lineage import feed_from_path, landing_date_from_path
from stockflow.functions.metrics import (
    days_of_inventory,
    remaining_shelf_life,
    reorder_flag,
    safe_ratio,
    spoilage_risk,
)
from stockflow.functions.products import pack_size, pack_uom

__all__ = [
    "ambiguous_flag", "clamp_negative", "clean_currency", "date_candidates", "date_class",
    "days_of_inventory", "feed_from_path", "id_in_range", "id_number", "landing_date_from_path",
    "map_stock_sentinels", "pack_size", "pack_uom", "remaining_shelf_life", "reorder_flag",
    "resolve_mixed_date", "safe_ratio", "spoilage_risk", "strict_date", "strict_double",
    "strict_long", "strict_timestamp_ntz",
]
