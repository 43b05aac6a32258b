"""Pack size read from product names, e.g. 'Longganisa 2KG' is 2 kg."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First number directly followed by a unit (any case) that is not followed by a letter.
PACK_SIZE_PATTERN = r"(?i)(\d+(?:\.\d+)?)(ml|kg|pcs|l|g)(?:[^\p{L}]|$)"

# How each unit is written in the output.
UNIT_SPELLING = {"ml": "ml", "l": "L", "g": "g", "kg": "kg", "pcs": "pcs"}

DEFAULT_UNITS = 1.0
DEFAULT_UOM = "pcs"


def pack_size(name: Column) -> Column:
    """Pack quantity as a double; 1.0 when the name carries no size (or is NULL)."""
    number = F.nullif(F.regexp_extract(name, PACK_SIZE_PATTERN, 1), F.lit(""))
    return F.coalesce(number.cast("double"), F.lit(DEFAULT_UNITS))


def pack_uom(name: Column) -> Column:
    """Standard unit of the pack size: ml, L, g, kg or pcs; 'pcs' without a size."""
    unit = F.lower(F.regexp_extract(name, PACK_SIZE_PATTERN, 2))
    spelled = F.lit(None).cast("string")
    for raw, written in UNIT_SPELLING.items():
        spelled = F.when(unit == raw, F.lit(written)).otherwise(spelled)
    return F.coalesce(spelled, F.lit(DEFAULT_UOM))
