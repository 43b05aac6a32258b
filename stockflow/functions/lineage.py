"""Lineage read from landing paths: ``<feed>/YYYY/MM/DD/<file>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dated folder holding a landing file, at the end of any absolute or relative path.
_DATED_FOLDER = r"(\d{4}/\d{2}/\d{2})/[^/]*$"


def landing_date_from_path(path: Column) -> Column:
    """The landing day of a file: the date of its YYYY/MM/DD folder (NULL if none)."""
    folder = F.regexp_extract(path, _DATED_FOLDER, 1)
    return F.try_to_date(F.nullif(folder, F.lit("")), "yyyy/MM/dd")


def feed_from_path(path: Column) -> Column:
    """The feed of a relative landing path: its first segment."""
    return F.split_part(path, F.lit("/"), F.lit(1))


def relative_landing_path(path: Column) -> Column:
    """``<feed>/YYYY/MM/DD/<file>`` from an absolute file path (the path itself if shorter)."""
    rel = F.regexp_extract(path, r"([^/]+/\d{4}/\d{2}/\d{2}/[^/]+)$", 1)
    return F.coalesce(F.nullif(rel, F.lit("")), path)
