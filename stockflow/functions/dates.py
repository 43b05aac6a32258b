"""Resolution of the mixed-format date columns of the orders feed.

A value is trimmed and tried in four formats.  The first that applies wins:
ISO year-month-day; month/day/year when it is not also a valid day/month/year;
day/month/year when it is not also a valid month/day/year; day-Mon-year with a
three-letter English month abbreviation in any case.  A slash date valid both
ways (even 05/05/2025) gets no date and is flagged ambiguous, because the feed
does not say which order its writer used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.casts import ISO_DATE_SHAPE, strip

# Day, month abbreviation (in any case) and year; the day may be unpadded.
MONTH_NAME_PATTERN = "d-MMM-yyyy"

# The shape of text each layout can read; numbers may be unpadded, years have four
# digits.  A parse is only attempted on text of the right shape: a failed parse raises
# and catches an exception inside Spark, which would otherwise dominate the cost of a
# column whose values fit only one of the layouts.  For the same reason months are 1 to 12.
MONTH_FIRST_SHAPE = r"^(0?[1-9]|1[0-2])/\d{1,2}/\d{4}\z"
DAY_FIRST_SHAPE = r"^\d{1,2}/(0?[1-9]|1[0-2])/\d{4}\z"
MONTH_NAME_SHAPE = r"^\d{1,2}-[A-Za-z]{3}-\d{4}\z"

# Classes reported by ``date_class``.
DATE_CLASSES = ("null", "iso", "month_first", "day_first", "month_name", "ambiguous", "unparsed")


def date_candidates(text: Column) -> dict[str, Column]:
    """The value parsed in each of the four layouts (NULL where it does not fit)."""
    t = strip(text)

    def slash_date(shape: str, order: str) -> Column:
        return F.when(t.rlike(shape), F.regexp_replace(t, "(.+)/(.+)/(.+)", order).try_cast("date"))

    return {
        "iso": F.when(t.rlike(ISO_DATE_SHAPE), t.try_cast("date")),
        "mdy": slash_date(MONTH_FIRST_SHAPE, "$3-$1-$2"),
        "dmy": slash_date(DAY_FIRST_SHAPE, "$3-$2-$1"),
        "mon": F.when(t.rlike(MONTH_NAME_SHAPE), F.try_to_date(t, MONTH_NAME_PATTERN)),
    }


def resolve_mixed_date(iso: Column, mdy: Column, dmy: Column, mon: Column) -> Column:
    """The resolved date from the four candidates, NULL when ambiguous or unreadable."""
    return (F.when(iso.isNotNull(), iso)
            .when(mdy.isNotNull() & dmy.isNull(), mdy)
            .when(dmy.isNotNull() & mdy.isNull(), dmy)
            .when(mon.isNotNull(), mon))


def ambiguous_flag(mdy: Column, dmy: Column) -> Column:
    """'YES' when the text reads both month-first and day-first, else 'NO' (never NULL)."""
    return F.when(mdy.isNotNull() & dmy.isNotNull(), F.lit("YES")).otherwise(F.lit("NO"))


def date_class(text: Column, iso: Column, mdy: Column, dmy: Column, mon: Column) -> Column:
    """Which rule resolved the value: one of ``DATE_CLASSES``."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(iso.isNotNull(), F.lit("iso"))
            .when(mdy.isNotNull() & dmy.isNull(), F.lit("month_first"))
            .when(dmy.isNotNull() & mdy.isNull(), F.lit("day_first"))
            .when(mon.isNotNull(), F.lit("month_name"))
            .when(mdy.isNotNull() & dmy.isNotNull(), F.lit("ambiguous"))
            .otherwise(F.lit("unparsed")))
