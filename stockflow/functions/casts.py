"""Typed reads of feed text.

Strict readers fail the job on text that is neither null nor readable, as the
refined layer must never silently turn a bad value into NULL.  They are built
from ``try_*`` functions plus ``raise_error`` so the behaviour does not depend
on the session's ANSI setting, and they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and datetime patterns of the ISO feed columns; unpadded numbers are accepted.
ISO_DATE_PATTERN = "yyyy-M-d"
ISO_DATETIME_PATTERN = "yyyy-M-d H:m:s"

# Text of these shapes reads the same by a cast, which takes a fraction of a pattern's time.
ISO_DATE_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}\z"
ISO_DATETIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"

# Stock sentinels of the inventory feed: 'wala' means none on hand, the others unknown.
ZERO_SENTINELS = ("wala",)
UNKNOWN_SENTINELS = ("null", "N/A")


WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip(text: Column) -> Column:
    """The text without surrounding white space of any kind."""
    return F.trim(text, F.lit(WHITE_SPACE))


def _fail_unless_read(text: Column, value: Column, what: str) -> Column:
    message = F.concat(F.lit(f"cannot read {what}: '"), text, F.lit("'"))
    # The value stands here once, so that it is read once per row.
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(message)))


def strict_long(text: Column, what: str = "integer") -> Column:
    """Integer text to bigint; NULL stays NULL, anything else unreadable fails."""
    return _fail_unless_read(text, text.try_cast("bigint"), what)


def strict_double(text: Column, what: str = "number") -> Column:
    """Decimal text to double; NULL stays NULL, anything else unreadable fails."""
    return _fail_unless_read(text, text.try_cast("double"), what)


def strict_date(text: Column, pattern: str = ISO_DATE_PATTERN, what: str = "date") -> Column:
    """Date text in ``pattern`` to a date; NULL stays NULL, other text fails."""
    value = F.try_to_date(text, pattern)
    if pattern == ISO_DATE_PATTERN:
        value = F.when(text.rlike(ISO_DATE_SHAPE), text.try_cast("date")).otherwise(value)
    return _fail_unless_read(text, value, what)


def strict_timestamp_ntz(text: Column, pattern: str = ISO_DATETIME_PATTERN,
                         what: str = "datetime") -> Column:
    """Datetime text to a zone-less timestamp; NULL stays NULL, other text fails."""
    value = F.to_timestamp_ntz(text, F.lit(pattern))
    if pattern == ISO_DATETIME_PATTERN:
        value = (F.when(text.rlike(ISO_DATETIME_SHAPE), text.try_cast("timestamp_ntz"))
                 .otherwise(value))
    return _fail_unless_read(text, value, what)


def id_number(text: Column, prefix: str) -> Column:
    """The integer text following the first ``prefix`` in ``text``, NULL without one.

    ``regexp_extract`` answers '' when nothing matches, which must become NULL
    so that a later test or cast sees "no id" rather than an empty id.
    """
    return F.nullif(F.regexp_extract(text, f"{prefix}(\\d+)", 1), F.lit(""))


def id_in_range(text: Column, prefix: str, low: int | None = None,
                high: int | None = None) -> Column:
    """True when ``text`` carries a ``prefix`` id numbered within [low, high].

    Either bound may be omitted; with neither, any recognisable id passes.
    Text without such an id is never in range (False, not NULL), so the
    result can be used directly as a filter or a branch test.
    """
    if low is None and high is None:
        return F.coalesce(text.rlike(f"{prefix}\\d"), F.lit(False))
    number = id_number(text, prefix)
    test = number.isNotNull()
    value = number.try_cast("decimal(38,0)")
    if low is not None:
        test = test & (value >= low)
    if high is not None:
        test = test & (value <= high)
    return F.coalesce(test, F.lit(False))


def clean_currency(text: Column, what: str = "price") -> Column:
    """Keep only digits and dots of a price text, then read it strictly as a double.

    Currency symbols, thousands separators, spaces and the sign are all removed,
    so '₱1,234.50' reads 1234.5 and '-45.10' reads 45.1.  Text left empty or with
    two dots fails the job.
    """
    kept = F.regexp_replace(text, r"[^0-9.]", "")
    return _fail_unless_read(text, kept.try_cast("double"), what)


def map_stock_sentinels(text: Column, zero: tuple[str, ...] = ZERO_SENTINELS,
                        unknown: tuple[str, ...] = UNKNOWN_SENTINELS) -> Column:
    """Stock text with sentinels mapped: zero words to 0, unknown words to NULL.

    Matching is exact (case-sensitive, untrimmed); every other text must be an
    integer or the job fails.  Negative stock passes through.
    """
    mapped = (F.when(text.isin(*zero), F.lit("0"))
              .when(text.isin(*unknown), F.lit(None).cast("string"))
              .otherwise(text))
    return strict_long(mapped, "quantity_on_hand")


def clamp_negative(value: Column) -> Column:
    """Negative numbers become 0; NULL stays NULL (unlike ``greatest(c, 0)``)."""
    return F.when(value < 0, F.lit(0)).otherwise(value)
