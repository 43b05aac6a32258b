"""Mixed-date resolution against a brute-force Python implementation of the rules.

The dates are generated; each batch of examples runs as one Spark job.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.functions.dates import ambiguous_flag, date_candidates, date_class
from stockflow.functions.dates import resolve_mixed_date

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def brute_force(text):
    """(date, flag, class) by the rules, written independently with plain Python."""
    if text is None:
        return None, "NO", "null"
    t = text.strip(" ")
    iso = mdy = dmy = mon = None
    if m := re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", t):
        iso = _date(int(m[1]), int(m[2]), int(m[3]))
    if m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t):
        mdy = _date(int(m[3]), int(m[1]), int(m[2]))
        dmy = _date(int(m[3]), int(m[2]), int(m[1]))
    if (m := re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", t)) and m[2].upper() in MONTHS:
        mon = _date(int(m[3]), MONTHS.index(m[2].upper()) + 1, int(m[1]))
    flag = "YES" if mdy and dmy else "NO"
    if iso:
        return iso, flag, "iso"
    if mdy and not dmy:
        return mdy, flag, "month_first"
    if dmy and not mdy:
        return dmy, flag, "day_first"
    if mon:
        return mon, flag, "month_name"
    return None, flag, "ambiguous" if flag == "YES" else "unparsed"


def _two(n):
    return st.sampled_from([str(n), f"{n:02d}"]) if n < 10 else st.just(str(n))


@st.composite
def date_texts(draw):
    a, b = draw(st.integers(0, 35)), draw(st.integers(0, 35))
    year = draw(st.sampled_from(["2025", "2024", "1999", "25", "02025"]))
    a_txt, b_txt = draw(_two(a)), draw(_two(b))
    layout = draw(st.sampled_from(["slash", "iso", "mon", "junk"]))
    if layout == "slash":
        text = f"{a_txt}/{b_txt}/{year}"
    elif layout == "iso":
        text = f"{year}-{a_txt}-{b_txt}"
    elif layout == "mon":
        name = draw(st.sampled_from(MONTHS + ["Sept", "March", "XYZ"]))
        text = f"{a_txt}-{draw(st.sampled_from([name, name.lower(), name.title()]))}-{year}"
    else:
        text = draw(st.sampled_from(["TBD", "", "00/00/0000", "2025/03/04", "14 April 2025"]))
    pad = draw(st.sampled_from(["", " ", "  "]))
    return draw(st.sampled_from([text, pad + text + pad, None]))


@settings(max_examples=6, deadline=None)
@given(st.lists(date_texts(), min_size=50, max_size=200))
def test_resolution_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    c = date_candidates(F.col("t"))
    out = df.select(
        "t", resolve_mixed_date(*c.values()).alias("d"),
        ambiguous_flag(c["mdy"], c["dmy"]).alias("flag"),
        date_class(F.col("t"), *c.values()).alias("cls")).collect()
    for row in out:
        assert (row.d, row.flag, row.cls) == brute_force(row.t), row.t
        if row.flag == "YES":
            assert row.d is None
