"""Loads that are unusually small or large for their weekday."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators.refine_sql import LANDING_DATE_SQL
from stockflow.plans.quality import load_completeness

#: Weeks that a day is compared with, and the fewest of them that allow a judgement.
WEEKS, FEWEST_WEEKS = 8, 4

#: A load is unusual when it is further from the expected rows than this many spreads and this share.
SPREADS, SHARE = 5, 0.25

ANOMALY_FEEDS = ("deliveries", "inventory", "orders", "receipts")


def _median(values: Column) -> Column:
    """The middle of a sorted array, or the mean of the middle two."""
    size = F.size(values)
    low, high = (F.get(values, F.floor((size - 1 + i) / 2).cast("int")) for i in (0, 1))
    return (low + high) / F.lit(2.0)


def load_anomalies(spark: SparkSession, tables: Mapping[str, DataFrame], start: dt.date,
                   end: dt.date) -> DataFrame:
    """Rows per feed and day beside what the same weekday brought in the weeks before.

    The median of those weeks and the median distance from it are not moved by a few
    odd loads, so a past outage hides no new one.  A day never judges itself or the
    days before it.  Raw rows are counted per file first; all else has a row per feed
    and day.
    """
    counts = load_completeness(spark, tables, start, end).drop("status")
    before = (Window.partitionBy("feed", F.dayofweek("landing_date")).orderBy("landing_date")
              .rowsBetween(-WEEKS, -1))
    judged = (counts.withColumn("past", F.array_sort(F.collect_list("row_count").over(before)))
              .withColumn("past", F.when(F.size("past") >= FEWEST_WEEKS, F.col("past")))
              .withColumn("expected_rows", _median(F.col("past")))
              .withColumn("spread", _median(F.array_sort(F.transform(
                  "past", lambda rows: F.abs(rows - F.col("expected_rows")))))))
    distance = F.abs(F.col("row_count") - F.col("expected_rows"))
    unusual = (distance > SPREADS * F.col("spread")) & (distance > SHARE * F.col("expected_rows"))
    return judged.select(
        "feed", "landing_date", "row_count", "expected_rows", "spread",
        F.when(F.col("expected_rows").isNull(), "NEW").when(~unusual, "OK")
        .when(F.col("row_count") < F.col("expected_rows"), "SHORT").otherwise("EXCESS").alias("status"))


LOAD_ANOMALIES_SQL = f"""
WITH landed AS ({" UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {LANDING_DATE_SQL} AS landing_date FROM raw_{feed}"
    for feed in ANOMALY_FEEDS)}),
days AS (
    SELECT feed, day::DATE AS landing_date
    FROM (SELECT unnest({list(ANOMALY_FEEDS)}) AS feed),
         range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(day)),
counts AS (
    SELECT feed, landing_date, count(l.feed) AS row_count
    FROM days LEFT JOIN landed l USING (feed, landing_date) GROUP BY ALL),
past AS (
    SELECT a.feed, a.landing_date, a.row_count, b.row_count AS rows,
           median(b.row_count) OVER (PARTITION BY a.feed, a.landing_date) AS expected
    FROM counts a LEFT JOIN counts b
      ON b.feed = a.feed AND a.landing_date - b.landing_date BETWEEN 1 AND {7 * WEEKS}
     AND (a.landing_date - b.landing_date) % 7 = 0),
judged AS (
    SELECT feed, landing_date, row_count,
           CASE WHEN count(rows) >= {FEWEST_WEEKS} THEN any_value(expected) END AS expected_rows,
           CASE WHEN count(rows) >= {FEWEST_WEEKS} THEN median(abs(rows - expected)) END AS spread
    FROM past GROUP BY feed, landing_date, row_count)
SELECT *, CASE WHEN expected_rows IS NULL THEN 'NEW'
               WHEN abs(row_count - expected_rows) <= {SPREADS} * spread
                 OR abs(row_count - expected_rows) <= {SHARE} * expected_rows THEN 'OK'
               WHEN row_count < expected_rows THEN 'SHORT' ELSE 'EXCESS' END AS status
FROM judged
"""
