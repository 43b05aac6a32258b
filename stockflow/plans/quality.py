"""Data-quality checks over the raw and refined tables.

These answer "can the feeds be trusted today?": repeated keys, columns that
carry no information, dates that could not be resolved, rows lost in
realignment, missing or late loads and stock sentinels.  Each is one or a few
aggregations; none collects data to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.casts import UNKNOWN_SENTINELS, ZERO_SENTINELS
from stockflow.functions.dates import date_candidates, date_class
from stockflow.functions.lineage import feed_from_path, landing_date_from_path
from stockflow.operators.refine import delivery_row_tests, with_date_candidates
from stockflow.operators.refine_sql import (
    EXPECTED_DATE_CLASS_SQL,
    LANDING_DATE_SQL,
    ORDER_DATE_CLASS_SQL,
    REFINED_CTES_SQL,
)
from stockflow.schemas import FEEDS, KEYS, RAW_COLUMNS, REFINED_COLUMNS

# Approximate distinct counts: HLL sketch precision (2^14 registers, about 0.8% error).
SKETCH_LG_K = 14

ORDER_DATE_COLUMNS = ("order_date", "expected_delivery_date")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_uniqueness(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = KEYS) -> DataFrame:
    """Per table: all rows against distinct non-NULL key values (exact text)."""
    return _union_all([
        df.agg(F.count("*").alias("row_count"),
               F.count_distinct(keys[name]).alias("distinct_key_count"))
        .select(F.lit(name).alias("table_name"), F.lit(keys[name]).alias("key_column"),
                "row_count", "distinct_key_count")
        for name, df in tables.items()])


def approx_key_cardinality(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = KEYS,
                           lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per table: exact row count and approximate distinct key count.

    The count comes from an HLL sketch whose buffer is a compact binary value,
    merged across tasks, so the check costs one pass and no shuffle of keys.
    """
    return _union_all([
        df.agg(F.count("*").alias("row_count"),
               F.hll_sketch_estimate(F.hll_sketch_agg(keys[name], lg_k))
               .alias("approx_distinct_key_count"))
        .select(F.lit(name).alias("table_name"), F.lit(keys[name]).alias("key_column"),
                "row_count", "approx_distinct_key_count")
        for name, df in tables.items()])


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                  columns: Mapping[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Columns and types of each table in column order (1-based ordinal).

    ``columns`` restricts each table to its declared columns (so lineage
    columns added by landing are not reported).
    """
    rows = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if columns is None or f.name in columns[name]]
        rows += [(name, f.name, i, f.dataType.simpleString()) for i, f in enumerate(fields, 1)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string")


def constant_column_profile(tables: Mapping[str, DataFrame],
                            columns: Mapping[str, tuple[str, ...]] = RAW_COLUMNS) -> DataFrame:
    """Distinct and NULL counts of every column; constant when exactly one distinct value.

    Each table is unpivoted to (column, value) and reduced to distinct values
    with their row counts (partially aggregated before the shuffle), then to
    one row per column.
    """
    long = _union_all([
        df.select(F.lit(name).alias("table_name"),
                  F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.col(c).cast("string").alias("value"))
                                      for c in columns[name]])).alias("cell"))
        .select("table_name", "cell.column_name", "cell.value")
        for name, df in tables.items()])
    values = long.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("rows"))
    profile = values.groupBy("table_name", "column_name").agg(
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
        .alias("null_count"))
    return profile.withColumn("is_constant", F.col("distinct_count") == 1)


def order_date_exceptions(raw_orders: DataFrame) -> DataFrame:
    """Order rows whose date is ambiguous or could not be read, one row per rule broken."""
    staged = raw_orders
    for col in ORDER_DATE_COLUMNS:
        staged = with_date_candidates(staged, col, f"__{col}")
    checks = []
    for col in ORDER_DATE_COLUMNS:
        iso, mdy, dmy, mon = (F.col(f"__{col}_{k}") for k in ("iso", "mdy", "dmy", "mon"))
        cls = date_class(F.col(col), iso, mdy, dmy, mon)
        reason = (F.when(cls == "ambiguous", F.lit(f"ambiguous {col}"))
                  .when(cls == "unparsed", F.lit(f"unparsed {col}")))
        checks.append(F.when(reason.isNotNull(),
                             F.struct(reason.alias("reason"), F.col(col).alias("raw_value"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (staged.select("order_id", "landing_path", F.inline(found))
            .select(F.lit("orders").alias("feed"), F.col("order_id").alias("record_key"),
                    "reason", "raw_value", "landing_path"))


def delivery_exceptions(raw_deliveries: DataFrame, threshold: int | None = None) -> DataFrame:
    """Delivery rows refined without a status, and raw rows realignment drops."""
    aligned, shifted = delivery_row_tests(threshold)
    none = F.lit(None).cast("string")
    missing = "missing delivery_status"
    checks = F.array(
        F.when(aligned & F.col("delivery_status").isNull(),
               F.struct(F.col("delivery_id").alias("record_key"), F.lit(missing).alias("reason"))),
        F.when(shifted,
               F.struct(F.col("order_id").alias("record_key"), F.lit(missing).alias("reason"))),
        F.when(~aligned & ~shifted,
               F.struct(F.coalesce("delivery_id", "order_id").alias("record_key"),
                        F.lit("dropped misaligned row").alias("reason"))))
    found = F.filter(checks, lambda x: x.isNotNull())
    return (raw_deliveries.select("landing_path", F.inline(found))
            .select(F.lit("deliveries").alias("feed"), "record_key", "reason",
                    none.alias("raw_value"), "landing_path"))


def quality_exceptions(raw_orders: DataFrame, raw_deliveries: DataFrame,
                       threshold: int | None = None) -> DataFrame:
    """Raw rows needing follow-up, by feed, record, reason and source file."""
    return order_date_exceptions(raw_orders).unionByName(
        delivery_exceptions(raw_deliveries, threshold))


def rows_per_file(df: DataFrame) -> DataFrame:
    """Rows and latest ``landed_at`` per landing file, with the file's folder date.

    Rows are counted per path first (a cheap partial aggregate), so the
    folder date is read once per file rather than once per row.
    """
    files = df.groupBy("landing_path").agg(F.count("*").alias("rows"),
                                           F.max("landed_at").alias("landed_at"))
    return files.withColumn("landing_date", landing_date_from_path(F.col("landing_path")))


def load_completeness(spark: SparkSession, tables: Mapping[str, DataFrame], start: dt.date,
                      end: dt.date, min_rows: int = 1) -> DataFrame:
    """Rows per feed and landing day from ``start`` to ``end``; MISSING or SHORT days flagged.

    Rows are counted per file, then per (feed, day); the calendar of feeds
    and days (a few rows per day) is then left-joined to those counts.
    """
    counts = _union_all([
        rows_per_file(df).where(F.col("landing_date").between(F.lit(start), F.lit(end)))
        .groupBy("landing_date").agg(F.sum("rows").alias("rows"))
        .select(F.lit(name).alias("feed"), "landing_date", "rows")
        for name, df in tables.items()])
    calendar = (spark.createDataFrame([(name,) for name in tables], "feed string")
                .select("feed", F.explode(F.sequence(F.lit(start), F.lit(end)))
                        .alias("landing_date")))
    joined = calendar.join(counts, ["feed", "landing_date"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "feed", "landing_date", rows.alias("row_count"),
        F.when(rows == 0, F.lit("MISSING")).when(rows < min_rows, F.lit("SHORT"))
        .otherwise(F.lit("OK")).alias("status"))


def late_load_report(tables: Mapping[str, DataFrame], min_lag_days: int = 1) -> DataFrame:
    """Landing files that arrived ``min_lag_days`` or more after their folder date."""
    files = _union_all([rows_per_file(df) for df in tables.values()])
    dated = files.select(
        feed_from_path(F.col("landing_path")).alias("feed"), "landing_path", "landing_date",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.col("rows").alias("row_count"))
    lag = F.datediff(F.to_date("landed_at"), F.col("landing_date"))
    return (dated.withColumn("lag_days", lag.cast("int"))
            .where(F.col("lag_days") >= min_lag_days)
            .select("feed", "landing_path", "landing_date", "landed_at", "lag_days",
                    "row_count"))


def inventory_sentinel_profile(raw_inventory: DataFrame) -> DataFrame:
    """Per store: stock counts that arrive as sentinels, NULLs or negatives."""
    q = F.col("quantity_on_hand")
    negative = F.coalesce(q.try_cast("bigint") < 0, F.lit(False))
    return raw_inventory.groupBy("store_id").agg(
        F.count("*").alias("row_count"),
        F.count(F.when(q.isin(*ZERO_SENTINELS), True)).alias("wala_count"),
        F.count(F.when(q.isin(*UNKNOWN_SENTINELS), True)).alias("unknown_count"),
        F.count(F.when(q.isNull(), True)).alias("null_count"),
        F.count(F.when(negative, True)).alias("negative_count"))


def date_quality_summary(raw_orders: DataFrame) -> DataFrame:
    """Order rows per date class for both order date columns."""
    classes = []
    for col in ORDER_DATE_COLUMNS:
        parsed = date_candidates(F.col(col))
        classes.append(F.struct(F.lit(col).alias("column_name"),
                                date_class(F.col(col), *parsed.values()).alias("date_class")))
    long = raw_orders.select(F.inline(F.array(*classes)))
    return long.groupBy("column_name", "date_class").agg(F.count("*").alias("row_count"))


def ambiguous_date_order_inference(raw_orders: DataFrame) -> DataFrame:
    """Per supplier, whether its unambiguous slash dates say month-first or day-first."""
    parsed = date_candidates(F.col("order_date"))
    cls = date_class(F.col("order_date"), *parsed.values())
    counted = (raw_orders.where(F.col("supplier_id").isNotNull())
               .groupBy("supplier_id").agg(
                   F.count(F.when(cls == "month_first", True)).alias("month_first_count"),
                   F.count(F.when(cls == "day_first", True)).alias("day_first_count"),
                   F.count(F.when(cls == "ambiguous", True)).alias("ambiguous_count")))
    mf, df_ = F.col("month_first_count"), F.col("day_first_count")
    return counted.withColumn(
        "inferred_order", F.when(mf > df_, F.lit("MDY")).when(mf < df_, F.lit("DMY")))


def _key_sql(prefix: str) -> str:
    parts = [f"SELECT '{feed}' AS table_name, '{KEYS[feed]}' AS key_column, count(*) AS row_count,"
             f" count(DISTINCT {KEYS[feed]}) AS distinct_key_count FROM {prefix}{feed}"
             for feed in FEEDS]
    return "\nUNION ALL\n".join(parts)


RAW_KEY_UNIQUENESS_SQL = _key_sql("raw_")

REFINED_KEY_UNIQUENESS_SQL = f"WITH {REFINED_CTES_SQL}\n{_key_sql('refined_')}"

CONSTANT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count,"
    f" count(*) - count({c}) AS null_count, count(DISTINCT {c}) = 1 AS is_constant"
    f" FROM raw_{feed}"
    for feed in FEEDS for c in RAW_COLUMNS[feed])

QUALITY_EXCEPTIONS_SQL = f"""
SELECT 'orders' AS feed, order_id AS record_key, 'ambiguous order_date' AS reason,
       order_date AS raw_value, landing_path
FROM raw_orders WHERE ({ORDER_DATE_CLASS_SQL}) = 'ambiguous'
UNION ALL
SELECT 'orders', order_id, 'unparsed order_date', order_date, landing_path
FROM raw_orders WHERE ({ORDER_DATE_CLASS_SQL}) = 'unparsed'
UNION ALL
SELECT 'orders', order_id, 'ambiguous expected_delivery_date', expected_delivery_date, landing_path
FROM raw_orders WHERE ({EXPECTED_DATE_CLASS_SQL}) = 'ambiguous'
UNION ALL
SELECT 'orders', order_id, 'unparsed expected_delivery_date', expected_delivery_date, landing_path
FROM raw_orders WHERE ({EXPECTED_DATE_CLASS_SQL}) = 'unparsed'
UNION ALL
SELECT 'deliveries', delivery_id, 'missing delivery_status', NULL, landing_path
FROM raw_deliveries
WHERE nullif(regexp_extract(delivery_id, 'DEL-([0-9]+)', 1), '') IS NOT NULL
  AND nullif(regexp_extract(order_id, 'DEL-([0-9]+)', 1), '') IS NULL
  AND delivery_status IS NULL
UNION ALL
SELECT 'deliveries', order_id, 'missing delivery_status', NULL, landing_path
FROM raw_deliveries WHERE nullif(regexp_extract(order_id, 'DEL-([0-9]+)', 1), '') IS NOT NULL
UNION ALL
SELECT 'deliveries', coalesce(delivery_id, order_id), 'dropped misaligned row', NULL, landing_path
FROM raw_deliveries
WHERE nullif(regexp_extract(delivery_id, 'DEL-([0-9]+)', 1), '') IS NULL
  AND nullif(regexp_extract(order_id, 'DEL-([0-9]+)', 1), '') IS NULL
"""

_ALL_PATHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, landing_path, landed_at FROM raw_{feed}" for feed in FEEDS)

LOAD_COMPLETENESS_SQL = f"""
WITH loads AS ({_ALL_PATHS_SQL}),
counts AS (SELECT feed, {LANDING_DATE_SQL} AS landing_date, count(*) AS n FROM loads GROUP BY 1, 2),
calendar AS (
    SELECT f.feed, CAST(d.day AS DATE) AS landing_date
    FROM (VALUES ('deliveries'), ('inventory'), ('orders'), ('products'), ('stores')) f(feed),
         generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) d(day))
SELECT c.feed, c.landing_date, coalesce(n.n, 0) AS row_count,
       CASE WHEN coalesce(n.n, 0) = 0 THEN 'MISSING' WHEN n.n < 1 THEN 'SHORT' ELSE 'OK' END
           AS status
FROM calendar c LEFT JOIN counts n ON n.feed = c.feed AND n.landing_date = c.landing_date
"""

LATE_LOAD_REPORT_SQL = f"""
WITH loads AS ({_ALL_PATHS_SQL}),
files AS (SELECT landing_path, max(landed_at) AS landed_at, count(*) AS row_count
          FROM loads GROUP BY 1)
SELECT split_part(landing_path, '/', 1) AS feed, landing_path,
       {LANDING_DATE_SQL} AS landing_date, landed_at,
       CAST(datediff('day', {LANDING_DATE_SQL}, CAST(landed_at AS DATE)) AS INTEGER) AS lag_days,
       row_count
FROM files
WHERE datediff('day', {LANDING_DATE_SQL}, CAST(landed_at AS DATE)) >= 1
"""

INVENTORY_SENTINEL_PROFILE_SQL = """
SELECT store_id, count(*) AS row_count,
       count(*) FILTER (WHERE quantity_on_hand = 'wala') AS wala_count,
       count(*) FILTER (WHERE quantity_on_hand IN ('N/A', 'null')) AS unknown_count,
       count(*) FILTER (WHERE quantity_on_hand IS NULL) AS null_count,
       count(*) FILTER (WHERE try_cast(quantity_on_hand AS BIGINT) < 0) AS negative_count
FROM raw_inventory GROUP BY 1
"""

DATE_QUALITY_SUMMARY_SQL = f"""
SELECT 'order_date' AS column_name, {ORDER_DATE_CLASS_SQL} AS date_class, count(*) AS row_count
FROM raw_orders GROUP BY 1, 2
UNION ALL
SELECT 'expected_delivery_date', {EXPECTED_DATE_CLASS_SQL}, count(*)
FROM raw_orders GROUP BY 1, 2
"""

AMBIGUOUS_DATE_ORDER_INFERENCE_SQL = f"""
WITH c AS (
    SELECT supplier_id,
           count(*) FILTER (WHERE ({ORDER_DATE_CLASS_SQL}) = 'month_first') AS month_first_count,
           count(*) FILTER (WHERE ({ORDER_DATE_CLASS_SQL}) = 'day_first') AS day_first_count,
           count(*) FILTER (WHERE ({ORDER_DATE_CLASS_SQL}) = 'ambiguous') AS ambiguous_count
    FROM raw_orders WHERE supplier_id IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN month_first_count > day_first_count THEN 'MDY'
               WHEN month_first_count < day_first_count THEN 'DMY' END AS inferred_order
FROM c
"""

RAW_SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS table_name, '{c}' AS column_name, CAST({i} AS INTEGER) AS ordinal,"
    f" 'string' AS data_type"
    for feed in FEEDS for i, c in enumerate(RAW_COLUMNS[feed], 1))

REFINED_SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS table_name, '{c}' AS column_name, CAST({i} AS INTEGER) AS ordinal,"
    f" '{t}' AS data_type"
    for feed in FEEDS for i, (c, t) in enumerate(REFINED_COLUMNS[feed], 1))
