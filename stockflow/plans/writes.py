"""Refined orders stored by landing day, and day-by-day maintenance of stored tables.

The refined orders table is partitioned by landing date, so one day (or a
range of days) can be rebuilt and replaced alone while every other day stays
as it is.  Within a day, files hold rows sorted by store and SKU, so readers
filtering on them skip most row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.lineage import landing_date_from_path
from stockflow.operators.latest import first_per_key
from stockflow.operators.refine import refine_orders, store_winner_order, type_stores
from stockflow.plans.publish import committed, fresh_folder, latest_commit, read_log
from stockflow.plans.publish import record_commit
from stockflow.schemas import RAW_COLUMNS, raw_schema

CLUSTER_COLUMNS = ("store_id", "sku_id")

#: Stands for the landing day of rows without one, in folder names and the log.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def refined_orders_by_landing_day(raw_orders: DataFrame) -> DataFrame:
    """Refined orders with ``landing_date``, ready to be written by day.

    The raw rows are range-partitioned on (day, store, SKU) before any date is
    parsed, so that the sampling this needs reads plain text columns only.
    That gives balanced tasks even when one store holds much of a day.
    """
    staged = raw_orders.withColumn("landing_date", landing_date_from_path(F.col("landing_path")))
    return refine_orders(staged.repartitionByRange("landing_date", *CLUSTER_COLUMNS),
                         keep=("landing_date",))


def partitioned_write(df: DataFrame, path: str, date_col: str = "landing_date",
                      cluster_cols: tuple[str, ...] = CLUSTER_COLUMNS) -> None:
    """Write ``df`` partitioned by ``date_col``, sorted by ``cluster_cols`` within files.

    Only the partitions present in ``df`` are replaced (dynamic partition overwrite).
    """
    (df.sortWithinPartitions(date_col, *cluster_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col)
     .parquet(path))


def write_all_days(raw_orders: DataFrame, root: str) -> None:
    """Write the refined orders of every landing day; days that have gone from the feed are empty."""
    spark = raw_orders.sparkSession
    before = {r.name for r in read_log(spark, f"{root}/_log").select("name").distinct().collect()}
    _write_days(refined_orders_by_landing_day(raw_orders), root, before)


def reprocess_days(raw_orders: DataFrame, root: str, start: dt.date, end: dt.date) -> None:
    """Rebuild the refined orders of landing days ``start`` to ``end``; no other day is touched.

    A day without rows gets an entry without a folder, so rows that have gone
    from the feed are gone here too.  Every raw row whose folder date lies in
    the range counts, whenever its file landed.
    """
    day = landing_date_from_path(F.col("landing_path"))
    rows = refined_orders_by_landing_day(
        raw_orders.where(day.between(F.lit(start), F.lit(end))))
    _write_days(rows, root, {(start + dt.timedelta(n)).isoformat()
                             for n in range((end - start).days + 1)})


def _write_days(rows: DataFrame, root: str, days: set[str]) -> None:
    """Write ``rows`` to a new folder under ``root`` and let a log entry per day point to it.

    ``days`` get an entry even if they have no rows.
    """
    spark = rows.sparkSession
    folder = fresh_folder(root, "written=days")
    partitioned_write(rows, folder)
    try:
        written = {NO_DAY if r[0] is None else r[0].isoformat() for r in
                   spark.read.schema(rows.schema).parquet(folder).select("landing_date").distinct()
                   .collect()}
    except AnalysisException:  # not one row was written
        written = set()
    version = dt.datetime.now(dt.UTC).isoformat()
    entries = [(d, version, folder if d in written else "") for d in sorted(days | written)]
    if entries:
        record_commit(spark, f"{root}/_log", *entries[0], *entries[1:])


def has_days(spark: SparkSession, root: str) -> bool:
    """Whether any day was ever written under ``root``."""
    return not read_log(spark, f"{root}/_log").isEmpty()


def read_days(spark: SparkSession, root: str, start: dt.date | None = None,
              end: dt.date | None = None) -> DataFrame:
    """The refined orders of landing days ``start`` to ``end``, or of all, as last processed."""
    log = read_log(spark, f"{root}/_log")
    if start is not None:
        log = log.where(F.col("name") >= start.isoformat())
    if end is not None:
        log = log.where(F.col("name") <= end.isoformat())
    entries = log.groupBy("name").agg(F.max_by("path", "version").alias("path")).collect()
    folders = [f"{entry.path}/landing_date={entry.name}" for entry in entries if entry.path]
    empty = refine_orders(spark.createDataFrame([], raw_schema("orders")).withColumn(
        "landing_date", F.lit(None).cast("date")), keep=("landing_date",))
    if not folders:
        return empty
    return (spark.read.schema(empty.schema).option("basePath", root).parquet(*folders)
            .select(*empty.columns))


def merge_store_files(spark: SparkSession, stores: DataFrame, files: list[str], root: str,
                      done: dict[tuple[str, str], str] | None = None) -> bool:
    """Upsert the store rows of landing ``files`` into the dimension stored under ``root``.

    A stored row is replaced when an incoming row of the same store wins
    under the store rule (later opening date, NULL dates lose, then the first
    by the descriptive columns).  The new dimension is written as a new
    version and committed in the log together with its files.  Files already
    merged are skipped, however late a new one lands in an old day's folder.
    ``done`` is the log as already read by the caller (it is updated in
    place).  Returns whether a merge happened.
    """
    log = f"{root}/_log"
    if done is None:
        done = committed(spark, log)
    new = [f for f in files if ("merged_file", f) not in done]
    if not new:
        return False
    versions = sorted(v for name, v in done if name == "store_dimension")
    batch = type_stores(stores.where(F.col("landing_path").isin(new)))
    if versions:
        batch = spark.read.parquet(done[("store_dimension", versions[-1])]).unionByName(batch)
    merged = first_per_key(batch, ["store_id"], store_winner_order())
    version = f"{len(versions) + 1:08d}"
    target = fresh_folder(root, f"version-{version}")
    merged.write.mode("errorifexists").parquet(target)
    merges = [("merged_file", f, target) for f in new]
    record_commit(spark, log, "store_dimension", version, target, *merges)
    done |= {("store_dimension", version): target} | {(n, v): p for n, v, p in merges}
    return True


def store_dimension_upsert(spark: SparkSession, raw_stores: DataFrame, root: str) -> DataFrame:
    """Merge every landing day's new store files into the dimension, day by day in order.

    The dimension under ``root`` lasts between runs, so a run merges only files that no
    earlier one has; without any, nothing is written.  New files are read once and
    reduced to their distinct rows.
    """
    done = committed(spark, f"{root}/_log")
    files = raw_stores.select("landing_path", landing_date_from_path(F.col("landing_path"))
                              .alias("day")).distinct().orderBy("day", "landing_path").collect()
    days: dict[dt.date, list[str]] = {}
    for file in files:
        if ("merged_file", file.landing_path) not in done:
            days.setdefault(file.day, []).append(file.landing_path)
    if days:
        new = [path for paths in days.values() for path in paths]
        rows = fresh_folder(root, "rows")
        (raw_stores.where(F.col("landing_path").isin(new))
         .select(*RAW_COLUMNS["stores"], "landing_path").distinct().write.parquet(rows))
        stores = spark.read.parquet(rows)
        for paths in days.values():
            merge_store_files(spark, stores, paths, root, done)
    current = latest_commit(spark, f"{root}/_log", "store_dimension")
    if current is None:
        return type_stores(raw_stores).limit(0)
    return spark.read.parquet(current)
