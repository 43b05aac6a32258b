"""Landing the CSV feeds as all-text raw rows.

Feeds land as CSV files under ``<root>/<feed>/YYYY/MM/DD/``, one header row
each.  Columns are bound by position to the declared all-text schema, so
nothing is inferred or typed here; the landing day comes from the folder the
file sits in.  Malformed lines are kept (PERMISSIVE mode): a short line is
padded with NULLs, a long one truncated, and the raw line is kept in
``_corrupt_record`` for follow-up instead of failing the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockflow.functions.lineage import landing_date_from_path, relative_landing_path
from stockflow.plans.publish import replace_external_table
from stockflow.schemas import FEEDS, RAW_COLUMNS, raw_schema

CORRUPT_RECORD = "_corrupt_record"

# CSV dialect of the feeds: comma separated, fields with commas quoted, quotes doubled,
# an empty field is NULL.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
    "encoding": "UTF-8",
}


def _landing_schema(feed: str) -> StructType:
    return StructType(raw_schema(feed).fields + [StructField(CORRUPT_RECORD, StringType(), True)])


def feed_glob(root: str, feed: str) -> str:
    """Every landing file of a feed, all days."""
    return f"{root.rstrip('/')}/{feed}/*/*/*/*.csv"


def day_folder(root: str, feed: str, day: dt.date) -> str:
    """The landing folder of one feed and day."""
    return f"{root.rstrip('/')}/{feed}/{day:%Y/%m/%d}/"


def csv_string_scan(spark: SparkSession, paths: str | list[str], feed: str,
                    sep: str = ",", keep_corrupt: bool = False) -> DataFrame:
    """Read feed CSV files as text by position, skipping each file's header row.

    Adds ``landing_date`` (from the file's dated folder) and ``landing_path``
    (the file read).  With ``keep_corrupt`` the raw text of malformed lines is
    kept in ``_corrupt_record``.
    """
    reader = spark.read.schema(_landing_schema(feed)).options(**{**CSV_OPTIONS, "sep": sep})
    df = reader.csv(paths)
    path = F.col("_metadata.file_path")
    cols = [F.col(c) for c in RAW_COLUMNS[feed]]
    if keep_corrupt:
        cols.append(F.col(CORRUPT_RECORD))
    return df.select(*cols, landing_date_from_path(path).alias("landing_date"),
                     relative_landing_path(path).alias("landing_path"))


def dated_folder_scan(spark: SparkSession, root: str, feed: str, day: dt.date) -> DataFrame:
    """Every data line of every file in one feed's folder for one day.

    A day without a folder gives no rows.  ``landing_date`` is the day.
    """
    try:
        df = csv_string_scan(spark, day_folder(root, feed, day), feed)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], _landing_schema(feed)).select(
            *RAW_COLUMNS[feed], F.lit(None).cast("date").alias("landing_date"),
            F.lit(None).cast("string").alias("landing_path"))
    return df.select(*RAW_COLUMNS[feed], F.lit(day).alias("landing_date"))


def land_feed(spark: SparkSession, root: str, feed: str, keep_corrupt: bool = False) -> DataFrame:
    """All landing files of one feed, all days, as raw text rows with their landing day."""
    return csv_string_scan(spark, feed_glob(root, feed), feed, keep_corrupt=keep_corrupt)


def register_raw_tables(spark: SparkSession, root: str, namespace: str = "raw",
                        location: str | None = None) -> dict[str, str]:
    """Create the raw namespace if absent and register the five feeds as all-text tables.

    Each table is an external CSV table over the feed's landing files, declared
    with the all-text schema bound by position.  Re-registering replaces only
    the catalog entry, never the files.  Returns the table name of each feed.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")
    names = {}
    for feed in FEEDS:
        name = f"{namespace}.{feed}"
        columns = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS[feed])
        options = ", ".join(f"'{k}' '{v}'" for k, v in
                            {**CSV_OPTIONS, "path": feed_glob(root, feed)}.items()
                            if k != "columnNameOfCorruptRecord")
        try:
            replace_external_table(
                spark, name, f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({options})")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            continue
        names[feed] = name
    return names


def read_registered(spark: SparkSession, table: str, feed: str) -> DataFrame:
    """A registered raw table's rows with ``landing_date`` taken from each file's folder."""
    df = spark.table(table)
    return df.select(*RAW_COLUMNS[feed],
                     landing_date_from_path(F.col("_metadata.file_path")).alias("landing_date"))


def alternate_format_scan(spark: SparkSession, path: str, fmt: str, feed: str) -> DataFrame:
    """Read a feed delivered as JSON lines, Parquet or ORC under the all-text raw schema.

    JSON is read with the declared all-text schema, so numbers and sentinels
    arrive as their text.  Parquet and ORC carry their own types: the declared
    columns are selected by name and cast to text; a missing column is NULL.
    """
    fmt = fmt.lower()
    if fmt in ("json", "jsonl"):
        return spark.read.schema(raw_schema(feed)).json(path)
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"unsupported feed format {fmt!r}; use json, parquet or orc")
    df = spark.read.format(fmt).load(path)
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None)).cast("string").alias(c)
                       for c in RAW_COLUMNS[feed]])


def land_raw_feeds(spark: SparkSession, root: str, namespace: str = "raw",
                   location: str | None = None) -> dict[str, DataFrame]:
    """Land all five feeds from their dated folders as all-text raw tables.

    Creates the raw namespace if absent, registers one external all-text
    table per feed over its landing files, and returns each feed's rows (one
    per data line, duplicates kept) with the landing day of its folder.
    Malformed lines are kept, never failing the load.  A feed with no file
    yet is not registered and lands as an empty frame; a root without any
    file is an error.
    """
    names = register_raw_tables(spark, root, namespace, location)
    if not names:
        raise FileNotFoundError(f"no landing file of any feed under {root}")
    out = {}
    for feed in FEEDS:
        if feed in names:
            out[feed] = read_registered(spark, names[feed], feed)
        else:
            out[feed] = spark.createDataFrame([], raw_schema(feed)).withColumn(
                "landing_date", F.lit(None).cast("date"))
    return out
