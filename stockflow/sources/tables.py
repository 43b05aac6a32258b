"""Raw tables kept as Parquet, one table per feed with its lineage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.schemas import FEEDS, raw_table_name


def read_raw(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """A feed's raw table (all business columns text, plus ``landing_path`` and ``landed_at``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{raw_table_name(feed)}.parquet")


def read_all_raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All five raw tables by feed name."""
    return {feed: read_raw(spark, tables_dir, feed) for feed in FEEDS}
