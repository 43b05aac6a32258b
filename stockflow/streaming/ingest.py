"""Incremental landing: append each newly landed file to the raw table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.streaming.files import feed_stream, start


def incremental_ingest(spark: SparkSession, root: str, feed: str, target: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Append every file landed since the last run to the Parquet table ``target``.

    Progress lives in ``checkpoint``: a restart neither reloads nor skips a
    file, files landing late (even weeks after their folder date) load in the
    next run, and several days can arrive at once.  The Parquet file sink
    commits each batch atomically, so readers never see a partial batch.
    """
    rows = feed_stream(spark, root, feed).drop("landing_path")
    writer = (rows.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .option("path", target))
    return start(writer, trigger)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The rows appended so far (only committed batches)."""
    return spark.read.parquet(target)
