"""Landing folders read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockflow.functions.lineage import landing_date_from_path, relative_landing_path
from stockflow.schemas import RAW_COLUMNS
from stockflow.sources.landing import CSV_OPTIONS, _landing_schema, feed_glob

# Files are never skipped for their age, not even one whose time was reset to 1970.
MAX_FILE_AGE = "36500d"


def feed_stream(spark: SparkSession, root: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed's landing files as a stream of all-text rows with their landing day and path."""
    reader = (spark.readStream.schema(_landing_schema(feed)).options(**CSV_OPTIONS)
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(feed_glob(root, feed))
    path = F.col("_metadata.file_path")
    return df.select(*RAW_COLUMNS[feed], landing_date_from_path(path).alias("landing_date"),
                     relative_landing_path(path).alias("landing_path"))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def start(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery | None:
    """Start a stream.

    With no ``trigger`` the stream processes everything landed so far and
    stops (``availableNow``), and this call waits for it.  With a trigger
    such as ``{"processingTime": "5 minutes"}`` it keeps running and the
    query is returned to the caller.
    """
    if trigger is None:
        run_until_caught_up(writer.trigger(availableNow=True).start())
        return None
    return writer.trigger(**trigger).start()
