"""Reports kept current as files land.

* Daily order counts: each micro-batch writes its rows reduced to one row
  per (landing day, store, order) as a part committed under its batch id;
  the report sums the committed parts.  A batch replayed after its commit is
  skipped, so a restart never double counts, and a late file simply adds
  rows to its day.
* Supplier delivery counts: each micro-batch commits its distinct (order,
  delivery, status) rows as a part.  The report meets all parts with the
  orders known when it is read, so a delivery that lands before its order
  counts as soon as the order is there, and the stream keeps no state.
* Latest inventory: one state row per (store, SKU), the newest snapshot by a
  streaming ``max`` of the ordering struct; each batch's changed keys are
  upserted into a versioned snapshot table.
* Quality quarantine: each batch splits into usable snapshots (appended to
  the refined table) and unusable rows with a reason (appended to the
  quarantine); both parts of a batch are committed together.

Small parts are merged after every ``MERGE_EVERY`` batches.  Every output is written to a fresh folder and committed in a log, so a
batch replayed after a failure never reads or removes a half-written folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators.latest import latest_by_max
from stockflow.operators.refine import refine_deliveries, refine_inventory
from stockflow.plans.inventory import PAIR, SNAPSHOT_ORDER
from stockflow.plans.publish import committed_paths, is_committed, latest_commit, merge_parts
from stockflow.plans.publish import write_once
from stockflow.plans.suppliers import supplier_reliability_score
from stockflow.streaming.files import feed_stream, start

#: Batches whose parts are merged into one folder.
MERGE_EVERY = 100

QUARANTINE_REASONS = (
    ("snapshot_date", "missing snapshot_date"),
    ("quantity_on_hand", "unknown quantity"),
    ("last_updated", "missing last_updated"),
)


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _write_parts(spark: SparkSession, log: str, batch_id: int,
                 outputs: list[tuple[DataFrame, str, str]]) -> None:
    """Commit a batch's parts once, and merge those of the last batches when it is time."""
    write_once(spark, log, "batch", _version(batch_id), outputs)
    if (batch_id + 1) % MERGE_EVERY == 0:
        for _, root, label in outputs:
            merge_parts(spark, log, "batch", label, root)


def _read_parts(spark: SparkSession, root: str, name: str, label: str, schema: str) -> DataFrame:
    """Every committed part of ``label`` under ``root`` (empty before any batch)."""
    paths = committed_paths(spark, f"{root}/_log", name, label)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# Daily order counts.

ORDER_PARTS_SCHEMA = "landing_date date, store_id string, order_id string, rows bigint"


def stream_daily_order_counts(spark: SparkSession, root: str, parts: str,
                              checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Process newly landed order files into per-batch (day, store, order) row counts."""
    def write_part(batch: DataFrame, batch_id: int) -> None:
        reduced = batch.groupBy("landing_date", "store_id", "order_id").agg(
            F.count("*").alias("rows"))
        _write_parts(spark, f"{parts}/_log", batch_id, [(reduced, parts, "rows")])

    writer = (feed_stream(spark, root, "orders").writeStream
              .foreachBatch(write_part)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def daily_order_counts(spark: SparkSession, parts: str) -> DataFrame:
    """Order rows and distinct orders per landing day and store, over every batch so far."""
    rows = _read_parts(spark, parts, "batch", "rows", ORDER_PARTS_SCHEMA)
    per_order = rows.groupBy("landing_date", "store_id", "order_id").agg(
        F.sum("rows").alias("rows"))
    return per_order.groupBy("landing_date", "store_id").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count("order_id").alias("order_count"))


# Supplier delivery counts.

DELIVERY_PARTS_SCHEMA = "order_id string, delivery_id string, delivery_status string"


def stream_supplier_delivery_counts(spark: SparkSession, root: str, parts: str, checkpoint: str,
                                    trigger: dict | None = None) -> StreamingQuery | None:
    """Process newly landed delivery files into per-batch deliveries that carry a status."""
    def write_part(batch: DataFrame, batch_id: int) -> None:
        named = (batch.dropna(subset=["order_id", "delivery_status"])
                 .select("order_id", "delivery_id", "delivery_status").distinct())
        _write_parts(spark, f"{parts}/_log", batch_id, [(named, parts, "deliveries")])

    writer = (refine_deliveries(feed_stream(spark, root, "deliveries")).writeStream
              .foreachBatch(write_part)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def supplier_delivery_counts(spark: SparkSession, parts: str, orders: DataFrame) -> DataFrame:
    """Supplier reliability counts over every delivery so far and the ``orders`` known by now.

    Repeated delivery lines and late files of either feed count once.
    """
    return supplier_reliability_score(
        orders, _read_parts(spark, parts, "batch", "deliveries", DELIVERY_PARTS_SCHEMA))


# Latest inventory snapshot.

SNAPSHOT_COLUMNS = ("store_id", "sku_id", "inventory_id", "snapshot_date", "quantity_on_hand",
                    "reorder_level", "last_updated", "snapshot_count")


def _newest(df: DataFrame, count: F.Column) -> DataFrame:
    return latest_by_max(df, PAIR, SNAPSHOT_ORDER, extra_aggs=[count.alias("snapshot_count")])


def stream_latest_inventory(spark: SparkSession, root: str, table: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Maintain the newest snapshot per store and SKU as inventory files land in any order.

    The stream's state holds one row per pair; a late, older snapshot never
    replaces a newer one.  Each batch's changed pairs are upserted into the
    snapshot table, written as a new version and committed in its log.
    """
    refined = refine_inventory(feed_stream(spark, root, "inventory"))
    dated = refined.where(F.col("snapshot_date").isNotNull() & F.col("store_id").isNotNull()
                          & F.col("sku_id").isNotNull())
    newest = _newest(dated, F.count("*"))
    log = f"{table}/_log"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        if is_committed(spark, log, "snapshot", version):
            return
        previous = latest_commit(spark, log, "snapshot:table", before=version)
        merged = changed.select(*SNAPSHOT_COLUMNS)
        if previous is not None:
            merged = spark.read.parquet(previous).unionByName(merged)
            merged = _newest(merged, F.max("snapshot_count")).select(*SNAPSHOT_COLUMNS)
        write_once(spark, log, "snapshot", version, [(merged, table, "table")])

    writer = (newest.writeStream.outputMode("update")
              .foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def current_inventory(spark: SparkSession, table: str) -> DataFrame:
    """The current snapshot table: one row per store and SKU."""
    path = latest_commit(spark, f"{table}/_log", "snapshot:table")
    schema = ("store_id string, sku_id string, inventory_id string, snapshot_date date, "
              "quantity_on_hand bigint, reorder_level bigint, last_updated timestamp_ntz, "
              "snapshot_count bigint")
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


# Quality quarantine.

QUARANTINE_SCHEMA = ("inventory_id string, store_id string, sku_id string, reason string, "
                     "raw_quantity string, landing_path string")


def quarantine_reason() -> F.Column:
    """The first reason a refined snapshot is unusable, NULL when it is usable."""
    reason = F.lit(None).cast("string")
    for column, text in reversed(QUARANTINE_REASONS):
        reason = F.when(F.col(column).isNull(), F.lit(text)).otherwise(reason)
    return reason


def stream_quality_quarantine(spark: SparkSession, root: str, refined_table: str,
                              quarantine_table: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery | None:
    """Route each landed inventory row to the refined table or to the quarantine."""
    staged = feed_stream(spark, root, "inventory").withColumn(
        "raw_quantity", F.col("quantity_on_hand"))
    refined = refine_inventory(staged, keep=("raw_quantity", "landing_path"))
    tagged = refined.withColumn("reason", quarantine_reason())

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        try:
            clean = batch.where(F.col("reason").isNull()).drop(
                "reason", "raw_quantity", "landing_path")
            bad = batch.where(F.col("reason").isNotNull()).select(
                "inventory_id", "store_id", "sku_id", "reason", "raw_quantity", "landing_path")
            _write_parts(spark, f"{quarantine_table}/_log", batch_id,
                         [(clean, refined_table, "refined"), (bad, quarantine_table, "quarantine")])
        finally:
            batch.unpersist()

    writer = (tagged.writeStream.foreachBatch(route)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def read_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    """Every quarantined row so far."""
    return _read_parts(spark, quarantine_table, "batch", "quarantine", QUARANTINE_SCHEMA)


REFINED_INVENTORY_SCHEMA = ("inventory_id string, store_id string, sku_id string, "
                            "snapshot_date date, quantity_on_hand bigint, reorder_level bigint, "
                            "last_updated timestamp_ntz")


def read_routed_inventory(spark: SparkSession, quarantine_table: str) -> DataFrame:
    """Every usable snapshot appended so far by the quarantine stream."""
    return _read_parts(spark, quarantine_table, "batch", "refined", REFINED_INVENTORY_SCHEMA)
