"""Publishing results: namespaces, whole-table replacement, views and a commit log.

Plain Parquet folders have no atomic replace.  Jobs that must survive a
failure therefore write each result to a new, uniquely named folder and
record it in a small commit log (a Parquet table of one row per commit) only
after the write has succeeded.  Readers follow the log, so a half-written
folder is never read, a rerun skips whatever the log shows as done, and these
writers never delete or overwrite a folder written by an earlier run.  (The
day-partitioned orders writer in ``stockflow.plans.writes`` is the one writer
meant to replace data: it overwrites exactly the day partitions it is given.)
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "name string, version string, path string"


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace if absent (a rerun leaves it as it is)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}{where}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` whole as a new Parquet table at ``path`` and return it read back.

    The path must not exist yet: a table is replaced by writing a new one and
    pointing readers at it (see ``register_table`` and the commit log).
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``write_table`` for several paths at the same time, so that small tables share the cluster.

    All writes have ended when this returns or raises.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        return dict(zip(frames, pool.map(write_table, frames.values(), frames)))


def fresh_folder(root: str, name: str) -> str:
    """A new, uniquely named folder path under ``root`` for one attempt of a write."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_once(spark: SparkSession, log_path: str, name: str, version: str,
               outputs: list[tuple[DataFrame, str, str]]) -> dict[str, str]:
    """Write one unit of work exactly once: ``outputs`` are (frame, root, label).

    If (name, version) is already committed the write is skipped (a replay
    after success).  Otherwise every frame goes to a fresh folder under its
    root and all folders are committed together; a replay after a failure
    writes new folders, and the abandoned ones are never read.  Returns the
    committed folder of each label.
    """
    done = {r.name: r.path for r in read_log(spark, log_path)
            .where(F.col("version") == version)
            .where(F.col("name").startswith(name)).collect()}
    if name in done:
        return {label: done[f"{name}:{label}"] for _df, _root, label in outputs}
    paths = {}
    for df, root, label in outputs:
        paths[label] = fresh_folder(root, f"{name}-{version}-{label}")
        df.write.mode("errorifexists").parquet(paths[label])
    record_commit(spark, log_path, name, version, "",
                  *[(f"{name}:{label}", version, path) for label, path in paths.items()])
    return paths


def committed_paths(spark: SparkSession, log_path: str, name: str, label: str) -> list[str]:
    """The folders that hold every row of ``label`` written by ``write_once`` under ``name``.

    Folders that ``merge_parts`` has merged are replaced by the merged one.
    """
    merged, parts = _merged_and_parts(spark, log_path, f"{name}:{label}")
    return merged + [path for _, path in parts]


def merge_parts(spark: SparkSession, log_path: str, name: str, label: str, root: str) -> None:
    """Merge the folders of ``label`` written since the last merge into one.

    Each row is rewritten once, however long the table grows.  The small
    folders stay where they are, for readers that have just opened them.
    """
    _, parts = _merged_and_parts(spark, log_path, f"{name}:{label}")
    if len(parts) < 2:
        return
    folder, last = fresh_folder(root, f"{name}-merged-{label}"), max(parts)[0]
    first, *others = [path for _, path in parts]
    schema = spark.read.parquet(first).schema
    (spark.read.schema(schema).parquet(first, *others).hint("rebalance")
     .write.mode("errorifexists").parquet(folder))
    record_commit(spark, log_path, f"{name}:{label}:merged", last, folder)


def _merged_and_parts(spark: SparkSession, log_path: str,
                      name: str) -> tuple[list[str], list[tuple[str, str]]]:
    """Merged folders, and (version, folder) of what was written after them."""
    rows = (read_log(spark, log_path).where(F.col("name").isin(name, f"{name}:merged"))
            .distinct().collect())
    merged = {r.version: r.path for r in rows if r.name != name}
    covered = max(merged, default="")
    return list(merged.values()), sorted(
        (r.version, r.path) for r in rows if r.name == name and r.version > covered)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a (session) view named ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def replace_external_table(spark: SparkSession, name: str, create_sql: str) -> None:
    """Run ``create_sql`` (a CREATE TABLE over existing files) after dropping an older entry.

    Only an external table is replaced: dropping it removes catalog metadata,
    never files.  A managed table of the same name is left alone and an error
    is raised, since dropping it would delete data this job did not write.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
            raise ValueError(f"{name} is a {kind.lower()} table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(create_sql)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at the Parquet folder ``path`` (metadata only).

    An external table with the same columns is repointed in place, so that
    readers always find it.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        if spark.table(name).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
    replace_external_table(spark, name, f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The commit log at ``log_path`` (empty if nothing was committed yet)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def committed(spark: SparkSession, log_path: str) -> dict[tuple[str, str], str]:
    """(name, version) -> path of every commit (one small row per commit)."""
    return {(r.name, r.version): r.path for r in read_log(spark, log_path).collect()}


def record_commit(spark: SparkSession, log_path: str, name: str, version: str, path: str,
                  *more: tuple[str, str, str]) -> None:
    """Append commit rows in one file; called only after the committed folder is written."""
    rows = spark.createDataFrame([(name, version, path), *more], LOG_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(log_path)


def latest_commit(spark: SparkSession, log_path: str, name: str,
                  before: str | None = None) -> str | None:
    """Path of the greatest committed version of ``name`` (below ``before`` if given)."""
    log = read_log(spark, log_path).where(F.col("name") == name)
    if before is not None:
        log = log.where(F.col("version") < before)
    rows = log.orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0].path if rows else None


def is_committed(spark: SparkSession, log_path: str, name: str, version: str) -> bool:
    """Whether (name, version) is in the commit log."""
    log = read_log(spark, log_path)
    return bool(log.where((F.col("name") == name) & (F.col("version") == version))
                .limit(1).collect())
