"""Replacing tables again and again without keeping every old copy.

A table is replaced by writing a new folder and pointing its name there, so readers
of the old copy are not disturbed.  ``TableStore`` remembers the folders it wrote and
removes those that no table uses any more, once they are old enough to have no readers.
It never touches a folder that it didn't write itself.
"""

from __future__ import annotations

import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.plans.publish import ensure_namespace, fresh_folder, register_table, write_tables
from stockflow.plans.reporting import REFINED
from stockflow.session import new_work_dir


class TableStore:
    """Tables of one namespace, replaced whole, and the folders written for them."""

    def __init__(self, spark: SparkSession, namespace: str = REFINED):
        self.spark, self.namespace = spark, namespace
        self.root = new_work_dir(spark, namespace)
        self.written: dict[str, list[str]] = defaultdict(list)

    def replace(self, frames: dict[str, DataFrame]) -> None:
        """Write all ``frames``, then point their names at the new folders."""
        folders = {name: fresh_folder(self.root, name) for name in frames}
        for name, folder in folders.items():
            self.written[name].append(folder)
        write_tables({folders[name]: df for name, df in frames.items()})
        ensure_namespace(self.spark, self.namespace)
        for name, folder in folders.items():
            register_table(self.spark, f"{self.namespace}.{name}", folder)

    def remove_unused(self, min_age: float) -> dict[str, int]:
        """Delete data files that no table uses and that are ``min_age`` seconds old; how many of each table.

        A folder goes as a whole once all its files are old enough.
        """
        used, deleted = self._used_folders(), {}
        for name, folders in self.written.items():
            deleted[name] = 0
            for folder in [f for f in folders if _path(f) not in used]:
                files = self._files(folder)
                if all(time.time() - changed >= min_age for _, changed in files):
                    self._system(folder).delete(self._hadoop_path(folder), True)
                    deleted[name] += len(files)
                    folders.remove(folder)
        return deleted

    def unused_files(self, name: str) -> int:
        """Data files of ``name`` written here that no table uses."""
        used = self._used_folders()
        return sum(len(self._files(f)) for f in self.written[name] if _path(f) not in used)

    def _used_folders(self) -> set[str]:
        """Locations of all tables in the catalog, whatever their namespace."""
        used = set()
        for database in self.spark.catalog.listDatabases():
            for table in self.spark.catalog.listTables(database.name):
                if table.tableType in ("EXTERNAL", "MANAGED"):
                    rows = self.spark.sql(f"DESCRIBE FORMATTED `{database.name}`.`{table.name}`")
                    used |= {_path(r.data_type) for r in rows.where("col_name = 'Location'").collect()}
        return used

    def _hadoop_path(self, folder: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)

    def _system(self, folder: str):
        return self._hadoop_path(folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _files(self, folder: str) -> list[tuple[str, float]]:
        """Data files under ``folder`` and when each was last changed."""
        found, path = [], self._hadoop_path(folder)
        if self._system(folder).exists(path):
            listed = self._system(folder).listFiles(path, True)
            while listed.hasNext():
                file = listed.next()
                if not file.getPath().getName().startswith(("_", ".")):
                    found.append((file.getPath().toString(), file.getModificationTime() / 1000))
        return found


def _path(uri: str) -> str:
    """A folder's path alone, since local ones are written as file:/ and file:///."""
    scheme, _, rest = uri.partition(":/")
    return (f"{'' if scheme == 'file' else scheme}:/{rest.lstrip('/')}" if rest else uri).rstrip("/")


def refresh_and_clean(store: TableStore, frames: dict[str, DataFrame], times: int,
                      min_age: float) -> DataFrame:
    """Replace ``frames`` so many times, clean up, and report what is left and what went."""
    for _ in range(times):
        store.replace(frames)
    deleted = store.remove_unused(min_age)
    spark = store.spark
    report = spark.createDataFrame(
        [(name, store.unused_files(name), deleted[name]) for name in frames],
        "table_name string, unused_file_count long, deleted_file_count long")
    counts = [spark.table(f"{store.namespace}.{name}").agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in frames]
    rows = counts[0]
    for count in counts[1:]:
        rows = rows.unionByName(count)
    return rows.join(report, "table_name").select(
        "table_name", "row_count", "unused_file_count", "deleted_file_count")
