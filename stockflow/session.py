"""Where jobs keep their own files.

Jobs that write tables, checkpoints or quarantines need a shared folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local session that names none gets a private temporary folder; on a
cluster every executor would have its own, so there the job stops instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new one."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="stockflow-")
        context.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job, as a URI."""
    return lasting_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` under the shared folder, the same one in every run, as a URI."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/stockflow/{name}")
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    files.mkdirs(path)
    uri = files.makeQualified(path).toString()
    return f"file://{uri.removeprefix('file:')}" if uri.startswith("file:/") else uri
