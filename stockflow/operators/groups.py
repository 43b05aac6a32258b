"""Groups of values that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import new_work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest value that each linked value can reach: node, label.

    ``links`` has two columns of one type.  In each turn every value takes the
    smallest label among its neighbours and then that label's own label, so chains
    shorten by half or more.  Each turn is written to the session's shared folder:
    a lost executor costs only the turn at hand.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "groups")
    left, right = (F.col(c) for c in links.columns)
    links = links.select(left.alias("node"), right.alias("other")).dropna()
    links.union(links.select("other", "node")).distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    labels, turn, changed = links.select("node").distinct().withColumn("label", F.col("node")), 0, True
    while changed:
        nearby = (links.join(labels.withColumnRenamed("node", "other"), "other")
                  .groupBy("node").agg(F.min("label").alias("nearby")))
        lower = labels.join(nearby, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "nearby").alias("via"))
        lower.write.parquet(f"{folder}/lower-{turn}")
        lower = spark.read.parquet(f"{folder}/lower-{turn}")
        labels = lower.join(lower.select(F.col("node").alias("via"), F.col("via").alias("label")), "via")
        labels.select("node", "old", "label").write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        changed = not labels.where("label <> old").isEmpty()
        labels, turn = labels.drop("old"), turn + 1
    return labels
