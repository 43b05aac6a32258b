"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: node, component.

    ``links`` has two integer columns, in any direction and with repeats.
    Each turn points a node's neighbours at the smallest among them, first the
    larger neighbours, then the smaller ones, until nothing moves.  Links stay
    about as many as there were, and the number of turns grows with the
    logarithm of the longest chain.
    """
    left, right = links.columns
    edges = stored(_downward(links.select(F.col(left).alias("u"), F.col(right).alias("v"))))
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        larger = (both.filter("v > u").join(lowest, "u")
                  .select(F.col("v").alias("u"), F.least("u", "low").alias("v")))
        larger = _downward(larger)
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(_downward(smaller.unionByName(lowest.withColumnRenamed("low", "v"))))
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node u to the smaller node v."""
    return (edges.filter("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
