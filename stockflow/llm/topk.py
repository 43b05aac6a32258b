"""Exact search for the largest inner products, retrieved by vector length.

Vectors are sorted by length and cut into buckets.  No product of a query with
a bucket's vector exceeds the product of their lengths, so the score to beat
gives each bucket a least cosine.  Over 1 it rules the whole bucket out.  A
low one only rules out short vectors; a high one also confines the vector's
value in the query's largest coordinate.  What remains is verified in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.shared import stored

#: Vectors and queries in one unit of work, and vectors in one length bucket.
SLAB = 4_096
BLOCK = 512
BUCKET = 512

#: Groups of slabs; every block of queries goes to each group.
CELLS = 64

#: Least cosine from which coordinates are compared as well as lengths.
COORDINATE_FROM = 0.5

#: Slack for rounding in lengths and cosines; a pruned product is truly smaller.
SLACK = 1e-9

FOUND = "query_id long, vec_id long, score long"


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the k vectors with the largest inner products, itself left out.

    Both tables have vec_id and vector (array<long>).  Returns query_id, rank
    (from 1), vec_id and score; equal scores go to the smaller vec_id.  Null
    vectors and vectors with null components take no part; only vectors with
    as many components as the query are compared.  A query id that repeats is
    searched once; vectors that repeat an id are all compared.  Products must
    fit in 64 bits.
    """
    slabs = stored(_packed(vectors, SLAB)).select(
        "size", F.pmod(F.xxhash64("ids"), F.lit(CELLS)).alias("cell"),
        F.struct("ids", "values").alias("slab"))
    blocks = stored(_packed(queries.dropDuplicates(["vec_id"]), BLOCK)).select(
        "size", F.explode(F.expr(f"sequence(0L, {CELLS - 1}L)")).alias("cell"),
        F.struct("ids", "values").alias("block"))
    tasks = slabs.join(blocks, ["size", "cell"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for slab, block in zip(batch["slab"], batch["block"]):
                yield _search(*_arrays(slab), *_arrays(block), k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tasks.select("slab", "block").mapInPandas(search, FOUND)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one size, longest first: size, ids, values."""
    usable = (vectors.filter("vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
              .select("vec_id", "vector", F.size("vector").alias("size"),
                      F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x.cast("double"))
                      .alias("square")))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(columns=["vec_id", "vector", "size"])
        for batch in batches:
            held = pd.concat([held, batch[["vec_id", "vector", "size"]]]) if len(held) else batch
            full = []
            for _, group in held.groupby("size"):
                while len(group) >= rows:
                    yield _block(group.iloc[:rows])
                    group = group.iloc[rows:]
                full.append(group)
            held = pd.concat(full) if full else held
        for _, group in held.groupby("size"):
            if len(group):
                yield _block(group)

    return (usable.repartitionByRange("size", F.desc("square"), "vec_id")
            .sortWithinPartitions("size", F.desc("square"), "vec_id").drop("square")
            .mapInPandas(pack, "size int, ids binary, values binary"))


def _block(group: pd.DataFrame) -> pd.DataFrame:
    values = np.array(group["vector"].tolist(), "<i8")
    return pd.DataFrame({"size": [group["size"].iloc[0]], "values": [values.tobytes()],
                         "ids": [group["vec_id"].to_numpy("<i8").tobytes()]})


def _arrays(block: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], "<i8")
    return ids, np.frombuffer(block["values"], "<i8").reshape(len(ids), -1)


def _search(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            k: int) -> pd.DataFrame:
    """The k best vectors of a slab for each query of a block."""
    lengths = np.sqrt((values.astype(float) ** 2).sum(axis=1))
    units = values / np.maximum(lengths, 1e-300)[:, None]
    # Products below 2**53 are exact in floating point, which multiplies faster.
    bound = lengths.max() * np.sqrt((queries.astype(float) ** 2).sum(axis=1).max())
    exact = np.float64 if bound < 2 ** 53 else np.int64
    values = values.astype(exact)
    out = []
    for query_id, query in zip(query_ids, queries):
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        length = np.sqrt(float((query.astype(float) ** 2).sum()))
        focus = int(np.argmax(np.abs(query))) if len(query) else 0
        for start in range(0, len(ids), BUCKET):
            part = slice(start, start + BUCKET)
            chosen = np.arange(start, min(start + BUCKET, len(ids)))
            if len(best) == k and best[-1] > 0:
                longest = length * lengths[start]
                if best[-1] > longest * (1 + SLACK):
                    break
                keep = lengths[part] * length >= best[-1] * (1 - SLACK)
                least = best[-1] / longest
                if least >= COORDINATE_FROM:
                    at, there = query[focus] / length, units[part, focus]
                    rest = np.maximum(0, (1 - at * at) * (1 - there * there))
                    keep &= at * there + np.sqrt(rest) >= least - SLACK
                chosen = chosen[keep]
            scores = (values[chosen] @ query.astype(exact)).astype(np.int64)
            other = ids[chosen] != query_id
            all_ids = np.concatenate((best_ids, ids[chosen][other]))
            scores = np.concatenate((best, scores[other]))
            order = np.lexsort((all_ids, -scores))[:k]
            best_ids, best = all_ids[order], scores[order]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(out)
