"""Ranked lexical search: the best documents for each item, scored by shared terms.

Only terms of the items matter, so each document shrinks to a bag: how often it
holds each of those terms.  Documents with equal bags and equal length factors
form a class, found by a hash of the bag and verified by the bag itself, and score
alike.  Each class is scored once, then expands into its documents, the smallest
ids first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.shared import stored

#: Characters of items searched for in one pass over the documents, so that what each
#: task holds of them is bounded.
ITEM_CHARS = 16_000_000

#: Numbers in the table of one slice of classes: 32 MB.
CELLS = 1 << 22

#: Every byte in lower case, or a space if it ends a term: ASCII without letters and digits.
LOWER = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

RANKED = "item_id long, first_id long, score long, members array<long>"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters, A to Z in lower case."""
    return (text or "").encode().translate(LOWER).split()


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Returns item_id,
    rank (from 1), doc_id and score; equal scores go to the smaller doc_id.

    With N documents that have terms, L terms in them, n terms in one of them and
    df documents holding a term, the term weighs floor(1000 ln((2N+2) / (2df+1))).
    It adds weight * (10**9 tf div (1000 tf + 12 m)) each time the item names it,
    where tf is its count in the document and m = 75 + 25 n N div L.

    Null and empty texts have no terms, and items without results no rows.  Of
    items that share an id the one with the smallest text is searched.  Documents
    are ranked row by row, also when ids repeat, and those without an id are left
    out.  Other columns are ignored.
    """
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    parts = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / ITEM_CHARS)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        wanted = {row["item_id"]: Counter(terms(row["text"])) for row in chosen.toLocalIterator()}
        found = found.unionByName(_search(docs, wanted, k))
    return found


def _search(docs: DataFrame, wanted: dict[int | None, Counter], k: int) -> DataFrame:
    number = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    queries = [(item_id, np.array([number[t] for t in bag], np.int64), np.array([*bag.values()], np.int64))
               for item_id, bag in wanted.items() if bag]
    bags = stored(docs.filter("doc_id IS NOT NULL").mapInArrow(
        _bagger(number), "doc_id long, n long, bag binary"))
    size = bags.agg(F.count("*"), F.sum("n")).first()
    n_docs, n_terms = size[0], size[1] or 1
    weights = _weights(bags, len(number), n_docs)

    # Spark compares the bags themselves where hashes are equal.
    alike = ["hash", "bag", "m"]
    order = Window.partitionBy(alike).orderBy("doc_id")
    classes = (bags.filter("length(bag) > 0")
               .select("doc_id", "bag", F.xxhash64("bag").alias("hash"),
                       F.expr(f"75L + (25L * n * {n_docs}L) div {n_terms}L").alias("m"))
               .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
               .groupBy(alike).agg(F.sort_array(F.collect_list("doc_id")).alias("members")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64), []) for _ in queries]
        rows = max(1, CELLS // len(weights))
        for batch in batches:
            for start in range(0, len(batch), rows):
                _rank(batch.iloc[start:start + rows], queries, weights, best, k)
        for (item_id, *_), (scores, first, members) in zip(queries, best):
            if len(scores):
                yield pd.DataFrame({"item_id": pd.array([item_id] * len(scores), "Int64"),
                                    "first_id": first, "score": scores, "members": members})

    by_item = Window.partitionBy("item_id")
    top = (classes.select("bag", "m", "members").mapInPandas(score, RANKED)
           .withColumn("place", F.row_number().over(by_item.orderBy(F.desc("score"), "first_id")))
           .filter(F.col("place") <= k)
           .select("item_id", F.explode("members").alias("doc_id"), "score"))
    return (top.withColumn("rank", F.row_number().over(by_item.orderBy(F.desc("score"), "doc_id")))
            .filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def _bagger(number: dict[bytes, int]):
    """Documents with terms: how many, and the numbers and counts of those in ``number``."""
    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                held = Counter(map(number.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                bags.append(np.array(sorted(held.items()), "<u4").tobytes())
            rows = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                names=["doc_id", "n", "bag"])
            yield rows.filter(pa.array([n > 0 for n in sizes], pa.bool_()))

    return bag


def _weights(bags: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """The weight of each term from the number of documents that hold it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            numbers = np.frombuffer(b"".join(batch["bag"]), "<u4")[::2]
            held += np.bincount(numbers, minlength=n_terms)
        term = np.flatnonzero(held)
        yield pd.DataFrame({"term": term, "docs": held[term]})

    found = (bags.select("bag").mapInPandas(count, "term long, docs long")
             .groupBy("term").agg(F.sum("docs").alias("docs")))
    weights = np.zeros(max(1, n_terms), np.int64)
    for row in found.toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["docs"] + 1)))
    return weights


def _rank(classes: pd.DataFrame, queries: list, weights: np.ndarray, best: list, k: int) -> None:
    """Puts the classes that belong among the ``k`` best of a query into ``best``."""
    held = np.frombuffer(b"".join(classes["bag"]), "<u4").astype(np.int64).reshape(-1, 2)
    term, tf = held[:, 0], held[:, 1]
    row = np.repeat(np.arange(len(classes)), [len(b) // 8 for b in classes["bag"]])
    shares = np.zeros((len(weights), len(classes)), np.int64)
    shares[term, row] = weights[term] * (
        1_000_000_000 * tf // (1000 * tf + 12 * classes["m"].to_numpy()[row]))
    members = classes["members"].tolist()
    first = np.array([m[0] for m in members], np.int64)
    for i, (_, numbers, times) in enumerate(queries):
        scores = times @ shares[numbers]
        old, old_first, old_members = best[i]
        chosen = np.flatnonzero(scores >= (old[-1] if len(old) == k else 1))
        if len(chosen):
            scores = np.concatenate((old, scores[chosen]))
            firsts = np.concatenate((old_first, first[chosen]))
            both = old_members + [members[c] for c in chosen]
            order = np.lexsort((firsts, -scores))[:k]
            best[i] = scores[order], firsts[order], [both[o] for o in order]
