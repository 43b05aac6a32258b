"""Near duplicates by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in at most four of 64 bits differ in at most two bits
of one of their 32-bit halves.  Balls of radius one around two halves meet
exactly when the halves differ in at most two bits.  So each fingerprint is
listed under the 33 values within one bit of either half, fingerprints that
meet under a value are candidates, and their whole distance is verified.

A value shared by very many fingerprints would give pairs without end.  Its
fingerprints are linked through points instead: two fingerprints within four
bits have a 64-bit point within two bits of both, and whatever lies within two
bits of one point is linked anyway.  That takes a fixed number of rows per
fingerprint and finds the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.shared import stored, text_or_empty

MAX_BITS = 4
SEED = 42
BITS = 64

#: Fingerprints under one value up to which their pairs are compared directly.
CROWDED = 512

#: Shingle hashes whose bits are counted at a time.
CHUNK = 16_384


def fingerprint(text: str, width: int = 4) -> int:
    """Bits set in over half of the hashes of the text's ``width``-word shingles.

    A to Z count as lower case and words end at ASCII white space.  A text
    shorter than one shingle is a shingle as a whole; without words the
    fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    last = max(len(words) - width + 1, 1)
    spans = zip(starts[:last].tolist(), stops[min(width, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(counts * 2 > len(hashes)).tolist())


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document; null text: 0."""
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, width) for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select("doc_id", of_texts(text_or_empty()).alias("fingerprint"))


def near_duplicates(docs: DataFrame, width: int = 4) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``MAX_BITS`` bits apart.

    Returns one row per row of ``docs``: doc_id, fingerprint (long) and
    component_id, the smallest doc_id reachable over links, itself included.
    Texts without words share fingerprint 0 and are linked like any others.
    A row without doc_id is in no group's name but joins its group.
    """
    prints = stored(fingerprints(docs, width))
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(_links(groups.select("fingerprint")))
    named = (found.join(groups, found["node"] == groups["fingerprint"])
             .select("node", "component", "first_id"))
    names = named.groupBy("component").agg(F.min("first_id").alias("name"))
    linked = named.join(names, "component").select(F.col("node").alias("fingerprint"), "name")
    labels = (groups.join(linked, "fingerprint", "left")
              .select("fingerprint", F.coalesce("name", "first_id").alias("component_id")))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(prints: DataFrame) -> DataFrame:
    """Pairs of nodes whose components are those of all fingerprints within MAX_BITS.

    In crowded places the points between fingerprints are nodes too.
    """
    listed = prints.select("fingerprint", F.explode(_near_halves()).alias("value"))
    met = stored(listed.groupBy("value").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .filter("n > 1"))
    pairs = met.filter("n = 2").select("a", "b")
    several = listed.join(met.filter(f"n between 3 and {CROWDED}").select("value"), "value")
    several = several.withColumn("flip", F.col("value").bitwiseXOR(_half(F.col("value"))))
    # Equal halves meet under 33 values and others under two; each pair is taken once.
    once = "a_flip < b_flip OR (a_flip = 0 AND b_flip = 0 AND a < b)"
    more = (several.select("value", F.col("fingerprint").alias("a"), F.col("flip").alias("a_flip"))
            .join(several.select("value", F.col("fingerprint").alias("b"),
                                 F.col("flip").alias("b_flip")), "value")
            .filter(once).select("a", "b"))
    close = (pairs.unionByName(more)
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    crowded = (listed.join(met.filter(f"n > {CROWDED}").select("value"), "value")
               .select("fingerprint").distinct())
    return close.unionByName(_through_points(crowded))


def _halves() -> tuple[Column, Column]:
    """Lower and upper 32 bits; the upper half carries a mark above its own bits."""
    value = F.col("fingerprint")
    return (value.bitwiseAND(F.lit(0xFFFFFFFF)),
            F.shiftrightunsigned(value, 32).bitwiseOR(F.lit(1 << 32)))


def _half(value: Column) -> Column:
    """The half under which a fingerprint was listed as ``value``."""
    low, high = _halves()
    return F.when(value < F.lit(1 << 32), low).otherwise(high)


def _near_halves() -> Column:
    """The 33 values within a bit of each half."""
    flips = [0, *(1 << i for i in range(BITS // 2))]
    return F.array(*[half.bitwiseXOR(F.lit(flip).cast("long"))
                     for half in _halves() for flip in flips])


def _through_points(prints: DataFrame) -> DataFrame:
    """Links from fingerprints to the points within two bits that several of them share."""
    single = [1 << i for i in range(BITS)]
    flips = np.array([0, *single, *(a | b for a, b in combinations(single, 2))], np.uint64)

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value in batch["fingerprint"].to_numpy().view(np.uint64):
                yield pd.DataFrame({"point": (flips ^ value).view(np.int64),
                                    "fingerprint": value.view(np.int64)})

    points = prints.mapInPandas(around, "point long, fingerprint long")
    # The lowest fingerprint around a point stands for it.
    lowest = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n"))
    return (points.join(lowest.filter("n > 1"), "point")
            .select("a", F.col("fingerprint").alias("b")).filter("a <> b"))
