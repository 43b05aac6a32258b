"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Two texts can only be equal when their lengths and their prefixes are, so the
first pass counts (length, prefix hash) pairs and the second pass hashes whole
texts only where such a pair repeats.  Texts never leave the scan: what the
first pass found travels back to it as a bit filter of a fixed size.  A false
hit in that filter costs one needless hash and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.shared import stored, text_or_empty

PREFIX_CHARS = 256

#: Rows of the bit filter, 64 bits each: about 1 MB, whatever the corpus size.
FILTER_ROWS = 65_536


def exact_duplicates(docs: DataFrame, every_digest: bool = False) -> DataFrame:
    """The group of equal texts each document belongs to.

    Returns one row per row of ``docs``: doc_id, keep_id (the largest doc_id
    of the group, the document that stays), group_size, kept and digest (hex
    SHA-256 of the text).  The digest is null for documents that were ruled
    out before their whole text was hashed, unless ``every_digest``.

    A null text equals the empty text.  doc_id is the key of ``docs``: rows
    that repeat both id and text stay or go together, and a row without an id
    stays only when no equal text has one.  Other columns are ignored.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    shape = F.xxhash64(F.octet_length("text"),
                       F.xxhash64(F.substring("text", 1, PREFIX_CHARS)))
    repeated = (docs.groupBy(shape.alias("shape")).count().filter("count > 1")
                .groupBy(_row(F.col("shape")).alias("row"))
                .agg(F.bit_or(_bit(F.col("shape"))).alias("bits")))

    may_repeat = F.coalesce(F.col("bits").bitwiseAND(_bit(F.col("shape"))) != 0, F.lit(False))
    hashed = F.lit(True) if every_digest else F.col("may_repeat")
    rows = stored(
        docs.withColumn("shape", shape).withColumn("row", _row(F.col("shape")))
        .join(F.broadcast(repeated), "row", "left")
        .withColumn("may_repeat", may_repeat)
        .select("doc_id", "may_repeat", F.when(hashed, F.sha2("text", 256)).alias("digest")))

    groups = (rows.filter("may_repeat").groupBy(F.col("digest").alias("group"))
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1"))
    # Documents ruled out early get a key of their own, so they don't meet in one task.
    key = F.when(F.col("may_repeat"), F.col("digest")).otherwise(F.col("doc_id").cast("string"))
    return (rows.withColumn("group", key).join(groups, "group", "left")
            .select("doc_id",
                    F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")),
                               F.lit(True)).alias("kept"),
                    "digest"))


def _row(shape: Column) -> Column:
    return F.pmod(shape, F.lit(FILTER_ROWS))


def _bit(shape: Column) -> Column:
    """One of a row's 64 bits, chosen by other bits of the hash than the row."""
    return F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.shiftrightunsigned(shape, 58).cast("int"))
