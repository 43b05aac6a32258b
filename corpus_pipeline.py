"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import exact_dedup, language, mixing, packing, simhash
from stockflow.llm.jobs import END_ID, SOURCE_WEIGHTS, VOCABULARY
from stockflow.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose text is null or has no letter; the others have a nearest language.

    Without any document that names its language, nothing can be told and all are dropped.
    """
    own = {c: f"own_{c}" for c in docs.columns if c != "text"}
    filters = language.train_language_filters(docs)
    found = language.identify_languages(docs.withColumnsRenamed(own), filters)
    return (found.filter(F.col("lang_pred") != language.UNKNOWN)
            .select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns]))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the largest id of those with equal texts.

    Rows that repeat both id and text stay or go together; rows without an id stay.
    """
    dropped = exact_dedup.exact_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    dropped = (simhash.near_duplicates(docs, width=4)
               .filter(F.col("doc_id") != F.col("component_id")).select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their weights.

    Documents without words are left out; a missing source is a source like any other.
    """
    mix = mixing.mix_sources(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))
    return mixing.draw(docs, mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts and places the documents' tokens into sequences of 2048; repeated rows count each time."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack_documents(docs, path, END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
