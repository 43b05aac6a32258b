"""Corpus jobs: each applies one operator to its whole stored table.

Every job is ``job(spark, tables_dir) -> DataFrame`` over ``documents``,
``pages``, ``benchmark`` or ``embeddings`` (Parquet) in ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import alignment, exact_dedup, katz, language, mixing, packing, ranking
from stockflow.llm import repeats, secret_scan, simhash, topk, warc, wrappers
from stockflow.session import new_work_dir

#: The first source of each three in code point order weighs five times the last.
SOURCE_WEIGHTS = (5, 2, 1)

VOCABULARY = "word_bpe_49k.json"
BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _share_of_ids(parts: int):
    """Which of ``parts`` equal shares of the documents one belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts and other page furniture."""
    texts = wrappers.main_texts(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    found = exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), every_digest=True)
    return found.withColumnRenamed("digest", "text_sha256")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list their records as read back."""
    files = warc.write_archives(_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    return warc.read_archives(files, with_payload=False)


def packed_pieces(spark: SparkSession, tables_dir: str,
                  vocabulary: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048.

    ``vocabulary`` is a tokenizer file; by default VOCABULARY in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), path, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _table(spark, tables_dir, "documents")
    mix = mixing.mix_sources(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select("doc_id", "source", "size", "source_size", "target",
                                (F.col("size") * F.size("times")).alias("taken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector.

    Components are compared as whole 256ths, rounded down.
    """
    usable = ("embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) "
              "OR abs(x) = double('infinity'))")
    vectors = (_table(spark, tables_dir, "embeddings").filter(usable)
               .select("vec_id", F.transform("embedding",
                                             lambda x: F.floor(x.cast("double") * 256))
                       .alias("vector")))
    return topk.top_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is kept out of the training."""
    docs = (_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", F.coalesce(_share_of_ids(3) == 1, F.lit(False))))
    filters = language.train_language_filters(docs.filter("NOT held_out"))
    return (language.identify_languages(docs, filters)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys, hex keys and checksummed tokens in every document."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a model of six sevenths of them."""
    docs = (_table(spark, tables_dir, "documents").select("doc_id", "text")
            .withColumn("train", F.coalesce(_share_of_ids(7) != 2, F.lit(True))))
    held_out = F.coalesce(_share_of_ids(7) == 2, F.lit(False))
    return katz.score_texts(docs).withColumn("held_out", held_out)


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word fingerprints differ in at most four bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), width=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def aligned_tokens(spark: SparkSession, tables_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document alike, and how common its token links are.

    ``tokenizer_dir`` holds both vocabulary files; by default it is the folder
    that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(_table(spark, tables_dir, "documents"),
                                  os.path.join(folder, BYTE_LEVEL_VOCABULARY),
                                  os.path.join(folder, PIECE_VOCABULARY))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, by shared terms."""
    return ranking.search(_table(spark, tables_dir, "documents"),
                          _table(spark, tables_dir, "benchmark"), 20)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return (repeats.remove_repeats(_table(spark, tables_dir, "documents"), 400)
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
