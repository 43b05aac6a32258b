"""Language identification with bit-sliced Bloom filters of letter n-grams.

One Bloom filter per language would need one lookup per language and n-gram.
Here the filters lie side by side: slot i of a table holds bit i of the filters
of 64 languages as one mask, and further languages take further tables.  The masks an n-gram's hashes point to,
combined with AND, name all languages that contain it.  A text's hits per
language, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.shared import stored, text_or_empty

UNKNOWN = "und"

#: Bits of each language's filter and hashes per n-gram.
SLOTS = 1 << 20
HASHES = 3

#: An n-gram belongs to a language in which it makes up at least this share of the n-grams.
LEAST_SHARE = 5e-5

#: Languages in one table: a mask has a bit for each.
MASK_BITS = 64

#: Bytes of text looked up at a time.
CHUNK = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """A row of ``masks``, 8 MB, for every MASK_BITS languages."""

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray

    def hits(self, text: str) -> tuple[np.ndarray, int]:
        """How many of the text's n-grams each language contains, and how many there are."""
        grams = ngrams(text)
        counts = np.zeros((len(self.masks), MASK_BITS), np.int64)
        for i in range(0, len(grams), CHUNK):
            slots = _slots(grams[i:i + CHUNK])
            for table, masks in enumerate(self.masks):
                found = np.bitwise_and.reduce(masks[slots], axis=0)
                # Each mask value is counted once, then spread over the languages in it.
                values, times = np.unique(found, return_counts=True)
                member = values[:, None] >> np.arange(MASK_BITS, dtype=np.uint64) & np.uint64(1)
                counts[table] += times @ member.astype(np.int64)
        return counts.ravel()[:len(self.languages)], len(grams)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and the share of the text's n-grams that speak for it."""
        counts, total = self.hits(text)
        if not total or not len(counts):
            return UNKNOWN, 0.0
        shares = (counts / total - self.false_rates) / (1 - self.false_rates)
        best = int(np.argmax(shares))
        return self.languages[best], float(np.clip(shares[best], 0, 1))


def ngrams(text: str) -> np.ndarray:
    """The text's four-byte n-grams over lower-case letters, words set apart by one blank.

    A word of one byte is too short for them: it is an n-gram by itself, with
    its blanks.  So the result is empty only if the text has no letter.
    """
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    letters = ((raw >= 97) & (raw <= 122)) | (raw >= 128)
    if not letters.any() or not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    kept = np.where(letters, raw, 32)
    blank = kept == 32
    kept = kept[np.append(True, ~(blank[1:] & blank[:-1]))].astype(np.uint32)
    alone = kept[1:-1][(kept[:-2] == 32) & (kept[2:] == 32)]
    return np.concatenate((kept[:-3] | kept[1:-2] << 8 | kept[2:-1] << 16 | kept[3:] << 24,
                           32 | alone << 8 | 32 << 16))


def _slots(grams: np.ndarray) -> np.ndarray:
    """HASHES slots per n-gram, from two halves of a mixed 64-bit product."""
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    step = np.arange(HASHES, dtype=np.uint64)[:, None]
    return ((mixed >> np.uint64(32)) + step * (mixed & np.uint64(0xFFFFFFFF))) % np.uint64(SLOTS)


def train_language_filters(labelled: DataFrame) -> LanguageFilters:
    """Filters learned from the text and lang of every row; rows without either are left out.

    What reaches the driver is bounded: no language has more than
    1 / LEAST_SHARE n-grams above that share.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                values, times = np.unique(np.concatenate([ngrams(t) for t in texts]),
                                          return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": values.astype(np.int64), "n": times})

    counts = stored(labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
                    .mapInPandas(count, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = (counts.join(F.broadcast(totals), "lang")
                .filter(F.col("n") >= F.col("total") * LEAST_SHARE)
                .select("lang", "gram").toPandas())
    languages = sorted(frequent["lang"].unique())
    masks = np.zeros((-(-len(languages) // MASK_BITS), SLOTS), np.uint64)
    filled = np.zeros(len(languages))
    of_language = frequent.groupby("lang")["gram"]
    for i, lang in enumerate(languages):
        slots = np.unique(_slots(of_language.get_group(lang).to_numpy(np.uint32)))
        masks[i // MASK_BITS, slots] |= np.uint64(1 << i % MASK_BITS)
        filled[i] = len(slots) / SLOTS
    return LanguageFilters(languages, masks, filled ** HASHES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) from the whole text.

    ``und`` with score 0 if the text is null or has no letter, or if nothing
    was learned.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return (docs.withColumn("__found", predict(text_or_empty()))
            .withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")})
            .drop("__found"))
