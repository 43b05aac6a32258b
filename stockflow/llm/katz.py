"""Scoring texts with a Katz backoff model of word pairs.

A pair seen in training has its Good-Turing discounted share of the first
word's count.  The mass the discounts set free goes to all other words, in
proportion to their own probability, through a backoff weight that makes the
probabilities of every context add up to one.

The counts are never gathered in one place.  Tokens are dealt by hash into
buckets, a partition of the model each: a bucket holds every occurrence of its
words, so it knows their counts and those of the pairs that end in them.  It
scores the pairs it has seen.  Tokens it hasn't seen after their context back
off: they get their word's probability there, and the context's backoff weight
from a second, smaller table.  Very frequent words are dealt into all buckets by
their context, and very frequent pairs in turn, one part of the corpus after the
other; the counts of both are few, and every task gets them with the corpus totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockflow.llm.shared import NO_ID, stored, text_or_empty
from stockflow.llm.words import END, mix, tokens

#: Tokens in one bucket, about: some 200 MB while it is worked on.
BUCKET_TOKENS = 2_000_000

#: Buckets one task works through; their sums per document are added up before they travel.
BUCKETS_A_TASK = 4

#: A word with a greater share of the tokens than one in so many is dealt by its
#: context, a pair with such a share to another bucket from each part.
FREQUENT = 2_000

#: Parts of the corpus report words and pairs from this fraction of that share on.
REPORTED = 4

#: Pair counts up to this one are discounted after Good and Turing.
DISCOUNTED = 5

#: What larger counts lose, so that every context keeps mass for unseen words.
LEAST_LOSS = 0.05

DEALT = ("bucket int, part long, doc_ids binary, trained int, words binary, runs binary, "
         "contexts binary, docs binary")
TOTALS = ("tokens long, distinct long, pairs array<long>, frequent array<struct<word: long, n: long>>, "
          "hot array<struct<pair: long, n: long, bucket: int>>")


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document with a model of those whose boolean column ``train`` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens (all tokens in training), base_score (log10 of the
    add-one word probabilities) and score (log10 probability under the model).

    A null text is an empty one: its end alone.  A null ``train`` is false.
    doc_id is the key of ``docs``; rows that share one, or have none, are
    scored as one document whose values are the sums of theirs.  Without
    training texts all words are equally unlikely.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("train", F.lit(False)).alias("train"),
                       text_or_empty().alias("text"))
    frequent, hot, total = _frequent(docs)
    buckets = total // BUCKET_TOKENS + 1
    dealt = docs.mapInPandas(_dealer(frequent, hot, buckets), DEALT).repartition(
        buckets // BUCKETS_A_TASK + 1, "bucket")

    # Counts need neither the other texts nor to know whose a token is.  What is stored are a
    # few numbers per bucket, read again and again below.
    counted = (docs.mapInPandas(_dealer(frequent, hot, buckets, only_training=True), DEALT)
               .select("bucket", "words", "runs", "contexts")
               .repartition(buckets // BUCKETS_A_TASK + 1, "bucket"))
    parts = stored(counted.groupBy("bucket").applyInPandas(_totals_of(frequent, hot), TOTALS))
    # One row with a few thousand numbers at most.
    totals = _summed(parts).first()
    scores = (dealt.groupBy("bucket").applyInPandas(
        _with(totals, _scores), "part long, doc_ids binary, n_tokens binary, n_known binary, base binary, "
                 "score binary")
        .groupBy("part").applyInPandas(
            _added, "doc_id long, n_tokens long, n_known long, base double, score double"))
    missed = dealt.groupBy("bucket").applyInPandas(
        _with(totals, _missed), "context long, doc_id long, n long")
    contexts = (dealt.groupBy("bucket").applyInPandas(
        _with(totals, _contexts), "context long, freed double, taken double")
        .groupBy("context").agg(F.sum("freed").alias("freed"), F.sum("taken").alias("taken")))
    # A context's weight times its count; a context never seen in training has weight 1.
    weight = F.log10(F.col("freed") / (1 - F.col("taken")))
    backed_off = (missed.join(contexts, "context")
                  .select("doc_id", F.lit(0).cast("long").alias("n_tokens"),
                          F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base"),
                          (F.col("n") * weight).alias("score")))
    return (scores.unionByName(backed_off).groupBy("doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.sum("base").alias("base_score"), F.sum("score").alias("score"))
            .withColumn("train_tokens", F.lit(totals["tokens"]).cast("long"))
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def _pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash per token of its word and the one before."""
    return words ^ mix(contexts ^ END)


def _before(words: np.ndarray) -> np.ndarray:
    """The token before each one; a text's first word follows an end."""
    return np.concatenate(([END], words[:-1]))


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of at most FREQUENT words and as many pairs, and the number of all tokens.

    A frequent pair's word is always among the words, as it is reported wherever the pair is.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, found, _ in tokens(batch["text"]):
                for pair, values in ((False, found), (True, _pairs(_before(found), found))):
                    values, n = np.unique(values, return_counts=True)
                    many = n * FREQUENT * REPORTED > len(found)
                    yield pd.DataFrame({"pair": pair, "value": values[many].view(np.int64),
                                        "n": n[many], "total": 0})
                yield pd.DataFrame({"pair": [False], "value": [0], "n": [0], "total": [len(found)]})

    counts = stored(docs.select("text")
                    .mapInPandas(count, "pair boolean, value long, n long, total long")
                    .groupBy("pair", "value").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    total = counts.agg(F.sum("total")).first()[0] or 0
    many = counts.filter(F.col("n") * FREQUENT > total).select("pair", "value").toPandas()
    words, pairs = (np.sort(many.loc[many["pair"] == pair, "value"].to_numpy(np.int64).view(np.uint64))
                    for pair in (False, True))
    return words, pairs, total


def _dealer(frequent: np.ndarray, hot: np.ndarray, buckets: int, only_training: bool = False):
    """Deals the tokens of each part of a batch, or those from training, into one row per bucket."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            # Training texts come first, so that a number tells them from the others.
            batch = batch.sort_values("train", ascending=False, kind="stable")
            ids, train = batch["doc_id"].to_numpy(np.int64), batch["train"].to_numpy(bool)
            for first, words, counts in tokens(batch["text"]):
                number += 1
                part = slice(first, first + len(counts))
                docs = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
                contexts = _before(words)
                often = np.isin(words, frequent)
                place = np.where(often, words ^ mix(contexts), words)
                place = (mix(place) % np.uint64(buckets)).astype(np.int32)
                often = np.flatnonzero(often)
                often = often[np.isin(_pairs(contexts[often], words[often]), hot)]
                turn = ((number >> 32) + (number & 0xFFFFFFFF)) % buckets
                place[often] = (place[often] + turn) % buckets
                order = np.lexsort((words, place))
                if only_training:
                    order = order[train[part][docs[order]]]
                stops = np.cumsum(np.bincount(place[order], minlength=buckets))
                rows = []
                for bucket, (start, stop) in enumerate(zip([0, *stops[:-1]], stops)):
                    chosen = order[start:stop]
                    if len(chosen):
                        values, runs = np.unique(words[chosen], return_counts=True)
                        own, docs_of = np.unique(docs[chosen], return_inverse=True)
                        rows.append((bucket, number, ids[part][own].tobytes(), int(train[part][own].sum()),
                                     values.tobytes(), _small(runs),
                                     contexts[chosen].tobytes(), _small(docs_of)))
                yield pd.DataFrame(rows, columns=[f.split()[0] for f in DEALT.split(", ")])

    return deal


def _small(numbers: np.ndarray) -> bytes:
    """Numbers as 16 bits each where they fit, else 32; the length tells which."""
    return numbers.astype(np.uint16 if numbers.max() < 1 << 16 else np.uint32).tobytes()


def _numbers(data: bytes, count: int) -> np.ndarray:
    """``count`` numbers as written by ``_small``."""
    return np.frombuffer(data, np.uint32 if len(data) == 4 * count else np.uint16)


class Bucket:
    """The tokens of a bucket with the counts of their words and pairs in training.

    Rows without documents are all from training.
    """

    def __init__(self, rows: pd.DataFrame):
        values, runs, contexts, docs, ids, trained, seen = [], [], [], [], [], [], 0
        for row in rows.itertuples(index=False):
            values.append(np.frombuffer(row.words, np.uint64))
            runs.append(_numbers(row.runs, len(values[-1])))
            contexts.append(np.frombuffer(row.contexts, np.uint64))
            if "docs" not in rows:
                trained.append(np.ones(len(contexts[-1]), bool))
                continue
            own = _numbers(row.docs, len(contexts[-1]))
            trained.append(own < row.trained)
            docs.append(own.astype(np.int32) + np.int32(seen))
            ids.append(np.frombuffer(row.doc_ids, np.int64))
            seen += len(ids[-1])
        self.contexts, trained = np.concatenate(contexts), np.concatenate(trained)
        if docs:
            self.docs, self.doc_ids = np.concatenate(docs), np.concatenate(ids)
            self.parts = np.cumsum([len(part) for part in ids])[:-1]
        self.word_values, word_of = np.unique(np.concatenate(values), return_inverse=True)
        word_of = np.repeat(word_of.astype(np.int32), np.concatenate(runs))
        self.word_counts = np.bincount(word_of[trained], minlength=len(self.word_values))
        # What np.unique does, in half the memory.
        pairs = _pairs(self.contexts, self.word_values[word_of])
        order = np.argsort(pairs, kind="stable").astype(np.int32)
        pairs = pairs[order]
        first = np.concatenate(([True], pairs[1:] != pairs[:-1]))
        self.pair_values, self.pair_first = pairs[first], order[first]
        self.pair_of = np.empty(len(order), np.int32)
        self.pair_of[order] = np.cumsum(first, dtype=np.int32) - 1
        self.pair_counts = np.bincount(self.pair_of[trained], minlength=len(self.pair_values))
        self.pair_word = word_of[self.pair_first]
        #: Pairs that this bucket stands for; one that many buckets hold belongs to one of them.
        self.own_pairs = np.ones(len(self.pair_values), bool)

    def correct_frequent(self, totals: Row, number: int) -> None:
        """Puts in the whole counts of words and pairs that other buckets hold too."""
        for word in totals["frequent"]:
            value = np.int64(word["word"]).view(np.uint64)
            at = np.searchsorted(self.word_values, value)
            if at < len(self.word_values) and self.word_values[at] == value:
                self.word_counts[at] = word["n"]
        for pair in totals["hot"]:
            value = np.int64(pair["pair"]).view(np.uint64)
            at = np.searchsorted(self.pair_values, value)
            if at < len(self.pair_values) and self.pair_values[at] == value:
                self.pair_counts[at] = pair["n"]
                self.own_pairs[at] = pair["bucket"] == number


def _totals_of(frequent: np.ndarray, hot: np.ndarray):
    def totals(rows: pd.DataFrame) -> pd.DataFrame:
        """Training tokens, words, pairs by count, and this bucket's part of what is frequent."""
        bucket = Bucket(rows)
        shared = np.isin(bucket.word_values, frequent)
        spread = np.isin(bucket.pair_values, hot)
        pairs = np.bincount(np.minimum(bucket.pair_counts[~spread], DISCOUNTED + 2),
                            minlength=DISCOUNTED + 3)
        return pd.DataFrame({
            "tokens": [int(bucket.word_counts.sum())],
            "distinct": [int((bucket.word_counts[~shared] > 0).sum())],
            "pairs": [pairs[1:DISCOUNTED + 2].tolist()],
            "frequent": [[{"word": int(w), "n": int(n)} for w, n in zip(
                bucket.word_values[shared].view(np.int64), bucket.word_counts[shared])]],
            "hot": [[{"pair": int(p), "n": int(n), "bucket": int(rows["bucket"].iloc[0])}
                     for p, n in zip(bucket.pair_values[spread].view(np.int64),
                                     bucket.pair_counts[spread])]]})

    return totals


def _summed(parts: DataFrame) -> DataFrame:
    """The totals of all buckets in one row, whatever the number of buckets."""
    words = (parts.select(F.explode("frequent").alias("f")).groupBy("f.word")
             .agg(F.sum("f.n").alias("n"))
             .agg(F.collect_list(F.struct("word", "n")).alias("frequent")))
    hot = (parts.select(F.explode("hot").alias("h")).groupBy("h.pair")
           .agg(F.sum("h.n").alias("n"), F.min("h.bucket").alias("bucket"))
           .agg(F.collect_list(F.struct("pair", "n", "bucket")).alias("hot")))
    pairs = F.array(*[F.sum(F.get("pairs", F.lit(i))) for i in range(DISCOUNTED + 1)])
    sums = parts.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
                     F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct"), pairs.alias("pairs"))
    return sums.crossJoin(words).crossJoin(hot).withColumns({
        "distinct": F.col("distinct") + F.size(F.filter("frequent", lambda f: f["n"] > 0)),
        "pairs": F.transform("pairs", lambda n, i: n + F.size(
            F.filter("hot", lambda h: h["n"] == i + 1)))})


def discounted(counts: np.ndarray, pairs: list[int]) -> np.ndarray:
    """Katz's discounted counts; ``pairs`` has the number of pairs seen once, twice, ...

    Where the numbers of a small corpus give no sensible discount, half a
    count is taken off.
    """
    values = np.arange(DISCOUNTED + 1, dtype=float)
    n = [0, *pairs]
    cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * n[r + 1] / n[r] if n[r] else 0
        value = (turing - r * cut) / (1 - cut) if cut != 1 else 0
        values[r] = value if 0 < value < r else r - 0.5
    return np.where(counts > DISCOUNTED, counts - LEAST_LOSS,
                    values[np.minimum(counts, DISCOUNTED)])


def _with(totals: Row, work: Callable) -> Callable:
    """``work`` as a function of a bucket's rows alone."""
    def worked(rows: pd.DataFrame) -> pd.DataFrame:
        return work(totals, rows)

    return worked


def _known(totals: Row, rows: pd.DataFrame) -> tuple[Bucket, np.ndarray]:
    """The bucket, and the probability of each of its words in the whole corpus."""
    bucket = Bucket(rows)
    bucket.correct_frequent(totals, rows["bucket"].iloc[0])
    return bucket, (bucket.word_counts + 1) / (totals["tokens"] + totals["distinct"] + 1)


def _scores(totals: Row, rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over this bucket's tokens for the documents of each part, without backoff weights.

    A text's contexts are its own tokens, the end standing before the first
    word, so each token divides by its own count instead of its context's.
    """
    bucket, chance = _known(totals, rows)
    # All tokens of a pair have one word and so equal values.
    base, counts = np.log10(chance)[bucket.pair_word], bucket.word_counts[bucket.pair_word]
    pair = np.log10(np.maximum(discounted(bucket.pair_counts, totals["pairs"]), 1e-300))
    score = np.where(bucket.pair_counts > 0, pair, base) - np.log10(np.maximum(counts, 1))
    sums = {"n_tokens": None, "n_known": counts > 0, "base": base, "score": score}
    found = {"part": rows["part"], "doc_ids": rows["doc_ids"]}
    for name, values in sums.items():
        total = np.bincount(bucket.docs, None if values is None else values[bucket.pair_of],
                            len(bucket.doc_ids))
        write = _small if name.startswith("n_") else np.ndarray.tobytes
        found[name] = [write(part) for part in np.split(total, bucket.parts)]
    return pd.DataFrame(found)


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums of all buckets for the documents of one part of the corpus."""
    found = pd.DataFrame({"doc_id": np.frombuffer(b"".join(rows["doc_ids"]), np.int64)})
    for name in ("n_tokens", "n_known"):
        found[name] = np.concatenate([_numbers(data, len(ids) // 8) for data, ids in
                                      zip(rows[name], rows["doc_ids"])]).astype(np.int64)
    for name in ("base", "score"):
        found[name] = np.frombuffer(b"".join(rows[name]))
    return found.groupby("doc_id", as_index=False).sum()


def _missed(totals: Row, rows: pd.DataFrame) -> pd.DataFrame:
    """How often each document needs each context's backoff weight."""
    bucket, _ = _known(totals, rows)
    unseen = bucket.pair_counts[bucket.pair_of] == 0
    return (pd.DataFrame({"context": bucket.contexts[unseen].view(np.int64),
                          "doc_id": bucket.doc_ids[bucket.docs[unseen]]})
            .groupby(["context", "doc_id"], as_index=False).size()
            .rename(columns={"size": "n"}).astype("int64"))


def _contexts(totals: Row, rows: pd.DataFrame) -> pd.DataFrame:
    """What discounts free in each context and what its seen words take of all words' mass."""
    bucket, chance = _known(totals, rows)
    seen = (bucket.pair_counts > 0) & bucket.own_pairs
    counts, first = bucket.pair_counts[seen], bucket.pair_first[seen]
    values, at = np.unique(bucket.contexts[first], return_inverse=True)
    return pd.DataFrame({
        "context": values.view(np.int64),
        "freed": np.bincount(at, counts - discounted(counts, totals["pairs"]), len(values)),
        "taken": np.bincount(at, chance[bucket.pair_word[seen]], len(values))})
