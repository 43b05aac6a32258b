"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both tokenizers cut a text into byte ranges.  All ranges, sorted by their start
with ``lexsort``, coalesce into groups: a new group begins where a start reaches
the running maximum of the ends before it, so both tokenizers cut there.  Every
token of one side is linked to every token of the other in its group.

How often two token ids are linked is counted over the whole corpus.  Documents
are worked on in blocks: a block sends each of its different links once, whatever
the number of its documents that hold it, and gets the corpus-wide counts of its
own links back.  So a link that all documents share costs one row per block, and
no task ever holds the counts of the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.session import new_work_dir

#: Characters of text in a block; a longer text is a block of its own.
BLOCK = 1 << 21

#: A space and what follows up to the next space that comes after a letter or mark.  Neither
#: tokenizer has a token across such a place, so each stretch is cut and aligned on its own.
STRETCH = re.compile(r" (?:[^ ]+|(?<=\s) | \Z)*")

#: Characters of different stretches after which a worker starts to collect them anew.
MOST_KEPT = 4_000_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]

LINKED = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS),
                    ("groups", pa.string()), ("block", pa.int64()), ("links", pa.binary()),
                    ("pairs", pa.list_(pa.int64())), ("pair_docs", pa.list_(pa.int32()))])
LINKED_SQL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "block long, links binary, pairs array<long>, pair_docs array<int>")
ALIGNED_SQL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
               "count_sum long, groups_sha256 string")


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How a byte-level tokenizer (A) and a piece tokenizer (B) cut each text alike.

    Returns one row per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups,
    n_links (linked token occurrences), n_best (links whose pair of ids is linked
    in as many documents as any pair of that A id), count_sum (those numbers of
    documents over all links) and groups_sha256: the SHA-256 of all groups as
    ``a1,a2|b1;a3|b2`` with the ids in text order.

    A null or empty text, and one that either tokenizer does not give back byte by
    byte, has no tokens: zeros and an empty groups_sha256.  Rows that repeat count
    as documents of their own, doc_id may be null, and other columns are ignored.
    Both files must be readable under the same path on every executor.
    """
    spark = docs.sparkSession

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _stretches(byte_level_file, piece_file)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _blocks(texts):
                yield _linked(batch.column("doc_id")[part], texts[part], block, known)
                block += 1

    path = f"{new_work_dir(spark, 'alignment')}/linked"
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(link, LINKED_SQL)
     .write.option("compression", "zstd").parquet(path))
    linked = spark.read.parquet(path)

    sent = linked.filter("pairs IS NOT NULL").select(
        "block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "sent")).select(
        "block", "place", F.col("sent.pairs").alias("pair"), F.col("sent.pair_docs").alias("docs"))
    counts = sent.groupBy("pair").agg(F.sum("docs").alias("docs"))
    first = F.shiftright("pair", 32).alias("first")
    # One row per id of the first vocabulary.
    best = counts.groupBy(first).agg(F.max("docs").alias("most"))
    ranked = (counts.withColumn("first", F.shiftright("pair", 32)).join(F.broadcast(best), "first")
              .select("pair", F.when(F.col("docs") == F.col("most"), F.col("docs"))
                      .otherwise(-F.col("docs")).alias("signed")))
    answers = (sent.select(F.col("block").alias("asked_by"), "place", "pair")
               .join(ranked, "pair").drop("pair"))
    return (linked.drop("pairs", "pair_docs").groupBy("block")
            .cogroup(answers.groupBy("asked_by")).applyInArrow(_counted, ALIGNED_SQL))


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        more = len(text or "")
        if i > start and size + more > BLOCK:
            yield slice(start, i)
            start, size = i, 0
        size += more
    if texts:
        yield slice(start, len(texts))


class Cutter:
    """A tokenizer as token ids of many texts and the bytes that each id stands for."""

    def __init__(self, pieces: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.pieces = pieces
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.encode = encode

    def keeps(self, ids: list[int], raw: bytes) -> bool:
        return b"".join([self.pieces[i] for i in ids]) == raw


def byte_level_cutter(path: str) -> Cutter:
    """Byte-level entries spell each byte as a letter: printable ones as themselves."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    pieces = [bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else e.encode()
              for e in entries]
    return Cutter(pieces, lambda texts: [tokenizer.encode(t, add_special_tokens=False).ids
                                         for t in texts])


def piece_cutter(path: str) -> Cutter:
    """Pieces spell a space as U+2581 and single bytes as <0x00> to <0xFF>."""
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError(f"{path} has pieces that reach over a space into the next word")
    pieces = [bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    return Cutter(pieces, lambda texts: model.encode([t[1:] for t in texts], num_threads=1))


class Stretches:
    """Stretches of text that a worker has aligned, each numbered and aligned once.

    The arrays have an item per stretch; ``usable`` is false where a tokenizer
    changes its bytes.  ``n_pairs`` of the links in ``pair`` and ``times`` are its own.
    """

    def __init__(self, a: Cutter, b: Cutter):
        self.a, self.b = a, b
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.letters = 0
        self.groups: list[str] = []
        self.columns = {c: np.empty(0, np.int64)
                        for c in (*COUNTS, "usable", "n_pairs", "pair", "times")}

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's stretches; new ones are aligned first."""
        if self.letters > MOST_KEPT:
            self.clear()
        number, known = self.number, len(self.number)
        found = [np.array([number.setdefault(s, len(number)) for s in STRETCH.findall(f" {text}")])
                 for text in texts]
        if len(number) > known:
            self._add(list(islice(number, known, None)))
        return found

    def _add(self, stretches: list[str]) -> None:
        self.letters += sum(map(len, stretches))
        ids_a, ids_b = self.a.encode(stretches), self.b.encode(stretches)
        usable = np.array([self.a.keeps(x, raw := s.encode()) and self.b.keeps(y, raw)
                           for s, x, y in zip(stretches, ids_a, ids_b)])
        rows = np.flatnonzero(usable)
        new = {c: np.zeros(len(stretches), np.int64) for c in (*COUNTS, "n_pairs")}
        new |= {"usable": usable.astype(np.int64), "pair": rows[:0], "times": rows[:0]}
        groups = [""] * len(stretches)
        if len(rows):
            found = align([ids_a[i] for i in rows], [ids_b[i] for i in rows],
                          self.a.lengths, self.b.lengths)
            for c in (*COUNTS, "n_pairs"):
                new[c][rows] = found[c]
            new |= {c: found[c] for c in ("pair", "times")}
            for i, text in zip(rows, found["groups"]):
                groups[i] = text
        self.groups += groups
        self.columns = {c: np.concatenate((old, new[c])) for c, old in self.columns.items()}


@lru_cache(maxsize=1)
def _stretches(byte_level_file: str, piece_file: str) -> Stretches:
    return Stretches(byte_level_cutter(byte_level_file), piece_cutter(piece_file))


def _linked(doc_ids: pa.Array, texts: list[str | None], block: int,
            known: Stretches) -> pa.RecordBatch:
    """A block's documents; the first row also has the block's different links."""
    rows = [i for i, text in enumerate(texts) if text]
    parts = known.numbers([texts[i] for i in rows])
    whole = [bool(known.columns["usable"][p].all()) for p in parts]
    rows, parts = ([x for x, w in zip(xs, whole) if w] for xs in (rows, parts))

    counts = {c: np.zeros(len(texts), np.int64) for c in COUNTS}
    groups, links = [""] * len(texts), [b""] * len(texts)
    pairs = pair_docs = np.empty(0, np.int64)
    if rows:
        flat, sizes = np.concatenate(parts), [len(p) for p in parts]
        for c in COUNTS:
            counts[c][rows] = np.add.reduceat(known.columns[c][flat], np.cumsum(sizes) - sizes)
        pairs, text_of, places, times = _text_links(np.repeat(np.arange(len(rows)), sizes), flat,
                                                    known.columns)
        pair_docs = np.bincount(places, minlength=len(pairs))
        edges = np.searchsorted(text_of, np.arange(len(rows) + 1))
        for i, part, start, stop in zip(rows, parts, edges[:-1], edges[1:]):
            text = ";".join([known.groups[k] for k in part.tolist()])
            groups[i] = hashlib.sha256(text.encode()).hexdigest()
            links[i] = _pack(places[start:stop], times[start:stop])

    rest = [None] * (len(texts) - 1)
    return pa.RecordBatch.from_arrays(
        [doc_ids, *(pa.array(counts[c]) for c in COUNTS), pa.array(groups, pa.string()),
         pa.array([block] * len(texts), pa.int64()), pa.array(links, pa.binary()),
         pa.array([pairs, *rest], LINKED.field("pairs").type),
         pa.array([pair_docs, *rest], LINKED.field("pair_docs").type)], schema=LINKED)


def align(ids_a: list[list[int]], ids_b: list[list[int]], lengths_a: np.ndarray,
          lengths_b: np.ndarray) -> dict:
    """Groups and links of many stretches of text, given both lists of token ids of each.

    ``groups`` spells each stretch's groups as a1,a2|b1;a3|b2.  ``pair`` lists the links of
    one stretch after the other, ``n_pairs`` of each: A id * 2**32 + B id, ``times`` times.
    A pair may be listed again for another group.
    """
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
    ends = np.concatenate((np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])))
    starts = ends - np.concatenate((lengths_a[a], lengths_b[b]))
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.concatenate(([True], starts[order][1:] >= reach[:-1]))
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    group_a, group_b = group[:len(a)], group[len(a):]
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    owner = np.repeat(np.arange(len(n_a)), n_a)[np.cumsum(in_a) - 1]
    n_groups = np.bincount(owner, minlength=len(n_a))
    n_links = np.add.reduceat(in_a * in_b, np.cumsum(n_groups) - n_groups)
    groups = _spelled(a, b, group_a, group_b, in_a, in_b, n_a + n_b)

    # Equal ids of one group are linked alike, so each is linked once, with its count.
    group_a, a, times_a = _folded(group_a, a)
    group_b, b, times_b = _folded(group_b, b)
    left, right = _expanded(group_a, np.bincount(group_b))
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": groups,
            "n_pairs": np.bincount(owner[group_a[left]], minlength=len(n_a)),
            "pair": a[left] << 32 | b[right], "times": times_a[left] * times_b[right]}


def _folded(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _expanded(chosen: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every member of each chosen group: position in ``chosen``, number of the member.

    The members of groups 0, 1, ... are numbered on end, ``sizes`` to each.
    """
    repeats, first = sizes[chosen], (np.cumsum(sizes) - sizes)[chosen]
    left = np.repeat(np.arange(len(chosen)), repeats)
    return left, np.arange(len(left)) + np.repeat(first - np.cumsum(repeats) + repeats, repeats)


def _text_links(text_of: np.ndarray, stretches: np.ndarray,
                columns: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """The different pairs, and for each text's different links: text, number of the pair, times."""
    n = len(columns["n_pairs"])
    keys, repeats = np.unique(text_of * n + stretches, return_counts=True)
    texts, stretches = np.divmod(keys, n)
    left, link = _expanded(stretches, columns["n_pairs"])
    pairs, place = np.unique(columns["pair"][link], return_inverse=True)
    keys = texts[left] * len(pairs) + place
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], (repeats[left] * columns["times"][link])[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    return pairs, *np.divmod(keys[heads], len(pairs)), np.add.reduceat(times, heads)


def _pack(places: np.ndarray, times: np.ndarray) -> bytes:
    """Steps between sorted places, then times, with equal bytes of the numbers side by side."""
    numbers = np.concatenate((np.diff(places, prepend=0), times)).astype("<u4")
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]
    steps, times = np.split(numbers.astype(np.int64), 2)
    return np.cumsum(steps), times


def _spelled(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
             in_a: np.ndarray, in_b: np.ndarray, sizes: np.ndarray) -> list[str]:
    """Each stretch's groups as text: ids in order, A's before B's."""
    marks = np.concatenate((np.where(np.diff(group_a, prepend=-1) > 0, 1, 0),
                            np.where(np.diff(group_b, prepend=-1) > 0, 2, 0)))
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = np.arange(len(a))
    order[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = np.arange(len(b)) + len(a)
    words = [f"{',;|'[mark]}{token}" for mark, token in
             zip(marks[order].tolist(), np.concatenate((a, b))[order].tolist())]
    edges = np.concatenate(([0], np.cumsum(sizes))).tolist()
    return ["".join(words[i:j])[1:] for i, j in zip(edges[:-1], edges[1:])]


def _counted(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Adds up the corpus-wide counts of each document's links; negative ones are not the best."""
    signed = np.zeros(answers.num_rows, np.int64)
    signed[answers["place"].to_numpy()] = answers["signed"].to_numpy()
    sums, best = [], []
    for packed in docs["links"].to_pylist():
        places, times = _unpack(packed)
        counts = signed[places]
        sums.append(int((np.abs(counts) * times).sum()))
        best.append(int(times[counts > 0].sum()))
    return pa.table([*(docs[c] for c in ("doc_id", *COUNTS)), pa.array(best, pa.int64()),
                     pa.array(sums, pa.int64()), docs["groups"]],
                    names=["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])
