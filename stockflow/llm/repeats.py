"""Long passages that occur more than once in a corpus, found with suffix arrays.

Every window of ``length`` bytes has an anchor: its short gram with the smallest
hash.  Equal windows have equal anchors, so only stretches of windows around equal
anchors need comparing, wherever they lie.

Stretches that are equal as a whole are known by their hash; they repeat from end
to end.  One sample of each different stretch is compared with the others around
the same anchor: an enhanced suffix array over them, scanned with a stack, gives
the tree of intervals with common prefixes.  An interval whose members follow
different bytes is a maximal repeat, with all its members as occurrences.  As each
member is listed under the longest repeat that it begins, and each repeat names the
next shorter one that it begins with, the whole tree takes no more than two rows per
member.  A repeat that outlasts a stretch goes on in the groups of the next anchor.

Around very common anchors there can be more samples than a task can hold.  There
each window is hashed and counted on its own, which marks the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.shared import text_or_empty
from stockflow.llm.words import BASE, LETTERS, mix
from stockflow.session import new_work_dir

#: Bytes of a gram that can be an anchor.
GRAM = 128

#: Bytes that a task compares at a time.
CHUNK = 1 << 21

#: Different stretches around one anchor from which windows are counted one by one.
CROWDED = 2_000

KEY = ["key", "check"]
RUNS = "key long, check long, start int, stop int, anchor long, run long"
REPEATS = "repeat long, stem long, bytes int, key long, check long, start int, stop int"


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also starts elsewhere.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept (binary, the rest of the UTF-8 text).  Elsewhere means any
    other place in any text, the same one included; strings are compared in the texts as
    given.  A null text is empty.  Rows that repeat are texts of their own, so their
    texts go if long enough; doc_id may be null, and other columns are ignored.
    """
    docs = _keyed(docs)
    spans = (find_repeats(docs, length).groupBy(KEY)
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_cut((text.as_py() or "").encode(), spans.as_py() or [])
                     for text, spans in zip(batch.column("text"), batch.column("spans"))]
            columns = [pa.array(x, t) for x, t in zip(zip(*found), (*[pa.int64()] * 3, pa.binary()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(columns or [pa.array([], t) for t in (
                    *[pa.int64()] * 3, pa.binary())])],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(spans, KEY, "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def find_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Occurrences of repeated passages: repeat, stem, bytes (its length), key, check, start, stop.

    ``docs`` has text and the two numbers key and check that tell its rows apart.  Start
    and stop count bytes.  The stem is the longest shorter repeat that this one begins
    with, if any: it occurs wherever this one does.  A stretch that occurs several times
    in full is a repeat with a row per occurrence; in other repeats it is listed once,
    with the sample's place.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeats")
    runs = docs.mapInArrow(_anchored(length), RUNS)
    anchors = (runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("run").alias("low"),
                                          F.max("run").alias("high"))
               .filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")))
    runs.join(anchors, "anchor").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    stretches = (runs.groupBy("anchor", "run", "differ")
                 .agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "stop")).alias("sample")))
    whole = (runs.join(stretches.filter("n > 1").select("anchor", "run"), ["anchor", "run"])
             .select(F.col("run").alias("repeat"), F.lit(None).cast("long").alias("stem"),
                     (F.col("stop") - F.col("start")).alias("bytes"), *KEY, "start", "stop"))

    samples = stretches.filter("differ").select("anchor", "sample.*")
    crowded = samples.groupBy("anchor").count().select("anchor", (F.col("count") > CROWDED).alias("crowded"))
    wanted = (samples.join(crowded, "anchor").groupBy(KEY)
              .agg(F.collect_list(F.struct("anchor", "crowded", "start", "stop")).alias("samples")))
    # The byte before a sample, if there is one, tells where a repeat begins.
    before = F.least("start", F.lit(1))
    (docs.join(wanted, KEY).select(*KEY, F.encode("text", "UTF-8").alias("raw"), F.inline("samples"))
     .select(*KEY, "anchor", "crowded", "start", "stop",
             F.substring("raw", F.col("start") - before + 1, F.col("stop") - F.col("start") + before)
             .alias("raw"))
     .write.option("compression", "zstd").parquet(f"{folder}/samples"))
    samples = spark.read.parquet(f"{folder}/samples")
    partly = (samples.filter("NOT crowded").drop("crowded").repartition("anchor")
              .sortWithinPartitions("anchor").mapInArrow(_compared(length), REPEATS))
    return whole.unionByName(partly).unionByName(_counted(samples.filter("crowded"), length))


def _keyed(docs: DataFrame) -> DataFrame:
    """Two hashes tell rows apart; rows alike in id and text have all their long text repeated."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return docs.withColumns({"key": F.xxhash64("doc_id", "text"), "check": F.xxhash64("text", "doc_id")})


class Hashes:
    """Hashes of any part of some bytes, from running sums."""

    def __init__(self, raw: bytes):
        n = len(raw)
        self.back = _powers(pow(BASE, -1, 1 << 64), n + 1)
        sums = _powers(BASE, n)
        sums *= LETTERS[np.frombuffer(raw, np.uint8)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(sums, out=sums)))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.back[starts])

    def grams(self, size: int) -> np.ndarray:
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[:-size])


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values)


def _anchored(length: int):
    """Turns texts into stretches of windows with one anchor."""
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row, text in enumerate(batch.column("text")):
                raw = text.as_py().encode()
                # Parts of a long text share the bytes that windows need beyond their end.
                for first in range(0, len(raw) - length + 1, CHUNK):
                    held.append((row, first, raw[first:first + CHUNK + length - 1]))
                    size += len(held[-1][2])
                    if size >= CHUNK:
                        yield _stretches(batch, held, length)
                        held, size = [], 0
            if held:
                yield _stretches(batch, held, length)

    return anchored


def _stretches(batch: pa.RecordBatch, parts: list[tuple[int, int, bytes]],
               length: int) -> pa.RecordBatch:
    hashes = Hashes(b"".join([raw for *_, raw in parts]))
    sizes = np.array([len(raw) for *_, raw in parts])
    ends = np.cumsum(sizes)
    grams = hashes.grams(GRAM)
    # The smallest hash wins, then the leftmost place.
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    reach, span = 1, length - GRAM + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[:reach - span], least[span - reach:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    windows = np.ones(len(anchor) + length, bool)
    for end in ends:
        windows[end - length + 1:end] = False
    first = np.flatnonzero(windows[:len(anchor)])
    anchor = anchor[first]
    heads = np.flatnonzero((np.diff(first, prepend=-2) != 1) | (np.diff(anchor, prepend=-1) != 0))
    tails = np.concatenate((heads[1:], [len(first)])) - 1
    starts, stops = first[heads], first[tails] + length
    part = np.searchsorted(ends, starts, side="right")
    shift = np.array([at for _, at, _ in parts]) - (ends - sizes)
    rows = pa.array(np.array([row for row, *_ in parts])[part])
    return pa.RecordBatch.from_arrays(
        [*(batch.column(k).take(rows) for k in KEY),
         *(pa.array((x + shift[part]).astype(np.int32)) for x in (starts, stops)),
         pa.array(grams[anchor[heads]].view(np.int64)),
         pa.array(hashes.of(starts, stops).view(np.int64))],
        names=[*KEY, "start", "stop", "anchor", "run"])


def _compared(length: int):
    """Finds the maximal repeats among samples that come sorted by anchor."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size >= CHUNK and row["anchor"] != last:
                    yield _repeats(held, length)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row["raw"]), row["anchor"]
        if held:
            yield _repeats(held, length)

    return compared


def _repeats(samples: list[dict], length: int) -> pa.RecordBatch:
    raws = [s["raw"] for s in samples]
    names, stems, members, starts, sizes = maximal_repeats(
        raws, [min(s["start"], 1) for s in samples], length)
    first = np.array([s["start"] - min(s["start"], 1) for s in samples], np.int64)[members] + starts
    return pa.RecordBatch.from_arrays(
        [pa.array(names.view(np.int64)), pa.array(stems.view(np.int64), mask=stems == 0),
         pa.array(sizes.astype(np.int32)),
         *(pa.array(np.array([s[k] for s in samples], np.int64)[members]) for k in KEY),
         pa.array(first.astype(np.int32)), pa.array((first + sizes).astype(np.int32))],
        names=["repeat", "stem", "bytes", *KEY, "start", "stop"])


def maximal_repeats(texts: list[bytes], begins: list[int], length: int) -> tuple[np.ndarray, ...]:
    """Occurrences of the maximal repeats of at least ``length`` bytes among ``texts``.

    A repeat may start from ``begins[i]`` on in text i; an earlier byte only shows what it
    follows.  Returns five arrays: hash of the repeat, hash of its stem (0 without one),
    text, start and length.  Each occurrence comes under the longest repeat at its place.
    """
    raw = b"".join(texts)
    hashes, letters = Hashes(raw), np.frombuffer(raw, np.uint8).astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - np.array(begins) - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (ends - sizes + begins)[text] + offset
    # What a suffix follows; the first one of each text counts as different from all.
    left = np.where(offset > 0, letters[start - 1], 256 + text)

    # A repeat starts only where equal windows follow different bytes.
    window = hashes.of(start, start + length)
    order = np.argsort(window, kind="stable")
    window, left_sorted = window[order], left[order]
    heads = np.flatnonzero(np.concatenate(([True], window[1:] != window[:-1]))[:len(window)])
    if not len(heads):
        return window, window, text, start, start
    several = np.minimum.reduceat(left_sorted, heads) != np.maximum.reduceat(left_sorted, heads)
    chosen = order[np.repeat(several, np.diff(np.append(heads, len(order))))].tolist()

    # The suffix array of those places, and the common prefix of each two neighbours.
    stop = ends[text]
    chosen.sort(key=lambda i: raw[start[i]:stop[i]])
    array = np.array(chosen, np.int64)
    start, stop, left, text = start[array], stop[array], left[array], text[array]
    room = np.minimum(stop[1:] - start[1:], stop[:-1] - start[:-1])
    common = np.zeros(len(room), np.int64)
    for step in 1 << np.arange(int(room.max(initial=0)).bit_length())[::-1]:
        more = np.minimum(common + step, room)
        equal = hashes.of(start[1:], start[1:] + more) == hashes.of(start[:-1], start[:-1] + more)
        common = np.where(equal, more, common)
    changes = np.concatenate(([0], np.cumsum(left[1:] != left[:-1])))

    found = [x for x in intervals(common.tolist(), length) if changes[x[1]] > changes[x[0]]]
    # Long repeats close before the shorter ones around them, so they overwrite them here.
    longest, stem = np.full(len(array), -1), np.full(len(found) + 1, -1)
    for i in range(len(found) - 1, -1, -1):
        low, high, _ = found[i]
        stem[i] = longest[low]
        longest[low:high + 1] = i
    member = np.flatnonzero(longest >= 0)
    repeat = longest[member]
    # Repeats whose members all begin longer ones are listed once, with the first member.
    hidden = np.setdiff1d(np.arange(len(found)), repeat)
    low, _, size = np.array(found, np.int64).reshape(-1, 3).T
    repeat, member = np.concatenate((repeat, hidden)), np.concatenate((member, low[hidden]))
    names = np.append(hashes.of(start[low], start[low] + size), np.uint64(0))
    return (names[repeat], names[stem[repeat]], text[member],
            (start - (ends - sizes)[text])[member], size[repeat])


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals of a suffix array with a common prefix of ``least`` or more: first, last, prefix.

    ``common[i]`` is the common prefix of the suffixes i and i + 1.  The stack holds the
    intervals still open, each longer in prefix than the one below it.
    """
    stack: list[tuple[int, int]] = []
    for i, size in enumerate([*common, 0]):
        low = i
        while stack and stack[-1][1] > size:
            low, prefix = stack.pop()
            yield low, i, prefix
        if size >= least and (not stack or stack[-1][1] < size):
            stack.append((low, size))


def _counted(samples: DataFrame, length: int) -> DataFrame:
    """Windows of the samples that occur in several of them, one repeat each."""
    before = F.least("start", F.lit(1))
    places = samples.select(*KEY, "start", "raw", before.alias("before"), F.explode(
        F.sequence(F.lit(0), F.col("stop") - F.col("start") - length)).alias("offset"))
    window = F.substring("raw", F.col("before") + F.col("offset") + 1, F.lit(length))
    places = places.select(*KEY, (F.col("start") + F.col("offset")).alias("start"),
                           F.xxhash64(window).alias("repeat"), F.crc32(window).alias("more"))
    names = ["repeat", "more"]
    common = places.groupBy(names).count().filter("count > 1").select(names)
    return places.join(common, names).select(
        "repeat", F.lit(None).cast("long").alias("stem"), F.lit(length).alias("bytes"), *KEY, "start", (F.col("start") + length).alias("stop"))


def _cut(raw: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    """Length, removed bytes, removed runs and what is left."""
    kept, runs, end = [], 0, 0
    at = None
    for span in sorted((s["start"], s["stop"]) for s in spans):
        if at is None or span[0] > end:
            kept.append(raw[end:span[0]])
            runs, at = runs + 1, span[0]
        end = max(end, span[1])
    left = b"".join([*kept, raw[end:]])
    return len(raw), len(raw) - len(left), runs, left
