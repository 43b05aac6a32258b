"""Token alignment, ranked search and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm import alignment, jobs, ranking, repeats

SCHEMA = "doc_id long, text string, score double, rank string"

#: Stretches of text that tokenizers cut in different ways; all made up for these tests.
ODD = ["the", " rain", "  ", " don't", "\n", "\n\n ", "\t", "1234", "é", "日本語", "😀", "=====", " ",
       "<|endoftext|>", "<s>", "▁", ".", " A", "　", "ﬁ", "́", "Re.", "x" * 40]


def _write(spark, folder, rows, schema=SCHEMA, name="documents"):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _texts(rng: random.Random) -> list[tuple[int | None, str | None]]:
    texts = [None, "", " ", "a", "A", *("".join(rng.choices(ODD, k=rng.randrange(1, 30)))
                                        for _ in range(60))]
    texts += ["the rain the rain"] * 5 + ["long " * 3_000]
    rows = [(i * (1 << 55) // 16, text) for i, text in enumerate(texts)]
    return [*rows, (None, "the rain"), (None, "the rain"), rows[-2]]


def _spelled(path: str) -> tuple[Tokenizer, list[bytes]]:
    """The tokenizer and the bytes of each entry, by the usual byte-to-letter table."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    letters, spare = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            letters[chr(b)] = b
        else:
            letters[chr(spare)], spare = b, spare + 1
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return tokenizer, [bytes(letters.get(c, 0) for c in name) for name in names]


def _groups(text: str | None, tokenizer, entries, model) -> list[tuple[list[int], list[int]]]:
    """Token ids between the byte offsets where tokens of both sides end."""
    if not text:
        return []
    a = tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b = model.encode(text)
    names = [model.id_to_piece(i) for i in b]
    bytes_b = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else
               n.replace("▁", " ").encode() for n in names]
    if not b"".join(entries[i] for i in a) == b"".join(bytes_b) == f" {text}".encode():
        return []
    ends, place = [], 0
    for i in a:
        place += len(entries[i])
        ends.append(place)
    ends_b, place = [], 0
    for piece in bytes_b:
        place += len(piece)
        ends_b.append(place)
    both = sorted({*ends} & {*ends_b})
    return [([i for i, e in zip(a, ends) if low < e <= high],
             [i for i, e in zip(b, ends_b) if low < e <= high])
            for low, high in zip([0, *both], both)]


@pytest.mark.parametrize("block", [alignment.BLOCK, 50])
def test_aligned_tokens(spark, tmp_path, monkeypatch, block):
    folder = os.environ["TOKENIZER_DIR"]
    rows = _texts(random.Random(4))
    tables = _write(spark, tmp_path, [(i, t, 0.5, "clash") for i, t in rows])
    tokenizer, entries = _spelled(f"{folder}/{jobs.BYTE_LEVEL_VOCABULARY}")
    model = SentencePieceProcessor(model_file=f"{folder}/{jobs.PIECE_VOCABULARY}")
    groups = [_groups(t, tokenizer, entries, model) for _, t in rows]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for held in links for pair in held)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    expected = []
    for (i, _), g, held in zip(rows, groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g),
                         held.total(), sum(n for p, n in held.items() if counts[p] == best[p[0]]),
                         sum(n * counts[p] for p, n in held.items()),
                         hashlib.sha256(text.encode()).hexdigest() if g else ""))
    assert any(g for g in groups) and any(t and not g for (_, t), g in zip(rows, groups))

    if block != alignment.BLOCK:
        known = alignment._stretches(*(f"{folder}/{n}" for n in (
            jobs.BYTE_LEVEL_VOCABULARY, jobs.PIECE_VOCABULARY)))
        monkeypatch.setattr(alignment, "BLOCK", block)
        parts = list(alignment._blocks([t for _, t in rows]))
        assert [i for p in parts for i in range(p.start, p.stop)] == list(range(len(rows)))
        assert len(parts) > 10 and known.a.pieces == entries
        return
    got = [tuple(r) for r in jobs.aligned_tokens(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_links_within_one_group():
    """Tokens that share no end before the last link each to each, repeats counted."""
    found = alignment.align([[3, 3, 2], [1]], [[2, 2, 4], [1]], *[np.arange(10)] * 2)
    assert found["groups"] == ["3,3,2|2,2,4", "1|1"]
    assert found["n_links"].tolist() == [9, 1] and found["n_groups"].tolist() == [1, 1]
    links = dict(zip(found["pair"].tolist(), found["times"].tolist()))
    assert links == {3 << 32 | 2: 4, 3 << 32 | 4: 2, 2 << 32 | 2: 2, 2 << 32 | 4: 1, 1 << 32 | 1: 1}


def _ranked(docs, items, k):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(c.lower() if c.isascii() else c for c in t) for t in found]

    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(t for _, bag in bags for t in bag)
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if bag[t])
            if score > 0:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("item_chars", [ranking.ITEM_CHARS, 40])
def test_ranked_documents(spark, tmp_path, monkeypatch, item_chars):
    monkeypatch.setattr(ranking, "ITEM_CHARS", item_chars)
    monkeypatch.setattr(ranking, "CELLS", 64)
    rng = random.Random(8)
    words = ["of", "The", "rain", "Über", "über", "dog", "x1", "näh", "tea\x7f", "sun_ox", "日本", "K"]
    docs = [(0, None), (1, ""), (2, "-- !"), (3, "rain " * 50_000), *((i, "rain, rain dog") for i in range(10, 60))]
    docs += [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(60, 200)]
    items = [(5, "the rain, THE dog"), (6, None), (7, "unknown"), (8, "Über sun-ox Über"), (9, "rain dog k x1")]
    tables = _write(spark, tmp_path, [(i, t, 0.5, "clash") for i, t in docs])
    _write(spark, tmp_path, [(i, t, 0.1) for i, t in items], "item_id long, text string, score double",
           "benchmark")
    got = sorted(tuple(r) for r in jobs.ranked_documents(spark, tables).collect())
    assert got == sorted(_ranked(docs, items, 20)) and len(got) > 40


def _without_repeats(texts: list[str | None], length: int):
    raw = [(t or "").encode() for t in texts]
    places = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    for r in raw:
        covered = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if places[r[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        spans = len(re.findall(b"\1+", covered))
        yield len(r), sum(covered), spans, bytes(b for b, c in zip(r, covered) if not c)


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3])
def test_texts_without_repeats(spark, tmp_path, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "CHUNK", 3_000)
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passages = [prose(n) for n in (395, 400, 401, 700, 2_500)]
    texts = [None, "", "short", prose(399), prose(400), "x" * 1_500, prose(5_000)]
    texts += [prose(rng.randrange(300)) + rng.choice(passages) + prose(rng.randrange(300))
              for _ in range(25)]
    texts += [texts[8], texts[8], passages[4][:900] + "é" + passages[4][901:]]
    texts.append(passages[3] + prose(50) + passages[3])
    rows = [(i, t, 0.5, "clash") for i, t in enumerate(texts)] + [(None, "null ids " * 60, 0.5, "")]
    rows.append(rows[10])
    tables = _write(spark, tmp_path, rows)
    expected = [(r[0], *found) for r, found in zip(rows, _without_repeats([r[1] for r in rows], 400))]
    got = [tuple(r) for r in jobs.texts_without_repeats(spark, tables).collect()]
    expected = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in expected]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_maximal_repeats_list_all_occurrences():
    texts = [b"-abcdefgh1", b"+abcdefgh2", b"*abcdefXY", b"abcdef"]
    rows = list(zip(*(x.tolist() for x in repeats.maximal_repeats(texts, [0, 0, 0, 0], 5))))
    stems = {name: stem for name, stem, *_ in rows}
    found = defaultdict(set)
    for name, _, text, start, _ in rows:
        while name:
            found[name].add((text, start))
            name = stems[name]
    assert sorted(map(sorted, found.values())) == [
        [(0, 1), (1, 1)], [(0, 1), (1, 1), (2, 1), (3, 0)]]
    assert sorted(row[-1] for row in rows) == [6, 6, 8, 8]


@pytest.mark.parametrize("seed", range(20))
def test_maximal_repeats_cover_every_equal_window(seed):
    rng, length = random.Random(seed), 8
    base = bytes(rng.choices(b"abc", k=60))
    texts = [bytes(rng.choices(b"abc", k=rng.randrange(9))) + base[i:i + rng.randrange(1, 40)]
             + bytes(rng.choices(b"abc", k=rng.randrange(9))) for i in rng.choices(range(40), k=7)]
    begins = [rng.randrange(2) for _ in texts]
    places = defaultdict(set)
    for i, text in enumerate(texts):
        for start in range(begins[i], len(text) - length + 1):
            places[text[start:start + length]].add((i, start))
    expected = {(i, start + k) for held in places.values() if len(held) > 1
                for i, start in held for k in range(length)}
    _, _, text, start, size = repeats.maximal_repeats(texts, begins, length)
    assert {(i, p) for i, s, n in zip(text, start, size) for p in range(s, s + n)} == expected


def test_empty_tables(spark, tmp_path):
    tables = _write(spark, tmp_path, [])
    _write(spark, tmp_path, [], "item_id long, text string", "benchmark")
    for job in (jobs.aligned_tokens, jobs.ranked_documents, jobs.texts_without_repeats):
        assert job(spark, tables).count() == 0
