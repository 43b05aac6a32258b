"""Exact and near duplicates against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from stockflow.llm import simhash
from stockflow.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, digest string"


def _texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = ["of", "The", "rain", "Über", "dog", "x1", "näh", "run", "tea", "sun", "ox", "elm"]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "one", 5: "ONE", 6: None}
    base = [rng.choice(words) for _ in range(120)]
    for i in range(10, 40):
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts[i] = " ".join(copy)
    for i in range(40, 60):
        texts[i] = " ".join(rng.choice(words) for _ in range(rng.randrange(1, 60)))
    texts[60] = texts[61] = "long " * 60_000
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clashing column") for i, t in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, text in _texts().items():
        groups[text or ""].append(i)
    for every in (True, False):
        got = {r.doc_id: r for r in exact_duplicates(docs, every_digest=every).collect()}
        assert len(got) == len(_texts())
        for text, ids in groups.items():
            for i in ids:
                assert (got[i].keep_id, got[i].group_size, got[i].kept) == (
                    max(ids), len(ids), i == max(ids))
                if every or len(ids) > 1:
                    assert got[i].digest == hashlib.sha256(text.encode()).hexdigest()


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 2])
def test_near_groups(docs, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    prints = {i: _fingerprint(t) for i, t in _texts().items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4 and group[j] < group[i]:
                    group[i], changed = group[j], True
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id)
           for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 10


def test_links_across_both_halves(spark):
    """Chains of fingerprints four bits apart, the bits spread over the halves in every way."""
    value, chain = 0x0123456789ABCDEF, []
    for bits in ((0, 1, 2, 3), (4, 40, 41, 42), (5, 6, 43, 44), (45, 46, 47, 63), (7, 8, 9, 48)):
        chain.append(value)
        value ^= sum(1 << b for b in bits)
    chain.append(value)
    far = value ^ 0b11111 << 20
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in (*chain, far)]
    links = simhash._links(spark.createDataFrame(signed, "fingerprint long"))
    found = simhash.connected_components(links).groupBy("component").count().collect()
    assert [r["count"] for r in found] == [len(chain)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
