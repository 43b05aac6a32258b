"""Every stage of the corpus pipeline on documents with missing values, repeats and extra columns."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stockflow.llm.jobs import END_ID, VOCABULARY

COLUMNS = "doc_id long, text string, source string, lang string, score double, component_id string"
LONG = 1 << 60


@pytest.fixture(scope="module")
def rows():
    """Made-up documents of two languages, with columns named like those the operators add."""
    rng = random.Random(11)
    words = {lang: ["".join(rng.choices(letters, k=7)) for _ in range(200)]
             for lang, letters in (("xx", "abcdefghij"), ("yy", "klmnopqrst"))}
    texts = [(" ".join(rng.choices(words[lang], k=80)), lang) for lang in ("xx", "yy") for _ in range(30)]
    found = [(LONG + i, text, rng.choice(["web", "books", None]), lang, i / 7, f"own-{i}")
             for i, (text, lang) in enumerate(texts)]
    copies = [(LONG + 100 + i, *found[i][1:4], None, None) for i in range(5)]
    near = [(LONG + 200 + i, f"{found[i][1]} {words['xx'][i]}", *found[i][2:]) for i in range(10, 13)]
    odd = [(LONG + 300, None, "web", "xx", 1.0, "a"), (LONG + 301, "", "web", None, 2.0, "b"),
           (LONG + 302, "12 !?", None, None, 3.0, "c"), (None, texts[20][0] + " tail", "web", None, 4.0, "d")]
    return found + copies + near + odd + [found[40]]


def _after(spark, rows, stage):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(4)
    kept = stage(spark, docs, "")
    assert kept.schema == docs.schema
    return Counter(map(tuple, kept.collect()))


def test_language_stage_drops_texts_without_letters(spark, rows):
    kept = _after(spark, rows, corpus_pipeline.keep_known_languages)
    assert kept == Counter(r for r in rows if r[1] and any(map(str.isalpha, r[1])))


def test_exact_stage_keeps_one_of_equal_texts(spark, rows):
    last = defaultdict(int)
    for doc_id, text, *_ in rows:
        last[text or ""] = max(last[text or ""], doc_id or 0)
    kept = _after(spark, rows, corpus_pipeline.drop_exact_duplicates)
    assert kept == Counter(r for r in rows if r[0] in (None, last[r[1] or ""]))


def test_near_stage_keeps_one_of_each_group(spark, rows):
    rows = [r for r in rows if r[1]]
    kept = _after(spark, rows, corpus_pipeline.drop_near_duplicates)
    assert kept == Counter(r for r in rows if r[0] is None or not LONG + 100 <= r[0] < LONG + 300)


def test_mix_stage_takes_documents_without_an_id(spark, rows):
    sizes = {r[0]: len((r[1] or "").split()) for r in rows}
    kept = _after(spark, rows, corpus_pipeline.mix_sources)
    assert set(kept) <= {r for r in rows if sizes[r[0]]} and None in {r[0] for r in kept}
    assert max(n for r, n in kept.items() if r[0] != rows[40][0]) <= 3
    total, taken = sum(len((r[1] or "").split()) for r in rows), sum(sizes[r[0]] * n for r, n in kept.items())
    assert 0.9 * total < taken < 1.1 * total


def test_pack_stage_keeps_every_token(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(2)
    found = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        found[r.doc_id].extend(np.frombuffer(r.ids, "<u4").tolist())
    encoder, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), defaultdict(list)
    for doc_id, text, *_ in rows:
        expected[doc_id] += [*encoder.encode(text or "", add_special_tokens=False).ids, END_ID]
    assert {k: Counter(v) for k, v in found.items()} == {k: Counter(v) for k, v in expected.items()}


def test_all_stages_in_order(spark, rows, tmp_path):
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert None in ids and ids <= {r[0] for r in rows} - {LONG + i for i in (0, 300, 301, 302)}
    windows = defaultdict(int)
    for r in packed:
        windows[r.sequence_id] += r.length
    assert max(windows.values()) <= 2048


def test_empty_documents_pass_through(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
