"""Store linkage, linked groups and column dependencies against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from stockflow import jobs
from stockflow.operators.groups import linked_groups
from stockflow.plans import dependencies, linkage
from stockflow.plans.linkage import link_store_records

REGISTRATION = "registration_id string, store_name string, address string, city string, size int"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def _plain(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def _linked(rows) -> dict[str, tuple[str, int]]:
    """Groups by comparing every two texts of a city and its digits."""
    texts, group = defaultdict(set), {}
    for i, name, address, city, *_ in rows:
        if i is not None:
            group.setdefault(i, i)
            if None not in (name, address, city):
                text = _plain(f"{name} {address}")
                texts[_plain(city), re.sub(r"\D", "", text)].add((i, text))
    links = [(i, j) for held in texts.values() for (i, a), (j, b) in combinations(held, 2)
             if abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            if group[i] != low or group[j] != low:
                group[i] = group[j] = low
                changed = True
    sizes = Counter(group.values())
    return {i: (g, sizes[g]) for i, g in group.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_linkage_of_the_feed(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/raw_registrations.parquet").collect()]
    expected = _linked(rows)
    got = jobs.store_record_linkage(spark, tables).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == expected and len(got) == len(expected)
    assert folder == "odd" or any(n > 1 for _, n in expected.values())


def test_store_linkage_finds_every_close_text(spark):
    """Names and streets made up for this test, with up to three typing errors each."""
    rng = random.Random(2)
    rows = [(None, "Ana", "1 Rizal St.", "Tala", 0), ("N1", None, "1 Rizal St.", "Tala", 0),
            ("N1", "Ana", "1 Rizal St.", "Tala", 0), ("N2", "ANA!", "1, Rizal st", "tala", 0),
            ("N3", "Ana", "2 Rizal St.", "Tala", 0), ("E1", "", "", "", 0), ("E2", "a", "", "", 0)]
    for n in range(300):
        text = list(rng.choice(["Bañeka 12 Sari Store", "Muno 7 St", "ab", "Muna 7 Store"]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["", "x", "ñ", "e"])
        name, _, address = "".join(text).partition(" ")
        rows.append((f"R{n % 280}", name, address, rng.choice(["Tala", "TALA "]), 0))
    df = spark.createDataFrame(rows, REGISTRATION).repartition(4)
    got = {r[0]: (r[1], r[2]) for r in link_store_records(df).collect()}
    assert got == _linked(rows)


def test_few_places_find_every_close_pair(spark):
    """All texts of up to seven letters a and b, each looked for in twelve places at most."""
    assert [len(linkage._places(longer)) for longer in range(3)] == [5, 4, 3]
    texts = ["".join(t) for n in range(1, 8) for t in product("ab", repeat=n)]
    df = spark.createDataFrame([(t, "x", t) for t in texts], "first string, city string, text string")
    got = {tuple(sorted(r)) for r in linkage.close_texts(df).collect()}
    assert got == {tuple(sorted(p)) for p in combinations(texts, 2) if _edits(*p) <= 2}


def test_groups_of_long_chains(spark):
    chain = [(f"{i:03}", f"{i + 1:03}") for i in range(100)] + [("x", "y"), ("y", "x"), ("z", "z"), ("z", None)]
    random.Random(1).shuffle(chain)
    groups = {r.node: r.label for r in linked_groups(spark.createDataFrame(chain, "a string, b string")).collect()}
    assert groups == {f"{i:03}": "000" for i in range(101)} | {"x": "x", "y": "x", "z": "z"}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def _dependencies(rows: list[tuple], columns: list[str]) -> set[tuple[str, str, int]]:
    found = {}
    for n in (1, 2):
        for det in combinations(sorted(columns), n):
            groups = defaultdict(list)
            for row in rows:
                named = dict(zip(columns, row))
                key = tuple(named[c] for c in det)
                if None not in key:
                    groups[key].append(named)
            repeated = sum(len(g) for g in groups.values() if len(g) > 1)
            for c in columns:
                if c in det or len({row[columns.index(c)] for row in rows}) < 2:
                    continue
                if n == 2 and any((d, c) in found for d in det):
                    continue
                if all(len({r[c] for r in g}) == 1 for g in groups.values()):
                    found[",".join(det), c] = repeated
    return {(d, c, n) for (d, c), n in found.items()}


@pytest.mark.parametrize("first_look", [dependencies.FIRST_LOOK, 20])
def test_dependencies_of_small_tables(spark, monkeypatch, first_look):
    monkeypatch.setattr(dependencies, "FIRST_LOOK", first_look)
    rng, columns = random.Random(3), ["d", "a", "c", "b", "e"]
    rows = []
    for _ in range(150):
        a, b = rng.choice(["1", "2", "3", None]), rng.choice(["x", "y", None])
        rows.append((f"{a}{b}", a, {"1": "p", "2": "p"}.get(a), b, "same"))
    rows += rows[:5]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    got = {tuple(r)[1:] for r in dependencies.column_dependencies(df, "t").collect()}
    assert got == _dependencies(rows, columns) and got
    assert dependencies.column_dependencies(df.limit(0), "t").count() == 0


def test_dependencies_of_the_feeds(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = defaultdict(set)
    for name, *rest in jobs.column_dependencies(spark, tables).collect():
        got[name].add(tuple(rest))
    for name in ("orders", "deliveries", "inventory", "products", "stores"):
        df = spark.read.parquet(f"{tables}/raw_{name}.parquet").drop("landing_path", "landed_at")
        assert got[name] == _dependencies([tuple(r) for r in df.collect()], df.columns), name


def test_pairs_are_tested_only_for_what_neither_column_determines(spark, monkeypatch):
    asked, test = [], dependencies._test
    monkeypatch.setattr(dependencies, "_test", lambda df, candidates, *parts: (
        asked.append(candidates), test(df, candidates, *parts))[1])
    df = spark.range(40).selectExpr("id AS a", "id % 4 AS b", "id % 3 AS c", "id % 4 * (id % 3) AS d")
    got = {tuple(r) for r in dependencies.column_dependencies(df, "t").collect()}
    assert got == {("t", "a", c, 0) for c in "bcd"} | {("t", "b,c", "d", 40)}
    assert {"".join(d): held for d, held in asked[-1].items()} == {
        "ab": set(), "ac": set(), "ad": set(), "bc": {"a", "d"}, "bd": {"a", "c"}, "cd": {"a", "b"}}
