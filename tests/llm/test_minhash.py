"""Groups of near copies equal those from comparing every pair of full shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from procurelens.llm import minhash
from procurelens.llm.minhash import near_duplicates


def _plain(rows, words):
    sets = {}
    for doc_id, text in rows:
        own = words(text)
        sets[doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group, of_shingle = {i: i for i in sets}, {}
    for i, own in sets.items():
        for s in own:
            of_shingle.setdefault(s, []).append(i)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, own in sets.items():
        common = {}
        for s in own:
            for j in of_shingle[s]:
                common[j] = common.get(j, 0) + 1
        for j, n in common.items():
            if 100 * n >= 85 * (len(own) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return sorted((i, len(own), top(i), top(i) == i) for i, own in sets.items())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, plain_words, name):
    table = spark.read.parquet(f"{data_root}/{name}/documents.parquet")
    got = sorted(tuple(r) for r in near_duplicates(table).collect())
    assert got == _plain([(r.doc_id, r.text) for r in table.collect()], plain_words)


@pytest.mark.parametrize("cell", [minhash.CELL_SHINGLES, 4000])
def test_large_family_and_odd_rows(spark, plain_words, monkeypatch, cell):
    """Near copies of one made-up text, each with other words changed; also when a family is compared in parts."""
    monkeypatch.setattr(minhash, "CELL_SHINGLES", cell)
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(150)]
    rows = [(900, None), (901, " \n"), (902, "One two"), (903, "one  TWO"), (904, "one two three"), (905, "a b c d e"), (906, "a b c d e")]
    for i in range(120):
        own = list(base)
        for _ in range(draw.randrange(9)):
            own[draw.randrange(150)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "band": F.lit(1)})
    assert sorted(tuple(r) for r in near_duplicates(table).collect()) == _plain(rows, plain_words)
    assert near_duplicates(table.limit(0)).collect() == []


def test_repeated_and_missing_ids(spark):
    """Rows that repeat an id are copies of one another, whatever they say; rows without an id are alone."""
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (7, "a b c d e f"), (5, "u v w x y z"), (5, "k l m n o p"), (6, "k l m n o p"), (None, "a b c d e f"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    want = [(3, 2, 3, True)] * 2 + [(7, 2, 3, False)] + [(5, 2, 5, True)] * 2 + [(6, 2, 5, False), (None, 2, None, True), (None, 0, None, True)]
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_bands_find_pairs_at_every_limit():
    assert minhash.layout(85) == (20, 5)
    for percent in range(1, 101):
        bands, width = minhash.layout(percent)
        assert (1 - (percent / 100) ** width) ** bands <= minhash.MISSED
