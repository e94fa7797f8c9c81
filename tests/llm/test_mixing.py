"""Targets against plain resharing, and what the mix takes against them."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from procurelens.llm.mixing import mix, schedule, source_targets

WEIGHTS = [3.0, 1.0, 2.0]


def _plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: WEIGHTS[n % 3] for n, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def _check(table, plain_words):
    size, sources = {}, defaultdict(int)
    rows = [(r.doc_id, r.source, len(plain_words(r.text))) for r in table.collect()]
    for _, source, n in rows:
        sources[source] += n
    targets, got = _plain_targets(sources), mix(table, WEIGHTS, 1.5).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, n) for i, _, n in rows)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sources[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r.size and (r.taken > 0) == (r.first_slot is not None)
        taken[r.source] += r.taken
    for source in sources:
        assert abs(taken[source] - targets[source]) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mix(table.repartition(5), WEIGHTS, 1.5).collect()))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_whole_table(spark, data_root, plain_words, name):
    _check(spark.read.parquet(f"{data_root}/{name}/documents.parquet"), plain_words)


def test_odd_rows(spark, plain_words):
    rows = [(1, "a", "x y z"), (2, "b", None), (3, None, "q " * 5000), (3, None, "q " * 5000), (4, "a", ""), (5, "￿", "w"), (6, "\U0001f642", "w w")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"size": F.lit("x"), "chunk": F.lit(1)})
    _check(table, plain_words)
    assert mix(table.limit(0), WEIGHTS, 1.5).collect() == []


def test_every_stretch_of_the_schedule_is_near_the_shares(spark):
    sizes = spark.createDataFrame([("a", 500_000), ("b", 400_000), ("c", 90_000), ("d", 10_000)], "source string, size long")
    sources = source_targets(sizes, WEIGHTS, 1.5)
    share = {r.source_no: r.target / 1_500_000 for r in sources.collect()}
    slots = sorted((r.slot, r.source_no) for r in schedule(sources, 500).collect())
    assert [s for s, _ in slots] == list(range(len(slots)))
    for at in range(4, len(slots) - 200, 200):
        for source, part in share.items():
            assert abs(sum(s == source for _, s in slots[at : at + 200]) - 200 * part) < 6
