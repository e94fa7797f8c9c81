"""Pruned search returns what scoring every pair returns."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelens.llm import top_k as search
from procurelens.llm.top_k import top_k


def _plain(rows, asked, k, scale):
    sound = {i: [floor(scale * x) for x in v] for i, v in rows if v is not None and all(x is not None and isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in sound if asked(i)):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v, strict=False)), i) for i, v in sound.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return out


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [-1.0, 0.5]),
            (7, [3.0]), (8, []), (10, [float("inf"), 0.0]), (20, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"id": F.lit("x"), "score": F.lit(None)})
    for k in (3, 50):
        got = top_k(table, F.col("vec_id") % 2 == 0, k, 4.0).orderBy("query_id", "rank").collect()
        assert [tuple(r) for r in got] == _plain(rows, lambda i: i % 2 == 0, k, 4.0)
    assert top_k(table.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, name):
    table = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = top_k(table.repartition(3), F.col("vec_id") % 100 == 0, 10, 1024.0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == _plain(rows, lambda i: i % 100 == 0, 10, 1024.0)


def test_queries_in_several_lots(spark, data_root, monkeypatch):
    monkeypatch.setattr(search, "LOT_QUERIES", 7)
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = top_k(table, F.col("vec_id") % 10 == 0, 4, 1024.0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == _plain(rows, lambda i: i % 10 == 0, 4, 1024.0)


def test_blocks_without_better_rows_are_skipped():
    """Vectors in 16 clusters, seen in three batches: few blocks are scored, fewer still with a known least score."""
    draw = np.random.default_rng(5)
    rows = np.rint(100 * np.eye(16)[draw.integers(16, size=12000)] + draw.normal(0, 4, (12000, 16)))
    ids = draw.permutation(12000)
    asked = ids % 100 == 0
    scores = rows[asked] @ rows.T
    scores[ids[asked][:, None] == ids[None, :]] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :10]
    share = []
    for least in (None, np.take_along_axis(scores, order, 1)[:, -1]):
        best = search.Best(ids[asked], rows[asked], 10, least)
        for part in np.array_split(np.arange(12000), 3):
            best.add(ids[part], rows[part])
        assert (best.ids == ids[order]).all() and (best.scores == np.take_along_axis(scores, order, 1)).all()
        share.append(best.scored / best.bounded)
    assert share[1] <= share[0] < 0.2
