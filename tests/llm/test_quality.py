"""Held-out accuracy of the votes, and odd rows."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from procurelens.llm.quality import LENGTHS, NEIGHBOURS, SHARPNESS, learn, score, terms


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    voters = learn(docs, labels.filter("id % 5 != 0"))
    found = score(docs, voters).join(labels.filter("id % 5 = 0"), F.col("doc_id") == F.col("id"))
    right = found.groupBy("label").agg(F.avg(((F.col("quality_score") >= 0.3).cast("int") == F.col("label")).cast("int")))
    assert all(share > 0.95 for _, share in right.collect())


def test_odd_rows(spark):
    rows = [(1, "Plain words here."), (2, "BUY!! NOW!!"), (3, None), (4, " "), (5, "x"), (5, "x"), (None, "y " * 90_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "label": F.lit(7)})
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 1), (99, 0), (None, 1), (5, None)], "id long, label int")
    got = score(docs, learn(docs, labels)).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 1, 2, 3, 4, 5, 5]
    assert all(0 <= r.quality_score <= 1 for r in got)
    assert {r.quality_score for r in got if r.doc_id in (3, 4)} == {0.75}
    assert score(docs.limit(0), learn(docs, labels)).collect() == []
    assert {r.quality_score for r in score(docs, learn(docs, labels.limit(0))).collect()} == {0.5}


def test_votes_equal_those_from_every_cosine(spark, data_root):
    """Each document's cosine with every labelled text, sorted whole, in plain Python."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    voters = learn(docs, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    texts = {r.doc_id: r.text for r in docs.filter("text IS NOT NULL").select("doc_id", "text").collect()}
    got = {r.doc_id: r.quality_score for r in score(docs, voters).collect()}
    compared = 0
    for doc_id, text in sorted(texts.items())[:60]:
        vector = (terms(pa.array([text])) @ voters.projection)[0].tolist()
        length = math.sqrt(math.fsum(x * x for x in vector))
        cosines = [math.fsum(a * b for a, b in zip(vector, own, strict=True)) / length for own in voters.vectors.tolist()] if length else []
        votes = sorted(zip(cosines, voters.labels.tolist(), strict=False), reverse=True)
        if len(votes) > NEIGHBOURS and votes[NEIGHBOURS - 1][0] - votes[NEIGHBOURS][0] > 1e-9:  # which of equal texts votes is open
            weights = [max(c, 1e-6) ** SHARPNESS for c, _ in votes[:NEIGHBOURS]]
            assert got[doc_id] == pytest.approx(math.fsum(w * v for w, (_, v) in zip(weights, votes, strict=False)) / math.fsum(weights))
            compared += 1
    assert compared >= 40


def test_word_lengths_and_repetition_are_counted_as_stated(plain_words):
    texts = ["one two two three one two two", "a a a", "longer words than these", "", "x" * 40 + " y"]
    made = terms(pa.array(texts)) ** 2
    for text, row in zip(texts, made, strict=True):
        words = plain_words(text)
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)] or [tuple(words)]
        lengths = [sum(min(len(w), LENGTHS) == n for w in words) / max(1, len(words)) for n in range(1, LENGTHS + 1)]
        repeats = sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(1, len(words))
        fresh = len(set(triples)) / len(triples)
        assert row[-3 - LENGTHS :].tolist() == pytest.approx([*lengths, repeats, fresh, 1 - fresh] if words else [0] * (LENGTHS + 3))
