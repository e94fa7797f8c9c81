"""Predicted languages of held-out texts, and the displacement against a plain computation."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from procurelens.llm.language import PROFILE, identify


def _plain_list(texts, words):
    counts = Counter()
    for text in texts:
        data = (" ".join(words(text)) + " ").encode()
        counts.update((n, data[i : i + n]) for n in (1, 2, 3) for i in range(len(data) - n + 1) if data[i : i + n] != b" ")
    return [g for g, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))][:PROFILE]


def test_scores_equal_plain_ones_and_odd_rows(spark, plain_words):
    rows = [(1, "the cat and the hat", "en", True), (2, "der Hund und die Katze", "de", True), (3, "Und die  Maus", None, False),
            (4, None, "en", True), (5, "", "de", True), (6, "12 ## 9", "en", None), (7, "that", None, True), (7, "that", None, True), (8, "é", "xx", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, learn boolean").withColumns({"id": F.lit("x"), "gram": F.lit(1)})
    got = {r.doc_id: (r.held_out, r.lang_pred, round(r.score, 9)) for r in identify(table, F.col("learn")).collect()}
    profiles = {lang: _plain_list([t for _, t, own, learn in rows if learn and own == lang and t is not None], plain_words) for lang in ("de", "en")}
    for doc_id, text, _, learn in rows:
        if doc_id in (4, 5, 6):
            assert got[doc_id] == (not learn, "und", 0.0)
            continue
        own = _plain_list([text], plain_words)
        away = {p: sum(abs(i - g.index(x)) if x in g else PROFILE for i, x in enumerate(own)) / PROFILE / len(own) for p, g in profiles.items()}
        best = min(sorted(away), key=away.get)
        assert got[doc_id] == (not learn, best, round(1 - away[best], 9))
    assert identify(table.limit(0), F.lit(True)).collect() == []
    assert {r.lang_pred for r in identify(table, F.lit(False)).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = identify(docs, F.col("doc_id") % 4 != 2).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").filter("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
