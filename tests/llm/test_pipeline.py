"""Every stage works on what the one before kept, and its decisions take effect."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        seen.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert seen[-1] < seen[-2]
    poor = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 0").collect()}
    assert len(poor & seen[1]) <= 0.05 * len(poor)
    rows = corpus_pipeline.write_token_files(spark, docs, folder).orderBy("start").collect()
    source_of, half = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}, len(rows) // 2
    shares = [Counter(source_of[r.doc_id] for r in part) for part in (rows[:half], rows)]
    assert all(abs(n / half - shares[1][source] / len(rows)) < 0.1 for source, n in shares[0].items())
    repeated = sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:], strict=False))
    assert repeated <= 3
    written = Counter(r.doc_id for r in rows)
    assert written == Counter(r.doc_id for r in docs.select("doc_id").collect()) and max(written.values()) == 2


def test_texts_without_words_are_dropped(spark, data_root):
    """Null, empty and blank texts go; a repeated row and a further column stay."""
    folder = f"{data_root}/sf0.01"
    good = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1").select("doc_id")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(good, "doc_id", "left_semi").select("doc_id", "text").limit(20)
    blank = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n\t ")], docs.schema)
    kept = corpus_pipeline.keep_good_quality(spark, docs.unionByName(docs).unionByName(blank).withColumn("score", F.lit(1)), folder)
    count = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == ["doc_id", "text", "score"] and len(count) >= 15 and set(count.values()) == {2} and min(count) >= 0


def test_no_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_copies_above_four_fifths_are_dropped(spark):
    """Made-up texts of 100 shingles; two changed words leave 90 of 110 in common, three leave 85 of 115."""
    base = [f"w{i}" for i in range(104)]
    changed = [[f"x{i}" if i in at else w for i, w in enumerate(base)] for at in ((), (30, 60), (20, 50, 80))]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(changed)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]
