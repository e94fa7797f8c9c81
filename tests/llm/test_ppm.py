"""PPM scores against a plain trie walked byte by byte, and the baseline against plain counting."""

from __future__ import annotations

from collections import Counter
from math import isclose, log10

from pyspark.sql import functions as F

from procurelens.llm.ppm import ORDER, score_texts

# Made up for the test: repeated, empty, missing, odd-spaced and non-ASCII texts.
TEXTS = [
    (1, "The cat sat on the mat", True),
    (2, "the  cat\tsat\non the hat ", True),
    (3, None, True),
    (4, "", False),
    (5, " \n ", False),
    (6, "The cat ate the été ß", False),
    (6, "zzz qqq \x00 xyz", False),
    (7, "a", True),
    (8, "the cat sat on the mat the cat sat " * 20, True),
    (9, "THE MAT", None),
]


def _bytes(words):
    return " ".join(words).encode() + b"\0"


def _plain_model(texts):
    trie = {}
    for text in texts:
        padded = b"\0" * ORDER + text
        for i in range(ORDER, len(padded)):
            for k in range(ORDER + 1):
                trie.setdefault(padded[i - k : i], Counter())[padded[i]] += 1
    return trie


def _plain_score(trie, text):
    padded, total = b"\0" * ORDER + text, 0.0
    for i in range(ORDER, len(padded)):
        gone = set()
        for k in range(ORDER, -1, -1):
            counts = {s: n for s, n in trie.get(padded[i - k : i], {}).items() if s not in gone}
            if padded[i] in counts:
                total += log10((counts[padded[i]] - 0.5) / sum(counts.values()))
                break
            if counts:
                total += log10(0.5 * len(counts) / sum(counts.values()))
            gone |= set(counts)
        else:
            total -= log10(256 - len(gone))
    return total


def test_scores_equal_a_plain_trie(spark, plain_words):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, learn boolean").withColumns(
        {"block": F.lit("x"), "key": F.lit(1), "id": F.lit(None).cast("string")}
    )
    got = sorted(tuple(r) for r in score_texts(docs, F.col("learn")).collect())
    tokens = Counter()
    for _, text, learn in TEXTS:
        if learn:
            tokens.update([*plain_words(text), None])
    trie = _plain_model([_bytes(plain_words(t)) for _, t, learn in TEXTS if learn])
    size, kinds = sum(tokens.values()), len(tokens)
    expected = []
    for doc_id, text, learn in TEXTS:
        own = [*plain_words(text), None]
        base = sum(log10((tokens[w] + 0.5) / (size + 0.5 * (kinds + 1))) for w in own)
        expected.append((doc_id, not learn, len(own), sum(w in tokens for w in own), size, base, _plain_score(trie, _bytes(own[:-1]))))
    for a, b in zip(got, sorted(expected), strict=True):
        assert a[:5] == b[:5]
        assert isclose(a[5], b[5], rel_tol=1e-9) and isclose(a[6], b[6], rel_tol=1e-9), (a, b)


def test_no_rows_and_no_learning_texts(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
    row = score_texts(docs, F.lit(False)).first()
    assert row.train_tokens == 0 and row.n_known == 0 and isclose(row.score, -3 * log10(256))


def test_held_out_texts_are_likelier_than_by_word_counts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held = score_texts(docs, F.col("doc_id") % 5 != 1).filter("held_out")
    better, total = held.agg(F.sum((F.col("score") > F.col("base_score")).cast("int")), F.count("*")).first()
    assert better > 0.5 * total
