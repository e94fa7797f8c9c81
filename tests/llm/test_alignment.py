"""Tokens of two tokenizers aligned unit by unit, against whole texts encoded and linked one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from procurelens.llm import alignment

ODD = [
    None, "", " ", "\n", "a", "  two  spaces ", "line\nbreak\n\n  x\t\ty", "word\r\n next\r", "café 漢字 \U0001f642", "nb  sp   x",
    "<s> a </s> <|endoftext|>", "piece▁mark", "don't 'll 12345 a1b2", "\x00 zero\x0b \x1f x", "x;\r\n}\r\n", "the the the the the", "the  the",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, paths):
    """The same figures from whole texts, with Python's containers."""
    with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
        own = alignment.Aligner(a.read(), b.read())
    linked, rows, count = [], [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        a = own.a.encode(data.decode(), add_special_tokens=False).ids
        b = own.b.encode(text or "")
        if not text or b"".join(own.bytes_a[i] for i in a) != data or b"".join(own.bytes_b[i] for i in b) != data:
            linked.append([])
            rows.append((0, 0, 0, ""))
            continue
        ends = []
        for ids, table in ((a, own.bytes_a), (b, own.bytes_b)):
            at, found = 0, {}
            for k, i in enumerate(ids):
                at += len(table[i])
                found[at] = k
            ends.append(found)
        groups, links, i, j = [], [], 0, 0
        for at in sorted(ends[0].keys() & ends[1].keys()):
            to_a, to_b = ends[0][at] + 1, ends[1][at] + 1
            groups.append(",".join(map(str, a[i:to_a])) + "|" + ",".join(map(str, b[j:to_b])))
            links.append((a[to_a - 1], b[to_b - 1]))
            i, j = to_a, to_b
        linked.append(links)
        count.update(links)
        rows.append((len(a), len(b), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return [
        (a, b, n, n, sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), digest)
        for (a, b, n, digest), links in zip(rows, linked, strict=True)
    ]


def check(spark, rows, paths):
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_a", F.lit("other"))
    got = alignment.align(table, *paths).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == sorted(i for i, _ in rows)
    want = brute_force([text for _, text in sorted(rows, key=lambda r: r[0])], paths)
    assert [tuple(r)[1:] for r in got] == want


def test_odd_texts(spark, paths):
    check(spark, list(enumerate(ODD * 2)), paths)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(empty, *paths).collect() == []


def test_all_documents(spark, sf0001, paths):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    check(spark, rows, paths)


def test_small_blocks_and_pieces_change_nothing(spark, paths, monkeypatch):
    """Many blocks, full bitmaps and texts cut in pieces, within this process."""
    import pyarrow as pa

    texts = [" ".join(["the", "of"] * (1 + k % 5)) + f" word{k}" for k in range(300)] + ["long text " * 40]
    monkeypatch.setattr(alignment, "PIECE", 64)
    with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    block = alignment._Block(0)
    for doc, text in enumerate(texts):
        block.ids.append(doc)
        block.sums.append(alignment.np.zeros(3, alignment.np.int64))
        block.sound.append(True)
        block.digests.append(hashlib.sha256())
        for piece in alignment._pieces(" " + text):
            block.add(aligner, [(doc, piece)])
    want = brute_force(texts, paths)
    documents = block.documents()
    assert [tuple(map(int, (a, b, n))) for a, b, n in zip(documents["n_a"], documents["n_b"], documents["n_groups"], strict=True)] == [w[:3] for w in want]
    assert documents["groups_sha256"] == [w[6] for w in want]
    links = Counter()
    for plane, pairs, sizes, maps in block.postings():
        docs, source = alignment.members(maps)
        assert (alignment.np.bincount(source) == sizes).all()
        assert any(len(m) * 8 == alignment.BLOCK_DOCS for m in maps.to_pylist()) == (sizes >= 256).any()
        for doc in docs.tolist():
            links[doc] += 1 << max(plane - 1, 0)
        assert isinstance(maps, pa.Array)
    assert [links[k] for k in range(len(texts))] == [w[2] for w in want]
