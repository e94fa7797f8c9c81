"""Pages come back from archives as they were, whatever their payloads hold. All pages are made up."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest

from procurelens.llm import warc
from procurelens.session import new_work_folder


def expected(pages: list[tuple]) -> list[tuple]:
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(page, largest.get(html or "", page))
    rows = []
    for page, _, html in pages:
        data = (html or "").encode()
        copy = len(data) >= 1000 and largest[html or ""] != page
        rows.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if copy else "response", largest[html] if copy else None))
    return sorted(rows)


def test_pages_come_back(spark):
    inner = warc.record(7, "http://a/", b"x" * 40, None).decode()
    long = "é" * 500
    pages = [
        (1, "http://a/b c\r\nX: y", "<p>one</p>"), (2, None, None), (3, "", ""), (4, "u", inner * 3), (5, "u", "\r\n\r\n" + inner + "\r\n\r\n"),
        (6, "u", long), (9, "v", long), (8, "u", long), (10, "u", long[:499]), (11, "u", long[:499]), (12, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\n"),
        (-13, "u", "x" * 200_000), (14, "u", "WARC/1.1\r\n" * 2000),
        (15, "http://a/" + "b" * 150_000, "long address"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'z' AS text", "0 AS refers_to")
    assert sorted(tuple(r) for r in warc.archived(table.repartition(3), new_work_folder(spark, "warc")).collect()) == expected(pages)
    assert warc.archived(table.limit(0), new_work_folder(spark, "warc")).collect() == []


@pytest.mark.parametrize("part_bytes", [300, 5000])
def test_parts_of_any_size_find_the_same_records(spark, part_bytes):
    """A payload that holds records is cut in its middle by many parts."""
    inner = b"".join(warc.record(k, "http://inside/", b"y" * 50, None) for k in range(30))
    folder = new_work_folder(spark, "warc")
    store, root = warc._store(folder)
    store.create_dir(root)
    whole = b"".join(warc.record(k, "http://a/", inner if k % 4 == 1 else b"z" * k, None) for k in range(100, 130))
    broken = whole[: len(whole) - 10]
    for name, data in (("a.warc", whole), ("b.warc", broken), ("empty.warc", b""), ("c.txt", whole)):
        Path(root, name).write_bytes(data)
    found = warc.read_warc(spark, folder, part_bytes).groupBy("record_id").count().collect()
    assert {r.record_id: r["count"] for r in found} == {f"{warc.RECORD_ID}{k}": 1 if k == 129 else 2 for k in range(100, 130)}


def test_all_pages(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/pages.parquet")
    got = sorted(tuple(r) for r in warc.archived(table, new_work_folder(spark, "warc")).collect())
    assert got == expected([(r.page_id, r.url, r.html) for r in table.collect()])
