"""The burst trie of conversations equals one built with dictionaries. All chat turns are made up."""

from __future__ import annotations

import hashlib

import pytest

from procurelens.llm.prefix_trie import prefix_trie, turn_lists


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The same nodes from dictionaries of prefixes."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    sums = {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        below = [sums[c] for c in children.get(prefix, [])]
        sums[prefix] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    rows = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(prefix), parent, len(convs), len(children.get(prefix, [])), *sums[prefix], digest))
    return sorted(rows, key=str)


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_trie_equals_plain_one(spark, limit):
    said = [("user", "Hi"), ("assistant", "Hello é"), ("user", ""), ("", "Hi"), ("user", "漢字")]
    conversations = {c: [said[(c // 3 + k * (1 + c % 2)) % 5] for k in range(c % 7)] for c in range(40) if c % 7}
    conversations |= {100 + c: said[:4] for c in range(9)} | {200: said * 3, 201: [("user", "Hi")]}
    rows = [(c, n, r or None, t or None, "x") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    lists = turn_lists(table)
    empty = spark.createDataFrame([(-3, []), (300, [])], lists.schema)
    assert _rows(prefix_trie(lists.unionByName(empty), limit)) == plain_trie(conversations | {-3: [], 300: []})


def test_order_and_empty_table(spark):
    rows = [(1, None, "b", "y"), (1, None, "a", None), (1, 0, "a", "z"), (1, 0, "a", "z"), (2, 5, "a", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {1: [("a", ""), ("b", "y"), ("a", "z"), ("a", "z")], 2: [("a", "")]}
    assert _rows(prefix_trie(turn_lists(table))) == plain_trie(want)
    assert _rows(prefix_trie(turn_lists(table.limit(0)))) == []


def test_all_conversations(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    want = {}
    ordered = sorted(table.collect(), key=lambda r: (r.turn is not None, r.turn or 0, (r.role or "").encode(), (r.text or "").encode()))
    for r in ordered:
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    assert _rows(prefix_trie(turn_lists(table), 20)) == plain_trie(want)
