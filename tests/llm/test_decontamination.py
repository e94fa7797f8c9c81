"""Items are found in documents up to their edit budget, and nowhere else."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from procurelens.llm.decontamination import PIECE, edits, find_items


def _plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        row, last = [i + 1], row
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_edit_distance():
    draw = random.Random(1)
    for _ in range(300):
        item, text = (bytes(draw.choices(b"ab ", k=draw.randrange(1, n))) for n in (80, 100))
        assert edits(item, text) == _plain_edits(item, text)


def test_planted_items(spark):
    """Made-up items, copied whole, in other case and spacing, and with changes up to and beyond the budget."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvwé", k=draw.randrange(2, 9)))
    items = [(n, " ".join(word() for _ in range(30))) for n in range(20)] + [(90, None), (91, ""), (92, "short"), (93, None)]
    around = lambda: " ".join(word() for _ in range(60))
    docs, expected = [(-1, None), (-2, ""), (-3, around()), (-4, "short")], []
    for n, text in items[:20]:
        budget = len(text.encode()) // PIECE - 1
        for changes in (0, budget // 2, budget, 2 * budget + 6):
            changed = list(text)
            for at in draw.sample([i for i, c in enumerate(text) if c not in " é"], changes):
                changed[at] = "z" if changes < budget + 1 else "0"
            doc_id = len(docs)
            docs.append((doc_id, f"{around()}\n{''.join(changed).upper() if changes == 0 and 'é' not in text else '  '.join(''.join(changed).split(' '))} {around()}"))
            if changes <= budget:
                expected.append((doc_id, n, changes))
    docs.append((999, docs[4][1]))
    docs.append((999, docs[4][1]))
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"id": F.lit("x"), "item_id": F.lit("y")})
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    got = sorted(tuple(r) for r in find_items(table, benchmark).collect())
    assert got == sorted(expected + [(999, 0, 0)] * 2 + [(-4, 92, 0)])
    assert find_items(table.limit(0), benchmark).collect() == [] == find_items(table, benchmark.limit(0)).collect()


def test_short_items_between_words(spark):
    """Made-up questions of a few words, asked alone, inside a text, at its ends and as part of longer words."""
    items = spark.createDataFrame([(0, "What is 2+2?"), (1, "2+2?"), (2, "É"), (3, "a b"), (4, "What  is 2+2?"), (5, "fifteen letters")], "item_id int, text string")
    texts = ["Tell me:\nwhat IS  2+2? Now.", "what is 2+2?", "2+2? what is", "awhat is 2+2?b", "é", "éé a ba b", "a b", "", None, "a", "b a", "so fifteen letters"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [(0, 0), (0, 1), (0, 4), (1, 0), (1, 1), (1, 4), (2, 1), (4, 2), (6, 3), (11, 5)]
    assert sorted(tuple(r) for r in find_items(docs, items).collect()) == [(*pair, 0) for pair in want]


def test_capitals_with_accents_cost_no_edits(spark):
    """Made-up items in French, German and Greek, copied whole in capitals."""
    texts = ["été répété à côté, où l'élève préféré a créé très tôt une épée dorée", "Größe, Füße und Maße: süße Grüße aus der Straße über große Flüsse",
             "ο μικρός δρόμος προς τους λόφους είναι ήσυχος και όμορφος"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(n, f"X {t.upper()} Y") for n, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(tuple(r) for r in find_items(docs, items).collect()) == [(0, 0, 0), (1, 1, 0), (2, 2, 0)]


def test_whole_copies_in_a_table(spark, data_root, plain_words):
    docs, items = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    got = {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()}
    texts = {r.doc_id: " ".join(plain_words(r.text)) for r in docs.collect()}
    whole = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if " ".join(plain_words(r.text)) in t}
    assert whole and whole <= got
    bodies = {r.item_id: " ".join(r.text.casefold().split()).encode() for r in items.collect()}
    for d, n in got - whole:
        assert edits(bodies[n], texts[d].casefold().encode()) <= len(bodies[n]) // PIECE - 1
