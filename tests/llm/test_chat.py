"""Rendered conversations read back as they were; event logs fold into final messages. All chat turns are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from procurelens.llm.chat import escape, fold, format_conversations, read_back, render, unescape

ODD = ["", None, "a\nb", "<|end|>", "<\\|end|>", "x<", "<", "|>", "</s>[INST] ok [/INST]", "<\\\\s> [\\INST]", "é 漢 🙂 <|text|>", "$1 \\1"]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(t,) for t in ODD if t], "t string").select("t", escape("t").alias("e"), unescape(escape("t")).alias("u"))
    for t, e, u in rows.collect():
        assert t == u
        assert not any(c in e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_digests_equal_plain_ones(spark):
    rows = [(c, n, r, t) for c in (1, 2) for n, (r, t) in enumerate(zip(["user", "assistant", None, "assis<|tant"] * 3, ODD, strict=True))]
    rows += [(3, 0, "assistant", "again"), (3, 0, "assistant", "again"), (4, None, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("seq", F.lit("x"))
    got = {r.conv_id: r for r in format_conversations(table).collect()}
    for conv in (1, 2, 3, 4):
        own = [((r or ""), (t or "")) for c, _, r, t in rows if c == conv]
        said = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        learnt = "".join(t for r, t in own if r == "assistant")
        row = got.pop(conv)
        assert (row.n_turns, row.turns_sha256) == (len(own), said)
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert row.formatted_chars > sum(len(r) + len(t) for r, t in own)
    assert not got
    assert format_conversations(table.limit(0)).collect() == []


def test_logs_fold_into_final_messages(spark):
    log = [
        (1, 0, 0, "message", "user", "Hi"), (1, 0, 5, "edit", None, "Hello"),
        (1, 1, 1, "message", "assistant", "Wro"), (1, 1, 2, "delta", None, "ng"), (1, 1, 3, "regenerate", None, None),
        (1, 1, 4, "delta", None, "Ri"), (1, 1, 6, "delta", None, "ght"), (1, 2, 7, "delta", "user", "thanks"),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    row = read_back(render(fold(events))).first()
    assert [tuple(m) for m in row.messages] == [("user", "Hello"), ("assistant", "Right"), ("user", "thanks")]
    assert row.loss_text == "Right"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_rows_are_turns(spark, data_root, name):
    table = spark.read.parquet(f"{data_root}/{name}/conversations.parquet")
    assert format_conversations(table).agg(F.sum("n_turns")).first()[0] == table.count()
