"""Token files hold exactly what encoding each whole text gives, in order of ids."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from procurelens.llm.token_files import read_tokens, write_tokens
from procurelens.session import new_work_folder

ODD = [(5, "Hello  World\n'll it's\x85x y"), (1, None), (9, ""), (11, "İstanbul, (don't), x's. .'s! |a|'ll K\u212a ſ, a.b, ?!, N0w! e\u0301, ,\u0301a"), (3, "\x1c\x1d á ́b ΑΣ ΟΔΥΣΣΕΥΣ. 漢字🙂 <|endoftext|> x"), (3, "again"), (None, "no id"), (-4, " \t ")]


def _check(spark, table, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_tokens(table, new_work_folder(spark, "token-test"), path, end_id=1)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_tokens(shards).collect())
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((start, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_odd_rows(spark):
    table = spark.createDataFrame(ODD, "doc_id long, text string").coalesce(1)
    _check(spark, table, sorted((r for r in ODD if r[0] is not None), key=lambda r: r[0]))
    _check(spark, table.limit(0), [])


def test_every_letter_beside_marks(spark):
    letters = [chr(i) for i in range(0x110000) if chr(i).isalpha()]
    rows = [(n, " ".join(f"({c}, A{c}." for c in letters[at : at + 1000])) for n, at in enumerate(range(0, len(letters), 1000))]
    _check(spark, spark.createDataFrame(rows, "doc_id long, text string"), rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, name):
    table = spark.read.parquet(f"{data_root}/{name}/documents.parquet")
    _check(spark, table, sorted((r.doc_id, r.text) for r in table.collect()))
