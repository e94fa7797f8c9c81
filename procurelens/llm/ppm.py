"""Language-model scoring by prediction by partial matching (PPM), with a word-count baseline.

The model is a byte-context trie of order five. Its nodes are the six-byte runs of the
learning texts with their counts; a shorter context's counts are sums over the longer ones.
A byte is predicted in the longest known context that has been followed by it: each context
that hasn't pays its escape probability (half its distinct followers over its count), and
its followers are excluded from the counts of the next shorter context.

The trie and the vocabulary grow with the corpus, so neither is sent to every task. Texts
are cut into blocks of rows; each block asks for its distinct six-byte runs and words once,
the answers come from a join, and the block's texts are scored with them. Only the order-one
counts, 256 x 256 numbers at most, go through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.staging import staged
from procurelens.llm.text import Lookup, Words, release_memory, row_sums, slices, tally

ORDER = 5
BLOCK_ROWS_BITS = 13
RUN_BYTES = 1 << 17
SUBTREES = 1024
_BYTE = np.uint64(8)
_WORD_BIT = np.uint64(1 << 63)
_END_OF_TEXT = np.int64(-1)


def word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys (negative) of each row's words and of the end of its text, and the row bounds."""
    bounds = words.rows + np.arange(len(words.rows))
    keys = np.full(bounds[-1], _END_OF_TEXT)
    inside = np.ones(len(keys), bool)
    inside[bounds[1:] - 1] = False
    keys[inside] = (words.hashes() | _WORD_BIT).view(np.int64)
    return keys, bounds


def run_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A key for each predicted byte, made of the five bytes before it and itself, and the row bounds.

    A row reads as its words with one space between them and a zero byte at the end; bytes before the
    row count as zero.
    """
    text, bounds = words.joined()
    text = text.astype(np.uint64)
    keys = text.copy()
    for back in range(1, ORDER + 1):
        before = np.zeros_like(text)
        before[back:] = text[:-back]
        for k in range(back):
            at = bounds[:-1] + k
            before[at[at < len(text)]] = 0
        keys |= before << (_BYTE * np.uint64(back))
    return keys.view(np.int64), bounds


def _needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block asks for: its distinct keys, with their counts in learning texts."""
    block, found = None, []

    def merged() -> Iterator[pa.RecordBatch]:
        keys, counts = tally(np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found]))
        for at in range(0, len(keys), 1 << 17):
            part = slice(at, at + (1 << 17))
            yield pa.record_batch({"block": np.full(len(keys[part]), block), "key": keys[part], "n": counts[part]})

    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            if a == b:
                continue
            if found and batch["block"][a].as_py() != block:
                yield from merged()
                found = []
            block = batch["block"][a].as_py()
            for part in slices(batch.slice(a, b - a), limit=RUN_BYTES):
                for learn in (True, False):
                    rows = part.filter(part["learn"] if learn else pc.invert(part["learn"]))
                    if rows.num_rows:
                        words = Words(rows["text"])
                        for keys in (word_keys(words)[0], run_keys(words)[0]):
                            keys, counts = tally(keys)
                            found.append((keys, counts if learn else np.zeros_like(counts)))
                if len(found) > 20:
                    found = [tally(np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found]))]
    if found:
        yield from merged()
    found.clear()
    release_memory()


def log_probabilities(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of each key's last byte given the five before it.

    ``keys`` holds every run that ends in the same contexts of two bytes; ``pairs`` has the corpus'
    counts of byte pairs, which give the contexts of one byte and none.
    """
    symbol = (keys & 255).astype(np.int64)
    last = ((keys >> 8) & 255).astype(np.int64)
    singles, followers = pairs.sum(0), pairs > 0
    result = np.zeros(len(keys))
    pending = np.ones(len(keys), bool)
    excluded_kinds, longer = np.zeros(len(keys)), None
    for order in range(ORDER, -1, -1):
        if order >= 2:
            runs, run_of = np.unique(keys & ((1 << (8 * (order + 1))) - 1), return_inverse=True)
            one = np.zeros(len(runs), np.int64)
            one[run_of] = np.arange(len(keys))
            of_run = np.bincount(run_of, counts)
            context = np.unique(runs >> 8, return_inverse=True)[1]
            n = of_run[run_of]
            total = np.bincount(context, of_run)[context][run_of]
            kinds = np.bincount(context, of_run > 0)[context][run_of]
        elif order == 1:
            n, total, kinds = pairs[last, symbol], pairs.sum(1)[last], followers.sum(1)[last]
        else:
            n, total, kinds = singles[symbol], singles.sum(), (singles > 0).sum()
        if order == 0:
            excluded = (followers * singles).sum(1)[last]
        elif longer:
            run_of_longer, one_of_longer, context_of_longer, seen = longer
            excluded = np.bincount(context_of_longer, n[one_of_longer] * seen)[context_of_longer][run_of_longer]
        else:
            excluded = np.zeros(len(keys))
        left, new_kinds = total - excluded, kinds - excluded_kinds
        hit = pending & (n > 0)
        result[hit] += np.log10((n[hit] - 0.5) / left[hit])
        pending &= ~hit
        escape = pending & (new_kinds > 0)
        result[escape] += np.log10(0.5 * new_kinds[escape] / left[escape])
        excluded_kinds = kinds
        if order >= 2:
            longer = run_of, one, context, of_run > 0
    result[pending] -= np.log10(np.maximum(256 - (singles > 0).sum(), 1))
    return result


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the texts where ``learn`` holds.

    Returns the id, held_out (not learnt from), n_tokens (words and the end of the text), n_known
    (those that learning texts hold), train_tokens (tokens of all learning texts), base_score (word
    counts with half a count added) and score (the PPM model's). A null text counts as empty; a null
    ``learn`` as false; repeated rows are scored each. Without learning texts, every byte costs the same.
    """
    spark = docs.sparkSession
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_ROWS_BITS)
    texts = staged(
        docs.select(
            F.col(id_column).alias("id"),
            F.coalesce(F.col(text_column), F.lit("")).alias("text"),
            F.coalesce(learn, F.lit(False)).alias("learn"),
            block.alias("block"),
        ),
        "texts",
        bucket_by="block",
    )
    needs = texts.select("block", "learn", "text").mapInArrow(_needs, "block long, key long, n long")
    needs = staged(needs.repartition("key"), "needs", bucket_by="key")
    counts = needs.groupBy("key").agg(F.sum("n").alias("n"))

    words = needs.filter("key < 0")
    train_tokens, vocabulary = (
        words.filter("n > 0").groupBy("key").agg(F.sum("n").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    )
    pairs = np.zeros((256, 256))
    pair = F.col("key").bitwiseAND(F.lit(0xFFFF))
    for key, n in needs.filter("key >= 0 and n > 0").groupBy(pair.alias("pair")).agg(F.sum("n")).toLocalIterator():
        pairs[key >> 8, key & 255] = n
    shared = spark.sparkContext.broadcast(pairs)

    def subtree(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        return pa.table({"key": keys, "value": log_probabilities(keys, table["n"].to_numpy(), shared.value)})

    context = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    runs = (
        counts.filter("key >= 0")
        .groupBy(F.pmod(F.xxhash64(context), F.lit(SUBTREES)).alias("subtree"))
        .applyInArrow(subtree, "key long, value double")
    )
    values = runs.unionByName(counts.filter("key < 0").select("key", F.col("n").cast("double").alias("value")))
    answers = needs.select("block", "key").join(values, "key").select("block", "key", "value")

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        table = Lookup(known["key"].to_numpy(), known["value"].to_numpy())
        out = []
        for part in slices(rows, limit=RUN_BYTES):
            found = Words(part["text"])
            keys, bounds = word_keys(found)
            c = table.get(keys, 0.0)
            base = np.log10((c + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
            run, run_bounds = run_keys(found)
            out.append(
                pa.table(
                    {
                        "id": part["id"],
                        "held_out": pc.invert(part["learn"]),
                        "n_tokens": np.diff(bounds),
                        "n_known": row_sums((c > 0).astype(np.int64), bounds),
                        "train_tokens": np.full(part.num_rows, train_tokens),
                        "base_score": row_sums(base, bounds),
                        "score": row_sums(table.get(run, 0.0), run_bounds),
                    }
                )
            )
        del table, rows, known
        release_memory()
        return pa.concat_tables(out)

    schema = (
        f"id {docs.schema[id_column].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"
    )
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", id_column)
