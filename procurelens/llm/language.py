"""Language identification by rank-order profiles.

A profile is the list of a language's most frequent n-grams, one to three bytes long, counted
over all its learning texts with words set apart by one space. A text's own list is compared
with each: every n-gram adds how far it is out of place, or the most possible if the profile
lacks it. The language with the smallest sum is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.text import Lookup, Words, slices, tally

PROFILE = 300
LONGEST = 3
UNKNOWN = "und"


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the joined rows, LONGEST per byte (-1 where one would leave the row), and the row bounds."""
    text, bounds = words.joined()
    text = text.astype(np.int64)
    text[bounds[1:] - 1] = 32
    keys = np.full((len(text), LONGEST), -1)
    run = np.zeros(len(text), np.int64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(text))
    for n in range(LONGEST):
        run[: len(text) - n] = (run[: len(text) - n] << 8) | text[n:]
        keys[:, n] = np.where(left > n, run + (n << (8 * LONGEST)), -1)
    keys[text == 32, 0] = -1
    return keys.reshape(-1), bounds * LONGEST


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for part in slices(batch.filter(pc.equal(batch["lang"], lang))):
                keys, counts = tally(grams(Words(part["text"]))[0])
                old = found.get(lang, (keys[:0], counts[:0]))
                found[lang] = tally(np.concatenate([old[0], keys]), np.concatenate([old[1], counts]))
    for lang, (keys, counts) in found.items():
        real = keys >= 0
        yield pa.record_batch({"lang": pa.array([lang] * int(real.sum()), pa.string()), "gram": keys[real], "n": counts[real]})


def profiles(texts: DataFrame) -> DataFrame:
    """lang, gram and rank (from 0) of each language's PROFILE most frequent n-grams in ``texts`` (lang, text)."""
    counts = texts.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE).select("lang", "gram", F.col("rank") - 1)


def out_of_place(keys: np.ndarray, table: Lookup, ranks: np.ndarray) -> np.ndarray:
    """Share of the greatest possible displacement between a text's n-grams and each profile, 0 to 1."""
    own, counts = tally(keys)
    if len(own) and own[0] < 0:
        own, counts = own[1:], counts[1:]
    own = own[np.argsort(-counts, kind="stable")[:PROFILE]]
    theirs = ranks[table.get(own, len(ranks) - 1)]
    return np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own))[:, None])).sum(0) / (PROFILE * max(1, len(own)))


def identify(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Predict the language of every text, with profiles of the texts where ``learn`` holds and a language is given.

    Returns the id, held_out (not learnt from), lang_pred and score (1 less the share of the greatest possible
    displacement). A text that is null or has no letter is UNKNOWN with score 0, as is every text when nothing is
    learnt; of equally near languages the first by name is taken. The profiles, PROFILE n-grams for each language,
    pass through the driver.
    """
    text, learnt = F.col(text_column), F.coalesce(learn, F.lit(False))
    spark = docs.sparkSession
    known = docs.filter(learnt & F.col(lang_column).isNotNull() & text.isNotNull())
    rows = profiles(known.select(F.col(lang_column).alias("lang"), text.alias("text"))).collect()
    names = sorted({r[0] for r in rows})
    all_grams = np.array(sorted({r[1] for r in rows}), np.int64)
    ranks = np.full((len(all_grams) + 1, len(names)), -1)
    for lang, gram, rank in rows:
        ranks[np.searchsorted(all_grams, gram), names.index(lang)] = rank
    shared = spark.sparkContext.broadcast((names, all_grams, ranks))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, all_grams, ranks = shared.value
        table = Lookup(all_grams, np.arange(len(all_grams)))
        for batch in batches:
            for part in slices(batch):
                keys, bounds = grams(Words(part["text"]))
                langs, scores = [], np.zeros(part.num_rows)
                for i, lettered in enumerate(part["lettered"].to_pylist()):
                    if not lettered or not names:
                        langs.append(UNKNOWN)
                        continue
                    away = out_of_place(keys[bounds[i] : bounds[i + 1]], table, ranks)
                    best = int(away.argmin())
                    langs.append(names[best])
                    scores[i] = 1 - away[best]
                yield pa.record_batch({"id": part["id"], "held_out": part["held_out"], "lang_pred": langs, "score": scores})

    asked = docs.select(
        F.col(id_column).alias("id"), (~learnt).alias("held_out"), F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, held_out boolean, lang_pred string, score double"
    return asked.mapInArrow(predict, schema).withColumnRenamed("id", id_column)
