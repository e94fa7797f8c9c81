"""Text quality by the votes of the nearest labelled texts in a latent-semantic space.

A text's terms are how it is written rather than what it says: runs of three character classes
(letters by case, digits, each punctuation mark, white space), word lengths, and how many of its
words repeat the last one and of its word triples any earlier one. Weighted by rarity and reduced by a singular value
decomposition of labelled texts, they give short vectors. The cosine of every document with all
labelled vectors is exact, in blocks; the nearest vote with a weight that grows with similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.text import Words, distinct_in_rows, raw_bytes, row_sums, shingles, slices

TERMS = 1024
LENGTHS = 24
DIMENSIONS = 48
NEIGHBOURS = 25
SHARPNESS = 8
MAX_LABELLED = 6000

_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = 1
_CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[10] = 4
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASS[_MARKS] = np.arange(5, 5 + len(_MARKS))


def terms(texts: pa.Array) -> np.ndarray:
    """One row per text with the square roots of its terms' shares; zeros for a text without words."""
    data, offsets = raw_bytes(texts)
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)
    kind = _CLASS[data]
    hashed = TERMS - LENGTHS - 3
    runs = ((kind[:-2] * 64 + kind[1:-1]) * 64 + kind[2:]) * 2654435761 % (1 << 32) % hashed if len(kind) > 2 else kind[:0]
    whole = row[2:] == row[:-2]
    words = Words(texts)
    count = np.diff(words.rows)
    made = np.bincount(row[2:][whole] * TERMS + runs[whole], minlength=len(size) * TERMS).reshape(-1, TERMS).astype(np.float64)
    made /= np.maximum(made.sum(1, keepdims=True), 1)
    length = np.minimum(words.ends - words.starts, LENGTHS) - 1
    lengths = np.bincount(np.repeat(np.arange(len(size)), count) * LENGTHS + length, minlength=len(size) * LENGTHS).reshape(-1, LENGTHS)
    made[:, hashed : hashed + LENGTHS] = lengths / np.maximum(count, 1)[:, None]
    hashes = words.hashes()
    again = np.zeros(len(hashes), np.int64)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.rows[:-1][count > 0]] = 0
    made[:, -3] = row_sums(again, words.rows) / np.maximum(count, 1)
    triples, rows = shingles(hashes, words.rows, 3)
    fresh = np.diff(distinct_in_rows(triples, rows)[1]) / np.maximum(np.diff(rows), 1)
    made[:, -2], made[:, -1] = fresh, 1 - fresh
    made[count == 0] = 0
    return np.sqrt(made)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class Voters:
    """Labelled texts as vectors, and the projection that makes vectors of other texts."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0)))
        weighted = _units(rows * (1 + rarity))
        strengths, directions = np.linalg.eigh(weighted.T @ weighted)
        axes = directions[:, np.argsort(-strengths)[:DIMENSIONS]]
        self.projection = (1 + rarity)[:, None] * axes
        self.vectors, self.labels = _units(rows @ self.projection), labels.astype(np.float64)
        self.prior = float(labels.mean()) if len(labels) else 0.5

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely label 1 is, from the NEIGHBOURS most similar labelled texts; the labels' mean without any."""
        scores = np.full(len(rows), self.prior)
        some = np.flatnonzero(rows.any(1))
        if len(some) and len(self.labels):
            cosines = _units(rows[some] @ self.projection) @ self.vectors.T
            near = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
            weights = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6) ** SHARPNESS
            scores[some] = (weights * self.labels[near]).sum(1) / weights.sum(1)
        return scores


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            made = terms(part["text"]).astype(np.float32)
            yield pa.record_batch({"label": part["label"], "terms": pa.FixedSizeListArray.from_arrays(made.reshape(-1), TERMS).cast(pa.list_(pa.float32()))})


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Voters:
    """Voters from ``labels`` (id, label 0 or 1): MAX_LABELLED of them at most, drawn by a hash of the id."""
    drawn = labels.filter(F.col("id").isNotNull() & F.col("label").isNotNull()).orderBy(F.xxhash64("id"), "label").limit(MAX_LABELLED)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(drawn), "id").select(F.col("label").cast("long"), "text")
    found = found.mapInArrow(_terms_of, "label long, terms array<float>").toArrow()
    rows = np.concatenate([np.zeros(0, np.float32), *[c.flatten().to_numpy() for c in found["terms"].chunks]]).reshape(-1, TERMS)
    return Voters(rows.astype(np.float64), found["label"].to_numpy())


def score(docs: DataFrame, voters: Voters, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and quality_score (0 to 1) of every row. A null text counts as empty; a text without words gets the
    mean of the labels."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch({"id": part["id"], "quality_score": shared.value.score(terms(part["text"]))})

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, quality_score double"
    return texts.mapInArrow(vote, schema).withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, voters: Voters, limit: float, text_column: str = "text") -> DataFrame:
    """The rows, whole, whose text scores at least ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                yield part.filter(pa.array(shared.value.score(terms(part[text_column])) >= limit))

    return docs.mapInArrow(keep, docs.schema)
