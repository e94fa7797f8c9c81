"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every document gets minima over its distinct word shingles. Bands of them are hashed; the two
   low bits of each are packed into a signature. Documents with equal sets become one.
2. Documents that share a band with another are linked to the band's smallest id. The connected
   families that follow hold every pair that the bands find. Their number and width follow from the
   limit, so that a pair just at it is missed with a chance below MISSED.
3. Inside a family, packed signatures give each pair's similarity from bit counts, corrected for
   chance agreement. Pairs five deviations below the limit are ruled out; the others are compared
   on full sets, unless their documents are already connected. A family above CELL_SHINGLES is dealt
   out in parts, and each pair of parts compared in a task of its own, so no task holds more.

Only connections leave a task, never all pairs of a family.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.components import components
from procurelens.llm.staging import staged
from procurelens.llm.text import Words, distinct_in_rows, mix, row_sums, shingles, slices

WIDTH = 5
MISSED = 0.00001
MAX_MINIMA = 150
LOW_BITS = 2
PER_LONG = 64 // LOW_BITS
CELL_SHINGLES = 2_000_000

_U64 = np.uint64
_BAND_STEPS = np.random.default_rng(20).integers(1, 1 << 63, 5, dtype=np.uint64) | _U64(1)
_EVEN = _U64(0x5555555555555555)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, and the row bounds."""
    words = Words(texts)
    return distinct_in_rows(*shingles(words.hashes(), words.rows, WIDTH))


def layout(percent: int) -> tuple[int, int]:
    """How many bands of how many minima find pairs of at least ``percent`` (1 to 100) percent similarity.

    The widest bands, of five minima at most, that need no more than MAX_MINIMA in all; single minima where none do.
    A limit above 85 percent takes the layout for 85, as fewer minima would estimate similarity too loosely.
    """
    for width in range(5, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 85) / 100) ** width)))
        if bands * width <= MAX_MINIMA:
            break
    return bands, width


def minima(sets: np.ndarray, rows: np.ndarray, number: int) -> np.ndarray:
    """``number`` minima for each row that has shingles."""
    draw = np.random.default_rng(85)
    factors, turns = (draw.integers(1, 1 << 63, number, dtype=np.uint64) for _ in range(2))
    starts = rows[:-1][np.diff(rows) > 0]
    made = np.empty((len(starts), number), np.uint64)
    for k in range(number) if len(starts) else ():
        made[:, k] = np.minimum.reduceat((sets ^ turns[k]) * (factors[k] | _U64(1)), starts)
    return made


def packed(lows: np.ndarray) -> np.ndarray:
    """The low bits of each row's minima, PER_LONG to a number."""
    lows = np.pad(lows & _U64((1 << LOW_BITS) - 1), ((0, 0), (0, -lows.shape[1] % PER_LONG)))
    places = np.arange(PER_LONG, dtype=np.uint64) * _U64(LOW_BITS)
    return np.bitwise_or.reduce(lows.reshape(len(lows), -1, PER_LONG) << places, axis=2)


def similarity(one: np.ndarray, others: np.ndarray, number: int) -> np.ndarray:
    """Estimated set similarity of packed signatures of ``number`` minima: the share of equal low bits, less those equal by chance."""
    unlike = one ^ others
    unlike = (unlike | (unlike >> _U64(1))) & _EVEN
    equal = 1 - np.bitwise_count(unlike).sum(-1) / number
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def _describe(batches: Iterator[pa.RecordBatch], number: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets, rows = shingle_sets(part["text"])
            some = np.diff(rows) > 0
            low = minima(sets, rows, number * width)
            bands = mix((low.reshape(-1, number, width) * _BAND_STEPS[:width]).sum(2) + np.arange(number, dtype=np.uint64))
            bits = packed(low)

            def column(values: np.ndarray) -> pa.Array:
                ends = np.concatenate([[0], np.cumsum(np.where(some, values.shape[1], 0))]).astype(np.int32)
                return pa.ListArray.from_arrays(ends, values.reshape(-1).view(np.int64))

            yield pa.record_batch(
                {
                    "id": part["id"], "n_shingles": np.diff(rows), "sum_1": row_sums(sets, rows).view(np.int64),
                    "sum_2": row_sums(mix(sets + _U64(1)), rows).view(np.int64), "bands": column(bands), "bits": column(bits),
                }
            )


def connect(ids: np.ndarray, parts: np.ndarray, bits: np.ndarray, sets: np.ndarray, rows: np.ndarray, percent: int) -> np.ndarray:
    """The smallest id that each document is connected to by pairs of at least ``percent`` similarity.

    With two parts, only pairs across them count. Pairs that are already connected aren't compared.
    """
    size = np.diff(rows)
    terms, local = np.unique(sets, return_inverse=True)
    group, across = np.arange(len(ids)), len(np.unique(parts)) > 1
    limit, number = percent / 100, math.prod(layout(percent))
    chance = 0.5**LOW_BITS
    equal = limit * (1 - chance) + chance
    floor = limit - 5 * np.sqrt(equal * (1 - equal) / number) / (1 - chance)
    marked = np.zeros(len(terms), np.int64)
    for x in range(len(ids) - 1):
        later = np.arange(x + 1, len(ids))
        later = later[(group[later] != group[x]) & (100 * np.minimum(size[later], size[x]) >= percent * np.maximum(size[later], size[x]))]
        if across:
            later = later[parts[later] != parts[x]]
        later = later[similarity(bits[x], bits[later], number) >= floor]
        if not len(later):
            continue
        own = local[rows[x] : rows[x + 1]]
        marked[own] = 1
        bounds = np.concatenate([[0], np.cumsum(size[later])])
        at = np.arange(bounds[-1]) + np.repeat(rows[:-1][later] - bounds[:-1], size[later])
        common = np.add.reduceat(marked[local[at]], bounds[:-1])
        marked[own] = 0
        linked = later[100 * common >= percent * (size[x] + size[later] - common)]
        group[np.isin(group, group[linked])] = group[x]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    return smallest[group]


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that share at least ``percent`` percent of their distinct five-word shingles, transitively.

    Returns the id (64-bit), n_shingles, component_id (the smallest id in the group) and kept (whether the document
    is that one). A text of fewer than five words has its whole sequence as its only shingle; a text without
    words, or null, is alone. Rows that repeat an id count as copies; a row without an id is alone.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = "id long, n_shingles long, sum_1 long, sum_2 long, bands array<long>, bits array<long>"
    bands = layout(percent)
    described = staged(texts.mapInArrow(lambda batches: _describe(batches, *bands), schema), "signatures")
    sums = ["sum_1", "sum_2", "n_shingles"]
    sets = described.filter("n_shingles > 0 and id is not null").groupBy(*sums).agg(F.min("id").alias("first"))
    sets = staged(sets, "sets")
    firsts = described.join(sets.select(F.col("first").alias("id")), "id", "left_semi")

    banded = firsts.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last")
    families = components(banded.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    families = families.unionByName(families.select(F.col("component").alias("id"), "component").distinct())

    members = staged(families.join(firsts.select("id", "n_shingles", "bits").dropDuplicates(["id"]), "id"), "members")
    parts = members.groupBy("component").agg(F.ceil(2 * F.sum("n_shingles") / CELL_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    cells = members.drop("n_shingles").join(parts, "component").withColumn("part", part)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    cells = cells.withColumn("other", other).select(
        "id", "component", "bits", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        found = [shingle_sets(piece["text"]) for piece in slices(table)]
        sizes = np.concatenate([np.diff(rows) for _, rows in found])
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        rows = np.concatenate([[0], np.cumsum(sizes)])
        return pa.table({"a": ids, "b": connect(ids, table["part"].to_numpy(), bits, np.concatenate([s for s, _ in found]), rows, percent)})

    linked = texts.join(cells, "id").groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
    groups = components(linked).withColumnRenamed("id", "first")
    found = described.select("id", *sums).join(sets, sums, "left").join(groups, "first", "left")
    own = F.when((F.col("n_shingles") == 0) | F.col("id").isNull(), F.col("id")).otherwise(F.coalesce("component", "first"))
    return found.select(
        F.col("id").alias(id_column), "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept")
    )
