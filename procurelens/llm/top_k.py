"""Exact top-k search by inner product with block-at-a-time pruning.

Every task holds a part of the vectors as blocks: a forward index (the block's rows) and the
largest and smallest value of each term. For a query these give a bound on any score in a
block. Blocks are scored in falling order of their bound, until it is below the query's k-th
best score, which a task carries on from one batch of rows to the next.

Queries are sent to the tasks in lots of bounded size, one lot after the other; each reads all
vectors. The queries of a lot are rows as well, so their scores with each other tell beforehand
what the k-th best score is at least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.staging import staged
from procurelens.session import new_work_folder

BLOCK_ROWS = 256
LOT_QUERIES = 4096
NONE = -(2.0**62)
NO_ID = np.iinfo(np.int64).max
FOUND = "query_id long, vec_id long, score long"


def _matrix(ids: pa.Array, vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number components, shorter vectors filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = np.arange(max(lengths, default=0))[None, :] < lengths[:, None]
    matrix = np.zeros(filled.shape)
    matrix[filled] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return ids.to_numpy(), matrix


def _widened(matrix: np.ndarray, terms: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, terms - matrix.shape[1])))


def _blocks(ids: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and rows in blocks; rows with the same strongest term stand together, so that blocks have narrow ranges."""
    if rows.shape[1]:
        strongest = np.abs(rows).argmax(1)
        order = np.lexsort((ids, rows[np.arange(len(rows)), strongest] > 0, strongest))
        ids, rows = ids[order], rows[order]
    blocks = []
    for at in range(0, len(ids), BLOCK_ROWS):
        own = at + np.argsort(ids[at : at + BLOCK_ROWS], kind="stable")
        blocks.append((ids[own], rows[own]))
    return blocks


class Best:
    """The k best scores and ids of each query among the rows seen so far, ties to smaller ids.

    ``least`` gives scores that the k-th best is known to reach; rows below are left out. ``scored`` counts the pairs of a query
    and a block that were scored, ``bounded`` all there were.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray | None = None):
        self.query_ids, self.queries = query_ids, queries
        self.scores = np.full((len(queries), k), NONE) if least is None else np.repeat(least[:, None], k, 1)
        self.ids = np.full((len(queries), k), NO_ID)
        self.scored = self.bounded = 0

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """See more rows, block by block, until no block left can hold a better one."""
        terms = max(rows.shape[1], self.queries.shape[1])
        queries, blocks = _widened(self.queries, terms), _blocks(ids, _widened(rows, terms))
        if not blocks or not len(queries):
            return
        high = np.array([r.max(0, initial=NONE) for _, r in blocks])
        low = np.array([r.min(0, initial=-NONE) for _, r in blocks])
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        ranked = np.argsort(-bounds, axis=1, kind="stable")
        self.bounded += bounds.size
        for turn in range(len(blocks)):
            block = ranked[:, turn]
            active = np.flatnonzero(bounds[np.arange(len(queries)), block] >= self.scores[:, -1])
            if not len(active):
                break
            self.scored += len(active)
            for b in np.unique(block[active]):
                q = active[block[active] == b]
                self._score(q, queries[q], *blocks[b])

    def _score(self, q: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        scores = queries @ rows.T
        scores[self.query_ids[q][:, None] == ids[None, :]] = NONE
        top = np.argsort(-scores, axis=1, kind="stable")[:, : self.ids.shape[1]]
        found = np.take_along_axis(scores, top, 1)
        joined = np.concatenate([self.scores[q], found], 1)
        joined_ids = np.concatenate([self.ids[q], np.where(found > NONE, ids[top], NO_ID)], 1)
        keep = np.lexsort((joined_ids, -joined), axis=1)[:, : self.ids.shape[1]]
        self.scores[q], self.ids[q] = np.take_along_axis(joined, keep, 1), np.take_along_axis(joined_ids, keep, 1)


def _searcher(lot, k: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*lot.value[:2], k, lot.value[2])
        for batch in batches:
            best.add(*_matrix(batch["id"], batch["vector"], scale))
        found = best.ids < NO_ID
        yield pa.record_batch(
            {"query_id": np.repeat(best.query_ids, found.sum(1)), "vec_id": best.ids[found], "score": best.scores[found].astype(np.int64)})

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's k best rows by inner product of floor(scale * x) components: query_id, rank, vec_id, score.

    Every row is a candidate but those with the query's id. Rows whose id or vector is null, or whose vector holds
    a null or a non-finite number, take no part; a shorter vector counts as filled up with zeros. Ties go to smaller
    ids; with fewer than k candidates all are returned.
    """
    spark = vectors.sparkSession
    value = F.col("vector")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asked"))
    rows = rows.filter(F.col("id").isNotNull() & value.isNotNull() & sound)
    asked = staged(rows.filter("asked").select("id", "vector"), "queries")
    lots = max(1, -(-asked.count() // LOT_QUERIES))
    path = new_work_folder(spark, "nearest")
    for number in range(lots):
        lot = asked.filter(F.pmod(F.xxhash64("id"), F.lit(lots)) == number).toArrow().combine_chunks()
        query_ids, queries = _matrix(lot["id"].combine_chunks(), lot["vector"].combine_chunks(), scale)
        among = Best(query_ids, queries, k)
        among.add(query_ids, queries)
        shared = spark.sparkContext.broadcast((query_ids, queries, among.scores[:, -1]))
        rows.select("id", "vector").mapInArrow(_searcher(shared, k, scale), FOUND).write.mode("append").parquet(path)
        shared.destroy()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(FOUND).parquet(path)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
