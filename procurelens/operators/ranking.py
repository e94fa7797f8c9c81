"""Dense 1..n ordinals over a total order without funnelling rows through one task.

``row_number()`` over an unpartitioned window sorts every row in a single task. Here the
rows are range-partitioned on the sort key (balanced by sampling), sorted inside each
partition, and numbered locally; a per-partition count table (one row per partition, so
its size is bounded by the partition count, never by the data) supplies the offsets and is
broadcast back. Ranking within groups subtracts each group's first global ordinal.

The locally numbered rows are checkpointed to the shared checkpoint folder before they are
read twice (for the counts and for the numbering): a recomputed range shuffle could sample
different bounds, so both reads must see one frozen partitioning, and the upstream plan
runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id() = partition index << 33 | row index in partition


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordinal_rank(
    df: DataFrame,
    order: Sequence[Column],
    within: Sequence[str] = (),
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1..n by ``order`` (a total order), restarting per ``within`` group.

    ``order`` must break every tie, so the numbering is deterministic and a recomputed
    partition gets the same numbers after a lost executor. ``within`` may have any number of
    groups: Spark broadcasts their first ordinals only while they are few.
    """
    keys = [F.col(c).asc_nulls_last() for c in within] + list(order)
    n = _partitions(df, partitions)
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    local = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    ).checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn("_g", F.col("_off") + F.col("_pos") + 1)
    if within:
        firsts = numbered.groupBy(*within).agg(F.min("_g").alias("_g0"))
        numbered = numbered.join(firsts, [numbered[c].eqNullSafe(firsts[c]) for c in within]).select(
            numbered["*"], firsts["_g0"]
        ).withColumn("_g", F.col("_g") - F.col("_g0") + 1).drop("_g0")
    return numbered.withColumn(rank_col, F.col("_g").cast("long")).drop("_pid", "_pos", "_off", "_g")
