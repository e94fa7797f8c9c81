"""Mix sources to target weights along a low-discrepancy schedule.

Every source's documents form a line of words in shuffled order, which may run twice. The
mix is a sequence of slots: golden-ratio points, mapped through the sources' cumulative
shares, name the source of each slot, so every stretch of the mix is close to the shares. The
k-th slot of a source plays the k-th block of its line; blocks of a source hold equally many
words, and end where its target does. Ranks and places in a line are sums over chunks plus
sums inside a chunk, so no task needs a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
CHUNK_ROWS = 4096
MAX_REPEATS = 2


def before_in_group(rows: DataFrame, group: str, chunk: str, order: list, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the group, ordered by chunk and then ``order``."""
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        rows.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
        .select(group, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_chunk_start"))
    )
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return placed.join(chunks, [group, chunk]).withColumn(name, F.col(name) + F.col("_chunk_start")).drop("_chunk_start")


def source_targets(sizes: DataFrame, weights: list[float], share: float) -> DataFrame:
    """Words that each source gives to a mix of ``share`` times all words.

    ``sizes`` has source and size. Sources in code point order, null last, take ``weights`` in turn. A target
    stops at MAX_REPEATS times its source's size and the rest is shared anew by weight: all others stand at one
    level times their weight, which is the largest of the levels that follow from filling sources in the order
    in which they fill up.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("_cap") / F.col("weight"), "source_no")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = share * F.sum("source_size").over(everything)
    level = (wanted - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("_cap", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
        .withColumn("_level", level)
        .withColumn("target", F.least("_cap", F.col("weight") * F.max("_level").over(everything)))
        .drop("_cap", "_level")
    )


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The mix's slots: slot, source_no and the slot's rank among its source's.

    Every source opens with one slot; the others follow golden-ratio points in its share of the targets.
    """
    spark = sources.sparkSession
    total, count = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    cells, slots = max(1024, 2 * count), int(total // block_words)
    cumulative = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("target").over(cumulative) / F.lit(total or 1.0)
    ranges = sources.select("source_no", high.alias("high"), (F.col("target") / F.lit(total or 1.0)).alias("width"))
    ranges = ranges.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
    ranges = ranges.withColumn("high", F.when(F.col("high") >= 1 - 1e-12, 2.0).otherwise(F.col("high"))).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.least("high", F.lit(1.0)) * cells)))
    )
    point = F.col("slot") * GOLDEN
    drawn = (
        spark.range(slots).select((F.col("id") + count).alias("slot"))
        .withColumn("point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * cells))
        .join(ranges, "cell").filter("point >= low and point < high").select("slot", "source_no")
    )
    slots = sources.select(F.col("source_no").cast("long").alias("slot"), "source_no").unionByName(drawn)
    slots = slots.withColumn("chunk", F.floor(F.col("slot") / CHUNK_ROWS))
    return before_in_group(slots, "source_no", "chunk", ["slot"], F.lit(1), "rank").drop("chunk")


def mix(docs: DataFrame, weights: list[float], share: float, block_words: int = 4096, id_column: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` (id, source, text) with what the mix takes of them.

    Returns the id, source, size (words), source_size, target, taken (words the mix takes, repeats counted) and
    first_slot (where the mix first plays the document; null if never). A null text has no words; a null source
    is a source of its own; repeated rows count each. The order depends on ids and sizes alone, so reruns agree.
    """
    sized = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    sources = staged(source_targets(sized, weights, share), "sources")
    slots = staged(schedule(sources, block_words), "slots")
    blocks = slots.groupBy("source_no").agg(F.count("*").alias("blocks"))
    length = F.greatest(F.ceil(F.floor("target") / F.col("blocks")), F.lit(1))
    sources = sources.join(blocks, "source_no").withColumn("length", length).withColumn("end", F.floor("target"))

    chunks = max(1, sized.count() // CHUNK_ROWS)
    shuffled = F.xxhash64("id", F.lit(7))
    line = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    line = line.withColumn("order", shuffled).withColumn("chunk", F.floor((F.shiftright("order", 11) / 2.0**53 + 0.5) * chunks))
    line = before_in_group(line, "source_no", "chunk", ["order", "id", "size", "row"], F.col("size"), "place")
    runs = line.withColumn("place", F.explode(F.array(*[F.col("place") + k * F.col("source_size") for k in range(MAX_REPEATS)])))
    runs = runs.filter("size > 0 and place < end").withColumn("stop", F.least(F.col("place") + F.col("size"), F.col("end")))
    pieces = runs.withColumn("rank", F.explode(F.sequence(F.floor(F.col("place") / F.col("length")), F.floor((F.col("stop") - 1) / F.col("length")))))
    words = F.least("stop", (F.col("rank") + 1) * F.col("length")) - F.greatest("place", F.col("rank") * F.col("length"))
    played = pieces.select("row", "source_no", "rank", words.alias("words")).join(slots, ["source_no", "rank"])
    taken = played.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return line.join(taken, "row", "left").select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot",
    )


def apply_mix(docs: DataFrame, weights: list[float], share: float, id_column: str = "doc_id") -> DataFrame:
    """The mix as rows of ``docs``: each document as often as the mix takes it, to the nearest whole copy.

    Documents are whole, so a source's words differ from its target by less than the document that it ends in.
    Documents without words stay once.
    """
    taken = mix(docs, weights, share, id_column=id_column).groupBy(F.col(id_column).alias("_id")).agg(
        F.max(F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")))).cast("int").alias("_copies")
    )
    found = docs.join(taken.filter("_copies > 0"), docs[id_column].eqNullSafe(F.col("_id")))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])
