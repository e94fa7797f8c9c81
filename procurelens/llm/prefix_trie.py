"""A trie of conversations by their common first turns, built as a burst trie on Spark.

A conversation is a path of turn ids. All paths start in one container under the trie's root. A
container with more than a set number of conversations bursts: its head becomes a node, and what
follows it is dealt into new containers by the next turn id. This goes on, one level per step, until
no container is too large, so conversations that share their first turns spread over tasks however
many they are. The remaining containers are sorted and swept into nodes in one pass each. Heads get
their figures from sums over the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.staging import staged

CONTAINER_ROWS = 256
ID_BYTES = 20
HASHED_TOGETHER = 50_000
_NOTHING = hashlib.sha256().hexdigest()
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_id(role: Column, text: Column) -> Column:
    """40 hexadecimal digits for a turn: the MD5 sum of role and text, then the text's UTF-8 bytes as a number."""
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(said), F.lower(F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def turn_lists(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, its turn ids by turn (null first), role and text.

    Null roles and texts are empty. A conversation's turn ids, 40 bytes each, have to fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    numbered = conversations.select("conv_id", F.row_number().over(order).alias("no"), turn_id(role, text).alias("id"))
    lists = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("no", "id"))).alias("turns"))
    return lists.select("conv_id", F.col("turns.id").alias("turns"))


def _head(depth: int | Column) -> Column:
    """A key for the first ``depth`` turns of a path."""
    length = depth * ID_BYTES if isinstance(depth, Column) else F.lit(depth * ID_BYTES)
    return F.md5(F.substring(F.col("path"), F.lit(1), length))


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def _burst(paths: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Containers of at most ``limit`` rows, and the heads of larger ones with the conversations that end there."""
    active = paths.withColumn("parent", F.lit(None).cast("long"))
    closed, heads, ends, depth = [], [], [], 0
    while True:
        sizes = active.groupBy(_head(depth).alias("head")).agg(
            F.count("*").alias("n"), F.min("conv_id").alias("first"), F.first("parent").alias("above"), F.first("path").alias("one")
        )
        large = staged(sizes.filter(F.col("n") > limit), "heads")
        if large.isEmpty():
            closed.append(active.withColumn("depth", F.lit(depth)))
            break
        heads.append(large.select("head", F.substring("one", 1, depth * ID_BYTES).alias("path"), F.lit(depth).alias("depth"), "n", "first", "above"))
        dealt = staged(active.withColumn("head", _head(depth)).join(large.select("head", "n", "first"), "head", "left"), "containers")
        closed.append(dealt.filter("n IS NULL").select("conv_id", "path", "parent", F.lit(depth).alias("depth")))
        over = F.octet_length("path") > depth * ID_BYTES
        ends.append(dealt.filter(F.col("n").isNotNull() & ~over).select("head", "conv_id"))
        active = dealt.filter(F.col("n").isNotNull() & over).select("conv_id", "path", F.col("first").alias("parent"))
        depth += 1
    return _union(closed), _union(heads) if heads else None, _union(ends) if ends else None


class _Node:
    """A node while the sweep is below it. Its children's rows wait for its smallest conversation."""

    __slots__ = ("bytes", "children", "depth", "ends", "first", "leaves", "n", "rows", "saved")

    def __init__(self, depth: int, size: int):
        self.depth, self.bytes = depth, size
        self.first, self.n, self.children, self.leaves, self.saved, self.ends, self.rows = None, 0, 0, 0, 0, [], []

    def count(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n += n

    def closed(self) -> list:
        self.leaves += self.children == 0
        self.saved += (self.n - 1) * self.bytes
        digest = hashlib.sha256(",".join(map(str, sorted(self.ends))).encode()).hexdigest()
        return [self.first, self.depth, None, self.n, self.children, self.leaves, self.saved, digest]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose rows come sorted by path; a container's top node also names its head."""
    schema = pa.schema(
        [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (f.split() for f in f"{_NODE}, head string".split(", "))]
    )
    stack, done = [], []
    path, top, head, parent = b"", None, None, None

    def close(above: int) -> None:
        """Close nodes deeper than ``above``; a container's top node closes the container."""
        while stack and stack[-1].depth > above:
            node = stack.pop()
            row = node.closed()
            for child in node.rows:
                child[2] = node.first
            done.extend([*child, None] for child in node.rows)
            if stack:
                outer = stack[-1]
                outer.count(node.first, node.n)
                outer.children += 1
                outer.leaves += node.leaves
                outer.saved += node.saved
                outer.rows.append(row)
            else:
                row[2] = parent
                done.append([*row, head])

    def made() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(column, f.type) for column, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
        done.clear()
        return batch

    for batch in batches:
        for conv, new, depth, above in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "depth", "parent")), strict=True):
            start = depth * ID_BYTES
            if stack and (depth != top or new[:start] != path[:start]):
                close(-1)
            same = depth if stack else depth - 1
            while stack and same < stack[-1].depth and new[same * ID_BYTES : (same + 1) * ID_BYTES] == path[same * ID_BYTES : (same + 1) * ID_BYTES]:
                same += 1
            close(same)
            if not stack:
                top, parent = depth, above
                head = hashlib.md5(new[: max(start - ID_BYTES, 0)]).hexdigest() if depth else None
            for level in range(same + 1, len(new) // ID_BYTES + 1):
                stack.append(_Node(level, int.from_bytes(new[level * ID_BYTES - 4 : level * ID_BYTES], "big") if level else 0))
            stack[-1].count(conv, 1)
            stack[-1].ends.append(conv)
            path = new
        if len(done) > 10_000:
            yield made()
    close(-1)
    if done:
        yield made()


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids under one head as comma-joined texts of bounded length."""
    head, ids = None, []

    def run() -> pa.RecordBatch:
        return pa.record_batch({"head": [head], "first": pa.array([ids[0]], pa.int64()), "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for new, conv in zip(batch["head"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if ids and (new != head or len(ids) == HASHED_TOGETHER):
                yield run()
                ids = []
            head = new
            ids.append(conv)
    if ids:
        yield run()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each head's texts, joined by commas in the order they come."""
    head, digest = None, None
    for batch in batches:
        for new, ids in zip(batch["head"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if new != head:
                if head is not None:
                    yield pa.record_batch({"head": [head], "ends_sha256": [digest.hexdigest()]})
                head, digest = new, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if head is not None:
        yield pa.record_batch({"head": [head], "ends_sha256": [digest.hexdigest()]})


def _digests(ends: DataFrame) -> DataFrame:
    """Per head, the digest of the ids that end there: sorted and joined in many tasks, hashed as a stream of long texts."""
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = ends.repartitionByRange(parts, "head", "conv_id").sortWithinPartitions("head", "conv_id").mapInArrow(
        _joined_ids, "head string, first long, ids string"
    )
    return runs.repartition(parts, "head").sortWithinPartitions("head", "first").select("head", "ids").mapInArrow(
        _hashed, "head string, ends_sha256 string"
    )


def _head_nodes(heads: DataFrame, ends: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes of burst containers, from the containers right below them and the heads in their subtrees."""
    tops = nodes.filter("head IS NOT NULL").groupBy("head").agg(
        F.count("*").alias("tops"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    below = heads.filter("depth > 0").select(_head(F.col("depth") - 1).alias("head")).groupBy("head").agg(F.count("*").alias("below"))
    size = F.when(F.col("depth") > 0, F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long")).otherwise(0)
    own = heads.join(tops, "head", "left").join(below, "head", "left").select(
        "head", "path", "depth", "n", "first", "above",
        (F.coalesce("tops", F.lit(0)) + F.coalesce("below", F.lit(0))).alias("n_children"),
        F.coalesce("leaves", F.lit(0)).alias("leaves"),
        (F.coalesce("saved", F.lit(0)) + (F.col("n") - 1) * size).alias("saved"),
    )
    own = staged(own.withColumn("leaves", F.col("leaves") + (F.col("n_children") == 0).cast("long")), "head_sums")
    up = own.select("path", "leaves", "saved", F.explode(F.sequence(F.lit(0), "depth")).alias("level"))
    sums = up.groupBy(_head(F.col("level")).alias("head")).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return own.join(sums, "head").join(_digests(ends), "head", "left").select(
        F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("above").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
    )


def prefix_trie(lists: DataFrame, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """One row per distinct run of first turns, the empty one included, over ``lists`` (conv_id, turns from ``turn_lists``).

    conv_id is the smallest conversation that starts with the node's turns, n_convs how many do; parent_conv_id is the
    parent's conv_id (null at the root). n_leaves and saved_tokens sum up the node's subtree: its nodes without children,
    and the bytes of last texts times conversations but one, which a store that shares prefixes saves. ends_sha256 is the
    digest of the ids that end at the node, ascending and comma-joined. Conversations without turns end at the root;
    without conversations there is no node.
    """
    path = F.unhex(F.array_join("turns", ""))
    paths = staged(lists.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path")), "paths")
    closed, heads, ends = _burst(paths, container_rows)
    parts = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    container = F.md5(F.substring(F.col("path"), F.lit(1), F.col("depth") * ID_BYTES))
    swept = closed.repartition(parts, container).sortWithinPartitions("path", "conv_id").mapInArrow(_sweep, f"{_NODE}, head string")
    if heads is None:
        return swept.drop("head")
    nodes = staged(swept, "nodes")
    return nodes.drop("head").unionByName(_head_nodes(heads, ends, nodes))
