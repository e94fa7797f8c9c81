"""Token ids as flat binary files that training jobs memory-map.

Documents are range-partitioned and sorted by id, or shuffled; each partition writes one shard of three
little-endian files: ``.tokens`` (unsigned ids end to end, 16 bits wide when the vocabulary
allows, else 32), ``.offsets`` (64-bit token positions, one more than documents) and ``.ids``
(64-bit document ids). A shard's base in the whole corpus is the prefix sum of the shards
before it. Files go through the file system that the folder's URI names; a task writes to a
name of its own and then renames, so a repeated task leaves whole files.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.staging import staged
from procurelens.llm.text import slices

PIECES_KEPT = 1_200_000
LOT_BYTES = 8 << 20
MARKS = '.,;:!?#$%&*|"()'
# Letters that a normalizer turns into a letter and an accent, which isn't set apart from a mark behind it.
SPLIT_LETTERS = "".join(c for c in map(chr, range(128, 0xFB50)) if c.isalpha() and not normalize("NFC", c).lower().isalpha())


class WordEncoder:
    """Encodes texts in lots, each distinct word of a lot once.

    For tokenizers that drop white space and case: a text's ids are then its words' ids end to end. Where letters
    are set apart from marks, a word's letters are encoded without the marks around it, many words in one call,
    which the tokens that end a word cut apart again. The ids of up to PIECES_KEPT such pieces are remembered.
    """

    def __init__(self, tokenizer_json: str, dtype: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.dtype = Tokenizer.from_str(tokenizer_json), dtype
        self.end = pa.array([np.array([end_id], dtype).tobytes()], pa.large_binary())
        self.known = {}
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        letters, others = [x for x in pieces if x.isalpha()], [x for x in pieces if not x.isalpha()]
        lots = [letters[at : at + 400] for at in range(0, len(letters), 400)]
        for lot, ids in zip(lots, self._encode([" ".join(lot) for lot in lots]), strict=True):
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize).tolist()
            if len(cuts) == len(lot):
                data = ids.tobytes()
                self.known.update(zip(lot, [data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)], strict=True))
            else:
                others += lot
        self.known.update(zip(others, [x.tobytes() for x in self._encode(others)], strict=True))

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece, as bytes."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.known
        self._learn([x for x in distinct if x not in known])
        return pa.array([known[x] for x in distinct], pa.large_binary()).take(coded.indices)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        low = pc.ascii_lower(words)
        right = pc.ascii_ltrim(low, MARKS)
        core = pc.ascii_rtrim(right, MARKS)
        lettered = pc.and_not(pc.utf8_is_alpha(core), pc.match_substring_regex(core, f"[{SPLIT_LETTERS}]"))
        ids = self._look_up(pc.if_else(lettered, core, words))
        marked = pc.and_(lettered, pc.not_equal(pc.binary_length(core), pc.binary_length(low)))
        parts = [x.filter(marked).to_numpy(zero_copy_only=False).tolist() for x in (low, right, core)]
        heads = self._look_up(pa.array([a[: len(a) - len(b)] for a, b in zip(*parts[:2], strict=True)], pa.string()))
        tails = self._look_up(pa.array([b[len(c) :] for b, c in zip(*parts[1:], strict=True)], pa.string()))
        whole = pc.binary_join_element_wise(heads, ids.filter(marked), tails, pa.scalar(b"", pa.large_binary()))
        return pc.replace_with_mask(ids, marked, whole)

    def __call__(self, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
        """All texts' ids end to end, the end id after each text, and the number of ids of each."""
        if len(self.known) > PIECES_KEPT:
            self.known = {}
        split = pc.ascii_split_whitespace(texts)
        words, stops = split.flatten().dictionary_encode(), np.cumsum(pc.list_value_length(split).to_numpy())
        ids = pa.concat_arrays([self._word_ids(words.dictionary), self.end])
        made = ids.take(pa.array(np.insert(words.indices.to_numpy(), stops, len(ids) - 1)))
        _, offsets, data = made.buffers()
        stops = np.frombuffer(offsets, np.int64)[stops + np.arange(1, len(stops) + 1)]
        return data.slice(0, int(stops[-1])), np.diff(stops, prepend=0) // np.dtype(self.dtype).itemsize


_encoders: dict[int, WordEncoder] = {}


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _shard_writer(folder: str, tokenizer, dtype: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((tokenizer.value, end_id))
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(tokenizer.value, dtype, end_id)
        encode = _encoders[key]
        store, root = _open(folder)
        shard = TaskContext.get().partitionId()
        own = f"{root}/shard-{shard:06d}-{uuid.uuid4().hex}"
        ids, lengths = [], [np.zeros(1, np.int64)]
        with store.open_output_stream(f"{own}.tokens") as out:
            for batch in batches:
                for part in slices(batch, limit=LOT_BYTES):
                    made, counts = encode(part["text"])
                    out.write(made)
                    lengths.append(counts)
                    ids.append(part["id"].to_numpy())
        offsets = np.cumsum(np.concatenate(lengths)).astype("<i8")
        for kind, values in (("offsets", offsets), ("ids", np.concatenate([np.zeros(0, "<i8"), *ids]).astype("<i8"))):
            with store.open_output_stream(f"{own}.{kind}") as out:
                out.write(values.tobytes())
        for kind in ("offsets", "ids", "tokens"):
            store.move(f"{own}.{kind}", f"{root}/shard-{shard:06d}.{kind}")
        yield pa.record_batch({"shard": [shard], "docs": [len(offsets) - 1], "tokens": [int(offsets[-1])]})

    return write


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                 shuffled: bool = False) -> DataFrame:
    """Write every text's token ids, each followed by ``end_id``, to ``folder`` (a URI all executors reach).

    Returns the index of the shards: folder, shard, docs, tokens, base (tokens in the shards before it) and the
    ids' dtype. A null text counts as empty; rows with a null id are left out, since ids order the files; rows
    that repeat an id are all written; an empty table gives empty shards. With ``shuffled``, rows follow in random order
    instead, the same in every run over the same files: any stretch then has all sources in about their shares, and repeated
    documents stand apart.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    dtype = "<u2" if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    spark = docs.sparkSession
    store, root = _open(folder)
    store.create_dir(root)
    place = F.xxhash64(id_column, F.monotonically_increasing_id()) if shuffled else F.col(id_column).cast("long")
    rows = (
        docs.filter(F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), place.alias("place"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "place")
        .sortWithinPartitions("place")
        .select("id", "text")
    )
    write = _shard_writer(folder, spark.sparkContext.broadcast(text), dtype, end_id)
    shards = staged(rows.mapInArrow(write, "shard long, docs long, tokens long"), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select(
        F.lit(folder).alias("folder"), "shard", "docs", "tokens",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"), F.lit(dtype).alias("dtype"),
    )


def _mapped(store, path: str, dtype: str) -> np.ndarray:
    """The file's numbers: mapped into memory where it is a local file, else read."""
    if store.type_name == "local":
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_tokens(shards: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (its first token's place in the corpus), n_tokens and
    ids_crc32 (CRC-32 of its ids as 32-bit little-endian numbers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                store, root = _open(shard["folder"])
                name = f"{root}/shard-{shard['shard']:06d}"
                tokens = _mapped(store, f"{name}.tokens", shard["dtype"])
                offsets, ids = _mapped(store, f"{name}.offsets", "<i8"), _mapped(store, f"{name}.ids", "<i8")
                for at in range(0, len(ids), 10_000):
                    cut = offsets[at : at + 10_001]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)]
                    yield pa.record_batch(
                        {"doc_id": ids[at : at + 10_000], "start": cut[:-1] + shard["base"], "n_tokens": np.diff(cut), "ids_crc32": pa.array(sums, pa.int64())}
                    )

    spread = shards.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
