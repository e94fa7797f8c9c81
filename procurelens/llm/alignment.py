"""Which tokens of two tokenizers end together in a corpus, and how usual each such pair is.

A byte-level BPE tokenizer (A) and a sentencepiece one (B) cut the same bytes differently. Where
tokens of both end at one byte, they are linked. Documents are dealt into blocks. For every pair
of ids a block keeps a compressed bitmap of the documents that link it, and planes of further
bitmaps for the binary digits of how often beyond once they do. Blocks share no document, so the
corpus' counts of a pair are sums of popcounts; only these numbers are shuffled by pair. The
counts then go back to the blocks, whose postings hand them to the documents.

Both tokenizers break where a word ends and a space, tab or line feed follows. Texts are therefore
cut into units there, and each distinct unit is encoded and aligned once per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.staging import staged
from procurelens.llm.text import slices, tally

BLOCK_DOCS = 4096
BLOCK_KEYS = 1 << 20
PIECE = 1 << 20
UNITS_KEPT = 250_000
UNITS_A_CALL = 1000

_UNIT = re.compile(r"[ \t\n]*[^ \t\n]+|[ \t\n]+")
# White space other than space, tab and line feed, in which a run of white space may go on.
_OTHER_SPACE = re.compile(r"[^\S \t\n]")
_POSTING = "block long, doc int, pair long, plane int, n long, docs binary"
_DOCUMENT = "id {id}, n_a long, n_b long, n_groups long, groups_sha256 string"


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else one from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def units(text: str) -> list[str]:
    """The text in pieces at whose bounds both tokenizers break: each is white space and what follows up to the next."""
    found = _UNIT.findall(text)
    if not _OTHER_SPACE.search(text):
        return found
    joined, run = [], []
    for unit in found:
        run.append(unit)
        if not unit[-1].isspace():
            joined.append("".join(run))
            run = []
    return [*joined, "".join(run)] if run else joined


def _pieces(text: str) -> Iterator[str]:
    """A very long text in runs of whole units."""
    start = 0
    while len(text) - start > PIECE:
        cut = re.compile(r"(?<=\S)[ \t\n]").search(text, start + PIECE)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class Aligner:
    """Encodes units with both tokenizers and remembers their ids, links and groups."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        byte_of = _byte_of_character()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(byte_of.get(c, 0) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if any(re.search("[^▁]▁|[\t\n]", piece) for piece in pieces):
            raise ValueError("the pieces of this sentencepiece model cross the bounds of words")
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.before = len(self.b.encode("a"))
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.groups: list[str] = []
        self.whole = np.zeros(0, bool)
        self.counts = np.zeros((0, 3), np.int64)
        self.starts = np.zeros(0, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids, or None where their bytes aren't the text's. For B, the text follows a word, which then goes."""
        ids_a = self.a.encode(text, add_special_tokens=False).ids
        ids_b = self.b.encode("a" + text)[self.before :]
        data = text.encode()
        if any(b"".join(map(table.__getitem__, ids)) != data for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            return None
        return np.array(ids_a), np.array(ids_b)

    def _align(self, lot: list[str]) -> list[tuple] | None:
        """Per unit (sound, groups, n_a, n_b, pairs), from one call for all, or None if they must be encoded apart."""
        ids = self._encode("".join(lot))
        if ids is None:
            return [(False, "", 0, 0, self.pairs[:0])] if len(lot) == 1 else None
        a, b = ids
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        both = np.intersect1d(ends_a, ends_b)
        last_a, last_b = np.searchsorted(ends_a, both), np.searchsorted(ends_b, both)
        pairs = a[last_a] * len(self.bytes_b) + b[last_b]
        bounds = np.cumsum([len(unit.encode()) for unit in lot])
        at = np.searchsorted(both, bounds)
        if at[-1] >= len(both) or (both[at] != bounds).any():
            return None
        text_a, text_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        cut_a, cut_b = [0, *(last_a + 1).tolist()], [0, *(last_b + 1).tolist()]
        found, first = [], 0
        for stop in (at + 1).tolist():
            groups = ";".join(
                [",".join(text_a[cut_a[g] : cut_a[g + 1]]) + "|" + ",".join(text_b[cut_b[g] : cut_b[g + 1]]) for g in range(first, stop)]
            )
            found.append((True, groups, cut_a[stop] - cut_a[first], cut_b[stop] - cut_b[first], pairs[first:stop]))
            first = stop
        return found

    def learn(self, new: list[str]) -> None:
        """Align units that aren't known yet, many in one call; white space at a text's end stands alone."""
        alone = [unit for unit in new if unit[-1].isspace()]
        new = [unit for unit in new if not unit[-1].isspace()]
        lots = [new[at : at + UNITS_A_CALL] for at in range(0, len(new), UNITS_A_CALL)] + [[unit] for unit in alone]
        made = []
        for lot in lots:
            found = self._align(lot)
            made += found if found is not None else [self._align([unit])[0] for unit in lot]
        known = len(self.slots)
        self.slots.update((unit, known + k) for k, unit in enumerate(unit for lot in lots for unit in lot))
        self.groups += [x[1] for x in made]
        links = np.array([len(x[4]) for x in made], np.int64)
        self.whole = np.concatenate([self.whole, np.array([x[0] for x in made], bool)])
        self.counts = np.concatenate([self.counts, np.array([(x[2], x[3], len(x[4])) for x in made], np.int64).reshape(-1, 3)])
        self.starts = np.concatenate([self.starts, len(self.pairs) + np.cumsum(links) - links])
        self.pairs = np.concatenate([self.pairs, *[x[4] for x in made]])


class _Block:
    """What one block of documents gathers: figures per document, and how often each links each pair."""

    def __init__(self, number: int):
        self.number, self.ids, self.sums, self.sound, self.digests = number, [], [], [], []
        self.keys, self.found = 0, []

    def add(self, aligner: Aligner, texts: list[tuple[int, str]]) -> None:
        """Take in pieces of texts, each with its document's place in the block."""
        if len(aligner.slots) > UNITS_KEPT:
            aligner.forget()
        cut = [units(text) for _, text in texts]
        new = set().union(*cut).difference(aligner.slots)
        if new:
            aligner.learn(list(new))
        slots = [list(map(aligner.slots.__getitem__, own)) for own in cut]
        groups = aligner.groups
        for (doc, _), own in zip(texts, slots, strict=True):
            self.digests[doc].update(((";" if self.sums[doc][0] else "") + ";".join(map(groups.__getitem__, own))).encode())
            self.sums[doc] += aligner.counts[own].sum(0)
            self.sound[doc] &= bool(aligner.whole[own].all())
        flat = np.concatenate([np.array(own, np.int64) for own in slots])
        docs = np.repeat([doc for doc, _ in texts], [len(own) for own in slots])
        links = aligner.counts[flat, 2]
        place = np.arange(links.sum()) + np.repeat(aligner.starts[flat] - (np.cumsum(links) - links), links)
        self.found.append(tally(aligner.pairs[place] * BLOCK_DOCS + np.repeat(docs, links)))
        self.keys += len(self.found[-1][0])

    def documents(self) -> dict[str, pa.Array]:
        none = np.zeros(3, np.int64)
        sums = np.array([s if ok else none for s, ok in zip(self.sums, self.sound, strict=True)]).reshape(-1, 3)
        digests = [d.hexdigest() if s[0] else "" for d, s in zip(self.digests, sums, strict=True)]
        return {"id": pa.array(self.ids), "n_a": sums[:, 0], "n_b": sums[:, 1], "n_groups": sums[:, 2], "groups_sha256": digests}

    def postings(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
        """Planes of bitmaps: number, pairs, their documents in the plane, and the bitmaps."""
        if not self.found:
            return
        keys, times = tally(np.concatenate([k for k, _ in self.found]), np.concatenate([n for _, n in self.found]))
        sound = np.array(self.sound)[keys % BLOCK_DOCS]
        keys, more = keys[sound], times[sound] - 1
        plane = 0
        while len(keys):
            if plane:
                keys, more = keys[more > 0], more[more > 0]
            member = keys if plane == 0 else keys[(more & 1) > 0]
            if len(member):
                yield plane, *bitmaps(member)
            if plane:
                more = more >> 1
            plane += 1


def bitmaps(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each pair's documents, from ascending keys (pair and document): a list of 16-bit numbers, or bits once that is shorter."""
    pairs, docs = np.divmod(keys, BLOCK_DOCS)
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    size = np.diff(np.append(first, len(keys)))
    full = size >= BLOCK_DOCS // 16
    data = []
    for a, n in zip(first[full].tolist(), size[full].tolist(), strict=True):
        bits = np.zeros(BLOCK_DOCS, bool)
        bits[docs[a : a + n]] = True
        data.append(np.packbits(bits).tobytes())
    lists = docs[np.repeat(~full, size)].astype("<u2").tobytes()
    offsets = np.concatenate([[0], np.cumsum(2 * size[~full])]).astype(np.int32)
    sparse = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(lists)])
    order = np.concatenate([first[~full], first[full]])
    return pairs[order], np.concatenate([size[~full], size[full]]), pa.concat_arrays([sparse, pa.array(data, pa.binary())])


def members(maps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The documents of all bitmaps end to end, and which bitmap each comes from."""
    docs, source = [], []
    for k, data in enumerate(maps.to_pylist()):
        own = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8))) if len(data) * 8 == BLOCK_DOCS else np.frombuffer(data, "<u2")
        docs.append(own)
        source.append(np.full(len(own), k))
    return (np.concatenate(docs), np.concatenate(source)) if docs else (np.zeros(0, np.int64), np.zeros(0, np.int64))


_aligners: dict[int, Aligner] = {}


def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    key = hash((tokenizer_json, piece_model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(tokenizer_json, piece_model)
    return _aligners[key]


def _block_maker(tokenizers: Broadcast, schema: pa.Schema):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)

        def rows(block: _Block) -> Iterator[pa.RecordBatch]:
            def record(n: int, columns: dict) -> pa.RecordBatch:
                columns = {"block": np.full(n, block.number), **columns}
                return pa.record_batch(
                    [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema
                )

            yield record(len(block.ids), {"doc": np.arange(len(block.ids)), **block.documents()})
            for plane, pairs, sizes, maps in block.postings():
                for at in range(0, len(pairs), 1 << 15):
                    part = slice(at, at + (1 << 15))
                    n = len(pairs[part])
                    yield record(n, {"pair": pairs[part], "plane": np.full(n, plane), "n": sizes[part], "docs": maps[part]})

        block = None
        for batch in batches:
            runs = (run.slice(at, BLOCK_DOCS // 4) for run in slices(batch) for at in range(0, run.num_rows, BLOCK_DOCS // 4))
            for part in runs:
                if block and (len(block.ids) + part.num_rows > BLOCK_DOCS or block.keys > BLOCK_KEYS):
                    yield from rows(block)
                    block = None
                # A block is named after its first row.
                block = block or _Block(part["row"][0].as_py())
                first, count = len(block.ids), part.num_rows
                block.ids += part["id"].to_pylist()
                block.sums += [np.zeros(3, np.int64) for _ in range(count)]
                block.sound += [True] * count
                block.digests += [hashlib.sha256() for _ in range(count)]
                texts = [(first + k, " " + text) for k, text in enumerate(part["text"].to_pylist()) if text]
                if sum(len(text) for _, text in texts) <= PIECE:
                    if texts:
                        block.add(aligner, texts)
                else:
                    for doc, text in texts:
                        for piece in _pieces(text):
                            block.add(aligner, [(doc, piece)])
        if block:
            yield from rows(block)

    return make


def blocks(docs: DataFrame, tokenizer_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The written blocks of ``docs``: a row per document with its figures, and a row per pair and plane with a bitmap."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        tokenizers = spark.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    schema = f"{_POSTING}, {_DOCUMENT.format(id=docs.schema[id_column].dataType.simpleString())}"
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return staged(rows.mapInArrow(_block_maker(tokenizers, arrow), schema), "alignment")


def pair_counts(made: DataFrame) -> DataFrame:
    """How usual each pair is: pair, docs (documents that link it), links (times it is linked)."""
    times = F.expr("CASE WHEN plane = 0 THEN 1L ELSE shiftleft(1L, plane - 1) END")
    return made.filter("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(0)).alias("docs"), F.sum(F.col("n") * times).alias("links")
    )


def _return_scores(made: pa.Table, answers: pa.Table) -> pa.Table:
    """One block's documents with what its postings hand them: links that are best of their B id, and summed counts."""
    rows = made.filter(pc.is_valid(made["doc"]))
    rows = rows.take(pc.sort_indices(rows["doc"]))
    postings = made.filter(pc.is_valid(made["pair"]))
    n_best, count_sum = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
    order = np.argsort(answers["asked"].to_numpy())
    known = answers["asked"].to_numpy()[order]
    for at in range(0, postings.num_rows, 1 << 14):
        part = postings.slice(at, 1 << 14)
        found = order[np.searchsorted(known, part["pair"].to_numpy())]
        docs, source = members(part["docs"])
        times = 1 << np.maximum(part["plane"].to_numpy().astype(np.int64) - 1, 0)
        np.add.at(count_sum, docs, (answers["links"].to_numpy()[found] * times)[source])
        np.add.at(n_best, docs, (answers["best"].to_numpy()[found] * times)[source])
    sums = {name: rows[name] for name in ("id", "n_a", "n_b", "n_groups")}
    return pa.table({**sums, "n_links": rows["n_groups"], "n_best": n_best, "count_sum": count_sum, "groups_sha256": rows["groups_sha256"]})


def align(docs: DataFrame, tokenizer_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How two tokenizers' tokens meet in each text, read with a space before it.

    Returns the id, n_a and n_b (tokens), n_groups (runs of tokens between bytes where both end), n_links (linked
    occurrences), n_best (links of a pair that no other pair of its B id outnumbers in the corpus), count_sum (the
    links' counts in the corpus) and groups_sha256 (of the ids by group). A null or empty text, or one whose bytes a
    tokenizer changes, has no tokens: zeros and an empty text. Repeated rows count each.
    """
    made = blocks(docs, tokenizer_path, piece_path, id_column, text_column)
    counts = staged(pair_counts(made).withColumn("b", F.col("pair") % _pieces_in(piece_path)), "pair_counts")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    judged = counts.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).cast("long").alias("best"))
    asked = made.filter("plane = 0").select(F.col("block").alias("of_block"), F.col("pair").alias("asked"))
    answers = asked.join(judged, F.col("asked") == F.col("pair")).select("of_block", "asked", "links", "best")
    schema = (
        f"id {docs.schema[id_column].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
        "count_sum long, groups_sha256 string"
    )
    scored = made.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_return_scores, schema)
    return scored.withColumnRenamed("id", id_column)


def _pieces_in(piece_path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return len(SentencePieceProcessor(model_file=piece_path))
