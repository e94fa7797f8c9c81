"""Find benchmark items in documents, also with a few characters changed.

An item may differ by some edits (bytes inserted, deleted or replaced, after Unicode case folding and
with one space between words). It is cut into one piece more than that, so at least one piece stays
whole in any copy. The first PIECE bytes of all pieces are looked up at every position of every
document; each hit is verified around its place with Myers' bit-parallel edit distance. Items too short
for a piece are found as exact copies that begin and end with a word.

Items go to the tasks in lots of bounded size; each lot reads all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.text import SPACE, Words, slices, window_hashes

PIECE = 16
LOT_BYTES = 4 << 20
_FILTER_BITS = 21


def edits(item: bytes, text: bytes) -> int:
    """The fewest edits that turn ``item`` into some part of ``text`` (Myers, 1999; a bit for each byte of the item)."""
    size = len(item)
    every, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    more, less, distance, best = every, 0, size, size
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | less
        horizontal = (((equal & more) + more) ^ more) | equal
        up, down = less | (every & ~(horizontal | more)), more & horizontal
        distance += bool(up & top) - bool(down & top)
        best = min(best, distance)
        up, down = (up << 1) & every, (down << 1) & every
        more, less = down | (every & ~(vertical | up)), up & vertical
    return best


def folded(texts: list[str | None]) -> pa.Array:
    """The texts without differences of case in any script; null counts as empty."""
    return pa.array([(t or "").casefold() for t in texts], pa.string())


class Pieces:
    """The items' pieces by the hash of their first PIECE bytes."""

    def __init__(self, ids: list, texts: list[str | None]):
        text, bounds = Words(folded(texts)).joined()
        self.ids, self.items = ids, [text[a : b - 1].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        found = []
        for n, item in enumerate(self.items):
            count = len(item) // PIECE
            found += [(n, i * len(item) // count) for i in range(count)]
        self.item, self.offset = np.array(found, np.int64).reshape(-1, 2).T
        starts = bounds[self.item] + self.offset
        hashes = window_hashes(text, PIECE)[starts] if len(found) else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.offset = hashes[order], self.item[order], self.offset[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._slot(self.hashes)] = True
        self.short: dict[int, dict[bytes, list[int]]] = {}
        for n, item in enumerate(self.items):
            if 0 < len(item) < PIECE:
                self.short.setdefault(len(item), {}).setdefault(item, []).append(n)

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(row, item, edits) of every item that a row holds within its budget, with the fewest edits."""
        text, bounds = Words(folded(texts.to_pylist())).joined()
        hashes = window_hashes(text, PIECE)
        at = np.flatnonzero(self.filter[self._slot(hashes)])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        count = last - first
        at, piece = np.repeat(at, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        row = np.searchsorted(bounds, at, "right") - 1
        starts = at - self.offset[piece]
        best: dict[tuple[int, int], int] = {}
        for r, n, start in sorted(set(zip(row.tolist(), self.item[piece].tolist(), starts.tolist(), strict=True))):
            item = self.items[n]
            budget, known = len(item) // PIECE - 1, best.get((r, n))
            if known == 0:
                continue
            low, high = max(int(bounds[r]), start - budget), min(int(bounds[r + 1]) - 1, start + len(item) + budget)
            around = text[low:high].tobytes()
            needed = 0 if item in around else edits(item, around)
            if needed <= budget and (known is None or needed < known):
                best[r, n] = needed
        best.update(dict.fromkeys(self._find_short(text, bounds), 0))
        return [(r, n, e) for (r, n), e in best.items()]

    def _find_short(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """(row, item) of every short item that stands between words."""
        edge = (text == SPACE) | (text == 0)
        begins = np.concatenate([[True], edge[:-1]])
        for length, items in self.short.items():
            wanted = window_hashes(np.frombuffer(b"".join(items), np.uint8), length)[::length]
            found = np.isin(window_hashes(text, length), wanted)
            found = found[: len(text) - length] & begins[: len(text) - length] & edge[length:]
            for at in np.flatnonzero(found).tolist():
                for n in items.get(text[at : at + length].tobytes(), ()):
                    yield int(np.searchsorted(bounds, at, "right")) - 1, n


def _lots(items: DataFrame) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size > LOT_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """One row for each benchmark item that a document holds: the document's id, the item's id and edits.

    An item of n bytes may differ by n // PIECE - 1 edits. One under PIECE bytes has to stand between words as it is.
    Empty and null items match nothing, as do empty and null documents. Repeated rows match each.
    """
    sc = docs.sparkSession.sparkContext
    ids = docs.schema[id_column].dataType.simpleString(), items.schema[item_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = None
    for lot in _lots(items.select(item_column, F.col("text"))):
        shared = sc.broadcast(lot)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pieces = Pieces(*shared.value)
            for batch in batches:
                for part in slices(batch):
                    rows = pieces.find(part["text"])
                    yield pa.record_batch(
                        {
                            "id": part["id"].take(pa.array([r for r, _, _ in rows], pa.int64())),
                            "item": pa.array([pieces.ids[n] for _, n, _ in rows], items_type),
                            "edits": pa.array([e for _, _, e in rows], pa.int64()),
                        }
                    )

        items_type = pa.int64() if ids[1] == "bigint" else pa.int32() if ids[1] == "int" else pa.string()
        part = texts.mapInArrow(run, f"id {ids[0]}, item {ids[1]}, edits long")
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_column, "item": item_column})
