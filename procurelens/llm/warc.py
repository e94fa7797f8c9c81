"""Web archives (WARC 1.1): pages written as records, and records read back from any part of a file.

Writing keeps equal payloads once: of pages with the same long payload, one becomes a response
record and the others revisit records that name it.

A reader that starts inside a file can't tell a record's first line from the same line inside a
payload. Tasks therefore list, for their part of a file, every place that reads like a record, with
the place where the next one would follow. Such links are followed inside the part at once, and
across parts by pointer jumping from the start of the file. Only what the start reaches is a record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.staging import staged
from procurelens.llm.text import slices

SHARED_PAYLOAD = 1000
PART_BYTES = 8 << 20
HEADER_BYTES = 1 << 16
FIRST_READ = 1 << 11
RECORD_ID = "urn:page:"
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_END = re.compile(rb"\r\n\r\n")
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r$", re.I | re.M)


def _store(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


# --- writing -------------------------------------------------------------------------------------

def revisits(pages: DataFrame, id_column: str, payload_column: str) -> DataFrame:
    """Pages whose payload of SHARED_PAYLOAD bytes or more a page with a larger id has too: _id and refers_to, the largest."""
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    size = F.octet_length(payload)
    digests = staged(
        pages.select(F.col(id_column).alias("_id"), F.sha1(payload).alias("digest"), size.alias("size")).filter(F.col("size") >= SHARED_PAYLOAD), "digests"
    )
    shared = digests.groupBy("digest", "size").agg(F.max("_id").alias("refers_to"), F.min("_id").alias("least")).filter("least < refers_to")
    return staged(digests.join(shared, ["digest", "size"]).filter("_id < refers_to").select("_id", "refers_to").distinct(), "revisits")


def _header(fields: dict[str, str | None]) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode()


def _line(text: str | None) -> str | None:
    """A URI on one line: spaces and control characters as percent codes."""
    return None if text is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record(page: int, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One page's record: an HTTP response, or a revisit that has its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = _header({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": _line(uri),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    })
    return head + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write every page as a record to ``folder`` (a URI all executors reach), one file per partition.

    Of pages with equal payloads of at least SHARED_PAYLOAD bytes, that with the largest id becomes the response and the
    others revisit it. A null payload is empty, a null URI is left out, and pages with a null id are skipped. Returns the files:
    file and records. A repeated task leaves whole files.
    """
    pages = pages.filter(F.col(id_column).isNotNull())
    store, root = _store(folder)
    store.create_dir(root)
    rows = pages.select(
        F.col(id_column).cast("long").alias("_id"), F.col(uri_column).alias("uri"), F.coalesce(F.col(payload_column), F.lit("")).alias("text")
    ).join(revisits(pages, id_column, payload_column), "_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name = f"{TaskContext.get().partitionId():06d}.warc"
        own, count = f"{root}/{uuid.uuid4().hex}.part", 0
        with store.open_output_stream(own) as out:
            for batch in batches:
                for part in slices(batch):
                    columns = (part["_id"], part["uri"], part["text"].cast(pa.binary()), part["refers_to"])
                    for values in zip(*(c.to_pylist() for c in columns), strict=True):
                        out.write(record(*values))
                    count += part.num_rows
        store.move(own, f"{root}/{name}")
        yield pa.record_batch({"file": [name], "records": [count]})

    return staged(rows.mapInArrow(write, "file string, records long"), "archives")


# --- reading ---------------------------------------------------------------------------------------

def _successors(data: bytes, places: list[int]) -> list[tuple[int, int] | None]:
    """For records at ascending ``places``: where the block begins and where the next record would follow; None without a whole header."""
    ends = [m.start() for m in _HEADER_END.finditer(data)]
    lengths = [(m.start(), int(m[1])) for m in _LENGTH.finditer(data)]
    found, end, length = [], 0, 0
    for at in places:
        while end < len(ends) and ends[end] < at:
            end += 1
        while length < len(lengths) and lengths[length][0] < at:
            length += 1
        whole = end < len(ends) and length < len(lengths) and lengths[length][0] < ends[end]
        found.append((ends[end] + 4, ends[end] + 8 + lengths[length][1]) if whole else None)
    return found


def _header_at(file, at: int, size: int) -> tuple[bytes, tuple[int, int] | None]:
    """What stands at a place, read as far as its header goes, and its successor."""
    window = FIRST_READ
    while True:
        data = file.read_at(min(window, size - at), at)
        if not _MAGIC.match(data):
            return data, None
        found = _successors(data, [0])[0]
        if found or at + window >= size or _HEADER_END.search(data):
            return data, found
        window *= 4


def _entries(part_bytes: int):
    """Each part's candidate places, and where the chain from each one leaves the part."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(batch[c].to_pylist() for c in ("path", "size", "start")), strict=True):
                store, name = _store(path)
                stop = min(start + part_bytes, size)
                with store.open_input_file(name) as file:
                    data = file.read_at(min(stop + HEADER_BYTES, size) - start, start)
                    places = [m.start() for m in _MAGIC.finditer(data) if m.start() < stop - start]
                    successors = _successors(data, places)
                    if places and successors[-1] is None:  # its header may end behind what was read
                        after = _header_at(file, start + places[-1], size)[1]
                        successors[-1] = after and (places[-1] + after[0], places[-1] + after[1])
                leaves: dict[int, int] = {}
                for at, found in zip(reversed(places), reversed(successors), strict=True):
                    if found:
                        then = start + found[1]
                        leaves[start + at] = then if then >= stop else leaves.get(then, -1)
                kept = [(at, to) for at, to in leaves.items() if to >= 0]
                yield pa.record_batch({
                    "path": pa.array([path] * len(kept), pa.string()), "size": np.full(len(kept), size), "start": np.full(len(kept), start),
                    "at": pa.array([at for at, _ in kept], pa.int64()), "to": pa.array([to for _, to in kept], pa.int64()),
                })

    return find


def reachable(links: DataFrame) -> DataFrame:
    """The places (path, at) that links (path, at, to) reach from each path's place 0, by pointer jumping.

    In every round the reached places take one jump, and jumps double in length; the number of rounds is the logarithm of the
    longest chain's length.
    """
    jumps = links.select("path", "at", "to")
    reached = staged(jumps.filter("at = 0").select("path", "at"), "reached")
    count = reached.count()
    while True:
        new = reached.join(jumps, ["path", "at"]).select("path", F.col("to").alias("at"))
        reached = staged(reached.unionByName(new).distinct(), "reached")
        before, count = count, reached.count()
        if count == before:
            return reached
        longer = jumps.select("path", F.col("at").alias("from"), F.col("to").alias("at")).join(jumps, ["path", "at"])
        jumps = staged(longer.select("path", F.col("from").alias("at"), "to"), "jumps")


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _records(part_bytes: int, schema: pa.Schema):
    """The records of each part from its first true one on, as far as they begin in the part."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start, at in zip(*(batch[c].to_pylist() for c in ("path", "size", "start", "at")), strict=True):
                store, name = _store(path)
                stop, rows = min(start + part_bytes, size), []
                with store.open_input_file(name) as file:
                    while at < stop:
                        head, found = _header_at(file, at, size)
                        if not found or at + found[1] > size:
                            break
                        block = head[found[0] : found[1] - 4]
                        if found[1] - 4 > len(head):
                            block += file.read_at(found[1] - 4 - len(head), at + len(head))
                        rows.append(_read_record(_fields(head[: found[0]]), block))
                        at += found[1]
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def _read_record(fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    kept = fields.get("warc-type") != "revisit"
    named = fields.get("warc-payload-digest", "")
    length = _fields(http).get("content-length", "")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": len(payload) if kept else int(length) if length.isdigit() else None,
        "payload_digest": hashlib.sha1(payload).hexdigest() if kept else base64.b32decode(named[5:]).hex() if named.startswith("sha1:") else None,
    }


def read_warc(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The records of all ``.warc`` files in ``folder``: record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest.

    payload_digest is the SHA-1 of the HTTP body as read; revisits have no body and give what their headers say of it. Of a file that
    breaks off or is damaged, the records before that place are returned, as no chain leads past it. Files are read in parts of
    ``part_bytes``, by many tasks each.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc").load(folder).select("path", F.col("length").alias("size"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = files.filter("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(part_bytes).cast("long"))).alias("start"))
    cut = cut.repartition(parts, "path", "start")
    links = staged(cut.mapInArrow(_entries(part_bytes), "path string, size long, start long, at long, to long"), "record_links")
    targets = links.select("path", F.col("to").alias("at")).distinct()
    entries = links.filter("at = 0").unionByName(links.filter("at > 0").join(targets, ["path", "at"], "left_semi").select(*links.columns))
    entries = staged(entries, "entries")
    first = entries.join(reachable(entries), ["path", "at"]).groupBy("path", "size", "start").agg(F.min("at").alias("at"))
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest"]
    schema = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in names])
    spread = first.repartition(parts, "path", "start")
    return spread.mapInArrow(_records(part_bytes, schema), ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema))


def archived(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives and read them back: one row per page.

    page_id, payload_bytes, payload_digest, record_type and, for revisits, the page_id that refers_to names.
    """
    write_warc(pages, folder)

    def page(name: str):
        return F.substring(name, len(RECORD_ID) + 1, 20).cast("long")

    return read_warc(pages.sparkSession, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
