"""One CSV file for each supplier, to be sent out.

A run writes all files to a new folder and then exchanges the whole folder, so that no file of an earlier run stays among the
current ones. Earlier files move to ``_superseded`` next to it, where they stay until you remove them.

Suppliers have few rows each, so the making of files decides how long a run takes. Spark forms the lines; each task then writes
its suppliers' files into one folder of its own, and only these folders are moved and listed, never single files.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.session import new_work_folder
from procurelens.sources.monthly import STAGED, SUPERSEDED
from procurelens.sources.storage import hadoop_path, move_into, path_exists

FOLDER = "supplier"
# Quotes inside a text are doubled, white space is kept, and an empty text ("") differs from a null.
CSV_OPTIONS = {"escape": '"', "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def folder_name(supplier: Column) -> Column:
    """A folder name that a reader recognises and no other supplier shares, whatever characters the id holds."""
    return F.concat_ws("-", F.regexp_replace(F.left(supplier, F.lit(40)), "[^A-Za-z0-9]", "_"), F.md5(supplier.cast("binary")))


def _file_writer(uri: str, header: bytes) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each run of lines with the same name to a file; yield the names."""
        store, root = fs.FileSystem.from_uri(uri)
        part = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}"  # a repeated task has a folder of its own
        name, out = None, None
        for batch in batches:
            if name is None:
                store.create_dir(f"{root}/{part}")
            runs, lines = pc.run_end_encode(batch[FOLDER]), batch["line"].cast(pa.binary()).to_pylist()
            made, start = [], 0
            for own, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if own != name:
                    if out:
                        out.close()
                    name, out = own, store.open_output_stream(f"{root}/{part}/{own}.csv")
                    out.write(header)
                    made.append(own)
                out.write(b"".join(lines[start:end]))
                start = end
            yield pa.record_batch({"part": pa.array([part] * len(made), pa.string()), FOLDER: pa.array(made, pa.string())})
        if out:
            out.close()

    return write


def write_supplier_files(rows: DataFrame, supplier: str, columns: Sequence[str], order: Sequence[Column], folder: str, name: str) -> DataFrame:
    """Write ``columns`` of each supplier's rows as one ordered CSV file below ``<folder>/<name>``; return supplier and file_path.

    ``folder`` is on a file system that all executors reach and that PyArrow opens, too. A file is written by one task, which
    sorts on disk if need be and holds no more than a batch of rows at a time.
    """
    spark = rows.sparkSession
    run = uuid.uuid4().hex[:12]
    current, work = f"{folder}/{name}", f"{folder}/{STAGED}/{run}"
    store, made = hadoop_path(spark, f"{work}/made")
    store.mkdirs(made)
    store.mkdirs(hadoop_path(spark, f"{work}/{name}")[1])
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    line = F.concat(F.to_csv(F.struct(*columns), CSV_OPTIONS), F.lit("\n")).alias("line")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a fixed number: files cost time by their count, which Spark can't see
    named = rows.withColumn(FOLDER, folder_name(F.col(supplier))).repartition(tasks, FOLDER).sortWithinPartitions(FOLDER, *order)
    write = _file_writer(store.makeQualified(made).toUri().toASCIIString(), header.getvalue().encode())
    listed = new_work_folder(spark, "supplier_files")
    named.select(FOLDER, line).mapInArrow(write, f"part string, {FOLDER} string").write.parquet(listed)
    files = spark.read.parquet(listed)
    for r in files.select("part").distinct().collect():  # one a task; what a task that failed left behind isn't listed
        move_into(spark, f"{work}/made/{r.part}", f"{work}/{name}")
    if path_exists(spark, current):
        move_into(spark, current, f"{folder}/{SUPERSEDED}/{run}")
    move_into(spark, f"{work}/{name}", folder)
    store.delete(hadoop_path(spark, work)[1], True)
    at = store.makeQualified(hadoop_path(spark, current)[1]).toString()
    return files.select(FOLDER, F.concat_ws("/", F.lit(at), "part", F.concat(FOLDER, F.lit(".csv"))).alias("file_path"))
