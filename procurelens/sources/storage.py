"""Published output tables: each write lands in a new version folder, readers see complete ones only.

Layout: ``<folder>/<table>/v-<tag>-<run>/`` holding Parquet files that any reader can open. Spark's
file committer writes ``_SUCCESS`` into a version only after every task's files have been
committed, so a version without it is an interrupted write and is never read. The newest
complete version is the table. Nothing is deleted or renamed, so a stop at any point leaves the
previous complete version readable, and a re-run simply publishes a newer one.

Tags are times in nanoseconds. A stream's tags start at the time its checkpoint was first used,
so its versions are newer than those that were in the folder before, whoever wrote them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v-"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that a path belongs to, and the path, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def path_size(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (a file or a folder), from the file system's own summary."""
    fs, p = hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def move_into(spark: SparkSession, path: str, into: str) -> None:
    """Move a folder into another one, by a rename."""
    fs, source = hadoop_path(spark, path)
    fs.mkdirs(hadoop_path(spark, into)[1])
    if not fs.rename(source, hadoop_path(spark, f"{into}/{source.getName()}")[1]):
        raise OSError(f"could not move {path} into {into}")


def _children(spark: SparkSession, path: str, files: bool = False) -> list[str]:
    """Names of the folders (or files) in a folder, in ascending order."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory() != files)


def table_root(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _version_tag(dirname: str) -> int:
    return int(dirname[len(VERSION_PREFIX):].split("-", 1)[0])


def latest_version(spark: SparkSession, folder: str, name: str, before_tag: int | None = None, from_tag: int = 0,
                   run: str | None = None) -> str | None:
    """Path of the newest complete version of a published table, or None.

    Only versions tagged from ``from_tag`` to below ``before_tag`` count, and only those of ``run`` if given.
    """
    root = table_root(folder, name)
    for d in reversed(_children(spark, root)):
        if (
            d.startswith(VERSION_PREFIX)
            and from_tag <= _version_tag(d)
            and (before_tag is None or _version_tag(d) < before_tag)
            and (run is None or d.endswith(f"-{run}"))
            and path_exists(spark, f"{root}/{d}/{SUCCESS_MARKER}")
        ):
            return f"{root}/{d}"
    return None


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    return latest_version(spark, folder, name) is not None


def new_version(folder: str, name: str, tag: int | None = None, run: str | None = None) -> str:
    """Path for a new version of a table; a stream's batch brings its own tag, a run of several tables its id."""
    return f"{table_root(folder, name)}/{VERSION_PREFIX}{(time.time_ns() if tag is None else tag):020d}-{run or uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, folder: str, name: str, tag: int | None = None, run: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``folder``; return the version path."""
    path = new_version(folder, name, tag, run)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_published(spark: SparkSession, folder: str, name: str, run: str | None = None) -> DataFrame:
    """The newest complete version of a published table."""
    path = latest_version(spark, folder, name, run=run)
    if path is None:
        raise FileNotFoundError(f"no complete version of table {name!r} under {folder}")
    return spark.read.parquet(path)


def note(spark: SparkSession, folder: str, text: str) -> None:
    """Leave a short text in ``folder``, as the name of an empty folder: there at once or not at all."""
    fs, p = hadoop_path(spark, f"{folder}/{text}")
    fs.mkdirs(p)


def notes(spark: SparkSession, folder: str, files: bool = False) -> list[str]:
    """The texts left in ``folder`` as names of folders, or of files, in ascending order."""
    return _children(spark, folder, files)


def first_tag(spark: SparkSession, checkpoint: str) -> int:
    """The tag of a stream's first version: the time at which its checkpoint was first used."""
    folder = f"{checkpoint.rstrip('/')}/first-tag"
    if not notes(spark, folder):
        note(spark, folder, f"{time.time_ns():020d}")
    return int(notes(spark, folder)[0])
