"""Tables published as folders by month that any Parquet reader opens by path.

A table's folder holds one folder per calendar month and nothing else. Publishing again writes the
new rows beside it first and then exchanges only the months whose rows differ. What a month held
before moves out of the table, to ``_superseded`` next to it, where it stays until you remove it.
An exchange that was stopped is made good by the next one, which compares what is there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.sources.storage import hadoop_path, move_into, notes, path_exists

MONTH = "month"
STAGED, SUPERSEDED = "_staged", "_superseded"


def _fingerprints(spark: SparkSession, path: str, schema: str) -> dict[str, tuple]:
    """Per month folder, the number of its rows and the sum of their hashes."""
    months = [d for d in notes(spark, path) if d.startswith(f"{MONTH}=")]
    if not months:
        return {}
    rows = spark.read.schema(schema).parquet(*[f"{path}/{d}" for d in months])
    folder = F.element_at(F.split(F.input_file_name(), "/"), -2)
    sums = rows.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("sum"))
    found = {r.folder: (r.n, r["sum"]) for r in sums.collect()}
    return {d: found.get(d, (0, None)) for d in months}


def publish_by_month(rows: DataFrame, folder: str, name: str, date_column: str) -> list[str]:
    """Make ``<folder>/<name>`` hold exactly ``rows``, by month of ``date_column``; return the month folders that changed.

    Rows without a date have a folder of their own. A month with very many rows is split over tasks.
    """
    spark = rows.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    run = uuid.uuid4().hex[:12]
    table, staged, old = f"{folder}/{name}", f"{folder}/{STAGED}/{run}/{name}", f"{folder}/{SUPERSEDED}/{run}/{name}"
    by_month = rows.withColumn(MONTH, F.trunc(date_column, "month")).hint("rebalance", MONTH)
    by_month.write.partitionBy(MONTH).parquet(staged)
    new, published = _fingerprints(spark, staged, schema), _fingerprints(spark, table, schema)
    changed = sorted(d for d in new.keys() | published.keys() if new.get(d) != published.get(d))
    fs, root = hadoop_path(spark, table)
    fs.mkdirs(root)
    for month in changed:
        if month in published:
            move_into(spark, f"{table}/{month}", old)
        if month in new:
            move_into(spark, f"{staged}/{month}", table)
    fs.delete(hadoop_path(spark, f"{folder}/{STAGED}/{run}")[1], True)  # this run's copy of months that stay as they are
    return changed


def months(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows per month as published: month (its first day, or null) and row_count."""
    path = f"{folder}/{name}"
    if not path_exists(spark, path) or not any(d.startswith(f"{MONTH}=") for d in notes(spark, path)):
        return spark.createDataFrame([], "month date, row_count long")
    rows = spark.read.parquet(path)
    return rows.groupBy(F.col(MONTH).cast("date").alias(MONTH)).agg(F.count(F.lit(1)).alias("row_count"))
