"""Intermediate tables written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from procurelens.session import new_work_folder


def staged(frame: DataFrame, name: str, bucket_by: str | None = None) -> DataFrame:
    """The frame written once and read back: later steps see fixed rows and a lost executor costs no recomputation.

    With ``bucket_by``, the table is stored in as many buckets of that column as the session has shuffle
    partitions, so that later groupings and joins on it need no shuffle.
    """
    spark = frame.sparkSession
    path = new_work_folder(spark, name)
    write = frame.write.option("compression", "zstd")
    if bucket_by is None:
        write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write.format("parquet").option("path", path).bucketBy(buckets, bucket_by).sortBy(bucket_by).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog's entry alone, which only this function needs: files and buckets stay as they are
    return found
