"""Incremental keep-first merges of newly landed records into stored cleaned tables.

Keep-first means a key already stored never changes: files of a later landing day sort
after every earlier file, so the stored row already is the key's first record overall.
A merge therefore only inserts keys the table lacks, taken from their earliest batch
record and cleaned exactly as a full rebuild cleans them. The insert is an append of new
files (existing files are untouched), and re-applying a batch inserts nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators import cleaning


def new_key_rows(stored: DataFrame, batch_cleaned: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch_cleaned`` whose key (NULL included, as one key) is not yet stored."""
    stored_keys = stored.select(F.col(key).alias("_stored_key")).distinct()
    return batch_cleaned.join(
        stored_keys, batch_cleaned[key].eqNullSafe(stored_keys["_stored_key"]), "left_anti"
    )


def records_landed_before(records: DataFrame, cutoff: _dt.date | str) -> DataFrame:
    return records.filter(F.col("landed_at") < F.lit(str(cutoff)).cast("timestamp_ntz"))


def records_landed_from(records: DataFrame, cutoff: _dt.date | str) -> DataFrame:
    return records.filter(F.col("landed_at") >= F.lit(str(cutoff)).cast("timestamp_ntz"))


def _append(path: str, rows: DataFrame) -> None:
    rows.write.mode("append").parquet(path)


def upsert_vendor_master(stored_path: str, batch: DataFrame) -> None:
    """Insert vendors first seen in ``batch`` into the cleaned vendor table at ``stored_path``."""
    spark = batch.sparkSession
    stored = spark.read.parquet(stored_path)
    _append(stored_path, new_key_rows(stored, cleaning.clean_vendors(batch), "vendor_id").select(*stored.columns))


def upsert_invoices(stored_path: str, batch: DataFrame, as_of: _dt.date | str | None = None) -> None:
    """Insert invoices first seen in ``batch`` into the cleaned invoice table at ``stored_path``."""
    spark = batch.sparkSession
    stored = spark.read.parquet(stored_path)
    rows = new_key_rows(stored, cleaning.clean_invoices(batch, as_of), "invoice_id")
    _append(stored_path, rows.select(*stored.columns))


def upsert_filings(stored_path: str, batch: DataFrame) -> None:
    """Insert filings first seen in ``batch`` into the cleaned filing table at ``stored_path``."""
    spark = batch.sparkSession
    stored = spark.read.parquet(stored_path)
    rows = new_key_rows(stored, cleaning.clean_gstr2a(batch), "invoice_number")
    _append(stored_path, rows.select(*stored.columns))
