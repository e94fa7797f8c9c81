"""From raw documents to token files for training a language model.

Each stage takes (spark, docs, folder) and returns what the next one works on, in the columns of
the documents table; the last returns where each document's tokens are. ``folder`` holds the tables
that stages consult: labels with the documents they label, and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import decontamination, minhash, mixing, quality, queries
from procurelens.llm.staging import staged

COPY_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and those without a word."""
    return quality.keep_good(docs.filter(F.col("text").rlike(mixing.WORD)), queries.quality_voters(spark, folder), queries.QUALITY_LIMIT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, which share COPY_PERCENT percent of their shingles or more."""
    copies = minhash.near_duplicates(docs.select("doc_id", "text"), COPY_PERCENT).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_items(docs.select("doc_id", "text"), queries.table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    return mixing.apply_mix(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids as flat binary files, shuffled, so that sources and repeats are spread evenly."""
    return queries.tokenized(docs, shuffled=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
