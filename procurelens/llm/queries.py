"""Named queries over the text tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import alignment, decontamination, language, minhash, mixing, ppm, quality, secrets, token_files, top_k, warc
from procurelens.session import new_work_folder

QUALITY_LIMIT = 0.3
MIX_WEIGHTS, MIX_SHARE = [3.0, 1.0, 2.0], 1.5
END_OF_DOCUMENT = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a byte model of four fifths of the documents."""
    return ppm.score_texts(table(spark, folder, "documents"), fold("doc_id", 5) != 1)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another, and the one to keep of each group."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times all words, with sources weighted 3, 1, 2 in turn, takes of every document."""
    return mixing.mix(table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document, and where they are."""
    return secrets.summary(secrets.find_secrets(table(spark, folder, "documents")))


def quality_voters(spark: SparkSession, folder: str) -> quality.Voters:
    """Voters from four fifths of the labelled documents."""
    labels = table(spark, folder, "labels").filter(fold("doc_id", 5) != 0).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return quality.learn(table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    scored = quality.score(docs, quality_voters(spark, folder))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_LIMIT).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    return language.identify(table(spark, folder, "documents"), fold("doc_id", 4) != 2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, also with a few characters changed."""
    return decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by inner product of 1024ths, to every hundredth vector."""
    return top_k.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024.0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list where each document's ids are and what they sum up to."""
    return tokenized(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of a byte-level and of a sentencepiece tokenizer meet in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align(table(spark, folder, "documents"), *files)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives, equal payloads once, and what the archives say of each."""
    return warc.archived(table(spark, folder, "pages"), new_work_folder(spark, "archives"))


def tokenized(docs: DataFrame, shuffled: bool = False) -> DataFrame:
    """Write token files of ``docs`` to a new shared folder, by id or shuffled, and read them back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = new_work_folder(docs.sparkSession, "tokens")
    return token_files.read_tokens(token_files.write_tokens(docs, target, tokenizer, END_OF_DOCUMENT, shuffled=shuffled))
