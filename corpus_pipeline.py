"""From raw documents to training tokens, stage by stage.

Each stage takes the session, the documents its predecessor kept, and the folder of the
tables. All but the last return documents with their columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm import decontamination, jobs, near_duplicates, quality, repeated_passages
from fleetmeter.sources.work import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = jobs.table(spark, sf_dir, "labels")
    return quality.without_poor_documents(docs, jobs.quality_model(docs, labels), jobs.GOOD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly alike, keep the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document left without words goes, if it had any."""
    cut = repeated_passages.without_repeats(docs)
    kept = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    length = F.when(F.col("n_removed") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items at length, and cut the quotes out of the others."""
    return decontamination.without_quoting_documents(docs, jobs.table(spark, sf_dir, "benchmark"), length="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, 32-bit little-endian, and their number."""
    return jobs.word_tokens(docs).select("doc_id", jobs.n_tokens().alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark quotes", drop_benchmark_quotes),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
