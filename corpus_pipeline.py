"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote and keeps the columns of the
documents table; the last gives the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsetags.llm import decision_list, jaccard_join, latent_search, packing, suffix_dedup
from pulsetags.session import fresh_dir
from pulsetags.sources.tables import table_path


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``row``, all columns of a row, and ``key``, which tells rows apart that share a doc_id or have none.

    Keys are in order of doc_id, with rows without one last.
    """
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("code"))
    return docs.select(F.struct("*").alias("row"), key.alias("key"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base checks or the learned rules reject."""
    return decision_list.keep_good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, the one with the smallest id."""
    keyed = keyed_rows(docs)
    groups = jaccard_join.near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    first = groups.where("component_id = doc_id").select(F.col("doc_id").alias("key"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.join(first, "key", "left_semi").withColumn("copy", copy).where("copy = 1").select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur elsewhere too; drop documents of which nothing is left."""
    cut = suffix_dedup.remove_repeats(docs, suffix_dedup.PASSAGE_BYTES).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where("n_removed = 0 or n_removed < n_bytes").select(docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = keyed_rows(docs)
    leaks = latent_search.find_leaks(keyed.select(F.col("key").alias("doc_id"), "row.text"),
                                     spark.read.parquet(table_path(sf_dir, "benchmark")))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet in the shared folder and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
