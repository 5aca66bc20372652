"""The corpus pipeline: raw documents to shards of a deduplicated, clean, mixed corpus.

Each stage is a function of (spark, docs, data_dir) and returns documents; the
last adds their shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, mixing, queries, sharding, simhash
from churnlens.llm.tables import read
from churnlens.session import warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    return docs.where(queries.toxicity_lexicon(spark, data_dir).score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_leaks(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    return mixing.apply_mix(docs, sized)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharding.shard_documents(docs, queries.SHARDS)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks), ("source mixing", mix_sources), ("sharding", shard)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder.

    Each stage's result is written below the warehouse folder, to a new folder for
    each run, and read again, so a later stage never repeats an earlier one.
    """
    docs = read(spark, data_dir, "documents")
    folder = f"{warehouse(spark, data_dir)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
