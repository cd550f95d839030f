"""The training corpus from raw documents: filter by language, deduplicate, decontaminate, mix and shard.

Each stage works on all documents that the one before kept. Its result is
written as Parquet and read again, so a lost executor costs a task, not the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import without_benchmark_passages
from skyledger.llm.language_id import with_known_language
from skyledger.llm.mixing import mixed
from skyledger.llm.near_duplicates import without_near_duplicates
from skyledger.llm.sharding import place_on_shards, shard_names
from skyledger.sources import state_root, table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return place_on_shards(docs, shard_names(64))


STAGES = [
    ("language ID", known_language),
    ("MinHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing sources to target weights", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; results between them go to the cluster's shared folder."""
    folder = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
