"""Spark settings the jobs are designed for.

Adaptive execution re-plans at runtime: it coalesces small shuffle
partitions, splits skewed join partitions (a hot booking locator, a hot
agent) and turns a join into a broadcast when a side proves small. Shuffle
partitions are sized for the largest shuffle and then coalesced, so one
setting serves both the wide report aggregates and the small checks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

#: Enough for 128 MB partitions of a 250 GB shuffle; adaptive execution merges small ones.
INITIAL_PARTITIONS = 2000


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024, minimum: int = 8) -> int:
    """Shuffle partition count that keeps each partition near ``target_bytes``."""
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "skyledger", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` None keeps the cluster's own."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is None:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(INITIAL_PARTITIONS))
    else:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
