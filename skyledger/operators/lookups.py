"""Join keys that are often null, and the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F


def spread_nulls(key: Column, row_id: Column) -> Column:
    """``key`` for a left join in which many rows have none.

    Null keys never match, but a shuffle would still send all of them to one
    partition. Each gets a text of its own instead, from ``row_id``, that no
    real key equals, so these rows spread over all partitions.
    """
    return F.coalesce(key, F.concat(F.lit("no key: "), row_id.cast("string")))


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's reliable checkpoint folder, setting ``fallback`` only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir()
