"""Cutting a job's lineage, keys for rows, and connected components of links between records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from skyledger.operators.chance import free_name
from skyledger.operators.lookups import ensure_checkpoint_dir
from skyledger.sources import state_root


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, also those with dots or quotes in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read it from there, also after losing the executors that made it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, state_root(spark) + "/checkpoints")
    return df.checkpoint()


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a key of its own for each row, and the name of the column that holds it.

    It is written to the cluster's shared folder, so that a row keeps its key whenever it is read.
    """
    key = free_name(df, "row_key")
    path = f"{state_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path), key


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``; ids in no link, or linked only to
    themselves, are left out. Each round ties every node's larger neighbours
    to its smallest neighbour, then its smaller ones, so paths halve and the
    links end as one star per component. Rounds grow with the logarithm of
    the longest path. Nothing is collected but a count and a checksum.
    """
    stars = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .filter("u <> v").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = (both.filter("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        stars = settled(larger.join(least, "u")
                        .select(F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                F.col("least").alias("v")).distinct())
