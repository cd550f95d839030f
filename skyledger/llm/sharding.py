"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table; the shards take turns claiming their next free slot (Maglev hashing).
Shards get equal shares, and adding or removing one moves few documents. The
table has a fixed size, so it is broadcast, and placing a document is one
lookup without a shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.operators.chance import free_name
from skyledger.sources import table_path

#: A prime, over 100 slots a shard for up to 650 shards, which keeps shares within 1%.
SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Index of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError("There must be at least one shard and no more shards than slots")
    owners = np.full(slots, -1, dtype=np.int32)
    wishes = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        offset, skip = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        wishes.append(iter(((offset + skip * np.arange(slots, dtype=np.int64)) % slots).tolist()))
    for turn in range(slots):
        shard = turn % len(shards)
        owners[next(slot for slot in wishes[shard] if owners[slot] < 0)] = shard
    return owners


def place_on_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``shard`` each document belongs to.

    The place depends on ``doc_id`` alone: repeated ids share a shard, and rows
    without id share one too. An existing column ``shard`` is replaced.
    """
    owners = slot_owners(shards, slots)
    slot = free_name(docs, "slot")
    table = docs.sparkSession.createDataFrame(
        [(place, shards[owner]) for place, owner in enumerate(owners.tolist())], f"{slot} int, shard string")
    return (docs.drop("shard").withColumn(slot, F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
            .join(F.broadcast(table), slot).drop(slot))


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8) -> None:
    """Writes each shard to a folder of its own, in ``files_per_shard`` files."""
    spread = F.pmod(F.xxhash64("doc_id", F.lit("file")), F.lit(files_per_shard))
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def document_shards(spark: SparkSession, data_dir: str, shards: int = 64) -> DataFrame:
    """Shard of every document of the corpus."""
    return place_on_shards(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id"), shard_names(shards))
