"""Comparing all members of groups of any size in tasks of bounded size.

A group is dealt into blocks, and each pair of blocks is a tile that one task
compares. A small group is a single tile; one that holds a third of all
records becomes many, spread over the cluster. Tiles report a few links that
keep their linked members connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def dealt_to_tiles(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Rows of ``members`` (``id``, ``grp``, ...) once per tile that needs them.

    A block holds rows of about ``limit`` total ``weight``. Adds ``tile``,
    ``block`` and ``own`` (true where a block meets itself); rows come
    partitioned and sorted by tile.
    """
    blocks = members.groupBy("grp").agg(F.ceil(F.sum(weight) / F.lit(limit)).alias("blocks"))
    return (members.join(blocks, "grp")
            .withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("tile", F.xxhash64("grp", F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("own", F.col("block") == F.col("other"))
            .drop("grp", "blocks", "other")
            .repartition("tile").sortWithinPartitions("tile", "id"))


def by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile after the other, from batches sorted by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and held[0].column("tile")[0].as_py() != tile[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Members of a tile joined by links into trees, each named by its first member."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, member: int) -> int:
        while self.parent[member] != member:
            self.parent[member] = member = self.parent[self.parent[member]]
        return member

    def roots(self) -> np.ndarray:
        parent = np.array(self.parent, dtype=np.int64)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        return parent

    def join(self, links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
        """Joins members ``rows[i]`` and ``columns[j]`` wherever ``links[i, j]``."""
        while True:
            root = self.roots()
            apart = links & (root[rows][:, None] != root[columns][None, :])
            open_rows = np.flatnonzero(apart.any(axis=1))
            if not len(open_rows):
                return
            for a, b in zip(rows[open_rows].tolist(), columns[apart[open_rows].argmax(axis=1)].tolist()):
                a, b = self.root(a), self.root(b)
                self.parent[max(a, b)] = min(a, b)
