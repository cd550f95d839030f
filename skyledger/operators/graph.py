"""Shortest hop counts over a directed network, as level-by-level joins.

Each level joins the current frontier to the distinct edge list, drops
airports already reached and keeps, per new airport, the smallest
predecessor. A level is materialised with a reliable checkpoint so the
lineage stays one level deep however many levels the network has; the loop
ends when a level reaches nothing new, so it runs as many jobs as the
network's depth from the start, not as many as it has airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from skyledger.operators.lookups import ensure_checkpoint_dir
from skyledger.sources import state_root

_REACHED = T.StructType([
    T.StructField("airport", T.StringType(), True),
    T.StructField("hops", T.IntegerType(), True),
    T.StructField("via", T.StringType(), True),
])


def shortest_hops(edges: DataFrame, start: str, max_depth: int | None = None) -> DataFrame:
    """Airports reachable from ``start`` with hop count and smallest last stop.

    ``edges`` has string columns ``src`` and ``dst``. ``via`` is null for the
    start and for airports one hop away. ``max_depth`` bounds the search;
    None searches until nothing new is reached.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark, state_root(spark) + "/checkpoints")
    links = edges.select("src", "dst").distinct().checkpoint()
    reached = spark.createDataFrame([(start, 0, None)], _REACHED)
    frontier = reached
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (
            frontier.select(F.col("airport").alias("src"))
            .join(links, "src")
            .join(reached.select(F.col("airport").alias("dst")), "dst", "left_anti")
            .groupBy("dst")
            .agg(F.min("src").alias("prev"))
        )
        level = step.select(
            F.col("dst").alias("airport"),
            F.lit(depth).cast("int").alias("hops"),
            (F.lit(None).cast("string") if depth == 1 else F.col("prev")).alias("via"),
        ).checkpoint()
        if level.isEmpty():
            break
        reached = reached.unionByName(level)
        frontier = level
    return reached
