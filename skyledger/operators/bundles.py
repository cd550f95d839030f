"""Items that are bought together more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def bought_together(lines: DataFrame, basket: list[str], item: str) -> DataFrame:
    """Pairs of different items that share a basket, with their baskets and lift.

    Baskets with the same set of items are counted first, so pairs are formed
    once per distinct set rather than once per basket; a set has at most as many
    members as there are items on sale. ``lift`` is the number of shared baskets
    over the number expected if both items sold independently.
    """
    sets = (lines.groupBy(*basket).agg(F.array_sort(F.collect_set(item)).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    first = sets.select("items", "n", F.explode("items").alias("a"))
    pairs = (first.select("a", "n", F.explode(F.filter("items", lambda b: b >= F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("bookings")))
    single = pairs.where("a = b")
    left = single.select("a", F.col("bookings").alias("bookings_a"))
    right = single.select("b", F.col("bookings").alias("bookings_b"))
    expected = F.col("bookings_a").cast("double") * F.col("bookings_b")
    return (pairs.where("a < b").join(left, "a").join(right, "b")
            .select(F.col("a").alias(f"{item}_a"), F.col("b").alias(f"{item}_b"), "bookings", "bookings_a", "bookings_b",
                    (F.col("bookings") * sets.agg(F.sum("n").cast("double")).scalar() / expected).alias("lift")))
