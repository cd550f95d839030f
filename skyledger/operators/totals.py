"""Distinct tickets that can be added up: exact sets of ticket numbers per group.

Distinct counts of small groups say nothing of larger ones, since a ticket may
be in several. Here each ticket gets a number, and a group keeps the set of its
numbers as bitmaps. The sets of any coarser group are the union of these.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, functions as F

from skyledger.functions import sum_money_null_as_zero


def numbered_tickets(sales: DataFrame, group: list[str]) -> DataFrame:
    """Passengers, revenue and ticket sets of each finest ``group``.

    A group has one row with its ``pax`` and ``revenue`` and further rows with
    parts of its ticket set: ``tickets`` holds a bit for each of 32,768 ticket
    numbers of ``bucket``. Tickets of the same groups get neighbouring numbers,
    so a group's set takes few rows. A ticket's own groups are gathered before it is
    numbered; they are as many as it has months, markets and channels.
    """
    totals = sales.groupBy(*group).agg(
        F.coalesce(F.sum("segment_pax"), F.lit(0)).cast("bigint").alias("pax"),
        sum_money_null_as_zero(F.col("gross_revenue")).alias("revenue"))
    tickets = sales.where(F.col("ticket_no").isNotNull()).groupBy("ticket_no").agg(
        F.array_sort(F.collect_set(F.struct(*group))).alias("groups"))
    numbers = (tickets.repartitionByRange(F.col("groups")[0], "ticket_no").sortWithinPartitions(F.col("groups")[0], "ticket_no")
               .select("groups", F.monotonically_increasing_id().alias("number")))
    sets = numbers.select(F.inline("groups"), "number").groupBy(*group, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("tickets"))
    return totals.unionByName(sets, allowMissingColumns=True)


def ticket_levels(sets: DataFrame) -> DataFrame:
    """Distinct tickets, passengers and revenue of all twelve levels, from what ``numbered_tickets`` gives.

    ``period`` is month, year or all; ``by_market`` and ``by_channel`` say
    whether a level also tells markets and channels apart. Columns that a level
    doesn't use are null.
    """
    periods = {"month": ["issue_year", "issue_month"], "year": ["issue_year"], "all": []}
    finest = ["issue_year", "issue_month", "market_type", "channel"]
    levels = [[*columns, *(["market_type"] if market else []), *(["channel"] if channel else []), "bucket"]
              for columns, market, channel in product(periods.values(), (True, False), (True, False))]
    merged = sets.groupingSets([[F.col(name) for name in level] for level in levels], *map(F.col, [*finest, "bucket"])).agg(
        F.when(F.grouping("issue_month") == 0, "month").when(F.grouping("issue_year") == 0, "year").otherwise("all").alias("period"),
        (F.grouping("market_type") == 0).alias("by_market"), (F.grouping("channel") == 0).alias("by_channel"),
        F.bitmap_count(F.bitmap_or_agg("tickets")).alias("tickets"), F.sum("pax").alias("pax"), F.sum("revenue").alias("revenue"))
    return merged.groupBy("period", "by_market", "by_channel", *finest).agg(
        F.coalesce(F.sum(F.when(F.col("bucket").isNotNull(), F.col("tickets"))), F.lit(0)).alias("tickets"),
        F.sum("pax").alias("pax"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
