"""What a market leg is worth to the whole network."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skyledger.functions import market_leg, sum_money_null_as_zero


def network_value(sales: DataFrame) -> DataFrame:
    """Tickets and revenue of each market leg per issue year, its own and that of the same tickets elsewhere.

    A ticket is all rows of one ``ticket_no`` and issue year. Rows without a
    number are tickets of their own: they are counted by market leg at once, so
    they never meet in one group. Own revenue adds up over market legs; revenue
    elsewhere doesn't, since a ticket supports several.
    """
    leg = market_leg(F.col("segment_origin"), F.col("segment_dest"))
    rows = sales.select(F.year("issue_date").alias("issue_year"), leg.alias("market_leg"), "ticket_no", "gross_revenue")
    per_leg = rows.groupBy("issue_year", "ticket_no", "market_leg").agg(
        sum_money_null_as_zero(F.col("gross_revenue")).alias("own"), F.count(F.lit(1)).alias("rows"))
    numbered = F.col("ticket_no").isNotNull()
    tickets = per_leg.where(numbered).groupBy("issue_year", "ticket_no").agg(
        F.sum("own").alias("all"), F.collect_list(F.struct("market_leg", "own")).alias("legs"))
    through = (F.size("legs") > 1).cast("bigint").alias("through")
    known = tickets.select("issue_year", F.inline("legs"), F.lit(1).cast("bigint").alias("tickets"), through, "all").select(
        "issue_year", "market_leg", "tickets", "through", "own", (F.col("all") - F.col("own")).alias("elsewhere"))
    nameless = per_leg.where(~numbered).select(
        "issue_year", "market_leg", F.col("rows").alias("tickets"), F.lit(0).cast("bigint").alias("through"), "own", F.lit(0).alias("elsewhere"))
    return known.unionByName(nameless).groupBy("issue_year", "market_leg").agg(
        F.sum("tickets").alias("tickets"), F.sum("through").alias("through_tickets"),
        F.sum("own").cast("decimal(38,4)").alias("own_revenue"), F.sum("elsewhere").cast("decimal(38,4)").alias("through_revenue"))
