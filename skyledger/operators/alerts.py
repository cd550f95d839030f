"""Days on which sales differ from what is usual."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, functions as F

from skyledger.functions import sum_money_null_as_zero, to_money


def unusual_days(sales: DataFrame, as_of: date, weeks: int = 8) -> DataFrame:
    """Days on which a channel's revenue was below half (``low``) or above twice (``high``) its usual.

    Usual is the median revenue of the same weekday in the ``weeks`` weeks
    before (an even number). Days without sales count as 0 and are judged too,
    from a channel's first sale through ``as_of``; a channel's first weeks
    aren't judged. Sales are summed per channel and day first, so a window holds a calendar, not sales.
    """
    daily = sales.groupBy("channel", "issue_date").agg(sum_money_null_as_zero(F.col("gross_revenue")).alias("revenue"))
    calendar = daily.groupBy("channel").agg(F.min("issue_date").alias("issue_date")).select(
        "channel", F.explode(F.sequence("issue_date", F.lit(as_of))).alias("issue_date"), F.lit(0).cast("decimal(38,4)").alias("revenue"))
    every = daily.unionByName(calendar).groupBy("channel", "issue_date").agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    before = Window.partitionBy("channel", F.weekday("issue_date")).orderBy("issue_date").rowsBetween(-weeks, -1)
    judged = every.withColumn("past", F.sort_array(F.collect_list("revenue").over(before))).where(F.size("past") == weeks)
    twice_usual = (F.element_at("past", weeks // 2) + F.element_at("past", weeks // 2 + 1)).cast("decimal(30,4)")
    alert = F.when(F.col("revenue") * 4 < twice_usual, "low").when(F.col("revenue") > twice_usual, "high")
    return judged.select("channel", "issue_date", alert.alias("alert"), "revenue",
                         to_money(twice_usual * F.lit(0.5).cast("decimal(1,1)")).alias("usual")).where("alert is not null")
