"""What is still owed on prepaid vouchers at each month end."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, functions as F

from skyledger.functions import divide_money, sum_money


def outstanding_value(vouchers: DataFrame, books: DataFrame, as_of: date) -> DataFrame:
    """Vouchers neither redeemed nor expired at each month end, and the value they stand for.

    ``vouchers`` comes from ``voucher_dates``; ``books`` has one row per
    ``record_locator`` with its price in ``cop`` and ``usd`` and its ``market``.
    Each outstanding voucher stands for an equal share of its book's price.
    Vouchers of a book with the same first and last month end are counted
    together before they are spread over the months between.
    """
    last_month = (as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    gone = F.least("expiration", "redemption_date")
    first = F.trunc("created_date_utc", "month")
    last = F.least(F.add_months(F.trunc(gone, "month"), -1), F.lit(last_month.replace(day=1)))
    spans = vouchers.groupBy("record_locator", first.alias("first"), F.when(F.col("expiration").isNotNull(), last).alias("last")).agg(
        F.count(F.lit(1)).alias("n"))
    per_book = spans.groupBy("record_locator").agg(F.sum("n").alias("all"), F.collect_list(F.struct("first", "last", "n")).alias("spans"))
    ends = F.transform(F.sequence("first", "last", F.expr("interval 1 month")), F.last_day)
    monthly = (per_book.join(books, "record_locator").select("record_locator", "market", "cop", "usd", "all", F.inline("spans"))
               .where("first <= last").withColumn("month_end", F.explode(ends))
               .groupBy("record_locator", "market", "cop", "usd", "all", "month_end").agg(F.sum("n").alias("n")))
    return monthly.groupBy("month_end", "market").agg(
        F.sum("n").alias("vouchers"),
        sum_money(divide_money(F.col("cop") * F.col("n"), F.col("all"))).alias("value_cop"),
        sum_money(divide_money(F.col("usd") * F.col("n"), F.col("all"))).alias("value_usd"),
        F.sum(F.when(F.col("cop").isNull() | F.col("usd").isNull(), F.col("n")).otherwise(0)).alias("unpriced"),
    )
