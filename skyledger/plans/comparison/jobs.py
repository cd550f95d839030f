"""Revenue under other rules for comparing codes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions import sum_money_null_as_zero
from skyledger.operators import vouchers as vch
from skyledger.operators.ancillary import fact_from_tables
from skyledger.operators.collation import compared_loosely
from skyledger.plans.ancillary.jobs import published_fact
from skyledger.rules import DEFAULT_AS_OF
from skyledger.sources import read_table

__all__ = ["source_comparison_check"]


def source_comparison_check(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly fee and coupon-book revenue with codes compared exactly, and without regard to case and trailing spaces.

    The exact fees are those of the published fact.
    """
    exact = partial(read_table, spark, data_dir)
    loose = lambda name: compared_loosely(exact(name))

    def books(table: Callable[[str], DataFrame]) -> DataFrame:
        return vch.approved_sales(table("voucher_sales"), vch.currency_pair_rates(table("fx_rates"), as_of))

    def monthly(report: str, kind: str, rows: DataFrame, day: str, usd: str) -> DataFrame:
        counted = rows.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), sum_money_null_as_zero(F.col(usd)).alias("usd"))
        return counted.select(F.lit(report).alias("report"), "year", "month", F.lit(kind).alias("kind"), "rows", "usd")

    fees, sold = ("fee_book_date", "ancillary_revenue_usd"), ("purchase_date", "usd_sales")
    both = (monthly("fees", "exact", published_fact(spark, data_dir, as_of), *fees)
            .unionByName(monthly("fees", "loose", fact_from_tables(loose, as_of), *fees))
            .unionByName(monthly("books", "exact", books(exact), *sold))
            .unionByName(monthly("books", "loose", books(loose), *sold)))
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, F.col(value)).otherwise(0))
    return both.groupBy("report", "year", "month").agg(
        *(of(kind, "rows").alias(f"rows_{kind}") for kind in ("exact", "loose")),
        *(of(kind, "usd").cast("decimal(38,4)").alias(f"usd_{kind}") for kind in ("exact", "loose")))
