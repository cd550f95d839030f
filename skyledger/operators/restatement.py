"""How a published fact differs from its earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skyledger.functions import sum_money_null_as_zero
from skyledger.operators.ancillary import FACT_DIMENSIONS, FACT_MEASURES


def monthly_restatement(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Fact rows added, removed and changed between two runs, and their USD revenue, per fee booking month.

    Rows belong together when all dimensions are equal, nulls too. Both runs
    are grouped in one pass, so each is shuffled once and nothing is joined.
    """
    sides = [run.select(*FACT_DIMENSIONS, F.lit(name).alias("run"), F.struct(*FACT_MEASURES).alias("measures"))
             for name, run in (("before", earlier), ("after", later))]
    side = lambda name: F.max(F.when(F.col("run") == F.lit(name), F.col("measures"))).alias(name)
    paired = sides[0].unionByName(sides[1]).groupBy(*FACT_DIMENSIONS).agg(side("before"), side("after"))
    none_before, none_after = F.col("before").isNull(), F.col("after").isNull()
    monthly = paired.groupBy(F.year("fee_book_date").alias("fee_year"), F.month("fee_book_date").alias("fee_month")).agg(
        F.count_if(none_before).alias("added"), F.count_if(none_after).alias("removed"),
        F.count_if(~none_before & ~none_after & ~F.col("before").eqNullSafe(F.col("after"))).alias("changed"),
        sum_money_null_as_zero(F.col("before.ancillary_revenue_usd")).alias("usd_before"),
        sum_money_null_as_zero(F.col("after.ancillary_revenue_usd")).alias("usd_after"))
    return monthly.withColumn("usd_change", (F.col("usd_after") - F.col("usd_before")).cast("decimal(38,4)"))
