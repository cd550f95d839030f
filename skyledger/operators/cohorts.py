"""Forecasting coupon-book redemptions by monthly cohort (chain ladder).

A voucher's outcome is final once it expires. Vouchers that expired before
the run date give the redemption curve: for each validity length and age (in
whole months since creation), the share of the vouchers still unredeemed at
that age that were redeemed later, before expiring. Each open voucher (not
expired, not yet redeemed) is expected to redeem with the share for its
validity and current age; a cohort's forecast is what it has redeemed so far
plus those expectations. Validity lengths no expired voucher has yet fall
back to the curve of all expired vouchers.

Vouchers are read once and reduced to counts per (cohort, validity,
redemption age, current age, status), a table bounded by the calendar and the
validity lengths, not by the number of vouchers. That summary is checkpointed
to the shared checkpoint folder, and the curves and the per-cohort forecast
are computed from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyledger.operators.lookups import ensure_checkpoint_dir
from skyledger.sources import state_root

def _months(later: Column, earlier: Column) -> Column:
    """Whole months from ``earlier`` to ``later``, never negative."""
    return F.greatest(F.floor(F.months_between(later, earlier)), F.lit(0)).cast("int")


def voucher_status(redemptions: DataFrame, as_of: date, cohort_by: str = "created_date") -> DataFrame:
    """Each voucher created before ``as_of`` with what is known of it on that day.

    Columns: cohort (first day of ``cohort_by``'s month), validity (whole months
    from creation to expiry), redeemed_age (months from creation to a
    redemption no later than expiry, null when there is none), redeemed_now
    (that redemption happened before ``as_of``), matured (expired before
    ``as_of``), age_now (months since creation on ``as_of``).
    """
    day = F.lit(as_of)
    created, expires, redeemed = F.col("created_date"), F.col("expiration"), F.col("redemption_date")
    in_time = redeemed.isNotNull() & (redeemed <= expires)
    return redemptions.where(created.cast("date") < day).select(
        F.trunc(cohort_by, "month").alias("cohort"),
        F.greatest(F.round(F.months_between(expires, created)), F.lit(0)).cast("int").alias("validity"),
        F.when(in_time, _months(redeemed, created)).alias("redeemed_age"),
        F.coalesce(in_time & (redeemed.cast("date") < day), F.lit(False)).alias("redeemed_now"),
        F.coalesce(expires.cast("date") < day, F.lit(False)).alias("matured"),
        _months(day.cast("timestamp"), created).alias("age_now"),
    )


def status_counts(redemptions: DataFrame, as_of: date, cohort_by: str = "created_date") -> DataFrame:
    """Vouchers counted per cohort, validity, redemption age, current age and status on ``as_of``."""
    return voucher_status(redemptions, as_of, cohort_by).groupBy(
        "cohort", "validity", "redeemed_age", "redeemed_now", "matured", "age_now"
    ).agg(F.count(F.lit(1)).alias("vouchers"))


def redemption_curve(matured: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and age: share redeemed later among matured vouchers still unredeemed at that age.

    ``matured`` holds status counts (a ``vouchers`` column) of expired
    vouchers. Ages run from 0 to one past the group's longest validity; the
    share is null where no voucher of the group was still unredeemed.
    """
    redeemed = F.col("redeemed_age").isNotNull()
    totals = matured.groupBy(*keys).agg(
        F.sum("vouchers").alias("_vouchers"),
        F.sum(F.when(redeemed, F.col("vouchers")).otherwise(F.lit(0))).alias("_redeemed"),
        F.max("validity").alias("_longest"),
    )
    by_age = (
        matured.where(redeemed)
        .groupBy(*keys, F.col("redeemed_age").alias("age"))
        .agg(F.sum("vouchers").alias("_at_age"))
    )
    grid = totals.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("_longest") + F.lit(1))))
    earlier = Window.partitionBy(*keys).orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    dense = grid.join(by_age, [*keys, "age"], "left").withColumn(
        "_before", F.coalesce(F.sum(F.coalesce(F.col("_at_age"), F.lit(0))).over(earlier), F.lit(0))
    )
    still_open = F.col("_vouchers") - F.col("_before")
    later = F.col("_redeemed") - F.col("_before")
    return dense.select(
        *keys, "age", F.when(still_open > 0, later.cast("double") / still_open.cast("double")).alias("share")
    )


def redemption_forecast(redemptions: DataFrame, as_of: date, cohort_by: str = "created_date") -> DataFrame:
    """Vouchers, redemptions so far and forecast redemptions before expiry per month of ``cohort_by``."""
    spark = redemptions.sparkSession
    ensure_checkpoint_dir(spark, state_root(spark) + "/checkpoints")
    counts = status_counts(redemptions, as_of, cohort_by).checkpoint()
    matured = counts.where(F.col("matured"))
    by_validity = redemption_curve(matured, ["validity"]).withColumnRenamed("share", "_share_validity")
    pooled = (
        redemption_curve(matured.withColumn("_all", F.lit(0)), ["_all"])
        .drop("_all")
        .withColumnRenamed("share", "_share_all")
    )

    open_now = ~F.col("matured") & ~F.col("redeemed_now")
    scored = (
        counts.withColumn("age", F.least(F.col("age_now"), F.col("validity") + F.lit(1)))
        .join(by_validity, ["validity", "age"], "left")
        .join(pooled, "age", "left")
        .withColumn(
            "_expected",
            F.when(open_now, F.coalesce(F.col("_share_validity"), F.col("_share_all")) * F.col("vouchers")),
        )
    )
    grouped = scored.groupBy("cohort").agg(
        F.sum("vouchers").alias("vouchers"),
        F.sum(F.when(F.col("redeemed_now"), F.col("vouchers")).otherwise(F.lit(0))).alias("redeemed_to_date"),
        F.sum(F.when(open_now, F.col("vouchers")).otherwise(F.lit(0))).alias("open_vouchers"),
        F.sum("_expected").alias("_more"),
    )
    forecast = F.col("redeemed_to_date") + F.coalesce(F.col("_more"), F.lit(0.0))
    return grouped.select(
        F.year("cohort").alias("cohort_year"),
        F.month("cohort").alias("cohort_month"),
        "vouchers",
        "redeemed_to_date",
        "open_vouchers",
        forecast.alias("forecast_redeemed"),
        (forecast / F.col("vouchers")).alias("forecast_rate"),
    )


def redeemed_by_age(vouchers: DataFrame, as_of: date) -> DataFrame:
    """Cumulative redemptions by whole months since purchase, per month of the column ``purchased``.

    Vouchers are first counted per purchase month and age at redemption, so
    the curve is summed over that small table.
    """
    bought, used = F.col("purchased").cast("date"), F.col("redemption_date").cast("date")
    months = lambda day: F.year(day) * 12 + F.month(day)
    age = F.greatest(months(used) - months(bought) - (F.day(used) < F.day(bought)).cast("int"), F.lit(0))
    counts = (vouchers.groupBy(F.trunc(bought, "month").alias("month"), F.when(used.isNotNull(), age).alias("age"))
              .agg(F.count(F.lit(1)).alias("n")))
    ages = F.lit(as_of.year * 12 + as_of.month) - months(F.col("month"))
    return (counts.where(ages > 0).withColumn("months_since", F.explode(F.sequence(F.lit(0), ages - 1)))
            .groupBy(F.year("month").alias("purchase_year"), F.month("month").alias("purchase_month"), "months_since")
            .agg(F.sum("n").alias("vouchers"),
                 F.sum(F.when(F.col("age") <= F.col("months_since"), F.col("n")).otherwise(0)).alias("redeemed"))
            .withColumn("redeemed_share", F.col("redeemed") / F.col("vouchers")))
