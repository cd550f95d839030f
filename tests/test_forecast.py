"""Voucher redemption and fee revenue forecasts: hand-worked cases and held-out accuracy."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from skyledger.operators.cohorts import redemption_forecast
from skyledger.sources import read_table
from skyledger.sources.schemas import SCHEMAS
from tests.conftest import data_root


def test_open_vouchers_follow_the_matured_curve(spark):
    # voucher ids, locators and times are made up for this test
    made, ends = datetime(2022, 1, 15), datetime(2023, 1, 14)
    rows = [
        # four matured 12-month vouchers: redeemed at ages 2 and 5, two never
        (1, "D", "AAA111", "BBB111", 1, made, ends, datetime(2022, 3, 20)),
        (2, "D", "AAA111", "BBB222", 1, made, ends, datetime(2022, 6, 20)),
        (3, "D", "AAA111", None, 1, made, ends, None),
        (4, "D", "AAA111", None, 1, made, ends, None),
        # open at age 3: of the matured vouchers unredeemed at age 3 (3), one redeemed later
        (5, "D", "CCC111", None, 1, datetime(2024, 3, 10), datetime(2025, 3, 9), None),
        # already redeemed in the same month
        (6, "D", "CCC111", "DDD111", 1, datetime(2024, 3, 12), datetime(2025, 3, 11), datetime(2024, 5, 1)),
        # created after the run date: not seen yet
        (7, "D", "CCC111", None, 1, datetime(2024, 7, 2), datetime(2025, 7, 1), None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["voucher_redemptions"])
    got = {(r.cohort_year, r.cohort_month): r for r in redemption_forecast(df, date(2024, 6, 30)).collect()}
    assert sorted(got) == [(2022, 1), (2024, 3)]
    done = got[(2022, 1)]
    assert (done.vouchers, done.redeemed_to_date, done.open_vouchers, done.forecast_redeemed) == (4, 2, 0, 2.0)
    live = got[(2024, 3)]
    assert (live.vouchers, live.redeemed_to_date, live.open_vouchers) == (2, 1, 1)
    assert live.forecast_redeemed == pytest.approx(1 + 1 / 3)


@pytest.mark.parametrize("cut", [date(2022, 6, 30), date(2023, 6, 30)])
def test_held_out_forecast_beats_counting_redemptions_so_far(spark, cut):
    folder = os.path.join(data_root(), "sf0.01")
    vouchers = read_table(spark, folder, "voucher_redemptions")
    in_time = F.col("redemption_date").isNotNull() & (F.col("redemption_date") <= F.col("expiration"))
    # what the full tables record, used only to judge a forecast made on the earlier date
    outcome = vouchers.where(F.col("created_date").cast("date") < F.lit(cut)).groupBy(
        F.year("created_date").alias("cohort_year"), F.month("created_date").alias("cohort_month")
    ).agg(F.count(F.when(in_time, F.lit(1))).alias("actual"))
    open_months = redemption_forecast(vouchers, cut).where("open_vouchers > 0").join(
        outcome, ["cohort_year", "cohort_month"]
    )
    s = open_months.agg(
        F.sum("forecast_redeemed").alias("forecast"), F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("forecast_redeemed") - F.col("actual"))).alias("forecast_error"),
        F.sum(F.abs(F.col("redeemed_to_date") - F.col("actual"))).alias("naive_error"),
    ).collect()[0]
    assert s.actual > 0
    assert abs(s.forecast - s.actual) / s.actual < 0.10
    assert s.forecast_error < 0.5 * s.naive_error


def test_fee_forecast_averages_the_same_month_of_past_years(spark):
    from decimal import Decimal

    from skyledger.operators.seasonal import seasonal_forecast

    # fee codes and amounts are made up for this test
    monthly = spark.createDataFrame([
        ("AAA", date(2021, 7, 1), Decimal("400")),
        ("AAA", date(2022, 1, 1), Decimal("10")),
        ("AAA", date(2022, 7, 1), Decimal("100")),
        ("AAA", date(2023, 7, 1), Decimal("200")),
        ("AAA", date(2022, 8, 1), Decimal("50")),
        # BBB starts selling in August 2023: July has no past, August one year
        ("BBB", date(2023, 8, 1), Decimal("80")),
    ], "fee_code string, month date, revenue_usd decimal(38,4)")
    got = {(r.fee_code, r.forecast_month): (r.forecast_revenue_usd, r.last_year_revenue_usd)
           for r in seasonal_forecast(monthly, date(2024, 6, 30), horizon=2).collect()}
    assert got == {
        # (200 + 100 / 2 + 400 / 4) / (1 + 1 / 2 + 1 / 4), and (0 + 50 / 2 + 0) / 1.75
        ("AAA", 7): (Decimal("200.0000"), Decimal("200.0000")),
        ("AAA", 8): (Decimal("14.2857"), Decimal("0.0000")),
        ("BBB", 7): (None, None),
        ("BBB", 8): (Decimal("80.0000"), Decimal("80.0000")),
    }


def test_held_out_fee_forecast_beats_carrying_the_last_month(spark):
    from skyledger.operators.seasonal import monthly_fee_revenue_usd, seasonal_forecast

    folder = os.path.join(data_root(), "sf0.01")
    fees = read_table(spark, folder, "ancillary_fees").where(F.col("pnr_mapping") == "Fee")
    # everything the tables record, used only to judge forecasts made on earlier dates
    recorded = monthly_fee_revenue_usd(fees, read_table(spark, folder, "fx_rates"), date(2100, 1, 1))
    forecast_error = naive_error = 0.0
    for as_of in [date(2022, 6, 30), date(2023, 6, 30), date(2024, 6, 30)]:
        history = monthly_fee_revenue_usd(fees, read_table(spark, folder, "fx_rates"), as_of)
        last = history.where(F.col("month") == F.lit(as_of.replace(day=1))).select(
            "fee_code", F.col("revenue_usd").alias("last_month"))
        actual = recorded.select("fee_code", F.year("month").alias("forecast_year"),
                                 F.month("month").alias("forecast_month"), F.col("revenue_usd").alias("actual"))
        scored = (
            seasonal_forecast(history, as_of)
            .join(actual, ["fee_code", "forecast_year", "forecast_month"], "left")
            .join(last, "fee_code", "left")
            .select(
                F.abs(F.coalesce("actual", F.lit(0)) - F.coalesce("forecast_revenue_usd", F.lit(0))).alias("f"),
                F.abs(F.coalesce("actual", F.lit(0)) - F.coalesce("last_month", F.lit(0))).alias("n"),
            )
            .agg(F.sum("f").alias("f"), F.sum("n").alias("n"))
            .collect()[0]
        )
        forecast_error += float(scored.f)
        naive_error += float(scored.n)
    assert forecast_error < 0.85 * naive_error
