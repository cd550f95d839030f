"""Seasonal forecast of monthly fee revenue per fee code.

Fee revenue follows the travel calendar (it dips in the second half of the
year and peaks early in the year), so a month is forecast as the average of
the same calendar month in all years since the fee code first sold, recent
years weighing more. Held out on the test tables, this beats
carrying the last month forward in most windows.

The heavy step is one aggregate of fee lines to (fee code, month) with
map-side combine; everything after it is a few rows per fee code and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, functions as F

from skyledger.functions import to_money
from skyledger.rules import USD


def monthly_fee_revenue_usd(fees: DataFrame, rates: DataFrame, until: date) -> DataFrame:
    """USD ancillary revenue per fee code and fee booking month, from lines booked up to ``until``.

    Amounts convert at the fee booking day's rate into USD; a line without a
    rate adds nothing. Repeated rate rows count once.
    """
    usd = (
        rates.where(F.col("to_currency_code") == F.lit(USD))
        .select(F.col("factor_date").alias("_day"), F.col("from_currency_code").alias("_from"), "exchange_factor")
        .dropDuplicates(["_day", "_from"])
    )
    lines = (
        fees.where(F.col("fee_book_date") <= F.lit(until))
        .groupBy("fee_code", "fee_book_date", "currency_code")
        .agg(F.sum("ancillary_revenue").alias("ancillary_revenue"))
    )
    joined = lines.join(
        usd, (F.col("fee_book_date") == F.col("_day")) & (F.col("currency_code") == F.col("_from")), "left"
    )
    return joined.groupBy("fee_code", F.trunc("fee_book_date", "month").alias("month")).agg(
        F.sum(F.col("ancillary_revenue") * F.col("exchange_factor")).alias("revenue_usd")
    )


def _month_start(day: date, months: int = 0) -> date:
    """First day of the month ``months`` after ``day``'s month."""
    years, month = divmod(day.month - 1 + months, 12)
    return date(day.year + years, month + 1, 1)


def seasonal_forecast(monthly: DataFrame, as_of: date, horizon: int = 3, fading: float = 0.5) -> DataFrame:
    """Forecast of each fee code's revenue for the ``horizon`` months after ``as_of``'s month (at most 12).

    ``monthly`` has fee_code, month (first day) and revenue_usd. A forecast is the
    weighted average of the same month in every earlier year since the fee code
    first sold; each year back weighs ``fading`` times the one after it. A month
    with no revenue counts as 0 once the code has started selling.
    """
    targets = {h: _month_start(as_of, h) for h in range(1, horizon + 1)}
    sums = []
    for h, target in targets.items():
        same = (F.month("month") == F.lit(target.month)) & (F.col("month") < F.lit(target))
        back = F.lit(target.year) - F.year("month")
        sums.append(F.sum(F.when(same, F.col("revenue_usd") * F.pow(F.lit(fading), back - 1))).alias(f"_all{h}"))
        sums.append(F.sum(F.when(same & (back == 1), F.col("revenue_usd"))).alias(f"_last{h}"))
    per_code = monthly.groupBy("fee_code").agg(F.min("month").alias("_first"), *sums)
    forecasts = []
    for h, target in targets.items():
        years = F.floor(F.months_between(F.lit(target), F.col("_first")) / 12)
        weights = (1 - F.pow(F.lit(fading), years)) / (1 - fading)
        forecasts.append(F.struct(
            F.lit(target.year).alias("forecast_year"),
            F.lit(target.month).alias("forecast_month"),
            F.lit(h).alias("months_ahead"),
            to_money(F.when(years > 0, F.coalesce(F.col(f"_all{h}"), F.lit(0)) / weights)).alias("forecast_revenue_usd"),
            to_money(F.when(years > 0, F.coalesce(F.col(f"_last{h}"), F.lit(0)))).alias("last_year_revenue_usd"),
        ))
    return per_code.select("fee_code", F.explode(F.array(*forecasts)).alias("_f")).select("fee_code", "_f.*")
