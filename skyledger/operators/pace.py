"""How departures sell compared with a year earlier, and what that says about their final passengers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, functions as F

from skyledger.functions import market_leg
from skyledger.rules import DEFAULT_AS_OF


def year_earlier(day: date) -> date:
    """The same day a year earlier; 29 February gives 28 February."""
    return day.replace(year=day.year - 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)


def booking_pace(sales: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Passengers and revenue sold by ``as_of`` for later departures, and what was sold at that point a year earlier.

    One aggregate per leg and departure month holds all sums. Each of its rows
    then counts for its own month and, as the year before, for the month twelve
    months on. ``final_pax_year_earlier`` is unknown (null) until that earlier
    month is over.
    """
    prior = year_earlier(as_of)
    now, then = F.col("dep_date") > F.lit(as_of), F.col("issue_date") <= F.lit(prior)
    total = lambda value, when: F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0))
    legs = (sales.where((F.col("issue_date") <= F.lit(as_of)) & (F.col("dep_date") > F.lit(prior)))
            .groupBy(F.trunc("dep_date", "month").alias("month"),
                     market_leg(F.col("segment_origin"), F.col("segment_dest")).alias("market_leg"))
            .agg(F.count_if(now).alias("sold"), total("segment_pax", now).alias("pax"), total("gross_revenue", now).alias("revenue"),
                 F.count_if(then).alias("sold_then"), total("segment_pax", then).alias("pax_then"),
                 total("gross_revenue", then).alias("revenue_then"), total("segment_pax", F.lit(True)).alias("final")))
    zero, no_money = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(29,4)")
    names = ["month", "rows", "pax", "revenue", "pax_year_earlier", "revenue_year_earlier", "final"]
    current = [F.col("month"), F.col("sold"), F.col("pax"), F.col("revenue"), zero, no_money, zero]
    earlier = [F.add_months("month", 12), F.col("sold_then"), zero, no_money, F.col("pax_then"), F.col("revenue_then"), F.col("final")]
    both = F.inline(F.array(*[F.struct(*[c.alias(n) for c, n in zip(side, names)]) for side in (current, earlier)]))
    paced = legs.select("market_leg", both).groupBy("month", "market_leg").agg(*[F.sum(n).alias(n) for n in names[1:]])
    over = F.last_day(F.add_months("month", -12)) <= F.lit(as_of)
    return paced.where("rows > 0").select(
        F.year("month").alias("dep_year"), F.month("month").alias("dep_month"), "market_leg", "pax",
        F.col("revenue").cast("decimal(38,4)").alias("revenue"), "pax_year_earlier",
        F.col("revenue_year_earlier").cast("decimal(38,4)").alias("revenue_year_earlier"),
        F.when(over, F.col("final")).alias("final_pax_year_earlier"))


def demand_forecast(pace: DataFrame, as_of: date, horizon: int = 6) -> DataFrame:
    """Final passengers of each leg in the ``horizon`` months after ``as_of``'s month.

    What is sold already is certain; what is still to come is what came from
    this point on a year earlier, scaled by how the whole network's sales for
    these months compare with a year earlier. ``horizon`` is at most 11: of
    later months, the one a year earlier isn't over yet.
    """
    if not 0 < horizon <= 11:
        raise ValueError("The forecast reaches 1 to 11 months ahead")
    ahead = (F.col("dep_year") - as_of.year) * 12 + F.col("dep_month") - as_of.month
    coming = pace.where(ahead.between(1, horizon))
    growth = coming.agg(F.coalesce(F.try_divide(F.sum("pax"), F.sum("pax_year_earlier")), F.lit(1.0))).scalar()
    to_come = F.greatest(F.col("final_pax_year_earlier") - F.col("pax_year_earlier"), F.lit(0))
    return coming.select("dep_year", "dep_month", "market_leg", F.col("pax").alias("sold_pax"),
                         F.col("final_pax_year_earlier").alias("last_year_pax"),
                         (F.col("pax") + F.round(to_come * growth).cast("bigint")).alias("forecast_pax"))
