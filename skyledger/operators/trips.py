"""Chaining a passenger's flown legs into trips.

A leg continues the current trip when it departs from the airport where the
previous leg arrived, 0 to 2 days later; otherwise it opens a new trip. Legs
are ordered by (departure date, leg), and trip numbers are a running count of
"opens a trip" flags in that order.

No task ever holds all of one passenger's legs. The work is split by travel
day, and input rows are distinct ``(passenger, leg, date)``:

1. Within one passenger-day (a window over ``(passenger_id, departure_date)``,
   at most one row per distinct leg of the network), each leg is compared with
   the leg before it and the day is cut into pieces of connected legs.
2. Each day is summarised as one row (first leg, last leg, piece count). A
   window per passenger over these day rows decides whether the day's first
   piece continues the previous travel day's last trip and counts the trips
   opened before the day. That window holds one row per travel day, so even a
   passenger id carrying a large share of all legs is bounded by the calendar.
3. Pieces join back to their day, get their trip number, and trips are summed
   with a partial (map-side) aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

MAX_CONNECTION_DAYS = 2

_PASSENGER_DAY = ["passenger_id", "departure_date"]


def chain_trips(legs: DataFrame, max_gap_days: int = MAX_CONNECTION_DAYS) -> DataFrame:
    """One row per trip from ``(passenger_id, leg, departure_date)`` rows; repeats count once.

    ``leg`` is 'AAA-BBB'. Output: passenger_id, start_date, end_date,
    trip_origin, trip_dest, legs.
    """
    in_day = Window.partitionBy(*_PASSENGER_DAY).orderBy("leg")
    departs = F.left(F.col("leg"), F.lit(3))
    arrives = F.right(F.col("leg"), F.lit(3))
    prev_arrival = F.lag(arrives).over(in_day)
    # The first leg of a day opens no piece here; step 2 decides whether it
    # continues the previous day's trip.
    opens_in_day = F.when(prev_arrival.isNull() | (prev_arrival == departs), F.lit(0)).otherwise(F.lit(1))
    # Null keys never chain; filtering them here also gives both uses of
    # ``pieces`` below the same plan, so its shuffle is computed once. Repeated
    # rows are dropped on the same (passenger, day) shuffle the window needs.
    known = (
        legs.where(F.col("passenger_id").isNotNull() & F.col("departure_date").isNotNull() & F.col("leg").isNotNull())
        .select("passenger_id", "leg", "departure_date")
        .repartition(*_PASSENGER_DAY)
        .dropDuplicates()
    )
    pieces = (
        known.withColumn("_opens", opens_in_day)
        .withColumn("_piece", F.sum("_opens").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*_PASSENGER_DAY, "_piece")
        .agg(
            F.min("leg").alias("_first_leg"),
            F.max("leg").alias("_last_leg"),
            F.count(F.lit(1)).alias("_legs"),
        )
    )

    by_passenger = Window.partitionBy("passenger_id").orderBy("departure_date")
    days = pieces.groupBy(*_PASSENGER_DAY).agg(
        F.min("_first_leg").alias("_day_first"),
        F.max("_last_leg").alias("_day_last"),
        F.max("_piece").alias("_inner_opens"),
    )
    prev_day_last = F.lag("_day_last").over(by_passenger)
    prev_day = F.lag("departure_date").over(by_passenger)
    continues = (F.right(prev_day_last, F.lit(3)) == F.left(F.col("_day_first"), F.lit(3))) & F.datediff(
        F.col("departure_date"), prev_day
    ).between(0, max_gap_days)
    days = days.withColumn("_first_opens", F.when(continues, F.lit(0)).otherwise(F.lit(1))).select(
        *_PASSENGER_DAY,
        "_first_opens",
        F.coalesce(
            F.sum(F.col("_first_opens") + F.col("_inner_opens")).over(by_passenger.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_opened_before"),
    )

    numbered = pieces.join(days, _PASSENGER_DAY).withColumn(
        "_trip", F.col("_opened_before") + F.col("_first_opens") + F.col("_piece")
    )
    trips = numbered.groupBy("passenger_id", "_trip").agg(
        F.min(F.struct("departure_date", "_first_leg")).alias("_first"),
        F.max(F.struct("departure_date", "_last_leg")).alias("_last"),
        F.sum("_legs").cast("int").alias("legs"),
    )
    return trips.select(
        "passenger_id",
        F.col("_first.departure_date").alias("start_date"),
        F.col("_last.departure_date").alias("end_date"),
        F.left(F.col("_first._first_leg"), F.lit(3)).alias("trip_origin"),
        F.right(F.col("_last._last_leg"), F.lit(3)).alias("trip_dest"),
        "legs",
    )
