"""Ancillary fee operators: windows, consolidation, enrichment and conversion.

The fee fact is built in the order a fee line's meaning requires: lines are
first consolidated per passenger-leg and fee (27 descriptive columns), then
enriched with booking itinerary, channel groups, flight type and daily
rates, then summed again. Enrichment joins multiply rows wherever a lookup
has several matches; that multiplication is part of the published figures
and is kept, not tidied away.

Joins: the fee-to-passenger-leg join pairs two fact tables and is left to a
sort-merge join on a partitioning that their grouping has made already.
Channels, flight types and rates are fixed-size lookups, which Spark broadcasts
when they are below its own size threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, functions as F

from skyledger.functions import as_amount, to_money, within, year_start
from skyledger.rules import BOOKING_WINDOW_YEARS, COP, FEE_MAPPING, FEE_WINDOW_YEARS, FLOWN_STATUS, USD

PASSENGER_LEG_KEYS = ["record_locator", "booking_number", "passenger_id", "leg_id"]

PASSENGER_LEG_COLUMNS = PASSENGER_LEG_KEYS + [
    "booking_book_date", "airline_code", "flight_number", "leg", "departure_date",
    "booking_class", "origination", "connecting_airport",
]

# The 27 descriptive columns of a fee line, as grouped; ``sales_channel``
# is published as ``rv_sales_channel``.
FEE_KEYS = [
    "record_locator", "booking_number", "passenger_id", "leg_id", "fee_code",
    "fee_description", "pnr_mapping", "sales_channel", "fee_sales_channel",
    "booking_book_date", "fee_book_date", "flight_status", "airline_code", "flight_number",
    "journey", "market_journey", "leg", "market_leg", "departure_airport", "arrival_airport",
    "type_d_i", "type_d_i_journey", "departure_date", "initial_payment_description",
    "owning_carrier_code", "fee_book_agent", "currency_code",
]

CONSOLIDATED_KEYS = [("rv_sales_channel" if k == "sales_channel" else k) for k in FEE_KEYS]
AMOUNTS = ["fee", "fee_waiver", "ancillary_revenue"]
COUNTS = ["fee_count_leg", "fee_count_journey"]

#: Fee lines and booking legs that one task groups and joins.
PARTITION_ROWS = 100_000

FACT_DIMENSIONS = [
    "record_locator", "booking_number", "passenger_id", "leg_id", "fee_code", "fee_description",
    "rv_sales_channel", "rv_canal_venta", "fee_sales_channel", "anc_canal_venta",
    "booking_book_date", "fee_book_date", "flight_status", "airline_code", "flight_number",
    "flight_type_description", "origination", "connecting_airport", "journey", "market_journey",
    "leg", "market_leg", "departure_airport", "arrival_airport", "booking_class", "type_d_i",
    "type_d_i_journey", "departure_date", "initial_payment_description", "owning_carrier_code",
    "fee_book_agent", "currency_code", "exchange_factor_cop", "exchange_factor_usd",
]

FACT_MEASURES = [
    "fee_count_leg", "fee_count_journey", "fee_cop", "fee_waiver_cop", "ancillary_revenue_cop",
    "fee_usd", "fee_waiver_usd", "ancillary_revenue_usd",
]


def fee_window_start(as_of: date, years_back: int = FEE_WINDOW_YEARS) -> date:
    return year_start(as_of, years_back)


def fees_in_window(fees: DataFrame, as_of: date, years_back: int = FEE_WINDOW_YEARS,
                   mapping: str = FEE_MAPPING) -> DataFrame:
    """Fee lines mapped as ``mapping`` booked from 1 January ``years_back`` years before ``as_of``.

    Exact comparison ('fee' and null are dropped); repeated lines are kept.
    """
    start = fee_window_start(as_of, years_back)
    return fees.where(within(F.col("fee_book_date"), start, as_of) & (F.col("pnr_mapping") == F.lit(mapping)))


def rates_to_currency(fx: DataFrame, as_of: date, years_back: int = FEE_WINDOW_YEARS) -> DataFrame:
    """Daily factors into USD inside the fee window and into COP on every date.

    Columns ``target, factor_date, from_currency_code, exchange_factor``.
    Same-currency rows are kept, repeated rows are kept, and no rate is
    inferred, inverted or filled.
    """
    start = fee_window_start(as_of, years_back)
    to = F.col("to_currency_code")
    usd = (to == F.lit(USD)) & within(F.col("factor_date"), start, as_of)
    cop = to == F.lit(COP)
    return fx.where(usd | cop).select(
        to.alias("target"), "factor_date", "from_currency_code", "exchange_factor"
    )


def passenger_legs(pnr: DataFrame, as_of: date, years_back: int = BOOKING_WINDOW_YEARS) -> DataFrame:
    """Distinct 12-column itinerary rows of bookings made in the booking window.

    Rows for one passenger-leg that differ in any listed column stay apart.
    """
    start = year_start(as_of, years_back)
    return pnr.where(within(F.col("booking_book_date"), start, as_of)).select(*PASSENGER_LEG_COLUMNS).distinct()


def booked_passenger_legs(pnr: DataFrame) -> DataFrame:
    """One row per booked passenger-leg, however many rows it has.

    It departs on the earliest date and flies the smallest leg of its rows, and
    is ``flown`` if any row says so; a null or unknown status is not flown.
    """
    flown = F.coalesce(F.col("flight_status") == F.lit(FLOWN_STATUS), F.lit(False))
    return pnr.groupBy(*PASSENGER_LEG_KEYS).agg(
        F.min("departure_date").alias("departure_date"), F.min("leg").alias("leg"), F.bool_or(flown).alias("flown"))


def sum_of_set(values: Column) -> Column:
    """Sum of an array of distinct counts as a bigint; null for an empty array."""
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))
    return F.when(F.size(values) == 0, F.lit(None).cast("bigint")).otherwise(total)


def consolidate_fees(window_fees: DataFrame) -> DataFrame:
    """Fee lines grouped by their 27 descriptive columns.

    Counts sum their distinct non-null values (1, 1, 2 gives 3; all null
    stays null); amounts sum every line with null as 0. A repeated line adds
    to amounts again but not to counts.

    The distinct values of a count are gathered as a set, which is bounded by
    the few values a small count takes and merges map-side, so the lines are
    shuffled once on the 27 keys. (``sum_distinct`` on two columns would make
    Spark expand every line and shuffle twice.)
    """
    sets = [F.collect_set(c).alias(c) for c in COUNTS]
    amounts = [F.sum(F.coalesce(F.col(c), F.lit(0))).cast("decimal(38,4)").alias(c) for c in AMOUNTS]
    grouped = window_fees.groupBy(*FEE_KEYS).agg(*sets, *amounts)
    summed = grouped.select(*[sum_of_set(F.col(c)).alias(c) if c in COUNTS else F.col(c) for c in grouped.columns])
    return summed.withColumnRenamed("sales_channel", "rv_sales_channel")


def fact_partitions(fees: DataFrame, pnr: DataFrame, minimum: int = 8) -> int:
    """Number of partitions in which fee lines and booking legs together have about ``PARTITION_ROWS`` rows each."""
    return max(minimum, -(-(fees.count() + pnr.count()) // PARTITION_ROWS))


def by_passenger_leg(df: DataFrame, partitions: int) -> DataFrame:
    """Rows partitioned by passenger-leg.

    Done to fee lines and booking legs before they are grouped, it serves the
    grouping and the join that follows, which would otherwise shuffle both again.
    All these steps hold a partition's rows at the same time, so the number of
    partitions has to grow with the tables; Spark keeps a number that is given.
    """
    return df.repartition(partitions, *PASSENGER_LEG_KEYS)


def fees_and_legs(fees: DataFrame, pnr: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Consolidated fees and passenger-legs, partitioned alike for their join."""
    partitions = fact_partitions(fees, pnr)
    return (consolidate_fees(by_passenger_leg(fees_in_window(fees, as_of), partitions)),
            passenger_legs(by_passenger_leg(pnr, partitions), as_of))


def attach_itinerary(consolidated: DataFrame, legs: DataFrame) -> DataFrame:
    """Booking class, origination and connecting airport from every matching passenger-leg row.

    A fee row matching n passenger-leg rows appears n times, even when the
    matches differ only in columns not attached.
    """
    itinerary = legs.select(*PASSENGER_LEG_KEYS, "booking_class", "origination", "connecting_airport")
    return consolidated.join(itinerary, PASSENGER_LEG_KEYS, "left")


def channel_lookup(channels: DataFrame) -> DataFrame:
    return channels.select("sales_channel", "canal_venta")


def attach_channels(df: DataFrame, channels: DataFrame, booking_col: str = "rv_sales_channel",
                    fee_col: str = "fee_sales_channel") -> DataFrame:
    """Channel group of the booking channel (``rv_canal_venta``) and of the fee channel (``anc_canal_venta``).

    Exact match; a code listed k times yields k rows; no match gives null.
    """
    lookup = channel_lookup(channels)
    fee_side = lookup.select(F.col("sales_channel").alias("_fee_ch"), F.col("canal_venta").alias("anc_canal_venta"))
    booking_side = lookup.select(F.col("sales_channel").alias("_rv_ch"), F.col("canal_venta").alias("rv_canal_venta"))
    out = df.join(fee_side, F.col(fee_col) == F.col("_fee_ch"), "left").drop("_fee_ch")
    return out.join(booking_side, F.col(booking_col) == F.col("_rv_ch"), "left").drop("_rv_ch")


def attach_flight_type(df: DataFrame, flight_types: DataFrame) -> DataFrame:
    """Flight type by flight number and carrier = airline code; k matches give k rows."""
    lookup = (flight_types.select(
            F.col("flight_number").alias("_ft_number"), F.col("carrier").alias("_ft_carrier"),
            "flight_type_description",
        ))
    cond = (F.col("flight_number") == F.col("_ft_number")) & (F.col("airline_code") == F.col("_ft_carrier"))
    return df.join(lookup, cond, "left").drop("_ft_number", "_ft_carrier")


def attach_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """COP and USD factors of the fee booking date and currency.

    ``rates`` is the output of ``rates_to_currency``. Each matching rate row
    gives its own row; no match gives a null factor (no default of 1).
    """
    out = df
    for target, name in ((COP, "exchange_factor_cop"), (USD, "exchange_factor_usd")):
        side = (rates.where(F.col("target") == F.lit(target)).select(
                F.col("factor_date").alias("_rate_date"),
                F.col("from_currency_code").alias("_rate_from"),
                F.col("exchange_factor").alias(name),
            ))
        cond = (F.col("fee_book_date") == F.col("_rate_date")) & (F.col("currency_code") == F.col("_rate_from"))
        out = out.join(side, cond, "left").drop("_rate_date", "_rate_from")
    return out


def converted(amount: str, factor: str) -> Column:
    """Exact product of a consolidated amount and a factor (``decimal(37,14)``)."""
    return as_amount(F.col(amount)) * F.col(factor)


def convert_fees(consolidated: DataFrame, rates: DataFrame) -> DataFrame:
    """Consolidated rows with both factors and the six converted amounts, rounded to 4 places."""
    out = attach_rates(consolidated, rates)
    products = {}
    for amount in AMOUNTS:
        products[f"{amount}_cop"] = to_money(converted(amount, "exchange_factor_cop"))
        products[f"{amount}_usd"] = to_money(converted(amount, "exchange_factor_usd"))
    return out.withColumns(products)


def ancillary_revenue_fact(consolidated: DataFrame, legs: DataFrame, channels: DataFrame,
                           flight_types: DataFrame, rates: DataFrame) -> DataFrame:
    """The enriched two-currency fee fact: 34 dimensions and 8 measures.

    Converted measures are sums of exact (amount x factor) products, rounded
    half up to 4 places once, after the sum.
    """
    enriched = attach_rates(
        attach_flight_type(attach_channels(attach_itinerary(consolidated, legs), channels), flight_types),
        rates,
    )
    measures = [F.sum(c).cast("bigint").alias(c) for c in COUNTS]
    for amount in AMOUNTS:
        measures.append(to_money(F.sum(converted(amount, "exchange_factor_cop"))).alias(f"{amount}_cop"))
    for amount in AMOUNTS:
        measures.append(to_money(F.sum(converted(amount, "exchange_factor_usd"))).alias(f"{amount}_usd"))
    fact = enriched.groupBy(*FACT_DIMENSIONS).agg(*measures)
    return fact.select(*FACT_DIMENSIONS, *FACT_MEASURES)


def fact_from_tables(table: Callable[[str], DataFrame], as_of: date) -> DataFrame:
    """The fee fact of the input tables that ``table`` gives by name.

    Fees and passenger-legs are partitioned alike first, which serves their grouping and their join.
    """
    return ancillary_revenue_fact(
        *fees_and_legs(table("ancillary_fees"), table("pnr_legs"), as_of),
        table("sales_channels"), table("flight_types"), rates_to_currency(table("fx_rates"), as_of))


def monthly_check(fact: DataFrame, fee_code: str, start: date, end: date,
                  status: str = "Y", flight_type: str = "Regular") -> DataFrame:
    """Monthly totals of one fee code on flown regular flights departing in [start, end].

    Rows without a positive USD revenue are dropped before grouping; the key
    is the month number alone, so a range over a year boundary merges years.
    """
    kept = fact.where(
        (F.col("flight_status") == F.lit(status))
        & (F.col("flight_type_description") == F.lit(flight_type))
        & (F.col("ancillary_revenue_usd") > 0)
        & (F.col("fee_code") == F.lit(fee_code))
        & within(F.col("departure_date"), start, end)
    )
    return (
        kept.groupBy(F.month("departure_date").alias("departure_month"))
        .agg(
            F.sum("fee_count_leg").cast("bigint").alias("fee_count_leg"),
            F.sum("ancillary_revenue_usd").cast("decimal(38,4)").alias("ancillary_revenue_usd"),
            F.sum("ancillary_revenue_cop").cast("decimal(38,4)").alias("ancillary_revenue_cop"),
        )
        .orderBy("departure_month")
    )
