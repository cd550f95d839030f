"""Ancillary fee jobs.

Every job takes ``(spark, data_dir)`` plus an ``as_of`` reporting date
(default: ``skyledger.rules.DEFAULT_AS_OF``; pass today's date for a daily
run). Windows start on 1 January three years (fees) or four years (bookings)
before ``as_of`` and end on it.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions import divide_money, ratio, sum_money, sum_money_null_as_zero, to_money
from skyledger.operators import ancillary as anc
from skyledger.operators.bundles import bought_together
from skyledger.operators.propensity import calibration, learn_outcome, passenger_legs_with_details, probability
from skyledger.operators.rates import latest_known
from skyledger.operators.restatement import monthly_restatement
from skyledger.operators.seasonal import monthly_fee_revenue_usd, seasonal_forecast
from skyledger.operators.trips import chain_trips
from skyledger.rules import (
    COP,
    DEFAULT_AS_OF,
    FEE_MAPPING,
    FEE_WINDOW_YEARS,
    FLOWN_STATUS,
    MONTHLY_CHECK_END,
    MONTHLY_CHECK_FEE_CODE,
    MONTHLY_CHECK_START,
    USD,
)
from skyledger.sources import output_root, publish_table, read_table, source_tag

__all__ = [
    "fees_in_window", "rates_to_currency", "passenger_legs", "consolidate_fees",
    "attach_itinerary", "attach_channels", "attach_flight_type", "convert_fees",
    "ancillary_revenue_fact", "build_fact", "ancillary_monthly_check", "fee_revenue_by_code_month",
    "fee_revenue_by_channel_group", "revenue_per_passenger", "fee_attach_rate",
    "fees_without_passenger", "fees_missing_rate", "unmapped_channels", "fee_waiver_rate",
    "approx_fee_quantiles", "approx_passengers_by_leg", "passenger_trips", "fx_rate_gaps",
    "fee_revenue_by_route", "fee_revenue_forecast", "no_show_rate_by_leg", "fee_revenue_year_on_year",
    "fee_bundles", "fee_fact_reconciliation", "fee_revenue_restatement", "fee_revenue_at_latest_rate", "no_show_prediction", "no_show_calibration",
    "fee_purchase_propensity",
]

FACT_TABLE = "ancillary_revenue_fact"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _consolidated(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return anc.consolidate_fees(anc.fees_in_window(_read(spark, data_dir, "ancillary_fees"), as_of))


# ------------------------------------------------------------ staged inputs

def fees_in_window(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Fee lines mapped as Fee in the fee window, all columns kept."""
    return anc.fees_in_window(_read(spark, data_dir, "ancillary_fees"), as_of)


def rates_to_currency(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily factors into USD within the fee window and into COP on all dates."""
    return anc.rates_to_currency(_read(spark, data_dir, "fx_rates"), as_of)


def passenger_legs(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct passenger-leg itinerary rows in the booking window."""
    return anc.passenger_legs(_read(spark, data_dir, "pnr_legs"), as_of)


def consolidate_fees(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Fee lines in the window grouped by their 27 descriptive columns."""
    return _consolidated(spark, data_dir, as_of)


def attach_itinerary(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Consolidated fee rows with itinerary columns of every matching passenger-leg row."""
    return anc.attach_itinerary(*anc.fees_and_legs(
        _read(spark, data_dir, "ancillary_fees"), _read(spark, data_dir, "pnr_legs"), as_of))


def attach_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel groups of each distinct (booking channel, fee channel) pair in fee lines."""
    pairs = _read(spark, data_dir, "ancillary_fees").select("sales_channel", "fee_sales_channel").distinct()
    joined = anc.attach_channels(pairs, _read(spark, data_dir, "sales_channels"), booking_col="sales_channel")
    return joined.select("sales_channel", "fee_sales_channel", "rv_canal_venta", "anc_canal_venta")


def attach_flight_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight type of each distinct (airline code, flight number) in fee lines."""
    pairs = _read(spark, data_dir, "ancillary_fees").select("airline_code", "flight_number").distinct()
    joined = anc.attach_flight_type(pairs, _read(spark, data_dir, "flight_types"))
    return joined.select("airline_code", "flight_number", "flight_type_description")


def convert_fees(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Consolidated fee amounts in COP and USD at the fee booking date's rate."""
    out = anc.convert_fees(_consolidated(spark, data_dir, as_of), rates_to_currency(spark, data_dir, as_of))
    return out.select(
        "record_locator", "passenger_id", "leg_id", "fee_code", "fee_book_date", "currency_code",
        "exchange_factor_cop", "exchange_factor_usd", "fee_cop", "fee_waiver_cop",
        "ancillary_revenue_cop", "fee_usd", "fee_waiver_usd", "ancillary_revenue_usd",
    )


# ------------------------------------------------------------ the fee fact

def build_fact(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The fee fact as a lazy plan over the input tables (nothing written)."""
    return anc.fact_from_tables(partial(_read, spark, data_dir), as_of)


def ancillary_revenue_fact(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                           output_dir: str | None = None, table: str = FACT_TABLE) -> DataFrame:
    """Build the fee fact and publish it as a table for other jobs and sessions.

    Each run replaces the whole published fact; what others have read from an
    earlier one stays as it is. The returned DataFrame reads the published table.
    """
    publish_table(build_fact(spark, data_dir, as_of), table, f"{output_root(spark, output_dir)}/{table}")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('inputs' = '{source_tag(data_dir, str(as_of))}')")
    return spark.table(table)


def published_fact(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                   output_dir: str | None = None, table: str = FACT_TABLE) -> DataFrame:
    """The published fee fact as it is; only if there is none is it published first.

    A fact that was published from other inputs or for another day stays too;
    the one asked for then gets a table of its own.
    """
    tag = source_tag(data_dir, str(as_of))
    if spark.catalog.tableExists(table):
        inputs = spark.sql(f"SHOW TBLPROPERTIES {table}").where("key = 'inputs'").first()
        if inputs is None or inputs.value == tag:
            return spark.table(table)
        table = f"{table}_{tag}"
        if spark.catalog.tableExists(table):
            return spark.table(table)
    return ancillary_revenue_fact(spark, data_dir, as_of, output_dir, table)


def ancillary_monthly_check(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                            fee_code: str = MONTHLY_CHECK_FEE_CODE, start: date = MONTHLY_CHECK_START,
                            end: date = MONTHLY_CHECK_END, output_dir: str | None = None,
                            published: str | None = None) -> DataFrame:
    """Monthly totals of one fee code on flown regular flights, read from the published fact.

    The fact is checked as it is; one is published first only if there is none
    of ``data_dir`` and ``as_of``. ``published`` names another one. Months ascend.
    """
    return anc.monthly_check(_fact(spark, data_dir, as_of, published, output_dir), fee_code, start, end)


def _fact(spark: SparkSession, data_dir: str, as_of: date, published: str | None,
          output_dir: str | None = None) -> DataFrame:
    """The fact that a report reads: the table ``published``, else the one published from ``data_dir``."""
    return spark.table(published) if published else published_fact(spark, data_dir, as_of, output_dir)


# ------------------------------------------------------- reports on the fact
# Each reads the fact that is published from its inputs, or the one named by ``published``.

def fee_revenue_by_code_month(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                              published: str | None = None) -> DataFrame:
    """Fact rows, leg counts and USD and COP revenue per fee code and fee booking month."""
    fact = _fact(spark, data_dir, as_of, published)
    return fact.groupBy(
        F.year("fee_book_date").alias("fee_year"), F.month("fee_book_date").alias("fee_month"), "fee_code"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("fee_count_leg").cast("bigint").alias("fee_count_leg"),
        sum_money(F.col("ancillary_revenue_usd")).alias("revenue_usd"),
        sum_money(F.col("ancillary_revenue_cop")).alias("revenue_cop"),
    )


def fee_revenue_by_channel_group(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                                 published: str | None = None) -> DataFrame:
    """USD fee revenue per booking channel group and fee channel group per fee year."""
    fact = _fact(spark, data_dir, as_of, published)
    return fact.groupBy(F.year("fee_book_date").alias("fee_year"), "rv_canal_venta", "anc_canal_venta").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_money(F.col("fee_usd")).alias("fee_usd"),
        sum_money(F.col("ancillary_revenue_usd")).alias("revenue_usd"),
    )


def revenue_per_passenger(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                          published: str | None = None) -> DataFrame:
    """USD ancillary revenue per distinct flown passenger, by departure month and D/I leg."""
    fact = _fact(spark, data_dir, as_of, published).where(F.col("flight_status") == F.lit(FLOWN_STATUS))
    grouped = fact.groupBy(
        F.year("departure_date").alias("dep_year"), F.month("departure_date").alias("dep_month"), "type_d_i"
    ).agg(
        F.count_distinct("passenger_id").alias("passengers"),
        sum_money(F.col("ancillary_revenue_usd")).alias("revenue_usd"),
    )
    return grouped.withColumn("per_passenger", divide_money(F.col("revenue_usd"), F.col("passengers")))


def fee_revenue_by_route(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                         published: str | None = None) -> DataFrame:
    """USD ancillary revenue and distinct flown passengers per market leg and departure month.

    Only flown fact rows count; the market leg is the fee line's own
    direction-free leg, so both directions of a route add up.
    """
    fact = _fact(spark, data_dir, as_of, published).where(F.col("flight_status") == F.lit(FLOWN_STATUS))
    return fact.groupBy(
        "market_leg", F.year("departure_date").alias("dep_year"), F.month("departure_date").alias("dep_month")
    ).agg(
        F.count_distinct("passenger_id").alias("passengers"),
        F.sum("fee_count_leg").cast("bigint").alias("fee_count_leg"),
        sum_money(F.col("ancillary_revenue_usd")).alias("revenue_usd"),
    )


def approx_fee_quantiles(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                         accuracy: int = 10_000, published: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of converted USD fee per fee code.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy), so a fee code with a third of all rows costs no more memory
    than any other.
    """
    values = _fact(spark, data_dir, as_of, published).where(F.col("fee_usd").isNotNull())
    v = F.col("fee_usd").cast("double")
    return values.groupBy("fee_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
    )


# ------------------------------------------------------ data-quality checks

def fee_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of passenger-legs with at least one Fee line, per departure month and leg.

    A passenger-leg is a distinct (locator, passenger, leg id); it takes the
    earliest departure date and smallest leg among its rows. Both sides are
    aggregated on the same three keys, so the join reuses their partitioning.
    """
    keys = ["record_locator", "passenger_id", "leg_id"]
    legs = (
        _read(spark, data_dir, "pnr_legs")
        .where(F.col("record_locator").isNotNull() & F.col("passenger_id").isNotNull() & F.col("leg_id").isNotNull())
        .groupBy(*keys)
        .agg(F.min("departure_date").alias("departure_date"), F.min("leg").alias("leg"))
    )
    buyers = (
        _read(spark, data_dir, "ancillary_fees")
        .where(F.col("pnr_mapping") == F.lit(FEE_MAPPING))
        .select(*keys).distinct().withColumn("_buyer", F.lit(1))
    )
    joined = legs.join(buyers, keys, "left")
    grouped = joined.groupBy(
        F.year("departure_date").alias("dep_year"), F.month("departure_date").alias("dep_month"), "leg"
    ).agg(F.count(F.lit(1)).alias("legs"), F.count("_buyer").alias("buyers"))
    return grouped.withColumn("attach_rate", ratio(F.col("buyers"), F.col("legs")))


def fees_without_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee lines whose passenger-leg is absent from the booking legs, per fee booking month."""
    keys = anc.PASSENGER_LEG_KEYS
    known = _read(spark, data_dir, "pnr_legs").select(*keys).distinct().withColumn("_known", F.lit(1))
    lines = _read(spark, data_dir, "ancillary_fees").join(known, keys, "left")
    orphan = F.col("_known").isNull()
    return lines.groupBy(
        F.year("fee_book_date").alias("fee_year"), F.month("fee_book_date").alias("fee_month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(orphan, F.lit(1))).alias("orphaned"),
        sum_money_null_as_zero(F.when(orphan, F.col("fee"))).alias("orphaned_fee"),
    )


def fees_missing_rate(spark: SparkSession, data_dir: str, targets=(COP, USD)) -> DataFrame:
    """Fee lines per currency, and those with no rate to each target on their fee booking day.

    Lines are counted per currency first; the per-target rows are unpacked
    from that small aggregate.
    """
    rate_days = (
        _read(spark, data_dir, "fx_rates")
        .where(F.col("to_currency_code").isin(*targets))
        .select("factor_date", "from_currency_code", "to_currency_code").distinct()
    )
    lines = _read(spark, data_dir, "ancillary_fees").where(F.col("pnr_mapping") == F.lit(FEE_MAPPING))
    lines = lines.select("currency_code", "fee_book_date")
    flags = []
    for i, target in enumerate(targets):
        side = rate_days.where(F.col("to_currency_code") == F.lit(target)).select(
            F.col("factor_date").alias(f"_d{i}"), F.col("from_currency_code").alias(f"_c{i}"),
            F.lit(1).alias(f"_hit{i}"),
        )
        cond = (F.col("fee_book_date") == F.col(f"_d{i}")) & (F.col("currency_code") == F.col(f"_c{i}"))
        lines = lines.join(side, cond, "left")
        flags.append(F.count(F.when(F.col(f"_hit{i}").isNull(), F.lit(1))).alias(f"_miss{i}"))
    per_currency = lines.groupBy("currency_code").agg(F.count(F.lit(1)).alias("lines"), *flags)
    unpacked = F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"_miss{i}").alias("missing")) for i, t in enumerate(targets)
    ]))
    return per_currency.select("currency_code", "lines", unpacked.alias("_t")).select(
        "currency_code", F.col("_t.target").alias("target"), "lines", F.col("_t.missing").alias("missing")
    )


def unmapped_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw channel codes in bookings and fee lines with no channel group, with their row counts."""
    pnr = _read(spark, data_dir, "pnr_legs")
    fees = _read(spark, data_dir, "ancillary_fees")
    codes = (
        pnr.select(F.col("sales_channel"))
        .unionAll(fees.select(F.col("sales_channel")))
        .unionAll(fees.select(F.col("fee_sales_channel").alias("sales_channel")))
    )
    counted = codes.groupBy("sales_channel").agg(F.count(F.lit(1)).alias("rows"))
    mapped = (_read(spark, data_dir, "sales_channels").select(F.col("sales_channel").alias("_code"))
        .where(F.col("_code").isNotNull()).distinct())
    return counted.join(mapped, F.col("sales_channel") == F.col("_code"), "left_anti")


def fee_waiver_rate(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of fee amount waived per fee code and currency, over the fee window."""
    lines = anc.fees_in_window(_read(spark, data_dir, "ancillary_fees"), as_of)
    grouped = lines.groupBy("fee_code", "currency_code").agg(
        sum_money_null_as_zero(F.col("fee")).alias("fee"),
        sum_money_null_as_zero(F.col("fee_waiver")).alias("waived"),
        F.count(F.when(F.col("fee_waiver") > 0, F.lit(1))).alias("lines_waived"),
    )
    return grouped.withColumn("waiver_share", ratio(F.col("waived"), F.col("fee")))


def approx_passengers_by_leg(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct passengers per flown leg and departure month.

    A mergeable HLL sketch per group (exact while a group is small, about
    1.6% standard error once it is large at the default size); row counts
    are exact.
    """
    legs = _read(spark, data_dir, "pnr_legs").where(F.col("flight_status") == F.lit(FLOWN_STATUS))
    return legs.groupBy(
        F.year("departure_date").alias("dep_year"), F.month("departure_date").alias("dep_month"), "leg"
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("passenger_id", lg_config_k)).alias("passengers_approx"),
        F.count(F.lit(1)).alias("rows"),
    )


def passenger_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's flown legs chained into trips."""
    legs = (
        _read(spark, data_dir, "pnr_legs")
        .where((F.col("flight_status") == F.lit(FLOWN_STATUS)) & F.col("passenger_id").isNotNull()
               & F.col("leg").isNotNull() & F.col("departure_date").isNotNull())
        .select("passenger_id", "leg", "departure_date")
    )
    return chain_trips(legs)


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated and conflicting rate days per currency pair.

    Counted from per-day aggregates, so no calendar is generated: missing
    days are the pair's date span minus the days it has.
    """
    pair = ["from_currency_code", "to_currency_code"]
    per_day = _read(spark, data_dir, "fx_rates").groupBy(*pair, "factor_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("exchange_factor").alias("_factors")
    )
    per_pair = per_day.groupBy(*pair).agg(
        F.min("factor_date").alias("first_date"),
        F.max("factor_date").alias("last_date"),
        F.count(F.lit(1)).alias("_present"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).cast("int").alias("repeated"),
        F.count(F.when(F.col("_factors") > 1, F.lit(1))).cast("int").alias("conflicting"),
    )
    days = (F.datediff("last_date", "first_date") + F.lit(1)).cast("int")
    return per_pair.select(
        *pair, "first_date", "last_date", days.alias("days"),
        (days - F.col("_present")).cast("int").alias("missing"), "repeated", "conflicting",
    )


def fee_revenue_forecast(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                         horizon: int = 3) -> DataFrame:
    """Forecast USD ancillary revenue per fee code for the ``horizon`` months after ``as_of``'s month.

    Fee lines mapped as Fee and booked up to ``as_of`` are summed per fee code
    and month in USD; each coming month is the average of the same month in
    all previous years, recent ones weighing more (see ``skyledger.operators.seasonal``).
    """
    fees = _read(spark, data_dir, "ancillary_fees").where(F.col("pnr_mapping") == F.lit(FEE_MAPPING))
    monthly = monthly_fee_revenue_usd(fees, _read(spark, data_dir, "fx_rates"), as_of)
    return seasonal_forecast(monthly, as_of, horizon)


def fee_revenue_year_on_year(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                             published: str | None = None) -> DataFrame:
    """Monthly USD revenue per fee code and its change from the same month a year earlier.

    Each month's total also counts as the "year earlier" of the month twelve
    months on, so a code that stopped selling still shows its fall. The fact's
    first calendar year has no year before it to compare with.
    """
    month = F.trunc("fee_book_date", "month")
    monthly = _fact(spark, data_dir, as_of, published).groupBy("fee_code", month.alias("month")).agg(
        F.coalesce(sum_money(F.col("ancillary_revenue_usd")), F.lit(0)).cast("decimal(38,4)").alias("usd")
    )
    none = F.lit(None).cast("decimal(38,4)")
    both = F.explode(F.array(
        F.struct(F.col("month").alias("month"), F.col("usd").alias("now"), none.alias("earlier")),
        F.struct(F.add_months("month", 12).alias("month"), none.alias("now"), F.col("usd").alias("earlier")),
    ))
    totals = (monthly.select("fee_code", both.alias("_m")).where(F.col("_m.month") <= F.lit(as_of))
              .groupBy("fee_code", "_m.month").agg(F.sum("_m.now").alias("now"), F.sum("_m.earlier").alias("earlier")))
    comparable = F.year("month") > as_of.year - FEE_WINDOW_YEARS
    compared = totals.select(
        F.year("month").alias("fee_year"), F.month("month").alias("fee_month"), "fee_code",
        F.coalesce("now", F.lit(0)).cast("decimal(38,4)").alias("revenue_usd"),
        F.when(comparable, F.coalesce("earlier", F.lit(0))).cast("decimal(38,4)").alias("previous_usd"),
    )
    change = (F.col("revenue_usd") - F.col("previous_usd")).cast("decimal(38,4)")
    return compared.withColumn("change_usd", change).withColumn(
        "change_share", F.when(F.col("previous_usd") > 0, ratio(F.col("change_usd"), F.col("previous_usd"))))


def fee_bundles(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pairs of fee codes bought on the same booking, and how much more often than by chance."""
    return bought_together(fees_in_window(spark, data_dir, as_of), ["record_locator", "booking_number"], "fee_code")


def fee_fact_reconciliation(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                            output_dir: str | None = None, table: str = FACT_TABLE) -> DataFrame:
    """The published fact against its source fees, per fee booking month.

    Fees and fact rows meet by grouping both on the columns they share, so no
    join multiplies them. ``surplus_usd`` is revenue that the fact repeats
    because a fee matched several itinerary, channel, flight or rate rows.
    """
    shared = [c for c in anc.CONSOLIDATED_KEYS if c in anc.FACT_DIMENSIONS]
    rates = (rates_to_currency(spark, data_dir, as_of).where(F.col("target") == F.lit(USD))
             .groupBy(F.col("factor_date").alias("fee_book_date"), F.col("from_currency_code").alias("currency_code"))
             .agg(F.first("exchange_factor").alias("_factor")))
    once = to_money(anc.converted("ancillary_revenue", "_factor"))
    one, none = F.lit(1), F.lit(0)
    fees = _consolidated(spark, data_dir, as_of).join(rates, ["fee_book_date", "currency_code"], "left").select(
        *shared, one.alias("fees"), none.alias("rows"), F.col("_factor").isNull().cast("int").alias("unconverted"),
        once.alias("once_usd"), F.lit(None).cast("decimal(38,4)").alias("fact_usd"))
    fact = published_fact(spark, data_dir, as_of, output_dir, table).select(
        *shared, none.alias("fees"), one.alias("rows"), none.alias("unconverted"),
        F.lit(None).cast("decimal(38,4)").alias("once_usd"), F.col("ancillary_revenue_usd").alias("fact_usd"))
    measures = ["fees", "rows", "unconverted", "once_usd", "fact_usd"]
    matched = fees.unionByName(fact).groupBy(*shared).agg(*[F.sum(c).alias(c) for c in measures])
    monthly = matched.groupBy(F.year("fee_book_date").alias("fee_year"), F.month("fee_book_date").alias("fee_month")).agg(
        F.sum("fees").alias("fees"),
        F.sum(F.when(F.col("rows") == 0, F.col("fees")).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("fees") == 0, F.col("rows")).otherwise(0)).alias("stray"),
        F.sum("unconverted").alias("unconverted"),
        sum_money_null_as_zero(F.col("once_usd")).alias("once_usd"),
        sum_money_null_as_zero(F.col("fact_usd")).alias("fact_usd"),
    )
    return monthly.withColumn("surplus_usd", (F.col("fact_usd") - F.col("once_usd")).cast("decimal(38,4)"))


def fee_revenue_restatement(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                            before: date = date(2024, 5, 31), output_dir: str | None = None,
                            table: str = "restated_fee_fact") -> DataFrame:
    """How reported fee revenue changed per month between the fact of ``before`` and that of ``as_of``.

    The earlier fact knows only fee lines and passenger-legs loaded by the end
    of ``before``. Both are published in turn as ``table``; the comparison keeps
    reading the first after the second has taken its name.
    """
    known = F.col("loaded_at") < F.lit(before + timedelta(days=1)).cast("timestamp_ntz")

    def loaded_before(name: str) -> DataFrame:
        rows = _read(spark, data_dir, name)
        return rows.where(known) if name in ("ancillary_fees", "pnr_legs") else rows

    location = f"{output_root(spark, output_dir)}/{table}"
    earlier = publish_table(anc.fact_from_tables(loaded_before, before), table, location)
    later = publish_table(build_fact(spark, data_dir, as_of), table, location)
    return monthly_restatement(earlier, later)


def fee_revenue_at_latest_rate(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly USD fee revenue per currency, with fees that have no rate on their day valued at the latest earlier one.

    Values are rounded per fee. The published fact is unaffected: there, such fees have no USD amount.
    """
    fees = _consolidated(spark, data_dir, as_of)
    rates = _read(spark, data_dir, "fx_rates").where(F.col("to_currency_code") == F.lit(USD)).select(
        F.col("from_currency_code").alias("currency_code"), F.col("factor_date").alias("fee_book_date"), "exchange_factor")
    days = latest_known(fees.select("currency_code", "fee_book_date").distinct(), rates, "currency_code", "fee_book_date")
    valued = fees.join(days, ["currency_code", "fee_book_date"], "left")
    age = F.datediff("fee_book_date", "known_on")
    usd = to_money(anc.converted("ancillary_revenue", "exchange_factor"))
    return valued.groupBy(
        F.year("fee_book_date").alias("fee_year"), F.month("fee_book_date").alias("fee_month"), "currency_code"
    ).agg(
        F.count(F.lit(1)).alias("fees"), F.count_if(age == 0).alias("on_day"), F.count_if(age > 0).alias("carried"),
        F.count_if(age.isNull()).alias("unvalued"), F.max(age).alias("oldest_days"),
        sum_money_null_as_zero(F.when(age == 0, usd)).alias("usd_on_day"),
        sum_money_null_as_zero(F.when(age > 0, usd)).alias("usd_carried"),
    )


# --------------------------------------------------- passengers who don't fly

def no_show_rate_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked, flown and not-flown passenger-legs per direction-free leg and departure month."""
    legs = anc.booked_passenger_legs(_read(spark, data_dir, "pnr_legs"))
    ends = F.left("leg", F.lit(3)), F.right("leg", F.lit(3))
    grouped = legs.groupBy(
        F.year("departure_date").alias("dep_year"), F.month("departure_date").alias("dep_month"),
        F.concat(F.least(*ends), F.lit("-"), F.greatest(*ends)).alias("market_leg"),
    ).agg(F.count(F.lit(1)).alias("booked"), F.count(F.when(F.col("flown"), 1)).alias("flown"))
    return grouped.withColumn("not_flown", F.col("booked") - F.col("flown")).withColumn(
        "not_flown_share", ratio(F.col("not_flown"), F.col("booked")))


def no_show_prediction(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                       threshold: float = 0.25) -> DataFrame:
    """Probability that each booked passenger-leg is not flown, learned from departures up to ``as_of``."""
    legs = passenger_legs_with_details(_read(spark, data_dir, "pnr_legs"), _read(spark, data_dir, "passenger_leg_details"))
    model = learn_outcome(legs.where(F.col("departure_date") <= F.lit(as_of)), ~F.col("flown"))
    scored = probability(model, legs, "not_flown_probability")
    return scored.select(*anc.PASSENGER_LEG_KEYS, "departure_date", "not_flown_probability",
                         (F.col("not_flown_probability") >= threshold).alias("expected_no_show"))


def no_show_calibration(spark: SparkSession, data_dir: str, learned_to: date = date(2023, 6, 30),
                        as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Predicted against actual no-shows per departure month after ``learned_to`` and tenth of the scores.

    The model knows only departures through ``learned_to``. Once its sums drift from what happened, learn it again.
    """
    legs = passenger_legs_with_details(_read(spark, data_dir, "pnr_legs"), _read(spark, data_dir, "passenger_leg_details"))
    model = learn_outcome(legs.where(F.col("departure_date") <= F.lit(learned_to)), ~F.col("flown"))
    later = legs.where((F.col("departure_date") > F.lit(learned_to)) & (F.col("departure_date") <= F.lit(as_of)))
    return calibration(probability(model, later, "not_flown_probability"), "not_flown_probability", ~F.col("flown"))


def fee_purchase_propensity(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                            fee_code: str = "SEAT") -> DataFrame:
    """Probability that each booked passenger-leg buys ``fee_code``, learned from departures up to ``as_of``."""
    legs = passenger_legs_with_details(_read(spark, data_dir, "pnr_legs"), _read(spark, data_dir, "passenger_leg_details"))
    buyers = (_read(spark, data_dir, "ancillary_fees")
              .where((F.col("pnr_mapping") == F.lit(FEE_MAPPING)) & (F.col("fee_code") == F.lit(fee_code)))
              .select(*anc.PASSENGER_LEG_KEYS).distinct().withColumn("_bought", F.lit(True)))
    past = legs.where(F.col("departure_date") <= F.lit(as_of)).join(buyers, anc.PASSENGER_LEG_KEYS, "left")
    model = learn_outcome(past, F.coalesce("_bought", F.lit(False)))
    return probability(model, legs, "purchase_probability").select(
        *anc.PASSENGER_LEG_KEYS, "departure_date", F.lit(fee_code).alias("fee_code"), "purchase_probability")
