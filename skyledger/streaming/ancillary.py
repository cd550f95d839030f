"""The fee fact and the passenger-leg table kept current as bookings and fees stream in.

Fee lines and booking legs land as files in load order; a fee line may
arrive a year after its booking date and a passenger-leg after its fees.
One streaming query reads both inputs, so a single checkpoint orders them.

State is what late rows need to merge exactly:

- fee partials: per fee line, its 27-column fee group, its counts and its
  null-as-zero amounts;
- passenger legs: the distinct 12-column itinerary rows, bucketed by a hash of
  the passenger-leg key (locator, booking, passenger, leg id), which the fact joins on.

Fee partials and the fact are partitioned by fee booking month and, within it,
by the same hash. New fee lines are mostly of the latest months and late ones
are few, so a micro-batch rebuilds only a small part of the fact: the partitions
of its fee lines, and those whose stored fees belong to its passenger-legs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.operators import ancillary as anc
from skyledger.rules import DEFAULT_AS_OF
from skyledger.sources import read_table, register_table
from skyledger.sources.schemas import SCHEMAS
from skyledger.streaming.partitions import (
    job_locations,
    open_stream,
    overwrite_partitions,
    partition_values,
    read_partitions,
    read_table_or_none,
    run_available,
    store_batch,
    stream_source,
)

BUCKET, PART = "bucket", "part"
DEFAULT_BUCKETS = 64
#: Partitions of each fee booking month of the fact.
MONTH_BUCKETS = 4


def leg_bucket(buckets: int) -> Column:
    """Hash bucket of the passenger-leg key."""
    keys = [F.col(c) for c in anc.PASSENGER_LEG_KEYS]
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def fee_part(buckets: int) -> Column:
    """Partition of a fee: its booking month and, within it, the bucket of its passenger-leg."""
    months = F.year("fee_book_date") * 12 + F.month("fee_book_date")
    return (months * buckets + leg_bucket(buckets)).cast("int")


def fee_partials(fees: DataFrame, as_of: date, buckets: int) -> DataFrame:
    """Fee group, counts (each as a set of at most one) and amounts (null as 0) of each fee line in the window.

    A fee group rarely has two lines in one micro-batch, so folding them before
    they are stored would shuffle and sort every line to save next to nothing.
    """
    lines = anc.fees_in_window(fees, as_of).select(
        *anc.FEE_KEYS,
        F.array_compact(F.array("fee_count_leg")).alias("leg_counts"),
        F.array_compact(F.array("fee_count_journey")).alias("journey_counts"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,4)").alias(c) for c in anc.AMOUNTS],
    )
    return lines.withColumnRenamed("sales_channel", "rv_sales_channel").withColumn(PART, fee_part(buckets))


def combine_fee_partials(rows: DataFrame) -> DataFrame:
    """Fold partials of the same fee group: union the count sets, add the sums.

    Only different sets are gathered, so a group stays small however many lines it has.
    """
    return rows.groupBy(*anc.CONSOLIDATED_KEYS).agg(
        F.array_distinct(F.flatten(F.collect_set("leg_counts"))).alias("leg_counts"),
        F.array_distinct(F.flatten(F.collect_set("journey_counts"))).alias("journey_counts"),
        *[F.sum(c).cast("decimal(38,4)").alias(c) for c in anc.AMOUNTS],
    )


def consolidated_from_partials(partials: DataFrame) -> DataFrame:
    """Consolidated fee rows (as ``consolidate_fees`` gives them) from stored partials."""
    return partials.select(
        *anc.CONSOLIDATED_KEYS,
        anc.sum_of_set(F.col("leg_counts")).alias("fee_count_leg"),
        anc.sum_of_set(F.col("journey_counts")).alias("fee_count_journey"),
        *anc.AMOUNTS,
    )


def leg_rows(pnr: DataFrame, as_of: date, buckets: int) -> DataFrame:
    """Distinct passenger-leg rows in the booking window, with their bucket."""
    return anc.passenger_legs(pnr, as_of).withColumn(BUCKET, leg_bucket(buckets))


def stored_fees_and_legs(partials: DataFrame, legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Consolidated fees and passenger-legs of stored rows, partitioned alike for their join.

    Each task groups and joins about ``anc.PARTITION_ROWS`` rows, however many are stored.
    """
    partitions = anc.fact_partitions(partials, legs)
    return (consolidated_from_partials(combine_fee_partials(anc.by_passenger_leg(partials, partitions))),
            anc.by_passenger_leg(legs.select(*anc.PASSENGER_LEG_COLUMNS), partitions).distinct())


def _locations(spark, table, sources, as_of, output_dir, state_dir, buckets):
    return job_locations(spark, table, [*sources, str(as_of), str(buckets)], output_dir, state_dir)


def _source(spark, data_dir, name, source):
    if source is None:
        return stream_source(spark, data_dir, name)
    return source, {}


def ancillary_fact_stream(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                          fees_source: str | None = None, legs_source: str | None = None,
                          output_dir: str | None = None, state_dir: str | None = None,
                          buckets: int = MONTH_BUCKETS, max_files_per_trigger: int | None = None,
                          table: str = "ancillary_fact_stream") -> DataFrame:
    """Consume new fee and booking-leg files and return the maintained fee fact, also kept as ``table``.

    Lookups (channels, flight types, rates) are read whole from ``data_dir``
    on every micro-batch. Once both streams are consumed, the table equals
    ``ancillary_revenue_fact`` over the same inputs and ``as_of``.
    """
    fee_src, fee_opts = _source(spark, data_dir, "ancillary_fees", fees_source)
    leg_src, leg_opts = _source(spark, data_dir, "pnr_legs", legs_source)
    state, fact_path = _locations(
        spark, table, [fee_src, *fee_opts.values(), leg_src, *leg_opts.values()], as_of, output_dir, state_dir, buckets
    )
    fees_path, legs_path = f"{state}/fee_partials", f"{state}/passenger_legs"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fees = batch.where(F.col("kind") == "fee").select("fee.*")
        pnr = batch.where(F.col("kind") == "leg").select("leg.*")
        touched = {*store_batch(spark, fees_path, PART, fee_partials(fees, as_of, buckets), batch_id)}
        store_batch(spark, legs_path, BUCKET, leg_rows(pnr, as_of, buckets), batch_id)
        stored = read_table_or_none(spark, fees_path)
        if stored is not None:
            changed = pnr.select(*anc.PASSENGER_LEG_KEYS).distinct()
            touched |= {*partition_values(stored.join(changed, anc.PASSENGER_LEG_KEYS, "left_semi"), PART)}
        batch.unpersist()  # the fact is built from stored rows, with the memory that the batch took
        if touched:
            partials = read_partitions(spark, fees_path, PART, sorted(touched))
            legs = read_partitions(spark, legs_path, BUCKET, sorted({part % buckets for part in touched}))
            if legs is None:
                legs = spark.createDataFrame([], SCHEMAS["pnr_legs"])
            fact = anc.ancillary_revenue_fact(
                *stored_fees_and_legs(partials, legs),
                read_table(spark, data_dir, "sales_channels"), read_table(spark, data_dir, "flight_types"),
                anc.rates_to_currency(read_table(spark, data_dir, "fx_rates"), as_of),
            )
            overwrite_partitions(fact.withColumn(PART, fee_part(buckets)), fact_path, PART)

    fee_stream = open_stream(spark, fee_src, "ancillary_fees", fee_opts, max_files_per_trigger)
    leg_stream = open_stream(spark, leg_src, "pnr_legs", leg_opts, max_files_per_trigger)
    combined = fee_stream.select(
        F.lit("fee").alias("kind"), F.struct(*fee_stream.columns).alias("fee"),
        F.lit(None).cast(SCHEMAS["pnr_legs"]).alias("leg"),
    ).unionByName(leg_stream.select(
        F.lit("leg").alias("kind"), F.lit(None).cast(SCHEMAS["ancillary_fees"]).alias("fee"),
        F.struct(*leg_stream.columns).alias("leg"),
    ))
    run_available(combined, apply, f"{state}/checkpoint")
    stored = read_table_or_none(spark, fact_path)
    columns = anc.FACT_DIMENSIONS + anc.FACT_MEASURES
    if stored is None:
        return spark.createDataFrame([], build_empty_fact_schema(spark, as_of)).select(*columns)
    return register_table(spark, table, fact_path).select(*columns)


def build_empty_fact_schema(spark: SparkSession, as_of: date):
    """Schema of the fee fact (used when nothing has been consumed yet)."""
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS}
    fact = anc.ancillary_revenue_fact(
        anc.consolidate_fees(anc.fees_in_window(empty["ancillary_fees"], as_of)),
        anc.passenger_legs(empty["pnr_legs"], as_of), empty["sales_channels"], empty["flight_types"],
        anc.rates_to_currency(empty["fx_rates"], as_of),
    )
    return fact.schema


def fee_fact_stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of the maintained fee fact after consuming everything available."""
    return ancillary_fact_stream(spark, data_dir).select(
        "record_locator", "passenger_id", "leg_id", "fee_code", "fee_book_date", "booking_class",
        "fee_count_leg", "fee_cop", "ancillary_revenue_usd",
    )


def passenger_legs_stream(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                          source: str | None = None, output_dir: str | None = None,
                          state_dir: str | None = None, buckets: int = DEFAULT_BUCKETS,
                          max_files_per_trigger: int | None = None,
                          table: str = "passenger_legs_stream") -> DataFrame:
    """Consume new booking-leg files and return the maintained distinct passenger-leg rows.

    Rows are upserted into hash buckets of the passenger-leg key; a repeat
    or a late copy of a stored row changes nothing.
    """
    src, opts = _source(spark, data_dir, "pnr_legs", source)
    state, legs_path = _locations(spark, table, [src, *opts.values()], as_of, output_dir, state_dir, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = store_batch(spark, f"{state}/passenger_legs", BUCKET, leg_rows(batch, as_of, buckets), batch_id)
        if touched:
            stored = read_partitions(spark, f"{state}/passenger_legs", BUCKET, touched)
            overwrite_partitions(stored.select(*anc.PASSENGER_LEG_COLUMNS, BUCKET).distinct(), legs_path, BUCKET)

    run_available(open_stream(spark, src, "pnr_legs", opts, max_files_per_trigger), apply, f"{state}/checkpoint")
    stored = read_table_or_none(spark, legs_path)
    if stored is None:
        return anc.passenger_legs(spark.createDataFrame([], SCHEMAS["pnr_legs"]), as_of)
    return register_table(spark, table, legs_path).select(*anc.PASSENGER_LEG_COLUMNS)
