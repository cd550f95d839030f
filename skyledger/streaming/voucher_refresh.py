"""Incremental refresh of the voucher flown report as inputs grow.

Voucher, purchase, booking-leg and rate rows only ever get added, in new files
or in files written anew with more rows. A run lists the inputs' files, reads
those not processed before and works out which vouchers they can change. The
stored report is partitioned by a hash bucket of the voucher id; the buckets of
changed vouchers are computed again from the full inputs and replaced.

A voucher's rows change when:
- it is new;
- its book (purchase locator) gets a new purchase row;
- the booking it was redeemed on gets a new leg row;
- a new rate row lands on its purchase day.

The list of processed files is written after the report, so a run that
fails in between is simply repeated: nothing is carried over from the stored
report, so a bucket that the failure lost is computed again too.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from skyledger.operators import vouchers as vch
from skyledger.rules import DEFAULT_AS_OF
from skyledger.sources import read_table, register_table, table_path
from skyledger.sources.schemas import SCHEMAS
from skyledger.streaming.partitions import job_locations, overwrite_partitions, partition_values, read_table_or_none

INPUTS = ("voucher_redemptions", "voucher_sales", "pnr_legs", "fx_rates")
BUCKET = "bucket"
DEFAULT_BUCKETS = 64
_PROCESSED = T.StructType([T.StructField("input", T.StringType()), T.StructField("file", T.StringType())])


def _new_files(spark: SparkSession, data_dir: str, name: str, processed: DataFrame) -> list[tuple[str, str]]:
    """Path and full name of each input file not processed before; no file is opened.

    The full name adds time and size to the path, so a file that grew is a new one.
    """
    files = spark.read.format("binaryFile").load(table_path(data_dir, name)).select(
        "path", F.concat_ws("|", "path", F.unix_micros("modificationTime"), "length").alias("file"))
    done = processed.where(F.col("input") == F.lit(name)).select("file")
    return [tuple(row) for row in files.join(done, "file", "left_anti").select("path", "file").collect()]


def changed_vouchers(vouchers: DataFrame, sales: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """Distinct ids of vouchers whose report rows the new input rows can change."""
    fresh = new["voucher_redemptions"].select("voucher_id")
    by_sale = vouchers.join(
        new["voucher_sales"].select("record_locator").distinct(), "record_locator", "left_semi"
    ).select("voucher_id")
    by_leg = vouchers.join(
        new["pnr_legs"].select(F.col("record_locator").alias("record_locator_redimido")).distinct(),
        "record_locator_redimido", "left_semi",
    ).select("voucher_id")
    rate_days = new["fx_rates"].select(F.col("factor_date").alias("_day")).distinct()
    books = sales.join(rate_days, F.col("booking_book_date_local").cast("date") == F.col("_day"), "left_semi")
    by_rate = vouchers.join(books.select("record_locator").distinct(), "record_locator", "left_semi").select("voucher_id")
    return fresh.unionByName(by_sale).unionByName(by_leg).unionByName(by_rate).distinct()


def voucher_report_refresh(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                           output_dir: str | None = None, state_dir: str | None = None,
                           buckets: int = DEFAULT_BUCKETS, table: str = "voucher_report_refresh") -> DataFrame:
    """Bring the stored voucher flown report up to date with ``data_dir`` and return it.

    After any sequence of runs over growing inputs, the stored report equals
    ``voucher_flown_report`` computed once over the final inputs.
    """
    state, report_path = job_locations(spark, table, [data_dir, str(as_of), str(buckets)], output_dir, state_dir)
    marker = f"{state}/processed"
    processed = read_table_or_none(spark, marker)
    if processed is None:
        processed = spark.createDataFrame([], _PROCESSED)
    files = {name: _new_files(spark, data_dir, name, processed) for name in INPUTS}
    new = {
        name: spark.read.schema(SCHEMAS[name]).parquet(*(path for path, _ in files[name]))
        if files[name] else spark.createDataFrame([], SCHEMAS[name])
        for name in INPUTS
    }

    vouchers = read_table(spark, data_dir, "voucher_redemptions")
    sales = read_table(spark, data_dir, "voucher_sales")
    bucket = F.coalesce(F.pmod(F.col("voucher_id"), F.lit(buckets)), F.lit(0)).cast("int")
    touched = partition_values(changed_vouchers(vouchers, sales, new).withColumn(BUCKET, bucket), BUCKET)
    linked = vch.link_redemptions(
        vch.voucher_dates(vouchers.where(bucket.isin(touched))),
        vch.approved_sales(sales, vch.currency_pair_rates(read_table(spark, data_dir, "fx_rates"), as_of)),
        vch.flown_legs(read_table(spark, data_dir, "pnr_legs"), as_of),
    )
    if touched:
        overwrite_partitions(vch.voucher_flown_report(linked).withColumn(BUCKET, bucket), report_path, BUCKET)
    names = [(name, file) for name in INPUTS for _, file in files[name]]
    if names:
        spark.createDataFrame(names, _PROCESSED).write.mode("append").parquet(marker)

    if read_table_or_none(spark, report_path) is None:
        report = spark.createDataFrame([], vch.voucher_flown_report(linked).schema)
    else:
        report = register_table(spark, table, report_path)
    return vch.newest_purchase_first(report.select(*vch.REPORT_DIMENSIONS, "cop_sales_without_taxes",
                                                   "usd_sales_without_taxes"))


def voucher_report_refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of the refreshed voucher report."""
    return voucher_report_refresh(spark, data_dir).select(
        "purchase_date", "voucher_id", "cuponera", "coupon", "departure_date", "market", "cop_sales",
        "cop_sales_without_taxes", "usd_sales_without_taxes",
    )
