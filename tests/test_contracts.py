"""Hand-worked cases of staged inputs and coupon-book reports on small tables that the tests write."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.plans.vouchers import jobs as vouchers
from skyledger.operators.lookups import spread_nulls
from skyledger.sources.schemas import SCHEMAS
from skyledger.streaming.voucher_refresh import voucher_report_refresh


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_staged_inputs_keep_all_columns(spark, tiny_dir):
    assert segments.eligible_documents(spark, tiny_dir).columns == SCHEMAS["sold_segments"].names
    assert ancillary.fees_in_window(spark, tiny_dir).columns == SCHEMAS["ancillary_fees"].names
    consolidated = ancillary.consolidate_fees(spark, tiny_dir).columns
    itinerary = ancillary.attach_itinerary(spark, tiny_dir).columns
    assert set(itinerary) == {*consolidated, "booking_class", "origination", "connecting_airport"}


def test_start_date_narrows_the_sales(spark, tiny_dir):
    first = segments.eligible_documents(spark, tiny_dir, since=date(2022, 5, 1)).agg(F.min("issue_date")).first()[0]
    assert first >= date(2022, 5, 1)


def books(spark, folder):
    # locators, prices and dates are made up for this test
    made, ends = datetime(2023, 1, 5), datetime(2023, 6, 5)
    rate = (date(2023, 1, 2), "USD", "COP", Decimal("4000"))
    write(
        spark, folder,
        voucher_sales=[("AAA111", "Approved", datetime(2023, 1, 2), "FCDC5", Decimal("100"), "USD"),
                       ("BBB111", "Declined", datetime(2023, 1, 2), "FCDC5", Decimal("100"), "USD")],
        voucher_redemptions=[(1, "D", "AAA111", None, 1, made, ends, None), (2, "D", "BBB111", None, 1, made, ends, None)],
        fx_rates=[rate, rate],
        pnr_legs=[],
    )


def test_a_repeated_rate_counts_a_purchase_once(spark, scratch_dir):
    books(spark, scratch_dir)
    row = vouchers.voucher_breakage(spark, scratch_dir).collect()
    assert [(r.books, r.purchases, r.usd_sales, r.cop_sales) for r in row] == [(1, 1, Decimal("100"), Decimal("400000"))]


def test_forecast_leaves_out_books_without_an_approved_purchase(spark, scratch_dir):
    books(spark, scratch_dir)
    rows = vouchers.voucher_redemption_forecast(spark, scratch_dir).collect()
    assert [(r.purchase_year, r.purchase_month, r.vouchers) for r in rows] == [(2023, 1, 1)]


def test_refresh_notices_a_file_that_grew_in_place(spark, scratch_dir):
    books(spark, scratch_dir)
    kept = {"output_dir": f"{scratch_dir}/out", "state_dir": f"{scratch_dir}/state"}
    assert voucher_report_refresh(spark, scratch_dir, **kept).select("voucher_id").distinct().count() == 2
    path = next(iter(spark.read.parquet(f"{scratch_dir}/voucher_redemptions.parquet").inputFiles())).removeprefix("file://")
    table = spark.read.parquet(f"{scratch_dir}/voucher_redemptions.parquet").toArrow()
    import pyarrow as pa
    import pyarrow.parquet as pq

    more = table.set_column(0, "voucher_id", pa.array([3, 4], pa.int64()))
    pq.write_table(pa.concat_tables([table, more.cast(table.schema)]), path)
    crc = path.rsplit("/", 1)
    import os

    os.remove(f"{crc[0]}/.{crc[1]}.crc")
    spark.catalog.refreshByPath(f"{scratch_dir}/voucher_redemptions.parquet")
    grown = voucher_report_refresh(spark, scratch_dir, **kept)
    assert sorted(r.voucher_id for r in grown.select("voucher_id").distinct().collect()) == [1, 2, 3, 4]


def test_null_keys_spread_and_match_nothing(spark):
    left = spark.createDataFrame([(i, None if i % 2 else "AAA") for i in range(100)], "id long, key string")
    keys = left.select(spread_nulls(F.col("key"), F.col("id")).alias("k"))
    assert keys.distinct().count() == 51
