"""Shares that add up, ticket sets, and codes compared without regard to case and trailing spaces."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from skyledger.operators.ancillary import fees_in_window
from skyledger.operators.collation import compared_loosely
from skyledger.operators.proration import share
from skyledger.operators.totals import numbered_tickets, ticket_levels
from skyledger.plans.comparison.jobs import source_comparison_check
from skyledger.plans.vouchers import jobs as vouchers
from skyledger.sources import read_table
from tests.tables import write_tables


def test_shares_add_up_to_the_last_unit(spark):
    rows = [(D(amount), parts) for amount in ("10", "0.0002", "-0.0005", "123456789012.3457", "0", "-7") for parts in (1, 3, 7)]
    got = defaultdict(list)
    table = spark.createDataFrame(rows, "amount decimal(38,4), parts long").withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), "parts")))
    for row in table.withColumn("share", share(F.col("amount"), F.col("parts"), F.col("place"))).orderBy("place").collect():
        got[row.amount, row.parts].append(row.share)
    for (amount, parts), shares in got.items():
        assert sum(shares) == amount and len(shares) == parts
        assert shares == sorted(shares, reverse=True) and shares[0] - shares[-1] <= D("0.0001")


def test_book_price_is_shared_over_vouchers_and_legs(spark, scratch_dir):
    bought, unused = datetime(2023, 1, 2, 8), {"created_date": datetime(2023, 1, 2), "expiration": datetime(2024, 1, 2)}
    sale = {"record_locator": "BOOK01", "payment_status": "Approved", "booking_book_date_local": bought, "fee_code": "FCDC5",
            "fee_waiver": D("100"), "currency_code": "COP"}
    leg = {"record_locator": "TRIP01", "booking_book_date": date(2023, 2, 1), "flight_status": "Y", "departure_date": date(2023, 3, 1),
           "leg": "BOG-MDE"}
    write_tables(
        spark, scratch_dir, voucher_sales=[sale, sale, sale | {"record_locator": "BOOK02", "fee_code": "odd"}],
        voucher_redemptions=[unused | {"voucher_id": i, "record_locator": book, "record_locator_redimido": trip}
                             for i, book, trip in ((1, "BOOK01", None), (2, "BOOK01", "TRIP01"), (3, "BOOK01", "NEVER1"), (4, "BOOK02", None), (5, "LOST01", None))],
        pnr_legs=[leg, leg, leg | {"leg": None}, leg | {"flight_status": "N", "leg": "MDE-BOG"}])
    got = [tuple(row) for row in vouchers.voucher_revenue_by_leg(spark, scratch_dir).orderBy("voucher_id", F.col("leg").asc_nulls_first()).collect()]
    day = date(2023, 3, 1)
    assert got == [
        ("BOOK01", 1, "DOMCO", None, None, D("33.3334"), None, D("24.6667"), None),
        ("BOOK01", 2, "DOMCO", day, None, D("16.6667"), None, D("12.3334"), None),
        ("BOOK01", 2, "DOMCO", day, "BOG-MDE", D("16.6666"), None, D("12.3333"), None),
        ("BOOK01", 3, "DOMCO", None, None, D("33.3333"), None, D("24.6666"), None),
        ("BOOK02", 4, "Error", None, None, D("100.0000"), None, D(0), D(0)),
    ]


def test_revenue_by_leg_equals_the_books_prices(spark, small_dir):
    got = vouchers.voucher_revenue_by_leg(spark, small_dir).groupBy("cuponera").agg(F.sum("cop_sales").alias("cop"), F.sum("usd_sales").alias("usd"))
    used = read_table(spark, small_dir, "voucher_redemptions").select(F.col("record_locator").alias("cuponera")).distinct()
    books = vouchers.approved_sales(spark, small_dir).groupBy(F.col("record_locator").alias("cuponera")).agg(F.max("cop_sales"), F.max("usd_sales"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, books.join(used, "cuponera").collect()), key=str)


def test_ticket_sets_unite_over_groups_and_buckets(spark):
    rows = [(2022, 1 + i % 2, "REGIONAL", None if i % 3 else "WEB", str(i % 70_000), 1, D(1)) for i in range(90_000)]
    rows += [(2023, 1, "REGIONAL", "WEB", None, None, None), (2023, 1, "REGIONAL", "WEB", "7", 2, D(3))]
    sales = spark.createDataFrame(rows, "issue_year int, issue_month int, market_type string, channel string, ticket_no string, "
                                        "segment_pax long, gross_revenue decimal(19,4)")
    levels = ticket_levels(numbered_tickets(sales, ["issue_year", "issue_month", "market_type", "channel"]))
    got = {tuple(row[:7]): tuple(row[7:]) for row in levels.collect()}
    assert got["all", False, False, None, None, None, None] == (70_000, 90_002, D(90_003))
    assert got["year", False, False, 2023, None, None, None] == (1, 2, D(3))
    for channel in ("WEB", None):
        own = {row[4] for row in rows if row[3] == channel and row[4]}
        assert got["all", False, True, None, None, None, channel][0] == len(own)


def test_codes_match_without_regard_to_case_and_trailing_spaces(spark):
    day = date(2024, 1, 1)
    codes = ["Fee", "fee", "FEE  ", " Fee", "Féé", None]
    fees = spark.createDataFrame([(code, day) for code in codes], "pnr_mapping string, fee_book_date date")
    kept = lambda table: {row.pnr_mapping for row in fees_in_window(table, date(2024, 6, 30)).collect()}
    assert kept(fees) == {"Fee"} and kept(compared_loosely(fees)) == {"Fee", "fee", "FEE  "}
    assert compared_loosely(fees).select("pnr_mapping").distinct().count() == 4
    assert compared_loosely(fees).join(compared_loosely(fees.limit(1)), "pnr_mapping").count() == 3
