"""Coupon-book breakage on books built here, odd cases included.

Locators, dates and amounts are made up for this test.
"""

from datetime import date, datetime
from decimal import Decimal

from skyledger.plans.vouchers import jobs as vouchers
from skyledger.sources.schemas import SCHEMAS


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_only_books_whose_every_voucher_expired_unused(spark, scratch_dir):
    bought = datetime(2023, 1, 10, 9, 30)
    expired = datetime(2023, 12, 31, 0, 0)
    _write(spark, scratch_dir, "voucher_sales", [
        ("AAA111", "Approved", bought, "FCDC5", Decimal("100000"), "COP"),
        ("BBB222", "Approved", bought, "PPDP5", Decimal("300000"), "COP"),
        ("CCC333", "Approved", bought, "FCIC3", Decimal("50"), "USD"),
        ("DDD444", "Approved", bought, "FCDC8", Decimal("200000"), "COP"),
        # two approved purchases of one book, and a declined one that never counts
        ("EEE555", "Approved", datetime(2023, 1, 15), "FCDC5", Decimal("10"), "COP"),
        ("EEE555", "Approved", datetime(2023, 1, 15), "FCDC5", Decimal("20"), "COP"),
        ("EEE555", "Declined", datetime(2023, 1, 15), "FCDC5", Decimal("999"), "COP"),
        ("FFF666", "Declined", bought, "FCDC5", Decimal("70"), "COP"),
        ("GGG777", "Approved", bought, "FCDC5", Decimal("40"), "COP"),
    ])
    _write(spark, scratch_dir, "voucher_redemptions", [
        # AAA111: both vouchers expired unused -> breaks
        (1, "D", "AAA111", None, 1, bought, expired, None),
        (2, "D", "AAA111", None, 1, bought, expired, None),
        # BBB222: one redeemed, one expired -> does not break
        (3, "D", "BBB222", "ZZZ999", 1, bought, expired, datetime(2023, 3, 1)),
        (4, "D", "BBB222", None, 1, bought, expired, None),
        # CCC333: unused but still valid -> does not break
        (5, "I", "CCC333", None, 1, bought, datetime(2025, 1, 1), None),
        # DDD444 has no vouchers at all -> does not break
        (6, "D", "EEE555", None, 1, bought, expired, None),
        (7, "D", "FFF666", None, 1, bought, expired, None),
        # GGG777 expires on the run date itself, which is not yet before it
        (8, "D", "GGG777", None, 1, bought, datetime(2024, 6, 30, 23, 0), None),
    ])
    _write(spark, scratch_dir, "fx_rates", [
        (date(2023, 1, 10), "COP", "USD", Decimal("0.0002500000")),
        (date(2023, 1, 10), "USD", "COP", Decimal("4000.0000000000")),
    ])
    got = [tuple(r) for r in vouchers.voucher_breakage(spark, scratch_dir, as_of=date(2024, 6, 30)).collect()]
    assert got == [(2023, 1, "DOMCO", 2, 3, Decimal("100030.0000"), Decimal("25.0000"))]
