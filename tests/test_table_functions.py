"""Reports called from SQL return what the jobs return."""

from datetime import date, datetime
from decimal import Decimal as D

from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.table_functions import register_table_functions
from skyledger.plans.vouchers import jobs as vouchers
from tests.compare import diff_rows
from tests.tables import write_tables


def test_reports_by_date_equal_the_jobs(spark, small_dir, scratch_dir):
    fact = ancillary.ancillary_revenue_fact(spark, small_dir, output_dir=scratch_dir)
    register_table_functions(spark, small_dir)
    for day in (date(2024, 6, 30), date(2023, 3, 1)):
        called = spark.sql(f"SELECT * FROM voucher_report(DATE '{day}')")
        job = vouchers.voucher_flown_report(spark, small_dir, day, output_dir=scratch_dir)
        assert called.schema.simpleString() == job.schema.simpleString()
        assert diff_rows(called.collect(), job.collect()) == ""
    for code, first, last in (("FMAU", date(2022, 1, 1), date(2022, 5, 5)), ("BAG", date(2023, 2, 3), date(2023, 9, 9))):
        called = spark.sql(f"SELECT * FROM fee_check('{code}', DATE '{first}', DATE '{last}')")
        job = ancillary.ancillary_monthly_check(spark, small_dir, fee_code=code, start=first, end=last)
        assert diff_rows(called.collect(), job.collect()) == ""
    assert fact.count() > 0


def test_the_date_decides_which_rates_and_legs_count(spark, scratch_dir):
    sale = {"record_locator": "BOOK01", "payment_status": "Approved", "booking_book_date_local": datetime(2024, 3, 1, 9),
            "fee_code": "FCDC5", "fee_waiver": D(100), "currency_code": "USD"}
    voucher = {"voucher_id": 1, "record_locator": "BOOK01", "record_locator_redimido": "TRIP01",
               "created_date": datetime(2024, 3, 1), "expiration": datetime(2025, 3, 1)}
    leg = {"record_locator": "TRIP01", "booking_number": 1, "passenger_id": 1, "leg_id": 1, "leg": "BOG-MDE", "flight_status": "Y",
           "booking_book_date": date(2024, 3, 5), "departure_date": date(2024, 4, 1)}
    rate = {"factor_date": date(2024, 3, 1), "from_currency_code": "USD", "to_currency_code": "COP", "exchange_factor": D(4000)}
    write_tables(spark, scratch_dir, voucher_sales=[sale], voucher_redemptions=[voucher], pnr_legs=[leg], fx_rates=[rate])
    register_table_functions(spark, scratch_dir)
    of = lambda day: [tuple(row) for row in spark.sql(
        f"SELECT leg, usd_sales, cop_sales, cop_sales_without_taxes FROM voucher_report(DATE '{day}')").collect()]
    assert of("2024-03-01") == [(None, D(100), None, None)]
    assert of("2024-03-05") == [(None, D(100), D(400000), D(296000))]
    assert of("2024-03-06") == [("BOG-MDE", D(100), D(400000), D(296000))]
