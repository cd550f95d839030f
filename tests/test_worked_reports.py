"""Reports over a few rows, with results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.plans.vouchers import jobs as vouchers
from tests.tables import write_tables


def rows_of(report):
    return {tuple(row) for row in report.collect()}


def test_sales_reports(spark, scratch_dir):
    sale = {"document_type": "TICKET", "issue_date": date(2023, 1, 2), "agent_name": "A", "routing": "LAD-LIS", "channel": "WEB",
            "segment_origin": "LAD", "segment_dest": "LIS", "operating_carrier": "DT", "segment_pax": 2, "gross_revenue": D(60),
            "revenue_yqyr": D(5)}
    later = sale | {"issue_date": date(2023, 1, 9), "segment_pax": 1}
    unknown = later | {"agent_name": None, "channel": None}
    write_tables(spark, scratch_dir, sold_segments=[
        sale, sale,  # sold twice
        later | {"agent_name": " A", "segment_origin": "LIS", "segment_dest": "OPO", "gross_revenue": D(80),
                 "operating_carrier": "TP", "codeshare_type": "SHARED"},
        unknown | {"routing": "GRU-WDH-CPT", "segment_dest": "JNB", "gross_revenue": None, "revenue_yqyr": None},
        unknown | {"routing": "CPT-WDH", "segment_origin": "JNB", "segment_dest": "OPO", "gross_revenue": D(0), "segment_pax": 0},
        later | {"document_type": "REFUND", "segment_dest": "MAD", "gross_revenue": D(-60)},
    ])
    assert rows_of(segments.agent_revenue_share(spark, scratch_dir)) == {
        (2023, "A", 2, 4, D(120), 0.6), (2023, " A", 1, 1, D(80), 0.4), (2023, None, 2, 1, D(0), 0.0)}
    assert rows_of(segments.top_routings_by_revenue(spark, scratch_dir)) == {
        (2023, 1, 1, "LAD-LIS", D(200), 3), (2023, 1, 2, "CPT-WDH", D(0), 1), (2023, 1, 3, "GRU-WDH-CPT", D(0), 1)}
    assert rows_of(segments.weekly_sales_trend(spark, scratch_dir)) == {
        (2023, 1, "Direct", 4, D(120), None), (2023, 2, "Direct", 1, D(80), D(120)), (2023, 2, "Connection", 1, D(0), None)}
    assert rows_of(segments.refunds_by_channel(spark, scratch_dir)) == {
        (2023, 1, "WEB", 3, 1, D(-60), 1 / 3), (2023, 1, None, 2, 0, D(0), 0.0)}
    assert rows_of(segments.hub_reach(spark, scratch_dir)) == {
        ("LAD", 0, None), ("LIS", 1, None), ("JNB", 1, None), ("OPO", 2, "JNB")}
    assert rows_of(segments.codeshare_revenue_split(spark, scratch_dir)) == {
        (2023, "DT", None, 4, 5, D(120), D(15)), (2023, "TP", "SHARED", 1, 1, D(80), D(5))}


def test_booking_pace(spark, scratch_dir):
    sale = {"document_type": "TICKET", "issue_date": date(2024, 6, 1), "dep_date": date(2024, 8, 10), "segment_origin": "LAD",
            "segment_dest": "LIS", "segment_pax": 2, "gross_revenue": D(100)}
    back = sale | {"segment_origin": "LIS", "segment_dest": "LAD", "issue_date": date(2023, 6, 1), "dep_date": date(2023, 8, 12)}
    write_tables(spark, scratch_dir, sold_segments=[
        sale, back | {"segment_pax": 3, "gross_revenue": D(50)},
        back | {"segment_pax": 4, "issue_date": date(2023, 7, 15)},  # sold too late to count for the same point a year earlier
        sale | {"issue_date": date(2024, 7, 1)},                     # sold after the report's date
    ])
    assert rows_of(segments.booking_pace(spark, scratch_dir, date(2024, 6, 30))) == {
        (2024, 8, "LAD-LIS", 2, D(100), 3, D(50), 7)}


def test_fee_reports(spark, scratch_dir):
    fee = {"record_locator": "AAAAAA", "booking_number": 1, "passenger_id": 1, "leg_id": 1, "fee_code": "BAG", "pnr_mapping": "Fee",
           "fee_book_date": date(2024, 3, 5), "currency_code": "USD", "fee": D(10), "fee_waiver": D(2), "sales_channel": "WEB"}
    leg = {"record_locator": "AAAAAA", "booking_number": 1, "passenger_id": 1, "leg_id": 1, "leg": "LAD-LIS",
           "departure_date": date(2024, 6, 2), "sales_channel": "WEB"}
    rate = {"factor_date": date(2024, 3, 5), "from_currency_code": "USD", "to_currency_code": "COP", "exchange_factor": D(4000)}
    write_tables(
        spark, scratch_dir, sales_channels=[{"sales_channel": "WEB", "canal_venta": "ONLINE"}],
        ancillary_fees=[
            fee | {"fee_sales_channel": "WEB "}, fee | {"fee_sales_channel": "WEB "},
            fee | {"passenger_id": 2, "currency_code": "COP", "fee": None, "fee_waiver": None},
            fee | {"pnr_mapping": "fee", "leg_id": 9, "fee_book_date": date(2024, 4, 1), "fee": D(7)}],
        pnr_legs=[leg, leg | {"departure_date": date(2024, 5, 1), "leg": "BOG-MDE"},  # one passenger-leg, told twice
                  leg | {"leg_id": 2, "departure_date": date(2024, 5, 9), "leg": "BOG-MDE", "sales_channel": "web"}],
        fx_rates=[rate, rate, rate | {"factor_date": date(2024, 3, 7)},
                  rate | {"factor_date": date(2024, 3, 7), "exchange_factor": D(4100)},
                  rate | {"from_currency_code": "COP", "exchange_factor": D(1)}])
    assert rows_of(ancillary.fee_attach_rate(spark, scratch_dir)) == {(2024, 5, "BOG-MDE", 2, 1, 0.5)}
    assert rows_of(ancillary.fees_without_passenger(spark, scratch_dir)) == {(2024, 3, 3, 1, D(0)), (2024, 4, 1, 1, D(7))}
    assert rows_of(ancillary.fees_missing_rate(spark, scratch_dir)) == {
        ("USD", "COP", 2, 0), ("USD", "USD", 2, 2), ("COP", "COP", 1, 0), ("COP", "USD", 1, 1)}
    assert rows_of(ancillary.unmapped_channels(spark, scratch_dir)) == {("web", 1), ("WEB ", 2), (None, 2)}
    assert rows_of(ancillary.fx_rate_gaps(spark, scratch_dir)) == {
        ("USD", "COP", date(2024, 3, 5), date(2024, 3, 7), 3, 1, 2, 1), ("COP", "COP", date(2024, 3, 5), date(2024, 3, 5), 1, 0, 0, 0)}
    assert rows_of(ancillary.fee_waiver_rate(spark, scratch_dir)) == {
        ("BAG", "USD", D(20), D(4), 2, 0.2), ("BAG", "COP", D(0), D(0), 0, None)}


def test_voucher_reports(spark, scratch_dir):
    sale = {"record_locator": "BOOK01", "payment_status": "Approved", "fee_code": "FPIC8", "currency_code": "USD",
            "booking_book_date_local": datetime(2023, 1, 1)}
    voucher = {"voucher_id": 1, "record_locator": "BOOK01", "created_date": datetime(2023, 1, 1, 10), "expiration": datetime(2024, 1, 1),
               "redemption_date": datetime(2023, 1, 11, 9), "record_locator_redimido": "TRIP01"}
    unused = voucher | {"record_locator": "BOOK02", "redemption_date": None, "record_locator_redimido": None}
    write_tables(
        spark, scratch_dir, pnr_legs=[{"record_locator": "TRIP01"}],
        voucher_sales=[sale, sale | {"fee_code": "FCDC5"}, sale | {"record_locator": "BOOK02", "payment_status": "Pending"}],
        voucher_redemptions=[
            voucher,
            voucher | {"voucher_id": 2, "created_date": datetime(2023, 1, 31), "redemption_date": datetime(2024, 2, 10),
                       "record_locator_redimido": "TRIP09"},  # after expiry, on a booking that has no legs
            unused | {"voucher_id": 3, "expiration": datetime(2024, 6, 29)},
            unused | {"voucher_id": 4, "record_locator": "BOOK03", "created_date": datetime(2023, 2, 5), "expiration": datetime(2024, 6, 30)}])
    assert rows_of(vouchers.voucher_redemption_rate(spark, scratch_dir, date(2024, 6, 30))) == {
        (2023, 1, "DOMCO", 2, 2, 0, 1.0), (2023, 1, "none", 1, 0, 1, 0.0), (2023, 2, "none", 1, 0, 0, 0.0)}
    assert rows_of(vouchers.voucher_data_issues(spark, scratch_dir)) == {(2023, 4, 1, 1, 1)}
    assert rows_of(vouchers.days_to_redeem(spark, scratch_dir)) == {("DOMCO", 2, 10, 375)}
