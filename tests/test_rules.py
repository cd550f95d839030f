"""Hand-worked cases on small rows built here, odd rows included."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions import (
    advance_purchase,
    advance_purchase_exact,
    connection_type,
    market_journey,
    market_leg,
    market_type,
    pax_type,
    routing_dest,
    routing_od,
    routing_origin,
    sunday_week,
    trip_type,
    voucher_market,
)
from skyledger.operators import ancillary as anc
from skyledger.operators import segments as seg
from skyledger.operators import vouchers as vch
from skyledger.sources.schemas import SCHEMAS


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_sunday_week(spark):
    days = [date(2022, 1, 1), date(2022, 1, 2), date(2023, 1, 1), date(2023, 12, 31), date(2019, 12, 30)]
    got = _one(spark, [(d,) for d in days], "d date", sunday_week(F.col("d")))
    assert got == [0, 1, 1, 53, 52]


def test_advance_purchase_to_end_of_departure_month(spark):
    pairs = [
        (date(2022, 1, 10), date(2022, 1, 15)), (date(2022, 1, 20), date(2022, 1, 15)),
        (date(2022, 3, 5), date(2022, 2, 10)), (date(2022, 1, 1), date(2022, 7, 1)),
        (date(2020, 2, 1), date(2020, 2, 3)), (date(2022, 1, 1), None), (None, date(2022, 1, 1)),
    ]
    got = _one(spark, pairs, "i date, d date", advance_purchase(F.col("i"), F.col("d")))
    assert got == [21, 11, 0, 180, 28, None, None]
    exact = _one(spark, pairs[:4], "i date, d date", advance_purchase_exact(F.col("i"), F.col("d")))
    assert exact == [5, 0, 0, 180]


def test_market_type(spark):
    pairs = [("AO", "AO"), ("AO", "PT"), ("PT", "PT"), (None, "BR"), ("AO", "ZA"), ("AO", None), (None, None)]
    got = _one(spark, pairs, "o string, d string", market_type(F.col("o"), F.col("d")))
    assert got == ["DOMESTIC", "INTERCONTINENTAL", "INTERCONTINENTAL", "INTERCONTINENTAL", "REGIONAL", "REGIONAL", "REGIONAL"]


def test_market_leg_ignores_direction_and_keeps_nulls(spark):
    pairs = [("LIS", "LAD"), ("LAD", "LIS"), (None, "LAD"), ("LAD", "LAD")]
    got = _one(spark, pairs, "o string, d string", market_leg(F.col("o"), F.col("d")))
    assert got == ["LAD-LIS", "LAD-LIS", None, "LAD-LAD"]


def test_routing_slices_by_position(spark):
    routings = ["LAD-LIS", "LAD-JNB-LAD", "GRU-LAD-CPT", "CPT-LIS", "AB-CD", "LAD", None]
    r = F.col("r")
    df = spark.createDataFrame([(x,) for x in routings], "r string").select(
        routing_od(r), routing_origin(r), routing_dest(r), market_journey(r), trip_type(r), connection_type(r)
    )
    got = [tuple(row) for row in df.collect()]
    assert got[0] == ("LAD-LIS", "LAD", "LIS", "LAD-LIS", "OW", "Direct")
    assert got[1] == ("LAD-JNB", "LAD", "JNB", "JNB-LAD", "RT", "Direct")
    assert got[2] == ("GRU-LAD", "GRU", "LAD", "GRU-LAD", "RT", "Direct")
    assert got[3] == ("CPT-LIS", "CPT", "LIS", "CPT-LIS", "OW", "Connection")
    assert got[4] == ("AB-CD", "AB-", "-CD", "-CD-AB-", "OW", "Connection")
    assert got[5] == ("LAD", "LAD", "LAD", "LAD-LAD", "OW", "Connection")
    assert got[6] == (None, None, None, None, "OW", "Connection")


def test_pax_type_and_voucher_market_fall_through_on_null(spark):
    assert _one(spark, [("I",), ("i",), (None,), ("Y",)], "c string", pax_type(F.col("c"))) == [
        "Promo", "Structural", "Structural", "Structural"]
    codes = [("FCDC5",), ("PPDP8",), ("FCIC3",), ("fcdc5",), ("FCDC10",), (None,)]
    assert _one(spark, codes, "c string", voucher_market(F.col("c"))) == [
        "DOMCO", "DOMPE", "INT", "Error", "Error", "Error"]


def _segment(**values):
    row = {f.name: None for f in SCHEMAS["sold_segments"].fields}
    row.update(values)
    return row


def test_ticket_count_is_distinct_per_group(spark):
    base = dict(issue_date=date(2022, 5, 1), dep_date=date(2022, 5, 9), document_type="TICKET",
                routing="LAD-LIS", segment_origin="LAD", segment_dest="LIS", segment_pax=1,
                gross_revenue=Decimal("10.0000"), loaded_at=datetime(2022, 5, 1, 8))
    rows = [_segment(ticket_no=t, **base) for t in ("X", "X", "Y", None)]
    rows.append(_segment(ticket_no="Z", **{**base, "document_type": "ticket"}))
    rows.append(_segment(ticket_no="W", **{**base, "issue_date": date(2018, 12, 31)}))
    report = seg.segment_sales_report(seg.eligible_documents(spark.createDataFrame(rows, SCHEMAS["sold_segments"])))
    out = report.collect()
    assert len(out) == 1
    assert (out[0].pax, out[0].ticket_pax, out[0].revenue) == (4, 2, Decimal("40.0000"))
    assert out[0].ap == 30 and out[0].week == 18 and out[0].market_leg == "LAD-LIS"


def _fee(**values):
    row = {f.name: None for f in SCHEMAS["ancillary_fees"].fields}
    row.update(dict(record_locator="ABC123", booking_number=1, passenger_id=7, leg_id=3, fee_code="BAG",
                    pnr_mapping="Fee", fee_book_date=date(2023, 3, 1), currency_code="USD",
                    airline_code="XX", flight_number=100, loaded_at=datetime(2023, 3, 1)))
    row.update(values)
    return row


def _leg(**values):
    row = {f.name: None for f in SCHEMAS["pnr_legs"].fields}
    row.update(dict(record_locator="ABC123", booking_number=1, passenger_id=7, leg_id=3, booking_class="Y",
                    booking_book_date=date(2023, 2, 1), departure_date=date(2023, 4, 1), flight_number=100,
                    loaded_at=datetime(2023, 2, 1)))
    row.update(values)
    return row


@pytest.fixture()
def three_usd_lines(spark):
    lines = [
        _fee(fee_count_leg=1, fee=Decimal("10")),
        _fee(fee_count_leg=1, fee=None),
        _fee(fee_count_leg=2, fee=Decimal("5")),
    ]
    return spark.createDataFrame(lines, SCHEMAS["ancillary_fees"])


def _rates(spark, rows):
    return spark.createDataFrame(
        [(date(2023, 3, 1), src, dst, Decimal(f)) for src, dst, f in rows], SCHEMAS["fx_rates"]
    )


def _fact(spark, fees, legs, rates):
    as_of = date(2024, 6, 30)
    channels = spark.createDataFrame([("WEB", "Digital")], SCHEMAS["sales_channels"])
    flights = spark.createDataFrame([(100, "Regular", "XX")], SCHEMAS["flight_types"])
    consolidated = anc.consolidate_fees(anc.fees_in_window(fees, as_of))
    legs_df = anc.passenger_legs(spark.createDataFrame(legs, SCHEMAS["pnr_legs"]), as_of)
    return anc.ancillary_revenue_fact(consolidated, legs_df, channels, flights, anc.rates_to_currency(rates, as_of))


def test_fee_counts_sum_distinct_values_and_amounts_sum_rows(spark, three_usd_lines):
    rates = _rates(spark, [("USD", "COP", "4000")])
    rows = _fact(spark, three_usd_lines, [_leg()], rates).collect()
    assert len(rows) == 1
    assert rows[0].fee_count_leg == 3
    assert rows[0].fee_cop == Decimal("60000.0000")
    assert rows[0].fee_usd is None


def test_identical_copies_of_a_passenger_leg_change_nothing(spark, three_usd_lines):
    rates = _rates(spark, [("USD", "COP", "4000")])
    rows = _fact(spark, three_usd_lines, [_leg(), _leg()], rates).collect()
    assert [(r.fee_count_leg, r.fee_cop) for r in rows] == [(3, Decimal("60000.0000"))]


def test_leg_rows_differing_only_in_flight_number_double_within_one_row(spark, three_usd_lines):
    rates = _rates(spark, [("USD", "COP", "4000")])
    rows = _fact(spark, three_usd_lines, [_leg(), _leg(flight_number=200)], rates).collect()
    assert [(r.fee_count_leg, r.fee_cop) for r in rows] == [(6, Decimal("120000.0000"))]


def test_leg_rows_differing_in_booking_class_give_separate_rows(spark, three_usd_lines):
    rates = _rates(spark, [("USD", "COP", "4000")])
    rows = _fact(spark, three_usd_lines, [_leg(), _leg(booking_class="M")], rates).collect()
    assert sorted((r.booking_class, r.fee_count_leg, r.fee_cop) for r in rows) == [
        ("M", 3, Decimal("60000.0000")), ("Y", 3, Decimal("60000.0000"))]


def test_fee_without_passenger_leg_keeps_measures(spark, three_usd_lines):
    rates = _rates(spark, [("USD", "COP", "4000")])
    rows = _fact(spark, three_usd_lines, [_leg(passenger_id=8)], rates).collect()
    assert [(r.booking_class, r.fee_count_leg, r.fee_cop) for r in rows] == [(None, 3, Decimal("60000.0000"))]


def test_repeated_rate_row_multiplies(spark, three_usd_lines):
    rates = _rates(spark, [("USD", "COP", "4000"), ("USD", "COP", "4000")])
    rows = _fact(spark, three_usd_lines, [_leg()], rates).collect()
    assert [(r.fee_count_leg, r.fee_cop) for r in rows] == [(6, Decimal("120000.0000"))]


def test_monthly_check_filters_rows_before_grouping(spark):
    fact = spark.createDataFrame(
        [("Y", "Regular", "FMAU", date(2022, 1, d), Decimal(v) if v else None, 1)
         for d, v in ((3, "10"), (4, "-4"), (5, None))],
        "flight_status string, flight_type_description string, fee_code string, departure_date date, "
        "ancillary_revenue_usd decimal(38,4), fee_count_leg bigint",
    ).withColumn("ancillary_revenue_cop", F.col("ancillary_revenue_usd"))
    rows = anc.monthly_check(fact, "FMAU", date(2022, 1, 1), date(2022, 5, 5)).collect()
    assert [(r.departure_month, r.ancillary_revenue_usd) for r in rows] == [(1, Decimal("10.0000"))]


def _voucher_report(spark, price, currency, code, status="Approved", legs=1, redeemed=True,
                    bought=date(2023, 3, 1), as_of=date(2024, 6, 30)):
    sale = spark.createDataFrame(
        [("BOOK01", status, datetime.combine(bought, datetime.min.time()).replace(hour=12), code,
          Decimal(price), currency)], SCHEMAS["voucher_sales"])
    voucher = spark.createDataFrame(
        [(1, "D", "BOOK01", "TRIP01" if redeemed else None, 1, datetime(2023, 3, 1, 12),
          datetime(2024, 3, 1, 12), datetime(2023, 4, 1, 12) if redeemed else None)],
        SCHEMAS["voucher_redemptions"])
    leg_rows = [{**_leg(record_locator="TRIP01", passenger_id=p, booking_book_date=date(2023, 3, 20)),
                 "flight_status": "Y", "leg": "BOG-MDE"} for p in range(legs)]
    pnr = spark.createDataFrame(leg_rows, SCHEMAS["pnr_legs"])
    fx = spark.createDataFrame(
        [(bought, "USD", "COP", Decimal("4000")), (bought, "COP", "USD", Decimal("0.00025"))], SCHEMAS["fx_rates"])
    approved = vch.approved_sales(sale, vch.currency_pair_rates(fx, as_of))
    linked = vch.link_redemptions(vch.voucher_dates(voucher), approved, vch.flown_legs(pnr, as_of))
    rows = vch.voucher_flown_report(linked).collect()
    return [(r.cop_sales, r.usd_sales, r.cop_sales_without_taxes, r.usd_sales_without_taxes) for r in rows]


D = Decimal


@pytest.mark.parametrize("case, expected", [
    (dict(price="100", currency="USD", code="FCDC5"), (D("400000"), D("100"), D("296000"), D("74"))),
    (dict(price="100", currency="USD", code="FCDC5", legs=2), (D("400000"), D("100"), D("592000"), D("148"))),
    (dict(price="100", currency="USD", code="FCDC5", redeemed=False), (D("400000"), D("100"), D("296000"), D("74"))),
    (dict(price="100", currency="USD", code="FCDC5", bought=date(2024, 6, 30)), (None, D("100"), None, D("74"))),
    (dict(price="100", currency="USD", code="FCDC5", status="Declined"), (None, None, D("0"), D("0"))),
    (dict(price="400000", currency="COP", code="PPDP8"), (D("400000"), D("100"), D("244000"), D("61"))),
    (dict(price="1", currency="COP", code="FCIC3"), (D("1"), D("0.00025"), D("0.46"), D("0.000115"))),
    (dict(price="100", currency="PEN", code="FCDC5"), (None, None, None, None)),
    (dict(price="100", currency="USD", code="OTHER"), (D("400000"), D("100"), D("0"), D("0"))),
])
def test_voucher_conversion_and_tax(spark, case, expected):
    rows = _voucher_report(spark, **case)
    assert len(rows) == 1

    def rounded(v):
        return None if v is None else v.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)

    assert tuple(rounded(v) for v in rows[0]) == tuple(rounded(v) for v in expected)
