"""Hand-worked results of the segment sales reports and of the reports on the fee fact."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.sources.schemas import SCHEMAS

TO_LISBON = {
    "document_type": "TICKET", "issue_date": date(2022, 1, 1), "dep_date": date(2022, 1, 2), "ticket_no": "1", "routing": "LAD-LIS",
    "segment_origin": "LAD", "segment_dest": "LIS", "segment_origin_country": "AO", "segment_dest_country": "PT", "rbd": "Y",
    "channel": "BSP", "operating_carrier": "DT", "coupon_status": "F", "segment_pax": 1, "gross_revenue": D("100.10"),
    "revenue_yqyr": D(10), "commission": D(5), "loaded_at": datetime(2022, 1, 3),
}
FROM_RIO = TO_LISBON | {
    "document_type": "EMDS", "issue_date": date(2022, 3, 1), "dep_date": None, "ticket_no": None, "routing": "GRU-WDH-CPT",
    "segment_origin": "WDH", "segment_dest": "CPT", "segment_origin_country": "NA", "segment_dest_country": "ZA", "rbd": "I",
    "channel": "WEB", "segment_pax": 0, "gross_revenue": D(30), "revenue_yqyr": None, "commission": None,
}
LISBON = {
    "issue_date": date(2022, 1, 1), "dep_date": date(2022, 1, 2), "year": 2022, "month": 1, "week": 0, "year_dep": 2022, "month_dep": 1,
    "week_dep": 1, "ap": 30, "market_type": "INTERCONTINENTAL", "market_leg": "LAD-LIS", "od": "LAD-LIS", "origin": "LAD", "dest": "LIS",
    "routing": "LAD-LIS", "market_journey": "LAD-LIS", "leg": "LAD-LIS", "type_of_trip": "OW", "pax_type": "Structural",
    "connection": "Direct", "channel": "BSP", "operating_carrier": "DT", "coupon_status": "F", "rbd": "Y",
    "pax": 2, "ticket_pax": 1, "revenue": D("150.10"), "yqyr": D(10), "commission": D(10),
}
RIO = {
    "issue_date": date(2022, 3, 1), "year": 2022, "month": 3, "week": 9, "market_type": "REGIONAL", "market_leg": "CPT-WDH", "od": "GRU-WDH",
    "origin": "GRU", "dest": "WDH", "routing": "GRU-WDH-CPT", "market_journey": "GRU-WDH", "leg": "WDH-CPT", "type_of_trip": "RT",
    "pax_type": "Promo", "connection": "Connection", "channel": "WEB", "operating_carrier": "DT", "coupon_status": "F", "rbd": "I",
    "pax": 0, "ticket_pax": 0, "revenue": D(30),
}


@pytest.fixture()
def sales_dir(spark, scratch_dir):
    rows = [
        TO_LISBON, TO_LISBON | {"gross_revenue": D(50), "revenue_yqyr": None}, FROM_RIO,
        TO_LISBON | {"document_type": "ticket"}, TO_LISBON | {"document_type": "REFUND"}, TO_LISBON | {"issue_date": date(2018, 12, 31)},
    ]
    schema = SCHEMAS["sold_segments"]
    frame = spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)
    frame.write.parquet(f"{scratch_dir}/sold_segments.parquet")
    return scratch_dir


def filled(rows):
    return [{name: value for name, value in row.asDict().items() if value is not None} for row in rows]


def test_segment_sales_report(spark, sales_dir):
    report = segments.segment_sales_report(spark, sales_dir, output_dir=f"{sales_dir}/out", table="hand_worked_sales")
    assert filled(report.collect()) == [RIO, LISBON]


def test_segment_sales_filtered(spark, sales_dir):
    assert filled(segments.segment_sales_filtered(spark, sales_dir).collect()) == [LISBON]


def test_average_fare_counts_fares_with_both_parts_over_all_passengers(spark, sales_dir):
    assert filled(segments.average_fare(spark, sales_dir).collect()) == [RIO, LISBON | {"avg_fare": D("55.05")}]


@pytest.fixture()
def fact(spark, scratch_dir):
    april, name = date(2022, 4, 9), "hand_made_fact"
    rows = [
        ("BAG", date(2022, 3, 1), "Y", april, 1, "WEB", "WEB", 1, D(12), D(10), D(40_000)),
        ("BAG", date(2022, 3, 9), "Y", april, 1, "WEB", "GDS", 2, D(5), D(5), D(20_000)),
        ("BAG", date(2022, 3, 9), "N", april, 2, "WEB", "GDS", None, None, None, None),
        ("MEAL", date(2022, 3, 10), "Y", april, 3, None, "GDS", 1, D("7.5"), D("7.5"), D(30_000)),
    ]
    money = "decimal(38,4)"
    frame = spark.createDataFrame(
        [(*row, "BOG-MDE", "D") for row in rows],
        "fee_code string, fee_book_date date, flight_status string, departure_date date, passenger_id long, rv_canal_venta string, "
        f"anc_canal_venta string, fee_count_leg long, fee_usd {money}, ancillary_revenue_usd {money}, ancillary_revenue_cop {money}, "
        "market_leg string, type_d_i string")
    frame.write.mode("overwrite").option("path", f"{scratch_dir}/fact").saveAsTable(name)
    return name


@pytest.mark.parametrize("job, expected", [
    (ancillary.fee_revenue_by_code_month, {(2022, 3, "BAG", 3, 3, D(15), D(60_000)), (2022, 3, "MEAL", 1, 1, D("7.5"), D(30_000))}),
    (ancillary.fee_revenue_by_channel_group, {(2022, "WEB", "WEB", 1, D(12), D(10)), (2022, "WEB", "GDS", 2, D(5), D(5)),
                                              (2022, None, "GDS", 1, D("7.5"), D("7.5"))}),
    (ancillary.revenue_per_passenger, {(2022, 4, "D", 2, D("22.5"), D("11.25"))}),
    (ancillary.fee_revenue_by_route, {("BOG-MDE", 2022, 4, 2, 4, D("22.5"))}),
    (ancillary.approx_fee_quantiles, {("BAG", 2, 5.0, 12.0), ("MEAL", 1, 7.5, 7.5)}),
])
def test_reports_on_the_fact(spark, scratch_dir, fact, job, expected):
    assert {tuple(row) for row in job(spark, scratch_dir, published=fact).collect()} == expected
