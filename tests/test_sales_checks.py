"""Hand-worked corrections, network values, sales alerts and calibration."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from skyledger.operators.screening import corrected, screen
from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.sources import read_table
from tests.tables import write_tables

SOLD = {"document_type": "TICKET", "issue_date": date(2022, 1, 1), "dep_date": date(2022, 1, 2), "ticket_no": "1", "routing": "LAD-LIS-OPO",
        "segment_origin": "LAD", "segment_dest": "LIS", "segment_pax": 1, "gross_revenue": D(100), "loaded_at": datetime(2022, 1, 3)}


def test_faults_with_one_remedy_are_corrected(spark, scratch_dir):
    own = lambda ticket, **changes: SOLD | {"ticket_no": ticket} | changes
    write_tables(spark, scratch_dir, sold_segments=[
        SOLD, SOLD, own("1", document_type="ticket"),                               # equals an accepted row once corrected
        own("2", document_type=" emds "), own("2", document_type="emds"),           # both become one row
        own("3"), own("3", routing="LAD", segment_dest="LIS", rbd="Y"),             # the ticket's other routing
        own("4", routing=None), own("4", routing="x", rbd="Y"),                     # no routing: the ticket's only airports
        own("5", routing=None), own("5", routing=None, segment_dest="OPO"),         # airports differ: no certain remedy
        own("6", segment_origin=None, segment_dest="OPO"), own("7", segment_dest=None), own("7", segment_dest=None),
        own("8", routing="LAD-LIS-LAD-OPO", segment_dest=None),                     # two places to go from LAD
        own(None, document_type="ticket"), own("9", segment_dest="JNB"),
    ])
    got = segments.segment_correction(spark, scratch_dir, output_dir=f"{scratch_dir}/out", table="corrected_by_hand")
    seen = {(r.ticket_no, r.document_type, r.routing, r.segment_origin, r.segment_dest, r.rbd, r.old_document_type, r.old_routing,
             r.old_segment_origin, r.old_segment_dest) for r in got.collect()}
    whole = "LAD-LIS-OPO"
    assert seen == {
        ("2", "EMDS", whole, "LAD", "LIS", None, " emds ", whole, "LAD", "LIS"),
        ("3", "TICKET", whole, "LAD", "LIS", "Y", "TICKET", "LAD", "LAD", "LIS"),
        ("4", "TICKET", "LAD-LIS", "LAD", "LIS", None, "TICKET", None, "LAD", "LIS"),
        ("4", "TICKET", "LAD-LIS", "LAD", "LIS", "Y", "TICKET", "x", "LAD", "LIS"),
        ("6", "TICKET", whole, "LIS", "OPO", None, "TICKET", whole, None, "OPO"),
        ("7", "TICKET", whole, "LAD", "LIS", None, "TICKET", whole, "LAD", None),
    }
    assert spark.table("corrected_by_hand").count() == len(seen) + 2  # with the accepted rows of tickets 1 and 3


@pytest.mark.parametrize("kept", [lambda rows: screen(rows)[0], corrected])
def test_rows_without_copies_stay_where_they_are(spark, scratch_dir, kept):
    write_tables(spark, scratch_dir, sold_segments=[SOLD])
    one = read_table(spark, scratch_dir, "sold_segments")
    rows = spark.range(0, 4000, 1, 4).crossJoin(F.broadcast(one)).withColumns({
        "ticket_no": F.col("id").cast("string"), "tour_code": F.floor(F.col("id") / 1000).cast("string")}).select(one.columns)
    found = kept(rows).groupBy(F.spark_partition_id().alias("at")).agg(F.count_distinct("tour_code").alias("parts"), F.count("*").alias("n")).collect()
    assert sorted((row.parts, row.n) for row in found) == [(1, 1000)] * 4


def test_network_value_counts_what_a_tickets_other_legs_bring(spark, scratch_dir):
    write_tables(spark, scratch_dir, sold_segments=[
        SOLD | {"segment_origin": "LIS", "segment_dest": "LAD", "gross_revenue": D(300)},
        SOLD | {"segment_dest": "CPT", "gross_revenue": D(200)}, SOLD | {"segment_dest": "CPT", "gross_revenue": None},
        SOLD | {"ticket_no": "2"}, SOLD | {"ticket_no": None}, SOLD | {"ticket_no": None, "segment_dest": None},
        SOLD | {"issue_date": date(2023, 1, 1), "segment_dest": "CPT", "gross_revenue": D(9)},
    ])
    assert {tuple(row) for row in segments.route_network_value(spark, scratch_dir).collect()} == {
        (2022, "LAD-LIS", 3, 1, D(500), D(200)), (2022, "CPT-LAD", 1, 1, D(200), D(300)),
        (2022, None, 1, 0, D(100), D(0)), (2023, "CPT-LAD", 1, 0, D(9), D(0))}


def test_unusual_days_of_a_channel(spark, scratch_dir):
    first = date(2022, 1, 3)
    week = lambda n: first + timedelta(weeks=n)
    sold = [(week(n), D(100 + n)) for n in range(8)]                 # usual for week 8: (103 + 104) / 2
    sold += [(week(8), D("51.7499")), (week(9), D("210")), (week(11), D("51.8"))]
    write_tables(spark, scratch_dir, sold_segments=[SOLD | {"issue_date": day, "gross_revenue": usd, "channel": None} for day, usd in sold])
    got = {row.issue_date: (row.alert, row.revenue, row.usual) for row in
           segments.sales_channel_alerts(spark, scratch_dir, as_of=week(11)).collect() if row.issue_date.weekday() == 0}
    # each usual is the mean of the fourth and fifth of the eight weeks before, sorted
    assert got == {
        week(8): ("low", D("51.7499"), D("103.5")),   # 100, 101, 102, 103, 104, 105, 106, 107
        week(9): ("high", D(210), D("103.5")),        # 51.7499, 101, 102, 103, 104, 105, 106, 107
        week(10): ("low", D(0), D("104.5")),          # 51.7499, 102, 103, 104, 105, 106, 107, 210
        week(11): ("low", D("51.8"), D("104.5")),     # 0, 51.7499, 103, 104, 105, 106, 107, 210
    }


def test_calibration_splits_months_evenly_by_score(spark, small_dir):
    learned_to = date(2023, 6, 30)
    rows = ancillary.no_show_calibration(spark, small_dir, learned_to).collect()
    months = defaultdict(dict)
    for row in rows:
        assert date(row.dep_year, row.dep_month, 28) > learned_to
        months[row.dep_year, row.dep_month][row.tenth] = row
    for tenths in months.values():
        sizes = [row.legs for row in tenths.values()]
        scores = [tenths[i].predicted / tenths[i].legs for i in sorted(tenths)]
        assert max(sizes) - min(sizes) <= 1 and scores == sorted(scores) and 0 < scores[0] and scores[-1] < 1
    share = lambda tenth: sum(m[tenth].not_flown for m in months.values()) / sum(m[tenth].legs for m in months.values())
    assert share(10) > 2 * share(1)
    expected, actual = sum(row.predicted for row in rows), sum(row.not_flown for row in rows)
    assert abs(expected - actual) < 0.25 * actual
