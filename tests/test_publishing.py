"""Published tables stay readable while they are replaced."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from skyledger.plans.ancillary import jobs as ancillary
from skyledger.sources import publish_table
from tests.tables import write_tables


def test_results_of_an_earlier_run_stay_readable(spark, scratch_dir):
    publish_table(spark.range(3), "numbers", f"{scratch_dir}/numbers")
    here, there = spark.table("numbers"), spark.newSession().table("numbers")
    counted = here.groupBy().count()
    publish_table(spark.range(10), "numbers", f"{scratch_dir}/numbers")
    assert (here.count(), there.count(), counted.first()[0]) == (3, 3, 3)
    assert spark.table("numbers").count() == spark.newSession().table("numbers").count() == 10
    publish_table(spark.range(4).selectExpr("id", "id % 2 AS part"), "numbers", f"{scratch_dir}/numbers", partition_by=["part"])
    assert spark.table("numbers").where("part = 1").count() == 2 and here.count() == 3


def test_a_failed_run_changes_nothing(spark, scratch_dir):
    publish_table(spark.range(3), "numbers_kept", f"{scratch_dir}/kept")
    with pytest.raises(Exception):
        publish_table(spark.range(9).selectExpr("raise_error('made to fail') AS id"), "numbers_kept", f"{scratch_dir}/kept")
    assert spark.table("numbers_kept").count() == 3


def test_tables_bucketed_alike_join_without_a_shuffle(spark, scratch_dir):
    for name in ("left_side", "right_side"):
        for _ in range(2):
            publish_table(spark.range(1000), name, f"{scratch_dir}/{name}", bucket_by=(4, ["id"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("left_side").join(spark.table("right_side"), "id")
        assert joined.count() == 1000
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_the_check_reads_the_published_fact_and_writes_nothing(spark, tiny_dir, scratch_dir):
    audit = ancillary.fee_fact_reconciliation(spark, tiny_dir, output_dir=scratch_dir)
    ancillary.ancillary_revenue_fact(spark, tiny_dir, output_dir=scratch_dir)
    files = spark.table("ancillary_revenue_fact").inputFiles()
    ancillary.ancillary_monthly_check(spark, tiny_dir).collect()
    assert spark.table("ancillary_revenue_fact").inputFiles() == files
    assert audit.count() > 0


def test_restated_revenue_by_month(spark, scratch_dir):
    may, june = datetime(2024, 5, 31, 23, 59), datetime(2024, 6, 1)
    fee = {"record_locator": "AAAAAA", "booking_number": 1, "passenger_id": 1, "leg_id": 1, "fee_code": "BAG", "pnr_mapping": "Fee",
           "fee_book_date": date(2024, 3, 5), "currency_code": "USD", "fee_count_leg": 1, "ancillary_revenue": D(10), "loaded_at": may}
    leg = {"record_locator": "AAAAAA", "booking_number": 1, "passenger_id": 2, "leg_id": 1, "booking_book_date": date(2024, 3, 1),
           "booking_class": "Y", "loaded_at": june}
    rates = [{"factor_date": date(2024, month, day), "from_currency_code": "USD", "to_currency_code": "USD", "exchange_factor": D(1)}
             for month, day in ((3, 5), (4, 5))]
    write_tables(spark, scratch_dir, fx_rates=rates, pnr_legs=[leg], ancillary_fees=[
        fee,                                                                  # unchanged
        fee | {"fee_code": "MEAL"}, fee | {"fee_code": "MEAL", "loaded_at": june},  # a late line adds to its fee
        fee | {"passenger_id": 2},                                            # its passenger-leg arrives late
        fee | {"fee_book_date": date(2024, 4, 5), "loaded_at": june},         # all late
        fee | {"fee_book_date": date(2024, 4, 6), "ancillary_revenue": None},  # no rate in either run
    ])
    got = ancillary.fee_revenue_restatement(spark, scratch_dir, output_dir=f"{scratch_dir}/out", table="restated_by_hand")
    assert {tuple(row) for row in got.collect()} == {
        (2024, 3, 1, 1, 1, D(30), D(40), D(10)), (2024, 4, 1, 0, 0, D(0), D(10), D(10))}
