"""Predictions judged on what the tables record after the day they were made, and audits of published tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions import market_leg
from skyledger.operators.ancillary import PASSENGER_LEG_KEYS, booked_passenger_legs
from skyledger.operators.screening import screen
from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.sources import read_table

AS_OF = date(2023, 12, 31)


def lift_of_top_fifth(scored, probability):
    """How much more often the outcome happens in the fifth of rows with the highest scores than in all rows."""
    rows = sorted(((r[probability], r.outcome) for r in scored.collect()), reverse=True)
    top = rows[:len(rows) // 5]
    return (sum(y for _, y in top) / len(top)) / (sum(y for _, y in rows) / len(rows))


def test_no_show_prediction_finds_later_no_shows(spark, small_dir):
    actual = booked_passenger_legs(read_table(spark, small_dir, "pnr_legs")).select(
        *PASSENGER_LEG_KEYS, (~F.col("flown")).cast("int").alias("outcome"))
    scored = ancillary.no_show_prediction(spark, small_dir, AS_OF)
    assert scored.count() == actual.count()
    later = scored.where(F.col("departure_date") > F.lit(AS_OF)).join(actual, PASSENGER_LEG_KEYS)
    assert lift_of_top_fifth(later, "not_flown_probability") > 1.8


def test_fee_purchase_propensity_finds_later_buyers(spark, small_dir):
    buyers = (read_table(spark, small_dir, "ancillary_fees").where("pnr_mapping = 'Fee' and fee_code = 'SEAT'")
              .select(*PASSENGER_LEG_KEYS).distinct().withColumn("outcome", F.lit(1)))
    scored = ancillary.fee_purchase_propensity(spark, small_dir, AS_OF)
    later = scored.where(F.col("departure_date") > F.lit(AS_OF)).join(buyers, PASSENGER_LEG_KEYS, "left").fillna(0, ["outcome"])
    assert lift_of_top_fifth(later, "purchase_probability") > 1.5


@pytest.mark.parametrize("year", [2022, 2023])
def test_demand_forecast_beats_last_year_per_leg(spark, small_dir, year):
    as_of, end = date(year, 6, 30), date(year, 12, 31)
    leg = market_leg(F.col("segment_origin"), F.col("segment_dest")).alias("market_leg")
    flown = (segments.eligible_documents(spark, small_dir).where(F.col("dep_date").between(date(year, 7, 1), end))
             .groupBy(F.month("dep_date").alias("dep_month"), leg).agg(F.sum("segment_pax").alias("pax")))
    forecast = segments.passenger_demand_forecast(spark, small_dir, as_of)
    assert {r.dep_month for r in forecast.select("dep_month").distinct().collect()} == {7, 8, 9, 10, 11, 12}
    both = forecast.join(flown, ["dep_month", "market_leg"], "full").fillna(0, ["pax", "forecast_pax", "last_year_pax"])
    error, last_year = both.agg(F.sum(F.abs(F.col("forecast_pax") - F.col("pax"))),
                                F.sum(F.abs(F.col("last_year_pax") - F.col("pax")))).first()
    assert error < last_year


def test_reconciliation_reads_the_fact_as_published(spark, tiny_dir, scratch_dir):
    whole = ancillary.ancillary_revenue_fact(spark, tiny_dir, output_dir=scratch_dir, table="whole_fact")
    audit = ancillary.fee_fact_reconciliation(spark, tiny_dir, table="whole_fact")
    assert audit.agg(F.sum("missing"), F.sum("stray")).first()[:] == (0, 0)
    # a fact that lost one month and holds one fee without a source, made up for this test
    lost = whole.where("trunc(fee_book_date, 'month') != '2022-03-01'")
    stray = whole.limit(1).withColumn("fee_code", F.lit("GONE"))
    lost.unionByName(stray).write.option("path", f"{scratch_dir}/damaged").saveAsTable("damaged_fact")
    rows = ancillary.fee_fact_reconciliation(spark, tiny_dir, table="damaged_fact").collect()
    assert sum(r.stray for r in rows) == 1
    assert {(r.fee_year, r.fee_month) for r in rows if r.missing} == {(2022, 3)}
    assert all(r.missing == r.fees and r.fact_usd == 0 for r in rows if r.missing)
    assert spark.table("damaged_fact").where("fee_code = 'GONE'").count() == 1


def test_year_on_year_shows_codes_that_stopped_selling(spark, scratch_dir):
    sold = [("OLD", date(2022, 3, 5), "10"), ("OLD", date(2022, 3, 6), "30"), ("BAG", date(2022, 3, 1), "8"),
            ("BAG", date(2023, 3, 1), "10"), ("NEW", date(2021, 2, 1), None)]
    frame = spark.createDataFrame([(c, d, None if u is None else Decimal(u)) for c, d, u in sold],
                                  "fee_code string, fee_book_date date, ancillary_revenue_usd decimal(38,4)")
    frame.write.option("path", f"{scratch_dir}/fact").saveAsTable("small_fact")
    rows = ancillary.fee_revenue_year_on_year(spark, scratch_dir, published="small_fact").collect()
    got = {(r.fee_year, r.fee_month, r.fee_code): r[3:] for r in rows}
    assert got == {
        (2021, 2, "NEW"): (0, None, None, None), (2022, 2, "NEW"): (0, 0, 0, None),
        (2022, 3, "OLD"): (40, 0, 40, None), (2023, 3, "OLD"): (0, 40, -40, -1.0),
        (2022, 3, "BAG"): (8, 0, 8, None), (2023, 3, "BAG"): (10, 8, 2, 0.25), (2024, 3, "BAG"): (0, 10, -10, -1.0),
    }


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir"])
def test_screened_rows_are_the_input(spark, request, folder):
    rows = read_table(spark, request.getfixturevalue(folder), "sold_segments")
    accepted, rejected = screen(rows)
    together = accepted.unionByName(rejected.drop("reasons"))
    assert together.exceptAll(rows).isEmpty() and rows.exceptAll(together).isEmpty()


def test_a_row_repeated_many_times_is_kept_once(spark, tiny_dir):
    good = screen(read_table(spark, tiny_dir, "sold_segments"))[0].limit(1)
    accepted, rejected = screen(good.crossJoin(spark.range(25_001)).drop("id"))
    assert accepted.count() == 1
    assert [tuple(r) for r in rejected.groupBy("reasons").count().collect()] == [(["repeat"], 25_000)]
