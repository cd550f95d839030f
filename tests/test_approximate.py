"""Approximate jobs stay within their stated error of a brute-force exact answer."""

import math

from pyspark.sql import functions as F

from skyledger.operators import segments as seg
from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.sources import read_table


def _within(pairs, tight=0.05, loose=0.10, share=0.95):
    errors = [abs(a - e) / e for a, e in pairs if e]
    assert errors
    assert max(errors) <= loose
    assert sum(1 for x in errors if x <= tight) >= share * len(errors)


def test_approx_tickets_by_month(spark, small_dir):
    approx = segments.approx_tickets_by_month(spark, small_dir)
    exact = segments.tickets_by_month_market(spark, small_dir).withColumnRenamed("pax", "exact_pax")
    rows = approx.join(exact, ["issue_year", "issue_month", "market_type"]).collect()
    assert len(rows) == exact.count()
    assert all(r.pax == r.exact_pax for r in rows)
    _within([(r.tickets_approx, r.tickets) for r in rows])


def test_approx_passengers_by_leg(spark, small_dir):
    approx = ancillary.approx_passengers_by_leg(spark, small_dir)
    legs = read_table(spark, small_dir, "pnr_legs").where(F.col("flight_status") == "Y")
    exact = legs.groupBy(
        F.year("departure_date").alias("dep_year"), F.month("departure_date").alias("dep_month"), "leg"
    ).agg(F.count_distinct("passenger_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["dep_year", "dep_month", "leg"], "full").collect()
    assert all(r.rows == r.n for r in rows)
    _within([(r.passengers_approx, r.exact) for r in rows])


def test_approx_fee_quantiles_rank_error(spark, small_dir):
    approx = {r.fee_code: r for r in ancillary.approx_fee_quantiles(spark, small_dir).collect()}
    values = ancillary.build_fact(spark, small_dir).where(F.col("fee_usd").isNotNull())
    by_code = {}
    for r in values.select("fee_code", F.col("fee_usd").cast("double").alias("v")).collect():
        by_code.setdefault(r.fee_code, []).append(r.v)
    assert set(by_code) == set(approx)
    for code, vals in by_code.items():
        vals.sort()
        n = len(vals)
        assert approx[code].n == n
        for q, got in ((0.5, approx[code].p50), (0.9, approx[code].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_market_type_is_symmetric(spark, tiny_dir):
    pairs = read_table(spark, tiny_dir, "sold_segments").select("segment_origin_country", "segment_dest_country")
    swapped = seg.with_market_type(pairs.toDF("segment_dest_country", "segment_origin_country"))
    original = seg.with_market_type(pairs)
    assert sorted(original.select("market_type").collect()) == sorted(swapped.select("market_type").collect())
