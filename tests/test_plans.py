"""Physical plans stay on the JVM, broadcast only the lookups and push filters to the scan."""

import glob
import os

from pyspark.sql import functions as F

from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.plans.vouchers import jobs as vouchers
from skyledger.operators import ancillary as anc, segments as seg
from skyledger.operators.screening import corrected
from skyledger.rules import DEFAULT_AS_OF
from skyledger.sources import read_table
from skyledger.streaming import ancillary as fee_stream, segment_sales


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_no_cartesian_products(spark, tiny_dir):
    frames = [
        ancillary.build_fact(spark, tiny_dir),
        vouchers.link_redemptions(spark, tiny_dir),
        segments.weekly_sales_trend(spark, tiny_dir),
        ancillary.passenger_trips(spark, tiny_dir),
    ]
    for df in frames:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_fee_fact_broadcasts_its_lookups(spark, tiny_dir):
    plan = _plan(ancillary.build_fact(spark, tiny_dir))
    assert plan.count("BroadcastExchange") >= 4


def test_sales_filters_reach_the_scan(spark, tiny_dir):
    eligible = seg.eligible_documents(read_table(spark, tiny_dir, "sold_segments"))
    plan = _plan(seg.segment_sales_report(eligible))
    assert "PushedFilters: [IsNotNull(issue_date), GreaterThanOrEqual(issue_date," in plan
    assert "In(document_type" in plan
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_stream_merges_read_only_touched_partitions(spark, scratch_dir):
    from pyspark.sql import functions as F

    from skyledger.streaming.partitions import read_partitions

    path = f"{scratch_dir}/state"
    spark.range(200).withColumn("bucket", (F.col("id") % 20).cast("int")).write.partitionBy("bucket").parquet(path)
    touched = spark.createDataFrame([(3,), (7,), (3,)], "bucket int")
    rows = read_partitions(spark, path, "bucket", touched)
    assert "PartitionFilters: [bucket#" in _plan(rows) and " IN (3,7)" in _plan(rows)
    assert sorted({r.bucket for r in rows.collect()}) == [3, 7]
    assert rows.count() == 20


def test_fee_fact_shuffles_fees_and_legs_once_each(spark, tiny_dir):
    joined = ancillary.attach_itinerary(spark, tiny_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2


def test_fee_fact_tasks_hold_a_bounded_number_of_rows(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr("skyledger.operators.ancillary.PARTITION_ROWS", 50, raising=False)
    read = [read_table(spark, tiny_dir, name).count() for name in ("ancillary_fees", "pnr_legs")]
    per_task = ancillary.attach_itinerary(spark, tiny_dir).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > sum(read) / 50 / 2
    assert max(row["count"] for row in per_task) < 100


def test_fee_stream_stores_lines_as_they_come_and_joins_them_in_bounded_tasks(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr("skyledger.operators.ancillary.PARTITION_ROWS", 50)
    partials = fee_stream.fee_partials(read_table(spark, tiny_dir, "ancillary_fees"), DEFAULT_AS_OF, 4)
    assert "Exchange" not in _plan(partials)
    fees, legs = fee_stream.stored_fees_and_legs(partials, read_table(spark, tiny_dir, "pnr_legs"))
    per_task = anc.attach_itinerary(fees, legs).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 8 and max(row["count"] for row in per_task) < 100


def test_sales_stream_shuffles_stored_segments_once(spark, tiny_dir):
    stored = segment_sales.segment_partials(read_table(spark, tiny_dir, "sold_segments"))
    assert "Exchange" not in _plan(stored)
    assert _plan(segment_sales.report_from_partials(segment_sales.combine_partials(stored))).count("Exchange ") == 1


def test_correction_reads_the_segments_six_times(spark, tiny_dir):
    rows = corrected(read_table(spark, tiny_dir, "sold_segments"))
    rows.collect()
    assert _plan(rows).split("== Initial Plan ==")[0].count("FileScan parquet") <= 6


def test_reports_read_a_published_fact_without_writing(spark, tiny_dir, scratch_dir):
    ancillary.ancillary_revenue_fact(spark, tiny_dir, output_dir=scratch_dir, table="published_fees")
    files = {(f, os.path.getmtime(f)) for f in glob.glob(scratch_dir + "/**", recursive=True)}
    missing = scratch_dir + "/no-inputs-here"
    for report in (ancillary.ancillary_monthly_check, ancillary.fee_revenue_by_code_month, ancillary.fee_revenue_by_route):
        read = report(spark, missing, published="published_fees").collect()
        assert sorted(read, key=str) == sorted(report(spark, tiny_dir).collect(), key=str)
    assert files == {(f, os.path.getmtime(f)) for f in glob.glob(scratch_dir + "/**", recursive=True)}
