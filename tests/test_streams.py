"""Maintained tables equal their batch jobs after chunked arrival, restarts and replays."""

import os
import tempfile
from datetime import date
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skyledger.operators import ancillary as anc
from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.plans.vouchers import jobs as vouchers
from skyledger.sources import read_table, register_table
from skyledger.sources.schemas import SCHEMAS
from skyledger.streaming.ancillary import (
    ancillary_fact_stream,
    combine_fee_partials,
    consolidated_from_partials,
    fee_partials,
    passenger_legs_stream,
)
from skyledger.streaming.daily_fees import daily_fee_revenue_stream, daily_fee_totals
from skyledger.streaming.partitions import overwrite_partitions, read_partitions, store_batch
from skyledger.streaming.segment_sales import segment_sales_stream
from skyledger.streaming.voucher_refresh import voucher_report_refresh
from tests.compare import diff_rows

CHUNKS = 3


def _chunks(src, name, order_by):
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(order_by)
    n = table.num_rows
    return [table.slice(i * n // CHUNKS, (i + 1) * n // CHUNKS - i * n // CHUNKS) for i in range(CHUNKS)]


def _same(a, b):
    return diff_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_segment_stream_equals_report_after_restarts(spark, tiny_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "segments")
    os.makedirs(landing)
    for i, chunk in enumerate(_chunks(tiny_dir, "sold_segments", "loaded_at")):
        pq.write_table(chunk, os.path.join(landing, f"part-{i}.parquet"))
        out = segment_sales_stream(spark, tiny_dir, source=landing, output_dir=scratch_dir, state_dir=scratch_dir)
    again = segment_sales_stream(spark, tiny_dir, source=landing, output_dir=scratch_dir, state_dir=scratch_dir)
    expected = segments.segment_sales_report(spark, tiny_dir, output_dir=os.path.join(scratch_dir, "batch"))
    assert not _same(out, expected)
    assert not _same(again, expected)


def test_fee_fact_stream_with_legs_arriving_after_fees(spark, tiny_dir, scratch_dir):
    fees_in, legs_in = os.path.join(scratch_dir, "fees"), os.path.join(scratch_dir, "legs")
    os.makedirs(fees_in)
    os.makedirs(legs_in)
    kwargs = dict(fees_source=fees_in, legs_source=legs_in, output_dir=scratch_dir, state_dir=scratch_dir, buckets=4)
    for i, chunk in enumerate(_chunks(tiny_dir, "ancillary_fees", "loaded_at")):
        pq.write_table(chunk, os.path.join(fees_in, f"part-{i}.parquet"))
        ancillary_fact_stream(spark, tiny_dir, **kwargs)
    for i, chunk in enumerate(_chunks(tiny_dir, "pnr_legs", "loaded_at")):
        pq.write_table(chunk, os.path.join(legs_in, f"part-{i}.parquet"))
        out = ancillary_fact_stream(spark, tiny_dir, **kwargs)
    assert not _same(out, ancillary.build_fact(spark, tiny_dir))
    legs = passenger_legs_stream(spark, tiny_dir, source=legs_in, output_dir=scratch_dir, state_dir=scratch_dir)
    assert not _same(legs, ancillary.passenger_legs(spark, tiny_dir))


def test_repeated_fee_lines_and_missing_counts_add_up_as_in_the_batch_fact(spark):
    keys = {name: None for name in SCHEMAS["ancillary_fees"].names} | dict(
        record_locator="AAAAAA", booking_number=1, passenger_id=1, leg_id=1, pnr_mapping="Fee", fee_book_date=date(2024, 1, 5))
    lines = [("BAG", 1, 10), ("BAG", 1, 10), ("BAG", 2, None), ("BAG", None, 5), ("SEAT", None, None), (None, 0, 3)]
    rows = [keys | dict(fee_code=code, fee_count_leg=count, fee_count_journey=count, fee=fee and Decimal(fee)) for code, count, fee in lines]
    fees = spark.createDataFrame([tuple(row.values()) for row in rows], SCHEMAS["ancillary_fees"])
    stored = consolidated_from_partials(combine_fee_partials(fee_partials(fees, date(2024, 6, 30), 4)))
    assert not _same(stored, anc.consolidate_fees(fees))
    assert {row.fee_code: (row.fee_count_leg, row.fee) for row in stored.collect()} == {"BAG": (3, 25), "SEAT": (None, 0), None: (0, 3)}


def test_new_fees_rebuild_a_small_part_of_the_fact(spark, small_dir, scratch_dir):
    inputs = {name: os.path.join(scratch_dir, name) for name in ("ancillary_fees", "pnr_legs")}
    tables = {name: pq.read_table(os.path.join(small_dir, f"{name}.parquet")).sort_by("loaded_at") for name in inputs}
    until = tables["ancillary_fees"].column("loaded_at")[int(0.99 * tables["ancillary_fees"].num_rows)]
    kwargs = dict(fees_source=inputs["ancillary_fees"], legs_source=inputs["pnr_legs"], output_dir=scratch_dir, state_dir=scratch_dir)
    as_of = until.as_py().date()
    files = []
    for part in range(2):
        for name, path in inputs.items():
            os.makedirs(path, exist_ok=True)
            early = pc.less(tables[name].column("loaded_at"), until)
            pq.write_table(tables[name].filter(pc.invert(early) if part else early), os.path.join(path, f"part-{part}.parquet"))
        out = ancillary_fact_stream(spark, small_dir, as_of=as_of, table="fact_by_parts", **kwargs)
        files.append(set(out.inputFiles()))
    rebuilt = spark.read.parquet(*(files[1] - files[0])).count()
    assert 0 < rebuilt < 0.1 * out.count()
    assert not _same(out, ancillary.build_fact(spark, small_dir, as_of))


def test_daily_fee_stream_counts_late_lines(spark, tiny_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "fees")
    os.makedirs(landing)
    for i, chunk in enumerate(_chunks(tiny_dir, "ancillary_fees", "loaded_at")):
        pq.write_table(chunk, os.path.join(landing, f"part-{i}.parquet"))
        out = daily_fee_revenue_stream(spark, tiny_dir, source=landing, output_dir=scratch_dir, state_dir=scratch_dir)
    assert not _same(out, daily_fee_totals(read_table(spark, tiny_dir, "ancillary_fees")))


def test_voucher_refresh_over_growing_inputs(spark, tiny_dir, scratch_dir):
    grown = os.path.join(scratch_dir, "inputs")
    orders = {"voucher_redemptions": "created_date", "voucher_sales": "booking_book_date_local",
              "pnr_legs": "loaded_at", "fx_rates": "factor_date"}
    parts = {name: _chunks(tiny_dir, name, col) for name, col in orders.items()}
    for name in orders:
        os.makedirs(os.path.join(grown, f"{name}.parquet"))
    for i in range(CHUNKS):
        for name in orders:
            pq.write_table(parts[name][i], os.path.join(grown, f"{name}.parquet", f"part-{i}.parquet"))
        out = voucher_report_refresh(spark, grown, output_dir=scratch_dir, state_dir=scratch_dir, buckets=4)
    expected = vouchers.voucher_flown_report(spark, tiny_dir, output_dir=os.path.join(scratch_dir, "batch"))
    assert not _same(out, expected)


def test_replay_after_a_crash_restores_lost_files(spark, scratch_dir):
    state, report = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "report")
    rows = spark.createDataFrame([(1, "a", 2), (1, "b", 3), (2, "a", 5)], "part int, key string, n bigint")

    def run(batch, batch_id):
        touched = store_batch(spark, state, "part", batch, batch_id)
        stored = read_partitions(spark, state, "part", touched)
        overwrite_partitions(stored.groupBy("part", "key").agg(F.sum("n").alias("n")), report, "part")

    run(rows, 0)
    run(rows.where("part = 1"), 1)
    # A crash in the second micro-batch can lose what it was writing: its own partials and the report's partition.
    for lost in (os.path.join(state, "batch=1", "part=1"), os.path.join(report, "part=1")):
        os.rename(lost, tempfile.mkdtemp(dir=scratch_dir) + "/lost")
    run(rows.where("part = 1"), 1)
    stored = sorted((r.part, r.key, r.n) for r in spark.read.parquet(report).collect())
    assert stored == [(1, "a", 4), (1, "b", 6), (2, "a", 5)]


def test_maintained_table_is_found_by_name(spark, scratch_dir):
    first, second = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "second")
    spark.range(3).withColumn("part", F.col("id") % 2).write.partitionBy("part").parquet(first)
    spark.range(5).withColumn("part", F.col("id") % 3).write.partitionBy("part").parquet(second)
    register_table(spark, "maintained_numbers", first)
    assert spark.table("maintained_numbers").count() == 3
    register_table(spark, "maintained_numbers", second)
    assert spark.table("maintained_numbers").count() == 5
    assert spark.read.parquet(first).count() == 3
