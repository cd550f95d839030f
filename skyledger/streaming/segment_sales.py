"""The segment sales report kept current as sold segments stream in.

Segments arrive in load order, some up to 400 days after issue, so the
report is maintained from stored partials rather than from a watermark
that would drop late rows. A partial holds a segment's report group, ticket
(which keeps the distinct ticket count exact) and amounts; both the partials
and the report are partitioned by issue month, and each micro-batch rebuilds
only the report months it carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.operators import segments as seg
from skyledger.sources import register_table
from skyledger.streaming.partitions import (
    job_locations,
    open_stream,
    overwrite_partitions,
    read_partitions,
    read_table_or_none,
    run_available,
    store_batch,
    stream_source,
)

PARTIAL_KEYS = seg.REPORT_KEYS + ["ticket_no"]
# Stored partials and report rows are partitioned by the first day of the
# issue month: a late segment rebuilds its month, and a year of history is
# 12 partitions rather than 365.
PART = "issue_month"
SHARE = "month_share"
#: Parts of an issue month that are summed and written apart.
SHARES = 8
SUMS = {
    "pax": "segment_pax",
    "revenue": "gross_revenue",
    "yqyr": "revenue_yqyr",
    "commission": "commission",
    "discount": "discount",
}


def _sum(col: str, name: str) -> Column:
    kind = "bigint" if name == "pax" else "decimal(38,4)"
    return F.sum(col).cast(kind).alias(name)


def segment_partials(segments: DataFrame) -> DataFrame:
    """Report group, ticket, passengers and amounts of each eligible segment.

    A ticket rarely has two segments in one group, so summing them before they
    are stored would shuffle every row to save next to nothing.
    """
    rows = seg.with_market_type(seg.eligible_documents(segments))
    amounts = [F.col(src).cast("bigint" if name == "pax" else "decimal(38,4)").alias(name) for name, src in SUMS.items()]
    return rows.select(*PARTIAL_KEYS, *amounts, F.trunc("issue_date", "month").alias(PART))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Fold partial rows of the same group and ticket into one.

    Rows are shuffled by issue month and share of its report groups. That also
    serves the report's own grouping and its files, one per month and task.
    """
    share = F.pmod(F.hash(*seg.REPORT_KEYS), F.lit(SHARES))
    return (partials.withColumn(SHARE, share).repartition(PART, SHARE)
            .groupBy(PART, SHARE, *PARTIAL_KEYS).agg(*[_sum(name, name) for name in SUMS]))


def report_from_partials(partials: DataFrame) -> DataFrame:
    """The segment sales report rows of the groups present in ``partials``, as ``combine_partials`` gives them.

    Each (group, ticket) partial holds one ticket, so counting non-null
    tickets per group gives the exact distinct count.
    """
    grouped = partials.groupBy(PART, SHARE, *seg.REPORT_KEYS).agg(
        _sum("pax", "pax"),
        F.count("ticket_no").alias("ticket_pax"),
        *[_sum(name, name) for name in ("revenue", "yqyr", "commission", "discount")],
    )
    return grouped.select(*seg.report_dimensions(grouped), *[F.col(c) for c in seg.REPORT_MEASURES], PART)


def segment_sales_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                         output_dir: str | None = None, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         table: str = "segment_sales_stream") -> DataFrame:
    """Consume new sold-segment files and return the maintained report, also kept as ``table``.

    ``source`` is the folder where sold-segment files land (default: the
    ``sold_segments`` table under ``data_dir``). Each call processes every
    file not yet consumed and stops; progress and partials are kept under the
    shared state folder, so calls can be repeated, interrupted and resumed.
    """
    if source is None:
        source, options = stream_source(spark, data_dir, "sold_segments")
    else:
        options = {}
    state, report_path = job_locations(spark, table, [source, *sorted(options.values())], output_dir, state_dir)
    partials_path = f"{state}/partials"

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = store_batch(spark, partials_path, PART, segment_partials(batch), batch_id)
        if touched:
            current = combine_partials(read_partitions(spark, partials_path, PART, touched))
            overwrite_partitions(report_from_partials(current), report_path, PART, gathered=True)

    stream = open_stream(spark, source, "sold_segments", options, max_files_per_trigger)
    run_available(stream, apply, f"{state}/checkpoint")
    stored = read_table_or_none(spark, report_path)
    if stored is None:
        return report_from_partials(combine_partials(segment_partials(spark.createDataFrame([], stream.schema)))).drop(PART)
    return seg.newest_issue_first(register_table(spark, table, report_path).select(*seg.REPORT_COLUMNS))
