"""Daily fee lines and amounts kept current as fee lines stream in late.

A plain streaming aggregation: state holds one row per (fee booking day,
currency), which grows with the calendar, not with traffic, so no watermark
is needed and no late line is ever dropped. Each trigger rewrites the small
result table whole (complete output), which makes a replayed trigger
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.rules import FEE_MAPPING
from skyledger.sources import register_table
from skyledger.sources.schemas import SCHEMAS
from skyledger.streaming.partitions import job_locations, open_stream, read_table_or_none, stream_source

COLUMNS = ["fee_book_date", "currency_code", "lines", "fee", "revenue"]


def daily_fee_totals(fees: DataFrame, mapping: str = FEE_MAPPING) -> DataFrame:
    """Lines, fee and revenue (nulls as 0) per fee booking day and currency; repeats count."""
    lines = fees.where(F.col("pnr_mapping") == F.lit(mapping))
    return lines.groupBy("fee_book_date", "currency_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("fee"), F.lit(0))).cast("decimal(38,4)").alias("fee"),
        F.sum(F.coalesce(F.col("ancillary_revenue"), F.lit(0))).cast("decimal(38,4)").alias("revenue"),
    )


def daily_fee_revenue_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                             output_dir: str | None = None, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             table: str = "daily_fee_revenue_stream") -> DataFrame:
    """Consume new fee-line files and return the maintained daily totals."""
    if source is None:
        source, options = stream_source(spark, data_dir, "ancillary_fees")
    else:
        options = {}
    state, path = job_locations(spark, table, [source, *sorted(options.values())], output_dir, state_dir)
    checkpoint = f"{state}/checkpoint"

    def publish(result: DataFrame, batch_id: int) -> None:
        result.repartition(1).write.mode("overwrite").parquet(path)

    totals = daily_fee_totals(open_stream(spark, source, "ancillary_fees", options, max_files_per_trigger))
    query = (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    stored = read_table_or_none(spark, path)
    if stored is None:
        return daily_fee_totals(spark.createDataFrame([], SCHEMAS["ancillary_fees"]))
    return register_table(spark, table, path).select(*COLUMNS)
