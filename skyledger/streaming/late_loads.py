"""How late rows land after the business date they belong to.

The stream jobs keep state per business period and accept late rows without
a watermark. This batch job measures, per input table and business month,
how many rows were loaded more than ``late_after_days`` days after their
issue or booking date and the longest delay seen, which is what sizes the
state those jobs keep open and the partitions a late micro-batch rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions import ratio
from skyledger.sources import read_table

LATE_AFTER_DAYS = 30

# Each streamed input table with the business date its rows belong to.
LOADED_TABLES = {
    "sold_segments": "issue_date",
    "ancillary_fees": "fee_book_date",
    "pnr_legs": "booking_book_date",
}


def load_delays(rows: DataFrame, table: str, business_date: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows, late rows, late share and longest delay in days per business month of one table."""
    delay = F.datediff(F.to_date(F.col("loaded_at")), F.col(business_date))
    grouped = rows.select(F.col(business_date).alias("_day"), delay.alias("_delay")).groupBy(
        F.year("_day").alias("year"), F.month("_day").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > late_after_days, F.lit(1))).alias("late_rows"),
        F.max("_delay").alias("max_delay_days"),
    )
    return grouped.select(
        F.lit(table).alias("source"), "year", "month", "rows", "late_rows",
        ratio(F.col("late_rows"), F.col("rows")).alias("late_share"), "max_delay_days",
    )


def late_load_share(spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Share of sold segments, fee lines and booking legs loaded late, per table and business month."""
    parts = [
        load_delays(read_table(spark, data_dir, table), table, column, late_after_days)
        for table, column in LOADED_TABLES.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
