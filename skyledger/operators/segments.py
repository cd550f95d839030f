"""Sold-segment operators: eligibility, classification and the sales report.

The report groups on the 21 columns that determine every output dimension
(both dates, market type, routing, the two segment airports and the 15
pass-through sales attributes) and derives the other dimensions after the
aggregate, so the shuffle carries only what the grouping needs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, functions as F

from skyledger.functions import (
    advance_purchase,
    connection_type,
    directional_leg,
    market_journey,
    market_leg,
    market_type,
    pax_type,
    routing_dest,
    routing_od,
    routing_origin,
    sum_money,
    sunday_week,
    to_money,
    trip_type,
)
from skyledger.rules import (
    OPTIONAL_CHANNEL,
    OPTIONAL_COUPON_STATUSES,
    OPTIONAL_OPERATING_CARRIER,
    SALES_DOCUMENT_TYPES,
    SALES_SINCE,
)

PASS_THROUGH = [
    "channel", "agency_group", "agent_name", "sale_country", "sales_region",
    "sales_upto", "cabin", "coupon_status", "operating_carrier", "marketing_carrier",
    "codeshare_type", "ota_group", "rbd", "farebasis_code", "tour_code",
]

REPORT_KEYS = [
    "issue_date", "dep_date", "market_type", "routing", "segment_origin", "segment_dest",
    *PASS_THROUGH,
]

REPORT_DIMENSIONS = [
    "issue_date", "dep_date", "year", "month", "week", "year_dep", "month_dep", "week_dep",
    "ap", "market_type", "market_leg", "od", "origin", "dest", "routing", "market_journey",
    "leg", "type_of_trip", "pax_type", "connection", *PASS_THROUGH,
]

REPORT_MEASURES = ["pax", "ticket_pax", "revenue", "yqyr", "commission", "discount"]

REPORT_COLUMNS = REPORT_DIMENSIONS + REPORT_MEASURES


def eligible_documents(segments: DataFrame, since: date = SALES_SINCE, types=SALES_DOCUMENT_TYPES) -> DataFrame:
    """Segments that count as sales: listed document types issued on or after ``since``.

    Exact comparison ('ticket' is not 'TICKET'); nulls fail both tests.
    Repeated rows are kept.
    """
    return segments.where((F.col("issue_date") >= F.lit(since)) & F.col("document_type").isin(*types))


def optional_sales_filters(segments: DataFrame, statuses=OPTIONAL_COUPON_STATUSES,
                           carrier: str | None = OPTIONAL_OPERATING_CARRIER,
                           channel: str | None = OPTIONAL_CHANNEL) -> DataFrame:
    """Narrow segments by coupon status, operating carrier and channel; None skips a filter."""
    cond = F.lit(True)
    if statuses:
        cond = cond & F.col("coupon_status").isin(*statuses)
    if carrier is not None:
        cond = cond & (F.col("operating_carrier") == F.lit(carrier))
    if channel is not None:
        cond = cond & (F.col("channel") == F.lit(channel))
    return segments.where(cond)


def with_market_type(segments: DataFrame) -> DataFrame:
    return segments.withColumn(
        "market_type", market_type(F.col("segment_origin_country"), F.col("segment_dest_country"))
    )


def report_dimensions(grouped: DataFrame) -> list:
    """Derived report dimensions, computed from the grouping columns."""
    issue, dep, routing = F.col("issue_date"), F.col("dep_date"), F.col("routing")
    origin, dest = F.col("segment_origin"), F.col("segment_dest")
    derived = {
        "year": F.year(issue),
        "month": F.month(issue),
        "week": sunday_week(issue),
        "year_dep": F.year(dep),
        "month_dep": F.month(dep),
        "week_dep": sunday_week(dep),
        "ap": advance_purchase(issue, dep),
        "market_leg": market_leg(origin, dest),
        "od": routing_od(routing),
        "origin": routing_origin(routing),
        "dest": routing_dest(routing),
        "market_journey": market_journey(routing),
        "leg": directional_leg(origin, dest),
        "type_of_trip": trip_type(routing),
        "pax_type": pax_type(F.col("rbd")),
        "connection": connection_type(routing),
    }
    return [derived[c].alias(c) if c in derived else F.col(c) for c in REPORT_DIMENSIONS]


def segment_sales_report(eligible: DataFrame, with_average_fare: bool = False) -> DataFrame:
    """Passengers, distinct tickets and revenue per report group.

    ``eligible`` holds segments already restricted to sales (see
    ``eligible_documents``). ``ticket_pax`` is an exact distinct count of
    non-null tickets, so it does not add up across rows. With
    ``with_average_fare`` an ``avg_fare`` column follows the measures:
    (gross + surcharge summed over rows where both are present) divided by
    all passengers, null on zero passengers.
    """
    aggs = [
        F.sum("segment_pax").cast("bigint").alias("pax"),
        F.count_distinct("ticket_no").alias("ticket_pax"),
        sum_money(F.col("gross_revenue")).alias("revenue"),
        sum_money(F.col("revenue_yqyr")).alias("yqyr"),
        sum_money(F.col("commission")).alias("commission"),
        sum_money(F.col("discount")).alias("discount"),
    ]
    if with_average_fare:
        aggs.append(F.sum(F.col("gross_revenue") + F.col("revenue_yqyr")).alias("_fare_total"))
    grouped = with_market_type(eligible).groupBy(*REPORT_KEYS).agg(*aggs)
    columns = report_dimensions(grouped) + [F.col(c) for c in REPORT_MEASURES]
    if with_average_fare:
        columns.append(to_money(F.try_divide(F.col("_fare_total"), F.col("pax"))).alias("avg_fare"))
    return grouped.select(*columns)


def newest_issue_first(report: DataFrame) -> DataFrame:
    """Report rows ordered by issue date, newest first (nulls last)."""
    return report.orderBy(F.col("issue_date").desc_nulls_last())
