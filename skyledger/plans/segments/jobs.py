"""Sold-segment jobs.

Each job takes ``(spark, data_dir)`` and reads ``sold_segments`` with its
declared schema. Jobs over "each distinct value" (routing, airport pair,
country pair, date) reduce the scan with a distinct aggregate, which Spark
pre-aggregates on the map side, so their shuffle is bounded by the number of
distinct values rather than by rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyledger.functions import (
    advance_purchase,
    advance_purchase_exact as ap_exact_expr,
    connection_type as connection_expr,
    directional_leg as directional_leg_expr,
    market_journey as market_journey_expr,
    market_leg as market_leg_expr,
    market_type as market_type_expr,
    pax_type as pax_type_expr,
    ratio,
    routing_dest,
    routing_od,
    routing_origin,
    sum_money,
    sum_money_null_as_zero,
    sunday_week,
    trip_type as trip_type_expr,
)
from skyledger.operators import segments as seg
from skyledger.operators.alerts import unusual_days
from skyledger.operators.graph import shortest_hops
from skyledger.operators.network import network_value
from skyledger.operators.pace import booking_pace as pace_of, demand_forecast
from skyledger.operators.screening import corrected, screen
from skyledger.operators.totals import numbered_tickets, ticket_levels
from skyledger.rules import ADVANCE_PURCHASE_BANDS, DEFAULT_AS_OF, HUB_AIRPORT, SALES_SINCE
from skyledger.sources import output_root, publish_table, read_table

__all__ = [
    "segment_sales_report", "segment_sales_filtered", "average_fare", "eligible_documents",
    "calendar_parts", "advance_purchase_days", "advance_purchase_exact_days", "market_type",
    "market_leg", "routing_endpoints", "market_journey", "directional_leg", "trip_type",
    "pax_type", "connection_type", "tickets_by_month_market", "approx_tickets_by_month",
    "agent_revenue_share", "top_routings_by_revenue", "weekly_sales_trend",
    "advance_purchase_profile", "refunds_by_channel", "codeshare_revenue_split", "hub_reach",
    "revenue_by_market_leg_month", "booking_pace", "passenger_demand_forecast", "segment_quarantine",
    "ticket_totals", "segment_correction", "route_network_value", "sales_channel_alerts",
]


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sold_segments")


def _eligible(spark: SparkSession, data_dir: str, since: date = SALES_SINCE) -> DataFrame:
    return seg.eligible_documents(_segments(spark, data_dir), since)


# ---------------------------------------------------------------- the report

def segment_sales_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         table: str = "segment_sales_report", since: date = SALES_SINCE) -> DataFrame:
    """Publish the segment sales report as a table and return it, newest issue first.

    Each run replaces the table's contents for new readers. The table lives under
    ``output_dir`` (default: the session's warehouse folder).
    """
    report = seg.segment_sales_report(_eligible(spark, data_dir, since))
    location = f"{output_root(spark, output_dir)}/{table}"
    published = publish_table(report, table, location)
    return seg.newest_issue_first(published)


def segment_sales_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales report over sales that also pass the optional filters.

    Coupon status F or O, operating carrier DT and channel BSP, exactly;
    rows with a null in any of the three are dropped. Newest issue first.
    """
    rows = seg.optional_sales_filters(_eligible(spark, data_dir))
    return seg.newest_issue_first(seg.segment_sales_report(rows))


def average_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales report with the average fare (gross plus surcharge per passenger)."""
    report = seg.segment_sales_report(_eligible(spark, data_dir), with_average_fare=True)
    return seg.newest_issue_first(report)


def eligible_documents(spark: SparkSession, data_dir: str, since: date = SALES_SINCE) -> DataFrame:
    """Segments that count as sales, issued on or after ``since``, all columns kept."""
    return _eligible(spark, data_dir, since)


# ------------------------------------------------- per-value classifications

def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and Sunday-start week of every issue or departure date."""
    days = (
        _segments(spark, data_dir)
        .select(F.explode(F.array("issue_date", "dep_date")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return days.select(
        "day", F.year("day").alias("year"), F.month("day").alias("month"),
        sunday_week(F.col("day")).alias("week"),
    )


def advance_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance purchase (to the end of the departure month, clamped 0-180) per date pair."""
    pairs = _segments(spark, data_dir).select("issue_date", "dep_date").distinct()
    return pairs.withColumn("ap", advance_purchase(F.col("issue_date"), F.col("dep_date")))


def advance_purchase_exact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance purchase to the departure date itself, clamped 0-180, per date pair."""
    pairs = _segments(spark, data_dir).select("issue_date", "dep_date").distinct()
    return pairs.withColumn("ap_exact", ap_exact_expr(F.col("issue_date"), F.col("dep_date")))


def market_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market type of each segment country pair."""
    pairs = _segments(spark, data_dir).select("segment_origin_country", "segment_dest_country").distinct()
    return pairs.withColumn(
        "market_type", market_type_expr(F.col("segment_origin_country"), F.col("segment_dest_country"))
    )


def market_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction-free market key of each segment airport pair."""
    pairs = _segments(spark, data_dir).select("segment_origin", "segment_dest").distinct()
    return pairs.withColumn("market_leg", market_leg_expr(F.col("segment_origin"), F.col("segment_dest")))


def directional_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """``origin-dest`` of each segment airport pair."""
    pairs = _segments(spark, data_dir).select("segment_origin", "segment_dest").distinct()
    return pairs.withColumn("leg", directional_leg_expr(F.col("segment_origin"), F.col("segment_dest")))


def _routings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir).select("routing").distinct()


def routing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First pair, first airport and second airport of each routing, by position."""
    r = F.col("routing")
    return _routings(spark, data_dir).select(
        "routing", routing_od(r).alias("od"), routing_origin(r).alias("origin"), routing_dest(r).alias("dest")
    )


def market_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction-free journey key of each routing."""
    return _routings(spark, data_dir).withColumn("market_journey", market_journey_expr(F.col("routing")))


def trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip or one way of each routing, by length alone."""
    return _routings(spark, data_dir).withColumn("type_of_trip", trip_type_expr(F.col("routing")))


def connection_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct or Connection of each routing, from its first pair."""
    return _routings(spark, data_dir).withColumn("connection", connection_expr(F.col("routing")))


def pax_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promo or Structural passenger type of each booking class."""
    return _segments(spark, data_dir).select("rbd").distinct().withColumn("pax_type", pax_type_expr(F.col("rbd")))


# ---------------------------------------------------- reports built on sales

def _issue_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"issue_year": F.year("issue_date"), "issue_month": F.month("issue_date")})


def tickets_by_month_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets, passengers and revenue per issue month and market type.

    Tickets are counted from the segments themselves, not by adding report
    rows, so a ticket counts once per month and market.
    """
    rows = _issue_month(seg.with_market_type(_eligible(spark, data_dir)))
    return rows.groupBy("issue_year", "issue_month", "market_type").agg(
        F.count_distinct("ticket_no").alias("tickets"),
        F.sum("segment_pax").cast("bigint").alias("pax"),
        sum_money(F.col("gross_revenue")).alias("revenue"),
    )


def revenue_by_market_leg_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue, passengers and distinct tickets per market leg and issue month.

    The market leg is direction-free (LAD-LIS and LIS-LAD are one market), so
    both directions of a route add up. Tickets are counted once per leg and
    month however many of their segments fly it.
    """
    rows = _issue_month(_eligible(spark, data_dir)).withColumn(
        "market_leg", market_leg_expr(F.col("segment_origin"), F.col("segment_dest"))
    )
    return rows.groupBy("market_leg", "issue_year", "issue_month").agg(
        F.sum("segment_pax").cast("bigint").alias("pax"),
        F.count_distinct("ticket_no").alias("tickets"),
        sum_money(F.col("gross_revenue")).alias("revenue"),
    )


def approx_tickets_by_month(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct tickets per issue month and market type.

    Each group keeps a mergeable HLL sketch (2^lg_config_k slots, about
    1.6% standard error at the default) instead of every distinct ticket,
    so the shuffle carries fixed-size sketches. Small groups stay exact:
    the sketch holds a plain list of hashed values until it fills up.
    Passengers are exact.
    """
    rows = _issue_month(seg.with_market_type(_eligible(spark, data_dir)))
    return rows.groupBy("issue_year", "issue_month", "market_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ticket_no", lg_config_k)).alias("tickets_approx"),
        F.sum("segment_pax").cast("bigint").alias("pax"),
    )


def agent_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's segments, passengers, revenue and share of the year's revenue.

    Agent names are taken as stored. The share's year total is a window over
    the already aggregated (year, agent) rows.
    """
    rows = _eligible(spark, data_dir).withColumn("issue_year", F.year("issue_date"))
    per_agent = rows.groupBy("issue_year", "agent_name").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("segment_pax").cast("bigint").alias("pax"),
        sum_money_null_as_zero(F.col("gross_revenue")).alias("revenue"),
    )
    year_total = F.sum("revenue").over(Window.partitionBy("issue_year"))
    return per_agent.withColumn("share", ratio(F.col("revenue"), year_total))


def top_routings_by_revenue(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` routings by gross revenue in each issue month.

    Ranking runs over (month, routing) totals, so the window only sees one
    row per routing and month.
    """
    rows = _issue_month(_eligible(spark, data_dir).where(F.col("routing").isNotNull()))
    totals = rows.groupBy("issue_year", "issue_month", "routing").agg(
        sum_money_null_as_zero(F.col("gross_revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("segments"),
    )
    order = Window.partitionBy("issue_year", "issue_month").orderBy(F.col("revenue").desc(), F.col("routing").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "issue_year", "issue_month", F.col("rank").cast("int").alias("rank"), "routing", "revenue", "segments"
    )


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and revenue per Sunday-start issue week and connection type.

    ``prev_revenue`` is the revenue of the same connection type in the
    closest earlier week that has sales of that type.
    """
    rows = _eligible(spark, data_dir).select(
        F.year("issue_date").alias("year"),
        sunday_week(F.col("issue_date")).alias("week"),
        connection_expr(F.col("routing")).alias("connection"),
        "segment_pax", "gross_revenue",
    )
    weekly = rows.groupBy("year", "week", "connection").agg(
        F.sum("segment_pax").cast("bigint").alias("pax"),
        sum_money_null_as_zero(F.col("gross_revenue")).alias("revenue"),
    )
    order = Window.partitionBy("connection").orderBy("year", "week")
    return weekly.withColumn("prev_revenue", F.lag("revenue").over(order))


def advance_purchase_profile(spark: SparkSession, data_dir: str, bands=ADVANCE_PURCHASE_BANDS) -> DataFrame:
    """Passengers per advance-purchase band, departure month and market type."""
    rows = seg.with_market_type(_eligible(spark, data_dir).where(F.col("dep_date").isNotNull()))
    ap = advance_purchase(F.col("issue_date"), F.col("dep_date"))
    band = None
    for label, low, high in bands:
        cond = ap.between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    rows = rows.select(
        F.year("dep_date").alias("dep_year"), F.month("dep_date").alias("dep_month"),
        "market_type", band.alias("ap_band"), "segment_pax",
    )
    return rows.groupBy("dep_year", "dep_month", "market_type", "ap_band").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("segment_pax").cast("bigint").alias("pax")
    )


def refunds_by_channel(spark: SparkSession, data_dir: str, since=SALES_SINCE) -> DataFrame:
    """Issued and refunded segments and refund amounts per channel and issue month."""
    rows = _issue_month(_segments(spark, data_dir).where(F.col("issue_date") >= F.lit(since)))
    is_refund = F.col("document_type") == F.lit("REFUND")
    grouped = rows.groupBy("issue_year", "issue_month", "channel").agg(
        F.count(F.when(F.col("document_type") == F.lit("TICKET"), F.lit(1))).alias("issued"),
        F.count(F.when(is_refund, F.lit(1))).alias("refunded"),
        sum_money_null_as_zero(F.when(is_refund, F.col("gross_revenue")).otherwise(F.lit(0))).alias("refund_amount"),
    )
    return grouped.withColumn("refund_ratio", ratio(F.col("refunded"), F.col("issued")))


def codeshare_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and shared segment revenue per operating carrier and issue year."""
    rows = _eligible(spark, data_dir).withColumn("issue_year", F.year("issue_date"))
    return rows.groupBy("issue_year", "operating_carrier", "codeshare_type").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("segment_pax").cast("bigint").alias("pax"),
        sum_money_null_as_zero(F.col("gross_revenue")).alias("revenue"),
        sum_money_null_as_zero(F.col("revenue_yqyr")).alias("yqyr"),
    )


def hub_reach(spark: SparkSession, data_dir: str, hub: str = HUB_AIRPORT) -> DataFrame:
    """Fewest sold segments from the hub to each reachable airport.

    The network has a directed edge for every sold segment between two
    different known airports. ``via`` is the smallest last stop before the
    airport on a shortest path (null at the hub and one hop out).
    """
    edges = _eligible(spark, data_dir).select(
        F.col("segment_origin").alias("src"), F.col("segment_dest").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return shortest_hops(edges, hub)


def ticket_totals(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  table: str = "ticket_sets") -> DataFrame:
    """Exact distinct tickets, passengers and revenue at every level from month, market and channel to the grand total.

    Publishes ``table``, from which ``ticket_levels`` gives all levels without reading the sales again.
    """
    sales = seg.with_market_type(_issue_month(_eligible(spark, data_dir)))
    sets = numbered_tickets(sales, ["issue_year", "issue_month", "market_type", "channel"])
    return ticket_levels(publish_table(sets, table, f"{output_root(spark, output_dir)}/{table}"))


def booking_pace(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Passengers and revenue sold for coming departures per market leg, against the same point a year earlier."""
    return pace_of(_eligible(spark, data_dir), as_of)


def passenger_demand_forecast(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                              horizon: int = 6) -> DataFrame:
    """Passengers per market leg expected in each of the ``horizon`` months after ``as_of``'s month."""
    return demand_forecast(booking_pace(spark, data_dir, as_of), as_of, horizon)


def segment_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       accepted: str = "accepted_segments", rejected: str = "rejected_segments") -> DataFrame:
    """Rejected sold segments and their revenue per issue month and reason.

    Publishes the accepted rows unchanged as one table and the rejected ones
    with all their ``reasons`` as another. A row with several reasons counts
    under each.
    """
    kept, refused = screen(_segments(spark, data_dir))
    root = output_root(spark, output_dir)
    publish_table(kept, accepted, f"{root}/{accepted}")
    return publish_table(refused, rejected, f"{root}/{rejected}").select(
        F.year("issue_date").alias("issue_year"), F.month("issue_date").alias("issue_month"),
        F.explode("reasons").alias("reason"), "gross_revenue",
    ).groupBy("issue_year", "issue_month", "reason").agg(
        F.count(F.lit(1)).alias("rows"), sum_money_null_as_zero(F.col("gross_revenue")).alias("revenue"))


def segment_correction(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       table: str = "reportable_segments") -> DataFrame:
    """Rejected segments whose fault has one certain remedy: corrected, with the old values.

    Publishes accepted and corrected rows together, each once, as ``table`` for reports to read.
    """
    rows = publish_table(corrected(_segments(spark, data_dir)), table, f"{output_root(spark, output_dir)}/{table}")
    return rows.where("corrected").drop("corrected")


def route_network_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each market leg per issue year, and what its tickets bring on other market legs."""
    return network_value(_eligible(spark, data_dir))


def sales_channel_alerts(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Days on which a channel sold less than half or more than twice its usual revenue of that weekday."""
    return unusual_days(_eligible(spark, data_dir).where(F.col("issue_date") <= F.lit(as_of)), as_of)
