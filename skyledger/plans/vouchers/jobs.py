"""Coupon-book jobs.

Every job takes ``(spark, data_dir)``; those that depend on the run date
take ``as_of`` (default ``skyledger.rules.DEFAULT_AS_OF``). Rates and flown
legs run from 2021-01-01 through the day before ``as_of``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions import net_of_tax as net_expr, ratio, sum_money, to_money, voucher_market as market_expr
from skyledger.operators import vouchers as vch
from skyledger.operators.cohorts import redeemed_by_age, redemption_forecast
from skyledger.operators.liability import outstanding_value
from skyledger.operators.lookups import spread_nulls
from skyledger.operators.proration import revenue_by_leg
from skyledger.rules import APPROVED_STATUS, DEFAULT_AS_OF, VOUCHER_SINCE
from skyledger.sources import output_root, publish_table, read_table

__all__ = [
    "voucher_dates", "currency_pair_rates", "voucher_market", "approved_sales", "flown_legs",
    "link_redemptions", "voucher_flown_report", "net_of_tax", "voucher_redemption_rate",
    "voucher_data_issues", "days_to_redeem", "voucher_breakage", "voucher_redemption_forecast",
    "voucher_cohort_redemption", "voucher_liability", "voucher_revenue_by_leg",
]

REPORT_TABLE = "voucher_flown_report"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def voucher_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voucher with its times cut to dates."""
    return vch.voucher_dates(_read(spark, data_dir, "voucher_redemptions"))


def currency_pair_rates(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                        since: date = VOUCHER_SINCE) -> DataFrame:
    """USD to COP and COP to USD daily rates from ``since`` through the day before ``as_of``."""
    return vch.currency_pair_rates(_read(spark, data_dir, "fx_rates"), as_of, since)


def voucher_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax market of each distinct coupon-book fee code."""
    codes = _read(spark, data_dir, "voucher_sales").select("fee_code").distinct()
    return codes.withColumn("market", market_expr(F.col("fee_code")))


def approved_sales(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                   since: date = VOUCHER_SINCE) -> DataFrame:
    """Approved coupon-book purchases with market and price in COP and USD."""
    return vch.approved_sales(_read(spark, data_dir, "voucher_sales"), currency_pair_rates(spark, data_dir, as_of, since))


def flown_legs(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, since: date = VOUCHER_SINCE) -> DataFrame:
    """Flown booking legs booked from ``since`` through the day before ``as_of``."""
    return vch.flown_legs(_read(spark, data_dir, "pnr_legs"), as_of, since)


def _linked(spark: SparkSession, data_dir: str, as_of: date, since: date = VOUCHER_SINCE) -> DataFrame:
    return vch.link_redemptions(
        voucher_dates(spark, data_dir), approved_sales(spark, data_dir, as_of, since),
        flown_legs(spark, data_dir, as_of, since),
    )


def link_redemptions(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every voucher tied to its approved purchase and each flown leg it was redeemed on."""
    return _linked(spark, data_dir, as_of).select(
        "voucher_id", "cuponera", "coupon", "purchase_date", "market", "cop_sales", "departure_date", "leg"
    )


def voucher_flown_report(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                         output_dir: str | None = None, table: str = REPORT_TABLE,
                         since: date = VOUCHER_SINCE) -> DataFrame:
    """Publish the voucher flown report as a table and return it, newest purchase first.

    Each run replaces the table's contents for new readers.
    """
    report = vch.voucher_flown_report(_linked(spark, data_dir, as_of, since))
    location = f"{output_root(spark, output_dir)}/{table}"
    return vch.newest_purchase_first(publish_table(report, table, location))


def net_of_tax(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Gross coupon-book sales and sales net of tax per market and purchase month."""
    sales = approved_sales(spark, data_dir, as_of)
    grouped = sales.groupBy(
        F.year("purchase_date").alias("purchase_year"), F.month("purchase_date").alias("purchase_month"), "market"
    ).agg(sum_money(F.col("cop_sales")).alias("cop_sales"), sum_money(F.col("usd_sales")).alias("usd_sales"))
    return grouped.withColumns({
        "net_cop": to_money(net_expr(F.col("cop_sales"), F.col("market"))),
        "net_usd": to_money(net_expr(F.col("usd_sales"), F.col("market"))),
    })


def voucher_redemption_rate(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Vouchers issued, redeemed and expired unused per creation month and tax market."""
    vouchers = vch.with_book_market(_read(spark, data_dir, "voucher_redemptions"), _read(spark, data_dir, "voucher_sales"))
    unredeemed = F.col("record_locator_redimido").isNull()
    grouped = vouchers.groupBy(
        F.year("created_date").alias("created_year"), F.month("created_date").alias("created_month"), "market"
    ).agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.count(F.when(~unredeemed, F.lit(1))).alias("redeemed"),
        F.count(F.when(unredeemed & (F.col("expiration").cast("date") < F.lit(as_of)), F.lit(1))).alias("expired"),
    )
    return grouped.withColumn("redeemed_rate", ratio(F.col("redeemed"), F.col("vouchers")))


def voucher_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vouchers with no purchase, redeemed after expiry, or redeemed on an unknown booking, per creation year."""
    vouchers = _read(spark, data_dir, "voucher_redemptions")
    sold = _read(spark, data_dir, "voucher_sales").select(F.col("record_locator").alias("_sold")).distinct()
    booked = _read(spark, data_dir, "pnr_legs").select(F.col("record_locator").alias("_booked")).distinct()
    coupon = F.col("record_locator_redimido")
    flagged = (
        vouchers.join(sold, F.col("record_locator") == F.col("_sold"), "left")
        .join(booked, spread_nulls(coupon, F.col("voucher_id")) == F.col("_booked"), "left")
    )
    return flagged.groupBy(F.year("created_date").alias("created_year")).agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.count(F.when(F.col("_sold").isNull(), F.lit(1))).alias("no_sale"),
        F.count(F.when(F.col("redemption_date") > F.col("expiration"), F.lit(1))).alias("late_redemption"),
        F.count(F.when(coupon.isNotNull() & F.col("_booked").isNull(), F.lit(1))).alias("unknown_booking"),
    )


def days_to_redeem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median and maximum days from creation to redemption per tax market.

    The median is an exact discrete percentile; Spark keeps one count per
    distinct day value per group, so a market's size does not bound memory.
    """
    vouchers = _read(spark, data_dir, "voucher_redemptions").where(F.col("redemption_date").isNotNull())
    marked = vch.with_book_market(vouchers, _read(spark, data_dir, "voucher_sales"))
    days = F.datediff(F.col("redemption_date").cast("date"), F.col("created_date").cast("date"))
    return marked.withColumn("_days", days).groupBy("market").agg(
        F.count(F.lit(1)).alias("redeemed"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _days)").cast("int").alias("median_days"),
        F.max("_days").cast("int").alias("max_days"),
    )


def voucher_breakage(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Coupon books whose every voucher expired unused, with their value, per market and purchase month.

    A book breaks when it has vouchers and none of them was redeemed before
    expiring (expiry date before ``as_of``); its approved purchases are the
    revenue kept without a flight. Vouchers reduce to one row per book before
    any join, so a book with many vouchers costs one row.
    """
    vouchers = _read(spark, data_dir, "voucher_redemptions")
    expired_unused = F.col("record_locator_redimido").isNull() & (F.col("expiration").cast("date") < F.lit(as_of))
    books = vouchers.groupBy("record_locator").agg(
        F.count(F.lit(1)).alias("_vouchers"), F.count(F.when(expired_unused, F.lit(1))).alias("_expired")
    )
    broken = books.where(F.col("_vouchers") == F.col("_expired")).select("record_locator")
    rates = currency_pair_rates(spark, data_dir, as_of).dropDuplicates(["factor_date", "from_currency_code"])
    sales = vch.approved_sales(_read(spark, data_dir, "voucher_sales"), rates).join(broken, "record_locator", "left_semi")
    return sales.groupBy(
        F.year("purchase_date").alias("purchase_year"), F.month("purchase_date").alias("purchase_month"), "market"
    ).agg(
        F.count_distinct("record_locator").alias("books"),
        F.count(F.lit(1)).alias("purchases"),
        sum_money(F.col("cop_sales")).alias("cop_sales"),
        sum_money(F.col("usd_sales")).alias("usd_sales"),
    )


def _purchased_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vouchers of books with an approved purchase, with the time of the first one as ``purchased``."""
    bought = (_read(spark, data_dir, "voucher_sales").where(F.col("payment_status") == F.lit(APPROVED_STATUS))
              .groupBy("record_locator").agg(F.min("booking_book_date_local").alias("purchased")))
    return _read(spark, data_dir, "voucher_redemptions").join(bought, "record_locator")


def voucher_redemption_forecast(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Forecast redemptions before expiry of each purchase month's coupon books, as seen on ``as_of``.

    Only vouchers of books with an approved purchase count; a book bought
    more than once belongs to its first purchase. Vouchers already expired on ``as_of`` give the redemption curve per
    validity length and age; open vouchers are projected along it (see
    ``skyledger.operators.cohorts``). Months with no open voucher are final.
    """
    vouchers = _purchased_vouchers(spark, data_dir)
    forecast = redemption_forecast(vouchers, as_of, cohort_by="purchased")
    return forecast.withColumnsRenamed({"cohort_year": "purchase_year", "cohort_month": "purchase_month"})


def voucher_cohort_redemption(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each purchase month's vouchers redeemed within each number of whole months since purchase.

    A month's curve ends at the age that all of its vouchers had reached by the
    month end ``as_of``.
    """
    return redeemed_by_age(_purchased_vouchers(spark, data_dir), as_of)


def _books(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """One row per coupon book with an approved purchase: its price in ``cop`` and ``usd`` and its ``market``."""
    return approved_sales(spark, data_dir, as_of).groupBy("record_locator").agg(
        F.max("cop_sales").alias("cop"), F.max("usd_sales").alias("usd"), F.min("market").alias("market"))


def voucher_liability(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Vouchers still owed at each month end through ``as_of`` and their share of the books' price, per tax market."""
    return outstanding_value(voucher_dates(spark, data_dir), _books(spark, data_dir, as_of), as_of)


def voucher_revenue_by_leg(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each book's price shared over its vouchers and the legs flown on them, gross and net of tax.

    Unlike the flown report's sales columns, these amounts may be summed: they add up to the books' prices exactly.
    """
    return revenue_by_leg(voucher_dates(spark, data_dir), _books(spark, data_dir, as_of), flown_legs(spark, data_dir, as_of))
