"""Coupon-book operators: purchases, redemptions, flown legs and net sales.

A voucher is tied to its purchase through the book's locator and to flown
legs through the locator of the booking it was redeemed on. Both joins are
one-to-many and every match multiplies rows; the report keeps that
multiplication, so its sales columns repeat the book price per voucher and
leg and must not be summed into revenue.

Unused vouchers have no redeemed locator. Their null keys never match, but
a plain shuffle would still send all of them to one partition, so the leg
join gives null keys texts of their own (``spread_nulls``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, functions as F

from skyledger.functions import day_before, net_of_tax, sum_money, to_money, voucher_market, within
from skyledger.operators.lookups import spread_nulls
from skyledger.rules import APPROVED_STATUS, COP, FLOWN_STATUS, USD, VOUCHER_SINCE

DEFAULT_PAIRS = ((USD, COP), (COP, USD))

REPORT_DIMENSIONS = [
    "purchase_date", "voucher_id", "type_d_i_voucher", "cuponera", "coupon", "leg_count",
    "created_date_utc", "expiration", "redemption_date", "departure_date", "fee_code",
    "currency_code", "booking_class", "leg", "sales_channel", "market", "cop_sales", "usd_sales",
]


def voucher_dates(redemptions: DataFrame) -> DataFrame:
    """Vouchers with creation, expiry and redemption times cut to calendar dates (no zone shift)."""
    return redemptions.select(
        "voucher_id", "type_d_i_voucher", "record_locator_redimido", "record_locator", "leg_count",
        F.col("created_date").cast("date").alias("created_date_utc"),
        F.col("expiration").cast("date").alias("expiration"),
        F.col("redemption_date").cast("date").alias("redemption_date"),
    )


def currency_pair_rates(fx: DataFrame, as_of: date, since: date = VOUCHER_SINCE, pairs=DEFAULT_PAIRS) -> DataFrame:
    """Daily rates of the given currency pairs from ``since`` through the day before ``as_of``."""
    pair_cond = None
    for src, dst in pairs:
        cond = (F.col("from_currency_code") == F.lit(src)) & (F.col("to_currency_code") == F.lit(dst))
        pair_cond = cond if pair_cond is None else pair_cond | cond
    return fx.where(within(F.col("factor_date"), since, day_before(as_of)) & pair_cond)


def approved_sales(sales: DataFrame, pair_rates: DataFrame, status: str = APPROVED_STATUS) -> DataFrame:
    """Approved purchases with purchase date, tax market and the price in COP and USD.

    The price stays as it is in its own currency and is multiplied by the
    purchase day's rate otherwise; a missing rate or a third currency gives
    null. Each matching rate row gives a row. Amounts are rounded half up to
    4 places.
    """
    rates = (pair_rates.select(
            F.col("factor_date").alias("_rate_date"), F.col("from_currency_code").alias("_rate_from"),
            F.col("exchange_factor").alias("_factor"),
        ))
    approved = sales.where(F.col("payment_status") == F.lit(status)).withColumn(
        "purchase_date", F.col("booking_book_date_local").cast("date")
    )
    cond = (F.col("purchase_date") == F.col("_rate_date")) & (F.col("currency_code") == F.col("_rate_from"))
    joined = approved.join(rates, cond, "left")
    price, factor, currency = F.col("fee_waiver"), F.col("_factor"), F.col("currency_code")
    return joined.select(
        "record_locator", "payment_status", "purchase_date", "fee_code", "fee_waiver", "currency_code",
        to_money(F.when(currency == F.lit(COP), price).otherwise(factor * price)).alias("cop_sales"),
        to_money(F.when(currency == F.lit(USD), price).otherwise(factor * price)).alias("usd_sales"),
        voucher_market(F.col("fee_code")).alias("market"),
    )


def flown_legs(pnr: DataFrame, as_of: date, since: date = VOUCHER_SINCE, status: str = FLOWN_STATUS) -> DataFrame:
    """Flown booking legs booked from ``since`` through the day before ``as_of``; repeats kept."""
    kept = pnr.where(
        (F.col("flight_status") == F.lit(status)) & within(F.col("booking_book_date"), since, day_before(as_of))
    )
    return kept.select("record_locator", "booking_book_date", "departure_date", "booking_class", "leg", "sales_channel")


def link_redemptions(vouchers: DataFrame, approved: DataFrame, flown: DataFrame) -> DataFrame:
    """Every voucher with each approved purchase of its book and each flown leg it was redeemed on.

    ``vouchers`` comes from ``voucher_dates``. A voucher with s purchase
    matches and f leg matches yields max(s, 1) x max(f, 1) rows; purchases
    with no voucher never appear. ``cuponera`` is the purchase's locator and
    ``coupon`` the redeemed booking's.
    """
    sale = approved.select(
        F.col("record_locator").alias("cuponera"), "purchase_date", "fee_code", "fee_waiver",
        "currency_code", "cop_sales", "usd_sales", "market",
    )
    legs = flown.select(
        F.col("record_locator").alias("_flown_locator"),
        "departure_date", "booking_class", "leg", "sales_channel",
    )
    with_sale = vouchers.join(sale, vouchers["record_locator"] == sale["cuponera"], "left")
    coupon = spread_nulls(F.col("record_locator_redimido"), F.col("voucher_id"))
    linked = with_sale.join(legs, coupon == F.col("_flown_locator"), "left").drop("_flown_locator")
    return linked.withColumnRenamed("record_locator_redimido", "coupon")


def voucher_flown_report(linked: DataFrame) -> DataFrame:
    """Vouchers with purchase and flown legs, gross sales and sales net of tax.

    Groups on the 18 dimensions plus the book price; net = (1 - tax rate) x
    summed sales, 0 for an unknown or missing market, rounded half up to 4
    places. With n joined rows, net is n times the single-row value.
    """
    grouped = linked.groupBy(*REPORT_DIMENSIONS, "fee_waiver").agg(
        sum_money(F.col("cop_sales")).alias("_cop_total"),
        sum_money(F.col("usd_sales")).alias("_usd_total"),
    )
    return grouped.select(
        *REPORT_DIMENSIONS,
        to_money(net_of_tax(F.col("_cop_total"), F.col("market"))).alias("cop_sales_without_taxes"),
        to_money(net_of_tax(F.col("_usd_total"), F.col("market"))).alias("usd_sales_without_taxes"),
    )


def newest_purchase_first(report: DataFrame) -> DataFrame:
    """Report rows by purchase date, then departure date, both newest first (nulls last)."""
    return report.orderBy(F.col("purchase_date").desc_nulls_last(), F.col("departure_date").desc_nulls_last())


def book_market(sales: DataFrame, status: str = APPROVED_STATUS) -> DataFrame:
    """Tax market per purchase locator from its approved purchases (smallest name if several)."""
    approved = sales.where(F.col("payment_status") == F.lit(status))
    return approved.groupBy("record_locator").agg(F.min(voucher_market(F.col("fee_code"))).alias("market"))


def with_book_market(vouchers: DataFrame, sales: DataFrame, none: str = "none") -> DataFrame:
    """Vouchers with their book's tax market; ``none`` when the book has no approved purchase."""
    markets = book_market(sales)
    joined = vouchers.join(markets, "record_locator", "left")
    return joined.withColumn("market", F.coalesce(F.col("market"), F.lit(none)))
