"""Reports as SQL table functions, for users who only write SQL.

``register_table_functions`` makes the reports callable in a session, with the
dates they depend on as arguments::

    SELECT market, sum(cop_sales_without_taxes) FROM voucher_report(DATE '2024-06-30') GROUP BY market
    SELECT * FROM fee_check('FMAU', DATE '2022-01-01', DATE '2022-05-05')

Each call is planned as part of the query around it, so filters and column
selection reach the input files. Rules that don't depend on a date (markets,
tax rates, statuses) come from the same operators as the jobs and lie in
temporary views; the functions only add what their dates decide.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions import net_of_tax, voucher_market
from skyledger.operators import vouchers as vch
from skyledger.operators.lookups import spread_nulls
from skyledger.plans.ancillary.jobs import published_fact
from skyledger.rules import APPROVED_STATUS, DEFAULT_AS_OF, FLOWN_STATUS, REGULAR_FLIGHT, VOUCHER_SINCE
from skyledger.sources import read_table

VOUCHER_REPORT = """
CREATE OR REPLACE TEMPORARY FUNCTION voucher_report(as_of DATE)
RETURNS TABLE (
    purchase_date DATE, voucher_id BIGINT, type_d_i_voucher STRING, cuponera STRING, coupon STRING, leg_count INT,
    created_date_utc DATE, expiration DATE, redemption_date DATE, departure_date DATE, fee_code STRING,
    currency_code STRING, booking_class STRING, leg STRING, sales_channel STRING, market STRING,
    cop_sales DECIMAL(38, 4), usd_sales DECIMAL(38, 4),
    cop_sales_without_taxes DECIMAL(38, 4), usd_sales_without_taxes DECIMAL(38, 4))
COMMENT 'Each voucher with its purchase and the legs flown on it, as known on the day before as_of'
RETURN
WITH rates AS (
    SELECT * FROM voucher_report_rates WHERE factor_date < voucher_report.as_of
), legs AS (
    SELECT * FROM voucher_report_legs WHERE booking_book_date < voucher_report.as_of
), priced AS (
    SELECT p.*,
        CAST(round(if(currency_code = 'COP', fee_waiver, exchange_factor * fee_waiver), 4) AS DECIMAL(38, 4)) AS cop_sales,
        CAST(round(if(currency_code = 'USD', fee_waiver, exchange_factor * fee_waiver), 4) AS DECIMAL(38, 4)) AS usd_sales
    FROM voucher_report_purchases p
    LEFT JOIN rates ON factor_date = purchase_date AND from_currency_code = currency_code
), matched AS (
    SELECT v.*, p.* EXCEPT (record_locator), p.record_locator AS cuponera, l.* EXCEPT (record_locator)
    FROM voucher_report_vouchers v
    LEFT JOIN priced p ON p.record_locator = v.record_locator
    LEFT JOIN legs l ON l.record_locator = v.redeemed_on
)
SELECT purchase_date, voucher_id, type_d_i_voucher, cuponera, record_locator_redimido, leg_count, created_date_utc,
    expiration, redemption_date, departure_date, fee_code, currency_code, booking_class, leg, sales_channel, market,
    cop_sales, usd_sales,
    CAST(round(if(net_share > 0, net_share * CAST(sum(cop_sales) AS DECIMAL(34, 4)), 0), 4) AS DECIMAL(38, 4)),
    CAST(round(if(net_share > 0, net_share * CAST(sum(usd_sales) AS DECIMAL(34, 4)), 0), 4) AS DECIMAL(38, 4))
FROM matched
GROUP BY purchase_date, voucher_id, type_d_i_voucher, cuponera, record_locator_redimido, leg_count, created_date_utc,
    expiration, redemption_date, departure_date, fee_code, currency_code, booking_class, leg, sales_channel, market,
    cop_sales, usd_sales, net_share, fee_waiver
"""

FEE_CHECK = """
CREATE OR REPLACE TEMPORARY FUNCTION fee_check(code STRING, first_day DATE, last_day DATE)
RETURNS TABLE (departure_month INT, fee_count_leg BIGINT, ancillary_revenue_usd DECIMAL(38, 4),
    ancillary_revenue_cop DECIMAL(38, 4))
COMMENT 'Monthly totals of one fee code on flown regular flights that depart from first_day through last_day'
RETURN
SELECT month(departure_date), CAST(sum(fee_count_leg) AS BIGINT), CAST(sum(ancillary_revenue_usd) AS DECIMAL(38, 4)),
    CAST(sum(ancillary_revenue_cop) AS DECIMAL(38, 4))
FROM fee_check_fact
WHERE fee_code = fee_check.code AND departure_date BETWEEN fee_check.first_day AND fee_check.last_day
GROUP BY month(departure_date)
"""


def _inputs(spark: SparkSession, data_dir: str, as_of: date, since: date) -> dict[str, DataFrame]:
    """What the functions read, by the name of its view."""
    sales = read_table(spark, data_dir, "voucher_sales").where(F.col("payment_status") == APPROVED_STATUS)
    purchases = sales.select(
        "record_locator", F.col("booking_book_date_local").cast("date").alias("purchase_date"), "fee_code", "fee_waiver",
        "currency_code", voucher_market(F.col("fee_code")).alias("market"))
    vouchers = vch.voucher_dates(read_table(spark, data_dir, "voucher_redemptions"))
    return {
        "voucher_report_vouchers": vouchers.withColumn(
            "redeemed_on", spread_nulls(F.col("record_locator_redimido"), F.col("voucher_id"))),
        "voucher_report_purchases": purchases.withColumn(
            "net_share", net_of_tax(F.lit(1), F.col("market")).cast("decimal(3,2)")),
        "voucher_report_rates": vch.currency_pair_rates(read_table(spark, data_dir, "fx_rates"), date.max, since),
        "voucher_report_legs": vch.flown_legs(read_table(spark, data_dir, "pnr_legs"), date.max, since),
        "fee_check_fact": published_fact(spark, data_dir, as_of).where(
            (F.col("flight_status") == FLOWN_STATUS) & (F.col("flight_type_description") == REGULAR_FLIGHT)
            & (F.col("ancillary_revenue_usd") > 0)),
    }


def register_table_functions(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                             since: date = VOUCHER_SINCE) -> None:
    """Make ``voucher_report(as_of)`` and ``fee_check(code, first_day, last_day)`` callable in this session.

    ``fee_check`` reads the published fee fact; one of ``as_of`` is published
    first only if there is none. Registering again, also for another folder,
    replaces the functions.
    """
    for name, rows in _inputs(spark, data_dir, as_of, since).items():
        rows.createOrReplaceTempView(name)
    for function in (VOUCHER_REPORT, FEE_CHECK):
        spark.sql(function)
