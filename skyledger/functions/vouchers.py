"""Coupon-book classification: tax market and net-of-tax factor."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from skyledger.rules import UNKNOWN_MARKET, VOUCHER_MARKETS, VOUCHER_TAX_RATES


def voucher_market(fee_code: Column, markets=None, unknown: str = UNKNOWN_MARKET) -> Column:
    """Tax market of a coupon-book fee code; unknown codes and null give ``unknown``."""
    mapping = markets if markets is not None else VOUCHER_MARKETS
    expr = None
    for market, codes in mapping.items():
        cond = fee_code.isin(*codes)
        expr = F.when(cond, F.lit(market)) if expr is None else expr.when(cond, F.lit(market))
    return expr.otherwise(F.lit(unknown))


def net_of_tax(amount: Column, market: Column, rates=None) -> Column:
    """``(1 - rate) x amount`` for a known market; 0 for any other or null market.

    Net is the gross times one minus the rate, not the gross divided by one
    plus the rate. A known market with a null amount stays null.
    """
    tax = rates if rates is not None else VOUCHER_TAX_RATES
    expr = None
    for name, rate in tax.items():
        value = F.lit(Decimal(1) - Decimal(rate)) * amount
        cond = market == F.lit(name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(0))
