"""Money arithmetic kept in exact decimals.

Amounts are ``decimal(19,4)`` and exchange factors ``decimal(18,10)``; their
product is an exact ``decimal(37,14)``. Results are rounded half up to four
places only once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY_OUT = "decimal(38,4)"


def as_amount(c: Column) -> Column:
    """Cast a summed amount back to ``decimal(19,4)`` so products stay exact."""
    return c.cast("decimal(19,4)")


def to_money(c: Column) -> Column:
    """Round half up to 4 places and type as ``decimal(38,4)``."""
    return F.round(c, 4).cast(MONEY_OUT)


def sum_money(c: Column) -> Column:
    """Sum of an amount; null when every value is null."""
    return F.sum(c).cast(MONEY_OUT)


def sum_money_null_as_zero(c: Column) -> Column:
    """Sum with each null counted as 0; an all-null group gives 0."""
    return F.sum(F.coalesce(c, F.lit(0))).cast(MONEY_OUT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    den = denominator.cast("double")
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(numerator.cast("double") / den)


def divide_money(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to 4 places; null on a zero or null denominator.

    The operands are narrowed first so Spark keeps 14 decimals in the
    quotient before the final rounding (a wide operand would leave only 6
    and could round twice).
    """
    quotient = F.try_divide(numerator.cast("decimal(28,4)"), denominator.cast("decimal(18,0)"))
    return to_money(quotient)
