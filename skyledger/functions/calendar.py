"""Calendar expressions: Sunday-start weeks, advance purchase, reporting windows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, functions as F

from skyledger.rules import ADVANCE_PURCHASE_CAP


def sunday_week(day: Column) -> Column:
    """Week of the year where weeks start on Sunday.

    Days before the year's first Sunday are week 0, so values run 0-53
    (2022-01-01 is 0, 2022-01-02 is 1, 2023-12-31 is 53). Not the ISO week.
    ``dayofweek`` counts Sunday as 1, so the shift makes each Sunday a step.
    """
    return F.floor((F.dayofyear(day) + F.lit(7) - F.dayofweek(day)) / F.lit(7)).cast("int")


def clamp_days(days: Column, low: int = 0, high: int = ADVANCE_PURCHASE_CAP) -> Column:
    """Clamp a day count to [low, high], keeping null as null."""
    return (
        F.when(days.isNull(), F.lit(None).cast("int"))
        .when(days < low, F.lit(low))
        .when(days > high, F.lit(high))
        .otherwise(days)
        .cast("int")
    )


def advance_purchase(issue: Column, dep: Column, low: int = 0, high: int = ADVANCE_PURCHASE_CAP) -> Column:
    """Days from issue to the last day of the departure month, clamped.

    Null when either date is null; nulls are never clamped to 0.
    """
    return clamp_days(F.datediff(F.last_day(dep), issue), low, high)


def advance_purchase_exact(issue: Column, dep: Column, low: int = 0, high: int = ADVANCE_PURCHASE_CAP) -> Column:
    """Days from issue to the departure date itself, clamped; null-preserving."""
    return clamp_days(F.datediff(dep, issue), low, high)


def year_start(as_of: date, years_back: int) -> date:
    """1 January of the year ``years_back`` before ``as_of``'s year."""
    return date(as_of.year - years_back, 1, 1)


def day_before(as_of: date) -> date:
    """The day before ``as_of`` (runs that end yesterday)."""
    return as_of - timedelta(days=1)


def within(day: Column, start: date | None, end: date | None) -> Column:
    """Closed date range test; an open bound is skipped. Null days fail."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return cond
