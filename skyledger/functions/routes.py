"""Route and market classification of sold segments.

Routings are text like ``LAD-LIS`` or ``GRU-LAD-CPT``; every slice below is
positional on characters, so short or malformed routings give the same
partial values a report would show, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from skyledger.rules import (
    HOME_COUNTRY,
    LONG_HAUL_COUNTRIES,
    PROMO_BOOKING_CLASSES,
    hub_direct_routes,
)


def _left(c: Column, n: int) -> Column:
    return F.left(c, F.lit(n))


def _right(c: Column, n: int) -> Column:
    return F.right(c, F.lit(n))


def market_type(origin_country: Column, dest_country: Column,
                home: str = HOME_COUNTRY, long_haul=LONG_HAUL_COUNTRIES) -> Column:
    """DOMESTIC, INTERCONTINENTAL or REGIONAL from the two segment countries.

    Both at home is domestic; either one long haul is intercontinental; the
    rest, nulls included, is regional.
    """
    return (
        F.when((origin_country == home) & (dest_country == home), F.lit("DOMESTIC"))
        .when(origin_country.isin(*long_haul) | dest_country.isin(*long_haul), F.lit("INTERCONTINENTAL"))
        .otherwise(F.lit("REGIONAL"))
    )


def market_leg(origin: Column, dest: Column) -> Column:
    """Direction-free airport pair, such as LAD-LIS for either direction.

    Compares the first three characters of origin+dest with those of dest;
    a null airport gives null.
    """
    return (
        F.when(_left(F.concat(origin, dest), 3) > _left(dest, 3), F.concat(dest, F.lit("-"), origin))
        .otherwise(F.concat(origin, F.lit("-"), dest))
    )


def directional_leg(origin: Column, dest: Column) -> Column:
    """``origin-dest``; null if either airport is null."""
    return F.concat(origin, F.lit("-"), dest)


def routing_od(routing: Column) -> Column:
    """First 7 characters of the routing: its first airport pair."""
    return _left(routing, 7)


def routing_origin(routing: Column) -> Column:
    """First 3 characters of the routing."""
    return _left(routing, 3)


def routing_dest(routing: Column) -> Column:
    """Last 3 characters of the first pair: the second airport, not the last."""
    return _right(routing_od(routing), 3)


def market_journey(routing: Column) -> Column:
    """The routing's first two endpoints in code-point order, joined by a dash."""
    o, d = routing_origin(routing), routing_dest(routing)
    return F.when(o > d, F.concat(d, F.lit("-"), o)).otherwise(F.concat(o, F.lit("-"), d))


def trip_type(routing: Column) -> Column:
    """RT when the routing is longer than one pair (7 characters), else OW."""
    return F.when(F.length(routing) > 7, F.lit("RT")).otherwise(F.lit("OW"))


def pax_type(rbd: Column, promo_classes=PROMO_BOOKING_CLASSES) -> Column:
    """Promo for promotional booking classes, else Structural (null included)."""
    return F.when(rbd.isin(*promo_classes), F.lit("Promo")).otherwise(F.lit("Structural"))


def connection_type(routing: Column, direct_routes=None) -> Column:
    """Direct when the routing's first pair is a listed hub route, else Connection."""
    routes = tuple(direct_routes) if direct_routes is not None else hub_direct_routes()
    return F.when(routing_od(routing).isin(*routes), F.lit("Direct")).otherwise(F.lit("Connection"))
