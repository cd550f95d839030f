"""Column expressions: calendar, routes and markets, money, coupon books."""

from skyledger.functions.calendar import (
    advance_purchase,
    advance_purchase_exact,
    clamp_days,
    day_before,
    sunday_week,
    within,
    year_start,
)
from skyledger.functions.money import (
    as_amount,
    divide_money,
    ratio,
    sum_money,
    sum_money_null_as_zero,
    to_money,
)
from skyledger.functions.routes import (
    connection_type,
    directional_leg,
    market_journey,
    market_leg,
    market_type,
    pax_type,
    routing_dest,
    routing_od,
    routing_origin,
    trip_type,
)
from skyledger.functions.vouchers import net_of_tax, voucher_market

__all__ = [
    "advance_purchase", "advance_purchase_exact", "clamp_days", "day_before",
    "sunday_week", "within", "year_start", "as_amount", "divide_money", "ratio", "sum_money",
    "sum_money_null_as_zero", "to_money", "connection_type", "directional_leg",
    "market_journey", "market_leg", "market_type", "pax_type", "routing_dest",
    "routing_od", "routing_origin", "trip_type", "net_of_tax", "voucher_market",
]
