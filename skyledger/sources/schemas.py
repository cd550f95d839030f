"""Declared schemas of the input tables.

Jobs read with these schemas instead of inferring them, so a file with a
drifted type fails at read time rather than changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()
_L = T.LongType()
MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(18, 10)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOLD_SEGMENTS = _struct(
    ("issue_date", _D), ("dep_date", _D), ("document_type", _S), ("ticket_no", _S),
    ("routing", _S), ("segment_origin", _S), ("segment_origin_country", _S),
    ("segment_dest", _S), ("segment_dest_country", _S), ("channel", _S),
    ("agency_group", _S), ("agent_name", _S), ("sale_country", _S), ("sales_region", _S),
    ("sales_upto", _S), ("cabin", _S), ("coupon_status", _S), ("operating_carrier", _S),
    ("marketing_carrier", _S), ("codeshare_type", _S), ("ota_group", _S), ("rbd", _S),
    ("farebasis_code", _S), ("tour_code", _S), ("segment_pax", _L),
    ("gross_revenue", MONEY), ("revenue_yqyr", MONEY), ("commission", MONEY),
    ("discount", MONEY), ("loaded_at", _TS),
)

PNR_LEGS = _struct(
    ("record_locator", _S), ("booking_number", _L), ("passenger_id", _L), ("leg_id", _L),
    ("booking_book_date", _D), ("airline_code", _S), ("flight_number", _I), ("leg", _S),
    ("departure_date", _D), ("booking_class", _S), ("origination", _S),
    ("connecting_airport", _S), ("sales_channel", _S), ("flight_status", _S),
    ("loaded_at", _TS),
)

ANCILLARY_FEES = _struct(
    ("record_locator", _S), ("booking_number", _L), ("passenger_id", _L), ("leg_id", _L),
    ("fee_code", _S), ("fee_description", _S), ("pnr_mapping", _S), ("sales_channel", _S),
    ("fee_sales_channel", _S), ("booking_book_date", _D), ("fee_book_date", _D),
    ("flight_status", _S), ("airline_code", _S), ("flight_number", _I), ("journey", _S),
    ("market_journey", _S), ("leg", _S), ("market_leg", _S), ("departure_airport", _S),
    ("arrival_airport", _S), ("type_d_i", _S), ("type_d_i_journey", _S),
    ("departure_date", _D), ("initial_payment_description", _S),
    ("owning_carrier_code", _S), ("fee_book_agent", _S), ("currency_code", _S),
    ("fee_count_leg", _I), ("fee_count_journey", _I), ("fee", MONEY),
    ("fee_waiver", MONEY), ("ancillary_revenue", MONEY), ("loaded_at", _TS),
)

PASSENGER_LEG_DETAILS = _struct(
    ("detail_id", _L), ("record_locator", _S), ("booking_number", _L), ("passenger_id", _L),
    ("leg_id", _L), ("fare_family", _S), ("traveller_type", _S), ("loyalty_tier", _S),
    ("fees_last_year", _I), ("checkin_hours", _I),
)

VOUCHER_SALES = _struct(
    ("record_locator", _S), ("payment_status", _S), ("booking_book_date_local", _TS),
    ("fee_code", _S), ("fee_waiver", MONEY), ("currency_code", _S),
)

VOUCHER_REDEMPTIONS = _struct(
    ("voucher_id", _L), ("type_d_i_voucher", _S), ("record_locator", _S),
    ("record_locator_redimido", _S), ("leg_count", _I), ("created_date", _TS),
    ("expiration", _TS), ("redemption_date", _TS),
)

FLIGHT_TYPES = _struct(("flight_number", _I), ("flight_type_description", _S), ("carrier", _S))

SALES_CHANNELS = _struct(("sales_channel", _S), ("canal_venta", _S))

FX_RATES = _struct(
    ("factor_date", _D), ("from_currency_code", _S), ("to_currency_code", _S),
    ("exchange_factor", RATE),
)

SCHEMAS: dict[str, T.StructType] = {
    "sold_segments": SOLD_SEGMENTS,
    "pnr_legs": PNR_LEGS,
    "ancillary_fees": ANCILLARY_FEES,
    "passenger_leg_details": PASSENGER_LEG_DETAILS,
    "voucher_sales": VOUCHER_SALES,
    "voucher_redemptions": VOUCHER_REDEMPTIONS,
    "flight_types": FLIGHT_TYPES,
    "sales_channels": SALES_CHANNELS,
    "fx_rates": FX_RATES,
}
