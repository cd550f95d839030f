"""Business rules used as default arguments throughout the library.

Every value here is a plain constant that a caller may override by passing
another list or mapping to the operator that uses it.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

# Reporting date used when a job is run without one.
DEFAULT_AS_OF = date(2024, 6, 30)

# Segment sales: first issue date and document types that count as sales.
SALES_SINCE = date(2019, 1, 1)
SALES_DOCUMENT_TYPES = ("TICKET", "EMDS")

# Market type: the home country, and the countries whose routes are long haul.
HOME_COUNTRY = "AO"
LONG_HAUL_COUNTRIES = ("ES", "PT", "BR", "CU")

# Booking classes sold as promotional fares.
PROMO_BOOKING_CLASSES = ("I", "O", "A")

# Hub airport, and the airports served non-stop from it in both directions.
HUB_AIRPORT = "LAD"
HUB_DIRECT_AIRPORTS = (
    "ACC", "CAB", "CBT", "CPT", "DUE", "FIH", "GRU", "HAV", "JNB", "LIS",
    "LOS", "LUO", "MAD", "MPM", "MSZ", "NOV", "OPO", "PNR", "SDD", "SPP",
    "SVP", "SZA", "TMS", "UGO", "VHC", "VPE", "WDH",
)


def hub_direct_routes(hub: str = HUB_AIRPORT, airports=HUB_DIRECT_AIRPORTS) -> tuple[str, ...]:
    """Both directions between the hub and each listed airport, as 'AAA-BBB'."""
    return tuple(f"{hub}-{a}" for a in airports) + tuple(f"{a}-{hub}" for a in airports)


# Optional segment filters: coupon statuses, operating carrier and channel.
OPTIONAL_COUPON_STATUSES = ("F", "O")
OPTIONAL_OPERATING_CARRIER = "DT"
OPTIONAL_CHANNEL = "BSP"

# Ancillary reporting windows: fees from 1 January this many years back,
# booking legs from 1 January this many years back.
FEE_WINDOW_YEARS = 3
BOOKING_WINDOW_YEARS = 4
FEE_MAPPING = "Fee"
MONTHLY_CHECK_FEE_CODE = "FMAU"
MONTHLY_CHECK_START = date(2022, 1, 1)
MONTHLY_CHECK_END = date(2022, 5, 5)
REGULAR_FLIGHT = "Regular"
FLOWN_STATUS = "Y"

# Currencies of the two reporting views.
COP = "COP"
USD = "USD"

# Coupon books: first purchase date, approved payment status,
# tax market of each book type and the tax rate of each market.
VOUCHER_SINCE = date(2021, 1, 1)
APPROVED_STATUS = "Approved"
VOUCHER_MARKETS = {
    "DOMCO": ("FCDC5", "FCDC8"),
    "DOMPE": ("PPDP8", "PPDP5"),
    "INT": ("PIDP3", "PPIP5", "FCIC3", "FCIC5", "FPIC8"),
}
UNKNOWN_MARKET = "Error"
VOUCHER_TAX_RATES = {
    "DOMCO": Decimal("0.26"),
    "DOMPE": Decimal("0.39"),
    "INT": Decimal("0.54"),
}

# Advance-purchase bands of the passenger profile, as (label, low, high).
ADVANCE_PURCHASE_BANDS = (
    ("0-7", 0, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-60", 31, 60),
    ("61-90", 61, 90),
    ("91-179", 91, 179),
    ("180", 180, 180),
)
ADVANCE_PURCHASE_CAP = 180
