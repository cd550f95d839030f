"""Airline commercial analytics on Spark.

Reusable DataFrame operators and ready-made jobs for ticket sales by route,
market and channel; ancillary fee revenue converted at daily exchange rates;
and prepaid coupon books traced from purchase to flown leg, net of tax.
"""

__version__ = "0.1.0"
