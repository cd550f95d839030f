"""DataFrame operators: segments, ancillary fees, coupon books, lookups, graphs and trips."""
