"""Coupon-book jobs (see ``jobs``): the flown report, its staged inputs and voucher checks."""
