"""Sold-segment jobs (see ``jobs``): the sales report, its variants and the reports built on it."""
