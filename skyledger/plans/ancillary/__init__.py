"""Ancillary fee jobs (see ``jobs``): the published fee fact, its checks and reports."""
