"""Checks that explain differences from other systems (see ``jobs``)."""
