"""Serving stores that dashboards read from."""
