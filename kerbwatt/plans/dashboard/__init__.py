"""Totals, ratios, rankings and trends for the dashboard."""
