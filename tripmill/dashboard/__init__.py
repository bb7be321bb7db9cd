"""Metrics and map data for the dashboard."""
