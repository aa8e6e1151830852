"""Analytical jobs beyond the dashboard: identity resolution, text
similarity, models and forecasts, all on Spark."""
