"""Pipelines that combine loading, modelling and data quality checks, chiefly the daily refresh."""
