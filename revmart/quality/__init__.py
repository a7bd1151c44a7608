"""Declarative data quality checks and the jobs that run them."""
