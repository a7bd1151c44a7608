"""Incremental jobs that update stored tables without rewriting unchanged data."""
