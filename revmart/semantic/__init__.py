"""Semantic layer: named metrics and dimensions over the star schema, with row-level security."""
