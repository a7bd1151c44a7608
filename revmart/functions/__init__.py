"""Spark SQL expression builders. They return SQL strings so that DataFrames and catalog views can share them."""
