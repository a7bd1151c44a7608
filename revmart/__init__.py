"""Dimensional revenue analytics on Spark: from raw billing exports to a governed star schema."""

__version__ = "0.1.0"
