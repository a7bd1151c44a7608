"""Shared forecasting helpers for monthly window specs and model persistence."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from revmart.sources.versions import VersionedFolder


def month_window_spec(keys: str, start: int, end: int) -> str:
    """Build a SQL window spec per key over month offsets ``start`` to ``end``; negative offsets look back."""
    return f"(PARTITION BY {keys} ORDER BY month_no RANGE BETWEEN {_frame_bound(start)} AND {_frame_bound(end)})"


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Publish ``model`` as the current version at ``path`` without affecting jobs loading the previous version."""
    versions = VersionedFolder(spark, path)
    subfolder = versions.new_subfolder()
    model.save(f"{versions.path}/{subfolder}")
    versions.publish({"subfolder": subfolder})


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the current model version from ``path``."""
    versions = VersionedFolder(spark, path)
    return PipelineModel.load(f"{versions.path}/{versions.manifest['subfolder']}")


def _frame_bound(offset: int) -> str:
    return (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        if offset
        else "CURRENT ROW"
    )
