"""Streaming file source and base class for micro-batch jobs.

Late or duplicate rows can arrive after any delay, so no watermark could safely evict state. The jobs therefore
keep their state in partitioned tables rather than an unbounded state store, and each micro-batch reads only
the partitions that its rows belong to.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revmart.marts.staging import stage
from revmart.sources.raw import INPUT_SCHEMAS


def read_deliveries(
    spark: SparkSession, raw_table: str, source_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` and apply the staging transformations."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[raw_table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return stage(raw_table, reader.parquet(source_dir))


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables stored under ``path``.

    On restart, Spark replays the unfinished batch with the same ID and rows. ``apply_batch`` must be
    idempotent, even if the previous attempt only partially completed.

    Attributes:
        source: The raw table that the job consumes.
    """

    source: ClassVar[str]

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of staged rows to the job's tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` (e.g. ``"5 minutes"``), or else stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(self.apply_batch).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run."""
        self.start(stream_df).awaitTermination()
