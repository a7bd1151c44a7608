"""Spark session setup, the shared working folder and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Tuning only: these settings do not affect results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("revmart").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch output, which must be accessible to every executor.

    This is the session's ``spark.checkpoint.dir``. It may be unset only in local mode, which falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="revmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique scratch path under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/revmart-{uuid.uuid4().hex}"
    )


def get_scratch_id(path: str) -> str | None:
    """Return the short ID of the :func:`resolve_output_folder` scratch folder containing ``path``, if any."""
    match = re.search(r"/revmart-([0-9a-f]{12})[0-9a-f]{20}(/|$)", path)
    return match and match[1]


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    after: Mapping[Item, Iterable[Item]] | None = None,
) -> dict[Item, Result]:
    """Run ``job(item)`` for all items concurrently, so that small jobs use the task slots large ones leave idle.

    ``after`` maps an item to the earlier items it depends on; it waits for them and fails if any of them fails.
    All other jobs run to completion before the first failure, if any, is raised.
    """

    def run_job(item: Item, dependencies: list[Future]) -> Result:
        for future in dependencies:
            future.result()
        return job(item)

    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        for item in items:
            dependencies = [
                futures[upstream]
                for upstream in (after or {}).get(item, ())
                if upstream in futures
            ]
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_job), item, dependencies
            )
    return {item: future.result() for item, future in futures.items()}
