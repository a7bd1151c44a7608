"""Utilities for processing Arrow batches in size-limited blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 17
BATCH_BYTES = 1 << 22
_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    feeds_python: bool = False,
) -> Column:
    """Apply ``func`` to blocks of sanitized text in an Arrow UDF, returning a column of ``return_type``.

    Args:
        feeds_python: Whether the column is likely to be both selected and passed to another Python UDF. If so,
            it is marked nondeterministic to prevent Spark from evaluating it twice.
    """

    @F.arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays([func(block) for block in blocks(texts, block_bytes)])
        # Python workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()
        return values

    limit_arrow_batch_size(SparkSession.active())
    return (map_batch.asNondeterministic() if feeds_python else map_batch)(
        sanitize_text(text)
    )


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``block_bytes``. An oversized text gets its own block and is never split."""
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield texts[start:end]
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer of a string or binary array and the value offsets into it."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``, split at ``offsets``. This is the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all ``columns``."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(columns[0])]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group is split, yielding each batch with its group offsets.

    One batch and one group are buffered at a time, so the caller must bound the group size.
    """
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        offsets = run_offsets(*(buffered[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield buffered.slice(0, offsets[-2]), offsets[:-1]
            buffered = buffered.slice(offsets[-2])
    if buffered:
        yield buffered, np.array([0, len(buffered)])
