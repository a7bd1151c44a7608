"""Row selection: deterministic training samples, and applying selections computed on narrow tables to full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by a hash of ``key``. Return all rows if they fit the limit."""
    key_hash = F.xxhash64(key)
    # Downsample to a small multiple of the limit first, so the final task stays small regardless of input size.
    downsample_factor = max(1, df.count() // (2 * max_rows))
    return (
        df.where(F.pmod(key_hash, F.lit(downsample_factor)) == 0)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``content_cols`` to distinguish documents with duplicate or null ids.

    Keys sort by ``doc_id``, with nulls last.
    """
    doc_id = F.col("doc_id")
    digest = F.xxhash64(*content_cols, *(F.isnull(column) for column in content_cols))
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id, digest.alias("digest"))


def take(docs_df: DataFrame, key: Column, selection_df: DataFrame) -> DataFrame:
    """Replicate each document by its total ``copies`` in ``selection_df`` (key, copies), keeping its columns.

    Rows with the same key are interchangeable, so an arbitrary one is kept. They are deduplicated map-side, and
    the documents are shuffled only once.
    """
    deduped_df = docs_df.select(
        key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    totals_df = (
        selection_df.where("copies > 0")
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    replicated_df = deduped_df.join(totals_df, "key").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated_df.select("row.*")
