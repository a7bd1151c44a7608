"""Synthetic documents for the tests: invented languages, invented insults and edge-case texts."""

from __future__ import annotations

import random
import struct
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po he wa".split(),
    "bb": "sch ung ver ei ach tz ür ge ol öb".split(),
    "cc": "да не ко ра ми ту жи ло ве ны".split(),
}
INSULTS = ("zorblax", "quibnix", "fyxjud")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "Two WORDS",
    "12 34",
    "é😀 É ß x",
    "\0",
    "İ" * 70,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "key row copies size col node root first label score draw origin _range _part".split()


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences in an invented language."""
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )


def insert_insults(rng: random.Random, text: str) -> str:
    """Insert a few insults at random positions in ``text``."""
    words = text.split(" ")
    for _ in range(3 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each missing name in ``CONFLICTING_COLUMN_NAMES``, plus a non-groupable map column."""
    extra_columns = {
        name: F.lit("mine")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))})


def brute_force_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def spark_hash(*values: int | bool | str | None) -> int:
    """Compute Spark's ``xxhash64`` of longs, strings and booleans. A boolean hashes as the 32-bit integer 0 or 1."""
    state = 42
    for value in values:
        if isinstance(value, int):
            state = xxhash.xxh64_intdigest(
                struct.pack("<i" if isinstance(value, bool) else "<q", value), state
            )
        elif value is not None:
            state = xxhash.xxh64_intdigest(value.encode(), state)
    return state - (state >> 63 << 64)


def splitmix64(value: int) -> int:
    """Apply the SplitMix64 finaliser."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def ngram_hash(ngram: str, bits: int) -> int:
    """Compute the hash bucket of an n-gram, one character at a time."""
    state = 1
    for char in ngram:
        state = ((state ^ state >> 15) + ord(char)) * 0x9E3779B9 % 2**32
    return state >> 32 - bits


def write_corpus(
    output_dir: Path,
    documents: list[tuple],
    labels: list[tuple],
    embeddings: list[tuple] = (),
) -> str:
    """Write documents (doc_id, text, lang, source), labels (doc_id, quality, toxic) and embeddings as Parquet.

    The pages and benchmark tables are written empty.
    """
    long_type = pa.int64()
    string_type = pa.string()
    int_type = pa.int32()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [(*row, None if row[1] is None else len(row[1])) for row in documents],
        ),
        "labels": (
            {"doc_id": long_type, "quality": int_type, "toxic": int_type},
            labels,
        ),
        "embeddings": (
            {"vec_id": long_type, "embedding": pa.list_(pa.float32())},
            embeddings,
        ),
        "pages": ({"page_id": long_type, "url": string_type, "html": string_type}, []),
        "benchmark": ({"item_id": long_type, "text": string_type}, []),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
