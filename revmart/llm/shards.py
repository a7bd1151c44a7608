"""Write a tokenized corpus to binary shards in training order, for sequential reading."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm.batches import (
    BATCH_BYTES,
    binary_array,
    blocks,
    offsets_from_lengths,
    map_texts,
    sanitize_text,
    run_offsets,
    utf8_bytes,
    rebatch_by_group,
)
from revmart.llm.bpe import BytePairCodec
from revmart.llm.hashing import mix64
from revmart.llm.ordering import with_prefix_sums
from revmart.operators.frames import aggregate, materialize
from revmart.sources.files import Folder

END_OF_TEXT = "<|endoftext|>"

_MANIFEST_FILE = "manifest.json"
_FEISTEL_ROUNDS = 6
_CHUNK_SCHEMA = "slot long, sequence_id long, position int, doc_id long, tokens binary"
_SEQUENCE_SCHEMA = "slot long, sequence_id long, n_tokens int, doc_ids array<long>, shard int, byte_offset long, sha256 string"
_LAYOUT_COLUMNS = ("doc_id", "copy", "first_token", "n_tokens")
_INPUT_CHANGED_MESSAGE = (
    "The documents changed between the two passes. Checkpoint them first."
)


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through a permutation of 0 to ``size - 1`` determined by ``key``, without a lookup table.

    Uses a Feistel network over the next even bit length. Results of ``size`` or more are permuted again until
    they are in range (cycle walking), which takes fewer than four iterations on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    low_mask = np.uint64((1 << half_bits) - 1)
    subkeys = np.frombuffer(
        hashlib.shake_128(str(key).encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & low_mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right ^ subkey) & low_mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class TokenShards:
    """A folder of headerless shards, each with ``shard_sequences`` contiguous sequences; the last may have fewer.

    The sequence in ``slot`` starts at byte ``slot % shard_sequences * stride`` of shard
    ``slot // shard_sequences``, so a reader only needs to save its slot to resume.

    Attributes:
        dtype: The NumPy token dtype: little-endian, unsigned, and 2 bytes wide if the vocabulary fits.
        end_id: The id of the token appended to each document, also used for padding.
        index_name: The name of the subfolder that contains the ``index``.
    """

    folder: str
    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int
    index_name: str

    @classmethod
    def open(cls, folder: str) -> TokenShards:
        """Open the completed shards in ``folder``, an absolute path or a URI. Reading does not require Spark."""
        fs, path = _locate(f"{folder}/{_MANIFEST_FILE}")
        with fs.open_input_stream(path) as manifest:
            return cls(**{**json.loads(manifest.read()), "folder": folder})

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shard_count(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    def shard_path(self, shard: int) -> str:
        """Return the file path for the given shard number."""
        return f"{self.folder}/shard-{shard:07d}.bin"

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at ``first_slot``."""
        for shard in range(first_slot // self.shard_sequences, self.shard_count):
            fs, path = _locate(self.shard_path(shard))
            with fs.open_input_file(path) as file:
                file.seek(
                    min(
                        max(0, first_slot - shard * self.shard_sequences) * self.stride,
                        file.size(),
                    )
                )
                while record := file.read(self.stride):
                    yield np.frombuffer(record, self.dtype)

    def index(self, spark: SparkSession) -> DataFrame:
        """Return one row per sequence with its location, source documents and SHA-256 checksum.

        The columns are slot, sequence_id (its position before shuffling), n_tokens (excluding padding), doc_ids,
        shard, byte_offset and sha256.
        """
        return spark.read.parquet(f"{self.folder}/{self.index_name}")

    @property
    def layout_path(self) -> str:
        """The path of the ``layout`` dataset."""
        return f"{self.folder}/{self.index_name}-layout"

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return one row per document: doc_id, copy (zero-based), first_token (before shuffling) and n_tokens."""
        schema = ", ".join(f"{column} long" for column in _LAYOUT_COLUMNS)
        return (
            spark.read.schema(schema).parquet(self.layout_path).select(*_LAYOUT_COLUMNS)
        )


def write_shards(
    docs: DataFrame,
    folder: str,
    codec: BytePairCodec,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
    seed: int = 0,
) -> TokenShards:
    """Tokenize ``docs`` (doc_id, text), pack them into sequences, and write the sequences shuffled by ``key``.

    Documents are concatenated into one stream, each followed by ``END_OF_TEXT``, which also pads the final sequence.
    Duplicate rows get a copy number, and all rows are ordered by a hash of ``seed``, id, text and copy number. The
    output is therefore independent of input order and partitioning, and duplicates are spread out like any other
    documents. A document can span multiple sequences. Null or empty text produces only ``END_OF_TEXT``, and empty
    input produces no shards.

    The first pass only counts tokens and computes document offsets with a prefix sum. Tasks receive the offsets as
    one small file per partition, because a join would shuffle all the text. The second pass tokenizes again to avoid
    storing a tokenized copy, and shuffles the tokens once. Both passes must see the same rows in each partition, as
    they do when reading files or a checkpoint; otherwise the job fails.

    Each writer task handles a contiguous range of whole shards. The task count is capped at
    ``spark.sql.shuffle.partitions``, so many small shards do not create an excessive number of shuffle partitions.

    A shard is renamed to its final path only when complete, and every task attempt writes identical bytes. The
    manifest is written last, so an interrupted job is safe to rerun.

    Raises:
        FileExistsError: ``folder`` already contains completed shards.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.has(_MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds token shards")
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    texts = texts.withColumn("checksum", F.xxhash64("doc_id", "text"))
    lengths = map_texts(
        "text",
        lambda block: codec.encode_block(block).value_lengths(),
        "int",
        BATCH_BYTES,
    )
    token_counts = texts.withColumns(
        {"part": F.spark_partition_id(), "n_tokens": lengths.cast("long") + 1}
    )
    token_counts = materialize(token_counts.drop("text"))
    total_tokens = _total_tokens(token_counts)

    shards = TokenShards(
        folder=target.uri(),
        sequences=-(-total_tokens // sequence_length),
        sequence_length=sequence_length,
        shard_sequences=shard_sequences,
        dtype="<u2" if codec.size <= 2**16 else "<u4",
        end_id=codec.special_ids[END_OF_TEXT],
        key=key,
        index_name=f"index-{uuid.uuid4().hex}",
    )
    _assign_token_offsets(token_counts, seed).repartition("part").write.partitionBy(
        "part"
    ).parquet(shards.layout_path)

    chunks = texts.sortWithinPartitions("checksum").mapInArrow(
        partial(_tokenize_and_chunk, codec=codec, shards=shards), _CHUNK_SCHEMA
    )
    shard_count = max(1, shards.shard_count)
    writer_count = min(shard_count, int(spark.conf.get("spark.sql.shuffle.partitions")))
    writer_id = F.expr(
        f"int(slot div {shard_sequences} * {writer_count} div {shard_count})"
    )
    sorted_chunks = chunks.repartitionById(
        writer_count, writer_id
    ).sortWithinPartitions("slot", "position")
    index = sorted_chunks.mapInArrow(
        lambda batches: _write(_assemble_sequences(batches, shards), shards),
        _SEQUENCE_SCHEMA,
    )
    index.write.parquet(target.uri(shards.index_name))
    if _total_tokens(shards.index(spark)) != total_tokens:
        raise RuntimeError(_INPUT_CHANGED_MESSAGE)
    target.create_text(_MANIFEST_FILE, json.dumps(asdict(shards)))
    return shards


def _total_tokens(df: DataFrame) -> int:
    return df.agg(F.sum("n_tokens")).first()[0] or 0


def _assign_token_offsets(token_counts: DataFrame, seed: int) -> DataFrame:
    """Assign each row a copy number among its duplicates and the stream offset of its first token.

    Duplicates are interchangeable, so they can be numbered in any order. They are pre-aggregated per partition,
    so no window or array grows with the total size of a duplicate group.
    """
    copy_counts = aggregate(
        token_counts, ["doc_id", "checksum", "n_tokens", "part"], copies="count(*)"
    )
    running_counts = copy_counts.selectExpr(
        "*", "sum(copies) OVER (PARTITION BY doc_id, checksum ORDER BY part) AS so_far"
    )
    numbered = running_counts.repartition("checksum", "part").selectExpr(
        "* EXCEPT (copies, so_far)",
        "explode(sequence(so_far - copies, so_far - 1)) AS copy",
    )
    with_sort_key = numbered.withColumn(
        "draw", F.xxhash64(F.lit(seed).cast("long"), "checksum", "copy")
    )
    with_offsets = with_prefix_sums(
        with_sort_key,
        ["draw", "doc_id", "checksum", "copy"],
        first_token=F.col("n_tokens"),
    )
    return with_offsets.select(*_LAYOUT_COLUMNS, "checksum", "part")


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec, shards: TokenShards
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition, already sorted by checksum, and split each document at sequence boundaries."""
    layout, seq_len = None, shards.sequence_length
    for batch in batches:
        layout = _read_partition_layout(shards) if layout is None else layout
        if not np.array_equal(layout["checksum"][: len(batch)], batch["checksum"]):
            raise RuntimeError(_INPUT_CHANGED_MESSAGE)
        for texts in blocks(batch["text"], BATCH_BYTES):
            block_layout = layout[: len(texts)]
            layout = layout[len(texts) :]
            encoded = codec.encode_block(texts)
            tokens = np.insert(
                encoded.values.to_numpy().astype(shards.dtype),
                encoded.offsets[1:],
                shards.end_id,
            )

            starts = block_layout["first_token"].to_numpy()
            ends = starts + block_layout["n_tokens"].to_numpy()
            chunk_counts = (ends - 1) // seq_len - starts // seq_len + 1
            doc_idx = np.repeat(np.arange(len(texts)), chunk_counts)
            seq_ids = (
                starts[doc_idx] // seq_len
                + np.arange(len(doc_idx))
                - offsets_from_lengths(chunk_counts)[doc_idx]
            )
            chunk_starts = np.maximum(starts[doc_idx], seq_ids * seq_len)
            chunk_ends = np.minimum(ends[doc_idx], (seq_ids + 1) * seq_len)
            chunks = {
                "slot": permute(seq_ids, shards.sequences, shards.key),
                "sequence_id": seq_ids,
                "position": (chunk_starts % seq_len).astype(np.int32),
                "doc_id": block_layout["doc_id"].take(doc_idx).combine_chunks(),
                "tokens": binary_array(
                    tokens,
                    offsets_from_lengths(chunk_ends - chunk_starts) * tokens.itemsize,
                ),
            }
            yield pa.record_batch(chunks)


def _read_partition_layout(shards: TokenShards) -> pa.Table:
    fs, path = _locate(shards.layout_path)
    try:
        return pq.read_table(
            f"{path}/part={TaskContext.get().partitionId()}", filesystem=fs
        ).sort_by("checksum")
    except FileNotFoundError as error:
        raise RuntimeError(_INPUT_CHANGED_MESSAGE) from error


def _assemble_sequences(
    batches: Iterator[pa.RecordBatch], shards: TokenShards
) -> Iterator[pa.RecordBatch]:
    """Concatenate chunks into padded sequences. The input must be sorted by slot and position."""
    for chunks, group_offsets in rebatch_by_group(batches, ["slot"]):
        data, chunk_offsets = utf8_bytes(chunks["tokens"])
        tokens = data.view(shards.dtype)
        token_offsets = chunk_offsets[group_offsets] // tokens.itemsize
        pad_positions = np.repeat(
            token_offsets[1:], shards.sequence_length - np.diff(token_offsets)
        )
        slots = chunks["slot"].to_numpy()[group_offsets[:-1]]
        sequences = {
            "slot": slots,
            "sequence_id": chunks["sequence_id"].take(group_offsets[:-1]),
            "n_tokens": np.diff(token_offsets).astype(np.int32),
            "doc_ids": pa.ListArray.from_arrays(group_offsets, chunks["doc_id"]),
            "shard": (slots // shards.shard_sequences).astype(np.int32),
            "byte_offset": slots % shards.shard_sequences * shards.stride,
            "tokens": binary_array(
                np.insert(tokens, pad_positions, shards.end_id),
                np.arange(len(group_offsets)) * shards.stride,
            ),
        }
        yield pa.record_batch(sequences)


def _write(
    batches: Iterator[pa.RecordBatch], shards: TokenShards
) -> Iterator[pa.RecordBatch]:
    """Write sorted sequences to shard files and yield their rows with the tokens replaced by a SHA-256 digest."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy()))
    )
    for shard, shard_batches in groupby(
        slices, lambda batch_slice: batch_slice["shard"][0].as_py()
    ):
        fs, path = _locate(shards.shard_path(shard))
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}.draft"
        fs.create_dir(parent)
        with fs.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as file:
            for batch in shard_batches:
                records = batch["tokens"].to_pylist()
                file.writelines(records)
                digests = pa.array(
                    [hashlib.sha256(record).hexdigest() for record in records]
                )
                yield batch.drop_columns("tokens").append_column("sha256", digests)
        fs.move(temp_path, path)


def _locate(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a location to a filesystem and path. Hadoop URIs are unescaped, so percent-encode them for Arrow."""
    return pyarrow.fs.FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe=":/@")
    )
