import hashlib
import random
import struct
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from revmart.llm.bpe import BytePairCodec
from revmart.llm.shards import END_OF_TEXT, TokenShards, permute, write_shards
from revmart.sources.files import Folder
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    prose,
    spark_hash,
    splitmix64,
    with_conflicting_columns,
)
from tests.stops import SimulatedCrash

LENGTH, PER_SHARD = 32, 300

_rng = random.Random(1)
DOCS = list(
    enumerate(
        [
            *(prose(_rng, _rng.randrange(40)) for _ in range(200)),
            *EDGE_CASE_TEXTS,
            prose(_rng, 5000),
        ]
    )
)
DOCS += [(None, "no id"), DOCS[7]]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec()


@pytest.fixture
def write(frame, codec, many_tasks):
    def run(output_dir, rows=DOCS, key=0, per_shard=PER_SHARD):
        docs = with_conflicting_columns(
            frame(TEXT_SCHEMA, rows).repartition(3, "doc_id")
        )
        return write_shards(docs, str(output_dir), codec, LENGTH, per_shard, key)

    return run


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, key=5)) == list(range(size))


def test_permute_is_elementwise_and_depends_on_key():
    indices = np.arange(5000)
    slots = permute(indices, 5000, key=1)
    assert permute(indices[::7], 5000, key=1).tolist() == slots[::7].tolist()
    other_orders = [indices, np.roll(slots, 1), permute(indices, 5000, key=2)]
    assert np.abs(np.corrcoef(slots, other_orders)[0, 1:]).max() < 0.05
    assert 0 <= permute(np.array([10**12]), 10**13, key=1)[0] < 10**13


def test_shards_contain_complete_documents_at_indexed_offsets(
    spark, write, codec, tmp_path
):
    output_dir = tmp_path / "token shards"
    shards = write(output_dir)
    index = shards.index(spark).orderBy("sequence_id").collect()
    shard_bytes = [file.read_bytes() for file in sorted(output_dir.glob("*.bin"))]
    assert sorted(row.slot for row in index) == list(range(shards.sequences))
    assert {len(data) for data in shard_bytes[:-1]} == {PER_SHARD * LENGTH * 2}

    documents, tokens = [], []
    for row in index:
        assert (row.shard, row.byte_offset) == (
            row.slot // PER_SHARD,
            row.slot % PER_SHARD * shards.stride,
        )
        record = shard_bytes[row.shard][row.byte_offset :][: shards.stride]
        assert hashlib.sha256(record).hexdigest() == row.sha256
        sequence = np.frombuffer(record, "<u2").tolist()
        doc_ids = list(row.doc_ids)
        assert set(sequence[row.n_tokens :]) <= {shards.end_id}
        for token in sequence[: row.n_tokens]:
            tokens.append(token)
            if token == shards.end_id:
                documents.append((doc_ids.pop(0), *tokens[:-1]))
                tokens = []
        assert len(doc_ids) == bool(tokens)
    encoded = codec.encode_block(pa.array([text or "" for _, text in DOCS])).to_pylist()
    assert Counter(documents) == Counter(
        (doc_id, *ids) for (doc_id, _), ids in zip(DOCS, encoded)
    )

    reader = TokenShards.open(str(output_dir))
    for slot in (
        0,
        1,
        PER_SHARD,
        PER_SHARD + 17,
        shards.sequences,
        shards.sequences + 1,
    ):
        assert (
            b"".join(map(bytes, reader.read(slot)))
            == b"".join(shard_bytes)[slot * shards.stride :]
        )


def reference_shuffle_index(index, size, key):
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    while True:
        left, right = divmod(index, 2**half_bits)
        for subkey in struct.unpack(
            "<6Q", hashlib.shake_128(str(key).encode()).digest(48)
        ):
            left, right = right, left ^ splitmix64(right ^ subkey) % 2**half_bits
        if (index := left * 2**half_bits + right) < size:
            return index


@pytest.mark.usefixtures("many_tasks")
def test_output_matches_reference_packer_for_any_partitioning(
    spark, frame, codec, tmp_path
):
    rows = DOCS + DOCS[:50] * 2 + [DOCS[0]] * 150
    stream = []
    layout = []
    row_counts = Counter((doc_id, text or "") for doc_id, text in rows)
    keyed_rows = [
        (spark_hash(9, spark_hash(*row), copy), row, copy)
        for row in row_counts
        for copy in range(row_counts[row])
    ]
    for _, (doc_id, text), copy in sorted(keyed_rows):
        tokens = [
            *codec.encode_block(pa.array([text]))[0].as_py(),
            codec.special_ids[END_OF_TEXT],
        ]
        layout.append((doc_id, copy, len(stream), len(tokens)))
        stream += tokens
    sequences = np.reshape(stream + stream[-1:] * (-len(stream) % LENGTH), (-1, LENGTH))
    shuffled_sequences = sequences[
        np.argsort(
            [
                reference_shuffle_index(n, len(sequences), 5)
                for n in range(len(sequences))
            ]
        )
    ]

    docs = frame(TEXT_SCHEMA, rows)
    for i, partitioned_df in enumerate(
        [docs.coalesce(1), docs.repartition(2, "text"), docs.repartition(7)]
    ):
        shards = write_shards(
            partitioned_df,
            str(tmp_path / str(i)),
            codec,
            LENGTH,
            PER_SHARD,
            key=5,
            seed=9,
        )
        assert np.array_equal(list(shards.read()), shuffled_sequences)
        assert_rows(shards.layout(spark), layout)


def test_duplicates_share_a_sequence_at_most_at_chance_rate(spark, write, tmp_path):
    index = write(
        tmp_path, [(doc_id, "one two three") for doc_id in range(1000)] * 3
    ).index(spark)
    # Each of the 3,000 duplicate pairs falls in the same 8-document sequence with probability 7/2,999.
    assert index.count() == 3000 / 8
    assert index.where("size(array_distinct(doc_ids)) < 8").count() <= 7 + 3 * 7**0.5


def test_each_task_writes_contiguous_range_of_complete_shards(spark, write, tmp_path):
    small_shards = write(tmp_path / "small", per_shard=7)
    sizes = [file.stat().st_size for file in sorted(tmp_path.glob("small/*.bin"))]
    assert len(sizes) == small_shards.shard_count > 50 and set(sizes[:-1]) == {
        7 * small_shards.stride
    }
    assert list(map(bytes, small_shards.read())) == list(
        map(bytes, write(tmp_path / "large").read())
    )

    shards_by_task = (
        small_shards.index(spark)
        .groupBy("_metadata.file_name")
        .agg(F.array_sort(F.collect_set("shard")))
    )
    shard_ranges = sorted(shards for _, shards in shards_by_task.collect())
    assert len(shard_ranges) == 4
    assert [shard for shard_range in shard_ranges for shard in shard_range] == list(
        range(small_shards.shard_count)
    )


def test_failed_write_can_be_retried_but_completed_write_cannot(write, tmp_path):
    with mock.patch.object(
        Folder, "create_text", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        write(tmp_path / "first")
    uncommitted_bytes = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("first/*.bin"))
    )
    with pytest.raises(FileNotFoundError):
        TokenShards.open(str(tmp_path / "first"))

    retried = list(map(bytes, write(tmp_path / "first", DOCS[::-1]).read()))
    assert b"".join(retried) == uncommitted_bytes
    with pytest.raises(FileExistsError):
        write(tmp_path / "first")
    rekeyed = list(map(bytes, write(tmp_path / "second", key=1).read()))
    assert rekeyed != retried and sorted(rekeyed) == sorted(retried)


def test_fails_when_documents_change_between_passes(spark, codec, tmp_path):
    nondeterministic_df = spark.range(0, 5, 1, 1).select(
        F.col("id").alias("doc_id"), F.now().cast("string").alias("text")
    )
    with pytest.raises(PySparkException, match="changed between the two passes"):
        write_shards(nondeterministic_df, str(tmp_path), codec)


def test_empty_input_writes_no_shards(spark, write, tmp_path):
    shards = write(tmp_path, [])
    assert (
        list(shards.read()),
        shards.index(spark).count(),
        shards.layout(spark).count(),
    ) == ([], 0, 0)
