"""Tests comparing the BPE codec with the ``tokenizers`` library on synthetic and edge-case texts."""

import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revmart.llm.bpe import DEFAULT_VOCABULARY, SHORT_WORD_BYTES, BytePairCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, prose
from tests.query_plans import final_plan

TEXT_FRAGMENTS = [
    *" '\n\t \x1c!7½astdmé世😀",
    "  ",
    "re",
    "ve",
    "ll",
    "'S",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encode_block_matches_reference_for_each_text(codec, library, texts):
    assert codec.encode_block(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_encode_matches_reference_across_unicode_range(codec, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 29),
        *range(0xE000, sys.maxunicode, 53),
    ]
    texts = [f"x{char}'s 1{char}'t!{char} " for char in map(chr, code_points)]
    assert codec.encode_block(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@pytest.mark.parametrize("length", [SHORT_WORD_BYTES, SHORT_WORD_BYTES + 1, 50_000])
def test_encodes_long_words_with_tied_merge_ranks(codec, library, length):
    texts = [
        "a" * length,
        "=" * length,
        " " * length,
        "".join(random.Random(2).choices("aeth", k=length)),
    ]
    assert codec.encode_block(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_column_encode_decode_round_trip(evaluate, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's<|endoftext|> over",
        "again",
        "again",
        prose(random.Random(3), 50_000, "bb"),
    ]
    assert evaluate(codec.encode("text"), texts) == reference_token_ids(library, texts)
    assert evaluate(codec.decode(codec.encode("text")), texts) == [
        text or "" for text in texts
    ]
    assert evaluate(codec.encode("text"), []) == []


def test_decode_matches_reference_for_arbitrary_ids(frame, codec, library):
    rng = random.Random(4)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(60_000)]) for _ in range(9)]
        for _ in range(300)
    ]
    df = frame(
        "number int, ids array<int>",
        list(enumerate([*id_lists, [50_256], [], None, [None, -1, 64]])),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "<|endoftext|>",
        "",
        "",
        "a",
    ]
    assert [
        text for _, text in sorted(df.select("number", codec.decode("ids")).collect())
    ] == expected


def test_encodes_once_when_ids_are_both_selected_and_decoded(frame, codec):
    encoded = frame(TEXT_SCHEMA, [(1, "a")]).select(codec.encode("text").alias("ids"))
    assert (
        final_plan(encoded.select("ids", codec.decode("ids").alias("text"))).count(
            "map_batch("
        )
        == 1
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        BytePairCodec(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
