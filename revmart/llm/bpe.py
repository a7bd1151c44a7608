"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from revmart.llm.batches import (
    BATCH_BYTES,
    binary_array,
    blocks,
    offsets_from_lengths,
    map_texts,
    utf8_bytes,
)
from revmart.llm.characters import SPACE_CODE_POINT, SPACE, byte_categories

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SHORT_WORD_BYTES = 96

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that map to themselves in a vocabulary file. The rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NO_MERGE = np.iinfo(np.uint32).max


class BytePairCodec:
    """Encodes text to token ids and back, matching the ``tokenizers`` library for the same file.

    No tokens are added, and there is no truncation or padding. Special tokens in the text are encoded as their ids.
    Null or empty text produces no tokens, and there is no length limit.

    Args:
        path: A byte-level BPE file in ``tokenizers`` format. Defaults to ``DEFAULT_VOCABULARY`` in the directory
            given by the ``TOKENIZER_DIR`` environment variable. Executors do not need the file.

    Attributes:
        size: The vocabulary size, equal to the highest token id plus one.
        special_ids: A mapping from special token text to token id.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without further processing"
            )
        vocabulary = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = max([*vocabulary.values(), *self.special_ids.values()]) + 1

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable)}
        token_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        token_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._spellings = pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(self.size + 1)]
        )

        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._byte_pair_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )
        special_patterns = (
            re.escape(token.encode())
            for token in sorted(self.special_ids, key=len, reverse=True)
        )
        self._special = re.compile(b"|".join(special_patterns) or rb"(?!)")

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as an array of integer token ids."""
        return map_texts(
            text, self.encode_block, "array<int>", BATCH_BYTES, feeds_python=True
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to text. Null becomes empty, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            lookup_ids = np.where(
                (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.size
            )
            data, token_offsets = utf8_bytes(self._spellings.take(lookup_ids))
            return binary_array(
                data,
                token_offsets[
                    offsets_from_lengths(
                        id_lists.value_lengths().fill_null(0).to_numpy()
                    )
                ],
            )

        return F.make_valid_utf8(decode_batch(ids).cast("string"))

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of texts within a task, running the BPE merges once per distinct word."""
        data, text_offsets = utf8_bytes(texts)
        start_masks = [self._word_starts(*utf8_bytes(block)) for block in blocks(texts)]
        word_offsets = np.flatnonzero(np.concatenate([*start_masks, [True]]))
        words = binary_array(data, word_offsets).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets.searchsorted(text_offsets)), tokens.values
        )

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenize ``data``, returning a mask of the bytes that start a word. Merges never cross words.

        A word is a special token, a contraction, a run of letters, numbers or symbols with any leading space,
        or a run of whitespace. The last character of a whitespace run is split off if more text follows.
        """
        special_spans = [
            match.span()
            for span in pairwise(text_offsets)
            for match in self._special.finditer(data, *span)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = True
        is_hard_boundary[np.array(special_spans, int)] = True

        categories = byte_categories(data)
        category_changes = categories[1:] != categories[:-1]
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= category_changes & (data[:-1] != SPACE_CODE_POINT)
        last_spaces = np.flatnonzero(
            category_changes & (categories[:-1] == SPACE) & ~is_hard_boundary[1:-1]
        )
        while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation_byte
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(contraction)] = True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return is_start[:-1]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        lengths = np.diff(offsets)
        # A word never has more tokens than bytes, so its tokens can be written at its byte offset and compacted later.
        ids = np.full(len(data), -1, np.int32)
        counts = np.zeros(len(words), int)

        def write_tokens(word_indices: np.ndarray, tokens: np.ndarray) -> None:
            ids[offsets[word_indices, None] + np.arange(tokens.shape[-1])] = tokens
            counts[word_indices] = tokens.shape[-1]

        for token, token_id in self.special_ids.items():
            if (word_index := pc.index(words, token.encode()).as_py()) >= 0:
                write_tokens(word_index, np.array([token_id]))
                lengths[word_index] = 0
        for word_index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            write_tokens(
                word_index,
                self._merge_long_word(
                    data[offsets[word_index] : offsets[word_index + 1]]
                ),
            )
            lengths[word_index] = 0
        for word_indices, tokens in self._merge_short_words(data, offsets, lengths):
            write_tokens(word_indices, tokens)
        return pa.ListArray.from_arrays(offsets_from_lengths(counts), ids[ids >= 0])

    def _merge_short_words(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized BPE merges over many words, yielding finished ones as (word indices, token rows).

        Each word has a row of tokens, terminated by a sentinel that never merges, and a row with the merge rank of
        each token and its successor. Each iteration merges the lowest-ranked pair in every row and recomputes the
        two adjacent ranks. Rows shrink by one per iteration, so a word is added when the width equals its length.
        """
        max_length = lengths.max(initial=0)
        word_indices = np.empty(0, int)
        tokens = np.empty((0, max_length + 1), np.int32)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens, new_ranks = self._unmerged(
                data[offsets[new_indices, None] + np.arange(width)]
            )
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate([ranks, new_ranks])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_indices)), pos]
            can_merge = min_ranks != _NO_MERGE
            yield word_indices[~can_merge], tokens[~can_merge, :-1]

            keep_mask = np.repeat(can_merge, width + 1).reshape(tokens.shape)
            keep_mask[np.arange(len(word_indices)), pos + 1] = False
            word_indices = word_indices[can_merge]
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            # The rows are now flattened, so the element before a word's first token is a sentinel.
            pos = pos[can_merge] + width * np.arange(len(word_indices))
            tokens[pos] = merged = self._merged_ids[min_ranks[can_merge]]
            ranks[pos - 1], ranks[pos] = self._ranks(
                tokens[pos - 1], merged
            ), self._ranks(merged, tokens[pos + 1])
            tokens = tokens.reshape(-1, width)
            ranks = ranks.reshape(-1, width)

    def _merge_long_word(self, word: np.ndarray) -> np.ndarray:
        """Apply merges in the same order as ``_merge_short_words``, using a heap to avoid quadratic scanning."""
        tokens, ranks = (row[0].tolist() for row in self._unmerged(word[None]))
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                int(self._merged_ids[rank]),
                self.size,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                ranks[left] = _NO_MERGE
                if (pair := tokens[left] << 32 | tokens[right]) in self._pairs:
                    ranks[left] = self._pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
        return np.array([token for token in tokens if token != self.size])

    def _unmerged(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial tokens and merge ranks for equal-length words, given as rows of bytes."""
        shape = len(words), words.shape[1] + 1
        tokens = np.full(shape, self.size, np.int32)
        ranks = np.full(shape, _NO_MERGE, np.uint32)
        tokens[:, :-1] = self._byte_ids.take(words)
        ranks[:, :-2] = self._byte_pair_ranks.take(
            words[:, :-1].astype(np.intp) << 8 | words[:, 1:]
        )
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair. A missing pair gives -1, which wraps to ``_NO_MERGE`` as uint32."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
