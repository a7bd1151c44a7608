"""Vectorized character classification and character n-gram hashing for blocks of text."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revmart.llm.batches import binary_array, offsets_from_lengths

SYMBOL, LETTER, NUMBER, SPACE = range(4)
SPACE_CODE_POINT = ord(" ")

# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_32 = np.uint32(0x9E3779B9)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _utf8_lengths(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


def _build_category_table() -> np.ndarray:
    """Build a category lookup table by code point, from Unicode categories L and N and the White_Space property."""
    codes = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    encoded = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    all_chars = binary_array(encoded, offsets_from_lengths(_utf8_lengths(codes))).cast(
        "string"
    )
    categories = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    for category, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (SPACE, pc.utf8_is_space),
    ):
        categories[codes[predicate(all_chars)]] = category
    # Arrow treats the four information separators as whitespace, but White_Space excludes them.
    categories[0x1C:0x20] = SYMBOL
    return categories


CHAR_CATEGORIES = _build_category_table()


def byte_categories(data: np.ndarray) -> np.ndarray:
    """Return the category of the character each byte belongs to. ``data`` must be valid UTF-8."""
    categories = np.frombuffer(
        bytearray(data).translate(CHAR_CATEGORIES[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = code_points(data[non_ascii].tobytes().decode())
    categories[non_ascii] = np.repeat(CHAR_CATEGORIES[codes], _utf8_lengths(codes))
    return categories


def lowercase_code_points(
    texts: pa.Array, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as a flat array of code points, along with their offsets into it.

    Each text is padded with ``pad_width`` spaces on both sides, so an n-gram of up to ``pad_width + 1`` characters
    that starts within its offsets does not depend on the next text.
    """
    padding = " " * pad_width
    padded = [f"{padding}{text.lower()}{padding}" for text in texts.to_pylist()]
    return code_points("".join([*padded, padding])), offsets_from_lengths(
        np.fromiter(map(len, padded), np.int64)
    )


def ngram_buckets(
    codes: np.ndarray, orders: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """Yield a ``bits``-bit hash of the n-gram at every position, for each n in ``orders`` from smallest to largest.

    All arrays have the same length: they end at the last position where the longest n-gram fits.
    """
    num_positions = len(codes) - max(orders) + 1
    hashes = np.ones(num_positions, np.uint32)
    for order in range(1, max(orders) + 1):
        hashes ^= hashes >> 15
        hashes += codes[order - 1 : order - 1 + num_positions]
        hashes *= _GOLDEN_32
        if order in orders:
            yield hashes >> (32 - bits)
