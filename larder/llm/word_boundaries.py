"""Vectorized pre-tokenization for byte-level BPE."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from larder.llm.arrays import to_binary_array, flatten_bytes
from larder.llm.texts import TokenizedTexts

# Pre-tokenization pattern shared by common byte-level vocabularies. Each match is one word.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_CHARACTER_CLASSES = regex.compile(r"(\p{White_Space})|(\p{L})|(\p{N})|(.)")
_WHITE_SPACE = 1


def split_for_merging(texts: pa.Array) -> TokenizedTexts:
    """Split texts into ``SPLIT_PATTERN`` matches.

    Uses character class lookups, which are much faster than running the regex.
    """
    data, offsets = flatten_bytes(texts)
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it prefixes the next word.
    is_whitespace = classes == _WHITE_SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_word_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation_byte
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for shift in range(1, len(contraction)):
            matches = matches[~is_text_boundary[matches + shift]]
            matches = matches[data[matches + shift] == contraction[shift]]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    starts = np.flatnonzero(is_word_start)
    return TokenizedTexts.of(
        to_binary_array(data, starts), np.searchsorted(starts, offsets)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of UTF-8 text."""
    is_multibyte = data >= 0x80
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    counts = np.bincount(
        np.concatenate([np.arange(0x100, dtype=np.int32), code_points])
    )
    lookup = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        lookup[code_point] = _CHARACTER_CLASSES.match(chr(code_point)).lastindex
    classes = lookup[data]
    classes[is_multibyte] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes
