"""Extract shingles (distinct word n-grams) from text, lowercasing ASCII letters only.

A text with fewer than n words yields one shingle of all its words. A text with no words yields none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    iter_lists,
    mix64,
    concat_ranges,
)
from larder.llm.texts import split_on_whitespace

SHINGLE_WORDS = 5


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles for exact comparison."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted 64-bit shingle hashes as a flat array and per-text offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.ids]
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        indices = starts + shift
        hashes = hashes * GOLDEN_GAMMA + word_hashes.take(indices, mode="clip") * (
            indices < ends
        )
    return _distinct(mix64(hashes), lengths_to_offsets(counts))


def _distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for row_values in iter_lists(values, offsets):
        row_values.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
