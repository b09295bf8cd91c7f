"""Helpers for processing texts with NumPy in size-bounded slices and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.arrays import lengths_to_offsets

SLICE_BYTES = 4 << 20
# For transforms that run once per distinct word: larger slices contain more repeated words.
LARGE_SLICE_BYTES = 9 << 20

# Maps a slice of texts to one output value per text.
BatchTransform = Callable[[pa.Array], pa.Array]


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, exceeding ``slice_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end]
        # Arrow and NumPy use separate memory pools; each would otherwise retain its peak usage.
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, transform: BatchTransform, result_type: str
) -> Column:
    """Apply ``transform`` as a scalar Arrow UDF. Multiple such columns share one Python worker."""

    @F.arrow_udf(result_type)
    def transform_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [transform(text_slice) for text_slice in iter_slices(texts)]
        )

    return transform_udf(text_or_empty(text))


def stream_texts(
    text: Column | str, transform: BatchTransform, result_type: str
) -> Column:
    """Like ``map_texts``, but for token ids: use large slices and yield each result immediately."""

    @F.arrow_udf(result_type)
    def transform_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(transform, iter_slices(texts, LARGE_SLICE_BYTES))

    return transform_udf(text_or_empty(text))


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts dictionary-encoded against ``vocabulary``, so each distinct word is processed once."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
        encoded = words.cast(pa.binary()).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    empty_counts = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts.of(
        words if is_word.all() else words.filter(is_word), offsets - empty_counts
    )
