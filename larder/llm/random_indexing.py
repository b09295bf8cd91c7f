"""Word vectors from random indexing (Kanerva et al., 2000), mean-pooled into document features.

Each word has a sparse index vector with a few random +1 and -1 entries derived from its hash. Its
context vector is the sum of its neighbours' index vectors across the corpus. Words are hashed into
a fixed number of slots, so the table size is independent of the corpus.

A word's vector concatenates its context vector with the index vector of its word shape: its first
and last two bytes, with letters and digits mapped to their character class. The shape provides a
signal for words that are too rare to have a useful context vector.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.arrays import (
    to_binary_array,
    iter_lists,
    flatten_bytes,
    mix64,
    parent_indices,
)
from larder.llm.texts import (
    TokenizedTexts,
    iter_slices,
    split_on_whitespace,
    text_or_empty,
)

SLOTS, DIMENSIONS = 1 << 15, 64
# The mean context and shape vectors, their two norms, and three length and repetition statistics.
NUM_FEATURES = 2 * DIMENSIONS + 5

_NONZEROS = 4
# Partial tables are aggregated in this many stripes so that no task receives them all in full.
_STRIPES = 1024
_STRIPE_SHAPE = SLOTS // _STRIPES, DIMENSIONS
_WORD_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Compute a unit context vector per slot from the whole corpus. Unused slots are all zeros."""
    stripes = (
        docs.select(text_or_empty("text").alias("text"))
        .mapInArrow(_accumulate_contexts, "stripe bigint, sums binary")
        .repartition("stripe")
        .mapInArrow(_reduce_stripes, "stripe bigint, vectors binary")
        .toArrow()
    )
    table = np.zeros((_STRIPES, *_STRIPE_SHAPE), np.float32)
    for batch in stripes.to_batches():
        table[batch["stripe"].to_numpy()] = _unpacked(batch["vectors"], np.float32)
    # Frequent words co-occur with every word, so project out the shared mean direction.
    mean_direction = _normalize_rows(table.sum(axis=(0, 1), dtype=float)[None])
    for vectors in table:
        vectors[:] = _normalize_rows(
            vectors - vectors @ mean_direction.T * mean_direction
        )
    return table.reshape(SLOTS, DIMENSIONS)


def pool_features(texts: pa.Array, contexts: np.ndarray) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` values per text. Texts without words get all zeros."""
    words = split_on_whitespace(texts)
    slots, (dims, signs) = _hash_to_slots(words.hashes()), _index_vectors(
        _word_shape_hashes(words)
    )
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    context_means, shape_means, stats = np.split(
        features, [DIMENSIONS, 2 * DIMENSIONS], axis=1
    )
    for row, ids in enumerate(iter_lists(words.ids, words.bounds)):
        if len(ids):
            unique_ids, counts = np.unique(ids, return_counts=True)
            term_freqs = (counts / len(ids)).astype(np.float32)
            context_means[row] = term_freqs @ contexts[slots[unique_ids]]
            weights = (signs[unique_ids] * term_freqs[:, None]).ravel()
            shape_means[row] = np.bincount(
                dims[unique_ids].ravel(), weights, DIMENSIONS
            )
            bigrams = np.sort(ids[:-1].astype(np.int64) << 32 | ids[1:])
            repeated_bigrams = np.count_nonzero(bigrams[1:] == bigrams[:-1])
            stats[row, :3] = (
                len(ids),
                len(unique_ids) / len(ids),
                repeated_bigrams / len(ids),
            )
    stats[:, 0] = np.log1p(stats[:, 0]) / 4
    stats[:, 3:] = np.linalg.norm([context_means, shape_means], axis=2).T
    return features


def _accumulate_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(SLOTS * DIMENSIONS, np.int64)
    for words in (
        split_on_whitespace(texts)
        for batch in batches
        for texts in iter_slices(batch[0])
    ):
        hashes = words.hashes()
        row_offsets, (dims, signs) = _hash_to_slots(
            hashes
        ) * DIMENSIONS, _index_vectors(hashes)
        is_same_text = np.diff(parent_indices(words.bounds)) == 0
        left = words.ids[:-1][is_same_text]
        right = words.ids[1:][is_same_text]
        for target_ids, neighbour_ids in ((left, right), (right, left)):
            flat_indices = row_offsets[target_ids][:, None] + dims.take(
                neighbour_ids, axis=0
            )
            np.add.at(
                table, flat_indices.ravel(), signs.take(neighbour_ids, axis=0).ravel()
            )
    sums = to_binary_array(table, np.arange(_STRIPES + 1) * (len(table) // _STRIPES))
    is_used = table.reshape(_STRIPES, -1).any(axis=1)
    yield pa.record_batch({"stripe": np.arange(_STRIPES), "sums": sums}).filter(is_used)


def _reduce_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums for each stripe and L2-normalize its vectors."""
    totals = defaultdict(int)
    for batch in batches:
        for stripe, sums in zip(
            batch["stripe"].to_pylist(), _unpacked(batch["sums"], np.int64)
        ):
            totals[stripe] += sums
    for stripe, sums in totals.items():
        vectors = _normalize_rows(sums).astype(np.float32)
        yield pa.record_batch({"stripe": [stripe], "vectors": [vectors.tobytes()]})


def _unpacked(stripes: pa.Array, dtype: type) -> np.ndarray:
    return flatten_bytes(stripes)[0].view(dtype).reshape(-1, *_STRIPE_SHAPE)


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).view(np.int64) % SLOTS


def _index_vectors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of each vector's nonzero entries, using one hash byte each."""
    hash_bytes = hashes.view(np.int64)[:, None] >> 8 * np.arange(_NONZEROS) & 0xFF
    return hash_bytes % DIMENSIONS, 1 - 2 * (hash_bytes >> 7)


def _word_shape_hashes(words: TokenizedTexts) -> np.ndarray:
    data, offsets = flatten_bytes(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.zeros(len(first), np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _WORD_SHAPE_TABLE[data[positions]]
    return mix64(shapes)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)
