"""Prune candidate pairs of sets in the same bucket (``cell``), using only their sizes and bitmaps.

Neither filter can drop a pair whose Jaccard similarity reaches the threshold:

- Positional filter: enough tokens must remain after the one on which the sets are joined (Xiao et
  al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
- Bitmap filter: their hashed bitmaps must not differ in too many bits (Sandes et al., "Bitmap
  Filter", 2017).

Both are vectorized within a task, so rejected pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.frames import union_all
from larder.operators.partitions import map_partitions
from larder.settings import task_count

_SET_METADATA_COLUMNS = ("id", "size", "remaining", "is_served")
# Small enough for a chunk's bitmaps to fit in the CPU cache.
_PAIRS_PER_CHUNK = 4_096


def bitmap(token_col: str, num_words: int) -> Column:
    """Aggregate tokens into an array of ``num_words`` 64-bit words, setting one bit per token."""
    bit = f"pmod(hash({token_col}), {64 * num_words})"
    word_exprs = (
        f"bit_or(IF({bit} DIV 64 = {n}, shiftleft(1L, {bit} % 64), 0L))"
        for n in range(num_words)
    )
    return F.expr(f"array({', '.join(word_exprs)})")


def candidate_pairs(
    larger: DataFrame, smaller: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs of similar sets with ``id`` < ``other_id``, possibly with duplicates.

    The join keys are ``token`` and ``cell``. Each side also provides ``id``, ``size``, ``bitmap``
    and ``remaining``, the number of tokens from this one onward. Two sets that are both marked
    ``is_served`` are not paired.
    """
    partition_key = F.xxhash64("token", "cell").alias("cell")
    entries = union_all(
        side.select(
            partition_key,
            *_SET_METADATA_COLUMNS,
            "bitmap",
            F.lit(is_larger).alias("is_larger"),
        )
        for side, is_larger in ((larger, True), (smaller, False))
    )
    num_elements = (
        entries.agg(F.sum(F.size("bitmap") + len(_SET_METADATA_COLUMNS))).first()[0]
        or 0
    )
    num_partitions = task_count(entries.sparkSession, num_elements)
    partitioned = entries.repartition(num_partitions, "cell")
    return map_partitions(
        partitioned, partial(_filter_candidate_pairs, threshold), "id", "other_id"
    )


@dataclass(frozen=True)
class _JoinSide:
    """One join side's rows within a task, sorted by ``place``, a composite key of cell and size."""

    place: np.ndarray
    bitmap: np.ndarray
    id: np.ndarray
    size: np.ndarray
    remaining: np.ndarray
    is_served: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, sort_key: np.ndarray, mask: np.ndarray) -> _JoinSide:
        order = np.flatnonzero(mask)[np.argsort(sort_key[mask])]
        bitmaps = (
            rows["bitmap"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(rows.num_rows, -1)
        )
        metadata = (rows[name].to_numpy()[order] for name in _SET_METADATA_COLUMNS)
        return cls(sort_key[order], bitmaps[order].view(np.uint64), *metadata)


def _filter_candidate_pairs(
    threshold: Fraction, rows: pa.Table
) -> Iterator[np.ndarray]:
    is_larger = rows["is_larger"].to_numpy()
    _, cell_idx = np.unique(rows["cell"].to_numpy(), return_inverse=True)
    sort_key = (cell_idx << 32) + rows["size"].to_numpy()
    larger = _JoinSide.of(rows, sort_key, is_larger)
    smaller = _JoinSide.of(rows, sort_key, ~is_larger)

    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    numerator, denominator = (threshold / (1 + threshold)).as_integer_ratio()
    max_size_diff = np.minimum(
        smaller.remaining * denominator // numerator - 2 * smaller.size, 2**31
    )
    starts = np.searchsorted(larger.place, smaller.place)
    stops = np.searchsorted(larger.place, smaller.place + max_size_diff, side="right")
    ones = np.ones(larger.bitmap.shape[1], np.float32)

    for b, a in expand_ranges_in_chunks(starts, stops, _PAIRS_PER_CHUNK):
        size_sum = larger.size[a] + smaller.size[b]
        diff_bits = np.bitwise_count(
            larger.bitmap.take(a, axis=0) ^ smaller.bitmap.take(b, axis=0)
        )
        passed = np.flatnonzero(
            diff_bits @ ones <= size_sum * (denominator - 2 * numerator) // denominator
        )
        a = a[passed]
        b = b[passed]
        size_sum = size_sum[passed]
        is_ordered = (larger.size[a] > smaller.size[b]) | (larger.id[a] > smaller.id[b])
        has_enough_tokens = larger.remaining[a] * denominator >= size_sum * numerator
        is_candidate = (
            is_ordered
            & has_enough_tokens
            & ~(larger.is_served[a] & smaller.is_served[b])
        )
        if is_candidate.any():
            yield np.sort(
                [larger.id[a[is_candidate]], smaller.id[b[is_candidate]]], axis=0
            )


def expand_ranges_in_chunks(
    starts: np.ndarray, stops: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield parallel arrays of range ids and the indices they cover, in chunks of whole ranges."""
    lengths = np.maximum(stops - starts, 0)
    offsets = np.cumsum(lengths) - lengths
    chunk_starts = np.flatnonzero(np.diff(offsets // chunk_size, prepend=-1))
    for chunk in np.split(np.arange(len(starts)), chunk_starts)[1:]:
        range_ids = np.repeat(chunk, lengths[chunk])
        shifts = starts[chunk] - offsets[chunk] + offsets[chunk[0]]
        yield range_ids, np.arange(len(range_ids)) + np.repeat(shifts, lengths[chunk])
