"""Vectorized per-task set similarity search for ``rare_pairs``.

An *entry* is a set assigned to the cell of one of its tokens. Entries in a cell form a candidate
pair if they share a second token. Candidates are pruned with bitmap filters and then verified
exactly, until each entry has enough matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from larder.operators.set_filters import expand_ranges_in_chunks

_BITMAP_BITS = 1_024
_SHORT_WORDS = 4
_SETS_PER_CHUNK = 512
_PAIRS_PER_CHUNK = 16_384
_MAX_PENDING_MATCHES = 250_000
_FIRST_STEP = 16
_STEP_GROWTH = 4
# Boundaries that split the 256 one-byte hash buckets into rounds of increasing size.
_ROUND_BOUNDS = (0, 1, 4, 16, 64, 256)


@dataclass(frozen=True)
class CellSearch:
    """Finds up to ``count`` matches within ``depth`` for each entry not flagged ``is_served``."""

    threshold: Fraction
    depth: int
    count: int
    code_type: np.dtype

    def matches(self, rows: pa.Table) -> Iterator[np.ndarray]:
        """Yield an array of set ids, matching set ids, intersection sizes and union sizes."""
        rows = rows.sort_by(
            [(name, "ascending") for name in ("cell", "size", "id", "is_served")]
        )
        sets = _PackedSets(rows, self.code_type, self.threshold)
        top_matches = _TopMatches(sets, rows["is_served"].to_numpy(), self.count)
        postings, probes, starts, stops = self._meetings(rows, sets)

        # Scan each probe's larger candidates, stopping early once it has enough matches.
        step = _FIRST_STEP
        while len(
            active := np.flatnonzero((starts < stops) & top_matches.lacks[probes])
        ):
            ends = np.minimum(starts[active] + step, stops[active])
            top_matches.compare(probes[active], postings, starts[active], ends)
            starts[active], step = ends, step * _STEP_GROWTH

        # Candidates skipped by early stopping are still compared if they need matches themselves.
        bucket = (sets.id[probes].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> 56
        for lower, upper in pairwise(_ROUND_BOUNDS):
            remaining = np.flatnonzero(
                (starts < stops) & (bucket >= lower) & (bucket < upper)
            )
            if len(remaining):
                incomplete = np.flatnonzero(top_matches.lacks[postings])
                ranges = incomplete.searchsorted(
                    starts[remaining]
                ), incomplete.searchsorted(stops[remaining])
                top_matches.compare(probes[remaining], postings[incomplete], *ranges)
        yield np.vstack([sets.id[top_matches.best[0]], top_matches.best[1:]])

    def _meetings(self, rows: pa.Table, sets: _PackedSets) -> tuple[np.ndarray, ...]:
        """Return postings sorted by second token and cell, probes, and their candidate ranges."""
        position = rows["place"].to_numpy()
        end = rows["end"].to_numpy()
        postings, positions = _expand_ranges(position + 1, end - position - 1)
        second_tokens = sets.codes[sets.start[postings] + positions]
        order = np.argsort(second_tokens, kind="stable")
        postings = postings[order]
        positions = positions[order]
        keys = second_tokens[order].astype(np.int64) * len(rows) + postings

        probe_idx = np.flatnonzero(positions < self.depth)
        probes = postings[probe_idx]
        size = sets.size[probes]
        max_size = (size - positions[probe_idx] + 1) * sets.whole // sets.part - size
        cell_key = np.unique(rows["cell"].to_numpy(), return_inverse=True)[1] << 32
        row_stops = np.searchsorted(
            cell_key + sets.size, cell_key[probes] + max_size, side="right"
        )
        return (
            postings,
            probes,
            probe_idx + 1,
            keys.searchsorted(keys[probe_idx] - probes + row_stops),
        )


class _PackedSets:
    """Stores the entries' sorted tokens in a flat array, with a long and a short bitmap per set."""

    def __init__(self, rows: pa.Table, code_type: np.dtype, threshold: Fraction):
        # The Jaccard threshold requires an overlap of at least this fraction of the summed sizes.
        self.part, self.whole = (threshold / (1 + threshold)).as_integer_ratio()
        self.id, self.size = (
            rows[name].to_numpy().astype(np.int64) for name in ("id", "size")
        )
        self.start = np.cumsum(self.size) - self.size
        self.codes = np.frombuffer(b"".join(rows["packed"].to_numpy()), code_type)
        bitmaps = np.vstack(
            [self._bitmaps(chunk) for chunk in _chunk_slices(len(rows))]
        )
        self._filters = (
            np.bitwise_or.reduce(bitmaps.reshape(len(rows), -1, _SHORT_WORDS), 1),
            bitmaps,
        )

    def similar(self, smaller: np.ndarray, larger: np.ndarray) -> Iterator[np.ndarray]:
        """Yield matches in both directions as (entry, match id, intersection size, union size)."""
        for bitmaps in self._filters:
            diff_bits = bitmaps.take(smaller, axis=0) & ~bitmaps.take(larger, axis=0)
            size = self.size[smaller]
            missing = sum(np.bitwise_count(diff_bits).astype(np.int16).T)
            is_candidate = (size - missing) * self.whole >= (
                size + self.size[larger]
            ) * self.part
            smaller = smaller[is_candidate]
            larger = larger[is_candidate]
        for chunk in _chunk_slices(len(smaller)):
            left, right = smaller[chunk], larger[chunk]
            tokens = np.sort(
                np.append(self._numbered(left), self._numbered(right)), kind="stable"
            )
            overlap = np.bincount(
                tokens[1:][tokens[1:] == tokens[:-1]] >> 48, minlength=len(left)
            )
            size_sum = self.size[left] + self.size[right]
            is_similar = (overlap * self.whole >= size_sum * self.part) & (
                self.id[left] != self.id[right]
            )
            for entry, other in ((left, right), (right, left)):
                yield np.array([entry, self.id[other], overlap, size_sum - overlap])[
                    :, is_similar
                ]

    def _numbered(self, entries: np.ndarray) -> np.ndarray:
        pair_ids, offsets = _expand_ranges(self.start[entries], self.size[entries])
        return (pair_ids << 48) + self.codes[offsets].astype(np.int64)

    def _bitmaps(self, chunk: slice) -> np.ndarray:
        sizes = self.size[chunk]
        start = self.start[chunk.start]
        bits = self.codes[start : start + sizes.sum()].astype(np.int64) & (
            _BITMAP_BITS - 1
        )
        is_set = np.zeros(len(sizes) * _BITMAP_BITS, bool)
        is_set[np.repeat(np.arange(len(sizes)) * _BITMAP_BITS, sizes) + bits] = True
        return np.packbits(is_set).view(np.uint64).reshape(len(sizes), -1)


class _TopMatches:
    """Tracks the top matches per entry in ``best``; ``lacks`` flags entries that need more."""

    def __init__(self, sets: _PackedSets, is_served: np.ndarray, count: int):
        self._sets = sets
        self._is_served = is_served
        self._count = count
        self.best = np.empty((4, 0), np.int64)
        self.lacks = ~is_served

    def compare(
        self,
        smaller: np.ndarray,
        larger: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        """Compare each ``smaller`` entry with its range of ``larger`` and update the matches."""
        pending, pending_count = [], 0
        for smaller_idx, larger_idx in expand_ranges_in_chunks(
            starts, stops, _PAIRS_PER_CHUNK
        ):
            for matches in self._sets.similar(smaller[smaller_idx], larger[larger_idx]):
                pending.append(matches)
                pending_count += matches.shape[1]
            if pending_count > _MAX_PENDING_MATCHES:
                self._keep_best(pending)
                pending, pending_count = [], 0
        if pending_count:
            self._keep_best(pending)

    def _keep_best(self, new_matches: list[np.ndarray]) -> None:
        matches = np.hstack([self.best, *new_matches])
        entry, match_id, overlap, union_size = matches = matches[
            :, ~self._is_served[matches[0]]
        ]
        matches = matches[:, np.lexsort((match_id, -overlap / union_size, entry))]
        matches = matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]
        entry = matches[0]
        rank = np.arange(len(entry)) - entry.searchsorted(entry) + 1
        self.best = matches[:, rank <= self._count]
        self.lacks[entry[rank == self._count]] = False


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range ids and the indices that each range covers."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def _chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _SETS_PER_CHUNK)
        for start in range(0, length, _SETS_PER_CHUNK)
    )
