"""Suffix array and permuted longest common prefix (PLCP) construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). The PLCP array is derived from the
irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009). The input text must be an array
of unsigned symbols terminated by a unique 0 sentinel.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.arrays import lengths_to_offsets

_UNFILLED = -1
_SHORT_SUBSTRING = 6
_SYMBOLS_PER_BATCH = 1 << 20


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    induced_sort = _InducedSorter(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    initial_sa = induced_sort(lms_positions[_stable_argsort(text[lms_positions])])
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[initial_sa[is_lms[initial_sa]]]
    del initial_sa
    reduced_text = _name_substrings(text, lms_positions, lms_order)
    all_distinct = reduced_text.max() == len(reduced_text) - 1
    return induced_sort(
        lms_positions[lms_order if all_distinct else suffix_array(reduced_text)]
    )


def permuted_lcp(text: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``sa`` and their LCP length, indexed by text position.

    If both suffixes are preceded by the same symbol, their LCP is one less than at the previous
    text position. Only the remaining (irreducible) pairs are compared directly.
    """
    predecessors = np.empty_like(sa)
    predecessors[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(text, 1)
    starts = np.arange(len(text), dtype=np.int32)
    irreducible = starts[prev_symbols != prev_symbols[predecessors]]
    ends = starts.copy()
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(ends) - starts


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are smaller than the next suffix.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    is_s_type = np.append(text[:-1] < text[1:], True)
    equals_next = text[:-1] == text[1:]
    starts, ends = np.flatnonzero(np.diff(equals_next, prepend=False)).reshape(-1, 2).T
    is_s_type[:-1][equals_next] = np.repeat(is_s_type[ends], ends - starts)
    return is_s_type


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        # Within each symbol's bucket, L-type suffixes precede S-type suffixes.
        bucket_keys = text.astype(np.int32) * 2 + is_s_type
        sizes = np.bincount(bucket_keys, minlength=2 * (int(text.max()) + 1))
        self._buckets = lengths_to_offsets(sizes)[::2]
        self._holds_smaller = np.repeat(np.tile([False, True], len(sizes) // 2), sizes)
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._smaller_before = np.roll(text * is_s_type, 1)

    def __call__(self, lms_suffixes: np.ndarray) -> np.ndarray:
        # Suffix 0 has no predecessor, so it is a safe placeholder for slots the first scan skips.
        sa = np.where(self._holds_smaller, np.int32(0), np.int32(_UNFILLED))
        symbols = self._text[lms_suffixes]
        cum_counts = np.bincount(symbols, minlength=len(self._buckets) - 1).cumsum()
        sa[(self._buckets[1:] - cum_counts)[symbols] + np.arange(len(lms_suffixes))] = (
            lms_suffixes
        )
        _scan(sa, self._larger_before, self._buckets[:-1].copy())
        sa[1:][self._holds_smaller[1:]] = _UNFILLED
        reversed_sa = sa[::-1].copy()
        _scan(reversed_sa, self._smaller_before, len(sa) - self._buckets[1:])
        return reversed_sa[::-1].copy()


def _scan(sa: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray) -> None:
    """Scan ``sa`` and insert each suffix's predecessor into the next free slot of its bucket.

    All slots before the first unfilled one are final, so they are processed as one batch.
    """
    offset, block_size = 0, 64
    while offset < len(sa):
        block = sa[offset : offset + block_size]
        min_index = block.argmin()
        if block[min_index] == _UNFILLED:
            block = block[:min_index]
        offset = offset + len(block)
        block_size = max(4 * len(block), block_size // 2, 64)
        symbols = prev_symbols.take(block)
        (indices,) = symbols.nonzero()
        if len(indices):
            indices = indices.take(_stable_argsort(symbols.take(indices)))
            _append_to_buckets(
                sa, bucket_heads, symbols.take(indices), block.take(indices) - 1
            )


def _append_to_buckets(
    sa: np.ndarray, bucket_heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append suffixes, already sorted by first symbol, to their buckets and advance the heads."""
    is_boundary = np.empty(len(symbols) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    (offsets,) = is_boundary.nonzero()
    buckets = symbols.take(offsets[:-1]).astype(np.intp)
    counts = offsets[1:] - offsets[:-1]
    heads = bucket_heads.take(buckets)
    sa[(heads - offsets[:-1]).repeat(counts) + np.arange(len(symbols))] = suffixes
    bucket_heads[buckets] = heads + counts


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``symbols``.

    NumPy uses radix sort for integers up to 16 bits. Wider integers sort faster with their index
    packed into the low bits.
    """
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    packed = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed.sort()
    return packed & 0xFFFFFFFF


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its rank."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order]
    is_new = lengths[1:] != lengths[:-1]
    # Most substrings are short, so compare their first symbols without tracking unresolved pairs.
    for offset in range(_SHORT_SUBSTRING):
        symbols = text.take(starts + offset, mode="clip")
        is_new |= (symbols[1:] != symbols[:-1]) & (lengths[1:] >= offset)
    ties = np.flatnonzero(~is_new & (lengths[1:] >= _SHORT_SUBSTRING))
    lcp = _common_prefix_lengths(
        text, starts[ties], starts[ties + 1], enough=lengths[ties] + 1
    )
    is_new[ties] = lcp <= lengths[ties]
    ranks = np.zeros(
        len(lms_positions), np.uint16 if is_new.sum() < 1 << 16 else np.uint32
    )
    ranks[lms_order[1:]] = is_new.cumsum()
    return ranks


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    enough: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes.

    If ``enough`` is given, a comparison may stop early once that many symbols match.
    """
    width = 16
    windows = sliding_window_view(np.pad(text, (0, width)), width)
    lengths = np.zeros(len(left), np.int32)
    for active in np.array_split(
        np.arange(len(left)), len(left) * width // _SYMBOLS_PER_BATCH + 1
    ):
        offset = 0
        while len(active):
            mismatches = (
                windows[left[active] + offset] != windows[right[active] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            is_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[active] = offset + first_mismatch + width * is_equal
            active, offset = active[is_equal], offset + width
            if enough is not None:
                active = active[enough[active] > offset]
    return lengths
