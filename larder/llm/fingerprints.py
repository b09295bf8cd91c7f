"""Compact fingerprints for estimating the Jaccard similarity of two texts.

Uses one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava,
2017), keeping only the low-order bits (b-bit MinHash; Li and König, 2010). Requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.arrays import to_list_array, random_draws, mix64, parent_indices
from larder.llm.shingles import SHINGLE_WORDS, shingle_hashes
from larder.llm.texts import map_texts

_EMPTY = np.iinfo(np.uint64).max
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Fingerprinter:
    """Computes MinHash fingerprints with ``bins`` bins of ``bits`` bits each.

    Fingerprints are only comparable if they were computed with the same settings.
    """

    bins: int = 512
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "Bins of 1, 2, 4, 8 or 16 bits must fill whole 64-bit numbers."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the bins packed into an array of 64-bit integers that depends only on the text.

        Null, empty and blank texts share one fingerprint, dissimilar to that of any other text.
        """
        return map_texts(text, self._fingerprints, "array<bigint>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        Corrects for chance collisions, where bins with different minima have the same low bits.
        """
        low_bit_mask = F.lit(
            int(np.sum(np.uint64(1) << self._shifts()).astype(np.int64))
        )

        def count_mismatched_bins(x: Column, y: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), n) for n in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        counts = F.zip_with(left, right, count_mismatched_bins)
        mismatches = F.aggregate(counts, F.lit(0), lambda total, count: total + count)
        expected_if_disjoint = self.bins * (1 - 0.5**self.bits)
        return F.greatest(1 - mismatches / expected_if_disjoint, F.lit(0.0))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        min_hashes = np.full((len(texts), self.bins), _EMPTY, np.uint64)
        bins = ((hashes >> 32) * np.uint64(self.bins) >> 32).astype(np.int64)
        np.minimum.at(
            min_hashes.ravel(), parent_indices(offsets) * self.bins + bins, hashes
        )
        batches = np.array_split(min_hashes, min_hashes.size // _CELLS_PER_BATCH + 1)
        packed = np.vstack([self._pack(densify(batch)) for batch in batches])
        return to_list_array(
            packed.ravel(), np.arange(len(texts) + 1) * packed.shape[1]
        )

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        # Short texts repeat the same minimum across many bins. Rehash per bin to keep chance
        # collisions independent, as the correction in ``likeness`` assumes.
        low_bits = mix64(min_hashes + np.arange(self.bins, dtype=np.uint64)) & (
            (1 << self.bits) - 1
        )
        shifts = self._shifts()
        grouped = low_bits.reshape(
            len(min_hashes), self.bins // len(shifts), len(shifts)
        )
        return np.bitwise_or.reduce(grouped << shifts, axis=2).view(np.int64)

    def _shifts(self) -> np.ndarray:
        return np.arange(0, 64, self.bits, dtype=np.uint64)


def densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own random probe sequence.

    Probe sequences are the same for all texts. Rows with only empty bins are left unchanged.
    """
    is_occupied = min_hashes != _EMPTY
    densified = min_hashes.copy()
    seeds = mix64(np.arange(min_hashes.shape[1], dtype=np.uint64))
    rows, bins = np.nonzero(~is_occupied & is_occupied.any(axis=1, keepdims=True))
    attempts = 0
    while len(rows):
        num_probes = max(
            1, min(attempts, _CELLS_PER_BATCH // max(len(rows), len(seeds)))
        )
        probes = (random_draws(seeds, attempts, num_probes) % len(seeds)).astype(
            np.int64
        )[bins]
        first_hit = is_occupied[rows[:, None], probes].argmax(axis=1)
        source_bins = probes[np.arange(len(rows)), first_hit]
        densified[rows, bins] = min_hashes[rows, source_bins]
        still_empty = ~is_occupied[rows, source_bins]
        rows = rows[still_empty]
        bins = bins[still_empty]
        attempts = attempts + num_probes
    return densified


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))
