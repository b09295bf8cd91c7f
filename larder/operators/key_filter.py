"""Split a large table by a set of keys while shuffling little more than the matching rows.

A broadcast Bloom filter of bounded size eliminates most non-matching rows before the shuffle. The
rest are joined with the exact keys, so false positives add shuffle cost but never affect results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.frames import shuffle_hash_join, estimate_partition_count
from larder.settings import MAX_BROADCAST_CELLS
from larder.sources.scratch import materialize

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class KeyFilter:
    """Filters rows by the distinct values of an integer key column."""

    def __init__(self, keys: DataFrame, key: str):
        self._key = key
        self._keys = materialize(keys.select(key).distinct())
        max_words = MAX_BROADCAST_CELLS.get(keys.sparkSession) // 2
        num_words = max(min(self._keys.count() // _KEYS_PER_WORD, max_words), 1)
        hash_expr = f"xxhash64(CAST({key} AS bigint))"
        bit_positions = (
            f"int(shiftright({hash_expr}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
        )
        self._bits = F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        self._word = F.expr(
            f"shiftrightunsigned({hash_expr}, {6 * _BITS_PER_KEY}) % {num_words}"
        )
        by_word = self._keys.groupBy(self._word.alias("_word"))
        self._words = materialize(by_word.agg(F.bit_or(self._bits).alias("_bits")))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows with a key in the set (null included) plus false positives, without a shuffle."""
        return self._screened(df, may_match=True)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the Bloom filter, without a shuffle."""
        return self._screened(df, may_match=False)

    def matching(self, df: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
        """Return the rows whose key is in the set. As in a join, null keys never match.

        Pass ``candidates`` if they are already materialized, to avoid a scan.
        """
        return self._joined(df, candidates, "left_semi")

    def others(self, df: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
        """Return the unmatched rows, the complement of ``matching``."""
        return self.ruled_out(df).union(self._joined(df, candidates, "left_anti"))

    @cached_property
    def _tasks(self) -> int:
        return estimate_partition_count(self._keys)

    def _screened(self, df: DataFrame, may_match: bool) -> DataFrame:
        has_bits = F.col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        probed = df.join(F.broadcast(self._words), self._word == F.col("_word"), "left")
        return probed.filter(has_bits == may_match).select(*df.columns)

    def _joined(
        self, df: DataFrame, candidates: DataFrame | None, how: str
    ) -> DataFrame:
        candidates = self.candidates(df) if candidates is None else candidates
        joined = shuffle_hash_join(
            candidates, self._keys, [self._key], self._tasks, how
        )
        return joined.select(*df.columns)
