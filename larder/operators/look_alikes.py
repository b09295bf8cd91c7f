"""Approximate set similarity search with exact Jaccard scores, using the same method at any scale.

Identical sets are deduplicated first. The rest are matched through the ``rare_pairs`` index, whose
recall is measured against brute force. A set with enough matches is marked ``is_served`` and is no
longer queried. MinHash LSH handles the remaining sets for which the index is unreliable: very large
sets, sets that can match on one shared token, and all sets if too few have matches to measure recall.

Under a random permutation of the tokens, the probability that two sets have the same minimum equals
their Jaccard similarity (Broder, 1997). Each band key combines three MinHash values. A pair exactly
at the threshold collides in at least one band with probability ``RECALL``, and more similar pairs
collide more often.

Bands are processed in passes. Each pass shuffles only keys and ids, and keeps only buckets with
multiple sets, at least one of which still needs matches. Sets are shuffled as pages of tokens, so
only small sets are ever held in a single array.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.rows import explode_records
from larder.operators.frames import prepare_lookup, top_per_group
from larder.operators.rare_pairs import MIN_DEPTH, RarePairIndex
from larder.operators.set_filters import bitmap, candidate_pairs
from larder.parallel import map_concurrently
from larder.sources.scratch import materialize

RECALL = 0.96
# Larger sets are not collected into one array. They skip the index and are handled by LSH.
MAX_INDEXED_SIZE = 4_096
# Tokens in the same page differ only in this many low-order bits.
PAGE_BITS = 16
# Sets per cell for an exhaustive bucket comparison, and for the quick pass where any matches suffice.
FULL_CELL_SETS = 2_000
QUICK_CELL_SETS = 32

_ORDERS = ("first", "second", "third")
_QUICK_BANDS = 8
_BITMAP_WORDS = 16


class LshSimilaritySearch:
    """Finds similar sets in distinct (owner, integer token) rows, ignoring sets below ``min_size``."""

    def __init__(
        self,
        rows: DataFrame,
        owner: str,
        token: str,
        threshold: Fraction,
        min_size: int = 1,
    ):
        self._threshold = threshold
        self._members = rows.select(
            F.col(owner).alias("id"), F.col(token).alias("token")
        )
        digest = F.array(
            *(F.bit_xor(F.xxhash64("token", F.lit(salt))) for salt in range(2))
        )
        set_summaries = self._members.groupBy("id").agg(
            F.count("*").alias("size"), digest.alias("digest")
        )
        self._sets = materialize(set_summaries.filter(F.col("size") >= min_size))

    def partners(self, count: int) -> DataFrame:
        """Return up to ``count`` matches per set ``id``, as ``other_id`` and ``similarity``."""
        # Keeping count + 1 identical sets gives each of them, and any similar set, enough matches.
        sets = materialize(
            top_per_group(self._sets, ["digest"], ["id"], count + 1, "copy_no")
        )
        size, threshold = F.col("size"), self._threshold
        index = RarePairIndex(
            self._members, sets.filter(size <= MAX_INDEXED_SIZE), threshold
        )
        depth = index.fitted_depth(count)
        matches = materialize(
            _top_matches(index.similar(depth or MIN_DEPTH, count).distinct(), count)
        )

        # The index covers a set if every possible match is indexed and shares at least two tokens.
        (min_unindexed_size,) = (
            sets.filter(size > MAX_INDEXED_SIZE).agg(F.min(size)).first()
        )
        is_covered = size > 1 // threshold
        if min_unindexed_size is not None:
            is_covered &= size < math.ceil(min_unindexed_size * threshold)
        matches = self._add_by_bands(
            matches, sets.filter(~is_covered) if depth else sets, sets, count
        )

        representatives = sets.filter(F.col("copy_no") <= count).selectExpr(
            "digest", "id AS other_id"
        )
        duplicates = self._sets.join(sets, "id", "left_anti").join(
            representatives, "digest"
        )
        return matches.drop("rank_no").union(
            duplicates.select("id", "other_id", F.lit(1.0))
        )

    def _add_by_bands(
        self, found: DataFrame, queries: DataFrame, sets: DataFrame, count: int
    ) -> DataFrame:
        """Merge MinHash LSH matches for ``queries`` into ``found``, keeping the top ``count`` per set."""
        min_query_size, max_query_size = queries.agg(
            F.min("size"), F.max("size")
        ).first()
        if min_query_size is None:
            return found
        size_bounds = (
            math.ceil(min_query_size * self._threshold),
            max_query_size // self._threshold,
        )
        sizes = sets.filter(F.col("size").between(*size_bounds)).select("id", "size")
        tokens = materialize(
            self._members.join(prepare_lookup(sizes, sizes.count()), "id")
        )
        sets = tokens.groupBy("id", "size").agg(
            bitmap("token", _BITMAP_WORDS).alias("bitmap")
        )
        pages = tokens.groupBy(
            "id", "size", F.shiftright("token", PAGE_BITS).alias("page")
        )
        pages = pages.agg(F.collect_list("token").alias("tokens"))
        sets, pages = map_concurrently(sets.sparkSession, materialize, (sets, pages))
        num_bands = max(
            math.ceil(-math.log(1 - RECALL) / self._threshold ** len(_ORDERS)), 1
        )

        def assign_buckets(found: DataFrame, bands: range) -> DataFrame:
            pending = queries.join(
                found.filter(F.col("rank_no") == count), "id", "left_anti"
            )
            flagged = sets.join(
                pending.selectExpr("id", "false AS is_served"), "id", "left"
            )
            return _bucket_members(pages, flagged.fillna({"is_served": True}), bands)

        def merge_matches(found: DataFrame, new_matches: DataFrame) -> DataFrame:
            return materialize(
                _top_matches(
                    found.drop("rank_no").unionByName(new_matches).distinct(), count
                )
            )

        # Match within small cells first, to avoid comparing all pairs among many near-duplicates.
        quick_members = assign_buckets(
            found, range(num_bands, num_bands + _QUICK_BANDS)
        )
        quick_members = quick_members.withColumn("cell", _home_cell(QUICK_CELL_SETS))
        found = merge_matches(
            found, self._verified(quick_members, quick_members, pages)
        )
        for start, end in pairwise(sorted({0, num_bands // 4, num_bands})):
            members = assign_buckets(found, range(start, end))
            found = merge_matches(
                found, self._verified(*_assign_bucket_cells(members), pages)
            )
        return found

    def _verified(
        self, larger: DataFrame, smaller: DataFrame, pages: DataFrame
    ) -> DataFrame:
        """Return same-cell pairs whose exact similarity meets the threshold, in both directions."""
        other_pages = pages.selectExpr(
            "id other_id", "page", "tokens other_tokens", "size other_size"
        )
        overlap = F.col("shared")
        set_id = F.col("id")
        other_id = F.col("other_id")
        union_size = F.col("size") + F.col("other_size") - overlap
        symmetric_pairs = explode_records(
            [{"id": set_id, "other_id": other_id}, {"id": other_id, "other_id": set_id}]
        )
        return (
            candidate_pairs(larger, smaller, self._threshold)
            .distinct()
            .join(pages, "id")
            .join(other_pages, ["other_id", "page"])
            .groupBy("id", "other_id", "size", "other_size")
            .agg(
                F.sum(F.size(F.array_intersect("tokens", "other_tokens"))).alias(
                    "shared"
                )
            )
            .filter(
                overlap * self._threshold.denominator
                >= union_size * self._threshold.numerator
            )
            .select(symmetric_pairs, (overlap / union_size).alias("similarity"))
        )


def _bucket_members(pages: DataFrame, sets: DataFrame, bands: range) -> DataFrame:
    """Return the sets in each bucket that can still produce a needed match.

    ``token`` is the bucket key and ``holders`` is the number of sets in the bucket.
    """
    keys = _band_keys(pages.join(sets.select("id", "is_served"), "id"), bands)
    buckets = keys.groupBy("token").agg(
        F.count("*").alias("holders"), F.bool_and("is_served").alias("is_done")
    )
    buckets = materialize(buckets.filter("holders > 1 AND NOT is_done").drop("is_done"))
    members = materialize(keys.drop("is_served").join(buckets, "token"))
    return members.join(sets, "id").withColumn("remaining", F.col("size"))


def _band_keys(pages: DataFrame, bands: range) -> DataFrame:
    """Return one bucket key per set and band. Only multi-page sets need an aggregation."""
    random_values = (
        np.random.default_rng(band).integers(2**63, size=len(_ORDERS)) for band in bands
    )
    factors = np.array(list(random_values)) | 1

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: bigint' for name in _ORDERS)}>>")
    def compute_minhashes(hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten().to_numpy()
        sizes = hash_lists.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        minima = np.array(
            [np.minimum.reduceat(hashes * factor, offsets) for factor in factors.flat]
        )
        minhashes = pa.StructArray.from_arrays(
            list(minima.T.reshape(-1, len(_ORDERS)).T), _ORDERS
        )
        return pa.ListArray.from_arrays(
            np.arange(len(hash_lists) + 1) * len(factors), minhashes
        )

    def explode_bands(rows: DataFrame) -> DataFrame:
        minhashes = compute_minhashes(
            F.transform("tokens", lambda token: F.xxhash64(token))
        )
        exploded = rows.select(
            "id", "is_served", F.posexplode(minhashes).alias("band", "firsts")
        )
        return exploded.select("id", "is_served", "band", "firsts.*")

    is_single_page = F.size("tokens") == F.col("size")
    combined = (
        explode_bands(pages.filter(~is_single_page))
        .groupBy("id", "is_served", "band")
        .min(*_ORDERS)
    )
    minhashes = explode_bands(pages.filter(is_single_page)).union(combined)
    return minhashes.select("id", "is_served", F.xxhash64(*_ORDERS).alias("token"))


def _assign_bucket_cells(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sets replicated across their bucket's cells, and the sets hashed to one cell each.

    In large buckets, sets that already have enough matches are not compared with each other.
    """
    num_cells = F.ceil(F.col("holders") / FULL_CELL_SETS)
    is_large_bucket = F.col("holders") > QUICK_CELL_SETS
    assigned_cell = _home_cell(FULL_CELL_SETS) + F.when(
        is_large_bucket & F.col("is_served"), num_cells
    ).otherwise(0)
    num_probes = num_cells * F.when(is_large_bucket & ~F.col("is_served"), 2).otherwise(
        1
    )
    probe_cell = F.explode(F.sequence(F.lit(0), num_probes - 1))
    return members.withColumn("cell", probe_cell), members.withColumn(
        "cell", assigned_cell
    )


def _home_cell(sets_per_cell: int) -> Column:
    return F.pmod(F.xxhash64("id", "token"), F.ceil(F.col("holders") / sets_per_cell))


def _top_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_per_group(matches, ["id"], [F.desc("similarity"), "other_id"], count)
