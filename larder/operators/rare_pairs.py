"""A prefix-filtering index for set similarity search, keyed on pairs of each set's rarest tokens.

With tokens sorted by ascending frequency, two similar sets share two prefix tokens, and enough
tokens remain after those (Wang et al., "Can We Beat the Prefix Filtering?", 2012). Sets that share
only frequent tokens never become candidates.

The search *depth* sets the prefix length: two sets are candidates if two of the smaller set's first
``depth`` tokens are among the larger set's first ``depth / threshold``. The depth is tuned to the
data by comparing a sample of ``PROBES`` sets exhaustively with all others. Every set is then
indexed and queried.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.cell_matches import CellSearch
from larder.operators.frames import (
    prepare_lookup,
    broadcast_if_small,
    shuffle_hash_join,
    estimate_partition_count,
    top_per_group,
)
from larder.operators.ordered import number_rows
from larder.operators.partitions import map_partitions
from larder.settings import MAX_TASK_CELLS, task_count
from larder.sources.scratch import materialize

log = logging.getLogger(__name__)

PROBES = 2_000
# If fewer probes than this have a match, their recall is not a reliable estimate for all sets.
MIN_MATCHED_PROBES = 200
# Target recall of the probes' expected matches. Full recall is used if every set is a probe.
PROBE_RECALL = 0.99
MIN_DEPTH = 8

# Array elements that a task holds for each indexed pair of tokens.
_CELLS_PER_PAIR = 4


class RarePairIndex:
    """Indexes the sets in ``selected_ids``, given materialized, distinct ``id`` and ``token`` rows.

    Each selected set is shuffled as a single array, so the caller must bound its size.
    """

    def __init__(
        self, set_tokens: DataFrame, selected_ids: DataFrame, threshold: Fraction
    ):
        self._threshold = threshold
        token_counts = materialize(
            set_tokens.groupBy("token").agg(F.count("*").alias("holders"))
        )
        vocab_size = token_counts.count()
        self._code_type = np.min_scalar_type(vocab_size)
        codes = number_rows(token_counts, [], ["holders", "token"], "code").select(
            "token", "code"
        )
        encoded = set_tokens.join(prepare_lookup(codes, vocab_size), "token").select(
            "id", "code"
        )
        self._sets = materialize(
            shuffle_hash_join(
                encoded,
                selected_ids.select("id"),
                ["id"],
                estimate_partition_count(set_tokens),
            )
            .groupBy("id")
            .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        )

    def fitted_depth(self, count: int) -> int | None:
        """Estimate the depth at which nearly all sets find their ``count`` matches.

        Return None if too few probes have a match for the estimate to be reliable.
        """
        probe_ids = (
            self._sets.select("id").orderBy(F.xxhash64("id"), "id").limit(PROBES)
        )
        probes = self._sets.join(F.broadcast(probe_ids), "id").toArrow()
        compute_depths = partial(
            _compute_required_depths, probes, self._threshold, count
        )
        required_depths = self._sets.mapInArrow(
            compute_depths, "probe bigint, depth bigint"
        )
        expected = top_per_group(required_depths, ["probe"], ["depth"], count).collect()
        depths = sorted(row.depth for row in expected)
        if len(probes) < PROBES:
            return max(depths, default=MIN_DEPTH)
        if len({row.probe for row in expected}) < MIN_MATCHED_PROBES:
            return None
        depth = depths[math.ceil(PROBE_RECALL * len(depths)) - 1]
        num_found = sum(row.depth <= depth for row in expected)
        log.info(
            "A depth of %d reaches %d of the probes' %d partners",
            depth,
            num_found,
            len(expected),
        )
        return depth

    def similar(self, depth: int, count: int) -> DataFrame:
        """Return rows of ``id``, ``other_id`` and ``similarity``, possibly with duplicates.

        Each set gets at least ``count`` of its matches within the depth, or all if it has fewer. A
        hot token, one with too many sets for a single task, is salted into buckets. Sets that are
        still short of matches after the first pass are then replicated to all of its buckets.
        """
        spark = self._sets.sparkSession
        entries = self._entries(depth)
        cells_per_bucket = MAX_TASK_CELLS.get(spark) / 2

        def compute_bucket_counts(df: DataFrame, buckets_col: str) -> DataFrame:
            loads = df.groupBy("first").agg(
                F.sum("cells").alias(f"{buckets_col}_cells")
            )
            return loads.withColumn(
                buckets_col, F.ceil(F.col(f"{buckets_col}_cells") / cells_per_bucket)
            )

        def assign_bucket(buckets_col: str) -> Column:
            return F.pmod(F.xxhash64("id", "first"), F.coalesce(buckets_col, F.lit(1)))

        def explode_buckets(buckets_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(buckets_col) - 1))

        tokens = materialize(compute_bucket_counts(entries, "homes"))
        hot_tokens = tokens.filter("homes > 1")
        num_cells, num_hot_tokens = tokens.agg(
            F.sum("homes_cells"), F.count_if(F.col("homes") > 1)
        ).first()
        with_buckets = entries.join(
            broadcast_if_small(hot_tokens, num_hot_tokens), "first", "left"
        )
        first_pass_cols = {
            "home": assign_bucket("homes"),
            "party": F.lit(0),
            "is_served": F.lit(False),
        }
        matches = self._search(
            with_buckets.withColumns(first_pass_cols), num_cells, depth, count
        )
        if not num_hot_tokens:
            return matches

        matches = materialize(matches.distinct())
        completed = matches.groupBy("id").count().filter(F.col("count") >= count)
        pending = entries.join(materialize(completed.select("id")), "id", "left_anti")
        bucket_grid = materialize(
            hot_tokens.join(compute_bucket_counts(pending, "parties"), "first")
        )
        (num_cells,) = bucket_grid.selectExpr(
            "sum(homes_cells * parties + parties_cells * homes)"
        ).first()
        bucket_grid = broadcast_if_small(bucket_grid, num_hot_tokens)
        index_df = entries.join(bucket_grid, "first").withColumn(
            "party", explode_buckets("parties")
        )
        index_df = index_df.withColumns(
            {"home": assign_bucket("homes"), "is_served": F.lit(True)}
        )
        query_df = pending.join(bucket_grid, "first").withColumn(
            "home", explode_buckets("homes")
        )
        query_df = query_df.withColumns(
            {"party": assign_bucket("parties"), "is_served": F.lit(False)}
        )
        return matches.union(
            self._search(index_df.unionByName(query_df), num_cells, depth, count)
        )

    def _entries(self, depth: int) -> DataFrame:
        """Build one index entry per set and ``first`` token of a pair; the second precedes ``end``."""
        code_type, size = self._code_type, F.size("codes")
        numerator, denominator = self._threshold.as_integer_ratio()

        @F.arrow_udf("binary")
        def pack_codes(code_lists: pa.Array) -> pa.Array:
            codes = code_lists.flatten().to_numpy().astype(code_type)
            ends = np.cumsum(code_lists.value_lengths().to_numpy())
            return pa.array(
                [chunk.tobytes() for chunk in np.split(codes, ends)[:-1]], pa.binary()
            )

        # The maximum number of a set's tokens that can be missing from a matching set.
        max_unshared = F.floor(size * (denominator - numerator) / denominator)
        prefix_end = F.least(
            size, max_unshared + 2, F.lit(depth // self._threshold)
        ).cast("int")
        sets = self._sets.select(
            "*", pack_codes("codes").alias("packed"), prefix_end.alias("end")
        )
        first_tokens = F.posexplode(F.slice("codes", 1, F.col("end") - 1)).alias(
            "place", "first"
        )
        entries = sets.withColumn("size", size).select(
            "id", "size", "packed", "end", first_tokens
        )
        num_pairs = F.col("end") - F.col("place") - 1
        return entries.withColumn("cells", F.col("size") + num_pairs * _CELLS_PER_PAIR)

    def _search(
        self, entries: DataFrame, num_cells: int | None, depth: int, count: int
    ) -> DataFrame:
        partition_key = F.xxhash64("first", "home", "party").alias("cell")
        keyed = entries.select(
            partition_key, "id", "size", "place", "end", "is_served", "packed"
        )
        partitioned = keyed.repartition(
            task_count(keyed.sparkSession, num_cells or 0), "cell"
        )
        search = CellSearch(self._threshold, depth, count, self._code_type)
        matches = map_partitions(
            partitioned, search.matches, "id", "other_id", "shared", "either"
        )
        return matches.selectExpr("id", "other_id", "shared / either AS similarity")


def _compute_required_depths(
    probes: pa.Table, threshold: Fraction, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the depth needed to pair each probe with each similar set, at least ``MIN_DEPTH``."""
    probe_ids = probes["id"].to_numpy()
    probe_codes = probes["codes"].to_numpy()
    probe_sizes = np.array([len(codes) for codes in probe_codes], np.int64)
    postings = defaultdict(list)
    for probe, codes in enumerate(probe_codes):
        for code in codes.tolist():
            postings[code].append(probe)
    inverted_index = {code: np.array(indices) for code, indices in postings.items()}
    numerator, denominator = (threshold / (1 + threshold)).as_integer_ratio()
    matches_needed = np.full(len(probe_ids), count)

    for batch in batches:
        results = []
        for set_id, set_codes in zip(
            batch["id"].to_pylist(), batch["codes"].to_numpy(zero_copy_only=False)
        ):
            hits = [
                inverted_index[code]
                for code in set_codes.tolist()
                if code in inverted_index
            ]
            if not hits:
                continue
            overlap = np.bincount(np.concatenate(hits), minlength=len(probe_ids))
            similar = np.flatnonzero(
                overlap * denominator >= (probe_sizes + len(set_codes)) * numerator
            )
            for probe in similar[matches_needed[similar] > 0]:
                if overlap[probe] < 2 or probe_ids[probe] == set_id:
                    continue
                is_smaller = (len(set_codes), set_id) < (
                    probe_sizes[probe],
                    probe_ids[probe],
                )
                pair = (
                    (set_codes, probe_codes[probe])
                    if is_smaller
                    else (probe_codes[probe], set_codes)
                )
                _, smaller_pos, larger_pos = np.intersect1d(
                    *pair, assume_unique=True, return_indices=True
                )
                depth = max(
                    MIN_DEPTH,
                    smaller_pos[1] + 1,
                    math.ceil(int(larger_pos[1] + 1) * threshold),
                )
                matches_needed[probe] -= depth == MIN_DEPTH
                results.append((probe, depth))
        if results:
            yield pa.record_batch(
                list(np.array(results, np.int64).T), names=["probe", "depth"]
            )
