"""Near-duplicate detection using locality-sensitive hashing (LSH) over SetSketch registers.

1. Sketch every text, and keep one representative of documents with identical shingle sets.
2. Assign documents that match on a whole band of registers to the same LSH bucket.
3. Compare each bucket's members with a single pivot instead of pairwise. Candidate pairs are
   filtered by estimated similarity, then verified against their full shingle sets.
4. A bucket is resolved if its non-pivot members now belong to one group. Otherwise, compare the
   members outside the largest group with the other members block by block, in tasks that emit only
   edges. No bucket is capped, no edge within it is missed, and its pairs are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_lists,
    flatten_bytes,
    mix64,
    concat_ranges,
)
from larder.llm.set_sketch import REGISTER_DTYPE, estimate_similarity, build_sketches
from larder.llm.shingles import SHINGLE_WORDS, shingle_hashes, shingle_set
from larder.llm.tables import unique_column_name, stage
from larder.llm.texts import map_texts, text_or_empty
from larder.operators.components import contract_to_stars
from larder.operators.frames import top_per_group

# Pairs estimated up to this many standard errors below the threshold still get an exact check.
_ESTIMATE_MARGIN = 5
# Block size in bytes grows between these limits with the square root of its side's total size.
_SMALLEST_BLOCK = 256 << 10
_LARGEST_BLOCK = 8 << 20


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    There are no false positives. A pair with similarity s shares no bucket with probability
    ``(1 - s ** band_registers) ** bands``: by default 8 in a million at 0.8, and 1 in 700 million
    at 0.85. A lower threshold needs shorter bands.
    """

    shingle_words: int = SHINGLE_WORDS
    min_percent: int = 80
    bands: int = 64
    band_registers: int = 8

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        Each connected component is identified by its smallest id, and that document is kept. Rows
        with no words or a null id are never matched and always kept. Rows that share an id count as
        one document, which can match on any of its texts. Other columns are ignored.
        """
        sketch_schema = "n_shingles bigint, digest binary, registers binary"
        sketched = docs.select(
            "doc_id", map_texts("text", self._sketches, sketch_schema).alias("set")
        )
        sketches = stage(sketched.select("doc_id", "set.*"))
        eligible = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representatives = stage(
            top_per_group(eligible, ["digest"], ["doc_id"], 1).drop("rank_no")
        )
        copies = eligible.join(
            representatives.select("digest", F.col("doc_id").alias("pivot")), "digest"
        )
        copies = copies.select("doc_id", "pivot").filter("doc_id != pivot")
        return _with_groups(
            sketches, self._stars(docs, representatives, copies)
        ).select(
            "doc_id",
            "n_shingles",
            F.col("group").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("group")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates and deduplicate by non-null ``doc_id``, preserving all columns."""
        duplicate_ids = stage(self.groups(docs).filter(~F.col("kept")).select("doc_id"))
        rank_col = unique_column_name(docs, "rank_no")
        has_id = F.col("doc_id").isNotNull()
        unique_docs = top_per_group(
            docs.filter(has_id), ["doc_id"], ["text"], 1, rank_col
        ).drop(rank_col)
        deduped = unique_docs.join(
            duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
        )
        return deduped.union(docs.filter(~has_id))

    def _stars(
        self, docs: DataFrame, representatives: DataFrame, copies: DataFrame
    ) -> DataFrame:
        """Map each matched document to the smallest id in its connected component."""
        members = stage(self._shared_buckets(representatives))
        texts = docs.select("doc_id", text_or_empty("text").alias("text"))
        candidates = representatives.join(members.select("doc_id").distinct(), "doc_id")
        candidates = stage(
            candidates.hint("shuffle_hash").join(texts, "doc_id").distinct()
        )

        members = members.filter("doc_id != pivot")
        components = contract_to_stars(
            stage(copies.union(self._confirm(members, candidates)))
        )
        unresolved = _unresolved_neighbourhoods(
            _with_groups(members.drop("pivot"), components)
        )
        if unresolved is None:
            return components
        left_blocks, right_blocks = _block_pairs(
            self._hopefuls(stage(candidates.join(unresolved, "doc_id")))
        )
        edges = left_blocks.cogroup(right_blocks).applyInArrow(
            lambda left, right: self._links_in_tile(left, right),
            "doc_id bigint, other_id bigint",
        )
        return contract_to_stars(components.union(stage(edges)))

    def _shared_buckets(self, representatives: DataFrame) -> DataFrame:
        """Return each ``doc_id`` in a non-singleton ``bucket``, with its smallest id as ``pivot``."""
        band_bytes = self.band_registers * REGISTER_DTYPE.itemsize
        bucket_keys = F.transform(
            F.sequence(F.lit(0), F.lit(self.bands - 1)),
            lambda band: F.xxhash64(
                band, F.substring("registers", band * band_bytes + 1, band_bytes)
            ),
        )
        members = representatives.select(
            "doc_id", F.explode(bucket_keys).alias("bucket")
        )
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), F.count("*").alias("members")
        )
        shared_buckets = stage(buckets.filter("members > 1").drop("members"))
        return members.join(shared_buckets.hint("shuffle_hash"), "bucket")

    def _confirm(self, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the ``(doc_id, pivot)`` pairs that meet the similarity threshold.

        Pivots are joined last so that a skewed pivot's partition is large enough for Spark to split.
        """
        doc_structs = candidates.select(
            "doc_id", F.struct("registers", "n_shingles", "text")
        )
        is_match = F.arrow_udf(
            lambda left, right: self._are_links(left, right), "boolean"
        )
        return (
            pairs.select("doc_id", "pivot")
            .distinct()
            .join(doc_structs.toDF("doc_id", "one"), "doc_id")
            .join(doc_structs.toDF("pivot", "other"), "pivot")
            .filter(is_match("one", "other"))
            .select("doc_id", "pivot")
        )

    def _are_links(self, *sides: pa.StructArray) -> pa.Array:
        registers = (self._unpacked(side.field("registers")) for side in sides)
        sizes = (side.field("n_shingles").to_numpy() for side in sides)
        is_match = self._are_likely(*registers, *sizes)
        texts = [s.field("text") for s in sides]
        get_shingles = lru_cache(4)(self._shingles)
        for row in np.flatnonzero(is_match).tolist():
            is_match[row] = self._are_similar(
                *(get_shingles(side[row].as_py()) for side in texts)
            )
        return pa.array(is_match)

    def _hopefuls(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates that share enough shingles with other groups in their neighbourhood.

        This prunes texts that merely quote the same passage, without any pairwise comparison.
        """

        def hash_shingles(texts: pa.Array) -> pa.Array:
            values, offsets = shingle_hashes(texts, self.shingle_words)
            return to_list_array(values.view(np.int64), offsets)

        shingles = F.explode(map_texts("text", hash_shingles, "array<bigint>")).alias(
            "shingle"
        )
        doc_shingles = candidates.select(
            "main", "doc_id", "group", "n_shingles", shingles
        )
        spans_groups = (F.min("group") < F.max("group")).alias("is_common")
        common = stage(
            doc_shingles.groupBy("main", "shingle")
            .agg(spans_groups)
            .filter("is_common")
        )
        has_min_overlap = 100 * F.count("*") >= self.min_percent * F.min("n_shingles")
        shared = doc_shingles.join(common, ["main", "shingle"], "left_semi").groupBy(
            "main", "doc_id"
        )
        eligible = shared.agg(has_min_overlap.alias("has_enough")).filter("has_enough")
        return stage(candidates.join(eligible, ["main", "doc_id"], "left_semi"))

    def _links_in_tile(self, left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        """Return a minimal edge set with the same connectivity as all matches between two blocks."""
        rows = pa.concat_tables([left_block, right_block]).combine_chunks()
        edges = []
        if len(left_block) and len(right_block):
            ids = rows["doc_id"].to_numpy()
            groups = rows["group"].to_numpy().copy()
            is_right = np.arange(len(rows)) >= len(left_block)
            is_main = groups == rows["main"].to_numpy()
            texts = rows["text"].chunk(0)
            filter_candidates = self._partner_search(rows)
            for row in range(len(left_block)):
                is_candidate = (
                    is_right & (groups != groups[row]) & (is_main | (ids > ids[row]))
                )
                for other in filter_candidates(
                    row, np.flatnonzero(is_candidate)
                ).tolist():
                    shingle_sets = (
                        self._shingles(texts[i].as_py()) for i in (row, other)
                    )
                    if groups[other] != groups[row] and self._are_similar(
                        *shingle_sets
                    ):
                        groups[groups == groups[other]] = groups[row]
                        edges.append(ids[[row, other]])
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
        )

    def _partner_search(
        self, rows: pa.Table
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a filter on a row's candidates by shared band, estimated similarity and overlap."""
        registers = self._unpacked(rows["registers"].chunk(0))
        multipliers = mix64(np.arange(1, self.band_registers + 1, dtype=np.uint64))
        band_hashes = registers.reshape(len(rows), self.bands, -1) @ multipliers
        hashes, offsets = shingle_hashes(rows["text"].chunk(0), self.shingle_words)
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        sizes = np.diff(offsets)

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                (band_hashes[candidates] == band_hashes[row]).any(axis=1)
            ]
            pair_sizes = np.full(len(candidates), sizes[row]), sizes[candidates]
            candidates = candidates[
                self._are_likely(registers[[row]], registers[candidates], *pair_sizes)
            ]
            in_row = np.zeros(len(unique_hashes), bool)
            in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            hits = in_row[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            shared = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return candidates[self._is_enough(shared, sizes[row] + sizes[candidates])]

        return filter_candidates

    def _are_likely(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        threshold = self.min_percent / 100
        margin = _ESTIMATE_MARGIN * math.sqrt(
            threshold * (1 - threshold) / self.registers
        )
        return estimate_similarity(*sketches_and_sizes) >= threshold - margin

    def _are_similar(self, one: set, other: set) -> bool:
        return bool(one) and self._is_enough(len(one & other), len(one) + len(other))

    def _is_enough(self, shared: ArrayLike, size_sum: ArrayLike) -> ArrayLike:
        return 100 * shared >= self.min_percent * (size_sum - shared)

    def _shingles(self, text: str) -> set:
        return shingle_set(text.encode(), self.shingle_words)

    def _unpacked(self, registers: pa.Array) -> np.ndarray:
        return (
            flatten_bytes(registers)[0].view(REGISTER_DTYPE).reshape(-1, self.registers)
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        registers = build_sketches(hashes, offsets, self.registers)
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, iter_lists(hashes, offsets)), pa.binary()
            ),
            "registers": to_binary_array(
                registers.ravel(), np.arange(len(offsets)) * self.registers
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _with_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``group`` to the smallest id in the current connected component of each ``doc_id``."""
    joined = rows.join(components.toDF("doc_id", "smallest"), "doc_id", "left")
    return joined.withColumn("group", F.coalesce("smallest", "doc_id")).drop("smallest")


def _unresolved_neighbourhoods(members: DataFrame) -> DataFrame | None:
    """Return the members of buckets that span multiple groups, or None if there are none.

    Buckets with the same largest group form one neighbourhood, keyed by that group's id in
    ``main``. Each document appears once per neighbourhood, not once per band.
    """
    members = stage(members)
    largest_group = F.min_by("group", F.struct(-F.col("count"), "group")).alias("main")
    buckets = members.groupBy("bucket", "group").count().groupBy("bucket")
    buckets = stage(
        buckets.agg(largest_group, F.count("*").alias("groups")).filter("groups > 1")
    )
    unresolved = members.join(buckets, "bucket").select("main", "doc_id", "group")
    return None if buckets.isEmpty() else unresolved.repartition("doc_id").distinct()


def _block_pairs(rows: DataFrame) -> tuple[GroupedData, GroupedData]:
    """Partition each neighbourhood into blocks so that a cogroup yields every left/right pair.

    The left side holds the rows outside the main group, and the right side holds all rows.
    """
    is_outside_main = F.col("group") != F.col("main")
    row_bytes = F.octet_length("text") + F.length("registers")

    def num_blocks(total_bytes: Column) -> Column:
        return F.ceil(
            F.greatest(
                F.sqrt(total_bytes / _SMALLEST_BLOCK), total_bytes / _LARGEST_BLOCK
            )
        )

    grid_sizes = rows.groupBy("main").agg(
        num_blocks(F.sum(F.when(is_outside_main, row_bytes))).alias("rows"),
        num_blocks(F.sum(row_bytes)).alias("columns"),
    )
    joined = rows.join(stage(grid_sizes.dropna()), "main")

    def group_by_tile(
        side: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        side = side.withColumn(
            hash_axis, F.pmod(F.xxhash64("doc_id"), F.col(f"{hash_axis}s"))
        )
        side = side.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)),
        )
        # Both sides come from the same DataFrame, so re-alias the columns to avoid ambiguity.
        columns = "main", "row", "column", "doc_id", "group", "registers", "text"
        return side.select(*columns).toDF(*columns).groupBy(*columns[:3])

    return group_by_tile(
        joined.filter(is_outside_main), "row", "column"
    ), group_by_tile(joined, "column", "row")
