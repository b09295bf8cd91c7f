"""Exact substring deduplication: remove all repeated passages using sharded suffix arrays.

A window is a substring of length ``min_bytes``. Its anchor (minimizer) is the smallest hash of its
short substrings, so identical windows have the same anchor. Texts are split into chunks (keyed by
the ``piece`` column) of consecutive windows that share an anchor, and chunks are sharded by anchor.
All occurrences of a window therefore land in the same shard and are adjacent in its suffix array.
The result is equivalent to using a single suffix array over the whole corpus.

Only hashes are shuffled at first, so duplicate chunks are counted before any text is moved. An
anchor needs a suffix array search only if it occurs more than once and has a chunk that occurs
exactly once, since a duplicate chunk is already known to be repeated in full. Chunks with a skewed
anchor that exceeds one shard are split again using longer substrings, up to the full window, at
which point distinct windows no longer share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import GOLDEN_GAMMA, flatten_bytes, mix64, concat_ranges
from larder.llm.suffix_arrays import permuted_lcp, suffix_array
from larder.llm.tables import unique_column_name, stage
from larder.operators.frames import top_per_group
from larder.settings import session_defaults, get_shuffle_partitions

_PIECES_SCHEMA = """
    owner binary, start int, length int, anchor bigint, piece binary, copies bigint, uses bigint
"""
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_WINDOWS_PER_BATCH = 1 << 15
_MAX_PIECE_WINDOWS = 512
_ANCHOR_GROWTH = 4
# Executors hold several off-heap copies of each batch and retain much of that memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds all bytes covered by a repeated substring of at least ``min_bytes``.

    ``anchor_bytes`` and ``shard_bytes`` only affect how the work is partitioned. A shard needs
    about 50 times its size in memory and may be up to twice as large as ``shard_bytes``.
    """

    min_bytes: int = 400
    anchor_bytes: int = 32
    shard_bytes: int = 2 << 20

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return all rows with the ``removed`` and ``kept_bytes`` columns added or replaced.

        ``removed`` lists the merged spans as ``start`` and ``end`` UTF-8 byte offsets.
        ``kept_bytes`` is binary because a span may end mid-character. All occurrences are removed,
        including those that overlap, appear within one text, or come from duplicate rows. Matches
        never cross document boundaries. Null text is treated as empty, and ids are ignored.
        """
        content = F.coalesce("text", F.lit("")).cast("binary")
        text_hash = F.unhex(F.substring(F.sha2(content, 256), 1, 32))
        texts = docs.select(text_hash, content, F.lit(1).cast("bigint")).toDF(
            "owner", "bytes", "copies"
        )
        spans = _merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
        with session_defaults(docs.sparkSession, _SMALL_BATCH_CONF):
            spans_df = stage(self._covered(texts).groupBy("owner").agg(spans))
        match_col = unique_column_name(docs, "found")
        spans_df = spans_df.select(F.struct("*").alias(match_col)).hint("shuffle_hash")
        removed = F.coalesce(F.col(match_col)["spans"], F.array().cast(_SPANS_TYPE))
        return (
            docs.join(spans_df, text_hash == F.col(match_col)["owner"], "left")
            .withColumns(
                {"removed": removed, "kept_bytes": _remove_spans(content, removed)}
            )
            .drop(match_col)
        )

    def _covered(self, texts: DataFrame) -> DataFrame:
        """Return the ``start``/``end`` spans that cover each ``owner``'s repeated windows."""
        chunks = stage(texts.mapInArrow(self._cut_batches, _PIECES_SCHEMA))
        anchor_counts = chunks.groupBy("anchor").agg(F.sum("uses").alias("uses"))
        repeated_anchors = stage(anchor_counts.filter("uses > 1").select("anchor"))
        candidates = stage(
            chunks.join(repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        )
        location = F.min(F.struct("owner", "start", "length", "anchor")).alias("place")
        distinct_chunks = candidates.groupBy("piece").agg(
            location, F.sum("copies").alias("copies")
        )
        distinct_chunks = stage(distinct_chunks.select("piece", "copies", "place.*"))
        anchor_stats = distinct_chunks.groupBy("anchor").agg(
            F.sum("length").alias("load"), F.min("copies").alias("fewest")
        )
        anchors_to_search = stage(anchor_stats.filter("fewest = 1"))
        chunks_to_search = stage(
            _with_bytes(distinct_chunks.join(anchors_to_search, "anchor"), texts)
        )

        is_skewed = (F.col("load") > self.shard_bytes) & (
            self.anchor_bytes < self.min_bytes
        )
        full_chunk_spans = distinct_chunks.filter("copies > 1").select(
            "piece", F.lit(0), "length"
        )
        chunk_spans = full_chunk_spans.union(
            self._search(chunks_to_search.filter(~is_skewed))
        )
        if not anchors_to_search.filter(is_skewed).isEmpty():
            refined_detector = replace(
                self, anchor_bytes=self.anchor_bytes * _ANCHOR_GROWTH
            )
            skewed_chunks = chunks_to_search.filter(is_skewed).select(
                "owner", "bytes", "copies"
            )
            chunk_spans = chunk_spans.union(refined_detector._covered(skewed_chunks))
        return candidates.join(
            stage(chunk_spans.toDF("piece", "first", "last")), "piece"
        ).select(
            "owner",
            (F.col("start") + F.col("first")).alias("start"),
            (F.col("start") + F.col("last")).alias("end"),
        )

    def _search(self, chunks: DataFrame) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._search_shard, _iter_shards(batches, self.shard_bytes))

        return (
            chunks.repartition(get_shuffle_partitions(chunks.sparkSession), "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(search_shards, "owner binary, start int, end int")
        )

    def _search_shard(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        """Find repeated windows in chunks that occur once, using the LCP of adjacent suffixes."""
        data, offsets = flatten_bytes(shard["bytes"])
        # Sentinel 1 terminates each chunk, and sentinel 0 terminates the shard.
        text = np.append(np.insert(data + np.uint16(2), offsets[1:], 1), np.uint16(0))
        chunk_starts = offsets + np.arange(len(offsets))
        neighbours, lcp = permuted_lcp(text, suffix_array(text))
        is_repeated = lcp >= self.min_bytes
        is_repeated[neighbours[is_repeated]] = True
        is_repeated[:-1] &= np.repeat(
            shard["copies"].to_numpy() == 1, np.diff(chunk_starts)
        )
        is_repeated[:-1] &= _valid_window_mask(
            np.diff(chunk_starts), self.min_bytes + 1
        )

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        chunk_indices = np.searchsorted(chunk_starts, run_starts, "right") - 1
        columns = {
            "owner": shard["owner"].take(chunk_indices),
            "start": (run_starts - chunk_starts[chunk_indices]).astype(np.int32),
            "end": (run_ends - chunk_starts[chunk_indices] + self.min_bytes - 1).astype(
                np.int32
            ),
        }
        return pa.record_batch(columns)

    def _cut_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            is_valid = _valid_window_mask(np.diff(offsets), self.min_bytes)
            block_starts = range(0, len(data) - self.min_bytes + 1, _WINDOWS_PER_BATCH)
            if not block_starts:
                continue
            starts, ends, anchors, counts = np.hstack(
                [self._cut(data, is_valid, i) for i in block_starts]
            )
            view, row_indices = (
                memoryview(data),
                np.searchsorted(offsets, starts, "right") - 1,
            )
            chunks = (
                view[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            )
            columns = {
                "owner": batch["owner"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors,
                "piece": pa.array(map(xxhash.xxh3_128_digest, chunks), pa.binary()),
                "copies": batch["copies"].take(row_indices),
                "uses": batch["copies"].to_numpy()[row_indices] * counts,
            }
            yield pa.record_batch(columns)

    def _cut(
        self, data: np.ndarray, is_valid: np.ndarray, block_start: int
    ) -> np.ndarray:
        """Split one block of bytes into chunks. Return their starts, ends, anchors and anchor counts.

        A chunk with internal repetition contains its anchor more than once.
        """
        block = data[
            block_start : block_start + _WINDOWS_PER_BATCH + self.min_bytes - 1
        ]
        anchor_bytes = min(self.anchor_bytes, self.min_bytes)
        anchors, anchor_hits = _anchors(block, anchor_bytes, self.min_bytes)
        is_valid = is_valid[block_start : block_start + len(anchors)]
        splits = (
            np.flatnonzero(
                (anchors[1:] != anchors[:-1]) | (is_valid[1:] != is_valid[:-1])
            )
            + 1
        )
        starts = np.append(0, splits)
        ends = np.append(splits, len(anchors))
        # The anchor never changes in periodic text, so split long runs at fixed intervals.
        n_chunks = -((starts - ends) // _MAX_PIECE_WINDOWS) * is_valid[starts]
        starts = (
            np.repeat(starts, n_chunks)
            + concat_ranges(0 * n_chunks, n_chunks) * _MAX_PIECE_WINDOWS
        )
        ends = np.minimum(np.repeat(ends, n_chunks), starts + _MAX_PIECE_WINDOWS)
        counts = (
            1
            + anchor_hits.searchsorted(ends)
            - anchor_hits.searchsorted(starts, "right")
        )
        byte_ends = block_start + ends + self.min_bytes - 1
        return np.stack(
            [block_start + starts, byte_ends, anchors[starts].view(np.int64), counts]
        )


def _valid_window_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Mark positions in concatenated strings where a window of ``width`` fits within one string."""
    window_counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.stack([window_counts, lengths - window_counts], axis=1).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def _anchors(
    data: np.ndarray, anchor_bytes: int, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each window's anchor and the indices of windows that end with their anchor.

    The anchor is the minimum substring hash. Hashes and sliding minima are computed by doubling.
    """
    hashes = data + GOLDEN_GAMMA
    for shift in _doubling_steps(anchor_bytes):
        prefix_hashes = hashes[:-shift] * GOLDEN_GAMMA
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) + hashes[shift:]
    minima = hashes = mix64(hashes)
    for shift in _doubling_steps(window_bytes - anchor_bytes + 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return minima, np.flatnonzero(hashes[window_bytes - anchor_bytes :] == minima)


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _with_bytes(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each chunk's ``bytes`` from its source text, using the chunk hash as ``owner``."""
    meta_cols = ("copies", "length", "anchor", "load")
    chunk_list = F.collect_list(F.struct("piece", "start", *meta_cols)).alias("cuts")
    chunks_by_owner = chunks.groupBy("owner").agg(chunk_list)

    def extract_chunk(chunk: Column) -> Column:
        content = F.substring("bytes", chunk["start"] + 1, chunk["length"]).alias(
            "bytes"
        )
        return F.struct(
            chunk["piece"].alias("owner"),
            content,
            *(chunk[c].alias(c) for c in meta_cols),
        )

    sources = top_per_group(texts.drop("copies"), ["owner"], ["owner"], 1)
    return sources.join(chunks_by_owner, "owner").select(
        F.inline(F.transform("cuts", extract_chunk))
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor into shards, keeping all rows for an anchor together."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        cum_bytes = rows["length"].to_numpy().cumsum()
        start = 0
        while (cutoff := cum_bytes.searchsorted(cum_bytes[start] + shard_bytes)) < len(
            rows
        ):
            end = anchors.searchsorted(anchors[cutoff], "right")
            if end == len(rows):
                break
            yield rows[start:end]
            start = end
        pending = [rows[start:]]
    yield from pending


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order."""

    def merge(endpoints: Column) -> Column:
        starts = endpoints["start"]
        ends = endpoints["end"]
        last_index = F.size(ends) - 1
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (end < F.get(starts, i + 1))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    sorted_endpoints = (
        F.sort_array(spans[field]).alias(field) for field in ("start", "end")
    )
    return _let(F.struct(*sorted_endpoints), merge)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``content``. Spans must be sorted and non-overlapping."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
        # Only strings can be concatenated in one pass. The casts preserve even invalid UTF-8.
        return F.concat_ws("", gaps.cast("array<string>")).cast("binary")

    return _let(content, concat_gaps)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than per array element."""
    return F.transform(F.array(value), func)[0]
