"""Byte-level BPE tokenization, with merges implemented using Spark's higher-order functions.

``BytePairTokenizer.merged`` applies the ranked merges to a word's bytes with ``F.aggregate``,
looking up ranks in a literal map. It runs once per distinct frequent word in the corpus, and inline
for rare words. Python only pre-tokenizes the texts and copies the frequent words' token ids, so the
texts are never shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import to_list_array, flat, flatten_bytes
from larder.llm.lexicon import (
    LEXICON_SCHEMA,
    LEXICON_WORDS,
    frequent_words,
    lookup_token_ids,
    read_lexicon,
    write_lexicon,
)
from larder.llm.tables import array_literal, literal, release_freed_memory
from larder.llm.texts import stream_texts
from larder.llm.word_boundaries import split_for_merging

# Merging in Spark is quadratic in word length. Longer words use an equivalent heap-based merge.
MAX_FOLDED_BYTES = 256
# Sentinel for the rank of an unmergeable pair, and for the padding token at either end of a word.
_NO_RANK = 2**31 - 1


class BytePairTokenizer:
    """A BPE tokenizer in which a token's id is also the rank of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        # A token always comes from the same pair: the last one merged when encoding its own bytes.
        splits = (
            (merge_by_heap(token, ranks, fewest=2), rank)
            for token, rank in ranks.items()
        )
        self._merges = {tuple(pair): rank for pair, rank in splits if len(pair) == 2}

    @classmethod
    def load(cls, path: str) -> BytePairTokenizer:
        """Read a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in entries})

    def encode(
        self,
        docs: DataFrame,
        output_col: str = "ids",
        lexicon_words: int = LEXICON_WORDS,
    ) -> DataFrame:
        """Tokenize ``text``, adding or replacing ``output_col`` with the token ids.

        Null or empty text yields no ids. Special tokens are not recognized and are encoded as text.
        """
        frequent_df = frequent_words(docs, split_for_merging, lexicon_words)
        byte_values = F.transform(F.split(F.decode("word", "ISO-8859-1"), ""), F.ascii)
        lexicon_df = frequent_df.withColumn("ids", self.merged(byte_values))
        release_freed_memory(docs.sparkSession)
        lexicon_path = write_lexicon(lexicon_df)
        cache = docs.sparkSession.sparkContext.broadcast(
            _WordCache(lexicon_path, self.ranks)
        )

        segments = stream_texts(
            "text",
            lambda texts: _pre_encode_segments(texts, cache.value),
            "array<array<int>>",
        )
        encoded = F.transform(
            segments, lambda seg, i: F.when(i % 2 == 0, seg).otherwise(self.merged(seg))
        )
        release_freed_memory(docs.sparkSession)
        return docs.withColumn(output_col, F.flatten(encoded))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Unknown ids are skipped, and null input returns null."""
        tokens = [""] * self.size
        for token, rank in self.ranks.items():
            tokens[rank] = base64.b64encode(token).decode()
        # array_join requires strings; casting between binary and string preserves the bytes.
        vocab = literal(tokens, "array<binary>").cast("array<string>")
        return F.array_join(
            F.transform(ids, lambda token: F.get(vocab, token)), ""
        ).cast("binary")

    def merged(self, byte_values: Column) -> Column:
        """Encode a non-empty word by merging its lowest-ranked pair until no merge applies.

        Each array element packs the rank of a token's merge with the next token (high bits) and the
        token id (low bits). The array minimum is therefore the next merge, and only two ranks need
        to be looked up after each merge.
        """
        byte_ids = [self.ranks[bytes([byte])] for byte in range(256)]
        is_byte_pair = frozenset(byte_ids).issuperset
        byte_merges = {
            pair: rank for pair, rank in self._merges.items() if is_byte_pair(pair)
        }
        sentinel = F.array(F.lit(_NO_RANK << 32 | _NO_RANK))

        def merge_at(word: Column, pos: Column) -> Column:
            token = _high_bits(F.element_at(word, pos))
            left, right = (
                _low_bits(F.element_at(word, pos + offset)) for offset in (-1, 2)
            )
            pairs = F.array(_pack_pair(left, token), _pack_pair(token, right))
            ranked = F.transform(pairs, lambda pair: _lookup_merge(pair, self._merges))
            return F.concat(
                F.slice(word, 1, pos - 2), ranked, F.slice(word, pos + 2, F.size(word))
            )

        def merge_best_pair(word: Column, _: Column) -> Column:
            best_pos = F.array_position(word, F.array_min(word)).cast("int")
            is_done = _high_bits(F.array_min(word)) == _NO_RANK
            return F.when(is_done, word).otherwise(
                _let(best_pos, lambda pos: merge_at(word, pos))
            )

        def apply_merges(ids: Column) -> Column:
            def pair_with_next(token: Column, index: Column) -> Column:
                return _pack_pair(
                    token, F.coalesce(F.get(ids, index + 1), F.lit(_NO_RANK))
                )

            ranked = F.transform(
                F.transform(ids, pair_with_next),
                lambda p: _lookup_merge(p, byte_merges),
            )
            padded = F.concat(sentinel, ranked, sentinel)
            return F.aggregate(
                ids,
                padded,
                merge_best_pair,
                lambda word: F.slice(word, 2, F.size(word) - 2),
            )

        byte_to_id = literal(byte_ids, "array<bigint>")
        packed = _let(
            F.transform(byte_values, lambda byte: F.get(byte_to_id, byte)), apply_merges
        )
        return F.transform(packed, lambda entry: _low_bits(entry).cast("int"))


@dataclass(frozen=True)
class _WordCache:
    """Precomputed token ids by word, loaded once per worker and cached with the broadcast."""

    address: str
    ranks: Mapping[bytes, int]

    @cached_property
    def lexicon(self) -> pa.Table:
        # A word that is itself a token encodes to that token, even if no merges produce it.
        tokens = [list(self.ranks), [[rank] for rank in self.ranks.values()]]
        return pa.concat_tables(
            [read_lexicon(self.address), pa.table(tokens, schema=LEXICON_SCHEMA)]
        )


def _pack_pair(high: Column, low: Column) -> Column:
    return F.shiftleft(high, 32).bitwiseOR(low)


def _high_bits(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def _low_bits(packed: Column) -> Column:
    return packed.bitwiseAND(2**32 - 1)


def _lookup_merge(pair: Column, merges: Mapping[tuple[int, int], int]) -> Column:
    """Return a pair's merge rank packed with its first token.

    Spark map lookups scan the keys linearly, so the merges are bucketed into many small maps.
    """
    num_buckets = len(merges) * 5 // 8 | 1
    packed = ((left << 32 | right, rank) for (left, right), rank in merges.items())
    entries = np.fromiter(packed, (np.int64, 2), len(merges))
    entries = entries[np.argsort(entries[:, 0] % num_buckets, kind="stable")]
    offsets = np.searchsorted(entries[:, 0] % num_buckets, np.arange(num_buckets + 1))
    buckets = (dict(entries[start:end].tolist()) for start, end in pairwise(offsets))
    maps = array_literal(buckets, "map<string, bigint>").cast(
        "array<map<bigint, bigint>>"
    )
    rank = F.try_element_at(F.get(maps, (pair % num_buckets).cast("int")), pair)
    return _pack_pair(F.coalesce(rank, F.lit(_NO_RANK)), _high_bits(pair))


def merge_by_heap(
    word: bytes, ranks: Mapping[bytes, int], fewest: int = 1
) -> list[int]:
    """Encode a word in O(n log n) time, stopping early if only ``fewest`` tokens remain."""
    size = len(word)
    # Linked list indexed by start byte: token end (0 if no token starts there) and previous start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < size:
            if (rank := ranks.get(word[start : ends[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, ends[middle]))

    for start in range(size):
        push_candidate(start)
    num_tokens = size
    while heap and num_tokens > fewest:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            num_tokens -= 1
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _pre_encode_segments(texts: pa.Array, cache: _WordCache) -> pa.Array:
    """Split each text into alternating segments: final token ids, then an unmerged word's bytes."""
    words = split_for_merging(texts)
    lexicon = cache.lexicon
    ranks = cache.ranks
    entries, is_missing = lookup_token_ids(
        words.vocabulary, lexicon, lambda rare: _initial_token_ids(rare, ranks)
    )
    needs_merge = is_missing & (
        pc.binary_length(words.vocabulary).to_numpy() <= MAX_FOLDED_BYTES
    )
    values, word_offsets = flat(entries.take(words.ids))
    merge_indices = np.flatnonzero(needs_merge[words.ids])
    split_points = np.sort(
        np.concatenate([words.bounds, merge_indices, merge_indices + 1])
    )
    text_offsets = np.arange(len(words.bounds)) + 2 * np.searchsorted(
        merge_indices, words.bounds
    )
    return to_list_array(
        to_list_array(values, word_offsets[split_points]), text_offsets
    )


def _initial_token_ids(words: pa.Array, ranks: Mapping[bytes, int]) -> pa.Array:
    """Return each word's byte values, or its final token ids if it exceeds ``MAX_FOLDED_BYTES``."""
    data, offsets = flatten_bytes(words)
    long_indices = np.flatnonzero(np.diff(offsets) > MAX_FOLDED_BYTES)
    encoded = [
        merge_by_heap(word, ranks) for word in words.take(long_indices).to_pylist()
    ]
    byte_values = to_list_array(data.astype(np.int32), offsets)
    indices = np.arange(len(words))
    indices[long_indices] = len(words) + np.arange(len(long_indices))
    return pa.concat_arrays([byte_values, pa.array(encoded, byte_values.type)]).take(
        indices
    )
