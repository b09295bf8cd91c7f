"""Test text slicing, word splitting, shingling and range partitioning."""

from bisect import bisect_right

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm.arrays import iter_lists
from larder.llm.shingles import shingle_hashes, shingle_set
from larder.llm.tables import range_boundaries, range_index
from larder.llm.texts import map_texts, iter_slices, split_on_whitespace
from tests.llm.corpora import make_shingles, split_words
from tests.support import collect_tuples

TEXTS = st.lists(st.text("abAÉé \t\n\x0b\x1f\u00a0", max_size=14), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.vocabulary.take(ids).to_pylist()
        for ids in iter_lists(words.ids, words.bounds)
    ]
    assert actual == [[word.encode() for word in split_words(text)] for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    exact = [make_shingles(text, width) for text in texts]
    hashed = [
        set(hashes)
        for hashes in iter_lists(*shingle_hashes(pa.array(texts, pa.string()), width))
    ]
    for sets in (hashed, [shingle_set(text.encode(), width) for text in texts]):
        overlaps = [len(left & right) for left in sets for right in sets]
        assert overlaps == [len(left & right) for left in exact for right in exact]


def test_slicing_does_not_split_or_drop_texts():
    texts = ["abc", "", "defghijklmnop", "q", "r", "stuv", ""]
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 4)]
    assert chunks == [["abc", "", "defghijklmnop"], ["q", "r", "stuv"], [""]]


def test_map_texts_replaces_invalid_utf8(spark):
    invalid_text = F.lit(b"a\xffb").cast("string")
    mapped_text = map_texts(invalid_text, lambda texts: texts, "string")
    assert collect_tuples(spark.range(1).select(mapped_text)) == [("a�b",)]


def test_range_partitions_are_balanced_and_match_binary_search(spark):
    df = spark.range(-50, 90)
    boundaries = range_boundaries(df, "id", 7)
    indices = [
        index
        for _, index in collect_tuples(
            df.select("id", range_index(F.col("id"), boundaries))
        )
    ]
    assert indices == [bisect_right(boundaries, value) for value in range(-50, 90)]
    assert all(17 <= indices.count(index) <= 23 for index in range(7))
