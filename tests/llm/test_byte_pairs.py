"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm.arrays import iter_lists
from larder.llm.byte_pairs import BytePairTokenizer, merge_by_heap
from larder.llm.corpus import load_standard_bpe
from larder.llm.queries import byte_pair_round_trip
from larder.llm.word_boundaries import SPLIT_PATTERN, split_for_merging
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_texts,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_tuples

FRAGMENTS = [*"' '\n\tstmdSé漢1٣²!🙂\u00a0\u3000\x1c\x85\u0301", "re", "ll", "ve"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_bpe()


def make_reference_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    encoding = tiktoken.Encoding("test", **options)
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_pretokenization_matches_split_pattern(texts):
    words = split_for_merging(pa.array(texts, pa.string()))
    actual = [
        words.vocabulary.take(ids).to_pylist()
        for ids in iter_lists(words.ids, words.bounds)
    ]
    assert actual == [
        [w.encode() for w in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]


def test_heap_merge_matches_tiktoken(vocabulary):
    encode = make_reference_encoder(vocabulary.ranks)
    for word in ("a" * 1001, "=" * 700, generate_text(900).replace(" ", "")):
        assert merge_by_heap(word.encode(), vocabulary.ranks) == encode(word)


def test_query_matches_tiktoken_and_round_trips_text(spark, corpus, vocabulary):
    encode = make_reference_encoder(vocabulary.ranks)
    assert collect_tuples(byte_pair_round_trip(spark, corpus)) == [
        (
            doc_id,
            len(encode(text)),
            sha256(" ".join(map(str, encode(text)))),
            sha256(text or ""),
        )
        for doc_id, text in read_texts(corpus).items()
    ]


def test_encodes_out_of_lexicon_words_without_shuffle(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300),
        generate_text(300),
        "aaaaaaa " * 3,
        "é" * 128,
        "é" * 129 + " x",
    ]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "ids", F.lit("replaced")
    )
    encoded = vocabulary.encode(docs, lexicon_words=4)
    encode = make_reference_encoder(vocabulary.ranks)
    assert encoded.columns == docs.columns and ") Exchange" not in physical_plan(
        encoded
    )
    assert collect_tuples(
        encoded.select("doc_id", "ids", vocabulary.decode("ids"))
    ) == [(n, encode(text), (text or "").encode()) for n, text in enumerate(texts)]


def test_merges_follow_ranks_even_when_not_in_training_order(spark):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aba",
        b"bc",
        b"ab",
        b"abc",
        b"aa",
        b"xyz",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["ababab", "aabcab", "aaaaa", "xyz", "xyzxyz", "abcabac"]
    encoded = BytePairTokenizer(ranks).encode(documents(spark, texts), lexicon_words=0)
    expected = map(make_reference_encoder(ranks), texts)
    assert collect_tuples(encoded.select("doc_id", "ids")) == list(enumerate(expected))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        BytePairTokenizer({b"a": 0})
