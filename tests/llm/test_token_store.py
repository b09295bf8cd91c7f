"""Exact round-trip tests for seekable files and token stores."""

import io
import string
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.corpus import tokenizer_file
from larder.llm.encoders import TextEncoder, WordEncoder
from larder.llm.queries import token_store_round_trip
from larder.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from larder.llm.token_store import TokenStore, tokenize
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    with_clashing_columns,
)
from tests.support import collect_tuples

CONTENTS = [(None, b"no id"), (-4, b""), (7, b"seven" * 900), (7, b"again")]
FRAGMENTS = [
    *string.punctuation,
    *"sJÉßÿİ7× \n\u00a0\u030c",
    "the",
    "LL",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return WordEncoder(tokenizer), TextEncoder(tokenizer)


@pytest.fixture
def seekable():
    buffer = io.BytesIO()
    writer = FrameWriter(buffer)
    for doc_id, content in CONTENTS:
        writer.add(doc_id, content)
    writer.finish()
    return buffer.getvalue()


def expected_rows(vocabulary, texts_by_id, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for _, text in texts_by_id
    )
    sequences = [[*encoding.ids, end_id] for encoding in encodings]
    return [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), token_ids, offset in zip(
            texts_by_id, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]


def test_frames_support_random_access_and_standard_zstd_readers(seekable):
    reader = FrameReader(io.BytesIO(seekable))
    contents = [content for _, content in CONTENTS]
    assert (reader.unnamed, reader.doc_ids.tolist()) == (1, [-4, 7, 7])
    assert [reader.read(index) for index in (3, 2, 1, 0)] == contents[::-1]
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        seekable, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(contents)


def test_corruption_is_detected_and_isolated_to_its_frame(seekable):
    # Simulate corruption. A frame this short is stored uncompressed, so it can be edited directly.
    reader = FrameReader(io.BytesIO(seekable.replace(b"again", b"agaim")))
    assert reader.read(2) == CONTENTS[2][1]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(3)
    for length in (0, len(seekable) - 1):
        with pytest.raises(CorruptFileError, match="seek table"):
            FrameReader(io.BytesIO(seekable[:length]))


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("a".join), max_size=5
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    texts = pa.array(
        [*texts, " ".join(f"Été{fragment}{fragment}." for fragment in FRAGMENTS)]
    )
    word_encoded, text_encoded = (
        [part.tolist() for part in e.encode(texts)] for e in encoders
    )
    assert word_encoded == text_encoded


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")))


def test_token_store_round_trip_matches_reference_tokenizer(spark, corpus):
    expected = expected_rows("word_bpe_49k.json", read_texts(corpus).items(), 2)
    assert collect_tuples(token_store_round_trip(spark, corpus)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]


@pytest.mark.parametrize(
    "vocabulary, end_id, by_word",
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_edge_case_rows_are_stored_in_order_and_retrievable_by_id(
    spark, tmp_path, vocabulary, end_id, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(90),
        generate_text(90),
        generate_text(40, 1),
    ]
    ids = [None, -5, 0, 1, 2, 3, 8, 20, 20, 2**62]
    docs = with_clashing_columns(documents(spark, texts[::-1], ids[::-1]))
    tokens = tokenize(docs, tokenizer_file(vocabulary), end_id, by_word)
    store = TokenStore(spark, str(tmp_path / "a store")).write(tokens, shards=4)
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "a store" / "shard-000001-lost.zst").write_bytes(b"half a frame")

    expected = expected_rows(vocabulary, list(zip(ids, texts)), end_id)
    assert collect_tuples(store.read()) == expected
    lookup_df = make_df(spark, zip([20, 20, -5, 7, -99, 2**62, None]), doc_id="bigint")
    assert collect_tuples(store.read(lookup_df)) == [
        row for row in expected if row[0] in (-5, 20, 2**62)
    ]


def test_empty_input_produces_empty_store(spark, tmp_path):
    tokens = tokenize(
        documents(spark, []), tokenizer_file("word_bpe_49k.json"), 2, by_word=True
    )
    assert collect_tuples(TokenStore(spark, str(tmp_path)).write(tokens).read()) == []
