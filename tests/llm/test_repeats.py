"""Test suffix arrays and repeated-passage removal against brute-force implementations."""

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm.queries import repeated_passage_removal
from larder.llm.repeats import RepeatedPassageDetector
from larder.llm.suffix_arrays import permuted_lcp, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_texts,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_tuples


def brute_force_remove_repeats(texts, width):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(c[i : i + width]) for i in range(len(c) - width + 1)] for c in contents
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    for content, doc_hashes in zip(contents, window_hashes):
        mask = bytearray(b"k" * len(content))
        for start in (i for i, h in enumerate(doc_hashes) if counts[h] > 1):
            mask[start : start + width] = b"r" * width
        kept_bytes = b"".join(
            content[slice(*match.span())] for match in re.finditer(b"k+", mask)
        )
        yield [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"r+", mask)
        ], kept_bytes


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = [*symbols * repeats, 0]
    order = suffix_array(np.array(text, np.uint16))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    _, plcp = permuted_lcp(np.array(text, np.uint16), order)
    expected = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
    ]
    assert plcp[order].tolist() == [0, *expected]


def test_suffix_array_handles_many_distinct_substrings():
    symbols = np.random.default_rng(0).integers(1, 200, 220_000)
    text = np.concatenate([symbols, symbols[:5000], [0]]).astype(np.uint16)
    order = suffix_array(text)
    next_rank = np.append(np.argsort(order)[1:], 0)
    assert (np.diff((text.astype(int) * len(text) + next_rank)[order]) > 0).all()


def test_repeated_passage_removal_matches_brute_force(spark, corpus):
    texts = read_texts(corpus)
    sizes = [len((text or "").encode()) for text in texts.values()]
    expected = brute_force_remove_repeats(texts.values(), 400)
    assert collect_tuples(repeated_passage_removal(spark, corpus)) == [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, (spans, kept_bytes) in zip(texts, sizes, expected)
    ]


def test_removal_handles_small_shards_and_frequent_passages(spark):
    passage = "Thirty bytes, no more or less."
    short_line = "<a line of twenty-nine bytes>"
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(8, i)}{passage if i % 3 else short_line}{generate_text(8, -i - 100)}"
            for i in range(60)
        ),
        *["an exact copy, which is long enough"] * 20,
        *["a short copy"] * 2,
        "x" * 30,
        "y" * 31,
        "é" * 900,
        "split over two texts, this",
        " never counts as one string",
        "split over two texts, this never counts as one string",
        generate_text(30, 7) + "|" + generate_text(30, 7)[20:90],
    ]
    docs = with_clashing_columns(documents(spark, texts, [None, 1] * (len(texts) // 2)))
    result_df = RepeatedPassageDetector(
        min_bytes=30, anchor_bytes=8, shard_bytes=300
    ).remove(docs)
    assert result_df.columns == [*docs.columns, "removed", "kept_bytes"]
    rows = result_df.select("text", "removed", "kept_bytes").toArrow().to_pylist()
    expected = dict(zip(texts, brute_force_remove_repeats(texts, 30)))
    assert Counter(row["text"] for row in rows) == Counter(texts)
    assert all(
        (row["removed"], row["kept_bytes"]) == expected[row["text"]] for row in rows
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    class BatchSizeCheckingDetector(RepeatedPassageDetector):
        def _cut_batches(self, batches):
            for batch in batches:
                if batch.nbytes > 3 << 20:
                    raise MemoryError(f"A batch of {batch.nbytes} bytes")
                yield from super()._cut_batches([batch])

    text = F.format_string(
        "<%s>", F.repeat(F.sha2(F.col("id").cast("string"), 256), 1600)
    )
    result_df = BatchSizeCheckingDetector().remove(
        spark.range(60, numPartitions=1).select(text.alias("text"))
    )
    assert (
        result_df.select("removed", "kept_bytes").collect()
        == [([(1, 102_401)], b"<>")] * 60
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_removes_spans_without_python_udfs_even_mid_character(spark):
    texts = [
        "é the same passage è, and © the same passage é",
        "nothing in common",
        None,
    ]
    result_df = RepeatedPassageDetector(min_bytes=12, anchor_bytes=4).remove(
        documents(spark, texts)
    )
    assert not re.search("EvalPython|InArrow|InPandas", physical_plan(result_df))
    rows = result_df.orderBy("doc_id").toArrow().to_pylist()
    assert [(r["removed"], r["kept_bytes"]) for r in rows] == list(
        brute_force_remove_repeats(texts, 12)
    )
    assert rows[0]["kept_bytes"] == b"\xc3\xa8, and \xc2\xa9"


def test_empty_input_returns_no_rows(spark):
    assert RepeatedPassageDetector().remove(documents(spark, [])).collect() == []
