"""Tests for SetSketch, and for near-duplicate grouping against a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from larder.llm import near_duplicates, set_sketch
from larder.llm.arrays import lengths_to_offsets, mix64
from larder.llm.near_duplicates import NearDuplicateDetector
from larder.llm.queries import near_duplicate_groups
from larder.registry import load_reference_sql
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    generate_text,
    make_shingles,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_tuples


def sketches(*sets):
    hashes = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return set_sketch.build_sketches(
        hashes, lengths_to_offsets([len(members) for members in sets]), 512
    )


def brute_force_groups(texts, width):
    shingle_sets, groups = [make_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(a & b) >= 80 * len(a | b) > 0:
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def test_merged_sketches_equal_sketch_of_union():
    small, large, union, empty = sketches(range(3), range(2, 9000), range(9000), [])
    assert (set_sketch.merge(small, large) == union).all()
    assert (set_sketch.merge(small, empty) == sketches(range(3))[0]).all()


@pytest.mark.parametrize(
    "one, other",
    [
        (range(9), range(1, 10)),
        (range(900), range(300, 1200)),
        (range(40), range(160)),
        ([1], [2]),
    ],
)
def test_estimated_similarity_is_close_to_exact_jaccard(one, other):
    sizes = np.array([[len(one)], [len(other)]])
    (estimate,) = set_sketch.estimate_similarity(*sketches(one, other)[:, None], *sizes)
    assert estimate == pytest.approx(
        len({*one} & {*other}) / len({*one, *other}), abs=0.06
    )


def test_query_matches_reference_sql(spark, corpus):
    groups = near_duplicate_groups(spark, corpus)
    assert_matches_sql(groups, load_reference_sql(near_duplicate_groups), corpus)


def test_groups_match_brute_force_with_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SMALLEST_BLOCK", 3_000)
    rng = Random(5)
    words = [f"w{n}" for n in range(400)]
    chain = [words[start : start + 20] for start in range(0, 24, 2)]
    near_threshold = [words[50:54], words[50:55], words[100:179], words[100:200]]
    shared_prefix = [
        [*words[200:240], *(f"own{n}-{k}" for k in range(6))] for n in range(25)
    ]
    high_overlap = [words[300:325] + rng.sample(words[330:360], 8) for _ in range(60)]
    texts = [
        " ".join(text)
        for text in (*chain, *near_threshold, *shared_prefix, *high_overlap)
    ]
    texts += [texts[20] + " more", *[texts[0].upper()] * 50]
    rng.shuffle(texts)
    actual = NearDuplicateDetector(shingle_words=1).groups(documents(spark, texts))
    assert collect_tuples(actual) == brute_force_groups(texts, 1)


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(200)
    texts = [
        text,
        text + " again",
        text,
        text,
        None,
        "",
        "",
        text,
        generate_text(200, 1),
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [7, 3, 9, 9, 1, 2, 2, None, 4])
    )
    deduplicated = NearDuplicateDetector().drop(docs)
    assert deduplicated.columns == docs.columns
    rows = collect_tuples(deduplicated)
    assert [row[0] for row in rows] == [None, 1, 2, 3, 4]
    assert {row[5:] for row in rows} == {CLASHING_COLUMNS}
