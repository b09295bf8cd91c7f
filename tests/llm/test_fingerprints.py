"""Tests comparing fingerprint similarity with the exact Jaccard similarity of shingles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.fingerprints import Fingerprinter, to_hex, densify
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    jaccard,
    generate_text,
    make_shingles,
)
from tests.support import physical_plan, collect_tuples


def compute_similarities(spark, fingerprinter, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = make_df(spark, rows, n="int", a="string", b="string")
    fingerprints = df.withColumns(
        {name: fingerprinter.fingerprint(name) for name in "ab"}
    )
    return np.array(
        [
            value
            for _, value in collect_tuples(
                fingerprints.select("n", fingerprinter.likeness("a", "b"))
            )
        ]
    )


@pytest.mark.parametrize("bits, tolerance", [(1, 0.16), (4, 0.12)])
def test_similarity_is_accurate_and_unbiased_for_short_and_long_texts(
    spark, bits, tolerance
):
    pairs = [
        [
            f"{generate_text(size * overlap_factor, seed)} {generate_text(size, seed + 100 * side)}"
            for side in (1, 2)
        ]
        for seed, (size, overlap_factor) in enumerate(
            [(4, 3), (30, 1), (200, 2), (900, 8)] * 10
        )
    ]
    expected = [jaccard(*(make_shingles(text, 5) for text in pair)) for pair in pairs]
    errors = compute_similarities(spark, Fingerprinter(bits=bits), pairs) - expected
    assert np.abs(errors).max() < tolerance and abs(errors.mean()) < 0.015


def test_blank_texts_match_only_other_blank_texts(spark):
    pairs = [
        (None, ""),
        (" \n", None),
        ("A b", "a\tB "),
        (None, "word"),
        ("one", "other"),
    ]
    assert compute_similarities(spark, Fingerprinter(), pairs) == pytest.approx(
        [1, 1, 1, 0, 0], abs=0.04
    )


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(300_000)]
    hex_col = to_hex(Fingerprinter().fingerprint("text"))
    docs = documents(spark, [*texts, generate_text(50), *reversed(texts)])
    fingerprints = docs.select(F.length("text"), hex_col)
    actual = set(collect_tuples(fingerprints))
    assert len(actual) == len(texts) + 1 and {len(digest) for _, digest in actual} == {
        512
    }
    assert "Exchange" not in physical_plan(fingerprints)
    assert collect_tuples(documents(spark, []).select(hex_col)) == []


def test_densify_preserves_nonempty_bins_and_samples_them_uniformly():
    minima = np.full((2, 2048), np.iinfo(np.uint64).max, np.uint64)
    minima[0, [5, 6, 7, 1500]] = range(4)
    densified = densify(minima)
    assert densified[0, [5, 6, 7, 1500]].tolist() == [0, 1, 2, 3]
    assert np.bincount(densified[0].astype(int)) == pytest.approx([512] * 4, rel=0.15)
    assert (densified[1] == minima[1]).all()


def test_rejects_bins_that_do_not_pack_evenly_into_integers():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100, bits=2)
