"""Check set similarity search against a brute-force all-pairs baseline on synthetic users."""

from collections import Counter
from fractions import Fraction
from itertools import permutations
from random import Random

import pytest

from larder.operators import look_alikes, rare_pairs
from larder.operators.look_alikes import LshSimilaritySearch
from larder.settings import MAX_TASK_CELLS
from tests.builders import make_df
from tests.support import configured, collect_tuples

TOP_K = 5


def measure_recall(spark, sets):
    """Return neighbor recall, asserting there are no false positives, duplicates or excess rows."""
    rows = [(index - 7, token) for index, tokens in enumerate(sets) for token in tokens]
    tokens_df = make_df(spark, rows, id="bigint", token="bigint")
    actual_pairs = collect_tuples(
        LshSimilaritySearch(tokens_df, "id", "token", Fraction(1, 4)).partners(TOP_K)
    )
    similar_pairs = {
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in permutations(enumerate(sets, -7), 2)
        if 4 * len(a & b) >= len(a | b)
    }
    expected_counts = Counter(
        {
            key: min(n, TOP_K)
            for key, n in Counter(row[0] for row in similar_pairs).items()
        }
    )
    assert len(set(actual_pairs) & similar_pairs) == len(actual_pairs)
    assert Counter(row[0] for row in actual_pairs) <= expected_counts
    return len(actual_pairs) / expected_counts.total()


def make_household_item_sets(num_households):
    """Build pairs of sets sharing six household-specific products and four common to all sets."""
    return [
        {
            *range(4),
            *range(100 * household, 100 * household + 6),
            *range(offset, offset + 10),
        }
        for household in range(1, num_households + 1)
        for offset in (100 * household + 10, 100 * household + 20)
    ]


@pytest.fixture
def banded(monkeypatch):
    """Record the largest bucket size in each MinHash banding pass."""
    max_bucket_sizes = []
    original = look_alikes.candidate_pairs

    def spy_candidate_pairs(buckets_df, *args):
        max_bucket_sizes.append(buckets_df.groupBy().max("holders").first()[0] or 0)
        return original(buckets_df, *args)

    monkeypatch.setattr(look_alikes, "candidate_pairs", spy_candidate_pairs)
    return max_bucket_sizes


def test_tokens_common_to_all_sets_do_not_skew_buckets(spark, banded):
    assert measure_recall(spark, make_household_item_sets(200)) == 1
    assert max(banded, default=0) <= 2


def test_search_depth_increases_when_only_frequent_tokens_are_shared(spark):
    rng = Random(5)
    sets = [
        {*rng.sample(range(60), 35), *range(100 * n, 100 * n + 25)}
        for n in range(1, 90)
    ]
    assert measure_recall(spark, sets) == 1


def test_finds_neighbors_across_splits_of_skewed_token(spark):
    rng = Random(6)
    sets = [set(rng.sample(range(100, 116), 6)) for _ in range(10)]
    # Each pair of sets shares two tokens and overlaps any other pair by at most one.
    token_groups = [
        [5 * x + (slope * x + y) % 5 for x in range(5)]
        for slope in range(5)
        for y in range(5)
    ]
    for n, tokens in enumerate(token_groups):
        sets += [set(tokens), {*tokens[:2], *range(1000 + 3 * n, 1003 + 3 * n)}]
    with configured(spark, {MAX_TASK_CELLS.key: 160}):
        assert measure_recall(spark, sets) == 1


def test_full_recall_for_near_duplicates_and_larger_overlapping_sets(spark):
    near_duplicates = [{*range(8), 100 + n} for n in range(300)]
    larger_sets = [{*range(8), *range(1000 * n, 1000 * n + 22)} for n in range(1, 6)]
    assert measure_recall(spark, near_duplicates + larger_sets) == 1


def test_sets_above_index_size_limit_match_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr(look_alikes, "MAX_INDEXED_SIZE", 90)
    large_sets = [set(range(-size, 0)) for size in (70, 100, 110)]
    assert measure_recall(spark, make_household_item_sets(10) + large_sets) == 1


def test_falls_back_to_banding_when_too_few_probes_have_neighbors(spark, monkeypatch):
    monkeypatch.setattr(rare_pairs, "PROBES", 3)
    disjoint_sets = [set(range(100 * n, 100 * n + 6)) for n in range(1, 200)]
    similar_pair = [{*range(40), *range(offset, offset + 10)} for offset in (50, 60)]
    assert measure_recall(spark, disjoint_sets + similar_pair) == 1


def test_returns_no_neighbors_when_all_sets_are_below_min_size(spark):
    tokens_df = make_df(spark, [(1, 1), (2, 1)], id="bigint", token="bigint")
    assert (
        LshSimilaritySearch(tokens_df, "id", "token", Fraction(1, 4), min_size=5)
        .partners(TOP_K)
        .isEmpty()
    )
