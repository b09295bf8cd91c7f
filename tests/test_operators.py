"""Test the distributed operators against brute-force results on small random inputs."""

import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import frames, look_alikes, set_similarity
from larder.operators.components import connected_components
from larder.operators.histograms import ranked_median, with_cumulative_frequencies
from larder.operators.hot_keys import fan_out_join, find_hot_keys
from larder.operators.inner_products import top_inner_products
from larder.operators.itemsets import find_frequent_itemsets
from larder.operators.look_alikes import LshSimilaritySearch
from larder.operators.ordered import OrderedGroups
from larder.operators.sequences import find_frequent_sequences
from larder.operators.set_similarity import SetSimilaritySearch
from larder.settings import MAX_GROUP_ROWS, MAX_TASK_CELLS
from tests.builders import make_df
from tests.support import configured, physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("tight_limits")

QUARTER = Fraction(1, 4)


@pytest.fixture
def random():
    return Random(11)


@pytest.fixture
def baskets(random):
    """Return mostly small baskets with a hot item, many duplicates and one very large basket."""
    small_baskets = [
        {0, *random.sample(range(-3, 25), random.randrange(6))} for _ in range(80)
    ]
    return [*small_baskets, *[{1, 2, 3, 4, 2**40}] * 40, set(range(120)), {777}]


def create_item_arrays_df(spark, arrays, schema):
    return spark.createDataFrame(
        [(key, list(items)) for key, items in enumerate(arrays)], schema
    )


def test_ordered_groups_give_the_same_results_when_split(spark, random):
    groups = {
        key: random.sample(range(1000), size)
        for key, size in enumerate([1, 40, 41, 170])
    }
    df = make_df(
        spark, [(k, v) for k in groups for v in groups[k]], key="int", value="int"
    )
    hot_keys_df = find_hot_keys(df, ["key"])
    assert collect_tuples(hot_keys_df) == [(2,), (3,)]

    expected = [
        (
            key,
            value,
            index + 1,
            total,
            max(values),
            values[index - 3] if index >= 3 else None,
        )
        for key, values in ((key, sorted(values)) for key, values in groups.items())
        for index, (value, total) in enumerate(zip(values, accumulate(values)))
    ]
    for ordered in (
        OrderedGroups.of(df, ["key"], ["value"], "place", hot_keys_df),
        OrderedGroups.along(df, ["key"], "value", "place", hot_keys_df),
    ):
        result = (
            ordered.with_totals(total=F.col("value"))
            .with_values(greatest=F.max("value"))
            .with_look_back(
                3, lambda window: {"earlier": F.lag("value", 3).over(window)}
            )
        )
        assert collect_tuples(result.rows()) == expected


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    left_df = make_df(
        spark, [(1, 0), (3, 0), *((2, n) for n in range(30))], key="int", left="int"
    )
    right_df = make_df(
        spark, [(key, n) for key in (1, 2) for n in range(60)], key="int", right="int"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = fan_out_join(left_df, right_df, "key", row_id="right")
        assert collect_tuples(joined_df) == collect_tuples(
            left_df.join(right_df, "key")
        )
        partition_sizes = [
            count
            for _, count in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_medians_from_histograms_are_exact(spark, random):
    groups = {
        n: [random.choice([-9, 0, 0.5, 3, 3.01, 1e9]) for _ in range(n)]
        for n in range(1, 9)
    }
    counts = Counter((key, value) for key, values in groups.items() for value in values)
    rows = [(*key_value, count) for key_value, count in counts.items()]
    histogram_df = make_df(spark, rows, key="int", value="double", frequency="bigint")
    medians_df = (
        with_cumulative_frequencies(histogram_df, ["key"])
        .groupBy("key")
        .agg(ranked_median())
    )
    assert collect_tuples(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_frequent_itemsets_match_brute_force(spark, baskets):
    def extend_itemset(prefix):
        matching_baskets = [basket for basket in baskets if basket.issuperset(prefix)]
        for item, count in Counter(
            item for basket in matching_baskets for item in basket
        ).items():
            if count >= 4 and all(item > prefix_item for prefix_item in prefix):
                yield [*prefix, item], count
                yield from extend_itemset([*prefix, item])

    expected = sorted(extend_itemset([]))
    item_counts = [(items[0], count) for items, count in expected if len(items) == 1]
    baskets_df = create_item_arrays_df(spark, baskets, "owner long, items array<long>")
    itemsets_df = find_frequent_itemsets(
        baskets_df, make_df(spark, item_counts, item="bigint", count="bigint"), 4
    )
    assert collect_tuples(itemsets_df) == expected
    assert max(len(items) for items, _ in expected) == 5


def test_frequent_sequences_match_brute_force_with_hot_key_pruning(spark, random):
    histories = {
        owner: {
            (step, random.randrange(9)) for step in range(1, steps) for _ in range(2)
        }
        for owner, steps in enumerate([12, 9, *random.choices(range(2, 5), k=25)])
    }
    support_counts = Counter(
        sequence
        for events in histories.values()
        for sequence in {
            tuple(item for _, item in subsequence)
            for length in (1, 2, 3)
            for subsequence in combinations(sorted(events), length)
            if len({step for step, _ in subsequence}) == length
        }
    )
    rows = [(owner, *event) for owner, events in histories.items() for event in events]
    events = make_df(spark, rows, owner="bigint", step="bigint", item="bigint")
    sequences_df = find_frequent_sequences(
        events, 3, busy_owners=make_df(spark, zip([0, 1]), owner="bigint")
    )
    assert collect_tuples(sequences_df) == sorted(
        (list(s), count) for s, count in support_counts.items() if count >= 3
    )


def test_connected_components_handle_long_chains_across_partitions(spark, random):
    chain = random.sample(range(-50, 200), 60)
    star = range(300, 340)
    edges = [
        *zip(chain, chain[1:]),
        *((320, leaf) for leaf in star),
        (501, 500),
        (600, 600),
    ]
    with configured(spark, {MAX_TASK_CELLS.key: 500}):
        components_df = connected_components(
            make_df(spark, edges * 2, one="bigint", other="bigint")
        )
    groups = (chain, star, (500, 501))
    assert collect_tuples(components_df) == sorted(
        (node, min(group)) for group in groups for node in group
    )


@pytest.mark.parametrize("block_rows", [40, 1000])
def test_top_inner_products_are_exact_and_skip_excluded_items(spark, block_rows):
    rng = np.random.default_rng(3)
    query_vectors = rng.normal(size=(50, 4))
    item_vectors = rng.normal(size=(190, 4)) * rng.lognormal(sigma=0.3, size=(190, 1))
    excluded = [range(188), range(190), *(range(n % 7) for n in range(48))]
    excluded_pairs = [
        (n, item) for n, item_ids in enumerate(excluded) for item in item_ids
    ]
    with configured(spark, {MAX_GROUP_ROWS.key: block_rows}):
        top_items_df = top_inner_products(
            create_item_arrays_df(
                spark, query_vectors.tolist(), "id long, vector array<double>"
            ),
            create_item_arrays_df(
                spark, item_vectors.tolist(), "item long, vector array<double>"
            ),
            make_df(spark, excluded_pairs, id="bigint", item="bigint"),
            3,
        )
    assert collect_tuples(top_items_df.select("id", "rank_no", "item")) == [
        (n, rank, item)
        for n, scores in enumerate(query_vectors @ item_vectors.T)
        for rank, item in zip(
            (1, 2, 3), (i for i in np.argsort(-scores) if i not in excluded[n])
        )
    ]


class TestSimilarSets:
    @pytest.fixture
    def members(self, spark, baskets):
        rows = [
            (set_id, token) for set_id, basket in enumerate(baskets) for token in basket
        ]
        return make_df(spark, rows, id="int", token="bigint"), "id", "token"

    @pytest.fixture
    def similar(self, baskets):
        return {
            (left_id, right_id, len(a & b) / len(a | b))
            for (left_id, a), (right_id, b) in permutations(enumerate(baskets), 2)
            if len(a & b) >= len(a | b) * QUARTER
        }

    def test_exact_search_finds_all_similar_pairs(self, members, similar, monkeypatch):
        monkeypatch.setattr(set_similarity, "CELL_SETS", 15)
        actual = collect_tuples(SetSimilaritySearch(*members, QUARTER).pairs())
        assert actual == sorted(pair for pair in similar if pair[0] < pair[1])

    def test_minhash_has_high_recall_with_duplicate_sets(
        self, members, similar, monkeypatch
    ):
        for name, value in {
            "FULL_CELL_SETS": 15,
            "QUICK_CELL_SETS": 3,
            "PAGE_BITS": 4,
        }.items():
            monkeypatch.setattr(look_alikes, name, value)
        actual = collect_tuples(LshSimilaritySearch(*members, QUARTER).partners(4))
        assert (
            len(set(actual) & similar)
            == len(actual)
            >= 0.95 * self.due(similar, 4).total()
        )
        assert Counter(pair[0] for pair in actual) <= self.due(similar, 4)

    @staticmethod
    def due(similar_pairs, top_k):
        neighbor_counts = Counter(pair[0] for pair in similar_pairs)
        return Counter(
            {set_id: min(count, top_k) for set_id, count in neighbor_counts.items()}
        )


def test_lookup_is_broadcast_only_within_row_limit(spark):
    def is_broadcast(num_rows):
        joined_df = spark.range(1000).join(
            frames.prepare_lookup(spark.range(num_rows), num_rows), "id"
        )
        return "BroadcastHashJoin" in physical_plan(joined_df)

    assert is_broadcast(60) and not is_broadcast(61)


def test_collect_distinct_values_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_LISTED_ROWS", 3)
    assert frames.collect_distinct_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3"):
        frames.collect_distinct_values(spark.range(4), "id")
