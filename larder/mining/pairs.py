"""Product pair co-occurrence metrics and item-to-item recommendations."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.mining.market import MarketBaskets, support_threshold
from larder.operators.cooccurrence import Cooccurrence
from larder.operators.frames import broadcast_if_small, top_per_group
from larder.operators.hot_keys import find_hot_keys, union_split_rows, split_by_hot_keys
from larder.plans.baskets import build_basket_pages, compute_basket_sizes
from larder.registry import query
from larder.settings import task_count
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

# Each vote row in the aggregation has four columns: user, product, score and the is_own flag.
_CELLS_PER_VOTE = 4


def pair_affinities(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return frequent product pairs with their support, confidence in both directions, and lift."""
    market = MarketBaskets(lines)
    total = market.basket_total
    pair_count = F.col("pair_baskets")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return market.frequent_pairs(
        support_threshold(total, min_baskets, min_support)
    ).select(
        "product_a",
        "product_b",
        pair_count,
        (pair_count / total).alias("support"),
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count / count_a * total / count_b).alias("lift"),
    )


def heavy_hitter_pairs(
    lines: DataFrame, min_share: Fraction = Fraction(1, 5_000)
) -> DataFrame:
    """Return the pairs that account for at least ``min_share`` of all pair occurrences.

    The total is derived from basket sizes alone. Regardless of data volume, few products are
    frequent enough to be part of such a pair, so their pairs are counted exactly.
    """
    market = MarketBaskets(lines)
    pairs_per_basket = F.expr("basket_size * (basket_size - 1) DIV 2")
    total = (
        compute_basket_sizes(market.pages).agg(F.sum(pairs_per_basket)).first()[0] or 0
    )
    return market.frequent_pairs(support_threshold(total, 1, min_share)).select(
        "product_a",
        "product_b",
        F.col("pair_baskets").alias("approx_baskets"),
        F.lit(total).cast("bigint").alias("total_occurrences"),
    )


def recommend_products(
    orders: DataFrame, lines: DataFrame, top_k: int = 5, neighbour_count: int = 20
) -> DataFrame:
    """Return each user's top unpurchased products, ranked by co-occurrence with their purchases.

    Each product votes for its top neighbours and adds a self-vote flagged ``is_own``. The scoring
    aggregation can then also identify already purchased candidates, which avoids an anti join.
    """
    order_users = orders.select("order_id", "user_id")
    baskets = materialize(build_basket_pages(lines).join(order_users, "order_id"))
    neighbour_vote = F.expr("struct(partner, shared, false AS is_own)")
    self_vote = F.expr("struct(item AS partner, 0L AS shared, true AS is_own)")
    cooccurrence = Cooccurrence(baskets, "order_id", "products")
    item_votes = materialize(
        cooccurrence.strongest_partners(neighbour_count)
        .groupBy("item")
        .agg(F.array_append(F.collect_list(neighbour_vote), self_vote).alias("votes"))
    )
    cells_per_item = (neighbour_count + 1) * _CELLS_PER_VOTE
    item_votes = broadcast_if_small(item_votes, item_votes.count() * cells_per_item)

    def rank_candidates(purchased: DataFrame) -> DataFrame:
        candidates = (
            purchased.join(item_votes, "item")
            .select("user_id", F.inline("votes"))
            .groupBy("user_id", F.col("partner").alias("product_id"))
            .agg(F.sum("shared").alias("score"), F.bool_or("is_own").alias("is_own"))
            .filter(~F.col("is_own"))
        )
        ranked = top_per_group(
            candidates, ["user_id"], [F.desc("score"), "product_id"], top_k
        )
        return ranked.select("user_id", "rank_no", "product_id", "score")

    # Partition non-hot users by user_id to aggregate votes without a shuffle. Hot keys need one.
    user_items = baskets.select("user_id", F.explode("products").alias("item"))
    non_hot, hot = split_by_hot_keys(user_items, find_hot_keys(user_items, ["user_id"]))
    num_partitions = task_count(
        orders.sparkSession, cooccurrence.size.memberships * cells_per_item
    )
    non_hot = non_hot.repartition(num_partitions, "user_id")
    return union_split_rows(
        rank_candidates(non_hot.distinct()),
        None if hot is None else rank_candidates(hot.distinct()),
    )


@query
def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs with support, confidence and lift."""
    return pair_affinities(Dataset(spark, data_dir).lines)


@query
def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent product pairs without counting the long tail."""
    return heavy_hitter_pairs(Dataset(spark, data_dir).lines)


@query
def also_bought_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per user based on basket co-occurrence."""
    dataset = Dataset(spark, data_dir)
    return recommend_products(dataset.orders, dataset.lines)
