"""Frequent itemset, association rule and sequential pattern mining."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.mining.market import MarketBaskets, support_threshold
from larder.operators.itemsets import find_frequent_itemsets
from larder.operators.sequences import find_frequent_sequences
from larder.plans.baskets import UserSequences
from larder.registry import query
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize


def mine_itemsets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return all frequent product itemsets, of any size.

    Infrequent products are pruned before baskets are assembled. The number of remaining products
    is at most the mean basket size divided by ``min_support``, which bounds every basket's size.
    """
    market = MarketBaskets(lines)
    threshold = support_threshold(market.basket_total, min_baskets, min_support)
    frequent_items = market.product_counts.toDF("item", "count").filter(
        F.col("count") >= threshold
    )
    baskets = market.frequent_baskets(threshold).toDF("owner", "items")
    return find_frequent_itemsets(baskets, frequent_items, threshold).select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("count").alias("basket_count"),
        (F.col("count") / market.basket_total).alias("support"),
    )


def completion_rules(
    itemsets: DataFrame, min_confidence: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Derive single-consequent association rules from the output of ``mine_itemsets``."""
    products = F.col("product_ids")
    basket_count = F.col("basket_count")
    antecedents = itemsets.select(
        products.alias("antecedent"), basket_count.alias("antecedent_count")
    )
    base_rates = itemsets.filter("set_size = 1").select(
        products[0].alias("consequent"), "support"
    )
    antecedent_count = F.col("antecedent_count")
    return (
        itemsets.filter("set_size > 1")
        .select(products, basket_count, F.explode(products).alias("consequent"))
        .withColumn("antecedent", F.array_remove(products, F.col("consequent")))
        .join(antecedents, "antecedent")
        .filter(
            basket_count * min_confidence.denominator
            >= antecedent_count * min_confidence.numerator
        )
        .join(base_rates, "consequent")
        .select(
            "antecedent",
            "consequent",
            basket_count,
            (basket_count / antecedent_count).alias("confidence"),
            (basket_count / antecedent_count / F.col("support")).alias("lift"),
        )
    )


def mine_sequences(
    orders: DataFrame,
    lines: DataFrame,
    min_users: int = 5,
    min_support: Fraction = Fraction(1, 50),
) -> DataFrame:
    """Return frequent sequences of two or three products bought in successively later baskets."""
    sequences = UserSequences.of(orders)
    purchases = sequences.purchases(lines)
    events = materialize(
        purchases.selectExpr(
            "user_id AS owner", "product_id AS item", "basket_no AS step"
        )
    )
    total_users = events.filter("step = 1").select("owner").distinct().count()
    threshold = support_threshold(total_users, min_users, min_support)
    hot_keys = (
        None if sequences.busy_users is None else sequences.busy_users.toDF("owner")
    )
    return (
        find_frequent_sequences(events, threshold, hot_keys)
        .filter(F.size("items") > 1)
        .toDF("product_ids", "user_count")
        .withColumn("support", F.col("user_count") / total_users)
    )


@query
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products that are frequently bought together."""
    return mine_itemsets(Dataset(spark, data_dir).lines)


@query
def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart-completion rules that predict a product from the others in a basket."""
    return completion_rules(mine_itemsets(Dataset(spark, data_dir).lines))


@query
def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product sequences across users' orders."""
    dataset = Dataset(spark, data_dir)
    return mine_sequences(dataset.orders, dataset.lines)
