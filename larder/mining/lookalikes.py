"""Similarity search for near-duplicate product names and users with similar purchases."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import distinct_words
from larder.operators.look_alikes import LshSimilaritySearch
from larder.operators.set_similarity import SetSimilaritySearch
from larder.plans.baskets import get_distinct_user_products
from larder.registry import query
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize


def near_duplicate_products(
    catalog: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all product pairs whose names have a word-set similarity of at least ``threshold``."""
    words = catalog.withColumn("word", F.explode(distinct_words(F.col("product_name"))))
    aisles = catalog.select("product_id", "aisle_id")
    return (
        SetSimilaritySearch(words, "product_id", "word", threshold, bitmap_words=1)
        .pairs()
        .toDF("product_a", "product_b", "similarity")
        .join(aisles.toDF("product_a", "aisle_a"), "product_a")
        .join(aisles.toDF("product_b", "aisle_b"), "product_b")
        .selectExpr(
            "product_a", "product_b", "similarity", "aisle_a = aisle_b AS same_aisle"
        )
    )


def lookalike_users(
    orders: DataFrame,
    lines: DataFrame,
    threshold: Fraction = Fraction(1, 4),
    top_k: int = 5,
    min_products: int = 5,
) -> DataFrame:
    """Return up to ``top_k`` neighbors per user with product-set similarity >= ``threshold``."""
    user_products = materialize(get_distinct_user_products(orders, lines))
    search = LshSimilaritySearch(
        user_products, "user_id", "product_id", threshold, min_size=min_products
    )
    return search.partners(top_k).toDF("user_id", "similar_user_id", "similarity")


@query
def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate catalog entries by product name."""
    return near_duplicate_products(Dataset(spark, data_dir).catalog)


@query
def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar users for each user, based on purchased products."""
    dataset = Dataset(spark, data_dir)
    return lookalike_users(dataset.orders, dataset.lines)
