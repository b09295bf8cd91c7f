"""Product models: aisle classification from names and embeddings from co-purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import distinct_words
from larder.models.split import is_held_out
from larder.operators.cliques import CliqueGraph
from larder.plans.baskets import (
    count_baskets_per_product,
    build_basket_pages,
    assemble_baskets,
)
from larder.registry import query
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

# The catalog's placeholder for a product that has not been assigned an aisle.
UNASSIGNED = "unassigned"


def propose_aisles(catalog: DataFrame) -> DataFrame:
    """Predict an aisle for each unassigned or held-out product, training on other products' names.

    Each word votes for aisles, weighted by the squared share of its occurrences in each, so one
    aisle-specific word outweighs several generic ones. Adding one to a word's total down-weights
    rare words. Names with only out-of-vocabulary words fall back to the largest aisle.
    """
    is_unassigned = F.col("aisle") == UNASSIGNED
    needs_prediction = is_unassigned | is_held_out("product_id")
    training = catalog.filter(~needs_prediction)
    target_products = catalog.filter(needs_prediction)
    word = F.explode(distinct_words(F.col("product_name"))).alias("word")

    # Each window partition has at most one row per aisle, regardless of word frequency.
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    word_counts = training.select(word, "aisle_id").groupBy("word", "aisle_id").count()
    # Decimal sums are order-independent, so identical names always get the same aisle.
    votes = materialize(
        word_counts.withColumn("vote", F.pow(share, 2).cast("decimal(18, 12)"))
    )
    predictions = (
        target_products.select("product_id", word)
        .join(votes, "word")
        .groupBy("product_id", "aisle_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(F.min(F.struct(-F.col("votes"), "aisle_id"))["aisle_id"].alias("winner"))
    )
    aisle_sizes = training.groupBy("aisle_id").count()
    largest_aisle = aisle_sizes.agg(
        F.min(F.struct(-F.col("count"), "aisle_id"))["aisle_id"]
    )
    return target_products.join(predictions, "product_id", "left").select(
        "product_id",
        F.when(~is_unassigned, F.col("aisle_id")).alias("known_aisle_id"),
        F.coalesce("winner", largest_aisle.scalar()).alias("predicted_aisle_id"),
    )


def embed_products(
    lines: DataFrame, dimensions: int = 32, min_baskets: int = 5, iterations: int = 2
) -> DataFrame:
    """Compute unit-length co-purchase embeddings for products in at least ``min_baskets`` baskets.

    Vectors are initialized from hashes of the product id. Each iteration averages a vector with the
    normalized sum of its neighbours: an iterated random projection of the co-purchase graph, as
    in Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection" (2019).
    Baskets have equal weight regardless of size, and popular neighbours are down-weighted.
    """
    pages = materialize(build_basket_pages(lines))
    axes = [f"axis_{index}" for index in range(dimensions)]
    hashes = (
        f"hash(product_id, {index}) / {2**31} AS {axis}"
        for index, axis in enumerate(axes)
    )
    initial = count_baskets_per_product(pages).selectExpr(
        "product_id AS node", "basket_count", *hashes
    )
    vectors = materialize(_normalize_vectors(initial, axes))

    weight = F.try_divide(F.lit(1), F.size("products") - 1)
    baskets, oversized = assemble_baskets(pages)
    cliques = baskets.select("products", weight).toDF("members", "weight")
    if oversized is not None:
        oversized = oversized.toDF("clique", "node", "size").withColumn(
            "weight", 1 / (F.col("size") - 1)
        )
    with CliqueGraph.of(cliques, oversized) as graph:
        for _ in range(iterations):
            damped = (f"{axis} / sqrt(strength) AS {axis}" for axis in axes)
            messages = graph.exchange(
                vectors.join(graph.nodes, "node").selectExpr("node", *damped)
            )
            combined = vectors.unionByName(
                _normalize_vectors(messages, axes), allowMissingColumns=True
            )
            sums = (
                F.expr(f"sum({name}) AS {name}") for name in ("basket_count", *axes)
            )
            vectors = materialize(
                _normalize_vectors(combined.groupBy("node").agg(*sums), axes)
            )

    return vectors.filter(F.col("basket_count") >= min_baskets).select(
        F.col("node").alias("product_id"),
        "basket_count",
        F.array(*axes).alias("embedding"),
    )


def _normalize_vectors(vectors: DataFrame, axes: list[str]) -> DataFrame:
    l2_norm = F.sqrt(F.expr(" + ".join(f"{axis} * {axis}" for axis in axes)))
    scaled = (f"{axis} / length AS {axis}" for axis in axes)
    return vectors.withColumn("length", l2_norm).selectExpr(
        *vectors.drop(*axes).columns, *scaled
    )


@query
def aisle_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict aisles for unassigned products, and for held-out products for evaluation."""
    return propose_aisles(Dataset(spark, data_dir).catalog)


@query
def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product embeddings from baskets, for similarity search and as model features."""
    return embed_products(Dataset(spark, data_dir).lines)
