"""User preference models: shopper clustering and latent factor recommendations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.models.split import history
from larder.operators.frames import (
    prepare_lookup,
    repartition_deterministically,
    collect_distinct_values,
)
from larder.operators.inner_products import top_inner_products
from larder.operators.ordered import number_rows
from larder.parallel import map_concurrently
from larder.plans.baskets import count_department_purchases
from larder.registry import query
from larder.settings import task_count
from larder.sources.dataset import Dataset
from larder.sources.scratch import cached, materialize

SEED = 1


def cluster_shoppers(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame, num_clusters: int = 8
) -> DataFrame:
    """Cluster users with k-means on their share of purchases per department.

    ``squared_distance`` is measured to the centroid recomputed from the final assignments.
    """
    departments = collect_distinct_values(catalog, "department_id")
    total = F.sum("purchases")
    shares = (
        F.sum(
            F.when(F.col("department_id") == department, F.col("purchases")).otherwise(
                0
            )
        )
        / total
        for department in departments
    )
    users = materialize(
        count_department_purchases(orders, lines, catalog)
        .groupBy("user_id")
        .agg(
            total.alias("purchase_count"),
            F.array(*shares).cast("array<double>").alias("profile"),
        )
    )
    user_count = users.count()
    if user_count > 1:
        partitioned = repartition_deterministically(
            users, ["user_id"], user_count * len(departments)
        )
        with cached(
            partitioned.withColumn("features", array_to_vector(F.col("profile")))
        ) as points:
            kmeans = KMeans(
                k=num_clusters, seed=SEED, maxIter=30, predictionCol="cluster_no"
            )
            assignments = materialize(
                kmeans.fit(points).transform(points).drop("features")
            )
    else:
        assignments = users.withColumn("cluster_no", F.lit(0))

    mean = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(len(departments)))
    )
    centroids = assignments.groupBy("cluster_no").agg(
        mean.cast("array<double>").alias("centre")
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: F.pow(x - y, 2))
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(
        prepare_lookup(centroids, num_clusters * len(departments)), "cluster_no"
    ).select(
        "user_id",
        "purchase_count",
        "cluster_no",
        squared_distance.alias("squared_distance"),
    )


def recommend_new_products(
    orders: DataFrame,
    lines: DataFrame,
    top_k: int = 10,
    rank: int = 8,
    reg_param: float = 0.3,
) -> DataFrame:
    """Recommend the top unpurchased products to each user with history, using implicit ALS.

    Purchase counts are log-scaled so that one frequent product doesn't dominate a user's factors.
    """
    spark = orders.sparkSession
    counts = materialize(
        history(orders, lines).groupBy("user_id", "product_id").count()
    )
    rating_count = counts.count()
    if rating_count == 0:
        return spark.createDataFrame(
            [], "user_id long, rank_no int, product_id long, score double"
        )

    # ALS requires 32-bit ids, so map users and products to contiguous indices.
    def build_id_mapping(column: str) -> DataFrame:
        return materialize(
            number_rows(counts.select(column).distinct(), [], [column], "id")
        )

    users, products = map_concurrently(
        spark, build_id_mapping, ["user_id", "product_id"]
    )
    ratings = (
        counts.join(users.withColumnRenamed("id", "user"), "user_id")
        .join(products.withColumnRenamed("id", "item"), "product_id")
        .select("user", "item", F.log1p("count").alias("rating"))
    )
    als = ALS(rank=rank, maxIter=6, regParam=reg_param, implicitPrefs=True, seed=SEED)
    model = als.setNumBlocks(task_count(spark, rating_count)).fit(ratings)

    user_factors = model.userFactors.join(users, "id")
    item_factors = model.itemFactors.join(products, "id")
    recommendations = top_inner_products(
        materialize(user_factors.selectExpr("user_id AS id", "features AS vector")),
        materialize(
            item_factors.selectExpr("product_id AS item", "features AS vector")
        ),
        counts.selectExpr("user_id AS id", "product_id AS item"),
        top_k,
    )
    return recommendations.selectExpr(
        "id AS user_id", "rank_no", "item AS product_id", "score"
    )


@query
def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users into eight clusters by their purchase distribution over departments."""
    dataset = Dataset(spark, data_dir)
    return cluster_shoppers(dataset.orders, dataset.lines, dataset.catalog)


@query
def latent_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per user using collaborative filtering."""
    dataset = Dataset(spark, data_dir)
    return recommend_new_products(dataset.orders, dataset.lines)
