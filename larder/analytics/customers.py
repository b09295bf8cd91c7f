"""Per-customer metrics for targeting: RFM scores and department diversity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.orders import valid_gap_days
from larder.functions.rows import explode_records
from larder.operators.histograms import FREQUENCY, VALUE, with_cumulative_frequencies
from larder.plans.baskets import (
    ORDER_SORT_COLUMNS,
    build_basket_pages,
    compute_basket_sizes,
    count_department_purchases,
)
from larder.registry import query
from larder.schemas import GAP_CAP_DAYS
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

SCORE_LEVELS = 5


def rfm_scores(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Score each user with at least one basket from 1 to 5 on recency, frequency and volume.

    Scores are quintiles based on the number of users ranked strictly lower, so ties get the same
    score. Thresholds are derived from histograms to avoid a global sort of users.
    """
    last_gap = F.max_by(valid_gap_days(), F.struct(*ORDER_SORT_COLUMNS))
    user_metrics = materialize(
        orders.join(compute_basket_sizes(build_basket_pages(lines)), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.coalesce(last_gap, F.lit(GAP_CAP_DAYS)).alias("recency_days"),
            F.count("basket_size").alias("basket_count"),
            F.sum("basket_size").alias("item_count"),
        )
        .filter(F.col("basket_count") > 0)
    )
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("basket_count").cast("double"),
        "volume_score": F.col("item_count").cast("double"),
    }
    histogram = (
        user_metrics.select(
            explode_records(
                {"measure": name, VALUE: expr} for name, expr in measures.items()
            )
        )
        .groupBy("measure", VALUE)
        .agg(F.count("*").alias(FREQUENCY))
    )
    thresholds = (
        with_cumulative_frequencies(histogram, ["measure"])
        .groupBy(
            "measure", F.expr(f"1 + {SCORE_LEVELS} * below DIV total").alias("score")
        )
        .agg(F.min(VALUE).alias("start"))
        .take(len(measures) * SCORE_LEVELS)
    )

    def compute_score(name: str) -> Column:
        scores = (
            F.when(measures[name] >= t.start, t.score)
            for t in thresholds
            if t.measure == name
        )
        return F.array_max(F.array(F.lit(1), *scores))

    return user_metrics.withColumns({name: compute_score(name) for name in measures})


def department_mix(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each user's top department and the entropy of their purchases across departments."""
    count = F.col("purchases")
    total = F.sum(count)
    entropy = F.log(total) - F.sum(count * F.log(count)) / total
    return (
        count_department_purchases(orders, lines, catalog)
        .groupBy("user_id")
        .agg(
            total.alias("purchase_count"),
            F.count("*").alias("department_count"),
            F.min(F.struct(-count, "department_id"))["department_id"].alias(
                "top_department_id"
            ),
            (F.max(count) / total).alias("top_share"),
            F.when(F.count("*") > 1, entropy).otherwise(0.0).alias("entropy"),
        )
    )


@query
def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users from 1 to 5 on recency, frequency and volume."""
    data = Dataset(spark, data_dir)
    return rfm_scores(data.orders, data.lines)


@query
def user_department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's department diversity and top department."""
    data = Dataset(spark, data_dir)
    return department_mix(data.orders, data.lines, data.catalog)
