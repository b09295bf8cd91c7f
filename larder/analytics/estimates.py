"""Approximate metrics with known error, using mergeable sketches and bootstrap resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.rows import explode_records
from larder.operators.bootstrap import bootstrap_ratio_intervals
from larder.plans.baskets import (
    build_basket_pages,
    compute_basket_sizes,
    is_reorder,
    enrich_prior_lines,
    partition_enriched_lines_by_user,
)
from larder.plans.gold import TIME_SLOT
from larder.registry import query
from larder.sources.dataset import Dataset

# 2**13 HyperLogLog registers give a relative standard error of about 1.2%.
SKETCH_LOG2_REGISTERS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
SIZE_QUANTILES = {"size_p50": 0.5, "size_p90": 0.9, "size_p99": 0.99}


def approx_distinct_buyers(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute exact line counts and approximate distinct buyers by aisle, department and overall.

    Each line updates only the sketch for its (department, aisle) pair. All three grains are
    computed by merging those sketches.
    """
    grains = {
        "aisle": F.col("aisle_id"),
        "department": F.col("department_id"),
        "total": F.lit(0),
    }
    groups = explode_records(
        {"grain": g, "group_id": key.cast("bigint")} for g, key in grains.items()
    )
    return (
        enrich_prior_lines(orders, lines, catalog)
        .groupBy("department_id", "aisle_id")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("user_id", SKETCH_LOG2_REGISTERS).alias("buyers"),
        )
        .select(groups, "lines", "buyers")
        .groupBy("grain", "group_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def basket_size_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute approximate basket size quantiles, plus exact count and maximum, by day and hour."""
    quantiles = F.percentile_approx(
        "basket_size", list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        compute_basket_sizes(build_basket_pages(lines))
        .join(orders, "order_id")
        .groupBy(*TIME_SLOT)
        .agg(
            F.count("*").alias("basket_count"),
            F.max("basket_size").alias("max_size"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ),
        )
    )


def reorder_share_intervals(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute reorder share per department with a 95% confidence interval, bootstrapped by user."""
    user_totals = (
        partition_enriched_lines_by_user(orders, lines, catalog)
        .groupBy("department_id", "user_id")
        .agg(F.count_if(is_reorder()).alias("reorders"), F.count("*").alias("lines"))
    )
    intervals = bootstrap_ratio_intervals(
        user_totals, ["department_id"], "user_id", "reorders", "lines"
    )
    return intervals.withColumnsRenamed(
        {"units": "buyer_count", "ratio": "reorder_share"}
    )


@query
def approx_buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by aisle, by department and overall."""
    data = Dataset(spark, data_dir)
    return approx_distinct_buyers(data.orders, data.lines, data.catalog)


@query
def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 basket size by day and hour, for planning picking capacity."""
    data = Dataset(spark, data_dir)
    return basket_size_quantiles(data.orders, data.lines)


@query
def reorder_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each department's reorder share, clustered by user."""
    data = Dataset(spark, data_dir)
    return reorder_share_intervals(data.orders, data.lines, data.catalog)
