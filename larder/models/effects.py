"""Average treatment effects on ordering, from experiments and stratified observational data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.orders import SEGMENT_MIN_ORDERS, is_weekend
from larder.functions.rows import explode_records
from larder.models.split import orders_of, outcomes
from larder.plans.baskets import (
    ORDER_SORT_COLUMNS,
    build_basket_pages,
    compute_basket_sizes,
    prior_lines,
    with_product_hierarchy,
)
from larder.registry import query
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

ARMS = ("control", "treated")
# Inclusive lower bounds of the second and third basket size bands.
SIZE_BAND_STARTS = (5, 10)


def estimate_experiment_effect(
    orders: DataFrame, lines: DataFrame, is_treated: Column
) -> DataFrame:
    """Estimate the difference in next basket size between two arms, with and without CUPED.

    ``is_treated`` derives a user's arm from ``user_id``. The CUPED covariate is the user's prior
    mean basket size. Both output rows are computed from the moments of a single aggregation.
    """
    pre_period = (
        compute_basket_sizes(build_basket_pages(lines))
        .join(orders_of(orders, "prior"), "order_id")
        .groupBy("user_id")
        .agg(F.avg("basket_size").alias("x"))
    )
    post_period = (
        outcomes(orders, lines).groupBy("user_id").agg(F.count("*").alias("y"))
    )

    def arm_moments(in_arm: Column) -> Column:
        x = F.when(in_arm, F.col("x"))
        y = F.when(in_arm, F.col("y"))
        return F.struct(
            F.count(y).alias("users"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_samp(x).alias("var_x"),
            F.var_samp(y).alias("var_y"),
            F.covar_samp(x, y).alias("covariance"),
        )

    slope = F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).otherwise(0.0)
    moments = pre_period.join(post_period, "user_id").agg(
        arm_moments(~is_treated).alias("control"),
        arm_moments(is_treated).alias("treated"),
        F.avg("x").alias("mean_x"),
        slope.alias("slope"),
    )
    theta = F.col("theta")

    def adjusted_mean(arm: Column) -> Column:
        return arm["mean_y"] - theta * (arm["mean_x"] - F.col("mean_x"))

    def variance_of_mean(arm: Column) -> Column:
        variance = (
            arm["var_y"] - 2 * theta * arm["covariance"] + theta * theta * arm["var_x"]
        )
        return F.abs(variance) / arm["users"]

    control, treated = map(F.col, ARMS)
    metrics = [
        {"metric": "plain", "theta": 0.0},
        {"metric": "adjusted", "theta": F.col("slope")},
    ]
    return moments.select("*", explode_records(metrics)).select(
        "metric",
        *(F.col(arm)["users"].alias(f"{arm}_users") for arm in ARMS),
        *(adjusted_mean(F.col(arm)).alias(f"{arm}_mean") for arm in ARMS),
        (adjusted_mean(treated) - adjusted_mean(control)).alias("effect"),
        F.sqrt(variance_of_mean(control) + variance_of_mean(treated)).alias(
            "std_error"
        ),
    )


def estimate_first_basket_effects(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Estimate how each department in a first basket affects the probability of becoming a regular.

    Users are stratified by that basket's size band and weekend flag. Control counts are the stratum
    total minus the treated count, which avoids a cross join of users and departments.
    """
    size_band = sum(
        (F.col("basket_size") >= start).cast("int") for start in SIZE_BAND_STARTS
    )
    stratum = F.struct(size_band.alias("band"), is_weekend().alias("is_weekend"))
    users = materialize(
        orders.join(compute_basket_sizes(build_basket_pages(lines)), "order_id")
        .groupBy("user_id")
        .agg(
            F.min(F.struct(*ORDER_SORT_COLUMNS, stratum.alias("stratum"))).alias(
                "first"
            ),
            (F.count("*") >= SEGMENT_MIN_ORDERS["regular"]).alias("is_regular"),
        )
        .select("first.order_id", "first.stratum", "is_regular")
    )
    stratum_totals = users.groupBy("stratum").agg(
        F.count("*").alias("everyone"), F.count_if("is_regular").alias("all_regulars")
    )
    treated_counts = (
        with_product_hierarchy(prior_lines(lines).join(users, "order_id"), catalog)
        .select("department_id", *users.columns)
        .distinct()
        .groupBy("department_id", "stratum")
        .agg(F.count("*").alias("treated"), F.count_if("is_regular").alias("regulars"))
    )
    stratum_size = F.col("everyone")
    treated = F.col("treated")
    treated_regulars = F.col("regulars")
    controls = stratum_size - treated

    def standardize(rate: Column) -> Column:
        return F.sum(rate * stratum_size) / F.sum(stratum_size)

    return (
        treated_counts.join(stratum_totals, "stratum")
        .filter(controls > 0)
        .groupBy("department_id")
        .agg(
            F.sum(treated).alias("treated_users"),
            F.sum(controls).alias("control_users"),
            standardize(treated_regulars / treated).alias("treated_rate"),
            standardize((F.col("all_regulars") - treated_regulars) / controls).alias(
                "control_rate"
            ),
        )
        .withColumn("effect", F.col("treated_rate") - F.col("control_rate"))
    )


@query
def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an A/A test on next basket size, using odd user ids as the treated arm."""
    dataset = Dataset(spark, data_dir)
    return estimate_experiment_effect(
        dataset.orders, dataset.lines, is_treated=F.col("user_id") % 2 != 0
    )


@query
def first_basket_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each first-basket department and becoming a regular."""
    dataset = Dataset(spark, data_dir)
    return estimate_first_basket_effects(dataset.orders, dataset.lines, dataset.catalog)
