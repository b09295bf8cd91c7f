"""Forecasts of the timing and per-aisle demand of users' next orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.orders import valid_gap_days
from larder.models.features import RECENCY_DECAY
from larder.models.linear import LinearModel, fit_least_squares
from larder.models.split import is_held_out, numbered_history, orders_of, outcomes
from larder.operators.frames import shuffle_hash_join, estimate_partition_count
from larder.plans.baskets import (
    ORDER_SORT_COLUMNS,
    build_basket_pages,
    compute_basket_sizes,
    with_product_hierarchy,
)
from larder.registry import query
from larder.schemas import GAP_CAP_DAYS
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

# Shrinkage pseudo-count: at this many orders, the user and population means have equal weight.
PRIOR_ORDERS = 2


def predict_order_gaps(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Predict the gap in days before each test order with a model fitted on the train orders."""
    cadence = _build_user_cadence_features(orders, lines)
    features = cadence.columns[1:]
    labels = orders_of(orders, "train", "test").select(
        "order_id", "user_id", "eval_set", valid_gap_days().alias("actual_days")
    )
    examples = materialize(
        labels.dropna().join(cadence, "user_id", "left").fillna(0.0, features)
    )
    baseline = LinearModel({"mean_gap": 1.0}, intercept=GAP_CAP_DAYS / 2)
    model = fit_least_squares(
        orders_of(examples, "train"), features, "actual_days", baseline
    )
    prediction = F.least(
        F.greatest(model.value(), F.lit(0.0)), F.lit(float(GAP_CAP_DAYS))
    )
    test_set = orders_of(examples, "test")
    return test_set.select(
        "order_id", "user_id", "actual_days", prediction.alias("predicted_days")
    )


def _build_user_cadence_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build features from each user's prior orders, centred so that zero means no information."""
    gap = valid_gap_days() - GAP_CAP_DAYS / 2
    smoothed_count = F.count(gap) + PRIOR_ORDERS
    log_size = F.log1p("basket_size")
    last_order = F.max(
        F.struct(*ORDER_SORT_COLUMNS, gap.alias("gap"), log_size.alias("size"))
    )
    return (
        orders_of(orders, "prior")
        .join(compute_basket_sizes(build_basket_pages(lines)), "order_id", "left")
        .groupBy("user_id")
        .agg(
            (F.sum(gap) / smoothed_count).alias("mean_gap"),
            (F.count(gap) / smoothed_count).alias("certainty"),
            (F.count_if(valid_gap_days() == GAP_CAP_DAYS) / smoothed_count).alias(
                "lapse_share"
            ),
            last_order["gap"].alias("last_gap"),
            F.log1p(F.count("*")).alias("log_orders"),
            F.avg(log_size).alias("log_basket_size"),
            (last_order["size"] - F.avg(log_size)).alias("last_basket_excess"),
        )
    )


def forecast_aisle_demand(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return actual, baseline and forecast units per aisle for held-out users' train orders.

    The baseline is the historical purchase rate. A regression fitted on the other users weights a
    user's long-run and recent rates in an aisle. Its residuals, mostly first purchases, are pooled
    and allocated by aisle volume, since per-aisle estimates would add more noise than signal.
    """
    target_lines = materialize(outcomes(orders, lines))
    target_counts = target_lines.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("targets")
    )
    rates = materialize(
        _compute_aisle_rates(orders, lines, catalog).join(target_counts, "user_id")
    )
    users = rates.select("user_id", "targets").distinct()
    keys = ["user_id", "aisle_id"]
    features = ["usual", "recent", "unproven"]
    units = (
        with_product_hierarchy(target_lines, catalog)
        .groupBy(*keys)
        .agg(F.count("*").alias("units"))
    )
    units = units.join(users, "user_id", "left_semi")
    expected = rates.filter(F.col("aisle_id").isNotNull()).select(
        *keys, *((F.col(name) * F.col("targets")).alias(name) for name in features)
    )
    examples = materialize(
        shuffle_hash_join(
            expected, units, keys, estimate_partition_count(lines), "full"
        ).fillna(0)
    )

    held_out = is_held_out()
    model = fit_least_squares(
        examples.filter(~held_out),
        features,
        "units",
        LinearModel({"usual": 1.0}),
        intercept=False,
    )
    held_out_order_count, training_order_count = users.agg(
        *(
            F.sum(F.when(in_split, F.col("targets")))
            for in_split in (held_out, ~held_out)
        )
    ).first()
    per_aisle = materialize(
        examples.groupBy("aisle_id").agg(
            F.sum(F.when(held_out, F.col("units"))).alias("actual_units"),
            F.sum(F.when(held_out, F.col("usual"))).alias("baseline_units"),
            F.sum(F.when(held_out, model.value())).alias("explained"),
            F.sum(F.when(~held_out, F.col("units") - model.value())).alias(
                "unexplained"
            ),
            F.sum("usual").alias("size"),
        )
    )
    residual_rate = (
        per_aisle.agg(F.try_divide(F.sum("unexplained"), F.sum("size"))).first()[0]
        or 0.0
    )
    correction = (
        F.col("size")
        * residual_rate
        * (held_out_order_count or 0)
        / (training_order_count or 1)
    )
    forecast = F.greatest(F.col("explained") + correction, F.lit(0.0)).alias(
        "forecast_units"
    )
    aisles = (
        catalog.select("aisle_id")
        .distinct()
        .join(per_aisle, "aisle_id", "left")
        .fillna(0)
    )
    return aisles.select("aisle_id", "actual_units", "baseline_units", forecast)


def _compute_aisle_rates(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute units per past order by user and aisle. Uncataloged products get a null aisle."""
    decay = F.lit(RECENCY_DECAY)
    basket_count = F.col("user_baskets")
    weight = (
        F.pow(decay, basket_count - F.col("basket_no"))
        * (1 - decay)
        / (1 - F.pow(decay, basket_count))
    )
    mean_rate = F.count("*") / F.max(basket_count)
    return (
        with_product_hierarchy(numbered_history(orders, lines), catalog, "left")
        .groupBy("user_id", "aisle_id")
        .agg(
            mean_rate.alias("usual"),
            F.sum(weight).alias("recent"),
            (mean_rate * PRIOR_ORDERS / (F.max(basket_count) + PRIOR_ORDERS)).alias(
                "unproven"
            ),
        )
    )


@query
def next_order_gap_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days until each user's next order, for scheduling reminders."""
    dataset = Dataset(spark, data_dir)
    return predict_order_gaps(dataset.orders, dataset.lines)


@query
def aisle_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast per-aisle demand in users' next orders, alongside a baseline and actuals."""
    dataset = Dataset(spark, data_dir)
    return forecast_aisle_demand(dataset.orders, dataset.lines, dataset.catalog)
