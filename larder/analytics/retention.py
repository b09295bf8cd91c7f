"""Customer retention and time-to-next-order reports.

The source has no order dates, so time is relative to each user's first order. Only the change feed
uses calendar time, based on the month each order was loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.orders import retention_segment, valid_gap_days
from larder.functions.times import utc_month
from larder.operators.histograms import (
    FREQUENCY,
    VALUE,
    ranked_median,
    with_cumulative_frequencies,
)
from larder.operators.ordered import OrderedGroups
from larder.plans.baskets import UserSequences, compute_cart_totals
from larder.plans.gold import retention_metrics
from larder.registry import query
from larder.schemas import GAP_CAP_DAYS, LOADED_AT
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

SEGMENT = "retention_segment"
ROLLING_DAYS = 30


def segment_profiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute user count, order share, basket size and reorder rate per retention segment.

    Basket size and reorder rate only include users who have prior order lines.
    """
    user_metrics = (
        compute_cart_totals(lines)
        .join(orders, "order_id")
        .groupBy("user_id")
        .agg(
            F.avg("size").alias(VALUE), (F.sum("repeats") / F.sum("size")).alias("rate")
        )
    )
    histogram = materialize(
        retention_metrics(orders)
        .join(user_metrics, "user_id", "left")
        .groupBy(SEGMENT, VALUE)
        .agg(
            F.count("*").alias(FREQUENCY),
            F.sum("total_orders").alias("orders"),
            F.sum("rate").alias("rates"),
        )
    )
    basket_size = F.col(VALUE)
    user_count = F.col(FREQUENCY)
    active_users = F.sum(F.when(basket_size.isNotNull(), user_count))
    totals = histogram.groupBy(SEGMENT).agg(
        F.sum(user_count).alias("user_count"),
        F.sum("orders").alias("orders"),
        F.coalesce(active_users, F.lit(0)).alias("active_users"),
        (F.sum(basket_size * user_count) / active_users).alias("mean_basket_size"),
        (F.sum("rates") / active_users).alias("mean_reorder_rate"),
    )
    ranked = with_cumulative_frequencies(
        histogram.filter(basket_size.isNotNull()), [SEGMENT]
    )
    medians = ranked.groupBy(SEGMENT).agg(ranked_median().alias("median_basket_size"))
    return totals.join(medians, SEGMENT, "left").select(
        SEGMENT,
        "user_count",
        (F.col("orders") / histogram.agg(F.sum("orders")).scalar()).alias(
            "order_share"
        ),
        "active_users",
        "mean_basket_size",
        "median_basket_size",
        "mean_reorder_rate",
    )


def segment_changes(orders: DataFrame) -> DataFrame:
    """Return each user's segment changes by load month, based on cumulative prior orders."""
    total_orders = F.col("total_orders")
    cumulative_window = Window.partitionBy("user_id").orderBy("load_month")
    return (
        orders.filter(F.col("eval_set") == "prior")
        .groupBy("user_id", utc_month(F.col(LOADED_AT)).alias("load_month"))
        .agg(F.count("*").alias("added"))
        .withColumn("total_orders", F.sum("added").over(cumulative_window))
        .withColumn("old_segment", retention_segment(total_orders - F.col("added")))
        .withColumn("new_segment", retention_segment(total_orders))
        .filter(~F.col("new_segment").eqNullSafe(F.col("old_segment")))
        .drop("added")
    )


def cohort_curves(orders: DataFrame) -> DataFrame:
    """Compute retention per 30-day period, with cohorts defined by the first order's day of week.

    Gaps are capped at one period, so a user has an order in every period up to their last. As a
    result, no period is empty and active users always equal retained users.
    """
    first_dow = F.when(F.col("sequence_no") == 1, F.col("order_dow")).otherwise(0)
    timeline = (
        UserSequences.of(orders).timeline("order_dow").with_totals(cohort_dow=first_dow)
    )
    period = F.floor(F.col("user_day") / GAP_CAP_DAYS)
    period_counts = materialize(
        timeline.rows()
        .select(
            "user_id",
            F.col("cohort_dow").cast("int"),
            period.cast("int").alias("period_no"),
        )
        .groupBy("cohort_dow", "period_no")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    user_count = F.col("users")
    cohort_sizes = period_counts.filter("period_no = 0").select(
        "cohort_dow", user_count.alias("cohort_users")
    )
    return period_counts.join(cohort_sizes, "cohort_dow").select(
        "cohort_dow",
        "period_no",
        "cohort_users",
        user_count.alias("active_users"),
        user_count.alias("retained_users"),
        (user_count / F.col("cohort_users")).alias("retention_rate"),
    )


def order_timeline(orders: DataFrame) -> DataFrame:
    """Return each order's sequence number, relative day, rolling order count and activity spell.

    A new spell starts after each gap equal to GAP_CAP_DAYS. The rolling count is derived from the
    sequence number of the earliest order in the last 30 days, found with a window over the user's
    distinct days rather than individual orders.
    """
    sequences = UserSequences.of(orders)
    starts_spell = (F.col("sequence_no") == 1) | (
        F.col("days_since_prior_order") == GAP_CAP_DAYS
    )
    spells = sequences.timeline().with_totals(
        spell_no=F.when(starts_spell, 1).otherwise(0)
    )
    timeline = materialize(spells.rows())

    def compute_rolling_start(user_window: WindowSpec) -> dict[str, Column]:
        rolling_window = user_window.orderBy("user_day").rangeBetween(
            1 - ROLLING_DAYS, 0
        )
        return {"start_no": F.min("first_no").over(rolling_window)}

    day_keys = ["user_id", "user_day"]
    user_days = timeline.groupBy(*day_keys).agg(F.min("sequence_no").alias("first_no"))
    ordered_days = OrderedGroups.of(
        user_days, ["user_id"], ["user_day"], "day_no", sequences.busy_users
    )
    return timeline.join(
        ordered_days.with_look_back(ROLLING_DAYS, compute_rolling_start).rows(),
        day_keys,
    ).select(
        "order_id",
        "user_id",
        F.col("sequence_no").cast("int"),
        "user_day",
        (F.col("sequence_no") - F.col("start_no") + 1).alias("orders_last_30_days"),
        F.col("spell_no").cast("int"),
    )


def gap_survival(orders: DataFrame) -> DataFrame:
    """Build a life table of days until the next order per segment. Capped gaps are censored."""
    # Each user has at most one row per whole-day gap here, so the window partitions stay small.
    prior_orders = F.sum("prior_orders").over(Window.partitionBy("user_id"))
    gap_counts = (
        orders.groupBy("user_id", F.floor(valid_gap_days()).alias("gap"))
        .agg(
            F.count("*").alias("gaps"),
            F.count_if(F.col("eval_set") == "prior").alias("prior_orders"),
        )
        .withColumn(SEGMENT, retention_segment(prior_orders))
        .dropna(subset=[SEGMENT, "gap"])
        .groupBy(SEGMENT, "gap")
        .agg(F.sum("gaps").alias("gaps"))
    )
    gap, day = F.col("gap"), F.col("day_no")
    at_risk = F.sum(F.when(gap >= day, F.col("gaps")).otherwise(0))
    returned = F.sum(F.when(gap == day, F.col("gaps")).otherwise(0))
    return (
        gap_counts.withColumn(
            "day_no", F.explode(F.sequence(F.lit(0), F.lit(GAP_CAP_DAYS - 1)))
        )
        .groupBy(SEGMENT, "day_no")
        .agg(
            at_risk.alias("at_risk"),
            returned.alias("returned"),
            F.try_divide(returned, at_risk).alias("hazard"),
            ((at_risk - returned) / F.sum("gaps")).alias("survival"),
        )
    )


@query
def retention_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention segments by user count, order share, basket size and reorder rate."""
    data = Dataset(spark, data_dir)
    return segment_profiles(data.orders, data.lines)


@query
def retention_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention mart's monthly change feed, with each user's old and new segment."""
    return segment_changes(Dataset(spark, data_dir).orders)


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention rate by period for cohorts based on the first order's day of week."""
    return cohort_curves(Dataset(spark, data_dir).orders)


@query
def user_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's orders on a relative timeline, with rolling counts and activity spells."""
    return order_timeline(Dataset(spark, data_dir).orders)


@query
def order_gap_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hazard rate and survival probability of time to next order, by segment and day."""
    return gap_survival(Dataset(spark, data_dir).orders)
