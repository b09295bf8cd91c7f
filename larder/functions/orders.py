"""Business logic for order columns, shared by marts, reports and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schemas import GAP_CAP_DAYS, WEEKEND_DAYS

# Minimum number of prior orders for each retention segment.
SEGMENT_MIN_ORDERS = {
    "one_and_done": 1,
    "light_repeat": 2,
    "regular": 5,
    "power_user": 12,
}


def retention_segment(order_count: Column) -> Column:
    """Map a user's prior order count to a retention segment, or null if there are no orders."""
    cases = [
        F.when(order_count >= minimum, name)
        for name, minimum in SEGMENT_MIN_ORDERS.items()
    ]
    return F.coalesce(*reversed(cases))


def is_weekend() -> Column:
    """Check whether the order was placed on a weekend."""
    return F.col("order_dow").isin(*WEEKEND_DAYS)


def valid_gap_days() -> Column:
    """Return the days since the previous order, or null if missing, NaN or out of range."""
    days = F.col("days_since_prior_order")
    return F.when(days.between(0, GAP_CAP_DAYS), days)
