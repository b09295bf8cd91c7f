"""Test reports and feature tables on a small dataset against hand-calculated values."""

import math

import pyarrow.parquet as pq
import pytest

from larder.mining.patterns import association_rules
from larder.plans.silver import CATALOG, LINES, ORDERS
from tests.builders import arrow_table, at
from tests.support import assert_rows

# Tea and coffee share aisle 1 of department 1. Jam is the only product in aisle 2 of department 2.
TEA, COFFEE, JAM, UNLISTED = 1, 2, 3, 9
PRODUCTS = [
    (TEA, "Tea", 1, "hot drinks", 1, "drinks"),
    (COFFEE, "Coffee", 1, "hot drinks", 1, "drinks"),
    (JAM, "Jam", 2, "spreads", 2, "pantry"),
]
# (order, cart) pairs. A negative product ID marks a line that is flagged as a reorder.
CARTS = [
    ((11, 1, "prior", 1, 0, 8, None, at(seconds=-1)), [TEA, UNLISTED, JAM]),
    ((12, 1, "prior", 2, 1, 9, 30.0), [-TEA, -TEA]),
    ((13, 1, "prior", 3, 1, 9, 30.0), [COFFEE]),
    ((14, 1, "prior", 4, 2, 7, 2.9), [-JAM, -TEA]),
    ((15, 1, "prior", 5, 2, 7, 2.0), [-COFFEE]),
    ((16, 1, "train", 6, 3, 7, 0.0), [-TEA, -COFFEE, -JAM]),
    ((21, 2, "prior", 1, 0, 8, None), [COFFEE, TEA]),
    ((22, 2, "train", 2, 9, 8, 31.0), [-TEA]),
    ((31, 3, "prior", 1, 1, 8, None), [JAM]),
    ((32, 3, "prior", 2, 1, 8, 5.0, at(days=31)), []),
    ((33, 3, "train", 3, 1, 8, 5.0), [TEA]),
    ((41, 4, "prior", 1, 5, 8, None), [COFFEE]),
    ((42, 4, "train", 2, 5, 8, 7.0), [-COFFEE, TEA]),
    ((43, 4, "test", 3, 5, 8, 5.0), []),
]


def entropy(*counts):
    return -sum(count / sum(counts) * math.log(count / sum(counts)) for count in counts)


def expected_experiment_readout(metric, user1, user2, user3, user4):
    """Return the expected readout with users 2 and 4 as control and users 1 and 3 as treatment."""
    control_mean = (user2 + user4) / 2
    treatment_mean = (user1 + user3) / 2
    std_error = math.hypot(user2 - user4, user1 - user3) / 2
    return (
        metric,
        2,
        2,
        control_mean,
        treatment_mean,
        treatment_mean - control_mean,
        std_error,
    )


# The users' mean basket sizes are 1.6, 2, 1 and 1, and their next basket sizes are 3, 1, 1 and 2.
# The covariance is zero, so adjusting for mean basket size has no effect.
NEXT_BASKET_SIZES = (3, 1, 1, 2)


def test_association_rules_require_min_support_and_confidence(spark, tmp_path):
    baskets = [[TEA, JAM, JAM]] * 10 + [[TEA, COFFEE]] * 9 + [[TEA]] * 21 + [[JAM]] * 31
    lines = [
        (n, product, 1, 0, "prior")
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    pq.write_table(
        arrow_table(LINES.columns, lines), tmp_path / "order_products.parquet"
    )
    rules = association_rules(spark, str(tmp_path)).toArrow()
    assert_rows(rules, [([TEA], JAM, 10, 0.25, 0.25 * 71 / 41)])
