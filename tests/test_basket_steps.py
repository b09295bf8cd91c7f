"""Test basket-to-basket transitions under different partitioning settings, using synthetic data."""

import re

import pytest

from larder.analytics import habits
from larder.plans.silver import CATALOG, LINES, ORDERS
from larder.settings import MAX_GROUP_ROWS, MAX_TASK_ROWS
from tests.builders import make_typed_df
from tests.support import configured, physical_plan, collect_tuples

TEA = 1
COFFEE = 2
COCOA = 3
JAM = 4
SALT = 5
OIL = 6
UNKNOWN = 2**40


@pytest.fixture(scope="module")
def shop(spark):
    """Tables with null users, products and aisles, a duplicate order and duplicate catalog keys."""
    baskets = {
        (11, 1): [TEA, TEA, SALT, JAM],
        (12, 1): [COFFEE, OIL, COCOA],
        (13, 1): [TEA],
        (14, 1): [UNKNOWN],
        (15, 1): [COFFEE],
        (21, 2): [TEA, SALT, JAM, None],
        (22, 2): [COFFEE, OIL, COCOA],
        (23, 2): [None],
        (24, 2): [TEA],
        (31, None): [TEA],
        (32, None): [COFFEE, TEA],
        (33, None): [COCOA],
    }
    orders = (
        (order_id, user_id, "prior", order_id, 0, 8, 1.0)
        for order_id, user_id in [*baskets, (22, 2)]
    )
    lines = (
        (o, p, 1, 0, "prior") for (o, _), products in baskets.items() for p in products
    )
    aisles = {
        TEA: [1, 1],
        COFFEE: [1],
        COCOA: [1, 2],
        JAM: [2],
        SALT: [None],
        OIL: [None],
    }
    catalog = (
        (product, "p", a, "a", 1, "d") for product in aisles for a in aisles[product]
    )
    tables = ((ORDERS, orders), (LINES, lines), (CATALOG, catalog))
    return [make_typed_df(spark, spec, *rows) for spec, rows in tables]


@pytest.fixture(params=[(64, 1_000), (2, 3)], ids=["whole", "in blocks and pages"])
def dealing(request, spark, monkeypatch):
    steps_per_block, max_group_rows = request.param
    monkeypatch.setattr(habits, "STEPS_PER_BLOCK", steps_per_block)
    with configured(spark, {MAX_GROUP_ROWS.key: max_group_rows}):
        yield


def test_aisle_switches_handle_nulls_and_duplicates(shop, dealing):
    assert collect_tuples(habits.aisle_switches(*shop)) == [
        (TEA, COFFEE, 1, 2, 2),
        (TEA, COCOA, 1, 2, 2),
        (JAM, COCOA, 2, 2, 2),
    ]


def test_basket_overlaps_handle_nulls_and_duplicates(shop, dealing):
    assert collect_tuples(habits.basket_overlaps(*shop[:2]).drop("overlap")) == [
        (12, 1, 11, 0, 3, 3),
        (13, 1, 12, 0, 1, 3),
        (14, 1, 13, 0, 1, 1),
        (15, 1, 14, 0, 1, 1),
        (22, 2, 21, 0, 3, 3),
        (22, 2, 22, 3, 0, 0),
        (23, 2, 22, 0, 0, 3),
        (24, 2, 23, 0, 1, 0),
        (32, None, 31, 0, 2, 1),
        (33, None, 32, 0, 1, 2),
    ]


def test_baskets_shuffle_once_by_user_with_partitions_scaled_to_line_count(spark, shop):
    with configured(spark, {MAX_TASK_ROWS.key: 4}):
        plan = physical_plan(habits.aisle_switches(*shop))
    shuffle_pattern = (
        r"Exchange\nInput .*products#.*\nArguments: hashpartitioning\((\w+)#.* (\d+)\)"
    )
    shuffles = re.findall(shuffle_pattern, plan)
    assert [key for key, _ in shuffles] == ["user_id"]
    assert int(shuffles[-1][1]) >= 10
