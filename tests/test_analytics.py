"""Test basket analytics on small inputs against hand-computed results."""

import pytest

from larder.analytics import habits
from larder.analytics.assortment import abc_classification
from larder.analytics.retention import order_timeline
from larder.mining.pairs import recommend_products, pair_affinities
from larder.plans.silver import CATALOG, LINES, ORDERS
from tests.builders import make_typed_df
from tests.support import collect_tuples

# JAM's id is large enough to fall on a different page from the other products.
TEA, COFFEE, COCOA, JAM = 1, 2, 3, 2**40


def make_orders_and_lines(spark, *user_histories):
    """Build orders and order lines from each user's baskets, with orders ten days apart."""
    baskets = [
        (user_id * 100 + order_number, user_id, order_number, products)
        for user_id, history in enumerate(user_histories, 1)
        for order_number, products in enumerate(history, 1)
    ]
    orders = (
        (order_id, user_id, "prior", order_number, 0, 8, 10.0)
        for order_id, user_id, order_number, _ in baskets
    )
    lines = (
        (order_id, product, 1, 0, "prior")
        for order_id, *_, products in baskets
        for product in products
    )
    return make_typed_df(spark, ORDERS, *orders), make_typed_df(spark, LINES, *lines)


@pytest.fixture
def catalog(spark):
    aisles = {TEA: 1, COFFEE: 1, COCOA: 1, JAM: 2}
    return make_typed_df(
        spark, CATALOG, *((p, "p", a, "a", 1, "d") for p, a in aisles.items())
    )


@pytest.fixture
def regular(spark):
    """One user's history, with a duplicate line in the first order and an empty third order."""
    return make_orders_and_lines(
        spark, [[TEA, TEA, JAM], [TEA], [], [TEA, COFFEE], [COFFEE], [TEA, JAM]]
    )


def test_empty_order_does_not_break_purchase_streak(regular):
    assert collect_tuples(habits.purchase_streaks(*regular).drop("user_id")) == [
        (TEA, 4, 2, 3, 1),
        (COFFEE, 2, 1, 2, 0),
        (JAM, 2, 2, 1, 1),
    ]


def test_basket_overlap_uses_previous_non_empty_basket(regular):
    assert collect_tuples(habits.basket_overlaps(*regular).drop("user_id")) == [
        (102, 101, 1, 0, 1, 0.5),
        (104, 102, 1, 1, 0, 0.5),
        (105, 104, 1, 0, 1, 0.5),
        (106, 105, 0, 2, 1, 0.0),
    ]


def test_repurchase_interval_includes_days_from_empty_orders(regular):
    assert collect_tuples(habits.repurchase_cycles(*regular)) == [
        (TEA, 3, 1, 50 / 3, 20.0),
        (COFFEE, 1, 1, 10.0, 10.0),
        (JAM, 1, 1, 50.0, 50.0),
    ]


def test_repeat_conversion_excludes_recent_first_purchases(regular):
    assert collect_tuples(habits.repeat_conversion(*regular)) == [
        (TEA, 1, 1, 1.0),
        (JAM, 1, 0, 0.0),
    ]


def test_rolling_count_excludes_order_exactly_30_days_old(regular):
    timeline = collect_tuples(
        order_timeline(regular[0]).select("user_day", "orders_last_30_days")
    )
    assert timeline == [(0, 1), (10, 2), (20, 3), (30, 3), (40, 3), (50, 3)]


@pytest.mark.parametrize("drops_per_slice", [1, 64])
def test_substitution_requires_same_aisle_and_two_users(
    spark, catalog, monkeypatch, drops_per_slice
):
    monkeypatch.setattr(habits, "DROPS_PER_SLICE", drops_per_slice)
    orders, lines = make_orders_and_lines(
        spark,
        [[TEA, COCOA, JAM], [COFFEE], [TEA], [COFFEE]],
        [[JAM, TEA], [COFFEE], [COFFEE]],
    )
    assert collect_tuples(habits.aisle_switches(orders, lines, catalog)) == [
        (TEA, COFFEE, 1, 3, 2)
    ]


def test_product_starting_at_abc_threshold_falls_in_next_class(spark, catalog):
    _, lines = make_orders_and_lines(spark, [[TEA]] * 16 + [[COFFEE]] * 3 + [[COCOA]])
    classes = dict(
        collect_tuples(
            abc_classification(lines, catalog).select("product_id", "abc_class")
        )
    )
    assert classes == {TEA: "A", COFFEE: "B", COCOA: "C", JAM: "unsold"}


def test_computes_pair_affinities_and_recommendations(spark):
    orders, lines = make_orders_and_lines(
        spark, [[TEA, JAM], [TEA, JAM, JAM], [TEA, COCOA]], [[TEA]]
    )
    assert collect_tuples(pair_affinities(lines, min_baskets=2)) == [
        (TEA, JAM, 2, 0.5, 0.5, 1.0, 1.0)
    ]
    assert collect_tuples(recommend_products(orders, lines)) == [
        (2, 1, JAM, 2),
        (2, 2, COCOA, 1),
    ]
