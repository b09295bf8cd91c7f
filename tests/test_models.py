"""Check estimates against exact values, and models against holdout data or simulated effects."""

import numpy as np
import pandas as pd
import pytest

from larder.analytics.estimates import reorder_rate_bootstrap
from larder.models.products import propose_aisles
from larder.models.uplift import (
    build_department_trial_features,
    fit_uplift,
    user_uplift_scores,
)
from larder.plans.silver import CATALOG, LINES, ORDERS
from larder.sources.dataset import Dataset
from tests.builders import make_typed_df
from tests.support import configured, collect_tuples


def test_bootstrap_intervals_do_not_depend_on_partitioning(spark, small_shop):
    baseline = collect_tuples(reorder_rate_bootstrap(spark, small_shop))
    with configured(spark, {"spark.sql.shuffle.partitions": 7}):
        assert collect_tuples(reorder_rate_bootstrap(spark, small_shop)) == baseline


def test_aisle_predictions_ignore_case_and_whitespace(spark):
    labeled = {1: ("Green Tea", 1), 2: ("Green Apple", 2), 3: ("Red Apple", 2)}
    unlabeled = {4: "  green   TEA ", 6: "Green Tea", 7: "", 8: "Unheard Of"}
    catalog_df = make_typed_df(
        spark,
        CATALOG,
        *(
            (product_id, name, aisle_id, "a", 1, "d")
            for product_id, (name, aisle_id) in labeled.items()
        ),
        *(
            (product_id, name, 9, "unassigned", 1, "d")
            for product_id, name in unlabeled.items()
        ),
    )
    predictions = dict(
        collect_tuples(propose_aisles(catalog_df).drop("known_aisle_id"))
    )
    assert predictions == {4: 1, 6: 1, 7: 2, 8: 2}


def test_recovers_simulated_uplift_despite_confounding(spark):
    rng, num_users = np.random.default_rng(2), 6_000
    taste, wealth, noise = rng.normal(size=(3, num_users))
    treatment = (rng.random(num_users) < 1 / (1 + np.exp(-wealth))).astype(int)
    true_effect = 0.5 + 0.3 * taste
    columns = {
        "user_id": range(num_users),
        "taste": taste,
        "wealth": wealth,
        "tried": treatment,
    }
    users_pdf = pd.DataFrame(columns).assign(
        orders=2 * wealth + treatment * true_effect + noise / 2
    )
    users_df = spark.createDataFrame(users_pdf)
    uplift = fit_uplift(users_df, "tried", "orders", ["taste"], ["taste", "wealth"])
    estimated_effect = [
        value for _, value in collect_tuples(users_df.select("user_id", uplift))
    ]
    assert np.abs(estimated_effect - true_effect).mean() < 0.05


def test_trial_flags_department_absent_from_earlier_baskets(spark):
    departments_by_user = {1: [1, 1, 2, 1, 1], 2: [2, 1, 2], 3: [1, 2]}
    baskets = [
        (user_id * 10 + order_number, user_id, order_number, product_id)
        for user_id, product_ids in departments_by_user.items()
        for order_number, product_id in enumerate(product_ids, 1)
    ]
    trials_df = build_department_trial_features(
        make_typed_df(
            spark, ORDERS, *((o, u, "prior", n, 0, 8, 5.0) for o, u, n, _ in baskets)
        ),
        make_typed_df(spark, LINES, *((o, p, 1, 0, "prior") for o, _, _, p in baskets)),
        make_typed_df(spark, CATALOG, *((n, "p", n, "a", n, "d") for n in (1, 2))),
    )
    actual = collect_tuples(
        trials_df.select("user_id", "tried_new_department", "later_baskets")
    )
    assert actual == [(1, True, 2), (2, False, 0), (3, None, None)]


def test_uplift_is_finite_for_every_user_with_prior_basket(spark, awkward_shop):
    dataset = Dataset(spark, awkward_shop)
    purchases_df = dataset.orders.join(
        dataset.lines.where("source_set = 'prior'"), "order_id"
    )
    scores = collect_tuples(
        user_uplift_scores(spark, awkward_shop).select("user_id", "uplift")
    )
    assert [(user_id,) for user_id, _ in scores] == collect_tuples(
        purchases_df.select("user_id").distinct()
    )
    assert all(np.isfinite(uplift) for _, uplift in scores)
