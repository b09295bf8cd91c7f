"""Per-user uplift in ordering from trying a new department, estimated from observational data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.orders import is_weekend, valid_gap_days
from larder.models.linear import LinearModel, fit_least_squares, fit_logistic
from larder.operators.frames import union_all
from larder.parallel import map_concurrently
from larder.plans.baskets import UserSequences, purchases, with_product_hierarchy
from larder.registry import query
from larder.schemas import GAP_CAP_DAYS
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize

# The basket number at which treatment is observed. Earlier baskets provide pre-treatment features.
TRIAL_BASKET = 3
CROSS_FIT_FOLDS = 2


def build_department_trial_features(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build the pre-treatment features, treatment flag and outcome for each user with a basket.

    ``tried_new_department`` and ``later_baskets`` are null for users who have not reached the trial
    basket. Larger baskets are more likely to contain a new department, so the trial basket's size
    is included as a confounder.
    """
    is_pre_trial = F.col("basket_no") < TRIAL_BASKET
    is_trial = F.col("basket_no") == TRIAL_BASKET
    timing = orders.select(
        "order_id", valid_gap_days().alias("gap"), is_weekend().alias("is_weekend")
    )
    baskets = UserSequences.of(orders).baskets(lines).filter(is_pre_trial | is_trial)
    items = purchases(baskets.join(timing, "order_id"), lines)

    # The collected sets are bounded by the number of departments in the catalog.
    pre_trial_depts, trial_depts = (
        F.collect_set(F.when(cond, F.col("department_id")))
        for cond in (is_pre_trial, is_trial)
    )
    has_new_dept = F.size(F.array_except(trial_depts, pre_trial_depts)) > 0
    later_baskets = F.max("user_baskets") - TRIAL_BASKET
    pre_trial_size = F.count_if(is_pre_trial) / F.max(
        F.when(is_pre_trial, F.col("basket_no"))
    )
    gap = F.max(F.when(F.col("basket_no") == TRIAL_BASKET - 1, F.col("gap")))
    return (
        with_product_hierarchy(items, catalog, "left")
        .groupBy("user_id")
        .agg(
            F.when(later_baskets >= 0, has_new_dept).alias("tried_new_department"),
            F.when(later_baskets >= 0, later_baskets).alias("later_baskets"),
            F.log1p(F.count_if(is_trial)).alias("log_trial_size"),
            F.log(pre_trial_size).alias("log_size"),
            F.size(pre_trial_depts).alias("departments"),
            F.coalesce(gap, F.lit(GAP_CAP_DAYS / 2)).alias("gap"),
            F.avg(F.when(is_pre_trial, F.col("is_weekend").cast("int"))).alias(
                "weekend_share"
            ),
        )
    )


def fit_uplift(
    users: DataFrame,
    treatment: str,
    outcome: str,
    modifiers: list[str],
    confounders: list[str],
) -> Column:
    """Estimate a binary treatment's effect on an outcome as a linear function of ``modifiers``.

    Implements the R-learner of Nie and Wager (2021). Treatment and outcome are each predicted from
    the confounders by cross-fitted models. The outcome residuals are then regressed on the
    treatment residuals. The estimate is causal only if there is no unobserved confounding.
    """
    fold = F.pmod(F.hash("user_id"), F.lit(CROSS_FIT_FOLDS))
    null_model = LinearModel({})

    def residualize(fold_id: int) -> DataFrame:
        training = users.filter(fold != fold_id)
        propensity = fit_logistic(
            training, confounders, treatment, null_model
        ).probability()
        expected = fit_least_squares(training, confounders, outcome, null_model).value()
        return users.filter(fold == fold_id).withColumns(
            {
                "surprise": F.col(treatment) - propensity,
                "excess": F.col(outcome) - expected,
            }
        )

    residuals = union_all(
        map_concurrently(users.sparkSession, residualize, range(CROSS_FIT_FOLDS))
    )
    means = users.agg(
        *(F.coalesce(F.avg(name), F.lit(0.0)) for name in modifiers)
    ).first()
    terms = {"average": F.lit(1.0)} | {
        n: F.col(n) - mean for n, mean in zip(modifiers, means)
    }
    design = residuals.select(
        "excess", *((F.col("surprise") * t).alias(n) for n, t in terms.items())
    )
    effect_model = fit_least_squares(
        design, list(terms), "excess", null_model, intercept=False
    )
    return sum(
        (terms[name] * weight for name, weight in effect_model.weights.items()),
        F.lit(0.0),
    )


def compute_uplift_scores(
    orders: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Estimate each user's ``uplift`` from trying a new department (0.1 = 10% more later ordering).

    The outcome is ``log1p(later_baskets)``, so that a few users with hundreds of orders don't
    dominate the fit.
    """
    users = materialize(build_department_trial_features(orders, lines, catalog))
    observed = users.filter(F.col("later_baskets").isNotNull()).withColumns(
        {
            "tried": F.col("tried_new_department").cast("int"),
            "outcome": F.log1p("later_baskets"),
        }
    )
    modifiers = ["log_size", "departments", "gap", "weekend_share"]
    effect = fit_uplift(
        observed, "tried", "outcome", modifiers, [*modifiers, "log_trial_size"]
    )
    uplift = F.expm1(effect).alias("uplift")
    return users.select("user_id", "tried_new_department", "later_baskets", uplift)


@query
def user_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much trying a new department would increase each user's later ordering."""
    dataset = Dataset(spark, data_dir)
    return compute_uplift_scores(dataset.orders, dataset.lines, dataset.catalog)
