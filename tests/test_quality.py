"""Test validation rules, key checks and data quality gates."""

import math

import pytest

from larder.operators.gates import (
    DataQualityError,
    check_columns,
    enforce_checks,
    first_failures,
    rule_findings,
)
from larder.operators.keys import duplicate_keys, flag_duplicates, flag_orphans
from larder.operators.rules import (
    count_violations,
    failed_rules,
    invalid_rows,
    positive,
    required,
    valid_rows,
    within,
)
from larder.plans import gold, silver
from tests.builders import make_df, make_typed_df
from tests.support import collect_tuples

RULES = [required(["low"]), positive("low"), within("high", 0, 9)]

# Per table: its spec, a valid row, and column overrides paired with the rules they violate.
RULE_CASES = {
    "orders": (
        silver.ORDERS,
        (1, 1, "prior", 2, 6, 23, 30.0),
        [
            ({"user_id": None}, ["required"]),
            ({"order_dow": None}, ["required"]),
            ({"eval_set": "Prior"}, ["eval_set"]),
            ({"order_number": 0}, ["order_number"]),
            ({"order_dow": 7, "order_hour_of_day": 24}, ["order_dow", "order_hour"]),
            ({"days_since_prior_order": 30.5}, ["days_range"]),
            ({"days_since_prior_order": math.nan}, ["days_range"]),
            ({"days_since_prior_order": None}, ["days_missing"]),
            ({"days_since_prior_order": None, "order_number": 1}, []),
        ],
    ),
    "lines": (
        silver.LINES,
        (1, 1, 1, 1, "train"),
        [
            ({"source_set": None}, ["required"]),
            ({"add_to_cart_order": 0}, ["cart_position"]),
            ({"reordered": 2}, ["reordered"]),
            ({"source_set": "test"}, ["source_set"]),
        ],
    ),
    "catalog": (
        silver.CATALOG,
        (1, "", 1, "milk", 1, "dairy"),
        [
            ({"aisle": None}, ["required"]),
            ({"aisle": None, "department": None}, ["required"]),
            *(
                ({n: 0}, ["positive_id"])
                for n in ("product_id", "aisle_id", "department_id")
            ),
        ],
    ),
    "users": (
        gold.USER_BEHAVIOR,
        (1, 1, 1, 1, 1.0, 30.0, 6.0, 23.0, 0.0, 1.0),
        [
            ({"avg_days_between_orders": None}, ["required"]),
            *(
                ({n: 0}, [n])
                for n in ("total_orders", "total_products", "unique_products")
            ),
            ({"avg_basket_size": 0.0}, ["avg_basket_size"]),
            *(
                ({name: 1.1}, [name])
                for name in ("reorder_rate", "weekend_order_ratio")
            ),
            ({"avg_order_dow": 6.1}, ["avg_order_dow"]),
            ({"avg_order_hour": 23.1}, ["avg_order_hour"]),
            ({"avg_days_between_orders": 30.1}, ["avg_days_between_orders"]),
        ],
    ),
    "reorders": (
        gold.REORDER_FEATURES,
        (1, 1, 2, 0, 1.0, 1, 0.0),
        [
            ({"reorder_ratio": None}, ["required"]),
            *(
                ({n: 0}, [n])
                for n in ("times_ordered", "avg_cart_position", "last_order_number")
            ),
            *(({"times_reordered": times}, ["times_reordered"]) for times in (-1, 3)),
            ({"reorder_ratio": 1.5}, ["reorder_ratio"]),
        ],
    ),
    "products": (
        gold.PRODUCT_PERFORMANCE,
        (1, "Oat Milk", 1, "milk", 1, "dairy", 1, 1, 0.0, 1.0),
        [
            ({"department": None}, ["required"]),
            *(
                ({n: 0}, [n])
                for n in ("total_orders", "unique_orders", "avg_cart_position")
            ),
            ({"reorder_rate": -0.1}, ["reorder_rate"]),
        ],
    ),
    "retention": (
        gold.RETENTION_METRICS,
        (1, 1, "one_and_done"),
        [
            ({"user_id": None}, ["required"]),
            ({"total_orders": 0}, ["total_orders"]),
            ({"retention_segment": "lost"}, ["retention_segment"]),
        ],
    ),
    "volume": (
        gold.TEMPORAL_VOLUME,
        (0, 0, 1),
        [
            ({"order_count": None}, ["required"]),
            ({"order_dow": -1}, ["order_dow"]),
            ({"order_hour_of_day": 24}, ["order_hour_of_day"]),
            ({"order_count": 0}, ["order_count"]),
        ],
    ),
}


@pytest.mark.parametrize("spec, valid, cases", RULE_CASES.values(), ids=RULE_CASES)
def test_each_table_rule_detects_expected_violations(spark, spec, valid, cases):
    base_row = dict(zip(spec.columns, valid))
    df = make_typed_df(
        spark, spec, valid, *((base_row | overrides).values() for overrides, _ in cases)
    )
    actual = [names for (names,) in df.select(failed_rules(spec.rules)).collect()]
    assert actual == [[], *(names for _, names in cases)]
    assert {name for names in actual for name in names} == {
        rule.name for rule in spec.rules
    }


@pytest.fixture
def readings(spark):
    rows = [
        (1, 1, 9),
        (1, 1, None),
        (1, 0, 10),
        (2, 1, 10),
        (2, 1, 10),
        (3, None, 10),
        (4, 5, 5),
    ]
    return make_df(spark, rows, batch="int", low="int", high="int")


def test_input_is_split_into_valid_and_invalid_rows(readings):
    assert collect_tuples(valid_rows(readings, RULES)) == [
        (1, 1, None),
        (1, 1, 9),
        (4, 5, 5),
    ]
    assert collect_tuples(invalid_rows(readings, RULES)) == [
        (1, 0, 10, ["low", "high"]),
        (2, 1, 10, ["high"]),
        (2, 1, 10, ["high"]),
        (3, None, 10, ["required", "high"]),
    ]


def test_violations_are_counted_in_total_and_by_first_failure(readings):
    counts = collect_tuples(count_violations(readings, RULES))
    assert counts == [(1, "required", 1, 1), (2, "low", 1, 1), (3, "high", 4, 2)]


def test_quality_gate_raises_for_first_failed_rule_with_at_most_five_samples(spark):
    df = make_df(spark, [(1, 10), *((-n, 0) for n in range(8))], low="int", high="int")
    with pytest.raises(DataQualityError, match="readings") as exc_info:
        enforce_checks([rule_findings(df, "readings", RULES)])
    assert exc_info.value.rule == "low"
    assert len(exc_info.value.samples) == 5
    assert all(sample["low"] <= 0 for sample in exc_info.value.samples)


def test_first_failed_rule_is_reported_per_group(readings):
    failures_df = first_failures(
        [rule_findings(readings, "readings", RULES, ["batch"])], ["batch"]
    )
    actual_df = failures_df.selectExpr("batch", "rule_name", "size(samples)")
    assert collect_tuples(actual_df) == [
        (1, "low", 1),
        (2, "high", 2),
        (3, "required", 1),
    ]


def test_failure_counts_all_violations_and_reports_first_null_column(spark):
    values = [*[(1, 1, None)] * 9, (1, None, 1), (1, 1, 1)]
    df = make_df(spark, values, batch="int", low="int", high="int")
    rules = [required(["low", "high"])]
    (failure,) = first_failures(
        [rule_findings(df, "t", rules, ["batch"])], ["batch"]
    ).collect()
    assert (failure.column_name, failure.violations, len(failure.samples)) == (
        "low",
        10,
        5,
    )
    with pytest.raises(DataQualityError, match="'required' in the column low"):
        enforce_checks([rule_findings(df, "t", rules)])


@pytest.mark.parametrize(
    "expected",
    [
        {"low": "int", "batch": "int", "high": "int"},
        {"batch": "int", "low": "int", "high": "bigint"},
        {"batch": "int", "low": "int"},
    ],
)
def test_columns_must_match_in_name_order_and_type(readings, expected):
    check_columns(readings, dict(readings.dtypes), "readings")
    with pytest.raises(DataQualityError, match="columns"):
        check_columns(readings, expected, "readings")


def test_null_keys_are_flagged_as_duplicates_and_orphans(spark):
    df = make_df(spark, zip([None, None, 1, 1, 2]), count="int")
    parent_df = make_df(spark, zip([None, 1, 1]), count="int")
    assert collect_tuples(duplicate_keys(df, ["count"])) == [(None, 2), (1, 2)]
    duplicate_flags_df = flag_duplicates(df, ["count"], "flag")
    orphan_flags_df = flag_orphans(df, parent_df, ["count"], "flag")
    assert [flag for _, flag in collect_tuples(duplicate_flags_df)] == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert [flag for _, flag in collect_tuples(orphan_flags_df)] == [
        True,
        True,
        False,
        False,
        True,
    ]
