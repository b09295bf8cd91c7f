"""Test the data quality reports against hand-computed results. The invalid rows are synthetic."""

import math

import pyarrow.parquet as pq
import pytest

from larder.plans.silver import CATALOG, LINES, ORDERS
from larder.registry import named_queries
from larder.schemas import (
    AISLES_FILE,
    DEPARTMENTS_FILE,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    TRAIN_FILE,
)
from tests.builders import arrow_table, at, landing_table, text_table
from tests.support import assert_rows, run_cases_concurrently

LOAD = {
    ORDERS_FILE: [
        "1,7,prior,1,0,8,",
        "002,7.9,train,2.0,6,23,30",
        "3,7,Prior,0,7,24,30.5",
        "4,-7,test,2,,8,",
        "5,8,test,2147483648,0,8,1e3",
    ],
    PRIOR_FILE: [
        "1,10,1,0",
        "01,10.0,1,0",
        "1,10,2,0",
        *["9,10,0,2"] * 6,
        "x,99,1,0",
        ",99,1,1",
    ],
    TRAIN_FILE: ["1,10,1,0"],
    PRODUCTS_FILE: [
        "10,Tea,1,1",
        "10, ,1,1",
        ",Jam,1,1",
        "11,,1,1",
        "12,Jam,x,1",
        "13,Jam,9,1",
        "14,Jam,1,",
        "15,Jam,1,9",
        "0,Jam,2,1",
        "16,Jam,0,0",
        "17,Jam,1,0",
    ],
    AISLES_FILE: ["1,tea", "2,é", "02,z", "0,none"],
    DEPARTMENTS_FILE: ["1,food", "0,none"],
}
HISTORY = {
    "order_history": [
        (1, 1, "prior", 1, 6, 8, None),
        (2, 1, "prior", 2, 1, 8, 2.0),
        (3, 1, "prior", 3, 5, 8, 30.0),
        (4, 1, "train", 4, 5, 8, 7.0),
        (5, 2, "prior", 2, 0, 8, None),
        (6, 2, "test", 3, 2, 8, 1.0),
        (7, 2, "prior", 3, 9, 8, 1.0),
        (8, 3, "train", 1, 0, 8, None),
    ],
    "order_products": [
        (1, 10, 1, 0, "prior", at(hours=-1)),
        (1, 99, 2, 1, "prior", at(hours=23)),
        (2, 10, 1, 0, "prior", at(days=2)),
        (2, 10, 1, 0, "prior", at(days=2)),
        (4, 10, 3, 1, "train"),
        (6, 10, 0, 0, "train"),
        (7, 10, 1, 2, "prior"),
        (8, 10, 1, 0, "prior"),
        (77, 10, 1, 1, "prior"),
    ],
    "product_catalog": [(10, "Tea", 1, "tea", 1, "food")],
}


def expected_drift(history_counts, load_counts, bins):
    """Compute the population stability index and largest share gap from non-empty bin counts."""
    history_shares, load_shares = (
        [
            (count + 1) / (sum(counts) + bins)
            for count in [*counts, *[0] * (bins - len(counts))]
        ]
        for counts in (history_counts, load_counts)
    )
    psi = sum((q - p) * math.log(q / p) for p, q in zip(history_shares, load_shares))
    return psi, max(abs(q - p) for p, q in zip(history_shares, load_shares))


# Query name -> (filter applied to the result, expected rows).
EXPECTED = {
    "csv_malformed_lines": (
        "true",
        [(1, "a.csv", 4, 2, 3, "1,2,"), (1, "a.csv", 5, 2, 1, '"1,2')],
    ),
    "numeric_text_violations": (
        "true",
        [
            ("raw_order_products_prior", "order_id", "x", 1),
            ("raw_orders", "days_since_prior_order", "1e3", 1),
            ("raw_orders", "user_id", "-7", 1),
            ("raw_products", "aisle_id", "x", 1),
        ],
    ),
    "cast_loss_report": (
        "table_name = 'raw_orders'",
        [
            ("raw_orders", "order_dow", 1, 0, 0, 0, 4),
            ("raw_orders", "order_hour_of_day", 0, 0, 0, 0, 5),
            ("raw_orders", "order_id", 0, 0, 0, 0, 5),
            ("raw_orders", "order_number", 0, 0, 1, 0, 4),
            ("raw_orders", "user_id", 0, 1, 0, 1, 3),
        ],
    ),
    "column_profile": (
        "table_name = 'raw_aisles' OR column_name = 'product_name'",
        [
            ("raw_aisles", "aisle", 4, 0, 4, 1, 4, "none", 1),
            ("raw_aisles", "aisle_id", 4, 0, 4, 1, 2, "0", 1),
            ("raw_products", "product_name", 11, 1, 3, 1, 3, "Jam", 8),
        ],
    ),
    "rule_violation_counts": (
        "bad_rows > 0",
        [
            ("raw_order_products_prior", 1, "required", 2, 2),
            ("raw_order_products_prior", 2, "cart_position", 6, 6),
            ("raw_order_products_prior", 3, "reordered", 6, 0),
            ("raw_orders", 1, "required", 2, 2),
            ("raw_orders", 2, "eval_set", 1, 1),
            ("raw_orders", 3, "order_number", 1, 0),
            ("raw_orders", 4, "order_dow", 1, 0),
            ("raw_orders", 5, "order_hour", 1, 0),
            ("raw_orders", 6, "days_range", 1, 0),
            ("raw_orders", 7, "days_missing", 1, 0),
        ],
    ),
    "catalog_violation_counts": (
        "true",
        [
            (1, "required", "product_id", 1, 1),
            (2, "required", "product_name", 1, 1),
            (3, "required", "aisle_id", 1, 1),
            (4, "required", "aisle", 2, 1),
            (5, "required", "department_id", 1, 1),
            (6, "required", "department", 2, 1),
            (7, "required", "_ingestion_timestamp", 0, 0),
            (8, "required", "_source_file", 0, 0),
            (9, "positive_id", "product_id", 2, 2),
            (10, "positive_id", "aisle_id", 1, 1),
            (11, "positive_id", "department_id", 2, 1),
        ],
    ),
    "violation_samples": (
        "rule_name != 'reordered'",
        [
            *(
                ("prior", "cart_position", n, 6, "9", "10", "0", "2")
                for n in range(1, 6)
            ),
            ("prior", "required", 1, 2, None, "99", "1", "1"),
            ("prior", "required", 2, 2, "x", "99", "1", "0"),
        ],
    ),
    "duplicate_line_keys": (
        "true",
        [(None, 99, "prior", 2, 2), (1, 10, "prior", 3, 2), (9, 10, "prior", 6, 1)],
    ),
    "orphan_lines": (
        "true",
        [(None, 99, "prior", at(), True, True)] * 2
        + [(9, 10, "prior", at(), True, False)] * 6,
    ),
    # The non-empty bins are days 0, 1, 2, 5 and 6, plus the catch-all bin.
    "load_drift": (
        "column_name = 'order_dow'",
        [
            (
                "order_dow",
                8,
                5,
                *expected_drift([2, 1, 1, 2, 1, 1], [2, 0, 0, 0, 1, 2], bins=8),
            )
        ],
    ),
    "order_sequence_audit": ("true", [(2, 3, 1, 1, 1)]),
    "reordered_flag_audit": (
        "true",
        [(1, 99, 1, 1, 1, 1, 0), (2, 10, 0, 1, 2, 1, 1), (7, 10, 2, 2, 3, 3, 0)],
    ),
    "cart_position_audit": (
        "true",
        [
            (2, "prior", 2, 1, 1, 1, 0),
            (4, "train", 1, 1, 3, 3, 2),
            (6, "train", 1, 1, 0, 0, 0),
        ],
    ),
    "split_leakage_audit": (
        "true",
        [
            (3, 1, "prior", 0, 0, "no_lines"),
            (5, 2, "prior", 0, 0, "no_lines"),
            (6, 2, "test", 0, 1, "test_has_lines"),
            (7, 2, "prior", 1, 0, "history_after_target"),
            (8, 3, "train", 1, 0, "wrong_source"),
        ],
    ),
    "mart_reconciliation": (
        "true",
        [(1, 3, 2, 1, 0, 4, 1, 1), (2, 2, 1, 1, 0, 1, 0, 0), (3, 0, 1, 0, 1, 1, 0, 0)],
    ),
    "mart_violation_counts": (
        "bad_rows > 0 OR (mart = 'retention_metrics' AND rule_no = 2)",
        [
            ("reorder_features", 6, "times_reordered", 1, 1),
            ("reorder_features", 7, "reorder_ratio", 1, 0),
            ("retention_metrics", 2, "unique_key", 0, 0),
            ("temporal_volume", 3, "order_dow", 1, 1),
            ("user_behavior", 1, "required", 1, 1),
            ("user_behavior", 7, "reorder_rate", 1, 1),
            ("user_behavior", 9, "avg_order_dow", 1, 0),
        ],
    ),
    "line_arrival_delays": (
        "true",
        [(-1, 1, 1, 1 / 8), (0, 5, 5, 6 / 8), (2, 1, 2, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("audited")
    tables = {
        "landing_lines": landing_table(
            {"a.csv": ["x,y", '"1,""2",3', "  ", "1,2,", '"1,2']}
        )
    }
    tables |= {
        f"raw_{file.table_name}": text_table(file, *rows) for file, rows in LOAD.items()
    }
    for spec, (name, rows) in zip((ORDERS, LINES, CATALOG), HISTORY.items()):
        tables[name] = arrow_table(spec.columns, rows)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    queries = named_queries()
    return run_cases_concurrently(
        request,
        lambda name: queries[name](spark, str(data_dir))
        .filter(EXPECTED[name][0])
        .toArrow(),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name][1])
