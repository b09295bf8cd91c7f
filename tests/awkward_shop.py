"""A small synthetic retail dataset with dirty data, skewed keys and extreme values.

One user places a third of the orders, one order holds a third of the lines, and one product is in
most baskets.
"""

from __future__ import annotations

import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from larder.functions.csv import BYTE_ORDER_MARK
from larder.plans.silver import CATALOG, LINES, ORDERS
from larder.schemas import (
    AISLES_FILE,
    DEPARTMENTS_FILE,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    TRAIN_FILE,
    FileLayout,
)
from tests.builders import arrow_table, at, delivery, landing_table

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
PRODUCTS = [*range(1, 40), 2**40, LONG_MAX]
UNKNOWN_PRODUCTS = [0, -3, 999]
WORDS = ["oat", "Milk", "rye", "bread", "2", "Crème", "сыр", "豆腐", "mini", "ROLLS"]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "0",
        "007",
        "7.0",
        "7.9",
        "31",
        "-7",
        "+7",
        " 7",
        "7\n",
        "1e3",
        ".5",
        "7.",
    ),
    *(
        "NaN",
        "n/a",
        "７",
        str(INT_MAX + 1),
        str(LONG_MAX),
        str(LONG_MAX + 1),
        "9" * 400,
    ),
]


def write_edge_case_dataset(folder: Path, seed: int = 5) -> None:
    rng = Random(seed)
    orders = _generate_orders(rng)
    catalog = _generate_catalog(rng)
    lines = _lines(rng, orders)
    tables = {
        "order_history": arrow_table(ORDERS.columns, orders),
        "order_products": arrow_table(LINES.columns, lines),
        "product_catalog": arrow_table(CATALOG.columns, catalog),
        "landing_lines": landing_table(*_generate_deliveries()),
    }
    new_user_orders = [
        (5000 + n, 70 + n % 4, "prior", 1 + n // 4, n % 7, 9, 3.0) for n in range(30)
    ]
    rows_by_layout = {
        ORDERS_FILE: rng.choices(orders, k=150) + new_user_orders,
        PRIOR_FILE: rng.choices(lines, k=400) + [(5000 + n, 1, 1, 0) for n in range(9)],
        TRAIN_FILE: rng.choices(lines, k=60),
        PRODUCTS_FILE: [(*row[:3], row[4]) for row in rng.choices(catalog, k=80)],
        AISLES_FILE: [(n % 6, f"aisle {n}") for n in range(8)],
        DEPARTMENTS_FILE: [(n, f"department {n}") for n in range(5)],
    }
    for layout, rows in rows_by_layout.items():
        tables[f"raw_{layout.table_name}"] = _as_dirty_text(rng, layout, rows)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _generate_orders(rng: Random) -> list[tuple]:
    users = [*range(1, 38), -5, 0, 2**33, LONG_MAX]
    order_counts = {user: rng.choice([1, 2, 3, 5, 6, 13]) for user in users}
    order_counts[40] = sum(order_counts.values()) // 2
    total = sum(order_counts.values())
    order_ids = iter(rng.sample([*range(-2, total - 3), LONG_MAX], total))
    orders = []
    for user, count in order_counts.items():
        for order_number in range(1, count + 1):
            eval_set = (
                "prior"
                if order_number < count
                else rng.choice(["train", "train", "test"])
            )
            days = (
                None
                if order_number == 1
                else float(rng.choice([0, 0, 1, 7, 12, 29, 30]))
            )
            order = (
                next(order_ids),
                user,
                _maybe_edge_case(rng, eval_set, "Prior", "train", "test", "prior", ""),
                _maybe_edge_case(
                    rng, order_number, 0, -1, order_number - 1, INT_MAX, -INT_MAX - 1
                ),
                _maybe_edge_case(rng, rng.randrange(7), 7, -1, INT_MAX),
                _maybe_edge_case(rng, rng.randrange(8, 12), 24, -1),
                _maybe_edge_case(
                    rng, days, None, math.nan, math.inf, -1.0, 0.5, 29.9, 31.0
                ),
                at(days=rng.uniform(-100, 100)),
            )
            orders.append(order)
    return orders


def _lines(rng: Random, orders: list[tuple]) -> list[tuple]:
    lines = []
    for order_id, user_id, eval_set, *_ in [
        *orders,
        (4000, 1, "prior"),
        (4001, 1, "train"),
    ]:
        if _maybe_edge_case(rng, eval_set == "test", True, False):
            continue
        bundle = PRODUCTS[1 + user_id % 3 * 3 :][:3]
        extras = rng.sample(PRODUCTS + UNKNOWN_PRODUCTS, rng.randrange(4))
        basket = [product for product in [1, *bundle] if rng.random() < 0.7] + extras
        for position, product in enumerate(basket, 1):
            line = (
                order_id,
                product,
                _maybe_edge_case(rng, position, 0, -2, position + 1, INT_MAX),
                _maybe_edge_case(rng, rng.randrange(2), 2, -1, INT_MAX),
                _maybe_edge_case(
                    rng, "train" if eval_set == "train" else "prior", "train", "PRIOR"
                ),
                at(days=rng.uniform(-100, 100)),
            )
            lines.extend([line] * _maybe_edge_case(rng, 1, 2, 3))
    hot_order_id = next(order[0] for order in orders[-20:] if order[2] == "prior")
    skew_indices = range(len(lines) // 2)
    return lines + [
        (hot_order_id, rng.choice(PRODUCTS), n % 50, 1, "prior") for n in skew_indices
    ]


def _generate_catalog(rng: Random) -> list[tuple]:
    rows = []
    for product in [*PRODUCTS, *range(100, 130)]:
        name = rng.choice([" ", ", ", "  "]).join(
            rng.sample(WORDS, rng.choice([1, 4, 9]))
        )
        name = _maybe_edge_case(rng, name, "", "?!", '"x" ' * 600)
        aisle = _maybe_edge_case(rng, product % 2 + 1, 3, 4, 5)
        department = _maybe_edge_case(rng, aisle, 1, 2, 3)
        aisle_name = "unassigned" if aisle == 5 else f"aisle {aisle}"
        rows.append(
            (product, name, aisle, aisle_name, department, f"department {department}")
        )
    return rows


def _as_dirty_text(rng: Random, layout: FileLayout, rows: list[tuple]) -> pa.Table:
    raw_rows = []
    for row in rows:
        fields = (
            None if value is None else str(value)
            for value in row[: len(layout.columns)]
        )
        dirty_fields = (
            _maybe_edge_case(rng, field, *EDGE_CASE_NUMBERS) for field in fields
        )
        loaded_at = at(
            minutes=30 * rng.randrange(-6, 6), days=_maybe_edge_case(rng, 0, -3, 2)
        )
        raw_rows.extend([(*dirty_fields, loaded_at)] * _maybe_edge_case(rng, 1, 2))
    return arrow_table(layout.bronze_columns, raw_rows)


def _generate_deliveries() -> list[dict[str, list[str]]]:
    valid_files = delivery()
    aisles = AISLES_FILE.file_name
    csv_edge_cases = [
        '13,12" Pizza,2,2',
        '"14","a "b" c","2","2',
        '15,"\\",2,2',
        "16, padded ,02,2.9",
    ]
    return [
        delivery({PRODUCTS_FILE: csv_edge_cases, PRIOR_FILE: ["", "   "]}),
        valid_files
        | {
            "notes.txt": ["a,b", "c"],
            aisles: ['"aisle_id","aisle"', "1,milk", "2,bread"],
        },
        {"Orders.csv": valid_files[ORDERS_FILE.file_name]},
        valid_files | {aisles: ["aisle,aisle_id", "milk,1"]},
        valid_files | {aisles: [f"{BYTE_ORDER_MARK}aisle_id,aisle", "1,milk"]},
        valid_files | {name: lines[:1] for name, lines in valid_files.items()},
        delivery(
            {PRODUCTS_FILE: ['13,"Two', 'Lines",2,2'], TRAIN_FILE: ["3,11,2,0,"] * 7}
        ),
        delivery(
            {ORDERS_FILE: ["9,9,prior,1,-1,8,"], PRIOR_FILE: ["1,12,3, 0", "1,1e1,3,0"]}
        ),
        delivery({ORDERS_FILE: ["9,9,prior,1,7,8,"]}),
        delivery({PRODUCTS_FILE: ['13,"",3,1']}),
        delivery({PRIOR_FILE: ["1,010,3,0"]}),
        delivery({TRAIN_FILE: ["99,10,1,0"]}),
        delivery({ORDERS_FILE: ["9,9,prior,1,2,8,"], PRIOR_FILE: ["9,10,1,0"]}),
    ]
