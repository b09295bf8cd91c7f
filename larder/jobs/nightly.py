"""Nightly job: merge a load into the silver tables, update the marts, and publish the changes.

Tables and marts are both stored as snapshots, so the last committed ones stay readable after a
failure. The marts are committed last, together with their changes. Rerunning an interrupted job
therefore produces the same changes, and rerunning a completed job produces none.

The two large user marts are recomputed only for users affected by the load, and the product mart's
totals are updated from the lines the load removed and added. This requires marts built from the
same snapshot the load was merged into; otherwise they are fully rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.gold import (
    build_gold,
    cached_marts,
    publish_mart,
    read_mart_with_quarantine,
)
from larder.jobs.publishing import run_timestamp
from larder.jobs.silver import read_text_table
from larder.operators.frames import union_all
from larder.operators.key_filter import KeyFilter
from larder.operators.rules import TableSpec, invalid_rows, valid_rows
from larder.parallel import map_concurrently, run_concurrently
from larder.plans.baskets import prior_lines
from larder.plans.gold import (
    MARTS,
    PRODUCT_PERFORMANCE,
    REORDER_FEATURES,
    USER_BEHAVIOR,
    Mart,
    screened_product_performance,
    update_product_performance,
)
from larder.plans.merges import (
    ORIGIN,
    mart_changes,
    merge_catalog,
    merge_orders,
    replace_baskets,
)
from larder.plans.silver import (
    CATALOG,
    HISTORY_TABLES,
    LINES,
    ORDERS,
    combined_lines,
    product_catalog,
    clear_valid_source_text,
    typed_orders,
)
from larder.registry import query
from larder.schemas import (
    AISLES_FILE,
    AUDIT_COLUMNS,
    DEPARTMENTS_FILE,
    LINE_COLUMNS,
    LOADED_AT,
    ORDERS_FILE,
    PRIOR_FILE,
    PRODUCTS_FILE,
    TRAIN_FILE,
)
from larder.sources.dataset import Dataset
from larder.sources.layers import Layer
from larder.sources.scratch import cached, cached_on_disk
from larder.sources.snapshots import Snapshots

MART_CHANGES = "mart_changes"

_USER_MARTS = (USER_BEHAVIOR, REORDER_FEATURES)
# Marker file stored with the marts, identifying the silver snapshot they were built from.
_SOURCE = "_SOURCE"
# Intermediate aggregates for the product mart, stored with the marts.
_PRODUCT_TOTALS = "product_totals"
# Auxiliary tables holding the order IDs present in the latest load of each table.
_LOADED_ID_TABLES = {ORDERS.name: "sent_orders", LINES.name: "sent_baskets"}
# Auxiliary tables holding the order lines removed and added by the latest load.
_REMOVED_LINES = "removed_lines"
_ADDED_LINES = "added_lines"

# Table name -> (source file layouts, parse function, merge function).
_MERGES = {
    ORDERS.name: ((ORDERS_FILE,), typed_orders, merge_orders),
    LINES.name: (
        (PRIOR_FILE, TRAIN_FILE),
        combined_lines,
        partial(replace_baskets, as_changes=True),
    ),
    CATALOG.name: (
        (PRODUCTS_FILE, AISLES_FILE, DEPARTMENTS_FILE),
        product_catalog,
        merge_catalog,
    ),
}


def apply_load(
    load: Layer,
    initial: Layer,
    silver: Snapshots,
    gold: Snapshots,
    run_at: datetime | None = None,
) -> DataFrame:
    """Apply a load's raw tables and return the stored table of changed mart rows.

    ``initial`` holds the typed base tables and is never modified. Invalid incoming rows and
    invalid mart rows are quarantined in the new snapshots.
    """
    base = silver.latest() or initial
    latest_gold = gold.latest()
    in_sync = (
        base is initial
        if latest_gold is None
        else _read_source_marker(latest_gold) == base.root
    )

    def get_or_build_marts() -> Layer:
        if latest_gold is None:
            with gold.next() as snapshot:
                build_gold(
                    initial,
                    snapshot,
                    built_at=run_at,
                    definitions=_full_marts(snapshot),
                )
        return gold.latest()

    before, merged = run_concurrently(
        load.spark, get_or_build_marts, lambda: _merge_load(load, base, silver)
    )
    users = _affected_users(base, merged) if in_sync else None
    with gold.next() as after:
        after.location(_SOURCE).write_text(merged.root)
        return _update_marts(before, merged, after, users, run_timestamp(run_at))


def _read_source_marker(marts: Layer) -> str | None:
    marker = marts.location(_SOURCE)
    return marker.read_text() if marker.exists() else None


def _merge_load(load: Layer, base: Layer, silver: Snapshots) -> Layer:
    def merge_table(spec: TableSpec) -> None:
        layouts, parse_fn, merge_fn = _MERGES[spec.name]
        typed_df = parse_fn(*(read_text_table(load, layout) for layout in layouts))
        with cached(clear_valid_source_text(typed_df, spec)) as incoming:
            valid_df = valid_rows(incoming, spec.rules)
            merged = merge_fn(base.read(spec.name), valid_df)
            if spec is LINES:
                merged = _record_line_changes(merged, snapshot)
            snapshot.write(spec.name, merged.select(*spec.columns))
            snapshot.quarantine.write(spec.name, invalid_rows(incoming, spec.rules))
            if spec.name in _LOADED_ID_TABLES:
                snapshot.write(
                    _LOADED_ID_TABLES[spec.name], valid_df.select("order_id").distinct()
                )

    with silver.next() as snapshot:
        map_concurrently(load.spark, merge_table, HISTORY_TABLES)
    return snapshot


def _record_line_changes(lines: DataFrame, snapshot: Layer) -> DataFrame:
    """Write the lines a merge removed and added, and return the unchanged and added lines."""
    unchanged, removed, added = (
        lines.filter(F.col(ORIGIN) == origin).drop(ORIGIN)
        for origin in ("kept", "removed", "added")
    )
    snapshot.write(_REMOVED_LINES, removed)
    return unchanged.unionByName(snapshot.write(_ADDED_LINES, added))


def _affected_users(base: Layer, merged: Layer) -> KeyFilter:
    """Return a filter for the previous and current users of orders with any rows in the load."""
    loaded_orders = KeyFilter(
        union_all(map(merged.read, _LOADED_ID_TABLES.values())), "order_id"
    )
    order_users = (
        layer.read(ORDERS.name).select("order_id", "user_id")
        for layer in (base, merged)
    )
    return KeyFilter(loaded_orders.matching(union_all(order_users)), "user_id")


@contextmanager
def _user_history(
    users: KeyFilter, tables: dict[str, DataFrame]
) -> Iterator[dict[str, DataFrame]]:
    """Yield the given users' orders and prior lines, cached for reuse by both user marts."""
    orders = users.candidates(tables[ORDERS.name].drop("eval_set", *AUDIT_COLUMNS))
    with cached_on_disk(orders):
        prior = prior_lines(tables[LINES.name]).select(*LINE_COLUMNS)
        with cached_on_disk(KeyFilter(orders, "order_id").candidates(prior)) as lines:
            yield {
                ORDERS.name: orders,
                LINES.name: lines.withColumn("source_set", F.lit("prior")),
            }


def _full_marts(target: Layer) -> list[Mart]:
    """Return mart definitions that fully recompute product totals and write them to ``target``."""
    write_totals = partial(target.write, _PRODUCT_TOTALS)
    return _with_product_mart(partial(screened_product_performance, store=write_totals))


def _incremental_marts(before: Layer, merged: Layer, target: Layer) -> list[Mart]:
    """Like ``_full_marts``, but incrementally update the product totals from ``before``, if any."""
    if not before.location(_PRODUCT_TOTALS).exists():
        return _full_marts(target)
    totals = before.read(_PRODUCT_TOTALS)
    write_totals = partial(target.write, _PRODUCT_TOTALS)
    removed = merged.read(_REMOVED_LINES)
    added = merged.read(_ADDED_LINES)
    return _with_product_mart(
        lambda _, catalog: update_product_performance(
            totals, removed, added, catalog, write_totals
        )
    )


def _with_product_mart(
    build: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[Mart]:
    return [
        replace(m, build=build) if m.spec is PRODUCT_PERFORMANCE else m for m in MARTS
    ]


def _update_marts(
    before: Layer, merged: Layer, after: Layer, users: KeyFilter | None, stamp: Column
) -> DataFrame:
    """Validate and write all marts and their changes. Without ``users``, do a full rebuild."""
    sources = {spec.name: merged.read(spec.name) for spec in HISTORY_TABLES}
    marts = _incremental_marts(before, merged, after) if users else _full_marts(after)
    user_scoped_marts = [mart for mart in marts if users and mart.spec in _USER_MARTS]
    unscoped_marts = [mart for mart in marts if mart not in user_scoped_marts]

    def update_mart(mart: tuple[DataFrame, TableSpec]) -> DataFrame:
        new_df, spec = mart
        old_df = read_mart_with_quarantine(before, spec)
        unchanged = None
        if users and spec in _USER_MARTS:
            old_df, unchanged = users.candidates(old_df), users.ruled_out(
                old_df
            ).withColumn(LOADED_AT, stamp)
        publish_mart(new_df, spec, after, strict=False, kept=unchanged)
        return mart_changes(old_df, new_df.drop(LOADED_AT), spec)

    with ExitStack() as stack:
        built = stack.enter_context(cached_marts(unscoped_marts, sources, stamp))
        if users:
            user_sources = stack.enter_context(_user_history(users, sources))
            built += stack.enter_context(
                cached_marts(user_scoped_marts, user_sources, stamp)
            )
        return after.write(
            MART_CHANGES, union_all(map_concurrently(after.spark, update_mart, built))
        )


@query
def load_to_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the load into the history, update all five marts, and return the changes."""
    data = Dataset(spark, data_dir)
    silver, gold = (Snapshots.scratch(spark, name) for name in ("silver", "gold"))
    return apply_load(data.bronze, data.silver, silver, gold).drop("new_values")
