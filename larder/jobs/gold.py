"""Gold job: compute each mart once, validate it, and write it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.jobs.publishing import (
    PublishedTable,
    select_tables,
    publish,
    publish_checked,
    row_counts,
    run_timestamp,
)
from larder.operators.gates import (
    check_columns,
    enforce_checks,
    findings,
    rule_findings,
)
from larder.operators.keys import duplicate_keys, flag_duplicates
from larder.operators.rules import Rule, TableSpec
from larder.parallel import map_concurrently
from larder.plans import gold as marts
from larder.plans.silver import LINES, ORDERS
from larder.registry import query
from larder.schemas import LOADED_AT, to_ddl, get_key_prefix
from larder.sources.dataset import Dataset
from larder.sources.layers import Layer
from larder.sources.scratch import cached

_KEY_IS_DUPLICATE = "key_is_repeated"
UNIQUE_KEY = Rule("unique_key", _KEY_IS_DUPLICATE)


def run_gold(
    silver: Layer,
    gold: Layer,
    *,
    strict: bool = False,
    built_at: datetime | None = None,
) -> DataFrame:
    """Build all five marts and report the total and invalid row counts for each.

    A silver layer scoped to one delivery overwrites only that delivery's marts. These are not
    released to the warehouse, which accepts only data validated by a refresh.
    """
    gold = gold.for_delivery(silver.delivery)
    if silver.delivery is not None:
        gold.withdraw([silver.delivery])
    tables = build_gold(silver, gold, strict=strict, built_at=built_at).values()
    for table in tables:
        table.log_preview()
    return row_counts(tables).select(
        F.col("table_name").alias("mart"),
        (F.col("rows_written") + F.col("rows_quarantined")).alias("row_count"),
        F.col("rows_quarantined").alias("invalid_rows"),
        (F.col("rows_quarantined") == 0).alias("passed"),
    )


def build_gold(
    silver: Layer,
    gold: Layer,
    names: Iterable[str] | None = None,
    *,
    strict: bool = False,
    built_at: datetime | None = None,
    definitions: Sequence[marts.Mart] = marts.MARTS,
) -> dict[str, PublishedTable]:
    """Rebuild and overwrite the named marts (all by default) from the silver tables.

    Invalid rows are quarantined with the rules they violate. In strict mode the marts are built
    sequentially, and the first to fail a check raises, leaving its existing table unchanged.
    """
    selected_marts = select_tables(definitions, names)
    source_names = {spec.name for mart in selected_marts for spec in mart.sources}
    sources = dict(
        zip(source_names, map_concurrently(silver.spark, silver.read, source_names))
    )

    def write_mart(mart: tuple[DataFrame, TableSpec]) -> PublishedTable:
        return publish_mart(*mart, gold, strict=strict)

    with cached_marts(selected_marts, sources, run_timestamp(built_at)) as built:
        tables = (
            list(map(write_mart, built))
            if strict
            else map_concurrently(gold.spark, write_mart, built)
        )
    return {table.spec.name: table for table in tables}


@contextmanager
def cached_marts(
    definitions: Sequence[marts.Mart], sources: Mapping[str, DataFrame], stamp: Column
) -> Iterator[list[tuple[DataFrame, TableSpec]]]:
    """Yield each mart's timestamped DataFrame and spec, cached for the block's checks and writes."""

    def build_mart(mart: marts.Mart) -> DataFrame:
        features = mart_dfs.get(marts.REORDER_FEATURES.name)
        if mart.spec is marts.USER_BEHAVIOR and features is not None:
            return marts.user_behavior_beside(
                sources[ORDERS.name], sources[LINES.name], features
            )
        return mart.of(sources)

    mart_dfs: dict[str, DataFrame] = {}
    with ExitStack() as stack:
        for mart in sorted(
            definitions, key=lambda mart: mart.spec is marts.USER_BEHAVIOR
        ):
            mart_dfs[mart.spec.name] = stack.enter_context(cached(build_mart(mart)))
        yield [
            (mart_dfs[mart.spec.name].withColumn(LOADED_AT, stamp), mart.spec)
            for mart in definitions
        ]


def read_mart_with_quarantine(gold: Layer, spec: TableSpec) -> DataFrame:
    """Read a mart, including its quarantined rows, and drop the build timestamp."""
    schema = StructType.fromDDL(to_ddl(spec.columns))
    valid_df, invalid_df = (
        layer.read(spec.name, schema) for layer in (gold, gold.quarantine)
    )
    return valid_df.unionByName(invalid_df).drop(LOADED_AT)


def publish_mart(
    df: DataFrame,
    spec: TableSpec,
    gold: Layer,
    *,
    strict: bool,
    kept: DataFrame | None = None,
) -> PublishedTable:
    """Validate columns, nulls, key uniqueness and value ranges, then write the mart.

    ``kept`` holds rows carried over from a previous build, whose keys are known to be unique.
    """
    full_df = df if kept is None else df.unionByName(kept)
    check_columns(full_df, spec.columns, spec.name)
    if strict:
        enforce_checks(mart_checks(full_df, spec))
        return publish_checked(full_df, spec, gold)
    if duplicate_keys(df, spec.key).count():
        flagged_df = flag_duplicates(full_df, spec.key, _KEY_IS_DUPLICATE)
        return publish(flagged_df, spec, gold, [*spec.rules, UNIQUE_KEY])
    return publish(full_df, spec, gold)


def mart_checks(df: DataFrame, spec: TableSpec) -> list[DataFrame]:
    """Return a mart's checks in order: nulls, key uniqueness, then value ranges."""
    scope = get_key_prefix(df)
    not_null_rule, *range_rules = spec.rules
    excluded_columns = [LOADED_AT]
    return [
        rule_findings(df, spec.name, [not_null_rule], scope, excluded_columns),
        findings(
            duplicate_keys(df, [*scope, *spec.key]), spec.name, UNIQUE_KEY.name, scope
        ),
        rule_findings(df, spec.name, range_rules, scope, excluded_columns),
    ]


@query
def gold_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new gold layer from the silver history and report on each of its five marts."""
    return run_gold(Dataset(spark, data_dir).silver, Layer.scratch(spark, "gold"))


@query
def gold_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's order count, basket size, reorder rate and order timing patterns."""
    return _build(spark, data_dir, marts.USER_BEHAVIOR)


@query
def gold_reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase frequency, cart position and recency for each user-product pair."""
    return _build(spark, data_dir, marts.REORDER_FEATURES)


@query
def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, order count, reorder rate and cart position for each product sold."""
    return _build(spark, data_dir, marts.PRODUCT_PERFORMANCE)


@query
def gold_retention_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's historical order count and retention segment."""
    return _build(spark, data_dir, marts.RETENTION_METRICS)


@query
def gold_temporal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by day of week and hour of day."""
    return _build(spark, data_dir, marts.TEMPORAL_VOLUME)


def _build(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Build one mart in a new layer and return all its rows, including quarantined ones."""
    silver = Dataset(spark, data_dir).silver
    gold = Layer.scratch(spark, "gold")
    build_gold(silver, gold, [spec.name])
    return read_mart_with_quarantine(gold, spec)
