"""Incremental streaming aggregations whose cost scales with batch size rather than history."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from larder.functions.orders import retention_segment
from larder.functions.times import utc_hour
from larder.operators.frames import top_per_group
from larder.operators.rules import TableSpec, is_valid, valid_rows
from larder.plans.gold import RETENTION_METRICS, TEMPORAL_VOLUME, TIME_SLOT
from larder.plans.silver import (
    LINES,
    ORDERS,
    PRIOR_LINES,
    combined_lines,
    typed_lines,
    typed_orders,
)
from larder.registry import query
from larder.schemas import LOADED_AT, ORDERS_FILE, PRIOR_FILE, TRAIN_FILE, to_ddl
from larder.sources.dataset import Dataset
from larder.sources.layers import Layer
from larder.streaming.runtime import (
    StreamJob,
    each_batch,
    deduplicate_stream,
    run_stream_job,
)
from larder.streaming.sinks import UpsertTable

# Alert when more than 1 in N order lines in an hour are invalid.
ALERT_ONE_IN = 20

TREND_WINDOW_DURATION = "24 hours"
TREND_SLIDE_DURATION = "6 hours"
TREND_TOP_N = 10
_RANKING_SCHEMA = (
    "period_start timestamp, rank_no int, product_id bigint, line_count bigint"
)
# Sort key for an order's versions, compared in column order. The highest is the latest.
_VERSION_COLUMNS = {"loaded_at": "bigint", "is_prior": "bigint", "user_id": "bigint"}
# Orders are hashed into buckets because each state key that a batch touches costs a Python call.
# Existing checkpoints depend on this value.
_ORDER_BUCKETS = 2**16


def track_volume(text: DataFrame, target: Layer) -> StreamJob:
    """Count distinct valid orders per day and hour. An order resent for another hour counts in both."""
    orders_df = valid_rows(typed_orders(text), ORDERS.rules).select(
        "order_id", *TIME_SLOT
    )
    volume_table = _mart_table(target, TEMPORAL_VOLUME)

    def upsert_order_counts(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.select(*TIME_SLOT, F.lit(1).alias("order_count"))
        by_time_slot = (
            volume_table.read(before=batch_id)
            .unionByName(increments_df)
            .groupBy(*TIME_SLOT)
        )
        volume_table.upsert(
            by_time_slot.agg(F.sum("order_count").alias("order_count")), batch_id
        )

    writer = each_batch(deduplicate_stream(orders_df), upsert_order_counts)
    return StreamJob(target, {TEMPORAL_VOLUME.name: writer}, volume_table.read)


def track_retention(text: DataFrame, target: Layer) -> StreamJob:
    """Maintain each user's prior order count and retention segment from orders and corrections.

    Each order uses its most recently loaded version; ties prefer prior, then the highest user ID.
    That version and each user's total are kept in Spark's state store, so a micro-batch only
    touches the state for its own order buckets and the affected users.
    """
    is_prior = (F.col("eval_set") == "prior").cast("bigint")
    versions_df = (
        valid_rows(typed_orders(text), ORDERS.rules)
        .select("order_id", F.unix_micros(LOADED_AT), is_prior, "user_id")
        .toDF("order_id", *_VERSION_COLUMNS)
    )
    output_schema = "user_id bigint, change bigint"
    total_orders = F.sum("change")
    retention_df = (
        versions_df.mapInPandas(_deduplicate_order_versions, versions_df.schema)
        .withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(_ORDER_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_order_state,
            output_schema,
            "rows binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .groupBy("user_id")
        .agg(
            total_orders.alias("total_orders"),
            retention_segment(total_orders).alias("retention_segment"),
        )
    )
    retention_table = _mart_table(target, RETENTION_METRICS)
    writer = each_batch(
        retention_df, partial(retention_table.upsert, remove=F.col("total_orders") == 0)
    )
    return StreamJob(target, {RETENTION_METRICS.name: writer}, retention_table.read)


def _deduplicate_order_versions(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep each order's latest version per Arrow batch to limit hot-key skew in the shuffle."""
    for pdf in batches:
        yield pdf.sort_values(list(_VERSION_COLUMNS)).drop_duplicates(
            "order_id", keep="last"
        )


def _update_order_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store each order's latest version and emit the changes to users' prior order counts.

    A superseded version is retracted from its user's count and the new version is added.
    A bucket's state is a serialized matrix with one row per order: its ID, then its version columns.
    """
    num_columns = 1 + len(_VERSION_COLUMNS)
    stored_versions = np.frombuffer(
        state.get[0] if state.exists else b"", "<i8"
    ).reshape(-1, num_columns)
    versions = np.vstack(
        [stored_versions, *(pdf.to_numpy("<i8")[:, :num_columns] for pdf in arrivals)]
    )
    sort_indices = np.lexsort(versions.T[::-1])
    versions = versions[sort_indices]
    was_latest = sort_indices < len(stored_versions)
    order_id, _, is_prior, user_id = versions.T
    is_latest = np.append(order_id[1:] != order_id[:-1], True)
    if not np.array_equal(versions[is_latest], stored_versions):
        state.update((versions[is_latest].tobytes(),))
        deltas = is_prior * is_latest - is_prior * was_latest
        if deltas.any():
            yield pd.DataFrame(
                {"user_id": user_id[deltas != 0], "change": deltas[deltas != 0]}
            )


def track_product_sales(
    text: DataFrame, catalog: DataFrame, target: Layer
) -> StreamJob:
    """Maintain sales metrics per product. Products missing from the catalog get null names."""
    sales_df = (
        valid_rows(typed_lines(text), PRIOR_LINES.rules)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.avg("reordered").alias("reorder_rate"),
            F.avg("add_to_cart_order").alias("avg_cart_position"),
        )
    )
    products_df = catalog.select("product_id", "product_name", "department")
    enriched_df = products_df.join(sales_df, "product_id", "right")
    return _upsert_changes(enriched_df, ["product_id"], target, "product_sales")


def watch_line_quality(prior: DataFrame, train: DataFrame, target: Layer) -> StreamJob:
    """Track the invalid line rate per source and load hour, flagging hours above the threshold."""
    line_count = F.count("*")
    invalid_count = F.count_if(~is_valid(LINES.rules))
    hourly_metrics_df = (
        combined_lines(prior, train)
        .groupBy("source_set", utc_hour(F.col(LOADED_AT)).alias("hour_start"))
        .agg(
            line_count.alias("line_count"),
            invalid_count.alias("invalid_lines"),
            (invalid_count / line_count).alias("invalid_share"),
            (invalid_count * ALERT_ONE_IN > line_count).alias("alert"),
        )
    )
    return _upsert_changes(
        hourly_metrics_df, ["source_set", "hour_start"], target, "line_quality"
    )


def track_trends(text: DataFrame, target: Layer) -> StreamJob:
    """Maintain the top N most ordered products per sliding window.

    Counts only increase, so a product can enter the top N only in a batch that updates its count.
    The new ranking can therefore be computed from the previous ranking and the updated counts.
    """
    sliding_window = F.window(LOADED_AT, TREND_WINDOW_DURATION, TREND_SLIDE_DURATION)
    counts_df = (
        valid_rows(typed_lines(text), PRIOR_LINES.rules)
        .select(sliding_window["start"].alias("period_start"), "product_id")
        .groupBy("period_start", "product_id")
        .agg(F.count("*").alias("line_count"))
    )
    folder = target.location("trending_products")
    ranking_table = UpsertTable(
        folder, StructType.fromDDL(_RANKING_SCHEMA), ["period_start", "rank_no"]
    )

    def upsert_rankings(batch_df: DataFrame, batch_id: int) -> None:
        batch_top_df = _rank_top_products(batch_df).withColumn("has_risen", F.lit(True))
        candidates_df = (
            batch_top_df.unionByName(
                ranking_table.read(before=batch_id), allowMissingColumns=True
            )
            .withColumn(
                "is_open",
                F.bool_or("has_risen").over(Window.partitionBy("period_start")),
            )
            .where("is_open")
            .groupBy("period_start", "product_id")
            .agg(F.max("line_count").alias("line_count"))
        )
        ranking_table.upsert(_rank_top_products(candidates_df), batch_id)

    return StreamJob(
        target,
        {folder.name: each_batch(counts_df, upsert_rankings)},
        ranking_table.read,
    )


def _rank_top_products(counts: DataFrame) -> DataFrame:
    order_by = [F.desc("line_count"), "product_id"]
    return top_per_group(counts, ["period_start"], order_by, TREND_TOP_N)


def _mart_table(target: Layer, spec: TableSpec) -> UpsertTable:
    columns = {
        name: data_type for name, data_type in spec.columns.items() if name != LOADED_AT
    }
    return UpsertTable(
        target.location(spec.name), StructType.fromDDL(to_ddl(columns)), spec.key
    )


def _upsert_changes(
    metrics_df: DataFrame, key: list[str], target: Layer, name: str
) -> StreamJob:
    table = UpsertTable(target.location(name), metrics_df.schema, key)
    return StreamJob(target, {name: each_batch(metrics_df, table.upsert)}, table.read)


@query
def stream_temporal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze orders into counts by day and hour, deduplicating resent orders."""
    return run_stream_job(Dataset(spark, data_dir), track_volume, ORDERS_FILE)


@query
def stream_retention_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze orders and their corrections into per-user retention segments."""
    return run_stream_job(Dataset(spark, data_dir), track_retention, ORDERS_FILE)


@query
def stream_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze prior order lines into product sales metrics, enriched from the catalog."""
    dataset = Dataset(spark, data_dir)
    return run_stream_job(
        dataset, partial(track_product_sales, catalog=dataset.catalog), PRIOR_FILE
    )


@query
def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze order lines into hourly invalid line rates with threshold alerts."""
    return run_stream_job(
        Dataset(spark, data_dir), watch_line_quality, PRIOR_FILE, TRAIN_FILE
    )


@query
def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze prior order lines into the top 10 products per 24-hour sliding window."""
    return run_stream_job(Dataset(spark, data_dir), track_trends, PRIOR_FILE)
