"""Silver-layer streaming jobs: route orders, deduplicate lines, and join lines to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import HOUR_SECONDS, period_number
from larder.operators.frames import collect_distinct_values
from larder.operators.rules import invalid_rows, valid_rows
from larder.plans.silver import LINES, ORDERS, combined_lines, typed_orders
from larder.registry import query
from larder.schemas import (
    LINE_COLUMNS,
    LOADED_AT,
    ORDER_COLUMNS,
    ORDERS_FILE,
    PRIOR_FILE,
    TRAIN_FILE,
    to_ddl,
    typed_columns,
)
from larder.sources.dataset import Dataset
from larder.sources.layers import Layer
from larder.sources.scratch import cached
from larder.streaming.runtime import (
    StreamJob,
    each_batch,
    deduplicate_stream,
    run_stream_job,
)
from larder.streaming.sinks import AppendTable

MATCH_COLUMNS = ("order_id", "user_id", "product_id", "source_set")


def route_orders(text: DataFrame, target: Layer) -> StreamJob:
    """Append valid, typed orders to silver and invalid ones, with their raw text, to quarantine.

    Both are Spark file sinks, which keep their own commit log, so each order is written once.
    """
    orders = typed_orders(text)
    routes = {
        "silver": (target, valid_rows(orders, ORDERS.rules).select(*ORDERS.columns)),
        "quarantine": (target.quarantine, invalid_rows(orders, ORDERS.rules)),
    }
    writers = {
        name: df.writeStream.format(layer.format).option(
            "path", layer.location(ORDERS.name).path
        )
        for name, (layer, df) in routes.items()
    }

    def read_sink(name: str) -> DataFrame:
        layer, df = routes[name]
        stored = layer.read(ORDERS.name, df.schema)
        return stored.select(
            *ORDER_COLUMNS, LOADED_AT, F.lit(name).alias("destination")
        )

    return StreamJob(
        target,
        writers,
        lambda: read_sink("silver").unionByName(read_sink("quarantine")),
    )


def deduplicate_lines(prior: DataFrame, train: DataFrame, target: Layer) -> StreamJob:
    """Append valid order lines, deduplicated on their parsed values across all micro-batches."""
    valid_lines = valid_rows(combined_lines(prior, train), LINES.rules)
    lines = deduplicate_stream(valid_lines.select(*LINE_COLUMNS, "source_set"))
    table = AppendTable(target.location(LINES.name), lines.schema)
    return StreamJob(
        target, {"distinct_lines": each_batch(lines, table.append)}, table.read
    )


def match_lines(
    orders: DataFrame, prior: DataFrame, train: DataFrame, target: Layer
) -> StreamJob:
    """Join lines on ``order_id`` to orders loaded within an hour, once per line and user.

    Without a watermark, a stream-stream join would keep every row in state indefinitely. Instead,
    events go to a table partitioned by load day, and each batch is joined only with nearby days.
    That stage may write duplicates after a restart, so a second stream deduplicates the matches.
    """
    spark = target.spark
    arrivals = target.location("arrivals")
    candidates = target.location("candidate_matches")
    arrivals.make_folder()
    candidates.make_folder()
    order_headers = typed_orders(orders).select("order_id", "user_id", LOADED_AT)
    lines = combined_lines(prior, train).select(*LINES.key, LOADED_AT)
    events = order_headers.dropna().unionByName(
        lines.dropna(), allowMissingColumns=True
    )

    def write_candidate_matches(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_hourly_spans(batch_df)) as new_spans:
            nearby_day = F.explode(
                F.array(*(F.floor((F.col("hour") + offset) / 24) for offset in (-1, 1)))
            )
            days = collect_distinct_values(
                new_spans.select(nearby_day.alias("day")), "day"
            )
            stored = batch_df.sparkSession.read.schema(new_spans.schema).parquet(
                arrivals.path
            )
            old_spans = stored.filter(F.col("day").isin(days))
            matches = _join_order_line_spans(
                new_spans.unionByName(old_spans), new_spans
            ).unionByName(_join_order_line_spans(new_spans, old_spans))
            matches.write.mode("append").parquet(candidates.path)
            new_spans.write.mode("append").partitionBy("day").parquet(arrivals.path)

    matches = spark.readStream.schema(to_ddl(typed_columns(*MATCH_COLUMNS))).parquet(
        candidates.path
    )
    table = AppendTable(target.location("order_lines"), matches.schema)
    writers = {
        "candidate_matches": each_batch(events, write_candidate_matches),
        "order_lines": each_batch(deduplicate_stream(matches), table.append),
    }
    return StreamJob(target, writers, table.read)


def _aggregate_hourly_spans(events: DataFrame) -> DataFrame:
    """Reduce duplicate events to their first and last load time per hour, all the join needs."""
    hour = period_number(F.col(LOADED_AT), HOUR_SECONDS).alias("hour")
    spans = events.groupBy(*MATCH_COLUMNS, hour).agg(
        F.min(LOADED_AT).alias("first_at"), F.max(LOADED_AT).alias("last_at")
    )
    return spans.withColumn("day", F.floor(F.col("hour") / 24))


def _join_order_line_spans(order_spans: DataFrame, line_spans: DataFrame) -> DataFrame:
    """Join the orders in ``order_spans`` to the lines in ``line_spans`` loaded within an hour."""
    hour = F.col("hour")
    tolerance = F.expr("INTERVAL 1 HOUR")
    orders = order_spans.filter(F.col("user_id").isNotNull()).select(
        "order_id",
        "user_id",
        (F.col("first_at") - tolerance).alias("opens_at"),
        (F.col("last_at") + tolerance).alias("closes_at"),
        F.explode(F.sequence(hour - 1, hour + 1)).alias("hour"),
    )
    lines = line_spans.filter(F.col("product_id").isNotNull()).drop("user_id")
    overlaps_window = "last_at >= opens_at AND first_at <= closes_at"
    return (
        lines.join(orders, ["order_id", "hour"])
        .filter(overlaps_window)
        .select(*MATCH_COLUMNS)
    )


@query
def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into silver or quarantine and return all of them with their destination."""
    return run_stream_job(Dataset(spark, data_dir), route_orders, ORDERS_FILE)


@query
def stream_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prior and train tables into one deduplicated table of valid order lines."""
    return run_stream_job(
        Dataset(spark, data_dir), deduplicate_lines, PRIOR_FILE, TRAIN_FILE
    )


@query
def stream_order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and lines, joining each line to its order if loaded within an hour of it."""
    return run_stream_job(
        Dataset(spark, data_dir), match_lines, ORDERS_FILE, PRIOR_FILE, TRAIN_FILE
    )
