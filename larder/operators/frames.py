"""DataFrame helpers for unions, ranking, partitioning, joins and bounded collects."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from larder.settings import MAX_BROADCAST_CELLS, MAX_TASK_ROWS, task_count
from larder.sources.scratch import materialize

MAX_LISTED_ROWS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top ``count`` rows per group, numbered from 1 in the ``rank`` column.

    Spark applies the limit to each input partition before the shuffle, so a hot key shuffles only
    ``count`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)


def repartition_deterministically(
    rows: DataFrame, key: Sequence[str], num_cells: int
) -> DataFrame:
    """Repartition and sort by ``key`` for estimators that sample rows by position.

    The partition count scales with the table size, ``num_cells``, because each partition adds a
    task to every training iteration.
    """
    num_partitions = task_count(rows.sparkSession, num_cells)
    return rows.repartition(num_partitions, *key).sortWithinPartitions(*key)


def estimate_partition_count(*materialized_dfs: DataFrame) -> int:
    """Return a partition count for the largest DataFrame, as a multiple of the core count.

    The estimate uses row counts. Spark sizes tasks by compressed bytes, but a row that takes four
    bytes on disk takes about a hundred in a hash table.
    """
    spark = materialized_dfs[0].sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_rows = max(df.count() for df in materialized_dfs)
    return num_cores * max(
        math.ceil(num_rows / (MAX_TASK_ROWS.get(spark) * num_cores)), 1
    )


def shuffle_hash_join(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    how: str = "inner",
) -> DataFrame:
    """Join by hashing each partition of ``build_df`` and streaming ``probe_df`` without a sort."""
    hinted_df = build_df.repartition(num_partitions, *keys).hint("shuffle_hash")
    return probe_df.repartition(num_partitions, *keys).join(hinted_df, list(keys), how)


def prepare_lookup(rows: DataFrame, max_rows: int) -> DataFrame:
    """Prepare a numeric lookup of up to ``max_rows`` rows for a join with a large, skewed table.

    The lookup is broadcast if that bound allows. Otherwise it is materialized, which lets adaptive
    query execution (AQE) split the hot keys of the shuffle join.
    """
    return F.broadcast(rows) if _is_broadcastable(rows, max_rows) else materialize(rows)


def broadcast_if_small(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast an already materialized DataFrame if it is small enough. See ``prepare_lookup``."""
    return (
        F.broadcast(materialized_df)
        if _is_broadcastable(materialized_df, max_rows)
        else materialized_df
    )


def build_key_set(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize numeric keys for filtering a large table.

    The keys are counted and, if few enough, broadcast to avoid shuffling the large table.
    """
    distinct_keys = materialize(keys.distinct())
    return broadcast_if_small(distinct_keys, distinct_keys.count())


def _is_broadcastable(rows: DataFrame, max_rows: int) -> bool:
    return max_rows * len(rows.columns) <= MAX_BROADCAST_CELLS.get(rows.sparkSession)


def collect_rows(rows: DataFrame, order_by: Sequence[str] = ()) -> list[Row]:
    """Sort and collect a small DataFrame, such as a list of files, folders or model dimensions.

    More than ``MAX_LISTED_ROWS`` rows indicates bad data and raises a ``ValueError``.
    """
    collected = (
        rows.orderBy(*order_by or rows.columns).limit(MAX_LISTED_ROWS + 1).collect()
    )
    if len(collected) > MAX_LISTED_ROWS:
        raise ValueError(
            f"There are more than {MAX_LISTED_ROWS} values of {rows.columns}."
        )
    return collected


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect a column's sorted distinct values, subject to the ``collect_rows`` limit."""
    return [value for (value,) in collect_rows(rows.select(column).distinct())]
