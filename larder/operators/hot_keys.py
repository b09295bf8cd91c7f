"""Skew handling: detect keys with too many rows for one task and process them separately.

Regular keys use the standard, cheapest plan. If there are no hot keys, nothing is added to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.frames import broadcast_if_small
from larder.settings import MAX_GROUP_ROWS, get_shuffle_partitions
from larder.sources.scratch import materialize

# Maximum number of times a join may replicate a key's rows in a single task.
MAX_FAN_OUT = 16
_GRID_WIDTH = 16


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Return the keys whose groups are too large for one task, or None if there are none.

    The result can be reused for any table with at most as many rows per key or finer-grained key.
    """
    max_rows = max_rows or MAX_GROUP_ROWS.get(df.sparkSession)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys = group_sizes.filter(F.col("_size") > max_rows).select(*keys)
    num_hot_keys = hot_keys.count()
    return (
        broadcast_if_small(materialize(hot_keys), num_hot_keys)
        if num_hot_keys
        else None
    )


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows. The latter is None if ``hot_keys`` is."""
    if hot_keys is None:
        return df, None
    regular_df, hot_df = (
        df.join(hot_keys, hot_keys.columns, how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return regular_df, hot_df


def union_split_rows(regular_df: DataFrame, hot_df: DataFrame | None) -> DataFrame:
    """Union both splits, materializing ``hot_df`` so the result doesn't inherit their partitioning.

    In Spark 4.1, a join that relies on that partitioning fails if the two are coalesced differently.
    """
    return regular_df if hot_df is None else regular_df.unionByName(materialize(hot_df))


def fan_out_join(
    lookup_df: DataFrame, fact_df: DataFrame, join_key: str, row_id: str
) -> DataFrame:
    """Inner join with a ``lookup_df`` that usually has one row per key, but may have any number.

    AQE detects skew from input sizes, so it misses keys whose join output is huge. These keys are
    salted on both sides to spread their output over a grid. ``row_id`` identifies the rows of
    ``fact_df`` within each key.
    """
    regular_df, hot_df = split_by_hot_keys(
        lookup_df, find_hot_keys(lookup_df, [join_key], MAX_FAN_OUT)
    )
    if hot_df is not None:
        hot_df = _grid_join(hot_df, fact_df, join_key, row_id)
    return union_split_rows(regular_df.join(fact_df, join_key), hot_df)


def _grid_join(
    lookup_df: DataFrame, fact_df: DataFrame, join_key: str, row_id: str
) -> DataFrame:
    num_partitions = get_shuffle_partitions(lookup_df.sparkSession)
    grid_heights = materialize(
        lookup_df.groupBy(join_key).agg(F.ceil(F.sqrt(F.count("*"))).alias("_height"))
    )
    salt_counts = {"_down": F.col("_height"), "_across": F.lit(_GRID_WIDTH)}

    def add_salts(
        df: DataFrame, id_columns: Sequence[str], hashed_salt: str, exploded_salt: str
    ) -> DataFrame:
        return (
            df.join(grid_heights, join_key)
            .withColumn(
                hashed_salt, F.pmod(F.xxhash64(*id_columns), salt_counts[hashed_salt])
            )
            .repartition(num_partitions, *id_columns)
            .withColumn(
                exploded_salt,
                F.explode(
                    F.sequence(F.lit(0).cast("bigint"), salt_counts[exploded_salt] - 1)
                ),
            )
            .repartition(num_partitions, join_key, *salt_counts)
            .drop("_height")
        )

    left = add_salts(lookup_df, lookup_df.columns, "_down", "_across")
    right = add_salts(fact_df, [join_key, row_id], "_across", "_down")
    return left.join(right.hint("merge"), [join_key, *salt_counts]).drop(*salt_counts)
