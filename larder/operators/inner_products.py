"""Exact top-k inner product search between two vector tables, using blocked matrix multiplication.

An inner product is bounded by the product of its vectors' norms. Items with the largest norms are
scored first, and items that cannot outscore them are pruned (Teflioudi et al., "LEMP", 2015).
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from larder.operators.frames import top_per_group
from larder.settings import MAX_GROUP_ROWS, get_shuffle_partitions

_SCORES_PER_CHUNK = 2_000_000
_INITIAL_ITEMS_PER_MATCH = 20
_MATCH_SCHEMA = pa.schema(
    [("id", pa.int64()), ("item", pa.int64()), ("score", pa.float64())]
)


def top_inner_products(
    queries: DataFrame, items: DataFrame, excluded_pairs: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` items per query ``id``, as ``item``, ``score`` and ``rank_no``.

    ``queries`` and ``items`` must be materialized and have a ``vector`` column. ``excluded_pairs``
    lists the (``id``, ``item``) pairs to skip. Each task gets one block of each table with its
    exclusions and emits only the top matches per query. Neither table has to fit in memory, and the
    remaining scores are never expanded into rows.
    """
    spark = queries.sparkSession
    block_size = MAX_GROUP_ROWS.get(spark)
    num_item_blocks = max(math.ceil(items.count() / block_size), 1)
    num_query_blocks = max(
        math.ceil(queries.count() / block_size),
        math.ceil(spark.sparkContext.defaultParallelism / num_item_blocks),
    )
    num_tiles = num_query_blocks * num_item_blocks

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, step: int, num_copies: int
    ) -> DataFrame:
        tile = F.explode(
            F.sequence(first_tile, first_tile + step * (num_copies - 1), F.lit(step))
        )
        return df.withColumn("tile", tile)

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_tiles, "tile").groupBy("tile")

    query_block = F.pmod(F.hash("id"), F.lit(num_query_blocks))
    item_block = F.pmod(F.hash("item"), F.lit(num_item_blocks))
    items = items.repartition(min(get_shuffle_partitions(spark), num_tiles), "item")
    exclusions = excluded_pairs.groupBy(
        "id", (query_block * num_item_blocks + item_block).alias("tile")
    )
    queries = replicate_to_tiles(
        queries, query_block * num_item_blocks, 1, num_item_blocks
    )
    exclusions = exclusions.agg(F.collect_set("item").alias("excluded"))
    queries = queries.join(exclusions, ["id", "tile"], "left")
    matches = (
        group_by_tile(queries)
        .cogroup(
            group_by_tile(
                replicate_to_tiles(items, item_block, num_item_blocks, num_query_blocks)
            )
        )
        .applyInArrow(
            lambda left, right: _top_matches_in_tile(left, right, top_k),
            "id bigint, item bigint, score double",
        )
    )
    return top_per_group(matches, ["id"], [F.desc("score"), "item"], top_k)


def _top_matches_in_tile(queries: pa.Table, items: pa.Table, top_k: int) -> pa.Table:
    if items.num_rows == 0:
        return _MATCH_SCHEMA.empty_table()
    item_norms = np.linalg.norm(_to_matrix(items), axis=1)
    norm_order = np.lexsort((items["item"].to_numpy(), -item_norms))
    items = items.take(norm_order)
    item_norms = item_norms[norm_order]
    item_ids = items["item"].combine_chunks()
    item_vectors = _to_matrix(items)
    k = min(top_k, items.num_rows)
    num_initial = k * _INITIAL_ITEMS_PER_MATCH
    chunk_size = max(_SCORES_PER_CHUNK // items.num_rows, 1)

    batches = []
    for start in range(0, queries.num_rows, chunk_size):
        chunk = queries.slice(start, chunk_size)
        scores = _compute_scores(
            chunk, item_ids[:num_initial], item_vectors[:num_initial]
        )
        kth_scores = np.partition(scores, -k, axis=1)[:, -k]
        query_norms = np.linalg.norm(_to_matrix(chunk), axis=1)
        num_candidates = bisect_left(
            item_norms, True, key=lambda norm: (norm * query_norms < kth_scores).all()
        )
        if num_candidates > num_initial:
            scores = _compute_scores(
                chunk, item_ids[:num_candidates], item_vectors[:num_candidates]
            )

        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        is_valid = np.isfinite(top_scores)
        query_ids = np.repeat(chunk["id"].to_numpy(), is_valid.sum(axis=1))
        top_item_ids = item_ids.to_numpy()[top_indices[is_valid]]
        batches.append(
            pa.record_batch(
                [query_ids, top_item_ids, top_scores[is_valid]], _MATCH_SCHEMA
            )
        )
    return pa.Table.from_batches(batches, _MATCH_SCHEMA)


def _compute_scores(
    queries: pa.Table, item_ids: pa.Array, item_vectors: np.ndarray
) -> np.ndarray:
    """Return the query-by-item score matrix, with ``-inf`` for excluded pairs."""
    scores = _to_matrix(queries) @ item_vectors.T
    excluded = queries["excluded"].combine_chunks()
    columns = pc.index_in(excluded.flatten(), item_ids).fill_null(-1).to_numpy()
    rows = np.repeat(
        np.arange(queries.num_rows), excluded.value_lengths().fill_null(0).to_numpy()
    )
    scores[rows[columns >= 0], columns[columns >= 0]] = -np.inf
    return scores


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(table.num_rows, -1)
