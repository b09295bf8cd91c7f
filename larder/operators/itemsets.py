"""Frequent itemset mining with no limit on itemset size.

MLlib's FP-growth builds a tree of all baskets containing an item in a single task, so its memory
use grows with the data. Level-wise counting takes a few more passes but uses constant memory.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.levels import EXTENSION_SCHEMA, grow_patterns
from larder.settings import task_count

# Indexing and counting a block uses about this many arrays, each with one element per item.
_CELLS_PER_ITEM = 16


def find_frequent_itemsets(
    baskets: DataFrame, frequent_items: DataFrame, min_count: int
) -> DataFrame:
    """Return itemsets found in at least ``min_count`` baskets, as sorted ``items`` and ``count``.

    ``baskets`` must be materialized, with one row per ``owner`` and its distinct ``items``.
    ``frequent_items`` contains each frequent ``item`` with its ``count``.
    """
    num_items = baskets.agg(F.sum(F.size("items"))).first()[0] or 0
    num_blocks = task_count(baskets.sparkSession, num_items * _CELLS_PER_ITEM)
    return grow_patterns(
        baskets, frequent_items, _count_extensions, num_blocks, min_count
    )


def _count_extensions(block: pa.Table, frequent_itemsets: pa.Table) -> pa.Table:
    """Count the block's baskets containing each candidate extension of each frequent itemset."""
    if block.num_rows == 0:
        return EXTENSION_SCHEMA.empty_table()
    baskets = block["items"].combine_chunks()
    basket_items = pa.table(
        {"item": baskets.flatten(), "row": baskets.value_parent_indices()}
    )
    postings = basket_items.group_by("item", use_threads=False).aggregate(
        [("row", "list")]
    )
    rows_by_item = dict(
        zip(postings["item"].to_pylist(), postings["row_list"].to_numpy())
    )

    # Apriori pruning: an itemset can be frequent only if its subset without the second-largest item is.
    itemsets = [
        items
        for items in frequent_itemsets["items"].to_pylist()
        if all(i in rows_by_item for i in items)
    ]
    items_by_prefix = defaultdict(list)
    for *prefix, last_item in itemsets:
        items_by_prefix[tuple(prefix)].append(last_item)

    extensions = []
    for items in itemsets:
        candidates = [
            item for item in items_by_prefix[tuple(items[:-1])] if item > items[-1]
        ]
        if candidates:
            cooccurring = baskets.take(
                _intersect([rows_by_item[item] for item in items])
            ).flatten()
            next_items, counts = (
                cooccurring.filter(pc.is_in(cooccurring, pa.array(candidates)))
                .value_counts()
                .flatten()
            )
            extensions.append(
                {
                    "items": items,
                    "next_items": next_items.to_numpy(),
                    "counts": counts.to_numpy(),
                }
            )
    return pa.Table.from_pylist(extensions, EXTENSION_SCHEMA)


def _intersect(sorted_arrays: list[np.ndarray]) -> np.ndarray:
    """Intersect arrays sorted in ascending order. The cost scales with the shortest array."""
    common, *others = sorted(sorted_arrays, key=len)
    for other in others:
        common = common[
            other.take(np.searchsorted(other, common), mode="clip") == common
        ]
    return common
