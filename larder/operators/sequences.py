"""Sequential pattern mining over single items, such as products a user buys one after another."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.levels import EXTENSION_SCHEMA, grow_patterns
from larder.operators.ordered import with_running_totals
from larder.settings import task_count
from larder.sources.scratch import materialize

MAX_LENGTH = 3


def find_frequent_sequences(
    events: DataFrame, min_support: int, busy_owners: DataFrame | None = None
) -> DataFrame:
    """Return the sequences of up to three ``items`` whose support ``count`` reaches ``min_support``.

    ``events`` is a materialized table of ``owner``, ``item`` and a 1-based ``step``. An owner
    supports a sequence if they have its items at strictly increasing steps. ``busy_owners`` lists
    the hot keys: owners with too many steps for one task.
    """
    item_counts = events.groupBy("item").agg(F.count_distinct("owner").alias("count"))
    item_counts = materialize(item_counts.filter(F.col("count") >= min_support))
    events = events.join(item_counts, "item", "left_semi")
    if busy_owners is not None:
        pruned = _prune_events(events.join(busy_owners, "owner", "left_semi"))
        events = events.join(busy_owners, "owner", "left_anti").unionByName(
            materialize(pruned)
        )

    event_count, owner_count = events.agg(
        F.count("*"), F.approx_count_distinct("owner")
    ).first()
    num_blocks = task_count(
        events.sparkSession, event_count + owner_count * item_counts.count()
    )
    return grow_patterns(
        events, item_counts, _count_extensions, num_blocks, min_support, MAX_LENGTH
    )


def _prune_events(events: DataFrame) -> DataFrame:
    """Drop redundant events without changing the support of any sequence of up to three items.

    The earliest match uses the first occurrence of the first item, then the next occurrence of the
    second, and needs only the last occurrence of the third. So between two steps at which an owner
    has an item for the first time, it is enough to keep each item's first and last occurrence.
    """
    first_steps = events.groupBy("owner", "item").agg(F.min("step").alias("step"))
    with_boundaries = events.withColumn("is_boundary", F.lit(0)).unionByName(
        first_steps.withColumn("is_boundary", F.lit(1))
    )
    return (
        with_running_totals(
            with_boundaries,
            ["owner"],
            ["step", "is_boundary"],
            span=F.col("is_boundary"),
        )
        .filter(F.col("is_boundary") == 0)
        .groupBy("owner", "item", "span")
        .agg(F.array(F.min("step"), F.max("step")).alias("steps"))
        .select("owner", "item", F.explode(F.array_distinct("steps")).alias("step"))
    )


def _count_extensions(events: pa.Table, prefixes: pa.Table) -> pa.Table:
    """Count the owners in this block that support each one-item extension of each frequent prefix."""
    if events.num_rows == 0:
        return EXTENSION_SCHEMA.empty_table()
    _, owner_idx = np.unique(events["owner"].to_numpy(), return_inverse=True)
    items, item_idx = np.unique(events["item"].to_numpy(), return_inverse=True)
    item_to_idx = {item: index for index, item in enumerate(items.tolist())}

    # Encode (owner, step) as one integer key, so that a single binary search covers all owners.
    steps = events["step"].to_numpy()
    stride = int(steps.max()) + 1
    event_keys = owner_idx * stride + steps
    order = np.lexsort((event_keys, item_idx))
    keys_by_item = np.split(
        event_keys[order], np.flatnonzero(np.diff(item_idx[order])) + 1
    )
    first_keys = [
        keys[np.diff(keys // stride, prepend=-1) > 0] for keys in keys_by_item
    ]
    last_keys = np.zeros((owner_idx.max() + 1, len(items)), dtype=np.int64)
    np.maximum.at(last_keys, (owner_idx, item_idx), event_keys)

    # Apriori pruning: a sequence can be frequent only if it is also frequent without its first item.
    sequences = [
        s for s in prefixes["items"].to_pylist() if all(i in item_to_idx for i in s)
    ]
    extensions = defaultdict(list)
    for *prefix, last_item in sequences:
        extensions[tuple(prefix)].append(item_to_idx[last_item])

    rows = []
    for sequence in sequences:
        match_ends = first_keys[item_to_idx[sequence[0]]]
        for item in sequence[1:]:
            match_ends = _find_next_occurrences(
                keys_by_item[item_to_idx[item]], match_ends, stride
            )
        candidates = np.array(extensions[tuple(sequence[1:])], dtype=np.intp)
        support = (
            last_keys[np.ix_(match_ends // stride, candidates)] > match_ends[:, None]
        ).sum(axis=0)
        has_support = support > 0
        next_items = items[candidates[has_support]]
        rows.append(
            {
                "items": sequence,
                "next_items": next_items,
                "counts": support[has_support],
            }
        )
    return pa.Table.from_pylist(rows, EXTENSION_SCHEMA)


def _find_next_occurrences(
    event_keys: np.ndarray, after: np.ndarray, stride: int
) -> np.ndarray:
    """For each key in ``after``, return the same owner's next key in ``event_keys``, if any."""
    next_keys = event_keys[
        np.minimum(
            np.searchsorted(event_keys, after, side="right"), len(event_keys) - 1
        )
    ]
    return next_keys[(next_keys > after) & (next_keys // stride == after // stride)]
