"""Level-wise frequent pattern mining, where each level extends the patterns by one item.

Implements count distribution (Agrawal and Shafer, "Parallel Mining of Association Rules", 1996).
Rows are hash-partitioned by ``owner`` into blocks of a target size. Each task counts the candidates
in its block and emits only those counts. An owner's item combinations are never exploded into rows,
popular items cause no skew, and more data adds blocks instead of enlarging them. The blocks are
partitioned once and reused for all levels.

The previous level's frequent patterns are replicated to every block. When minimum support is a
fraction of the owners, the pattern count depends on that fraction rather than on the data size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.frames import union_all
from larder.settings import get_shuffle_partitions
from larder.sources.scratch import cached, materialize

# A pattern's ``items``, the ``next_items`` that extend it in a block, and their support ``counts``.
EXTENSION_SCHEMA = pa.schema(
    (name, pa.list_(pa.int64())) for name in ("items", "next_items", "counts")
)


def grow_patterns(
    df: DataFrame,
    frequent_items: DataFrame,
    count_extensions: Callable[[pa.Table, pa.Table], pa.Table],
    num_blocks: int,
    min_count: int,
    max_length: float = math.inf,
) -> DataFrame:
    """Return the patterns supported by at least ``min_count`` owners, as ``items`` and ``count``.

    ``frequent_items`` contains each frequent ``item`` with its ``count``. ``count_extensions``
    takes one block of ``df`` and the previous level's patterns, and returns a table with
    ``EXTENSION_SCHEMA``.
    """
    num_partitions = min(get_shuffle_partitions(df.sparkSession), num_blocks)
    blocked_df = df.withColumn("block", F.pmod(F.hash("owner"), F.lit(num_blocks)))
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block")
    schema = ", ".join(f"{name} array<bigint>" for name in EXTENSION_SCHEMA.names)

    levels = [frequent_items.select(F.array("item").alias("items"), "count")]
    with cached(blocked_df.repartitionById(num_blocks, "block")) as partitioned_df:
        while len(levels) < max_length and not levels[-1].isEmpty():
            replicated_patterns = (
                levels[-1]
                .repartition(num_partitions, "items")
                .select("items", block_ids)
            )
            extended_patterns = (
                partitioned_df.groupBy("block")
                .cogroup(
                    replicated_patterns.repartitionById(num_blocks, "block").groupBy(
                        "block"
                    )
                )
                .applyInArrow(count_extensions, schema)
                .select("items", F.inline(F.arrays_zip("next_items", "counts")))
                .groupBy(F.array_append("items", F.col("next_items")).alias("items"))
                .agg(F.sum("counts").alias("count"))
            )
            levels.append(
                materialize(extended_patterns.filter(F.col("count") >= min_count))
            )
    return union_all(levels)
