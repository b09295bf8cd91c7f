"""Size limits, read from the Spark session config so they can be tuned per cluster."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark configuration entry with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# These four limits only affect the execution strategy. They never change results or drop rows.
# Maximum rows of one group in a single task; larger groups are split.
MAX_GROUP_ROWS = IntSetting("spark.larder.maxGroupRows", 100_000)
# Target rows per task in a large aggregation or join.
MAX_TASK_ROWS = IntSetting("spark.larder.maxTaskRows", 1_000_000)
# Target array elements per NumPy or MLlib task.
MAX_TASK_CELLS = IntSetting("spark.larder.maxTaskCells", 16_000_000)
# Broadcast threshold, in numeric values, for a table of known size; larger tables are shuffled.
MAX_BROADCAST_CELLS = IntSetting("spark.larder.maxBroadcastCells", 4_000_000)

# Options for a session dedicated to this library.
SESSION_OPTIONS = {
    # Reduce the overhead of building and compiling the library's many query plans.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 2_000,
    # Write a small cached mart as a few files instead of one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
}


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Apply defaults to unset session options for the duration of the ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(defaults[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def task_count(spark: SparkSession, num_cells: float) -> int:
    """Return the task count for ``num_cells`` array elements, at least the default parallelism."""
    return max(
        math.ceil(num_cells / MAX_TASK_CELLS.get(spark)),
        spark.sparkContext.defaultParallelism,
    )
