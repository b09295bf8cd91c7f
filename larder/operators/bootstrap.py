"""Poisson bootstrap: resampling with replacement using independent per-unit weights.

Because weights are independent, all replicates are summed in one aggregation, and each task
shuffles only one row per group and replicate. Weights are derived from a hash of the unit, so they
are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.settings import get_shuffle_partitions

# The probability of a larger weight is below the resolution of a 32-bit hash.
_MAX_WEIGHT = 12


def bootstrap_ratio_intervals(
    df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    numerator_col: str,
    denominator_col: str,
    confidence: float = 0.95,
    num_replicates: int = 400,
) -> DataFrame:
    """Compute a ratio of two sums per group, with a bootstrap percentile confidence interval.

    The input must have one row per group and unit. The output has the ``units`` count, ``ratio``,
    ``lower_bound`` and ``upper_bound`` of each group. Replicate 0 is the observed sample.
    """
    replicate = F.col("replicate")
    is_observed = replicate == 0
    weighted = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *keys, unit_col)
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(num_replicates))))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64(unit_col, replicate), 32))
        .withColumn(
            "weight", F.when(is_observed, 1).otherwise(_poisson_weight(F.col("draw")))
        )
    )
    numerator, denominator = (
        F.sum(F.col(name) * F.col("weight"))
        for name in (numerator_col, denominator_col)
    )
    tail_prob = (1 - confidence) / 2
    bounds = F.percentile(
        F.when(~is_observed, F.col("ratio")), [tail_prob, 1 - tail_prob]
    )
    return (
        weighted.groupBy(*keys, replicate)
        .agg(
            F.count("*").alias("units"),
            F.try_divide(numerator, denominator).alias("ratio"),
        )
        .groupBy(*keys)
        .agg(
            F.max("units").alias("units"),
            F.max(F.when(is_observed, F.col("ratio"))).alias("ratio"),
            bounds[0].alias("lower_bound"),
            bounds[1].alias("upper_bound"),
        )
    )


def _poisson_weight(draw: Column) -> Column:
    """Convert a uniform 32-bit integer to a Poisson(1) variate using the inverse CDF."""
    pmf = (math.exp(-1) / math.factorial(weight) for weight in range(_MAX_WEIGHT))
    cases = (
        F.when(draw < int(p * 2**32), weight)
        for weight, p in enumerate(accumulate(pmf))
    )
    return F.coalesce(*cases, F.lit(_MAX_WEIGHT))
