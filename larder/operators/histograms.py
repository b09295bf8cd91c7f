"""Exact order statistics from histograms, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A histogram has one row per grouping key and ``VALUE``, with that value's ``FREQUENCY``.
VALUE = "value"
FREQUENCY = "frequency"

_BANDS_PER_DOUBLING = 64


def with_cumulative_frequencies(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``below``, the cumulative frequency of the group's smaller values, and its ``total``.

    Values are sorted only within narrow logarithmic bands. Band totals then provide the offsets.
    """
    value, frequency = F.col(VALUE), F.col(FREQUENCY)
    band = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BANDS_PER_DOUBLING)
    banded = histogram.withColumn("band", band)
    group_window = Window.partitionBy(*keys)
    offsets = (
        banded.groupBy(*keys, "band")
        .agg(F.sum(frequency).alias(FREQUENCY))
        .select(
            *keys,
            "band",
            (F.sum(frequency).over(group_window.orderBy("band")) - frequency).alias(
                "below"
            ),
            F.sum(frequency).over(group_window).alias("total"),
        )
    )
    below_in_band = (
        F.sum(frequency).over(Window.partitionBy(*keys, "band").orderBy(value))
        - frequency
    )
    ranked = banded.join(offsets, [*keys, "band"]).withColumn(
        "below", F.col("below") + below_in_band
    )
    return ranked.drop("band")


def ranked_median() -> Column:
    """Return an exact median aggregate over the output of ``with_cumulative_frequencies``."""

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= F.floor(index), F.col(VALUE)))

    total = F.col("total")
    return (value_at((total - 1) / 2) + value_at(total / 2)) / 2
