"""Skew-tolerant window functions that stay distributed when one key holds much of the data.

A standard window sorts each group in a single task. That is the cheapest plan for regular groups,
so they use it. Groups with hot keys take a second path that gives the same results: their rows are
numbered across range partitions, then processed in blocks of consecutive row numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.operators.hot_keys import union_split_rows, split_by_hot_keys
from larder.settings import MAX_GROUP_ROWS, get_shuffle_partitions
from larder.sources.scratch import materialize

_PART = "_part"


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to every row of the group."""
    return union_split_rows(
        *_with_split_aggregates(*split_by_hot_keys(rows, hot_keys), keys, aggregates)
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    position_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group, using all tasks. Empty ``keys`` means a single group."""
    return with_running_totals(rows, keys, order_by, **{position_col: F.lit(1)})


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add per-group running totals of non-null amounts, distributing the work across all tasks.

    The range partitions are materialized before summing, because their boundaries come from a
    sample and would otherwise differ between evaluations.
    """
    ranged = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys, *order_by
    )
    partitioned = materialize(ranged.withColumn(_PART, F.spark_partition_id()))
    return _partitioned_running_totals(partitioned, keys, order_by, amounts)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows numbered from 1 within each group. Chain window calculations, then call ``rows()``."""

    keys: Sequence[str]
    position: str
    ordinary: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        position_col: str,
        hot_keys: DataFrame | None,
    ) -> OrderedGroups:
        """Number the rows per group of non-null ``keys``. ``hot_keys`` is from ``find_hot_keys``."""
        regular_df, hot_df = split_by_hot_keys(rows, hot_keys)
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        if hot_df is not None:
            hot_df = number_rows(hot_df, keys, order_by, position_col)
        return cls(
            keys,
            position_col,
            regular_df.withColumn(position_col, row_number.cast("bigint")),
            hot_df,
        )

    @classmethod
    def along(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        sequence_col: str,
        position_col: str,
        hot_keys: DataFrame | None,
    ) -> OrderedGroups:
        """Like ``of``, but avoid range partitioning by using ``sequence_col``, which may have gaps."""
        with_gaps = cls(keys, sequence_col, *split_by_hot_keys(rows, hot_keys))
        row_number = F.row_number().over(with_gaps._window()).cast("bigint")
        hot_df = with_gaps.with_totals(**{position_col: F.lit(1)}).large
        return cls(
            keys,
            position_col,
            with_gaps.ordinary.withColumn(position_col, row_number),
            hot_df,
        )

    def with_values(self, **aggregates: Column) -> OrderedGroups:
        """Add group-level aggregates to every row of the group."""
        regular_df, hot_df = _with_split_aggregates(
            self.ordinary, self.large, self.keys, aggregates
        )
        return replace(self, ordinary=regular_df, large=hot_df)

    def with_totals(self, **amounts: Column) -> OrderedGroups:
        """Add per-group running totals of non-null amounts, including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        hot_df = self.large
        if hot_df is not None:
            blocks = hot_df.withColumn(_PART, self._block(0, self._block_rows()))
            hot_df = _partitioned_running_totals(
                blocks, self.keys, [self.position], amounts
            )
        return replace(self, ordinary=self.ordinary.withColumns(totals), large=hot_df)

    def with_look_back(
        self, max_lag: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedGroups:
        """Add window expressions that read at most ``max_lag`` preceding rows and no following rows.

        For hot keys, the trailing rows of each block are replicated into the next block.
        """
        hot_df = self.large
        if hot_df is not None:
            block_rows = max(max_lag, self._block_rows())
            own_block = self._block(0, block_rows)
            overlap_block = self._block(max_lag, block_rows)
            hot_df = (
                hot_df.withColumn(
                    _PART, F.explode(F.sequence(own_block, overlap_block))
                )
                .withColumns(build_columns(self._window(_PART)))
                .filter(F.col(_PART) == own_block)
                .drop(_PART)
            )
        regular_df = self.ordinary.withColumns(build_columns(self._window()))
        return replace(self, ordinary=regular_df, large=hot_df)

    def with_previous(self, **sources: str) -> OrderedGroups:
        """Add the previous row's values of the named columns; null on a group's first row."""
        return self.with_look_back(
            1,
            lambda window: {
                name: F.lag(source).over(window) for name, source in sources.items()
            },
        )

    def rows(self) -> DataFrame:
        return union_split_rows(self.ordinary, self.large)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.position)

    def _block(self, offset: int, block_rows: int) -> Column:
        return F.expr(f"({self.position} + {offset}) DIV {block_rows}")

    def _block_rows(self) -> int:
        return MAX_GROUP_ROWS.get(self.ordinary.sparkSession)


def _with_split_aggregates(
    regular_df: DataFrame,
    hot_df: DataFrame | None,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame | None]:
    window = Window.partitionBy(*keys)
    regular_df = regular_df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if hot_df is not None:
        agg_df = hot_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        hot_df = hot_df.join(materialize(agg_df), list(keys))
    return regular_df, hot_df


def _partitioned_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals within each ordered partition, offset by the earlier partitions' sums."""
    part_keys = [*keys, _PART]
    offset_cols = {name: f"_{name}_before" for name in amounts}
    offset_window = Window.partitionBy(*keys).orderBy(_PART)
    offsets = (
        rows.groupBy(*part_keys)
        .agg(
            *(
                F.sum(amount).alias(offset_cols[name])
                for name, amount in amounts.items()
            )
        )
        .withColumns(
            {c: F.sum(c).over(offset_window) - F.col(c) for c in offset_cols.values()}
        )
    )
    running_window = (
        Window.partitionBy(*part_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(offset_cols[name]) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        rows.join(offsets, part_keys)
        .withColumns(totals)
        .drop(_PART, *offset_cols.values())
    )
