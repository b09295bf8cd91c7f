"""Apply NumPy functions to partitions, per batch or whole if the caller has bounded their size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_OUTPUT_BATCH_ROWS = 100_000


def map_partitions(
    df: DataFrame, func: Callable[[pa.Table], Iterable[np.ndarray]], *columns: str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition and stream its output.

    ``func`` must yield 2-D integer arrays of shape ``(len(columns), num_rows)``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            for arrays in _batch_arrays(func(pa.Table.from_batches(input_batches))):
                yield pa.record_batch(
                    list(np.hstack(arrays, dtype=np.int64)), names=columns
                )

    return df.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in columns)
    )


def pack_adjacent_rows(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pack consecutive rows with equal keys into one row, with each of ``value_cols`` as an array.

    Packed rows are much cheaper to shuffle than the originals. Packing does not sort or shuffle, so
    a key may appear in any number of output rows, and no array is longer than an Arrow batch.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changes = [
                pc.not_equal(batch[k][1:], batch[k][:-1]).fill_null(True) for k in keys
            ]
            is_new_key = np.any(
                [change.to_numpy(zero_copy_only=False) for change in changes], axis=0
            )
            offsets = np.flatnonzero(np.r_[True, is_new_key, True])
            lists = [
                pa.ListArray.from_arrays(offsets, batch[name]) for name in value_cols
            ]
            yield pa.record_batch(
                [batch[k].take(offsets[:-1]) for k in keys] + lists, names=names
            )

    names = [*keys, *value_cols]
    types = dict(df.dtypes)
    types |= {name: f"array<{types[name]}>" for name in value_cols}
    return df.select(*names).mapInArrow(
        pack_batches, ", ".join(f"{n} {types[n]}" for n in names)
    )


def _batch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    pending, pending_rows = [], 0
    for array in arrays:
        pending.append(array)
        pending_rows += array.shape[1]
        if pending_rows >= _OUTPUT_BATCH_ROWS:
            yield pending
            pending, pending_rows = [], 0
    if pending:
        yield pending
