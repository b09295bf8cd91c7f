"""Key uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.scratch import materialize

KEY_ROW_COUNT = "_key_rows"


def count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the rows for each key, treating nulls as equal."""
    return df.groupBy(*key).agg(F.count("*").alias(KEY_ROW_COUNT))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row counts."""
    return count_rows_per_key(df, key).filter(F.col(KEY_ROW_COUNT) > 1)


def flag_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column marking child rows that have no parent, without duplicating rows.

    Null keys never match.
    """
    return _flag_missing(
        child_df, materialize(parent_df.select(*key).distinct()), flag_column
    )


def flag_duplicates(df: DataFrame, key: Sequence[str], flag_column: str) -> DataFrame:
    """Add a boolean column marking every row whose key occurs more than once."""
    duplicates = materialize(
        duplicate_keys(df, key).select(F.struct(*key).alias(flag_column))
    )
    joined = df.join(duplicates, F.struct(*key) == duplicates[flag_column], "left")
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull())


def _flag_missing(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    known_keys = keys.withColumn(flag_column, F.lit(False))
    return df.join(known_keys, keys.columns, "left").fillna({flag_column: True})
