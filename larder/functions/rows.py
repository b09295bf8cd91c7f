"""Column expressions for exploding one row into a fixed number of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column that emits one row per record. Values are columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
