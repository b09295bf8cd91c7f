"""Tokenization of product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_words(text: Column) -> Column:
    """Tokenize text into distinct lowercase sequences of letters and decimal digits."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )
