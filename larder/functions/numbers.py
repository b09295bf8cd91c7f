"""Numeric string parsing that behaves the same whether or not ANSI mode is enabled."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's only numeric format: ASCII digits with an optional fractional part.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def is_number(text: Column) -> Column:
    """Check whether the entire string is numeric. Null input returns null."""
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a number, truncating for integer types. Return null on invalid input or overflow."""
    if data_type == "double":
        value = text.try_cast("double")
        return F.when(is_number(text) & (value < math.inf), value)
    return F.when(is_number(text), F.substring_index(text, ".", 1).try_cast(data_type))


def has_fraction(number_text: Column) -> Column:
    """Check whether a numeric string has a nonzero fractional part."""
    return number_text.rlike(r"\.0*[1-9]")
