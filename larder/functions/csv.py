"""Column expressions for validating and parsing a single CSV line.

Spark's CSV reader fails the whole job on one malformed record and doesn't report that record's
field count. These expressions let each file in each delivery pass or fail independently.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quoted field ends at an unescaped quote followed by a comma or the end of the line. Possessive
# quantifiers prevent backtracking, so long fields match in linear time without growing the stack.
_ANY_FIELD = r'(?>"(?:[^"]++|""|"(?!,|\z))*+"?+|[^,]*+)'


def record_pattern(field_patterns: Iterable[str | None]) -> str:
    """Build a regex that matches a whole line with one optionally quoted field per entry.

    Each entry is a value pattern, which must not match commas or quotes, or None for any value.
    """
    fields = (
        _ANY_FIELD if p is None else rf'(?:{p}|"(?:{p})(?:"|\z))'
        for p in field_patterns
    )
    return rf"\A{','.join(fields)}\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving enclosing quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_ANY_FIELD})"), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty values become null."""
    unquoted = F.regexp_replace(field, r'\A"|"(")|"\z', "$1")
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte-order mark (BOM), if present."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )
