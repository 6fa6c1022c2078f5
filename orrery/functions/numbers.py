"""Strict text-to-number parsing for raw point and adjacency files.

Spark's casts accept more than the file formats allow (``Infinity``, ``NaN``,
hexadecimal floats in some paths), so every field is first matched against
the grammar below and only then cast; a cast that still fails (overflow)
gives null and the line is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with an optional point (or a point
# followed by digits), optional exponent introduced by e or E.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Characters trimmed from point and centroid lines and their fields.
POINT_BLANKS = " \t\r"

# Characters trimmed from adjacency lines and their fields.
GRAPH_BLANKS = " \r"


def strip_chars(c: Column, chars: str) -> Column:
    """Remove the given characters from both ends of a string."""
    return F.btrim(c, F.lit(chars))


def parse_decimal(c: Column) -> Column:
    """The nearest finite double to a decimal field, else null."""
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def parse_long(c: Column) -> Column:
    """A signed 64-bit integer field, else null (also on overflow)."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
