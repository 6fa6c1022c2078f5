"""Rendering of centroids and cluster sizes as text lines.

Doubles are written as the shortest decimal that reads back as the same double,
plain between 10^-3 and 10^7 and in scientific form outside (``500.0``,
``1.0E7``, ``2.5E-4``).  A cast to a string has that form, but some Java versions
give it more digits than it needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """The shortest decimal text of a double; negative zero is written as 0.0."""
    value = c + F.lit(0.0)
    size = F.abs(value)
    rounded = [F.format_string(f"%.{digits}e", value) for digits in (14, 15)]
    short = F.coalesce(*(F.when(text.cast("double") == value, text) for text in rounded))
    plain = F.regexp_replace(short.cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    mantissa = F.regexp_replace(F.substring_index(short, "e", 1), r"(\.[0-9]+?)0+$", "$1")
    scientific = F.concat(mantissa, F.lit("E"), F.substring_index(short, "e", -1).cast("int").cast("string"))
    found = F.when((size >= 1e-3) & (size < 1e7), plain).when((size > 0) & (size < float("inf")), scientific)
    return F.coalesce(found, value.cast("string"))


def plain_pair(x: Column, y: Column) -> Column:
    """``x,y``"""
    return F.concat(double_text(x), F.lit(","), double_text(y))


def paren_pair(x: Column, y: Column) -> Column:
    """``(x,y)``"""
    return F.concat(F.lit("("), double_text(x), F.lit(","), double_text(y), F.lit(")"))


def tab_size(label: Column, size: Column) -> Column:
    """``label<TAB>size``"""
    return F.concat(label.cast("string"), F.lit("\t"), size.cast("string"))


def paren_size(label: Column, size: Column) -> Column:
    """``(label,size)``"""
    return F.concat(F.lit("("), label.cast("string"), F.lit(","), size.cast("string"), F.lit(")"))
