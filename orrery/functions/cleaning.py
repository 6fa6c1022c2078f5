"""Validation and normalisation expressions for readings and edits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True when the double is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def usable_point(x: Column, y: Column) -> Column:
    """A reading can be clustered when both coordinates are finite."""
    return is_finite(x) & is_finite(y)


def coordinate_problem(x: Column, y: Column) -> Column:
    """Why a reading cannot be clustered: 'null', then 'nan', then 'infinite'."""
    return (
        F.when(x.isNull() | y.isNull(), F.lit("null"))
        .when(F.isnan(x) | F.isnan(y), F.lit("nan"))
        .when(~(is_finite(x) & is_finite(y)), F.lit("infinite"))
    )


def normalise_name(c: Column) -> Column:
    """Trim surrounding white space and lower-case (station names, edit ops)."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
