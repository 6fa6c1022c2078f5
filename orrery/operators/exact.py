"""Sums and means of doubles that are exact, however the rows are split and ordered.

A plain sum of doubles rounds after every addition, so its last bits depend on the
order.  Here a value enters as a whole number times a power of two.  The whole
numbers are added per power, in two halves that cannot overflow, and those sums can
be merged in any order.  Only the last step turns them into a double, by one correct
rounding of the exact result.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the lower half of a double's 53-bit whole number.
LOW = 26
PARTS = "struct<power int, high long, low long>"


def exact_parts(value: Column) -> Column:
    """A finite double as ``(high * 2**26 + low) * 2**power``; null for null."""

    def split(values: pa.Array) -> pa.Array:
        fraction, power = np.frexp(values.fill_null(0.0).to_numpy(zero_copy_only=False))
        whole = np.ldexp(fraction, 53).astype(np.int64)
        columns = [pa.array(power.astype(np.int32) - 53), pa.array(whole >> LOW), pa.array(whole & ((1 << LOW) - 1))]
        return pa.StructArray.from_arrays(columns, names=["power", "high", "low"], mask=values.is_null())

    return F.arrow_udf(split, returnType=PARTS)(value)


def exact_sums(rows: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """Mergeable sums: ``(*by, name, power, high, low, n)`` for each of ``values`` and each power of two that occurs.

    Null values do not count.  The powers of ordinary data are few, so the exchange carries a few rows for each group and task.
    """
    parts = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), exact_parts(F.col(name)).alias("parts")) for name in values)))
    split = rows.select(*by, parts.alias("value")).select(*by, "value.name", "value.parts.*").where("power is not null")
    return split.groupBy(*by, "name", "power").agg(F.sum("high").alias("high"), F.sum("low").alias("low"), F.count(F.lit(1)).alias("n"))


def merge_exact(sums: DataFrame, by: list[str]) -> DataFrame:
    """Add up :func:`exact_sums` of several inputs or of finer groups."""
    return sums.groupBy(*by, "name", "power").agg(*(F.sum(column).alias(column) for column in ("high", "low", "n")))


def exact_means(sums: DataFrame, by: list[str]) -> DataFrame:
    """``(*by, name, mean, n)``: the double nearest to the exact mean, ties to the even last bit."""

    def nearest(powers: pa.Array, highs: pa.Array, lows: pa.Array, counts: pa.Array) -> pa.Array:
        means = []
        for power, high, low, n in zip(powers.to_pylist(), highs.to_pylist(), lows.to_pylist(), counts.to_pylist()):
            total = sum(((h << LOW) + l) * Fraction(2) ** p for p, h, l in zip(power, high, low))
            means.append(float(Fraction(total) / n))
        return pa.array(means, pa.float64())

    mean = F.arrow_udf(nearest, returnType="double")
    grouped = sums.groupBy(*by, "name").agg(F.collect_list(F.struct("power", "high", "low")).alias("parts"), F.sum("n").alias("n"))
    return grouped.select(*by, "name", mean("parts.power", "parts.high", "parts.low", "n").alias("mean"), "n")
