"""Parsers for raw point, centroid and adjacency files held one line per row.

The raw tables carry ``(file_name, line_no, line)``; parsing is a pure
projection (no shuffle), so every line's class and values depend only on the
line itself and never on how the files are split.  Every line is classed
``blank``, ``accepted`` or ``rejected``; accepted and rejected lines always
keep their file name and line number so rejects can be quarantined.

Point and centroid lines (``x,y``): the line is trimmed of blanks, tabs and
carriage returns; a blank line is skipped.  Fields are split on commas and
trimmed; the first two must be decimal numbers with finite double values
(optional sign, digits with an optional point, optional exponent); later
fields are ignored.

Adjacency lines (``id,n1,n2,...``): the line is trimmed of blanks and carriage
returns; fields are split on commas and trimmed, trailing empty fields are
dropped, and every remaining field must be a base-10 signed 64-bit integer.
The first is the vertex, the rest its out-neighbours in line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.numbers import (
    GRAPH_BLANKS,
    POINT_BLANKS,
    parse_decimal,
    parse_long,
    strip_chars,
)

BLANK, ACCEPTED, REJECTED = "blank", "accepted", "rejected"


def classify_point_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``kind``, ``x``, ``y`` and ``reason`` (null unless rejected) to raw point lines."""
    staged = lines.select("*", strip_chars(F.col(text), POINT_BLANKS).alias("__t")) \
        .withColumn("__fields", F.split("__t", ",", -1))
    staged = staged.select(
        "*", parse_decimal(strip_chars(F.get("__fields", 0), POINT_BLANKS)).alias("__x"),
        parse_decimal(strip_chars(F.get("__fields", 1), POINT_BLANKS)).alias("__y"))
    x, y, fields = F.col("__x"), F.col("__y"), F.col("__fields")
    kind = F.when(F.col("__t") == "", F.lit(BLANK)).when(x.isNotNull() & y.isNotNull(), F.lit(ACCEPTED)) \
        .otherwise(F.lit(REJECTED))
    reason = (F.when(kind != REJECTED, F.lit(None).cast("string"))
              .when(F.size(fields) < 2, F.lit("one_field"))
              .when(x.isNull(), F.lit("bad_x"))
              .otherwise(F.lit("bad_y")))
    return staged.select(*lines.columns, kind.alias("kind"), F.when(kind == ACCEPTED, x).alias("x"),
                         F.when(kind == ACCEPTED, y).alias("y"), reason.alias("reason"))


def classify_graph_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``kind``, ``vertex_id`` and ``targets`` (null unless accepted) to raw adjacency lines."""
    staged = lines.select("*", strip_chars(F.col(text), GRAPH_BLANKS).alias("__t"))
    staged = staged.withColumn(
        "__fields", F.transform(F.split("__t", ",", -1), lambda f: strip_chars(f, GRAPH_BLANKS)))
    staged = staged.withColumn(
        "__last", F.array_position(F.reverse(F.transform("__fields", lambda f: f != "")), True))
    staged = staged.withColumn(
        "__values", F.transform(
            F.when(F.col("__last") == 0, F.array().cast("array<string>"))
            .otherwise(F.slice("__fields", F.lit(1), F.size("__fields") - F.col("__last") + 1)),
            lambda f: parse_long(f)))
    values = F.col("__values")
    ok = (F.size(values) >= 1) & F.forall(values, lambda v: v.isNotNull())
    kind = F.when(F.col("__t") == "", F.lit(BLANK)).when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    return staged.select(
        *lines.columns, kind.alias("kind"),
        F.when(kind == ACCEPTED, F.get(values, 0)).alias("vertex_id"),
        F.when(kind == ACCEPTED, F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0))))
        .alias("targets"))


def accepted_points(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, x, y)`` of accepted point lines."""
    return (classify_point_lines(lines).where(F.col("kind") == ACCEPTED)
            .select("file_name", "line_no", "x", "y"))


def rejected_points(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, reason)`` of rejected point lines, text as stored."""
    return (classify_point_lines(lines).where(F.col("kind") == REJECTED)
            .select("file_name", "line_no", "line", "reason"))


def accepted_adjacency(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, vertex_id, targets)`` of accepted adjacency lines."""
    return (classify_graph_lines(lines).where(F.col("kind") == ACCEPTED)
            .select("file_name", "line_no", "vertex_id", "targets"))


def rejected_adjacency(lines: DataFrame) -> DataFrame:
    return (classify_graph_lines(lines).where(F.col("kind") == REJECTED)
            .select("file_name", "line_no", "line"))


def centroid_lists(lines: DataFrame, set_column: str = "set_name") -> DataFrame:
    """Numbered centroid lists ``(set_name, cid, cx, cy)`` from raw centroid files.

    The cid is the 0-based position among the set's non-blank lines.  A
    non-blank line that does not parse fails the job: a centroid list with a
    hole would silently renumber every later centroid.
    """
    parsed = classify_point_lines(lines).where(F.col("kind") != BLANK)
    bad = parsed.where(F.col("kind") == REJECTED).select(set_column, "line_no", "line").limit(5).collect()
    if bad:
        raise ValueError(f"unparseable centroid lines: {[tuple(r) for r in bad]}")
    w = Window.partitionBy(set_column).orderBy("line_no")
    return parsed.select(set_column, (F.row_number().over(w) - 1).cast("int").alias("cid"),
                         F.col("x").alias("cx"), F.col("y").alias("cy"))


def first_lines(accepted: DataFrame, n: int, group: str = "file_name", order: str = "line_no") -> DataFrame:
    """The first ``n`` accepted lines of each file by line number.

    ``row_number() <= n`` lets Spark apply a partial per-group limit before the
    exchange, so a huge file contributes at most n rows per task.
    """
    w = Window.partitionBy(group).orderBy(order)
    return accepted.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
