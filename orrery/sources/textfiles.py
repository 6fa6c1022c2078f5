"""Raw text files as line tables, and the library's text outputs read back.

``read_text_lines`` turns files of lines into ``(file_name, line_no, line)``
rows, the shape every line parser of the library takes.  Line numbers are
recovered without sorting a file in one task: each input split is read by
one task in order, so a row's offset inside its split is its id minus the
split's first id; the line counts of the splits (a few rows per file) are
prefix-summed per file and added on.  Only ``\\n`` ends a line, so carriage
returns stay in the text, as files deliver them.

The split table joined back holds one row per input split, so its size is
bounded by input bytes / ``spark.sql.files.maxPartitionBytes`` (under a
million rows for 100 TB at 128 MB splits) and it is broadcast; the lines
themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.text import paren_pair, paren_size, plain_pair, tab_size
from orrery.sources.lines import accepted_adjacency, accepted_points, centroid_lists


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files under ``path`` and its subfolders."""
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("rid"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("file_name", "block").agg(F.min("rid").alias("first"), F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "block", "first",
                            F.coalesce(F.sum("lines").over(w), F.lit(0)).alias("before"))
    return (raw.join(F.broadcast(offsets), ["file_name", "block"])
            .select("file_name", (F.col("before") + F.col("rid") - F.col("first") + 1).alias("line_no"), "line"))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Accepted ``x,y`` points of raw point files: ``(file_name, line_no, x, y)``."""
    return accepted_points(read_text_lines(spark, path))


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Numbered centroids ``(cid, cx, cy)`` of one raw centroid file (a bad line fails)."""
    lines = read_text_lines(spark, path).withColumnRenamed("file_name", "set_name")
    return centroid_lists(lines).drop("set_name")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Accepted adjacency lines ``(file_name, line_no, vertex_id, targets)`` of raw graph files."""
    return accepted_adjacency(read_text_lines(spark, path))


def write_centroids(df: DataFrame, path: str, style: str = "plain", order: list | None = None) -> None:
    """Centroids as ``x,y`` (``plain``, range-sorted by ``order``) or ``(x,y)`` (``paren``) lines."""
    if style not in ("plain", "paren"):
        raise ValueError("style must be 'plain' or 'paren'")
    line = plain_pair(F.col("cx"), F.col("cy")) if style == "plain" else paren_pair(F.col("cx"), F.col("cy"))
    out = df.orderBy(*order) if order else df
    out.select(line.alias("value")).write.mode("overwrite").text(path)


def write_sizes(df: DataFrame, path: str, style: str = "tab") -> None:
    """Sizes as ``label<TAB>size`` lines sorted by label (``tab``) or ``(label,size)`` (``paren``)."""
    if style == "tab":
        df.orderBy("label").select(tab_size(F.col("label"), F.col("size")).alias("value")) \
            .write.mode("overwrite").text(path)
    elif style == "paren":
        df.select(paren_size(F.col("label"), F.col("size")).alias("value")).write.mode("overwrite").text(path)
    else:
        raise ValueError("style must be 'tab' or 'paren'")


def read_centroid_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``x,y`` or ``(x,y)`` centroid lines back as ``(cx, cy)``."""
    t = F.regexp_replace(F.col("value"), r"^\(|\)$", "")
    parts = F.split(t, ",")
    return spark.read.text(path).select(parts[0].cast("double").alias("cx"), parts[1].cast("double").alias("cy"))


def read_size_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``label<TAB>size`` or ``(label,size)`` lines back as ``(label, size)``."""
    t = F.regexp_replace(F.col("value"), r"^\(|\)$", "")
    parts = F.split(t, "[\t,]")
    return spark.read.text(path).select(parts[0].cast("bigint").alias("label"), parts[1].cast("bigint").alias("size"))
