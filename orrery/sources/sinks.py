"""Text sinks, quarantine tables and committed-snapshot detection.

A Spark write commits by moving task output into place and then writing a
``_SUCCESS`` marker.  A folder without the marker is a write that stopped
part-way; restartable jobs treat only marked folders as complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column | str, path: str, order: list | None = None) -> None:
    """Write one text line per row.

    With ``order`` the rows are range-sorted first, so the part files, read in
    name order, hold the lines in that order.
    """
    out = df.select(line if isinstance(line, Column) else df[line])
    if order:
        out = df.orderBy(*order).select(line if isinstance(line, Column) else df[line])
    out.write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def numbered(df: DataFrame, key: str, name: str, path: str) -> DataFrame:
    """Add ``name``, the position of each row (from 1) in the order of ``key``.

    The sorted rows are written to ``path`` with the task that sorted them, and only
    the row counts of the tasks are added up in order, so no task holds all rows.
    """
    write_table(df.orderBy(key).withColumn("__task", F.spark_partition_id())
                .withColumn("__id", F.monotonically_increasing_id()), path)
    placed = df.sparkSession.read.parquet(path)
    tasks = placed.groupBy("__task").agg(F.min("__id").alias("first"), F.count("*").alias("n"))
    earlier = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select("__task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("__offset"))
    return (placed.join(F.broadcast(offsets), "__task")
            .select(*df.columns, (F.col("__id") + F.col("__offset") + 1).cast("int").alias(name)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written Spark output (its _SUCCESS marker)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``r`` of the sub-folders ``{root}/{prefix}={r}``, ascending; none if there is no ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    numbers = [name.removeprefix(f"{prefix}=") for name in names if name.startswith(f"{prefix}=")]
    return sorted(int(number) for number in numbers if number.isdecimal())


def committed_rounds(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``r`` of committed sub-folders ``{root}/{prefix}={r}``, ascending."""
    return [r for r in numbered_folders(spark, root, prefix) if is_committed(spark, f"{root}/{prefix}={r}")]
