"""Shared pieces of the streaming jobs: table streams, per-batch idempotent writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.sources.tables import table_path


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of arriving files, with the batch schema.

    A folder is watched for new files; a single file is read through its
    parent folder with a file-name filter, as one batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def folder_table_stream(spark: SparkSession, folder: str, name: str, **kw) -> DataFrame:
    return table_stream(spark, table_path(folder, name), **kw)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``{root}/batch=<id>``, replacing a previous attempt.

    A batch that is replayed after a failure overwrites its own folder, so each
    input row lands exactly once.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def run_until_drained(query) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
