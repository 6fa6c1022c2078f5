"""Streaming ingest of raw point files as they land.

Lines are parsed per micro-batch exactly as the batch reader parses them;
accepted points are appended with their file time and rejected lines are
quarantined with file name and line number.  The file source records the
files it has processed in the checkpoint, so no file is read twice, and each
batch's output replaces any earlier attempt of the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.session import work_dir
from orrery.sources.lines import ACCEPTED, REJECTED, classify_point_lines
from orrery.streaming.common import folder_table_stream, run_until_drained, write_batch


def start_point_ingest_stream(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = classify_point_lines(batch).persist()
        try:
            write_batch(parsed.where(F.col("kind") == ACCEPTED)
                        .select("file_name", "line_no", "x", "y", "file_time"), f"{out_dir}/points", batch_id)
            write_batch(parsed.where(F.col("kind") == REJECTED)
                        .select("file_name", "line_no", "line", "reason"), f"{out_dir}/rejects", batch_id)
        finally:
            parsed.unpersist()

    writer = (lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def point_file_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw point lines into typed points exactly once per line, quarantining bad lines."""
    out = out_dir or work_dir(spark, "stream-ingest")
    stream = folder_table_stream(spark, folder, "point_lines", max_files_per_trigger=max_files_per_trigger)
    run_until_drained(start_point_ingest_stream(stream, out, f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/points").select("file_name", "line_no", "x", "y", "file_time")
