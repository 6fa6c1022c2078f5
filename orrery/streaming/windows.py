"""Streaming hourly counts per nearest centroid, by measurement time.

The stream carries an event-time watermark of ``lateness`` (two hours by
default): a reading older than the greatest event time seen minus the
allowance may be dropped, which bounds the state to the open windows.
Re-deliveries are removed within the watermark (copies share their event
time).  A window's counts are emitted once, in the batch after the watermark passes
its end, to the folder ``{root}/batch=<id>`` (a replay overwrites it).  The counts
of windows still open stay in the query's state, where they go on growing when
more input comes; :func:`window_counts` reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.cleaning import usable_point
from orrery.operators.nearest import CentroidSet, nearest_struct
from orrery.plans.clustering import DEFAULT_SET, load_centroids
from orrery.session import work_dir
from orrery.sources.sinks import committed_rounds
from orrery.streaming.common import folder_table_stream, run_until_drained, write_batch


def start_window_counts_stream(spark: SparkSession, readings: DataFrame, centroids: CentroidSet, root: str,
                               checkpoint: str, window: str = "1 hour", lateness: str = "2 hours",
                               trigger: dict | None = None):
    usable = (readings.where(usable_point(F.col("x"), F.col("y")))
              .withWatermark("event_time", lateness)
              .dropDuplicates(["obs_id", "event_time"]))
    tagged = usable.select("event_time",
                           nearest_struct(F.col("x"), F.col("y"), centroids).getField("cid").alias("cid"))
    counts = (tagged.groupBy(F.window("event_time", window).alias("w"), "cid")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("cid").cast("int"), "n"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    writer = (counts.writeStream.outputMode("append").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def windowed_cluster_counts_stream(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                                   out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly readings per nearest centroid over the stream, with a two-hour lateness allowance."""
    out = out_dir or work_dir(spark, "stream-windows")
    cs = load_centroids(spark, folder, set_name)
    stream = folder_table_stream(spark, folder, "observations", max_files_per_trigger=max_files_per_trigger)
    run_until_drained(start_window_counts_stream(spark, stream, cs, f"{out}/counts", f"{out}/_checkpoint"))
    return window_counts(spark, f"{out}/counts", f"{out}/_checkpoint")


def window_counts(spark: SparkSession, root: str, checkpoint: str) -> DataFrame:
    """Counts of all windows after the stream has stopped: the closed ones as emitted, the open ones so far."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where(F.col("operatorName") == "stateStoreSave").first()["operatorId"]
    still_open = (spark.read.format("statestore").option("operatorId", counting).load(checkpoint)
                  .select(F.col("key").cast("struct<w: struct<start: timestamp, end: timestamp>, cid: int>").alias("key"),
                          F.col("value").cast("struct<n: bigint>").alias("value"))
                  .select(F.col("key.w.start").alias("window_start"), "key.cid", "value.n"))
    if not committed_rounds(spark, root, "batch"):
        return still_open
    closed = spark.read.schema("window_start timestamp, cid int, n bigint").parquet(root)
    return closed.select("window_start", "cid", "n").unionByName(still_open)
