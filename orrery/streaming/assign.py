"""Streaming nearest-centroid assignment of arriving readings.

Readings are de-duplicated by ``obs_id`` in the stream's state (a re-delivery
in the same or any later batch adds nothing), then split per micro-batch:
usable readings are tagged with their nearest centroid (broadcast centroid
list, Arrow UDF) and appended, unusable ones are quarantined.  Output folders
are written per batch id, so a replayed batch replaces its own output and the
result holds every usable reading exactly once, whatever the batching or
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.cleaning import coordinate_problem, usable_point
from orrery.operators.nearest import CentroidSet, assign_nearest
from orrery.plans.clustering import DEFAULT_SET, load_centroids
from orrery.session import work_dir
from orrery.streaming.common import folder_table_stream, run_until_drained, write_batch


def start_assign_stream(readings: DataFrame, centroids: CentroidSet, out_dir: str, checkpoint: str,
                        trigger: dict | None = None):
    """Start the streaming assignment of a stream of readings into ``out_dir``."""
    deduped = readings.dropDuplicates(["obs_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two writes, one pass over the input and its state
        ok = usable_point(F.col("x"), F.col("y"))
        assigned = assign_nearest(batch.where(ok).select("obs_id", "x", "y", "event_time"), centroids)
        write_batch(assigned.select("obs_id", "cid", "dist", "event_time"), f"{out_dir}/assigned", batch_id)
        write_batch(batch.where(~ok).select("obs_id", "source", "x", "y",
                                            coordinate_problem(F.col("x"), F.col("y")).alias("problem")),
                    f"{out_dir}/rejects", batch_id)
        batch.unpersist()

    writer = deduped.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def observation_stream_assign(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                              out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the readings, drop unusable and re-delivered ones, tag each with its nearest centroid."""
    out = out_dir or work_dir(spark, "stream-assign")
    cs = load_centroids(spark, folder, set_name)
    stream = folder_table_stream(spark, folder, "observations", max_files_per_trigger=max_files_per_trigger)
    run_until_drained(start_assign_stream(stream, cs, out, f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/assigned").select("obs_id", "cid", "dist", "event_time")
