"""Streaming cluster statistics and streaming k-means.

``cluster_partials_stream`` keeps running sums and counts per nearest
centroid of a fixed set as a streaming aggregation: the per-cid state lives
in the query's checkpoint, so a restart continues without double counting,
and every batch writes the (k-row) table as a new version, so a reader always finds
a whole one.

``streaming_kmeans_update`` moves the centroids after every batch: the batch's
points are assigned to the current centroids, and each centroid becomes the
weighted mean of its old position (weight decayed by ``decay`` per batch) and
its new points.  The centroid list is versioned per batch id, so a replayed
batch recomputes the same version from the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.cleaning import usable_point
from orrery.operators.nearest import CentroidSet, nearest_struct
from orrery.plans.clustering import DEFAULT_SET, load_centroids
from orrery.session import work_dir
from orrery.sources.sinks import committed_rounds
from orrery.streaming.common import folder_table_stream, run_until_drained


def start_partials_stream(readings: DataFrame, centroids: CentroidSet, table: str, checkpoint: str,
                          trigger: dict | None = None):
    usable = readings.where(usable_point(F.col("x"), F.col("y"))).dropDuplicates(["obs_id"])
    tagged = usable.select("x", "y", nearest_struct(F.col("x"), F.col("y"), centroids).getField("cid").alias("cid"))
    agg = tagged.groupBy("cid").agg(F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"),
                                    F.count(F.lit(1)).alias("n"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("cid").cast("int"), "sum_x", "sum_y", F.col("n").cast("bigint"),
                      (F.col("sum_x") / F.col("n")).alias("cx"), (F.col("sum_y") / F.col("n")).alias("cy"))
         .coalesce(1).write.mode("overwrite").parquet(f"{table}/version={batch_id}"))

    writer = (agg.writeStream.outputMode("complete").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def current_partials(spark: SparkSession, table: str) -> DataFrame:
    """The statistics after the last completed batch."""
    last = committed_rounds(spark, table, "version")[-1]
    return spark.read.parquet(f"{table}/version={last}")


def cluster_partials_stream(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                            out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-centroid sums and counts over the arriving readings; the next centroids at any time."""
    out = out_dir or work_dir(spark, "stream-partials")
    cs = load_centroids(spark, folder, set_name)
    stream = folder_table_stream(spark, folder, "observations", max_files_per_trigger=max_files_per_trigger)
    run_until_drained(start_partials_stream(stream, cs, f"{out}/state", f"{out}/_checkpoint"))
    return current_partials(spark, f"{out}/state")


def start_kmeans_update_stream(spark: SparkSession, readings: DataFrame, start: CentroidSet, root: str,
                               checkpoint: str, decay: float = 0.9, trigger: dict | None = None):
    """Start streaming k-means; centroid versions are written to ``{root}/version=<batch>``."""
    if not 0.0 <= decay <= 1.0:
        raise ValueError("decay must lie in [0, 1]")
    if not committed_rounds(spark, root, "version"):
        (spark.createDataFrame([(int(c), float(x), float(y), 0.0) for c, x, y in zip(start.cid, start.cx, start.cy)],
                               "cid int, cx double, cy double, weight double")
         .coalesce(1).write.mode("overwrite").parquet(f"{root}/version=0"))
    usable = readings.where(usable_point(F.col("x"), F.col("y"))).dropDuplicates(["obs_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        prev_versions = [v for v in committed_rounds(spark, root, "version") if v < version]
        prev = sorted(spark.read.parquet(f"{root}/version={max(prev_versions)}").collect(), key=lambda r: r["cid"])
        cs = CentroidSet.from_rows([(r["cid"], r["cx"], r["cy"]) for r in prev])
        stats = {r["cid"]: r for r in
                 batch.select("x", "y", nearest_struct(F.col("x"), F.col("y"), cs).getField("cid").alias("cid"))
                 .groupBy("cid").agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                                     F.count(F.lit(1)).alias("n")).collect()}
        rows = []
        for r in prev:
            w = r["weight"] * decay
            s = stats.get(r["cid"])
            if s is None:
                rows.append((r["cid"], r["cx"], r["cy"], w))
            else:
                total = w + s["n"]
                rows.append((r["cid"], (r["cx"] * w + s["sx"]) / total, (r["cy"] * w + s["sy"]) / total, total))
        (spark.createDataFrame(rows, "cid int, cx double, cy double, weight double")
         .coalesce(1).write.mode("overwrite").parquet(f"{root}/version={version}"))

    writer = (usable.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def streaming_kmeans_update(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET, decay: float = 0.9,
                            out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Centroids kept current over the reading stream, older batches weighing less."""
    out = out_dir or work_dir(spark, "stream-kmeans")
    cs = load_centroids(spark, folder, set_name)
    stream = folder_table_stream(spark, folder, "observations", max_files_per_trigger=max_files_per_trigger)
    run_until_drained(start_kmeans_update_stream(spark, stream, cs, f"{out}/centroids",
                                                 f"{out}/_checkpoint", decay))
    last = committed_rounds(spark, f"{out}/centroids", "version")[-1]
    return (spark.read.parquet(f"{out}/centroids/version={last}")
            .withColumn("batches", F.lit(last).cast("int")))
