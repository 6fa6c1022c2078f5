"""Lloyd k-means from caller-supplied centroids.

Rules shared by every k-means job in the library:

* a point joins the centroid at least Euclidean distance, ties to the lowest cid;
* a centroid moves to the mean of its points (sum / count);
* a centroid that receives no point drops out for good, so k can shrink;
* there is no random start and no convergence test unless asked for.

The plan of one step is: narrow nearest-centroid projection (Arrow UDF over a
broadcast centroid list), partial aggregation per task, an exchange of at
most ``k`` rows per task, final aggregation.  Only the k new centroids reach
the driver, where they become the broadcast of the next step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.operators.nearest import CentroidSet, assign_nearest, nearest_search


def cluster_partials(assigned: DataFrame, by: tuple[str, ...] | list[str] = (),
                     x: str = "x", y: str = "y") -> DataFrame:
    """Mergeable statistics per cluster: ``(*by, cid, sum_x, sum_y, n)``."""
    return assigned.groupBy(*by, "cid").agg(
        F.sum(x).alias("sum_x"), F.sum(y).alias("sum_y"), F.count(F.lit(1)).alias("n"))


def merge_partials(partials: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Add sums and counts, then divide: a weighted mean, never a mean of means."""
    return (
        partials.groupBy(*by, "cid")
        .agg(F.sum("sum_x").alias("sum_x"), F.sum("sum_y").alias("sum_y"), F.sum("n").alias("n"))
        .select(*by, "cid", (F.col("sum_x") / F.col("n")).alias("cx"),
                (F.col("sum_y") / F.col("n")).alias("cy"), F.col("n").cast("bigint").alias("n"))
    )


def cluster_means(assigned: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """New centroid per non-empty cluster: ``(cid, cx, cy, n)``."""
    return merge_partials(cluster_partials(assigned, (), x, y))


def kmeans_step(points: DataFrame, centroids: CentroidSet, x: str = "x", y: str = "y",
                metric: str = "sqrt") -> DataFrame:
    """One Lloyd step as a DataFrame ``(cid int, cx, cy, n bigint)``."""
    assigned = assign_nearest(points.select(x, y), centroids, x, y, metric=metric)
    return cluster_means(assigned, x, y).select(
        F.col("cid").cast("int"), "cx", "cy", "n")


def kmeans_step_combined(points: DataFrame, centroids: CentroidSet, by: list[str],
                         x: str = "x", y: str = "y", metric: str = "sqrt") -> tuple[DataFrame, DataFrame]:
    """The same step through per-batch partial sums.

    Returns ``(partials, centroids)``: partials per ``by`` group and cluster, and
    the centroids merged from them, equal to :func:`kmeans_step`.
    """
    assigned = assign_nearest(points.select(*by, x, y), centroids, x, y, metric=metric)
    partials = cluster_partials(assigned, by, x, y).select(
        *by, F.col("cid").cast("int"), "sum_x", "sum_y", "n")
    return partials, merge_partials(partials).select(F.col("cid").cast("int"), "cx", "cy", "n")


@dataclass
class StepResult:
    """Centroids after one step, with the number of points each received."""

    step: int
    centroids: CentroidSet
    n: np.ndarray
    moved: int | None = None


@dataclass
class KMeansRun:
    initial: CentroidSet
    steps: list[StepResult] = field(default_factory=list)

    @property
    def final(self) -> CentroidSet:
        return self.steps[-1].centroids if self.steps else self.initial

    def sets(self) -> list[CentroidSet]:
        """Centroids at step 0 (the start) and after every step."""
        return [self.initial] + [s.centroids for s in self.steps]


def _collect_step(df: DataFrame, step: int) -> StepResult:
    rows = sorted(df.collect(), key=lambda r: r["cid"])
    if not rows:
        raise ValueError("no points to cluster")
    cs = CentroidSet.from_rows([(r["cid"], r["cx"], r["cy"]) for r in rows])
    return StepResult(step, cs, np.array([r["n"] for r in rows], dtype=np.int64))


def kmeans_run(points: DataFrame, start: CentroidSet, steps: int, x: str = "x", y: str = "y",
               metric: str = "sqrt", first_step: int = 1, on_step=None) -> KMeansRun:
    """Run exactly ``steps`` Lloyd steps from ``start``.

    ``points`` should be persisted by the caller: it is scanned once per step.
    ``on_step(result)`` is called after every step (used to save progress).
    """
    run = KMeansRun(start)
    current = start
    for s in range(first_step, first_step + steps):
        res = _collect_step(kmeans_step(points, current, x, y, metric), s)
        run.steps.append(res)
        if on_step is not None:
            on_step(res)
        current = res.centroids
    return run


def packed_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """``(xs, ys)``: thousands of finite points a row, as the bytes of their coordinates.

    Steps over packed points spend their time on the points, not on handing over rows.  They lie
    in one partition per core, because each task of a step has a cost of its own.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xv, yv = (column.fill_null(np.nan).to_numpy(zero_copy_only=False) for column in batch.columns)
            usable = np.isfinite(xv) & np.isfinite(yv)
            if usable.any():
                yield pa.record_batch({"xs": [xv[usable].tobytes()], "ys": [yv[usable].tobytes()]})

    columns = (F.col(name).cast("double").alias(alias) for name, alias in ((x, "x"), (y, "y")))
    return (points.select(*columns).mapInArrow(pack, "xs binary, ys binary")
            .repartition(points.sparkSession.sparkContext.defaultParallelism))


def cluster_sums(packed: DataFrame, sets: list[CentroidSet], searches: list | None = None,
                 before: tuple | None = None) -> DataFrame:
    """``(run, cid, sx, sy, n, sse, moved)``: the points of each cluster added up, for several centroid sets in one scan.

    ``packed`` comes from :func:`packed_points`, ``run`` is the place in ``sets``, ``sse`` the sum of
    squared distances.  A task adds up its own points and hands on one row per cluster.  ``searches``
    are the sets' :func:`nearest_search`, if at hand.  ``moved`` counts points that are in another
    cluster under ``before``, a centroid set and its search.
    """
    finders = list(zip([s.cid for s in sets], searches or [nearest_search(s) for s in sets]))
    old_cid, old_search = (before[0].cid, before[1]) if before else (None, None)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((5, len(cid))) for cid, _ in finders]
        for batch in batches:
            for xs, ys in zip(batch["xs"], batch["ys"]):
                x, y = np.frombuffer(xs.as_buffer()), np.frombuffer(ys.as_buffer())
                old = old_cid[old_search(x, y)[0]] if old_search else None
                for (cid, search), total in zip(finders, totals):
                    at, distance = search(x, y)
                    for row, weights in enumerate((x, y, None, distance * distance)):
                        total[row] += np.bincount(at, weights, len(cid))
                    if old is not None:
                        total[4] += np.bincount(at, cid[at] != old, len(cid))
        for run, ((cid, _), total) in enumerate(zip(finders, totals)):
            used = total[2] > 0
            sx, sy, n, sse, moved = total[:, used]
            yield pa.record_batch({"run": np.full(len(n), run, np.int32), "cid": cid[used], "sx": sx, "sy": sy,
                                   "n": n.astype(np.int64), "sse": sse, "moved": moved.astype(np.int64)})

    parts = packed.mapInArrow(add_up, "run int, cid int, sx double, sy double, n long, sse double, moved long")
    return parts.groupBy("run", "cid").agg(*(F.sum(name).alias(name) for name in ("sx", "sy", "n", "sse", "moved")))


def kmeans_until_stable(points: DataFrame, start: CentroidSet, max_steps: int,
                        x: str = "x", y: str = "y", metric: str = "sqrt") -> KMeansRun:
    """Run steps until one assigns every point as the step before did, at most ``max_steps``.

    Each step assigns points under the current centroids and, in the same pass,
    under the previous ones, counting points whose cluster changed; there is no
    second scan to compare assignments.
    """
    run = KMeansRun(start)
    previous: tuple | None = None
    current = start
    packed = packed_points(points, x, y).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for s in range(1, max_steps + 1):
            search = nearest_search(current, metric)
            rows = sorted(cluster_sums(packed, [current], [search], previous).collect(), key=lambda r: r["cid"])
            if not rows:
                raise ValueError("no points to cluster")
            cs = CentroidSet.from_rows([(r["cid"], r["sx"] / r["n"], r["sy"] / r["n"]) for r in rows])
            n_moved = int(sum(r["moved"] for r in rows))
            run.steps.append(StepResult(s, cs, np.array([r["n"] for r in rows], dtype=np.int64),
                                        None if previous is None else n_moved))
            if previous is not None and n_moved == 0:
                break
            previous, current = (current, search), cs
    finally:
        packed.unpersist()
    return run
