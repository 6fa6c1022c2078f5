"""K-means jobs and cluster reports over the point readings.

Every job clusters the usable readings (finite coordinates, once per
``obs_id``) from a named centroid set of ``start_centroids``.  The points stay
distributed; only centroid lists (k rows per step) reach the driver, where
they are checked for size and broadcast into the next step.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.operators.agreement import clustering_agreement
from orrery.operators.exact import exact_means, exact_sums, merge_exact
from orrery.operators.graph import write_bucketed
from orrery.operators.kmeans import (
    KMeansRun,
    StepResult,
    cluster_partials,
    cluster_sums,
    kmeans_run,
    kmeans_step,
    kmeans_until_stable,
    packed_points,
)
from orrery.operators.nearest import (
    MAX_BROADCAST_CENTROIDS,
    CentroidSet,
    assign_nearest,
    distances_to_all,
    nearest_in_sets,
    nearest_struct,
    partials_by_key,
)
from orrery.plans.observations import usable_points
from orrery.session import shuffle_partitions, work_dir
from orrery.sources.sinks import write_table
from orrery.sources.tables import read_table

DEFAULT_SET = "grid_100"
DEFAULT_STEPS = 5


# ---------------------------------------------------------------- inputs

def load_points(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return usable_points(read_table(spark, folder, "observations"), extra)


def start_centroid_table(spark: SparkSession, folder: str) -> DataFrame:
    return (read_table(spark, folder, "start_centroids")
            .select("set_name", F.col("cid").cast("int").alias("cid"), "cx", "cy")
            .dropDuplicates(["set_name", "cid"]))


def load_centroids(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET) -> CentroidSet:
    table = start_centroid_table(spark, folder).where(F.col("set_name") == set_name)
    cs = CentroidSet.from_frame(table)
    if len(cs) == 0:
        raise ValueError(f"centroid set {set_name!r} is empty or missing")
    return cs


def load_all_centroid_sets(spark: SparkSession, folder: str) -> dict[str, CentroidSet]:
    rows = (start_centroid_table(spark, folder)
            .limit(MAX_BROADCAST_CENTROIDS + 1).collect())
    if len(rows) > MAX_BROADCAST_CENTROIDS:
        raise ValueError("centroid sets too large to broadcast")
    sets: dict[str, list] = {}
    for r in rows:
        sets.setdefault(r["set_name"], []).append((r["cid"], r["cx"], r["cy"]))
    return {k: CentroidSet.from_rows(v) for k, v in sorted(sets.items())}


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def centroid_frame(spark: SparkSession, cs: CentroidSet, n: np.ndarray | None = None,
                   step: int | None = None) -> DataFrame:
    rows, cols = [], ["cid int", "cx double", "cy double"]
    if n is not None:
        cols.append("n bigint")
    if step is not None:
        cols.insert(0, "step int")
    for i, (c, x, y) in enumerate(zip(cs.cid, cs.cx, cs.cy)):
        row = [int(c), float(x), float(y)]
        if n is not None:
            row.append(int(n[i]))
        if step is not None:
            row.insert(0, step)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, ", ".join(cols))


def run_history_frame(spark: SparkSession, run: KMeansRun) -> DataFrame:
    rows = []
    for res in run.steps:
        for i, (c, x, y) in enumerate(zip(res.centroids.cid, res.centroids.cx, res.centroids.cy)):
            rows.append((res.step, int(c), float(x), float(y), int(res.n[i])))
    return spark.createDataFrame(rows, "step int, cid int, cx double, cy double, n bigint")


def fixed_run(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
              steps: int = DEFAULT_STEPS, metric: str = "sqrt") -> KMeansRun:
    points = _persisted(load_points(spark, folder))
    try:
        return kmeans_run(points, load_centroids(spark, folder, set_name), steps, metric=metric)
    finally:
        points.unpersist()


def lockstep_runs(points: DataFrame, starts: list[CentroidSet], steps: int) -> list[KMeansRun]:
    """Several k-means runs over the same points, all advanced by one scan per step.

    Tasks add up their own points, so the exchange carries at most ``sum(k)`` rows per task.
    """
    runs = [KMeansRun(s) for s in starts]
    current = list(starts)
    packed = _persisted(packed_points(points))
    try:
        for step in range(1, steps + 1):
            per_run: dict[int, list] = {}
            for r in cluster_sums(packed, current).collect():
                per_run.setdefault(r["run"], []).append((r["cid"], r["sx"] / r["n"], r["sy"] / r["n"], r["n"]))
            for i in range(len(runs)):
                rows = sorted(per_run.get(i, []))
                if not rows:
                    raise ValueError("no points to cluster")
                cs = CentroidSet.from_rows([(c, a, b) for c, a, b, _ in rows])
                runs[i].steps.append(StepResult(step, cs, np.array([m for *_, m in rows], dtype=np.int64)))
                current[i] = cs
    finally:
        packed.unpersist()
    return runs


# ---------------------------------------------------------------- named queries

def assign_nearest_query(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Each usable reading with its nearest centroid of a set and the distance."""
    cs = load_centroids(spark, folder, set_name)
    return assign_nearest(load_points(spark, folder), cs).select("obs_id", "cid", "dist")


def point_centroid_distances(spark: SparkSession, folder: str, set_name: str = "random_40") -> DataFrame:
    """Distance from every usable reading to every centroid of a set.

    The points x k rows are generated next to the points (see
    :func:`distances_to_all`), without any join or exchange.
    """
    cs = load_centroids(spark, folder, set_name)
    return distances_to_all(load_points(spark, folder), cs, ["obs_id"])


def kmeans_step_query(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """One k-means step: each centroid moves to the mean of its nearest readings."""
    return kmeans_step(load_points(spark, folder), load_centroids(spark, folder, set_name))


def kmeans_step_hypot(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """One step with distances by ``hypot``, and how many points the root of squares would assign otherwise."""
    centroids = load_centroids(spark, folder, set_name)
    x, y = F.col("x"), F.col("y")
    assigned = load_points(spark, folder).select(
        "x", "y", nearest_struct(x, y, centroids, metric="hypot").getField("cid").alias("cid"),
        nearest_struct(x, y, centroids).getField("cid").alias("by_squares"))
    return assigned.groupBy("cid").agg(
        (F.sum("x") / F.count("*")).alias("cx"), (F.sum("y") / F.count("*")).alias("cy"), F.count("*").alias("n"),
        F.count_if(F.col("cid") != F.col("by_squares")).alias("differs"))


def cluster_partials_by_source(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Per-station sums and counts per nearest centroid, mergeable into the next centroids."""
    cs = load_centroids(spark, folder, set_name)
    pts = load_points(spark, folder, ("source",)).withColumn(
        "source", F.lower(F.regexp_replace("source", r"^\s+|\s+$", "")))
    assigned = assign_nearest(pts, cs)
    return cluster_partials(assigned, ["source"]).select(
        "source", F.col("cid").cast("int"), "sum_x", "sum_y", "n")


def kmeans_iterate(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                   steps: int = DEFAULT_STEPS) -> DataFrame:
    """A fixed number of k-means steps, no convergence test; centroids left at the end."""
    run = fixed_run(spark, folder, set_name, steps)
    last = run.steps[-1]
    return centroid_frame(spark, last.centroids, last.n)


def kmeans_iterate_hypot(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                         steps: int = DEFAULT_STEPS) -> DataFrame:
    """The fixed-length run with distances computed by ``hypot(dx, dy)``.

    ``hypot`` avoids overflow and rounding in the squares, so on far-apart or
    nearly tied points it can pick a different nearest centroid than the root
    of squares; everything else (ties to the lowest cid, empty clusters
    dropped) is as in :func:`kmeans_iterate`.
    """
    run = fixed_run(spark, folder, set_name, steps, metric="hypot")
    last = run.steps[-1]
    return centroid_frame(spark, last.centroids, last.n)


def kmeans_step_history(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                        steps: int = DEFAULT_STEPS, out_dir: str | None = None) -> DataFrame:
    """Centroids after every step, written as a history table partitioned by step."""
    run = fixed_run(spark, folder, set_name, steps)
    out = out_dir or work_dir(spark, "kmeans-history")
    run_history_frame(spark, run).write.mode("overwrite").partitionBy("step").parquet(out)
    return (spark.read.parquet(out)
            .select(F.col("step").cast("int"), "cid", "cx", "cy", "n"))


def kmeans_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Per centroid set: points, total squared distance, mean distance, centroids used.

    One scan serves every set: each point carries its nearest centroid of each set.
    """
    sets = load_all_centroid_sets(spark, folder)
    names = list(sets)
    near = nearest_in_sets(F.col("x"), F.col("y"), [sets[n] for n in names])
    per = (
        load_points(spark, folder).select(near.alias("near"))
        .select(F.posexplode(F.arrays_zip("near.cids", "near.dists")).alias("i", "z"))
        .select("i", F.col("z.cids").alias("cid"), F.col("z.dists").alias("dist"))
        .groupBy("i", "cid")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("dist") * F.col("dist")).alias("sse"),
             F.sum("dist").alias("sd"))
        .groupBy("i")
        .agg(F.sum("n").alias("points"), F.sum("sse").alias("sse"), F.sum("sd").alias("sd"),
             F.count(F.lit(1)).cast("int").alias("used"))
    )
    name_df = spark.createDataFrame(list(enumerate(names)), "i int, set_name string")
    return (name_df.join(per, "i", "left")
            .select("set_name", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse"),
                    (F.col("sd") / F.col("points")).alias("mean_dist"),
                    F.coalesce("used", F.lit(0)).cast("int").alias("used")))


def kmeans_objective_by_step(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                             steps: int = DEFAULT_STEPS) -> DataFrame:
    """Objective after each step of a fixed run (step 0 is the start), to watch it fall."""
    points = _persisted(load_points(spark, folder))
    try:
        run = kmeans_run(points, load_centroids(spark, folder, set_name), steps)
        sets = run.sets()
        near = nearest_in_sets(F.col("x"), F.col("y"), sets)
        rows = (points.select(near.alias("near"))
                .select(F.posexplode("near.dists").alias("step", "dist"))
                .groupBy("step").agg(F.sum(F.col("dist") * F.col("dist")).alias("sse"))
                .collect())
    finally:
        points.unpersist()
    sse = {r["step"]: r["sse"] for r in rows}
    return spark.createDataFrame(
        [(s, len(cs), float(sse.get(s, 0.0))) for s, cs in enumerate(sets)],
        "step int, clusters int, sse double")


def kmeans_converge(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                    max_steps: int = 100) -> DataFrame:
    """Steps until no reading changes cluster, at most ``max_steps``."""
    run = kmeans_until_stable(load_points(spark, folder), load_centroids(spark, folder, set_name), max_steps)
    last = run.steps[-1]
    return (centroid_frame(spark, last.centroids, last.n)
            .withColumn("steps", F.lit(len(run.steps)).cast("int")))


def cluster_spread(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Count, mean, root-mean-square and largest distance of each cluster's readings."""
    assigned = assign_nearest(load_points(spark, folder), load_centroids(spark, folder, set_name))
    return assigned.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n"), F.avg("dist").alias("mean_dist"),
        F.sqrt(F.avg(F.col("dist") * F.col("dist"))).alias("rms_dist"),
        F.max("dist").alias("max_dist"))


def farthest_points_per_cluster(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                                k: int = 3) -> DataFrame:
    """The k readings farthest from their centroid in each cluster (outlier candidates).

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    exchange, so a huge cluster ships at most k rows per task.
    """
    assigned = assign_nearest(load_points(spark, folder), load_centroids(spark, folder, set_name))
    w = Window.partitionBy("cid").orderBy(F.col("dist").desc(), F.col("obs_id").asc())
    return (assigned.select("obs_id", "cid", "dist")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("cid", "rank", "obs_id", "dist"))


def boundary_points(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                    factor: float = 1.01) -> DataFrame:
    """Readings almost as close to a second centroid as to their own."""
    cs = load_centroids(spark, folder, set_name)
    assigned = assign_nearest(load_points(spark, folder), cs, with_second=True)
    return (assigned.where(F.col("second_dist") <= F.lit(factor) * F.col("dist"))
            .select("obs_id", "cid", "dist", "second_cid", "second_dist"))


def cluster_counts_by_day(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Readings per nearest centroid and UTC measurement day."""
    return assigned_by_day(spark, folder, set_name).groupBy("day", "cid").agg(F.count(F.lit(1)).alias("n"))


def assigned_by_day(spark: SparkSession, folder: str, set_name: str) -> DataFrame:
    """``(day, cid, x, y)`` of every usable reading: its UTC measurement day and nearest centroid."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    assigned = assign_nearest(load_points(spark, folder, ("event_time",)), load_centroids(spark, folder, set_name))
    return assigned.select(day.alias("day"), "cid", "x", "y")


def rolling_cluster_means(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET, days: int = 7) -> DataFrame:
    """The mean position of each cluster's readings over the last ``days`` days, for every day with readings.

    Equal to the last bit in every run: the readings of a day are added up exactly, once, and a
    window adds the sums of its days.
    """
    daily = exact_sums(assigned_by_day(spark, folder, set_name), ["day", "cid"], ["x", "y"])
    path = work_dir(spark, "daily-sums")
    write_table(daily, path)
    daily = spark.read.parquet(path)
    reached = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    windows = (daily.withColumn("ahead", reached).withColumn("day", F.date_add("day", F.col("ahead"))).drop("ahead")
               .join(daily.select("day").distinct(), "day", "left_semi"))
    means = exact_means(merge_exact(windows, ["day", "cid"]), ["day", "cid"])
    axis = {name: F.max(F.when(F.col("name") == name, F.col("mean"))).alias(f"mean_{name}") for name in ("x", "y")}
    return means.groupBy("day", "cid").agg(F.max("n").alias("n"), *axis.values())


def assignment_moves_by_step(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                             steps: int = DEFAULT_STEPS) -> DataFrame:
    """How many readings change cluster at each step of a fixed run."""
    points = _persisted(load_points(spark, folder))
    try:
        run = kmeans_run(points, load_centroids(spark, folder, set_name), steps)
        near = nearest_in_sets(F.col("x"), F.col("y"), run.sets())
        cids = F.col("near.cids")
        moved = F.transform(F.sequence(F.lit(1), F.lit(steps)),
                            lambda s: (F.element_at(cids, s + 1) != F.element_at(cids, s)).cast("int"))
        rows = (points.select(near.alias("near"))
                .select(F.posexplode(F.arrays_zip(F.slice(cids, 2, steps), moved)).alias("i", "z"))
                .groupBy("i", F.col("z.0").alias("cid"))
                .agg(F.sum("z.1").alias("moved"))
                .groupBy("i").agg(F.sum("moved").alias("moved"), F.count(F.lit(1)).alias("clusters"))
                .collect())
    finally:
        points.unpersist()
    got = {r["i"]: r for r in rows}
    return spark.createDataFrame(
        [(s, int(got[s - 1]["moved"]) if s - 1 in got else 0,
          int(got[s - 1]["clusters"]) if s - 1 in got else 0) for s in range(1, steps + 1)],
        "step int, moved bigint, clusters int")


def centroid_drift(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                   steps: int = DEFAULT_STEPS) -> DataFrame:
    """How far each initial centroid moves over a fixed run, and which vanish."""
    run = fixed_run(spark, folder, set_name, steps)
    final = run.final.as_dict()
    last_step = {}
    for res in run.steps:
        for c in res.centroids.cid:
            last_step[int(c)] = res.step
    rows = []
    for c, x0, y0 in zip(run.initial.cid, run.initial.cx, run.initial.cy):
        c = int(c)
        if c in final:
            x, y = final[c]
            shift = float(np.sqrt((x - x0) * (x - x0) + (y - y0) * (y - y0)))
        else:
            x = y = shift = None
        rows.append((c, float(x0), float(y0), x, y, shift, last_step.get(c, 0)))
    return spark.createDataFrame(
        rows, "cid int, cx0 double, cy0 double, cx double, cy double, shift double, last_step int")


def empty_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Initial centroids of any set that no reading is nearest to."""
    sets = load_all_centroid_sets(spark, folder)
    names = list(sets)
    near = nearest_in_sets(F.col("x"), F.col("y"), [sets[n] for n in names])
    used = (load_points(spark, folder).select(near.alias("near"))
            .select(F.posexplode("near.cids").alias("i", "cid"))
            .groupBy("i", "cid").agg(F.count(F.lit(1)).alias("n"))
            .collect())
    used_keys = {(names[r["i"]], r["cid"]) for r in used}
    rows = [(name, int(c), float(x), float(y))
            for name in names for c, x, y in zip(sets[name].cid, sets[name].cx, sets[name].cy)
            if (name, int(c)) not in used_keys]
    return spark.createDataFrame(rows, "set_name string, cid int, cx double, cy double")


def final_assignments(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                      steps: int = DEFAULT_STEPS) -> DataFrame:
    """Membership of every usable reading under the centroids left after a fixed run."""
    run = fixed_run(spark, folder, set_name, steps)
    return assign_nearest(load_points(spark, folder), run.final).select("obs_id", "cid", "dist")


def start_set_agreement(spark: SparkSession, folder: str, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Whether different starts lead to the same clusters: the agreement of the final clusterings of every two start sets.

    Null where there are fewer than two readings to compare.
    """
    sets = load_all_centroid_sets(spark, folder)
    names = spark.createDataFrame(list(enumerate(sets)), "i int, name string")
    points = _persisted(load_points(spark, folder))
    try:
        if len(points.head(2)) == 2:
            finals = [run.final for run in lockstep_runs(points, list(sets.values()), steps)]
            clusters = points.select(nearest_in_sets(F.col("x"), F.col("y"), finals)["cids"].alias("clusters"))
            found = [tuple(row) for row in clustering_agreement(clusters).collect()]
        else:
            found = []
    finally:
        points.unpersist()
    agreement = spark.createDataFrame(found, "a int, b int, agreement double")
    left, right = (names.select(F.col("i").alias(i), F.col("name").alias(name)) for i, name in (("a", "set_a"), ("b", "set_b")))
    return left.join(right, F.col("a") < F.col("b")).join(agreement, ["a", "b"], "left").select("set_a", "set_b", "agreement")


def best_start_set(spark: SparkSession, folder: str, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Run the fixed-length k-means from every start set and compare final objectives."""
    sets = load_all_centroid_sets(spark, folder)
    names = list(sets)
    points = _persisted(load_points(spark, folder))
    try:
        runs = lockstep_runs(points, [sets[n] for n in names], steps)
        finals = [r.final for r in runs]
        near = nearest_in_sets(F.col("x"), F.col("y"), finals)
        rows = (points.select(near.alias("near"))
                .select(F.posexplode("near.dists").alias("i", "dist"))
                .groupBy("i").agg(F.sum(F.col("dist") * F.col("dist")).alias("sse")).collect())
    finally:
        points.unpersist()
    sse = {r["i"]: float(r["sse"]) for r in rows}
    best = min(range(len(names)), key=lambda i: (sse.get(i, 0.0), names[i]))
    return spark.createDataFrame(
        [(names[i], len(finals[i]), sse.get(i, 0.0), i == best) for i in range(len(names))],
        "set_name string, clusters int, sse double, best boolean")


def kmeans_per_source(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                      steps: int = DEFAULT_STEPS, part_points: int = 100_000) -> DataFrame:
    """Separate fixed-length runs for every station, all from the same start.

    All stations advance together.  The points are written once, bucketed by station
    and part, where a station has one part for every ``part_points`` points.  Each step
    joins them to the table of current centroids and writes the next one, so neither
    stations nor centroids pass through the driver.
    """
    start = load_centroids(spark, folder, set_name)
    out = work_dir(spark, "kmeans-per-source")
    name = F.lower(F.regexp_replace("source", r"^\s+|\s+$", ""))
    load_points(spark, folder, ("source",)).select("obs_id", name.alias("source"), "x", "y").write.parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    parts = (F.floor(F.count(F.lit(1)) / part_points) + 1).cast("int")
    points.groupBy("source").agg(parts.alias("parts")).write.parquet(f"{out}/stations")
    stations = spark.read.parquet(f"{out}/stations")
    part = F.pmod(F.xxhash64("obs_id"), "parts").cast("int").alias("part")
    dealt = write_bucketed(points.join(stations, "source").select("source", part, "x", "y"), f"{out}/dealt",
                           ["source", "part"], shuffle_partitions(spark))
    first = F.array(*(F.struct(F.lit(int(c)).alias("cid"), F.lit(float(x)).alias("cx"), F.lit(float(y)).alias("cy"))
                      for c, x, y in zip(start.cid, start.cx, start.cy)))
    centroids = stations.select("source", F.inline(first))
    for step in range(1, steps + 1):
        every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        current = centroids.join(stations, "source").select("source", every_part, "cid", "cx", "cy")
        (partials_by_key(dealt, current, "source", "part").groupBy("source", "cid")
         .agg((F.sum("sx") / F.sum("n")).alias("cx"), (F.sum("sy") / F.sum("n")).alias("cy"), F.sum("n").alias("n"))
         .write.parquet(f"{out}/step={step}"))
        centroids = spark.read.parquet(f"{out}/step={step}")
    return centroids


def approx_distance_quantiles(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distance per cluster.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    rank error is at most 1/accuracy of the cluster size.
    """
    assigned = assign_nearest(load_points(spark, folder), load_centroids(spark, folder, set_name))
    q = F.percentile_approx("dist", [0.5, 0.9, 0.99], accuracy)
    return (assigned.groupBy("cid").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("cid", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def approx_distinct_positions(spark: SparkSession, folder: str, set_name: str = DEFAULT_SET,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (x, y) positions per cluster (HyperLogLog++), capped at n."""
    assigned = assign_nearest(load_points(spark, folder), load_centroids(spark, folder, set_name))
    pos = F.struct((F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y"))
    return (assigned.groupBy("cid")
            .agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(pos, rsd).alias("est"))
            .select("cid", "n", F.least("est", "n").alias("positions")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Usable readings once per obs_id and the grid_100 centroids, shared by the statements below.
_POINTS_CTE = r"""
points AS (
  SELECT obs_id, x, y, event_time, source FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time) AS rn
    FROM observations WHERE isfinite(x) AND isfinite(y)) WHERE rn = 1),
cents AS (SELECT DISTINCT CAST(cid AS INTEGER) AS cid, cx, cy FROM start_centroids WHERE set_name = 'grid_100'),
ranked AS (
  SELECT p.*, c.cid, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS dist,
         row_number() OVER (PARTITION BY p.obs_id
                            ORDER BY sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cid) AS rk
  FROM points p CROSS JOIN cents c),
near AS (SELECT * FROM ranked WHERE rk = 1)
"""

ASSIGN_NEAREST_SQL = "WITH " + _POINTS_CTE + "SELECT obs_id, cid, dist FROM near"

KMEANS_STEP_SQL = "WITH " + _POINTS_CTE + """
SELECT cid, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy, CAST(count(*) AS BIGINT) AS n FROM near GROUP BY cid
"""

CLUSTER_PARTIALS_BY_SOURCE_SQL = "WITH " + _POINTS_CTE + r"""
SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, cid, sum(x) AS sum_x, sum(y) AS sum_y,
       CAST(count(*) AS BIGINT) AS n
FROM near GROUP BY 1, 2
"""

CLUSTER_SPREAD_SQL = "WITH " + _POINTS_CTE + """
SELECT cid, CAST(count(*) AS BIGINT) AS n, avg(dist) AS mean_dist, sqrt(avg(dist * dist)) AS rms_dist,
       max(dist) AS max_dist
FROM near GROUP BY cid
"""

FARTHEST_POINTS_PER_CLUSTER_SQL = "WITH " + _POINTS_CTE + """
SELECT cid, CAST(rank AS INTEGER) AS rank, obs_id, dist FROM (
  SELECT cid, obs_id, dist, row_number() OVER (PARTITION BY cid ORDER BY dist DESC, obs_id) AS rank FROM near)
WHERE rank <= 3
"""

BOUNDARY_POINTS_SQL = "WITH " + _POINTS_CTE + """
SELECT a.obs_id, a.cid, a.dist, b.cid AS second_cid, b.dist AS second_dist
FROM ranked a JOIN ranked b ON a.obs_id = b.obs_id AND a.rk = 1 AND b.rk = 2
WHERE b.dist <= 1.01 * a.dist
"""

CLUSTER_COUNTS_BY_DAY_SQL = "WITH " + _POINTS_CTE + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, cid, CAST(count(*) AS BIGINT) AS n FROM near GROUP BY 1, 2
"""

POINT_CENTROID_DISTANCES_SQL = r"""
WITH points AS (
  SELECT obs_id, x, y FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time) AS rn
    FROM observations WHERE isfinite(x) AND isfinite(y)) WHERE rn = 1),
cents AS (SELECT DISTINCT CAST(cid AS INTEGER) AS cid, cx, cy FROM start_centroids WHERE set_name = 'random_40')
SELECT p.obs_id, c.cid, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS dist
FROM points p CROSS JOIN cents c
"""

# Nearest centroid of every start set per reading: the base of the per-set reports.
_ALL_SETS_CTE = r"""
points AS (
  SELECT obs_id, x, y FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time) AS rn
    FROM observations WHERE isfinite(x) AND isfinite(y)) WHERE rn = 1),
cents AS (SELECT DISTINCT set_name, CAST(cid AS INTEGER) AS cid, cx, cy FROM start_centroids),
ranked AS (
  SELECT c.set_name, p.obs_id, c.cid, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS dist,
         row_number() OVER (PARTITION BY c.set_name, p.obs_id
                            ORDER BY sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cid) AS rk
  FROM points p CROSS JOIN cents c),
near AS (SELECT * FROM ranked WHERE rk = 1)
"""

KMEANS_OBJECTIVE_SQL = "WITH " + _ALL_SETS_CTE + """
SELECT set_name, CAST(count(*) AS BIGINT) AS points, sum(dist * dist) AS sse, avg(dist) AS mean_dist,
       CAST(count(DISTINCT cid) AS INTEGER) AS used
FROM near GROUP BY set_name
"""

EMPTY_CLUSTERS_SQL = "WITH " + _ALL_SETS_CTE + """
SELECT c.set_name, c.cid, c.cx, c.cy FROM cents c
WHERE NOT EXISTS (SELECT 1 FROM near n WHERE n.set_name = c.set_name AND n.cid = c.cid)
"""


def _unrolled_kmeans_sql(steps: int, set_name: str) -> str:
    """Fixed-length k-means as one statement: one assignment and one mean per step."""
    parts = [r"""
points AS (
  SELECT obs_id, x, y FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time) AS rn
    FROM observations WHERE isfinite(x) AND isfinite(y)) WHERE rn = 1)""",
             f"""
c0 AS MATERIALIZED (SELECT DISTINCT CAST(cid AS INTEGER) AS cid, cx, cy, CAST(0 AS BIGINT) AS n
                    FROM start_centroids WHERE set_name = '{set_name}')"""]
    for s in range(1, steps + 1):
        parts.append(f"""
a{s} AS MATERIALIZED (
  SELECT p.x, p.y, c.cid, row_number() OVER (PARTITION BY p.obs_id
      ORDER BY sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cid) AS rk
  FROM points p CROSS JOIN c{s - 1} c),
c{s} AS MATERIALIZED (
  SELECT cid, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy, CAST(count(*) AS BIGINT) AS n
  FROM a{s} WHERE rk = 1 GROUP BY cid)""")
    return "WITH" + ",".join(parts) + f"\nSELECT cid, cx, cy, n FROM c{steps}\n"


KMEANS_ITERATE_SQL = _unrolled_kmeans_sql(DEFAULT_STEPS, DEFAULT_SET)
