"""End-to-end jobs over raw files: parse, cluster or partition, write results.

These are the batch programs a team runs on landed files:

* k-means from a raw centroid file over raw point lines, one step or a fixed
  number of steps, optionally keeping per-file partial sums so new files can
  be folded in later, and restartable from the last completed step;
* graph partition from raw adjacency lines, seeded with the first vertices of
  every file, by breadth-first growth (8 rounds, smallest seed) or
  largest-label propagation (6 rounds), restartable from the last complete
  round snapshot.

Every job quarantines rejected lines with file name and line number, and
writes its outputs under ``out_dir`` (by default a new folder under the
session's checkpoint folder).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.text import paren_pair, paren_size, plain_pair, tab_size
from orrery.operators.graph import SplitEdges, cluster_sizes, edge_listings, grow_labels, random_vertices, split_edges, write_bucketed
from orrery.operators.kmeans import kmeans_run, kmeans_step, kmeans_step_combined, merge_partials
from orrery.operators.nearest import CentroidSet
from orrery.plans.clustering import centroid_frame
from orrery.session import shuffle_partitions, work_dir
from orrery.sources.lines import (
    ACCEPTED,
    BLANK,
    REJECTED,
    centroid_lists,
    classify_graph_lines,
    classify_point_lines,
    first_lines,
)
from orrery.sources.sinks import committed_rounds, is_committed, numbered, write_lines, write_table
from orrery.sources.tables import read_table
from orrery.sources.textfiles import read_text_lines

DEFAULT_FILE_SET = "lattice_64"


# ---------------------------------------------------------------- k-means jobs

def _persisted_job_points(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Accepted points of the raw lines, persisted; the quarantine comes from the same pass.

    The non-blank lines are classified once and persisted (the text is kept for
    rejected lines only), so the raw lines are scanned a single time for both
    the quarantine and every step.  Returns ``(persisted, points)``; the caller
    unpersists the first.
    """
    classified = (classify_point_lines(lines)
                  .where(F.col("kind") != BLANK)
                  .select("file_name", "line_no", "kind", "x", "y", "reason",
                          F.when(F.col("kind") == REJECTED, F.col("line")).alias("line"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    write_table(classified.where(F.col("kind") == REJECTED).select("file_name", "line_no", "line", "reason"),
                f"{out}/rejects")
    return classified, classified.where(F.col("kind") == ACCEPTED).select("file_name", "line_no", "x", "y")


def _set_lines(spark: SparkSession, folder: str, set_name: str) -> DataFrame:
    return read_table(spark, folder, "centroid_lines").where(F.col("set_name") == set_name)


def _file_centroids(lines: DataFrame) -> CentroidSet:
    cs = CentroidSet.from_frame(centroid_lists(lines))
    if len(cs) == 0:
        raise ValueError("the centroid file has no centroids")
    return cs


def _write_plain_by_previous(spark: SparkSession, new: DataFrame, previous: CentroidSet, path: str) -> None:
    prev = centroid_frame(spark, previous).select("cid", F.col("cx").alias("px"), F.col("cy").alias("py"))
    joined = new.join(F.broadcast(prev), "cid")
    write_lines(joined, plain_pair(F.col("cx"), F.col("cy")), path, order=["px", "py", "cid"])


def kmeans_step_job(spark: SparkSession, folder: str, set_name: str = DEFAULT_FILE_SET,
                    out_dir: str | None = None) -> DataFrame:
    """One k-means step from a raw centroid file over raw point lines.

    Writes the quarantine of rejected point lines and the new centroids as
    ``x,y`` lines ordered by the previous centroid's x, then y.
    """
    out = out_dir or work_dir(spark, "kmeans-step-job")
    start = _file_centroids(_set_lines(spark, folder, set_name))
    cached, points = _persisted_job_points(read_table(spark, folder, "point_lines"), out)
    write_table(kmeans_step(points, start), f"{out}/centroids")
    cached.unpersist()
    result = spark.read.parquet(f"{out}/centroids")
    _write_plain_by_previous(spark, result, start, f"{out}/centroids.txt")
    return result


def kmeans_step_combined_job(spark: SparkSession, folder: str, set_name: str = DEFAULT_FILE_SET,
                             out_dir: str | None = None) -> DataFrame:
    """The one-step job through per-file partial sums kept as a side table.

    The side table ``(file_name, cid, sum_x, sum_y, n)`` lets later files be
    folded in without rereading earlier ones (:func:`fold_in_partials`).
    """
    out = out_dir or work_dir(spark, "kmeans-combined-job")
    start = _file_centroids(_set_lines(spark, folder, set_name))
    cached, points = _persisted_job_points(read_table(spark, folder, "point_lines"), out)
    partials, _ = kmeans_step_combined(points, start, ["file_name"])
    write_table(partials, f"{out}/partials")
    cached.unpersist()
    result = merge_partials(spark.read.parquet(f"{out}/partials")).select(
        F.col("cid").cast("int"), "cx", "cy", "n")
    _write_plain_by_previous(spark, result, start, f"{out}/centroids.txt")
    return result


def fold_in_partials(partial_tables: list[DataFrame]) -> DataFrame:
    """Merge several per-file partial tables into centroids (weighted means)."""
    allp = partial_tables[0]
    for p in partial_tables[1:]:
        allp = allp.unionByName(p)
    return merge_partials(allp).select(F.col("cid").cast("int"), "cx", "cy", "n")


def kmeans_iterate_job(spark: SparkSession, folder: str, set_name: str = DEFAULT_FILE_SET,
                       steps: int = 5, out_dir: str | None = None) -> DataFrame:
    """Five k-means steps from a raw centroid file; final centroids written as ``(x,y)`` lines."""
    return kmeans_iterate_resumable(spark, folder, set_name, steps, out_dir or work_dir(spark, "kmeans-job"))


def kmeans_iterate_resumable(spark: SparkSession, folder: str, set_name: str = DEFAULT_FILE_SET,
                             steps: int = 5, out_dir: str | None = None,
                             max_new_steps: int | None = None) -> DataFrame:
    """The fixed-length run over the line tables of a folder; see :func:`kmeans_on_lines`."""
    return kmeans_on_lines(read_table(spark, folder, "point_lines"), _set_lines(spark, folder, set_name),
                           out_dir or work_dir(spark, "kmeans-resumable"), steps, max_new_steps)


def kmeans_text_files(spark: SparkSession, points_path: str, centroids_path: str, out_dir: str | None = None,
                      steps: int = 5) -> DataFrame:
    """The fixed-length run over text files: a folder of ``x,y`` files and one centroid file."""
    starts = read_text_lines(spark, centroids_path).withColumnRenamed("file_name", "set_name")
    return kmeans_on_lines(read_text_lines(spark, points_path), starts, out_dir or work_dir(spark, "kmeans-files"), steps)


def kmeans_on_lines(point_lines: DataFrame, centroid_lines: DataFrame, out: str, steps: int = 5,
                    max_new_steps: int | None = None) -> DataFrame:
    """Fixed-length k-means that saves the centroids after every step and can resume.

    Step s is saved as ``{out}/steps/step=s`` (``step, cid, cx, cy, n``).  On
    start the job continues after the highest *committed* step folder; a
    folder left half-written by a stop has no commit marker and is redone.
    ``max_new_steps`` stops the job early (as an interruption would).
    Returns the centroids after the last completed step.
    """
    spark = point_lines.sparkSession
    steps_dir = f"{out}/steps"
    done = [s for s in committed_rounds(spark, steps_dir, "step") if s <= steps]
    last = max(done) if done else 0
    if last > 0:
        rows = sorted(spark.read.parquet(f"{steps_dir}/step={last}").collect(), key=lambda r: r["cid"])
        current = CentroidSet.from_rows([(r["cid"], r["cx"], r["cy"]) for r in rows])
    else:
        current = _file_centroids(centroid_lines)
    todo = steps - last if max_new_steps is None else min(steps - last, max_new_steps)
    if todo > 0:
        cached, points = _persisted_job_points(point_lines, out)

        def save(res):
            (centroid_frame(spark, res.centroids, res.n).withColumn("step", F.lit(res.step))
             .select("step", "cid", "cx", "cy", "n").coalesce(1)
             .write.mode("overwrite").parquet(f"{steps_dir}/step={res.step}"))

        try:
            kmeans_run(points, current, todo, first_step=last + 1, on_step=save)
        finally:
            cached.unpersist()
    final_step = last + max(todo, 0)
    result = (spark.read.parquet(f"{steps_dir}/step={final_step}")
              .select(F.col("cid").cast("int"), "cx", "cy", F.col("n").cast("bigint")))
    if final_step == steps:
        write_lines(result, paren_pair(F.col("cx"), F.col("cy")), f"{out}/centroids.txt")
    return result


def kmeans_iterate_resume(spark: SparkSession, folder: str, set_name: str = DEFAULT_FILE_SET,
                          steps: int = 5, stop_after: int = 2, out_dir: str | None = None) -> DataFrame:
    """Run the five-step job, stop it after ``stop_after`` steps, then restart it to the end."""
    out = out_dir or work_dir(spark, "kmeans-resume")
    kmeans_iterate_resumable(spark, folder, set_name, steps, out, max_new_steps=stop_after)
    return kmeans_iterate_resumable(spark, folder, set_name, steps, out)


# ---------------------------------------------------------------- graph jobs

class LineGraph:
    """A graph read from raw adjacency lines: vertex lists merged per id, edges materialised.

    With ``resume``, tables that an earlier run of the job completed under ``out`` are
    read again instead of written, so saved rounds stay readable during a restart.
    """

    def __init__(self, lines: DataFrame, out: str, resume: bool = False):
        self.spark = spark = lines.sparkSession

        def missing(name: str) -> bool:
            return not (resume and is_committed(spark, f"{out}/{name}"))

        if missing("rejects") or missing("accepted"):
            parsed = (classify_graph_lines(lines).where(F.col("kind") != BLANK)
                      .withColumn("line", F.when(F.col("kind") == REJECTED, F.col("line")))
                      .persist(StorageLevel.MEMORY_AND_DISK))
            write_table(parsed.where(F.col("kind") == REJECTED).select("file_name", "line_no", "line"), f"{out}/rejects")
            write_table(parsed.where(F.col("kind") == ACCEPTED).select("file_name", "line_no", "vertex_id", "targets"),
                        f"{out}/accepted")
            parsed.unpersist()
        self.accepted = spark.read.parquet(f"{out}/accepted")
        if missing("edges"):
            write_table(edge_listings(self.accepted).distinct(), f"{out}/edges")
        self.edges = spark.read.parquet(f"{out}/edges")
        if missing("vertices"):
            lists = (self.edges.groupBy(F.col("src").alias("vertex_id"))
                     .agg(F.array_sort(F.collect_list("dst")).alias("neighbours")))
            vertices = (self.accepted.select("vertex_id").distinct()
                        .join(lists, "vertex_id", "left")
                        .select("vertex_id", F.coalesce("neighbours", F.array().cast("array<bigint>"))
                                .alias("neighbours")))
            # bucketed like the labelled rounds, so every round's snapshot join is shuffle-free
            self.vertices = write_bucketed(vertices, f"{out}/vertices", ["vertex_id"], shuffle_partitions(spark))
        else:
            self.vertices = spark.read.parquet(f"{out}/vertices")

    def split(self) -> SplitEdges:
        return split_edges(self.edges, work_dir(self.spark, "edges"))

    def seeds(self, per_file: int) -> DataFrame:
        return first_lines(self.accepted, per_file).select("vertex_id").distinct()


STATE_ROWS = "vertex_id bigint, label bigint, depth int"


def round_state(spark: SparkSession, out: str, r: int, vertices: DataFrame | None = None) -> DataFrame:
    """The saved vertex state after round ``r``: ``(vertex_id, neighbours, label, depth)``.

    Every declared vertex and every reached undeclared one appears once;
    unreached vertices have label -1 and no depth.  The neighbour lists are
    stored once (``{out}/vertices``) and each round folder holds only the
    vertices first labelled in that round, so the state after round r is the
    vertex table joined with rounds 0..r.
    """
    lab = spark.read.schema(STATE_ROWS).parquet(*[f"{out}/state/round={d}" for d in range(r + 1)])
    verts = vertices if vertices is not None else spark.read.parquet(f"{out}/vertices")
    return (verts.join(lab, "vertex_id", "full_outer")
            .select("vertex_id", F.coalesce("neighbours", F.array().cast("array<bigint>")).alias("neighbours"),
                    F.coalesce("label", F.lit(-1)).cast("bigint").alias("label"),
                    F.col("depth").cast("int").alias("depth")))


def _complete_rounds(spark: SparkSession, state_dir: str, rounds: int) -> list[int]:
    """Rounds 0..r whose folders are all committed, for the largest such r."""
    committed = set(committed_rounds(spark, state_dir, "round"))
    done = []
    while len(done) <= rounds and len(done) in committed:
        done.append(len(done))
    return done


def bfs_partition_resumable(spark: SparkSession, folder: str, rounds: int = 8, seeds_per_file: int = 10,
                            out_dir: str | None = None, max_new_rounds: int | None = None) -> DataFrame:
    """The breadth-first partition of a folder's line table; see :func:`bfs_on_lines`."""
    return bfs_on_lines(read_table(spark, folder, "graph_lines"), out_dir or work_dir(spark, "bfs-job"),
                        rounds, seeds_per_file, max_new_rounds)


def bfs_text_files(spark: SparkSession, path: str, out_dir: str | None = None, rounds: int = 8,
                   seeds_per_file: int = 10) -> DataFrame:
    """Adjacency text files to the numbered text lines ``label<TAB>size`` of their breadth-first clusters."""
    out = out_dir or work_dir(spark, "bfs-files")
    sizes = bfs_on_lines(read_text_lines(spark, path), out, rounds, seeds_per_file)
    return (numbered(sizes, "label", "line_no", f"{out}/numbered")
            .select("line_no", tab_size(F.col("label"), F.col("size")).alias("line")))


def bfs_on_lines(lines: DataFrame, out: str, rounds: int = 8, seeds_per_file: int = 10,
                 max_new_rounds: int | None = None,
                 choose: Callable[[LineGraph], DataFrame] | None = None) -> DataFrame:
    """Breadth-first partition of raw adjacency files with one committed snapshot per round.

    The vertex state after round r (round 0: seeds only) is saved as the
    committed folder ``{out}/state/round=r`` of the vertices first labelled in
    that round, next to the neighbour lists in ``{out}/vertices``; read it
    with :func:`round_state`.  On start the job resumes after the highest
    round whose folders 0..r are all committed; a half-written one is redone.
    ``choose`` picks other seeds than the first vertices of every file.
    Returns the cluster sizes once all rounds are done (written as
    ``label<TAB>size`` lines ordered by label).
    """
    spark = lines.sparkSession
    state_dir = f"{out}/state"
    g = LineGraph(lines, out, resume=True)
    done = _complete_rounds(spark, state_dir, rounds)
    stop_at = None if max_new_rounds is None else (max(done) if done else -1) + max_new_rounds

    class Stop(Exception):
        pass

    def save(r, labelled):
        if done and r <= max(done):
            return
        (labelled.where(F.col("depth") == r)
         .select("vertex_id", F.col("label").cast("bigint"), F.col("depth").cast("int"))
         .write.mode("overwrite").parquet(f"{state_dir}/round={r}"))
        if stop_at is not None and r >= stop_at:
            raise Stop()

    try:
        if done:
            last = max(done)
            snap = spark.read.schema(STATE_ROWS).parquet(*[f"{state_dir}/round={d}" for d in done])
            grow_labels(spark, g.split(), None, rounds, "min", f"{out}/grow-{last}",
                        initial=snap, start_round=last + 1, on_round=save)
        else:
            seeds = (choose(g) if choose else g.seeds(seeds_per_file)).where(F.col("vertex_id") > 0)
            grow_labels(spark, g.split(), seeds, rounds, "min", f"{out}/grow", on_round=save)
    except Stop:
        return spark.createDataFrame([], "label bigint, size bigint")
    sizes = cluster_sizes(round_state(spark, out, rounds, g.vertices))
    write_table(sizes, f"{out}/sizes")
    result = spark.read.parquet(f"{out}/sizes")
    write_lines(result, tab_size(F.col("label"), F.col("size")), f"{out}/sizes.txt", order=["label"])
    return result


def bfs_partition_job(spark: SparkSession, folder: str, rounds: int = 8, seeds_per_file: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """Raw adjacency lines to breadth-first cluster sizes (first ten vertices of each file seed)."""
    return bfs_partition_resumable(spark, folder, rounds, seeds_per_file, out_dir)


def bfs_partition_resume(spark: SparkSession, folder: str, rounds: int = 8, seeds_per_file: int = 10,
                         stop_after: int = 3, out_dir: str | None = None) -> DataFrame:
    """Run the partition job, stop it after ``stop_after`` round snapshots, restart it to the end."""
    out = out_dir or work_dir(spark, "bfs-resume")
    bfs_partition_resumable(spark, folder, rounds, seeds_per_file, out, max_new_rounds=stop_after)
    return bfs_partition_resumable(spark, folder, rounds, seeds_per_file, out)


def random_seed_partition_job(spark: SparkSession, folder: str, k: int = 10, seed: int = 0, rounds: int = 8,
                              out_dir: str | None = None) -> DataFrame:
    """Raw adjacency lines to the breadth-first partition from ``k`` randomly drawn vertices.

    Returns every declared or reached vertex with its label and depth.  The sizes and the
    quarantine are written as by :func:`bfs_on_lines`.
    """
    out = out_dir or work_dir(spark, "random-seeds")
    bfs_on_lines(read_table(spark, folder, "graph_lines"), out, rounds,
                 choose=lambda g: random_vertices(g.vertices, k, seed))
    return round_state(spark, out, rounds).select("vertex_id", "label", "depth")


def label_partition_job(spark: SparkSession, folder: str, rounds: int = 6, seeds_per_file: int = 5,
                        out_dir: str | None = None) -> DataFrame:
    """The largest-label partition of a folder's line table; see :func:`labels_on_lines`."""
    return labels_on_lines(read_table(spark, folder, "graph_lines"), out_dir or work_dir(spark, "label-job"),
                           rounds, seeds_per_file)


def _labels_of(g: LineGraph, out: str, rounds: int, seeds_per_file: int) -> DataFrame:
    """``(vertex_id, label)`` of every declared vertex under largest-label growth, -1 where nothing arrives."""
    declared = g.vertices.select("vertex_id")
    growth = grow_labels(g.spark, g.split(), g.seeds(seeds_per_file), rounds, "max", f"{out}/grow",
                         allowed=declared)
    return (declared.join(growth.labelled.select("vertex_id", "label"), "vertex_id", "left")
            .select("vertex_id", F.coalesce("label", F.lit(-1)).cast("bigint").alias("label")))


def labels_on_lines(lines: DataFrame, out: str, rounds: int = 6, seeds_per_file: int = 5) -> DataFrame:
    """Raw adjacency lines to largest-label cluster sizes (first five vertices of each file seed).

    Neighbours that no line declares take no part.  Sizes are written as
    ``(label,size)`` lines.
    """
    spark = lines.sparkSession
    state = _labels_of(LineGraph(lines, out), out, rounds, seeds_per_file)
    write_table(cluster_sizes(state), f"{out}/sizes")
    result = spark.read.parquet(f"{out}/sizes")
    write_lines(result, paren_size(F.col("label"), F.col("size")), f"{out}/sizes.txt")
    return result


def split_graph_files(spark: SparkSession, path: str, out_dir: str | None = None, rounds: int = 6, seeds_per_file: int = 5,
                      file_vertices: int = 1_000_000) -> DataFrame:
    """Split the graph of adjacency text files into one folder of such files for each cluster.

    Clusters are those of :func:`labels_on_lines`.  ``{out}/clusters/label=L`` holds a line
    ``id,n1,n2,...`` for each vertex with label L, with its neighbours in the same cluster; a
    cluster is dealt to one task for about every ``file_vertices`` vertices, and no file has more lines.
    Returns for every declared vertex its ``label`` and its neighbours ``inside`` and ``outside`` the cluster.
    """
    out = out_dir or work_dir(spark, "split-graph")
    g = LineGraph(read_text_lines(spark, path), out)
    write_table(_labels_of(g, out, rounds, seeds_per_file), f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    ends = (g.edges.join(labels.select(F.col("vertex_id").alias("dst"), F.col("label").alias("other")), "dst", "left")
            .groupBy(F.col("src").alias("vertex_id"), "other").agg(F.collect_list("dst").alias("ids")))
    own = F.col("other").eqNullSafe(F.col("label"))
    sides = (labels.join(ends, "vertex_id", "left").groupBy("vertex_id", "label")
             .agg(*(F.array_sort(F.flatten(F.collect_list(F.when(side, F.col("ids"))))).alias(name)
                    for name, side in (("inside", own), ("outside", ~own)))))
    write_table(sides, f"{out}/vertices-by-cluster")
    result = spark.read.parquet(f"{out}/vertices-by-cluster")
    files = cluster_sizes(labels).select("label", F.ceil(F.col("size") / file_vertices).cast("int").alias("files"))
    line = F.array_join(F.concat(F.array("vertex_id"), F.col("inside")).cast("array<string>"), ",")
    (result.join(files, "label").select("label", F.pmod(F.xxhash64("vertex_id"), "files").alias("file"), line.alias("value"))
     .repartition("label", "file").select("label", "value").write.mode("overwrite").option("maxRecordsPerFile", file_vertices).partitionBy("label").text(f"{out}/clusters"))
    return result


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _step_job_sql() -> str:
    from orrery.plans.files import POINT_LINES_CTE

    return "WITH " + POINT_LINES_CTE + r""",
pts AS (SELECT CAST(f1 AS DOUBLE) AS x, CAST(f2 AS DOUBLE) AS y, file_name, line_no FROM pl WHERE kind = 'accepted'),
ct AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS tl FROM centroid_lines WHERE set_name = 'lattice_64'),
cf AS (SELECT *, string_split(tl, ',') AS fs FROM ct WHERE tl <> ''),
cents AS (SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS cid,
                 CAST(trim(fs[1], ' ' || chr(9) || chr(13)) AS DOUBLE) AS cx,
                 CAST(trim(fs[2], ' ' || chr(9) || chr(13)) AS DOUBLE) AS cy FROM cf),
ranked AS (SELECT p.x, p.y, c.cid, row_number() OVER (PARTITION BY p.file_name, p.line_no
               ORDER BY sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cid) AS rk
           FROM pts p CROSS JOIN cents c)
SELECT cid, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy, CAST(count(*) AS BIGINT) AS n
FROM ranked WHERE rk = 1 GROUP BY cid
"""


KMEANS_STEP_JOB_SQL = _step_job_sql()
