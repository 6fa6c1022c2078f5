"""Partitions and profiles of the typed graph (``adjacency`` + ``start_vertices``).

Declared vertices are the distinct ``vertex_id`` of ``adjacency``; a vertex
declared on several rows has the union of their lists (a null list means no
out-edges).  Adjacency lists are exploded into an edge table once; no job
ships whole lists through a round.

Skew: hub vertices are listed by many vertices and have long lists.  Every
aggregation by target is partial per task first, and the edges of a hub lie in
several parts, which its label is sent to (see ``operators/graph.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.operators.graph import (
    bucketed_vertices,
    cluster_sizes,
    declared_vertices,
    distinct_edges,
    edge_listings,
    grow_labels,
    nearest_seed_pairs,
    seed_paths,
    split_adjacency,
)
from orrery.operators.rank import rank_vertices
from orrery.operators.sketches import heavy_hitters
from orrery.session import work_dir
from orrery.sources.tables import read_table

BFS_ROUNDS = 8
LABEL_ROUNDS = 6


class TypedGraph:
    """The declared vertices and distinct edges of an adjacency table.

    The edge table is written once under the run folder so that every round
    reads a materialised table rather than re-exploding the lists; the
    declared vertices are written once too, bucketed like the labelled rounds.
    """

    def __init__(self, spark: SparkSession, adjacency: DataFrame, work: str):
        self.spark = spark
        self.work = work
        self.adjacency = adjacency
        self.edges = split_adjacency(adjacency, f"{work}/split")
        self.declared = bucketed_vertices(declared_vertices(adjacency), f"{work}/declared")


def load_graph(spark: SparkSession, folder: str, name: str = "graph") -> TypedGraph:
    return TypedGraph(spark, read_table(spark, folder, "adjacency").select("vertex_id", "targets"),
                      work_dir(spark, name))


def start_set(spark: SparkSession, folder: str, name: str = "main") -> DataFrame:
    return (read_table(spark, folder, "start_vertices").where(F.col("start_set") == name)
            .select("vertex_id").distinct())


def bfs_labels(g: TypedGraph, seeds: DataFrame, rounds: int | None = BFS_ROUNDS, on_round=None):
    """Breadth-first growth: seeds are declared and > 0, ties to the smallest seed."""
    s = seeds.where(F.col("vertex_id") > 0).join(g.declared, "vertex_id", "left_semi")
    return grow_labels(g.spark, g.edges, s, rounds, "min", g.work + "/bfs", allowed=None,
                       on_round=on_round)


def bfs_state(g: TypedGraph, labelled: DataFrame) -> DataFrame:
    """Every declared vertex and every reached undeclared one, with label and depth."""
    return (g.declared.join(labelled, "vertex_id", "full_outer")
            .select("vertex_id", F.coalesce("label", F.lit(-1)).cast("bigint").alias("label"),
                    F.col("depth").cast("int").alias("depth")))


def label_growth(g: TypedGraph, seeds: DataFrame, rounds: int = LABEL_ROUNDS, keys=(), name="label"):
    """Largest-label growth: seeds are declared; undeclared targets are ignored."""
    s = seeds.join(g.declared, "vertex_id", "left_semi")
    return grow_labels(g.spark, g.edges, s, rounds, "max", f"{g.work}/{name}", allowed=g.declared,
                       keys=tuple(keys))


def label_state(g: TypedGraph, labelled: DataFrame) -> DataFrame:
    return (g.declared.join(labelled.select("vertex_id", "label"), "vertex_id", "left")
            .select("vertex_id", F.coalesce("label", F.lit(-1)).cast("bigint").alias("label")))


# ---------------------------------------------------------------- partitions

def bfs_partition(spark: SparkSession, folder: str, start: str = "main",
                  rounds: int = BFS_ROUNDS) -> DataFrame:
    """Nearest seed within ``rounds`` directed hops and the hop count; ties to the smallest seed."""
    g = load_graph(spark, folder, "bfs-partition")
    return bfs_state(g, bfs_labels(g, start_set(spark, folder, start), rounds).labelled)


def seed_reach_full(spark: SparkSession, folder: str, start: str = "main") -> DataFrame:
    """Breadth-first partition without a round limit: exact hop distance to the nearest seed."""
    g = load_graph(spark, folder, "seed-reach")
    return bfs_state(g, bfs_labels(g, start_set(spark, folder, start), None).labelled)


def bfs_cluster_sizes(spark: SparkSession, folder: str, start: str = "main") -> DataFrame:
    """Sizes of the eight-round breadth-first clusters, unreached under -1."""
    return cluster_sizes(bfs_partition(spark, folder, start))


def bfs_depth_histogram(spark: SparkSession, folder: str, start: str = "main") -> DataFrame:
    """Vertices per (seed cluster, hop distance) in the breadth-first partition."""
    return (bfs_partition(spark, folder, start).where(F.col("label") != -1)
            .groupBy("label", "depth").agg(F.count(F.lit(1)).alias("n")))


def frontier_sizes_by_round(spark: SparkSession, folder: str, start: str = "main",
                            rounds: int = BFS_ROUNDS) -> DataFrame:
    """Vertices newly reached in each breadth-first round and the running total."""
    per = (bfs_partition(spark, folder, start, rounds).where(F.col("depth").isNotNull())
           .groupBy(F.col("depth").alias("round")).agg(F.count(F.lit(1)).alias("n")))
    all_rounds = spark.range(0, rounds + 1).select(F.col("id").cast("int").alias("round"))
    w = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return (all_rounds.join(F.broadcast(per), "round", "left")
            .select("round", F.coalesce("n", F.lit(0)).cast("bigint").alias("new_vertices"))
            .withColumn("reached", F.sum("new_vertices").over(w).cast("bigint")))


def bfs_round_states(spark: SparkSession, folder: str, start: str = "main",
                     rounds: int = BFS_ROUNDS) -> DataFrame:
    """The vertex state after each round 0..R, each round written as its own snapshot."""
    g = load_graph(spark, folder, "bfs-rounds")
    snap = f"{g.work}/snapshots"

    def save(r, labelled):
        state = bfs_state(g, labelled.where(F.col("depth") <= r))
        state.write.mode("overwrite").parquet(f"{snap}/round={r}")

    bfs_labels(g, start_set(spark, folder, start), rounds, on_round=save)
    return (spark.read.parquet(snap)
            .select(F.col("round").cast("int"), "vertex_id", "label", "depth"))


def tied_vertices(spark: SparkSession, folder: str, start: str = "main",
                  rounds: int = BFS_ROUNDS) -> DataFrame:
    """Vertices with several equally near seeds, where the two tie rules disagree."""
    g = load_graph(spark, folder, "tied")
    seeds = (start_set(spark, folder, start).where(F.col("vertex_id") > 0)
             .join(g.declared, "vertex_id", "left_semi"))
    growth = bfs_labels(g, seeds, rounds)
    pairs = nearest_seed_pairs(spark, g.edges, seeds, growth.labelled, rounds, g.work)
    return (pairs.groupBy("vertex_id", F.col("depth").cast("int").alias("depth"))
            .agg(F.count(F.lit(1)).cast("int").alias("seeds"), F.min("seed").alias("min_seed"),
                 F.max("seed").alias("max_seed"))
            .where(F.col("seeds") >= 2))


def nearest_seed_paths(spark: SparkSession, folder: str, start: str = "main", rounds: int = BFS_ROUNDS) -> DataFrame:
    """The route from the nearest seed to every vertex that the breadth-first partition reaches.

    Of several shortest routes, the one whose last stop has the smallest id is taken, and so on back to the seed.
    """
    g = load_graph(spark, folder, "seed-paths")
    return seed_paths(spark, g.edges, bfs_labels(g, start_set(spark, folder, start), rounds).labelled, g.work)


def vertex_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the links of the graph lead to each declared vertex, to choose good start vertices."""
    adjacency, work = read_table(spark, folder, "adjacency"), work_dir(spark, "vertex-rank")
    links = distinct_edges(edge_listings(adjacency)).where("src != dst")
    return rank_vertices(declared_vertices(adjacency), links, work)


def label_partition(spark: SparkSession, folder: str, start: str = "main",
                    rounds: int = LABEL_ROUNDS) -> DataFrame:
    """Six rounds of largest-label propagation from the seeds along directed edges."""
    g = load_graph(spark, folder, "label-partition")
    return label_state(g, label_growth(g, start_set(spark, folder, start), rounds).labelled)


def label_cluster_sizes(spark: SparkSession, folder: str, start: str = "main") -> DataFrame:
    """Sizes of the largest-label clusters, unreached declared vertices under -1."""
    return cluster_sizes(label_partition(spark, folder, start))


def partition_by_start_set(spark: SparkSession, folder: str, rounds: int = LABEL_ROUNDS) -> DataFrame:
    """Largest-label sizes for every start set in one growth keyed by start set.

    Unreached vertices are never materialised per set: the -1 size is the
    declared count minus the set's labelled count.
    """
    g = load_graph(spark, folder, "by-start-set")
    seeds = read_table(spark, folder, "start_vertices").select("start_set", "vertex_id").distinct()
    growth = label_growth(g, seeds, rounds, keys=("start_set",), name="by-set")
    sizes = growth.labelled.groupBy("start_set", "label").agg(F.count(F.lit(1)).alias("size"))
    total = g.declared.count()
    sets = seeds.select("start_set").distinct()
    reached = growth.labelled.groupBy("start_set").agg(F.count(F.lit(1)).alias("reached"))
    unreached = (sets.join(reached, "start_set", "left")
                 .select("start_set", F.lit(-1).cast("bigint").alias("label"),
                         (F.lit(total) - F.coalesce("reached", F.lit(0))).cast("bigint").alias("size"))
                 .where(F.col("size") > 0))
    return sizes.select("start_set", F.col("label").cast("bigint"), "size").unionByName(unreached)


def partition_edge_cut(spark: SparkSession, folder: str, start: str = "main") -> DataFrame:
    """Distinct edges within and between largest-label clusters, per pair of labels.

    Edges are first reduced to distinct (source label, target) pairs, so a hub
    target carries at most one row per label into the second join.
    """
    g = load_graph(spark, folder, "edge-cut")
    labels = label_state(g, label_growth(g, start_set(spark, folder, start)).labelled)
    sources = labels.select(F.col("vertex_id").alias("src"), F.col("label").alias("src_label"))
    by_src = (g.edges.follow(sources).where(F.col("src") != F.col("dst"))
              .groupBy("src_label", "dst").agg(F.count(F.lit(1)).alias("edges")))
    return (by_src.join(labels.withColumnRenamed("vertex_id", "dst").withColumnRenamed("label", "dst_label"),
                        "dst")
            .groupBy("src_label", "dst_label").agg(F.sum("edges").cast("bigint").alias("edges")))


# ---------------------------------------------------------------- profiles

def edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges with how often each was listed."""
    listings = edge_listings(read_table(spark, folder, "adjacency"))
    return listings.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def merged_adjacency_frame(adjacency: DataFrame) -> DataFrame:
    """One row per declared vertex: union of its lists (distinct, ascending), rows, latest update."""
    rows = adjacency.groupBy("vertex_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"), F.max("updated_at").alias("updated_at"))
    lists = (edge_listings(adjacency).where(F.col("dst").isNotNull()).distinct()
             .groupBy(F.col("src").alias("vertex_id"))
             .agg(F.array_sort(F.collect_list("dst")).alias("targets")))
    return (rows.join(lists, "vertex_id", "left")
            .select("vertex_id", F.coalesce("targets", F.array().cast("array<bigint>")).alias("targets"),
                    "rows", "updated_at"))


def merged_adjacency(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated declarations into one de-duplicated list per vertex, written as a table."""
    out = out_dir or work_dir(spark, "merged-adjacency")
    merged_adjacency_frame(read_table(spark, folder, "adjacency")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Declarations, listed and distinct out-edges, self-loop and distinct in-neighbours per vertex."""
    adj = read_table(spark, folder, "adjacency").select("vertex_id", "targets")
    rows = adj.groupBy("vertex_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.sum(F.when(F.col("targets").isNull(), F.lit(0)).otherwise(F.size("targets")))
        .cast("bigint").alias("entries"))
    edges = distinct_edges(edge_listings(adj))
    out = edges.groupBy(F.col("src").alias("vertex_id")).agg(
        F.count(F.lit(1)).alias("out_distinct"), F.max((F.col("src") == F.col("dst"))).alias("self_loop"))
    # counted conditionally rather than filtered, so both sides read one exchange of the edges
    inn = edges.groupBy(F.col("dst").alias("vertex_id")).agg(
        F.count_if(F.col("src") != F.col("dst")).alias("in_distinct"))
    return (rows.join(out, "vertex_id", "left").join(inn, "vertex_id", "left")
            .select("vertex_id", "rows", "entries",
                    F.coalesce("out_distinct", F.lit(0)).cast("bigint").alias("out_distinct"),
                    F.coalesce("self_loop", F.lit(False)).alias("self_loop"),
                    F.coalesce("in_distinct", F.lit(0)).cast("bigint").alias("in_distinct")))


def dangling_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Listed ids that no row declares, with entry count and distinct listing vertices."""
    adj = read_table(spark, folder, "adjacency").select("vertex_id", "targets")
    listed = (edge_listings(adj).where(F.col("dst").isNotNull())
              .groupBy("dst", "src").agg(F.count(F.lit(1)).alias("e"))
              .groupBy(F.col("dst").alias("target"))
              .agg(F.sum("e").cast("bigint").alias("entries"), F.count(F.lit(1)).alias("sources")))
    return listed.join(declared_vertices(adj).withColumnRenamed("vertex_id", "target"), "target", "left_anti")


def top_in_degree(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most pointed-at ids by distinct other in-neighbours."""
    adj = read_table(spark, folder, "adjacency").select("vertex_id", "targets")
    edges = distinct_edges(edge_listings(adj)).where(F.col("src") != F.col("dst"))
    top = (edges.groupBy(F.col("dst").alias("vertex_id")).agg(F.count(F.lit(1)).alias("in_sources"))
           .orderBy(F.col("in_sources").desc(), F.col("vertex_id").asc()).limit(k))
    declared = declared_vertices(adj).withColumn("declared", F.lit(True))
    w = Window.orderBy(F.col("in_sources").desc(), F.col("vertex_id").asc())
    return (top.join(declared, "vertex_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "vertex_id", "in_sources",
                    F.coalesce("declared", F.lit(False)).alias("declared")))


def approx_in_degree_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.005,
                                   error: float = 0.001) -> DataFrame:
    """Ids receiving at least ``share`` of all list entries, found in one pass (Misra-Gries)."""
    adj = read_table(spark, folder, "adjacency").select("targets")
    return heavy_hitters(adj.select(F.explode("targets").alias("item")).where(F.col("item").isNotNull()),
                         "item", share, error).withColumnRenamed("item", "vertex_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

EDGE_LIST_SQL = """
SELECT src, dst, CAST(count(*) AS BIGINT) AS copies
FROM (SELECT vertex_id AS src, unnest(targets) AS dst FROM adjacency) WHERE dst IS NOT NULL GROUP BY src, dst
"""

VERTEX_DEGREES_SQL = """
WITH l AS (SELECT vertex_id AS src, unnest(targets) AS dst FROM adjacency),
r AS (SELECT vertex_id, CAST(count(*) AS INTEGER) AS rows, CAST(sum(coalesce(len(targets), 0)) AS BIGINT) AS entries
      FROM adjacency GROUP BY vertex_id),
o AS (SELECT src AS vertex_id, count(DISTINCT dst) AS out_distinct, bool_or(src = dst) AS self_loop
      FROM l WHERE dst IS NOT NULL GROUP BY src),
i AS (SELECT dst AS vertex_id, count(DISTINCT src) AS in_distinct FROM l WHERE src <> dst GROUP BY dst)
SELECT r.vertex_id, r.rows, r.entries, CAST(coalesce(o.out_distinct, 0) AS BIGINT) AS out_distinct,
       coalesce(o.self_loop, false) AS self_loop, CAST(coalesce(i.in_distinct, 0) AS BIGINT) AS in_distinct
FROM r LEFT JOIN o USING (vertex_id) LEFT JOIN i USING (vertex_id)
"""

DANGLING_TARGETS_SQL = """
WITH l AS (SELECT vertex_id AS src, unnest(targets) AS dst FROM adjacency)
SELECT dst AS target, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT src) AS BIGINT) AS sources
FROM l WHERE dst IS NOT NULL AND dst NOT IN (SELECT vertex_id FROM adjacency) GROUP BY dst
"""

TOP_IN_DEGREE_SQL = """
WITH e AS (SELECT DISTINCT vertex_id AS src, unnest(targets) AS dst FROM adjacency),
d AS (SELECT dst AS vertex_id, CAST(count(*) AS BIGINT) AS in_sources FROM e WHERE src <> dst GROUP BY dst),
t AS (SELECT *, row_number() OVER (ORDER BY in_sources DESC, vertex_id) AS rank FROM d)
SELECT CAST(rank AS INTEGER) AS rank, vertex_id, in_sources,
       vertex_id IN (SELECT vertex_id FROM adjacency) AS declared
FROM t WHERE rank <= 20
"""

# Distinct edges, declared vertices and every (vertex, seed, hops) within 8 hops of a main seed.
_BFS_CTE = """
e AS (SELECT DISTINCT src, dst FROM (SELECT vertex_id AS src, unnest(targets) AS dst FROM adjacency) WHERE dst IS NOT NULL),
decl AS (SELECT DISTINCT vertex_id FROM adjacency),
seeds AS (SELECT DISTINCT vertex_id FROM start_vertices WHERE start_set = 'main' AND vertex_id > 0
          AND vertex_id IN (SELECT vertex_id FROM decl)),
reach(v, seed, d) AS (
  SELECT vertex_id, vertex_id, 0 FROM seeds
  UNION
  SELECT e.dst, r.seed, r.d + 1 FROM reach r JOIN e ON e.src = r.v WHERE r.d < 8),
best AS (SELECT v, min(d) AS d FROM reach GROUP BY v),
lab AS (SELECT r.v, min(r.seed) AS label, r.d FROM reach r JOIN best b ON r.v = b.v AND r.d = b.d GROUP BY r.v, r.d),
part AS (SELECT coalesce(decl.vertex_id, lab.v) AS vertex_id, CAST(coalesce(lab.label, -1) AS BIGINT) AS label,
                CAST(lab.d AS INTEGER) AS depth
         FROM decl FULL OUTER JOIN lab ON decl.vertex_id = lab.v)
"""

BFS_PARTITION_SQL = "WITH RECURSIVE " + _BFS_CTE + "SELECT * FROM part"

BFS_CLUSTER_SIZES_SQL = "WITH RECURSIVE " + _BFS_CTE + \
    "SELECT label, CAST(count(*) AS BIGINT) AS size FROM part GROUP BY label"

BFS_DEPTH_HISTOGRAM_SQL = "WITH RECURSIVE " + _BFS_CTE + \
    "SELECT label, depth, CAST(count(*) AS BIGINT) AS n FROM part WHERE label <> -1 GROUP BY label, depth"

# Largest-label propagation: positive seeds spread along edges between declared vertices;
# no label passes through another seed.
_LABEL_CTE = """
e AS (SELECT DISTINCT src, dst FROM (SELECT vertex_id AS src, unnest(targets) AS dst FROM adjacency)
      WHERE dst IN (SELECT vertex_id FROM adjacency)),
decl AS (SELECT DISTINCT vertex_id FROM adjacency),
seeds AS (SELECT DISTINCT vertex_id FROM start_vertices WHERE start_set = 'main'
          AND vertex_id IN (SELECT vertex_id FROM decl)),
reach(v, seed, d) AS (
  SELECT vertex_id, vertex_id, 0 FROM seeds WHERE vertex_id > 0
  UNION
  SELECT e.dst, r.seed, r.d + 1 FROM reach r JOIN e ON e.src = r.v
  WHERE r.d < 6 AND (r.d = 0 OR r.v NOT IN (SELECT vertex_id FROM seeds))),
best AS (SELECT v, min(d) AS d FROM reach WHERE v NOT IN (SELECT vertex_id FROM seeds) GROUP BY v),
lab AS (SELECT r.v, max(r.seed) AS label FROM reach r JOIN best b ON r.v = b.v AND r.d = b.d GROUP BY r.v
        UNION ALL SELECT vertex_id, vertex_id FROM seeds),
part AS (SELECT decl.vertex_id, CAST(coalesce(lab.label, -1) AS BIGINT) AS label
         FROM decl LEFT JOIN lab ON decl.vertex_id = lab.v)
"""

LABEL_PARTITION_SQL = "WITH RECURSIVE " + _LABEL_CTE + "SELECT * FROM part"

LABEL_CLUSTER_SIZES_SQL = "WITH RECURSIVE " + _LABEL_CTE + \
    "SELECT label, CAST(count(*) AS BIGINT) AS size FROM part GROUP BY label"
