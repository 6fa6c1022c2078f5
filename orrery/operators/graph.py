"""Seeded partitioning of directed graphs by growing labels from start vertices.

Both partition rules of the library are one loop:

* breadth-first partition: a vertex takes the *smallest* seed among those at
  the fewest directed hops; targets that no row declares become vertices when
  reached (``tie="min", allowed=None``);
* largest-label propagation: a vertex takes the *largest* such seed, and
  undeclared targets take no part (``tie="max", allowed=declared``).

Labels are write-once, so a vertex first reached in round r hears only from
the vertices labelled in round r-1: only that frontier sends, never the
whole labelled set.  Each round is

    frontier (new in r-1, label > 0)  JOIN  edges ON (src, part)
    GROUP BY target: min/max(label)                         -- partial aggregation
    LEFT ANTI JOIN labelled ON vertex                        -- only first reaches

and its new rows are written as one partition (``depth=r``) of a table under
the run folder, so the lineage never grows and a lost executor costs at most
the round in progress.  The loop stops early when a round reaches nothing.
With ``allowed`` given, offers to other vertices are dropped after they were
aggregated to one row per target, so a hub target is never a hot join key.

The labelled table is bucketed by ``(keys..., vertex_id)`` into as many
buckets as the session has shuffle partitions, so the offers grouped by
target are already laid out like it: the anti join against everything
labelled so far runs without shuffling the labelled set, which grows to
every vertex of the graph.  Vertex ids are unique in these tables, so a
bucket holds no hot key.  The edge table is bucketed by source and part, where a
source has one part for every ``PART_EDGES`` edges: no round shuffles edges, and a
hub's edges are spread over many buckets.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Out-edges of one vertex that are kept together.
PART_EDGES = 100_000


def edge_listings(adjacency: DataFrame, vertex: str = "vertex_id", targets: str = "targets") -> DataFrame:
    """One row per list entry: ``(src, dst)``, repeats and self-loops kept."""
    return adjacency.select(F.col(vertex).alias("src"), F.explode(targets).alias("dst"))


def distinct_edges(listings: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)``; the aggregation is partial per task."""
    return listings.where(F.col("dst").isNotNull()).select("src", "dst").distinct()


def declared_vertices(adjacency: DataFrame, vertex: str = "vertex_id") -> DataFrame:
    return adjacency.select(F.col(vertex).alias("vertex_id")).distinct()


@dataclass
class Growth:
    """Result of a label growth: every labelled vertex with its label and depth."""

    labelled: DataFrame
    rounds_run: int
    new_per_round: list[int] = field(default_factory=list)


@dataclass
class SplitEdges:
    """Edges ``(src, part, dst)`` bucketed by source and part, and the sources that have several parts."""

    edges: DataFrame
    hubs: DataFrame

    def follow(self, sources: DataFrame) -> DataFrame:
        """``sources`` (with a column ``src``) joined to their out-edges, without moving an edge."""
        parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        spread = sources.join(self.hubs, "src", "left").withColumn("part", F.explode(parts)).drop("parts")
        return spread.join(self.edges, ["src", "part"]).drop("part")


def split_edges(edges: DataFrame, path: str, part_edges: int = PART_EDGES, degrees: DataFrame | None = None) -> SplitEdges:
    """Write the distinct edges of ``(src, dst)`` under ``path`` so that the out-edges of a hub lie in several buckets.

    ``degrees`` (src, n) saves a pass over the edges where their number per source, or a bound of it, is known.
    """
    spark = edges.sparkSession
    if degrees is None:
        degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    degrees = degrees.where(F.col("n") > part_edges)
    _write(degrees.select("src", (F.floor(F.col("n") / part_edges) + 1).cast("int").alias("parts")), f"{path}/hubs")
    hubs = spark.read.schema("src bigint, parts int").parquet(f"{path}/hubs")
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    parted = edges.select("src", "dst").join(hubs, "src", "left").select("src", part.alias("part"), "dst")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = parted.repartition(buckets, "src", "part").dropDuplicates(["src", "part", "dst"])
    return SplitEdges(write_bucketed(dealt, f"{path}/by-source", ["src", "part"], buckets), hubs)


def split_adjacency(adjacency: DataFrame, path: str) -> SplitEdges:
    """The distinct edges of an adjacency table, written once; the lengths of the lists bound the degrees."""
    degrees = adjacency.groupBy(F.col("vertex_id").alias("src")).agg(F.sum(F.size("targets")).alias("n"))
    return split_edges(edge_listings(adjacency).where("dst is not null"), path, degrees=degrees)


def expand(frontier: DataFrame, edges: SplitEdges, tie: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Labels offered to the out-neighbours of a frontier, one per (keys, target)."""
    if tie not in ("min", "max"):
        raise ValueError("tie must be 'min' or 'max'")
    offers = edges.follow(frontier.select(*keys, F.col("vertex_id").alias("src"), "label"))
    agg = F.min("label") if tie == "min" else F.max("label")
    return offers.groupBy(*keys, F.col("dst").alias("vertex_id")).agg(agg.alias("label"))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def table_name(path: str) -> str:
    """A catalog name for the table stored at ``path``, unique per path."""
    return "orrery_" + hashlib.sha1(path.encode()).hexdigest()[:20]


def write_bucketed(df: DataFrame, path: str, by: list[str], buckets: int, partition_by: list[str] = (),
                   mode: str = "overwrite", observe: Observation | None = None,
                   metric: Column | None = None) -> DataFrame:
    """Write ``df`` as an external Parquet table bucketed by ``by`` and read it back.

    The table lives at ``path`` and is registered in the session catalog so
    that its scans report the bucket layout to the planner.
    """
    spark = df.sparkSession
    if observe is not None:
        df = df.observe(observe, metric)
    w = df.write.mode(mode).format("parquet").option("path", path).bucketBy(buckets, *by)
    if partition_by:
        w = w.partitionBy(*partition_by)
    name = table_name(path)
    w.saveAsTable(name)
    return spark.table(name)


def bucketed_vertices(vertices: DataFrame, path: str) -> DataFrame:
    """A ``vertex_id`` table bucketed like the labelled tables of :func:`grow_labels`."""
    n = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_bucketed(vertices.select("vertex_id"), path, ["vertex_id"], n)


def _senders() -> Column:
    return F.count(F.when(F.col("label") > 0, F.lit(1))).alias("senders")


def grow_labels(spark: SparkSession, edges: SplitEdges, seeds: DataFrame | None, rounds: int | None,
                tie: str, work: str, allowed: DataFrame | None = None, keys: tuple[str, ...] = (),
                initial: DataFrame | None = None, start_round: int = 1, on_round=None) -> Growth:
    """Grow labels from ``seeds`` (``keys..., vertex_id``) for up to ``rounds`` rounds.

    ``rounds=None`` runs until a round labels nothing.  A seed keeps its own id
    as label at depth 0; only labels > 0 are passed on.  ``initial`` (labelled
    rows with ``depth < start_round``) resumes an interrupted growth.
    ``on_round(r, labelled)`` is called after round r is written.

    Each round is one Spark job: the new rows are written and counted in the
    same pass, and the count decides the early stop.
    """
    parts = f"{work}/labelled"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = dict(by=[*keys, "vertex_id"], buckets=buckets, partition_by=["depth"])
    if initial is not None:
        base = initial.select(*keys, "vertex_id", "label", F.col("depth").cast("int"))
    else:
        base = (seeds.select(*keys, "vertex_id").distinct()
                .withColumn("label", F.col("vertex_id")).withColumn("depth", F.lit(0)))
        start_round = 1
    # depths before start_round are written in one pass; only the last one sends
    obs = Observation("start")
    last = F.count(F.when((F.col("label") > 0) & (F.col("depth") == start_round - 1), F.lit(1)))
    labelled = write_bucketed(base.where(F.col("depth") < start_round), parts, **layout,
                              observe=obs, metric=last.alias("senders"))
    senders = int(obs.get["senders"])
    if on_round is not None and initial is None:
        on_round(0, labelled)
    new_counts: list[int] = []
    r = start_round
    while (rounds is None or r <= rounds) and senders > 0:
        frontier = labelled.where(F.col("depth") == r - 1).where(F.col("label") > 0)
        cand = expand(frontier, edges, tie, keys)
        if allowed is not None:
            cand = cand.join(allowed.select("vertex_id"), "vertex_id", "left_semi")
        new = cand.join(labelled.select(*keys, "vertex_id"), [*keys, "vertex_id"], "left_anti")
        obs = Observation(f"round{r}")
        labelled = write_bucketed(new.select(*keys, "vertex_id", "label", F.lit(r).alias("depth")), parts,
                                  **layout, mode="append", observe=obs, metric=_senders())
        senders = int(obs.get["senders"])
        new_counts.append(senders)
        if on_round is not None:
            on_round(r, labelled)
        r += 1
    if on_round is not None and rounds is not None:
        for later in range(r, rounds + 1):
            on_round(later, labelled)
    return Growth(labelled.select(*keys, "vertex_id", "label", F.col("depth").cast("int")),
                  r - 1, new_counts)


def nearest_seed_pairs(spark: SparkSession, edges: SplitEdges, seeds: DataFrame, labelled: DataFrame,
                       rounds: int, work: str) -> DataFrame:
    """Every (vertex, seed) pair where the seed is one of the vertex's nearest seeds.

    ``labelled`` holds each reached vertex's depth; pairs of round r are the
    pairs of round r-1 moved along one edge, kept only at vertices whose depth
    is r.  Written per round, like :func:`grow_labels`.
    """
    path = f"{work}/pairs"
    pairs = seeds.select("vertex_id").distinct().withColumn("seed", F.col("vertex_id"))
    _write(pairs, f"{path}/depth=0")
    for r in range(1, rounds + 1):
        prev = spark.read.parquet(f"{path}/depth={r - 1}")
        at_r = labelled.where(F.col("depth") == r).select("vertex_id")
        nxt = (edges.follow(prev.select(F.col("vertex_id").alias("src"), "seed"))
               .select(F.col("dst").alias("vertex_id"), "seed")
               .join(at_r, "vertex_id", "left_semi")
               .distinct())
        _write(nxt, f"{path}/depth={r}")
    return spark.read.parquet(path)


def previous_vertices(edges: SplitEdges, labelled: DataFrame) -> DataFrame:
    """``(vertex_id, label, depth, previous)`` of every vertex that a growth reached from another.

    ``previous`` is the smallest vertex with an edge to it among those with the same label one hop
    nearer to the seed.  Offers are aggregated per target before they meet the labels, so a hub
    target is one row for each label and depth that points at it.
    """
    sources = labelled.select(F.col("vertex_id").alias("src"), "label", (F.col("depth") + 1).alias("depth"))
    offers = (edges.follow(sources).groupBy(F.col("dst").alias("vertex_id"), "label", "depth")
              .agg(F.min("src").alias("previous")))
    return labelled.select("vertex_id", "label", "depth").join(offers, ["vertex_id", "label", "depth"])


def seed_paths(spark: SparkSession, edges: SplitEdges, labelled: DataFrame, work: str) -> DataFrame:
    """``(vertex_id, label, path)``: the vertices from the seed to each labelled vertex, both included.

    Paths grow depth by depth: those of one depth are the paths one hop nearer with one more vertex, and
    are written before the next depth starts.
    """
    deepest = labelled.agg(F.max("depth")).first()[0]
    if deepest is None:
        return labelled.select("vertex_id", "label", F.array("vertex_id").alias("path"))
    links = f"{work}/previous"
    previous_vertices(edges, labelled).write.mode("overwrite").partitionBy("depth").parquet(links)
    _write(labelled.where("depth = 0").select("vertex_id", "label", F.array("vertex_id").alias("path")), f"{work}/paths/depth=0")
    layout = spark.read.parquet(f"{work}/paths/depth=0").schema
    for depth in range(1, deepest + 1):
        nearer = spark.read.schema(layout).parquet(f"{work}/paths/depth={depth - 1}")
        here = spark.read.parquet(f"{links}/depth={depth}").join(
            nearer.select(F.col("vertex_id").alias("previous"), "path"), "previous")
        _write(here.select("vertex_id", "label", F.array_append("path", F.col("vertex_id")).alias("path")), f"{work}/paths/depth={depth}")
    return spark.read.schema(layout).parquet(*[f"{work}/paths/depth={depth}" for depth in range(deepest + 1)])


def random_vertices(vertices: DataFrame, k: int, seed: int) -> DataFrame:
    """``k`` distinct ids above 0 of ``vertex_id``, or all if there are fewer; every set of ``k`` is equally likely.

    The ids with the smallest hashes are drawn, so a repeated id has no better chance and the same
    ``seed`` gives the same draw however the rows lie.  Each task passes on ``k`` rows at most.
    """
    # A repeated id could fill a task's k rows, so ids are made distinct first.
    distinct = vertices.where("vertex_id > 0").select("vertex_id").distinct()
    return distinct.orderBy(F.xxhash64(F.lit(seed), "vertex_id"), "vertex_id").limit(k)


def cluster_sizes(state: DataFrame, label: str = "label") -> DataFrame:
    """Vertices per label, including the -1 row of unreached vertices."""
    return state.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("size"))
