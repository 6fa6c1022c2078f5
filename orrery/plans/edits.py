"""Applying the edit feed (``link_changes``) to the adjacency table.

An edit upserts (replaces a vertex's list) or deletes a vertex.  ``op`` is
trimmed and lower-cased; any other word is quarantined and ignored.  For each
vertex the valid edit latest by ``(changed_at, change_id)`` decides, whatever
order the edits arrive in and however often they repeat.

The maintained table keeps, per vertex, the key of the edit that produced it
and a tombstone for deleted vertices, so that merging the same edits again,
or an older edit arriving late, changes nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.cleaning import normalise_name
from orrery.plans.graph import LABEL_ROUNDS, TypedGraph, label_growth, label_partition, label_state, load_graph, start_set
from orrery.operators.graph import cluster_sizes, write_bucketed
from orrery.operators.regrow import EditedGraph, regrow_labels
from orrery.session import work_dir
from orrery.sources.layers import Layers
from orrery.sources.tables import read_table

VALID_OPS = ("upsert", "delete")

TABLE_SCHEMA = ("vertex_id bigint, targets array<bigint>, last_change_id bigint, "
                "last_changed_at timestamp, deleted boolean")


def no_targets() -> Column:
    return F.array().cast("array<bigint>")


def normalised_edits(link_changes: DataFrame) -> DataFrame:
    """Edits with ``op_norm`` (trimmed, lower-cased) and ``valid``."""
    return (link_changes.withColumn("op_norm", normalise_name(F.col("op")))
            .withColumn("valid", F.col("op_norm").isin(*VALID_OPS)))


def rejected_edits(link_changes: DataFrame) -> DataFrame:
    """Edits with an unknown op, once per ``change_id``."""
    return (normalised_edits(link_changes).where(~F.col("valid")).dropDuplicates(["change_id"])
            .select("change_id", "vertex_id", "op", "changed_at"))


def clean_list(c: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(c, no_targets()), lambda v: v.isNotNull())))


def edited_vertices(link_changes: DataFrame) -> DataFrame:
    """Valid edits as rows of the maintained table: the state that each gives its vertex."""
    upsert = F.col("op_norm") == "upsert"
    return (normalised_edits(link_changes).where("valid")
            .select("vertex_id", F.when(upsert, clean_list(F.col("targets"))).otherwise(no_targets()).alias("targets"),
                    F.col("change_id").alias("last_change_id"), F.col("changed_at").alias("last_changed_at"),
                    (~upsert).alias("deleted")))


def latest_states(states: DataFrame, *keys: str) -> DataFrame:
    """The state of each vertex with the greatest ``(last_changed_at, last_change_id)``; unedited ones are oldest.

    ``keys`` are further columns that depend on the vertex.  The maximum is taken per
    task first, so a vertex edited very often is reduced before any exchange.
    """
    last = F.max(F.struct("last_changed_at", "last_change_id", "deleted", "targets")).alias("s")
    return states.groupBy(*keys, "vertex_id").agg(last).select(
        *keys, "vertex_id", "s.targets", "s.last_change_id", "s.last_changed_at", "s.deleted")


def base_table(adjacency: DataFrame) -> DataFrame:
    """The starting table: every declared vertex with the union of its lists, no edit yet."""
    lists = (adjacency.select("vertex_id", F.explode("targets").alias("t")).where(F.col("t").isNotNull())
             .distinct().groupBy("vertex_id").agg(F.array_sort(F.collect_list("t")).alias("targets")))
    return (adjacency.select("vertex_id").distinct().join(lists, "vertex_id", "left")
            .select("vertex_id", F.coalesce("targets", no_targets()).alias("targets"),
                    F.lit(None).cast("bigint").alias("last_change_id"),
                    F.lit(None).cast("timestamp").alias("last_changed_at"),
                    F.lit(False).alias("deleted")))


def present(table: DataFrame) -> DataFrame:
    """The visible adjacency: present vertices with their lists and deciding edit."""
    return table.where(~F.col("deleted")).select("vertex_id", "targets", "last_change_id")


class VertexTable:
    """The maintained table: a base with the state of every vertex, and a small layer for each merge.

    A merge writes one row for each vertex that it edits and reads nothing of the base.  Readers let the latest
    edit of a vertex decide.  After ``most_changes`` merges the layers become a new base.
    """

    def __init__(self, spark: SparkSession, root: str, most_changes: int = 32):
        self.layers, self.most_changes = Layers(spark, root, TABLE_SCHEMA), most_changes

    def exists(self) -> bool:
        return bool(self.layers.bases())

    def current(self) -> DataFrame:
        """The state of every vertex, tombstones kept; only vertices with changes are compared."""
        base, changed = self.layers.base(), latest_states(self.layers.changes().drop("layer"))
        ids = changed.select("vertex_id")
        touched = latest_states(base.join(ids, "vertex_id", "left_semi").unionByName(changed))
        return base.join(ids, "vertex_id", "left_anti").unionByName(touched)

    def commit(self, states: DataFrame) -> None:
        """Start from the latest of the given states of each vertex."""
        self.layers.add(latest_states(states), "base")

    def merge(self, edited: DataFrame) -> None:
        """Apply the rows of :func:`edited_vertices`."""
        if edited.isEmpty():
            return
        self.layers.add(latest_states(edited))
        if len(self.layers.change_numbers()) >= self.most_changes:
            self.layers.add(self.current(), "base")


HISTORY_SCHEMA = ("vertex_id bigint, version int, targets array<bigint>, change_id bigint, "
                  "valid_from timestamp, valid_to timestamp")


def versions_of(states: DataFrame) -> DataFrame:
    """Every version of each vertex's list with the time it was in force, from all states that edits gave it.

    Of edits made at the same time only the one with the largest id counts.  A state without a time is the start.
    """
    at_once = F.max(F.struct("last_change_id", "deleted", "targets")).alias("s")
    states = states.groupBy("vertex_id", F.col("last_changed_at").alias("valid_from")).agg(at_once)
    in_time = Window.partitionBy("vertex_id").orderBy(F.asc_nulls_first("valid_from"))
    return (states.withColumn("valid_to", F.lead("valid_from").over(in_time)).where(~F.col("s.deleted"))
            .select("vertex_id", F.row_number().over(in_time).alias("version"), "s.targets",
                    F.col("s.last_change_id").alias("change_id"), "valid_from", "valid_to"))


class VertexHistory:
    """All versions of every vertex.

    A merge writes the versions of the vertices that it edits and leaves all others alone.  The states
    that edits gave are kept beside the history, since a late edit may fall between two versions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.states, self.versions = Layers(spark, f"{root}/states", TABLE_SCHEMA), Layers(spark, f"{root}/versions", HISTORY_SCHEMA)

    def start(self, states: DataFrame) -> None:
        self.states.add(states, "base")
        self.versions.add(versions_of(self.states.base()), "base")

    def merge(self, edited: DataFrame) -> None:
        """Take in the rows of :func:`edited_vertices`; repeated and late edits are welcome."""
        if edited.isEmpty():
            return
        self.states.add(edited)
        known = self.states.base().unionByName(self.states.changes().drop("layer"))
        self.versions.add(versions_of(known.join(edited.select("vertex_id").distinct(), "vertex_id", "left_semi")))

    def current(self) -> DataFrame:
        """The history; of a vertex that several merges edited, the last one wrote all versions."""
        changes = self.versions.changes()
        newest = changes.groupBy("vertex_id").agg(F.max("layer").alias("layer"))
        return (self.versions.base().join(newest, "vertex_id", "left_anti")
                .unionByName(changes.join(newest, ["vertex_id", "layer"], "left_semi").drop("layer")))


#: Monday, 5 January 1970, from which weeks are numbered, in seconds since 1970.
FIRST_MONDAY = 4 * 86400


def week_number(moment: Column) -> Column:
    """Weeks since the first Monday of 1970, each from Monday 00:00 UTC, whatever the session's time zone is."""
    return F.floor((F.unix_seconds(moment) - FIRST_MONDAY) / (7 * 86400)).cast("int")


class WeeklyGraph:
    """The lists in force at the end of each week, written once with their first and last week."""

    def __init__(self, states: DataFrame, work: str):
        spark = states.sparkSession
        first = F.coalesce(week_number(F.col("valid_from")), F.lit(-(1 << 31)))
        last = F.coalesce(week_number(F.col("valid_to")) - 1, F.lit((1 << 31) - 1))
        lists = versions_of(states).select("vertex_id", "targets", first.alias("first"), last.alias("last")).where("first <= last")
        lists.write.parquet(f"{work}/lists")
        self.lists = spark.read.schema(lists.schema).parquet(f"{work}/lists")
        links = self.lists.select(F.col("vertex_id").alias("src"), F.explode("targets").alias("dst"), "first", "last")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.links = write_bucketed(links.repartition(buckets, "src"), f"{work}/links", ["src"], buckets, mode="error")
        self.links_by_target = write_bucketed(links.repartition(buckets, "dst"), f"{work}/links-by-target", ["dst"], buckets, mode="error")

    def edits_of(self, week: int) -> EditedGraph:
        """The graph before and after the edits of a week."""
        links, by_target = (table.where((F.col("first") <= week) & (F.col("last") >= week - 1))
                            .select("src", "dst", F.lit(week).between(F.col("first"), F.col("last")).alias("kept"))
                            for table in (self.links, self.links_by_target))
        edited = (self.lists.where((F.col("first") == week) | (F.col("last") == week - 1))
                  .groupBy("vertex_id").agg(F.bool_or(F.col("first") == week).alias("declared")))
        return EditedGraph(links, edited, by_target)


def merge_edits_into(table: VertexTable, link_changes: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Merge a batch of raw edits into the table; quarantine unknown ops."""
    if quarantine is not None:
        rejected_edits(link_changes).write.mode("overwrite").parquet(quarantine)
    table.merge(edited_vertices(link_changes))
    return present(table.current())


def merged_graph(spark: SparkSession, folder: str, until=None) -> DataFrame:
    """Base adjacency with the edit feed applied (only edits up to ``until`` if given); nothing is written."""
    edits = read_table(spark, folder, "link_changes")
    if until is not None:
        edits = edits.where(F.col("changed_at") <= F.lit(until).cast("timestamp"))
    base = base_table(read_table(spark, folder, "adjacency"))
    return present(latest_states(base.unionByName(edited_vertices(edits))))


# ---------------------------------------------------------------- named queries

def adjacency_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the edit feed to the adjacency table under ``out_dir``; for each vertex the last edit wins.

    The first call makes the table from the graph.  Edits with an unknown op are
    written to ``rejects`` beside it.
    """
    out = out_dir or work_dir(spark, "adjacency-merge")
    table = VertexTable(spark, f"{out}/table")
    if not table.exists():
        table.commit(base_table(read_table(spark, folder, "adjacency")))
    return merge_edits_into(table, read_table(spark, folder, "link_changes"), f"{out}/rejects")


def adjacency_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each vertex's list under the edit feed, with the time it was in force.

    The history is kept under ``out_dir``; later calls take in the edits of their feed.  Edits with an
    unknown op are written to ``rejects`` beside it.
    """
    out = out_dir or work_dir(spark, "adjacency-history")
    history, changes = VertexHistory(spark, f"{out}/history"), read_table(spark, folder, "link_changes")
    rejected_edits(changes).write.mode("overwrite").parquet(f"{out}/rejects")
    if not history.versions.bases():
        history.start(base_table(read_table(spark, folder, "adjacency")))
    history.merge(edited_vertices(changes))
    return history.current()


def adjacency_as_of(spark: SparkSession, folder: str, moment: str = "2026-02-15 00:00:00+00:00") -> DataFrame:
    """The graph as it stood at ``moment``: only edits made up to then applied.

    ``moment`` carries its zone offset, so the cut does not depend on the
    session time zone.
    """
    return merged_graph(spark, folder, until=moment)


def link_change_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of edits whose op is neither upsert nor delete after normalising."""
    return rejected_edits(read_table(spark, folder, "link_changes"))


def partition_after_merge(spark: SparkSession, folder: str, start: str = "main",
                          rounds: int = LABEL_ROUNDS) -> DataFrame:
    """Largest-label cluster sizes on the graph after the edit feed is applied."""
    return cluster_sizes(_labels_after_merge(spark, folder, start, rounds))


def _labels_after_merge(spark: SparkSession, folder: str, start: str, rounds: int) -> DataFrame:
    work = work_dir(spark, "partition-after-merge")
    merged = merged_graph(spark, folder)
    g = TypedGraph(spark, merged.select("vertex_id", "targets"), f"{work}/graph")
    return label_state(g, label_growth(g, start_set(spark, folder, start), rounds).labelled)


def repartition_moves(spark: SparkSession, folder: str, start: str = "main", rounds: int = LABEL_ROUNDS) -> DataFrame:
    """Vertices that change their largest-label cluster, appear or vanish when the edit feed is applied.

    Only these need moving between stored partitions.  A null label means that the
    vertex is not declared on that side; -1 means declared and unreached.
    """
    before = label_partition(spark, folder, start, rounds).withColumnRenamed("label", "old_label")
    after = _labels_after_merge(spark, folder, start, rounds).withColumnRenamed("label", "new_label")
    return (before.join(after, "vertex_id", "full_outer")
            .where(~F.col("old_label").eqNullSafe(F.col("new_label"))))


def weekly_repartition_job(spark: SparkSession, folder: str, start: str = "main", rounds: int = LABEL_ROUNDS,
                           out_dir: str | None = None) -> DataFrame:
    """The vertices that appear, vanish or change their largest-label cluster with the edits of each week.

    The partition is kept under ``out_dir``, a new or empty folder, as one table for each week.  An update looks
    again only at vertices that changes lead to, depth by depth, and does not grow the partition anew.  Returns ``week`` (its Monday), ``vertex_id``,
    ``old_label`` (null where not declared before) and ``new_label`` (null where no longer declared); -1 stands for
    unreached.  Edits with an unknown op are written to ``rejects``; edits without a time belong to no week and are
    left out.
    """
    out = out_dir or work_dir(spark, "weekly-repartition")
    changes = read_table(spark, folder, "link_changes")
    rejected_edits(changes).write.parquet(f"{out}/rejects")
    edits = edited_vertices(changes).where("last_changed_at is not null")
    seeds = start_set(spark, folder, start)
    g = load_graph(spark, folder, "weekly-start")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(state: DataFrame, name: str) -> DataFrame:
        return write_bucketed(state, f"{out}/partition/{name}", ["vertex_id"], buckets, mode="error")

    states = g.declared.join(label_growth(g, seeds, rounds).labelled, "vertex_id", "left")
    state = stored(states.select("vertex_id", F.coalesce("label", F.lit(-1)).alias("label"), "depth"), "start")
    graph = WeeklyGraph(base_table(read_table(spark, folder, "adjacency")).unionByName(edits), f"{out}/graph")
    schema = "vertex_id bigint, old_label bigint, label bigint, depth int, gone boolean"
    moves = spark.createDataFrame([], f"{schema}, week date")
    for week in sorted(row[0] for row in edits.select(week_number(F.col("last_changed_at"))).distinct().collect()):
        monday = date(1970, 1, 5) + timedelta(weeks=week)
        regrow_labels(state, graph.edits_of(week), seeds, rounds, f"{out}/steps/{monday}").write.parquet(f"{out}/moves/{monday}")
        moved = spark.read.schema(schema).parquet(f"{out}/moves/{monday}")
        # one join instead of a union, so that the state is written where it lies
        new = moved.select("vertex_id", F.struct("label", "depth", "gone").alias("new"))
        state = stored(state.join(new, "vertex_id", "full_outer").where("new is null or not new.gone")
                       .select("vertex_id", *[F.when(F.col("new").isNull(), F.col(name)).otherwise(F.col(f"new.{name}")).alias(name)
                                              for name in ("label", "depth")]), str(monday))
        moves = moves.unionByName(moved.withColumn("week", F.lit(monday)))
    return (moves.where("not (old_label <=> label)")
            .select("week", "vertex_id", "old_label", F.col("label").alias("new_label")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LINK_CHANGE_REJECTS_SQL = r"""
SELECT change_id, vertex_id, op, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY changed_at) AS rn FROM link_changes)
WHERE rn = 1 AND lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) NOT IN ('upsert', 'delete')
"""


def _merge_sql(edit_filter: str) -> str:
    """Base lists with the latest valid edit per vertex applied."""
    return r"""
WITH decl AS (SELECT DISTINCT vertex_id FROM adjacency),
bl AS (SELECT vertex_id, list_sort(list(DISTINCT t)) AS targets
       FROM (SELECT vertex_id, unnest(targets) AS t FROM adjacency) WHERE t IS NOT NULL GROUP BY vertex_id),
base AS (SELECT decl.vertex_id, coalesce(bl.targets, []::BIGINT[]) AS targets FROM decl LEFT JOIN bl USING (vertex_id)),
ed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY changed_at) AS rn
                      FROM link_changes) WHERE rn = 1 """ + edit_filter + r"""),
v AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS opn FROM ed),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vertex_id ORDER BY changed_at DESC, change_id DESC) AS r
                        FROM v WHERE opn IN ('upsert', 'delete')) WHERE r = 1)
SELECT coalesce(b.vertex_id, l.vertex_id) AS vertex_id,
       CASE WHEN l.vertex_id IS NULL THEN b.targets
            ELSE list_sort(list_distinct(coalesce(l.targets, []::BIGINT[]))) END AS targets,
       l.change_id AS last_change_id
FROM base b FULL OUTER JOIN last l ON b.vertex_id = l.vertex_id
WHERE l.opn IS NULL OR l.opn = 'upsert'
"""


ADJACENCY_MERGE_SQL = _merge_sql("")

ADJACENCY_AS_OF_SQL = _merge_sql("AND changed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'")
