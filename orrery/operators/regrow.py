"""Bringing a largest-label partition up to date after edits, without growing it anew.

A vertex's label and depth depend only on the vertices one hop nearer to a seed that link to it.
So a change travels outwards depth by depth: at each depth only those vertices are looked at again
that a changed vertex links to, or linked to before.  All others keep what they have.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

#: What is known of a vertex that was looked at: without a depth it is gone, or open until a later depth reaches it.
FOUND_SCHEMA = "vertex_id bigint, old_label bigint, old_depth int, label bigint, depth int, gone boolean, edited boolean"


@dataclass
class EditedGraph:
    """A graph on both sides of some edits.

    ``links`` holds every link (src, dst) in force before or afterwards, with ``kept`` for those afterwards.
    ``edited`` has one row for each vertex that was declared, removed or given another list: ``vertex_id`` and
    ``declared``, whether it is declared afterwards.  ``links_by_target`` are the same links, laid out so that those
    to a few vertices are found without moving the others.
    """

    links: DataFrame
    edited: DataFrame
    links_by_target: DataFrame | None = None


def _differs() -> Column:
    return F.expr("edited or not (label <=> old_label and depth <=> old_depth)")


def _save(found: DataFrame, path: str, depth: int) -> tuple[DataFrame, bool]:
    """Write what is known after a depth, and tell whether a later depth can still change anything."""
    seen = Observation(f"found{depth}")
    is_open = F.expr("depth is null and not gone")
    pending = F.count_if(is_open | (_differs() & (F.coalesce(F.greatest("old_depth", "depth"), F.lit(-1)) >= depth)))
    found.observe(seen, pending.alias("pending")).write.parquet(f"{path}/depth={depth}")
    return found.sparkSession.read.schema(FOUND_SCHEMA).parquet(f"{path}/depth={depth}"), seen.get["pending"] > 0


def regrow_labels(old: DataFrame, graph: EditedGraph, seeds: DataFrame, rounds: int, work: str) -> DataFrame:
    """The vertices whose label or depth changes when ``graph`` is edited.

    ``old`` has a row for each vertex declared before: ``vertex_id``, ``label`` (-1 if unreached) and ``depth`` (null
    if unreached), as found in ``rounds`` rounds in which the largest label wins.  ``seeds`` are distinct ids; those
    not declared are ignored.  Returns ``vertex_id``, ``old_label``, ``label``, ``depth`` and ``gone`` (no longer
    declared); ``old_label`` is null for new vertices and ``label`` for gone ones.

    With ``old`` bucketed by ``vertex_id`` and the links by ``src`` and by ``dst``, only vertices that are looked at
    and their links move between tasks, not the whole graph.

    Each depth is one job, whose rows are written under ``work``; it ends early when no change is left to pass on.
    """
    before = old.select("vertex_id", F.col("label").alias("old_label"), F.col("depth").alias("old_depth"))
    is_new = F.col("declared") & F.col("old_label").isNull()
    is_seed = is_new & F.col("seed").isNotNull()
    stays = F.col("declared") & F.col("old_label").isNotNull() & F.col("old_depth").isNotNull()
    first = (graph.edited.join(before, "vertex_id", "left")
             .join(seeds.select("vertex_id", F.lit(True).alias("seed")), "vertex_id", "left")
             .select("vertex_id", "old_label", "old_depth",
                     F.when(is_seed, F.col("vertex_id")).when(stays, F.col("old_label")).alias("label"),
                     F.when(is_seed, F.lit(0)).when(stays, F.col("old_depth")).alias("depth"),
                     (~F.col("declared")).alias("gone"), F.lit(True).alias("edited")))
    incoming = graph.links if graph.links_by_target is None else graph.links_by_target
    found, pending = _save(first, work, 0)
    for r in range(1, rounds + 1):
        if not pending:
            break
        changed = found.where(_differs() & F.expr(f"old_depth = {r - 1} or depth = {r - 1}")).select(F.col("vertex_id").alias("src"))
        targets = graph.links.join(changed, "src", "left_semi").select(F.col("dst").alias("vertex_id")).distinct()
        # a vertex settled at a later depth is looked at again; one nearer to a seed keeps its label
        again = f"not gone and (depth is null or depth >= {r})"
        doubtful = (before.where(f"old_depth is null or old_depth >= {r}").join(targets, "vertex_id", "left_semi")
                    .join(found, "vertex_id", "left_anti")
                    .select("*", F.col("old_label").alias("label"), F.col("old_depth").alias("depth"),
                            F.lit(False).alias("gone"), F.lit(False).alias("edited")))
        candidates = found.where(again).unionByName(doubtful)
        senders = (before.where(f"old_depth = {r - 1}").join(found, "vertex_id", "left_anti")
                   .select(F.col("vertex_id").alias("src"), F.col("old_label").alias("offer"))
                   .unionByName(found.where(f"depth = {r - 1}").select(F.col("vertex_id").alias("src"), F.col("label").alias("offer")))
                   .where("offer > 0"))
        offers = (incoming.where("kept").join(candidates.select(F.col("vertex_id").alias("dst")), "dst", "left_semi")
                  .join(senders, "src").groupBy(F.col("dst").alias("vertex_id")).agg(F.max("offer").alias("offer")))
        lost = F.col("depth") == r
        looked_at = (candidates.join(offers, "vertex_id", "left")
                     .withColumns({"label": F.when(F.col("offer").isNotNull(), F.col("offer")).when(~F.coalesce(lost, F.lit(False)), F.col("label")),
                                   "depth": F.when(F.col("offer").isNotNull(), F.lit(r)).when(~lost, F.col("depth"))})
                     .drop("offer").where(_differs()))
        found, pending = _save(found.where(f"not ({again})").unionByName(looked_at), work, r)
    label = F.when(~F.col("gone"), F.when(F.col("depth").isNull(), F.lit(-1)).otherwise(F.col("label")))
    return (found.withColumn("label", label).where("not (label <=> old_label and depth <=> old_depth)")
            .select("vertex_id", "old_label", "label", "depth", "gone"))
