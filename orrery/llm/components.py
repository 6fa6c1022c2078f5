"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.tables import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them; ``a`` is above ``b`` in every link."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.withColumnRenamed("low", "b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one link only, to a ``b`` that is no ``a`` itself; links are distinct, with ``a`` above ``b``."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    nodes = ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.agg(F.count_if(F.expr("up > 1 or up = 1 and least = 0"))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` (the smallest id reachable) of every id in ``links`` (a, b).

    Alternates two kinds of steps that only ever point nodes at smaller ones of
    their component, until every node points at the smallest.  The number of
    rounds grows with the logarithm of the longest path, and no step gathers the
    neighbours of a node.  Each round is a table in the shared folder.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        links = saved(_small_star(saved(_large_star(links), "links")), "links")
    roots = links.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(roots)
