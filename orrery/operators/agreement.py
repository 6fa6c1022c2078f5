"""How far several clusterings of the same rows agree (the Rand index).

Every pair of rows counts, but none is formed: rows with the same clusters under all
clusterings are counted first, and sums of squares over these counts give the
number of pairs that lie together.  So the exchange carries one row for each
combination of clusters that occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(n: str) -> Column:
    """Number of pairs among ``n`` rows, exact for any count."""
    rows = F.col(n).cast("decimal(19,0)")
    return (rows * (rows - 1)).cast("decimal(38,0)")


def clustering_agreement(rows: DataFrame, clusters: str = "clusters") -> DataFrame:
    """``(a, b, agreement)`` for every two positions ``a < b`` of the array column ``clusters``.

    ``clusters`` holds a row's cluster under each clustering.  The agreement is the share of all pairs
    of rows that are together under both clusterings or apart under both.  With fewer than two rows
    there are no pairs, and no result rows.
    """
    combined = rows.groupBy(clusters).agg(F.count(F.lit(1)).alias("n"))
    places = F.sequence(F.lit(0), F.size(clusters) - 1)
    alone = (combined.select(F.posexplode(clusters).alias("a", "cluster"), "n").groupBy("a", "cluster").agg(F.sum("n").alias("n"))
             .groupBy("a").agg(F.sum(_pairs("n")).alias("together"), F.sum("n").alias("n")))
    both = (combined.select("n", clusters, F.explode(places).alias("a")).select("n", clusters, "a", F.explode(places).alias("b"))
            .where("a < b").groupBy("a", "b", F.get(clusters, "a").alias("left"), F.get(clusters, "b").alias("right"))
            .agg(F.sum("n").alias("n")).groupBy("a", "b").agg(F.sum(_pairs("n")).alias("both")))
    right = alone.select(F.col("a").alias("b"), F.col("together").alias("other"))
    agreeing = _pairs("n") + 2 * F.col("both") - F.col("together") - F.col("other")
    return (both.join(alone, "a").join(right, "b").where("n > 1")
            .select("a", "b", (agreeing.cast("double") / _pairs("n").cast("double")).alias("agreement")))
