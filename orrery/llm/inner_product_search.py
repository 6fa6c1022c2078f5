"""Exact top-k search by inner product over an impact-ordered index.

Vectors are dealt into blocks.  A block's index holds one posting segment for
each impact level, the bit length of a component's absolute value: the vectors and
dimensions with components of that size.  A block is searched score-at-a-time,
for all queries of a part together: segments follow each other from the highest
impact down, and each adds its share to the partial scores.  After every segment
the components still missing are known to be small, which bounds how far any
score can still move.  Once few vectors can reach a query's k-th best score, the
search stops and computes the scores of those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.sources.tables import read_table

SCALE = 1024


def _matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their vectors; shorter vectors are filled up with zeros."""
    ids, vectors = rows["vec_id"].to_numpy(), rows["vector"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(ids), width), np.int64)
    out[np.repeat(np.arange(len(ids)), lengths), np.concatenate([np.arange(n) for n in lengths] or [lengths])] = vectors.flatten().to_numpy()
    order = np.lexsort((*out.T[::-1], ids))
    first = order[np.flatnonzero(np.r_[True, ids[order][1:] != ids[order][:-1]])] if len(ids) else order
    return ids[first], out[first]


def _segments(vectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Bound of what lower levels leave, and the components, of each impact level from the highest down."""
    levels = np.frexp(np.abs(vectors).astype(np.float64))[1]
    present = np.unique(levels[levels > 0])[::-1]
    below = np.append(present[1:], 0)
    return [((1 << int(low)) - 1 if low else 0, np.where(levels == level, vectors, 0).astype(np.float64))
            for level, low in zip(present, below)]


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """The k best members of a block for each query, ties to the smaller id."""
    partial = np.where(query_ids[:, None] == ids, -np.inf, 0.0)
    weight = np.abs(queries).sum(axis=1).astype(np.float64)
    k_here, found = min(k, len(ids)), []
    open_ = np.arange(len(query_ids))
    for left, segment in _segments(vectors) or [(0, vectors.astype(np.float64))]:
        partial[open_] += queries[open_].astype(np.float64) @ segment.T
        slack = left * weight[open_]
        least = np.partition(partial[open_], len(ids) - k_here, axis=1)[:, len(ids) - k_here] - slack
        possible = partial[open_] + slack[:, None] >= least[:, None]
        ready = (possible.sum(axis=1) <= 4 * k) | (left == 0)
        for row in np.flatnonzero(ready):
            query, members = open_[row], np.flatnonzero(possible[row])
            members = members[ids[members] != query_ids[query]]
            scores = vectors[members] @ queries[query]
            order = np.lexsort((ids[members], -scores))[:k]
            found.append((np.full(len(order), query_ids[query]), ids[members][order], scores[order]))
        open_ = open_[~ready]
        if not len(open_):
            break
    columns = [np.concatenate(column) for column in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10, block_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, exactly.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array<long>); rows where the
    SQL condition ``is_query`` holds are queries too.  Every other vector is a
    candidate.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties
    go to the smaller id, and there are fewer rows if there are fewer candidates.
    Missing components of shorter vectors count as zero.  Of rows that share an id
    only the one with the smallest vector counts.  Sums must stay below 2**53.

    Queries and vectors meet in blocks of bounded size, each in one group.
    """
    rows = saved(vectors.select("vec_id", "vector"), "search-vectors")
    n, n_queries, width = rows.agg(F.count("*"), F.count_if(F.expr(is_query)), F.max(F.size("vector"))).first()
    blocks, parts = -(-n // block_rows) or 1, -(-n_queries // query_rows) or 1
    every_block = F.sequence(F.lit(0), F.lit(blocks - 1))
    every_part = F.sequence(F.lit(0), F.lit(parts - 1))
    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    part_of = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")
    members = rows.select("vec_id", "vector", block_of.alias("block"), F.explode(every_part).alias("part"))
    queries = rows.where(is_query).select("vec_id", "vector", F.explode(every_block).alias("block"), part_of.alias("part"))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        return _best(*_matrix(asked, width), *_matrix(block, width), k)

    best = (queries.groupBy("block", "part").cogroup(members.groupBy("block", "part"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: components times 1024, rounded down.  Vectors with null or non-finite parts are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth embedding among all others."""
    return top_inner_products(quantised(read_table(spark, folder, "embeddings")), "vec_id % 100 = 0")
