"""Approximate nearest neighbours by an adaptive dimension scan.

Vectors lie in lists around centroids learned from a sample, and a query visits the
lists whose centroids are nearest.  All vectors are rotated at random, so that any few
of their dimensions tell about the whole distance.  A list is scanned in column blocks:
after each block a hypothesis test compares the partial distance with the query's
k-th best distance so far, and candidates that will hardly beat it are abandoned before their
other dimensions are read.  Survivors are scored on the original vectors.

The largest inner products are wanted.  One more dimension gives all vectors the same
length, which turns them into the smallest distances.

Equal vectors are searched once and share the result, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.sources.tables import read_table

#: Standard errors of a partial distance by which a candidate must miss to be abandoned.
ERRORS = 2.1
COLUMNS = 16


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, stored as the bytes of their doubles, as rows."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.float64).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (the bytes of its doubles), ``norm`` and ``key`` (a digest) of all vectors that can be compared.

    Vectors that are null, empty or zero, and those with null or non-finite parts, are left
    out.  Shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and embedding is not null").where(finite).where(F.exists("embedding", lambda x: x != 0)))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            matrix = np.zeros((len(lengths), width))
            matrix[np.arange(width) < lengths[:, None]] = batch["embedding"].flatten().to_numpy() + 0.0
            yield pa.record_batch({"vec_id": batch["vec_id"], "vector": pa.array([row.tobytes() for row in matrix], pa.binary()),
                                   "norm": np.linalg.norm(matrix, axis=1)})

    return rows.mapInArrow(pack, "vec_id long, vector binary, norm double").withColumn("key", F.md5("vector"))


class Index:
    """A rotation, the common length of vectors, list centroids, and how many lists a query visits."""

    def __init__(self, sample: np.ndarray, length: float, n_lists: int, k: int, recall: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.length = length
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
        points = self.stored(sample)
        self.centroids = points[rng.permutation(len(points))[:n_lists]]
        for _ in range(8):
            lists = self.nearest_lists(points, 1)[:, 0]
            sums, sizes = np.zeros_like(self.centroids), np.bincount(lists, minlength=len(self.centroids))
            np.add.at(sums, lists, points)
            self.centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], self.centroids)
        self.probes = self._probes(sample, points, k, recall, rng)

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated vectors with the dimension that brings them to the common length."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated queries, brought to the common length by a factor, which keeps the order of their inner products."""
        scaled = vectors * (self.length / np.linalg.norm(vectors, axis=1))[:, None]
        return np.column_stack([scaled, np.zeros(len(vectors))]) @ self.rotation

    def nearest_lists(self, points: np.ndarray, n: int) -> np.ndarray:
        nearness = (self.centroids**2).sum(axis=1) / 2 - points @ self.centroids.T
        return np.argsort(nearness, axis=1, kind="stable")[:, :n]

    def _probes(self, sample: np.ndarray, points: np.ndarray, k: int, recall: float, rng: np.random.Generator) -> int:
        """The fewest lists in which queries from the sample find the wanted share of their true neighbours in it."""
        some = rng.permutation(len(sample))[:500]
        products = sample[some] @ sample.T
        products[np.arange(len(some)), some] = -np.inf
        k = min(k, len(sample) - 1)
        if not k:
            return len(self.centroids)
        best = np.argpartition(-products, k - 1, axis=1)[:, :k]
        order = np.argsort(self.nearest_lists(self.asked(sample[some]), len(self.centroids)), axis=1)
        places = np.take_along_axis(order, self.nearest_lists(points, 1)[:, 0][best], axis=1)
        return int(np.quantile(places, recall, method="higher")) + 1


def _survivors(queries: np.ndarray, points: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of query and point that no test abandons, with their squared distances.

    ``limits`` holds the squared distance that a point has to beat for each query.
    """
    width = queries.shape[1]
    distance, pairs = np.zeros((len(queries), len(points))), None
    for start in range(0, width, COLUMNS):
        q, p = queries[:, start : start + COLUMNS], points[:, start : start + COLUMNS]
        seen = min(start + COLUMNS, width)
        bound = limits * (seen / width) * (1 + ERRORS / np.sqrt(seen)) ** 2 if seen < width else limits
        if pairs is None:
            distance += (q**2).sum(axis=1)[:, None] + (p**2).sum(axis=1) - 2 * q @ p.T
            open_ = distance <= bound[:, None]
            if open_.sum() * 8 < open_.size or seen == width:
                pairs = np.nonzero(open_)
                distance = distance[pairs]
        else:
            distance = distance + ((q[pairs[0]] - p[pairs[1]]) ** 2).sum(axis=1)
            open_ = distance <= bound[pairs[0]]
            pairs, distance = (pairs[0][open_], pairs[1][open_]), distance[open_]
    return *pairs, distance


class _List:
    """A part of a list, scanned in chunks for batches of queries."""

    def __init__(self, index: Index, batch: pa.RecordBatch):
        self.index, self.copies = index, batch["copies"]
        self.vectors = _matrix(batch["vector"])
        self.points = index.stored(self.vectors)
        self.first = pc.list_element(self.copies, 0).to_numpy()

    def best(self, vectors: np.ndarray, reached: np.ndarray, k: int, chunk: int = 1024) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to ``k`` members for each query that beat the score it has ``reached``: numbers of query and member, and the score."""
        queries, scale = self.index.asked(vectors), self.index.length / np.linalg.norm(vectors, axis=1)
        limits = 2 * self.index.length**2 - 2 * reached * scale
        rows, members, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(self.points), chunk):
            row, member, _ = _survivors(queries, self.points[start : start + chunk], limits * (1 + 1e-9) + 1e-9)
            member = member + start
            score = np.einsum("ij,ij->i", vectors[row], self.vectors[member])
            rows, members, scores = np.r_[rows, row], np.r_[members, member], np.r_[scores, score]
            order = np.lexsort((self.first[members], -scores, rows))
            rows, members, scores = rows[order], members[order], scores[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            last = place == k - 1
            limits[rows[last]] = np.minimum(limits[rows[last]], 2 * self.index.length**2 - 2 * scores[last] * scale[rows[last]])
            rows, members, scores = rows[place < k], members[place < k], scores[place < k]
        return rows, members, scores


def _visited(batches: Iterator[pa.RecordBatch], index: Index, k: int) -> Iterator[pa.RecordBatch]:
    """Search parts of lists: each part's members come first, then the queries that visit it, in any number."""
    part, members, here = None, [], None
    for batch in batches:
        places = np.stack([batch["list"].to_numpy(), batch["part"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)])
        edges = np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            rows = batch.slice(start, end - start)
            if part != tuple(places[:2, start]):
                part, members, here = tuple(places[:2, start]), [], None
            if not places[2, start]:
                members.append(rows)
                continue
            if here is None and members:
                here = _List(index, pa.concat_batches(members))
            for at in range(0, len(rows) if here else 0, 1024):
                asked = rows.slice(at, 1024)
                row, member, score = here.best(_matrix(asked["vector"]), asked["reached"].to_numpy(), k)
                yield pa.record_batch({"key": asked["key"].take(pa.array(row)), "score": score, "copies": here.copies.take(pa.array(member))})


def _best_rows(found: DataFrame, k: int) -> DataFrame:
    """For each query ``key`` the ``k`` best rows as ``best``, an array of (negated score, vec_id) in order."""
    rows = found.select("key", "score", F.explode("copies").alias("vec_id"))
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    return (rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("best")))


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.97, sample_rows: int = 20_000,
                    max_lists: int = 1024, part_rows: int = 8192) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for every query.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (an array of numbers); other columns are
    ignored.  Rows where the SQL condition ``is_query`` on ``vec_id`` holds are queries too, and
    all rows but the query's own are candidates.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product of the original vectors; ties go to the smaller id.  See
    ``usable_vectors`` for rows that take no part.  A repeated id counts once for each different vector.

    Rotation, centroids and the number of lists to visit are fitted on about ``sample_rows``
    vectors, chosen by hash: as many lists as find ``recall`` of the true neighbours
    within the sample.  Lists number the square root of the vectors, up to ``max_lists``; longer lists
    are searched in parts of ``part_rows``.
    """
    usable = saved(usable_vectors(vectors).distinct(), "search-vectors")
    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "key", "vector")
    by_id = Window.partitionBy("key").orderBy("vec_id")
    classes = saved(usable.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
                    .groupBy("key", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("copies")), "vector-classes")
    total, length = classes.count(), usable.agg(F.max("norm")).first()[0]
    if not total:
        return queries.selectExpr("query_id", "1 as rank", "query_id as vec_id", "0d as score")
    sample = classes.where(F.pmod(F.xxhash64("key"), F.lit(total)) < sample_rows).select("vector").toArrow()
    n_lists = min(max_lists, math.isqrt(total - 1) + 1)
    index = vectors.sparkSession.sparkContext.broadcast(Index(_matrix(sample["vector"]), length, n_lists, k, recall))

    def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("list", pa.array(index.value.nearest_lists(index.value.stored(_matrix(batch["vector"])), 1)[:, 0], pa.int32()))

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = index.value.nearest_lists(index.value.asked(_matrix(batch["vector"])), index.value.probes)
            yield batch.append_column("lists", pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _visited(batches, index.value, k + 1)

    listed = saved(classes.mapInArrow(to_lists, "key string, vector binary, copies array<long>, list int"), "vector-lists")
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    members = listed.join(parts, "list").select("list", F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part"), F.lit(False).alias("asks"),
                                                "key", "vector", "copies", F.lit(None).cast("double").alias("reached"))
    visits = saved(queries.select("key", "vector").distinct().mapInArrow(to_visits, "key string, vector binary, lists array<int>"), "list-visits")

    def found(asked: DataFrame) -> DataFrame:
        rows = asked.join(parts, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"),
                                                "key", "vector", F.lit(None).cast("array<long>").alias("copies"), "reached")
        return (members.unionByName(rows).repartition("list", "part").sortWithinPartitions("list", "part", "asks")
                .mapInArrow(search, "key string, score double, copies array<long>"))

    near = saved(found(visits.select("key", "vector", F.col("lists")[0].alias("list"), F.lit(float("-inf")).alias("reached"))), "nearest-found")
    reached = _best_rows(near, k + 1).select("key", F.when(F.size("best") > k, -F.col("best")[k]["less"]).otherwise(float("-inf")).alias("reached"))
    further = visits.join(reached, "key", "left").select("key", "vector", F.explode(F.slice("lists", 2, max_lists)).alias("list"),
                                                         F.coalesce("reached", F.lit(float("-inf"))).alias("reached"))
    best = _best_rows(near.unionByName(found(further)), k + 1)
    others = F.slice(F.filter("best", lambda row: row["vec_id"] != F.col("query_id")), 1, k)
    return (queries.select("query_id", "key").join(best, "key").select("query_id", F.posexplode(others).alias("place", "match"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-F.col("match.less")).alias("score")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest others of every twentieth embedding, by inner product."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")
