"""Nearest-centroid search: the broadcast 1-nearest-neighbour join.

A centroid set is small by nature (k rows), so it is collected once, checked
against a size bound and shipped to every task inside an Arrow-batched
pandas UDF.  Each batch of points is compared with all k centroids as a
NumPy matrix, in row chunks so that ``rows x k`` stays bounded; large sets are
searched through a tree instead.  Points never leave their partition: the assignment is a narrow
projection, and the aggregation that follows gets Spark's partial
(map-side) aggregation, so a hot station or cluster is pre-aggregated before
any shuffle.

Ties: centroids are ordered by ``cid`` and ``argmin`` returns the first
minimum, so equal distances go to the lowest ``cid`` (and of two equal
centroids the later one never receives a point).  Distances are compared
after the square root, as Euclidean distance is defined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.operators.nearest_grid import NearestGrid
from orrery.operators.nearest_tree import NearestTree

# Upper bound on centroids held in one broadcast (3 x 8 bytes each).
MAX_BROADCAST_CENTROIDS = 2_000_000

# Upper bound on the rows x centroids distance matrix built at once in a task.
MATRIX_CELLS = 4_000_000

# From this many centroids on, a tree over them is faster than comparing all.
TREE_CENTROIDS = 1_000

# From this many centroids on, looking up the few that can be nearest is faster.
GRID_CENTROIDS = 8


@dataclass(frozen=True)
class CentroidSet:
    """An ordered centroid list: ``cid`` ascending with coordinates."""

    cid: np.ndarray
    cx: np.ndarray
    cy: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.cid, kind="stable")
        object.__setattr__(self, "cid", np.asarray(self.cid, dtype=np.int32)[order])
        object.__setattr__(self, "cx", np.asarray(self.cx, dtype=np.float64)[order])
        object.__setattr__(self, "cy", np.asarray(self.cy, dtype=np.float64)[order])

    def __len__(self) -> int:
        return len(self.cid)

    @staticmethod
    def from_rows(rows) -> "CentroidSet":
        rows = list(rows)
        return CentroidSet(
            np.array([r[0] for r in rows], dtype=np.int32),
            np.array([r[1] for r in rows], dtype=np.float64),
            np.array([r[2] for r in rows], dtype=np.float64),
        )

    @staticmethod
    def from_frame(df: DataFrame, cid: str = "cid", cx: str = "cx", cy: str = "cy",
                   limit: int = MAX_BROADCAST_CENTROIDS) -> "CentroidSet":
        """Collect a centroid table after checking that it is small enough to broadcast."""
        rows = df.select(cid, cx, cy).limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"centroid set has more than {limit} rows; too large to broadcast")
        bad = [r for r in rows if r[0] is None or r[1] is None or r[2] is None
               or not np.isfinite(r[1]) or not np.isfinite(r[2])]
        if bad:
            raise ValueError(f"centroids must have an id and finite coordinates: {bad[:3]}")
        return CentroidSet.from_rows(rows)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "cid int, cx double, cy double"
        return spark.createDataFrame(
            [(int(a), float(b), float(c)) for a, b, c in zip(self.cid, self.cx, self.cy)], schema)

    def as_dict(self) -> dict[int, tuple[float, float]]:
        return {int(a): (float(b), float(c)) for a, b, c in zip(self.cid, self.cx, self.cy)}


def _nearest_kernel(metric: str, cells: int):
    """Build a NumPy function (x, y, cid, cx, cy) -> (first, d1, second, d2).

    Self-contained so that it pickles by value into Python workers.
    """

    def kernel(xv, yv, cid, cx, cy, want_second):
        n, k = len(xv), len(cid)
        first = np.full(n, -1, dtype=np.int64)
        d1 = np.full(n, np.nan)
        second = np.full(n, -1, dtype=np.int64)
        d2 = np.full(n, np.nan)
        ok = np.isfinite(xv) & np.isfinite(yv)
        if k == 0:
            return first, d1, second, d2, ok
        step = max(1, cells // k)
        for s in range(0, n, step):
            px = xv[s:s + step, None]
            py = yv[s:s + step, None]
            dx = px - cx[None, :]
            dy = py - cy[None, :]
            if metric == "hypot":
                d = np.hypot(dx, dy)
            else:
                d = np.sqrt(dx * dx + dy * dy)
            d = np.where(np.isnan(d), np.inf, d)
            rows = np.arange(d.shape[0])
            j = np.argmin(d, axis=1)
            first[s:s + step] = cid[j]
            d1[s:s + step] = d[rows, j]
            if want_second and k > 1:
                d[rows, j] = np.inf
                j2 = np.argmin(d, axis=1)
                second[s:s + step] = cid[j2]
                d2[s:s + step] = d[rows, j2]
        return first, d1, second, d2, ok

    return kernel


def _tree_kernel():
    """The same function for many centroids; a task builds the tree once."""
    trees = []

    def kernel(xv, yv, cid, cx, cy, want_second):
        if not trees:
            trees.append(NearestTree(cx, cy))
        at, distance = trees[0].nearest(xv, yv)
        return cid[at], distance, None, None, at >= 0

    return kernel


def nearest_search(centroids: CentroidSet, metric: str = "sqrt") -> Callable[[np.ndarray, np.ndarray], tuple]:
    """A function from finite points to the numbers and distances of their nearest centroids.

    Worth its preparation on the driver where every point is searched, as in each step of k-means.
    """
    if len(centroids) == 0:
        raise ValueError("cannot assign points to an empty centroid set")
    numbers, cx, cy = np.arange(len(centroids)), centroids.cx, centroids.cy
    by_tree = len(centroids) >= TREE_CENTROIDS and metric == "sqrt"
    kernel = _tree_kernel() if by_tree else _nearest_kernel(metric, MATRIX_CELLS)

    def search(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return kernel(x, y, numbers, cx, cy, False)[:2]

    return NearestGrid(cx, cy, search).nearest if metric == "sqrt" and not by_tree and len(centroids) >= GRID_CENTROIDS else search


def nearest_struct(x: Column, y: Column, centroids: CentroidSet, with_second: bool = False,
                   metric: str = "sqrt") -> Column:
    """A struct column ``(cid, dist[, second_cid, second_dist])`` for each point.

    Null when a coordinate is null, NaN or infinite.
    """
    if len(centroids) == 0:
        raise ValueError("cannot assign points to an empty centroid set")
    if metric not in ("sqrt", "hypot"):
        raise ValueError(f"unknown metric {metric!r}")
    cid, cx, cy = centroids.cid, centroids.cx, centroids.cy
    kernel = _nearest_kernel(metric, MATRIX_CELLS)
    if len(centroids) >= TREE_CENTROIDS and metric == "sqrt" and not with_second:
        kernel = _tree_kernel()
    fields = [T.StructField("cid", T.IntegerType()), T.StructField("dist", T.DoubleType())]
    if with_second:
        fields += [T.StructField("second_cid", T.IntegerType()),
                   T.StructField("second_dist", T.DoubleType())]
    schema = T.StructType(fields)

    def assign(xs, ys):
        import pandas as pd

        xv = xs.to_numpy(dtype=np.float64, na_value=np.nan)
        yv = ys.to_numpy(dtype=np.float64, na_value=np.nan)
        first, d1, second, d2, ok = kernel(xv, yv, cid, cx, cy, with_second)
        out = {
            "cid": pd.array(np.where(ok, first, 0), dtype="Int32"),
            "dist": pd.array(d1, dtype="Float64"),
        }
        out["cid"][~ok] = pd.NA
        out["dist"][~ok] = pd.NA
        if with_second:
            has2 = ok & (second >= 0)
            out["second_cid"] = pd.array(np.where(has2, second, 0), dtype="Int32")
            out["second_dist"] = pd.array(d2, dtype="Float64")
            out["second_cid"][~has2] = pd.NA
            out["second_dist"][~has2] = pd.NA
        return pd.DataFrame(out)

    udf = F.pandas_udf(assign, returnType=schema)
    return udf(x.cast("double"), y.cast("double"))


def assign_nearest(points: DataFrame, centroids: CentroidSet, x: str = "x", y: str = "y",
                   with_second: bool = False, metric: str = "sqrt") -> DataFrame:
    """Add ``cid`` and ``dist`` (and the runner-up) to every point row."""
    tmp = "__nearest"
    out = points.withColumn(tmp, nearest_struct(F.col(x), F.col(y), centroids, with_second, metric))
    cols = ["cid", "dist"] + (["second_cid", "second_dist"] if with_second else [])
    return out.select(*points.columns, *[F.col(f"{tmp}.{c}").alias(c) for c in cols])


def nearest_in_sets(x: Column, y: Column, sets: list[CentroidSet], metric: str = "sqrt") -> Column:
    """For several centroid sets at once: a struct of two arrays, ``cids`` and ``dists``.

    Element i is the nearest centroid of ``sets[i]`` (lowest cid on ties) and its
    distance.  One pass over the points serves a whole k-means history or every
    start set, instead of one scan per set.  Null when a coordinate is null, NaN or
    infinite.
    """
    if any(len(s) == 0 for s in sets):
        raise ValueError("cannot assign points to an empty centroid set")
    arrays = [(s.cid, s.cx, s.cy) for s in sets]
    kernel = _nearest_kernel(metric, MATRIX_CELLS)
    schema = T.StructType([
        T.StructField("cids", T.ArrayType(T.IntegerType())),
        T.StructField("dists", T.ArrayType(T.DoubleType())),
    ])

    def assign(xs: pa.Array, ys: pa.Array) -> pa.Array:
        xv, yv = (v.fill_null(np.nan).to_numpy(zero_copy_only=False) for v in (xs, ys))
        cids = np.empty((len(xv), len(arrays)), np.int32)
        dists = np.empty((len(xv), len(arrays)))
        for i, (cid, cx, cy) in enumerate(arrays):
            cids[:, i], dists[:, i] = kernel(xv, yv, cid, cx, cy, False)[:2]
        offsets = pa.array(np.arange(len(xv) + 1, dtype=np.int32) * len(arrays))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values.ravel())) for values in (cids, dists)]
        unusable = pa.array(~(np.isfinite(xv) & np.isfinite(yv)))
        return pa.StructArray.from_arrays(lists, names=["cids", "dists"], mask=unusable)

    udf = F.arrow_udf(assign, returnType=schema)
    return udf(x.cast("double"), y.cast("double"))


def nearest_sql(points: DataFrame, centroids: CentroidSet, x: str = "x", y: str = "y",
                metric: str = "sqrt") -> DataFrame:
    """Pure-JVM twin of :func:`assign_nearest` for cross-checking.

    The centroids are inlined as literals and the first minimum of
    ``(dist, cid)`` structs is taken, which is the same lowest-cid tie rule.
    It stays inside whole-stage code generation but grows with k, so it is
    meant for small sets and tests.
    """
    from orrery.functions.geometry import euclidean

    cands = [
        F.struct(euclidean(F.col(x), F.col(y), F.lit(float(a)), F.lit(float(b)), metric).alias("dist"),
                 F.lit(int(c)).alias("cid"))
        for c, a, b in zip(centroids.cid, centroids.cx, centroids.cy)
    ]
    best = F.array_min(F.array(*cands))
    return points.withColumn("__best", best).select(
        *points.columns, F.col("__best.cid").alias("cid"), F.col("__best.dist").alias("dist"))


def partials_by_key(points: DataFrame, centroids: DataFrame, key: str, part: str) -> DataFrame:
    """Sums and counts of points per nearest centroid, among the centroids of the points' own key.

    ``points`` has ``key``, ``part``, ``x`` and ``y``; ``centroids`` has ``key``, ``part``, ``cid``,
    ``cx`` and ``cy``, repeated for every part.  The points of one key and part meet the
    key's centroids in one group, so a large key is dealt over as many tasks as it
    has parts.  Returns ``(key, cid, sx, sy, n)``, several rows per centroid.
    """
    kernel = _nearest_kernel("sqrt", MATRIX_CELLS)

    def sums(own: pa.Table, near: pa.Table) -> pa.Table:
        x, y = own["x"].to_numpy(), own["y"].to_numpy()
        cs = CentroidSet(near["cid"].to_numpy(), near["cx"].to_numpy(), near["cy"].to_numpy())
        cid = kernel(x, y, cs.cid, cs.cx, cs.cy, False)[0] if len(x) and len(cs) else np.empty(0, np.int64)
        found, at, n = np.unique(cid, return_inverse=True, return_counts=True)
        names = pa.repeat(own[key][0], len(found)) if len(found) else pa.array([], pa.string())
        return pa.table({key: names, "cid": found.astype(np.int32), "sx": np.bincount(at, x[: len(at)], len(found)),
                         "sy": np.bincount(at, y[: len(at)], len(found)), "n": n.astype(np.int64)})

    return (points.groupBy(key, part).cogroup(centroids.groupBy(key, part))
            .applyInArrow(sums, f"{key} string, cid int, sx double, sy double, n long"))


def distances_to_all(points: DataFrame, centroids: CentroidSet, keep: list[str],
                     x: str = "x", y: str = "y") -> DataFrame:
    """``(*keep, cid, dist)`` for every point and every centroid: points x k rows.

    Rows are generated next to the points, never by a join: the centroid list is
    broadcast into an Arrow-batched ``mapInPandas`` that emits the rows of each
    batch in chunks of at most ``MATRIX_CELLS``.
    """
    if len(centroids) == 0:
        raise ValueError("cannot measure distances to an empty centroid set")
    xc, yc = F.col(x), F.col(y)
    cid, cx, cy = centroids.cid, centroids.cx, centroids.cy
    k = len(cid)
    step = max(1, MATRIX_CELLS // k)
    src = points.select(*keep, xc.cast("double").alias("__x"), yc.cast("double").alias("__y"))
    fields = [f for f in src.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField("cid", T.IntegerType()), T.StructField("dist", T.DoubleType())])

    def emit(batches):
        import pandas as pd

        for b in batches:
            for s in range(0, len(b), step):
                part = b.iloc[s:s + step]
                px = part["__x"].to_numpy(dtype=np.float64, na_value=np.nan)
                py = part["__y"].to_numpy(dtype=np.float64, na_value=np.nan)
                dx = px[:, None] - cx[None, :]
                dy = py[:, None] - cy[None, :]
                out = {c: np.repeat(part[c].to_numpy(), k) for c in keep}
                out["cid"] = np.tile(cid, len(part)).astype(np.int32)
                out["dist"] = np.sqrt(dx * dx + dy * dy).ravel()
                yield pd.DataFrame(out, columns=[*keep, "cid", "dist"])

    return src.mapInPandas(emit, schema)
