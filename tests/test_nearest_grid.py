"""Looking up the few sites that can be nearest, against a search of all; and the steps of k-means that rely on it."""

import numpy as np
import pytest

from orrery.operators.kmeans import cluster_sums, kmeans_run, packed_points
from orrery.operators.nearest import CentroidSet, nearest_search
from orrery.plans import clustering

rng = np.random.default_rng(5)
SITES = {
    "scattered": rng.uniform(0, 1000, (100, 2)),
    "lattice with equal distances": np.stack(np.meshgrid(np.arange(8.0), np.arange(8.0)), -1).reshape(-1, 2),
    "repeated and far": np.concatenate([np.repeat(rng.normal(0, 1, (12, 2)), 2, axis=0), [[2e4, -6e4]]]),
    "too far for squares": np.concatenate([rng.normal(0, 1, (12, 2)), [[1e200, 0.0]]]),
    "one place": np.ones((9, 2)),
}


def full_search(x, y, sites):
    dx, dy = x[:, None] - sites[:, 0], y[:, None] - sites[:, 1]
    with np.errstate(over="ignore"):
        distance = np.sqrt(dx * dx + dy * dy)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("name", SITES)
def test_finds_what_a_full_search_finds(name):
    sites = SITES[name]
    near = sites[rng.integers(0, len(sites), 3000)] + rng.normal(0, 1, (3000, 2))
    between = (sites[rng.integers(0, len(sites), 3000)] + sites[rng.integers(0, len(sites), 3000)]) / 2
    x, y = np.concatenate([near, between, sites, rng.normal(0, 1e6, (500, 2))]).T
    at, distance = nearest_search(CentroidSet(np.arange(len(sites)), *sites.T))(x, y)
    expected, least = full_search(x, y, sites)
    assert (at == expected).all() and (distance == least).all()


def test_few_points_meet_every_site():
    sites = SITES["scattered"]
    search = nearest_search(CentroidSet(np.arange(100), *sites.T)).__self__
    met, whole = [], search.search
    search.search = lambda x, y: (met.append(len(x)), whole(x, y))[1]
    search.nearest(*rng.uniform(0, 1000, (2, 20_000)))
    assert sum(met) < 1000


def test_one_row_per_task_and_cluster(spark):
    points = np.concatenate([rng.uniform(0, 1000, (5000, 2)), [[np.nan, 1.0], [1.0, np.inf]]])
    frame = spark.createDataFrame([tuple(map(float, p)) for p in points] + [(None, 1.0)], "x double, y double")
    old, new = (CentroidSet(np.arange(100) * 2, *(SITES["scattered"] + shift).T) for shift in (0, 3))
    found = {r.cid: r for r in cluster_sums(packed_points(frame), [new], before=(old, nearest_search(old))).collect()}
    x, y = points[:5000].T
    at, distance = full_search(x, y, SITES["scattered"] + 3)
    moved = at != full_search(x, y, SITES["scattered"])[0]
    for cid, row in found.items():
        own = at == cid // 2
        assert (row.n, row.moved) == (own.sum(), moved[own].sum())
        assert np.allclose([row.sx, row.sy, row.sse], [x[own].sum(), y[own].sum(), (distance[own] ** 2).sum()])
    assert sum(r.n for r in found.values()) == 5000


def test_runs_in_step_equal_single_runs_without_a_row_per_point_and_run(spark, monkeypatch):
    monkeypatch.delattr(clustering, "nearest_in_sets")
    frame = spark.createDataFrame([tuple(map(float, p)) for p in rng.uniform(0, 1000, (2000, 2))], "x double, y double")
    starts = [CentroidSet(np.arange(len(s)), *s.T) for s in (SITES["scattered"], SITES["scattered"][:3])]
    for run, start in zip(clustering.lockstep_runs(frame, starts, 2), starts):
        single = kmeans_run(frame, start, 2)
        for a, b in zip(run.steps, single.steps):
            assert a.n.tolist() == b.n.tolist() and a.centroids.cid.tolist() == b.centroids.cid.tolist()
            assert np.allclose([a.centroids.cx, a.centroids.cy], [b.centroids.cx, b.centroids.cy])
