"""The tree over sites finds the same sites, distances and ties as a comparison with all of them."""

import numpy as np
import pytest

from orrery.operators import nearest
from orrery.operators.nearest import CentroidSet, assign_nearest
from orrery.operators.nearest_tree import NearestTree
from orrery.plans import files
from orrery.plans.observations import usable_points
from orrery.sources.tables import read_table


def full_search(x, y, sx, sy):
    dx, dy = x[:, None] - sx, y[:, None] - sy
    distance = np.sqrt(dx * dx + dy * dy)
    at = distance.argmin(axis=1)
    return at, distance[np.arange(len(x)), at]


@pytest.mark.parametrize("kind", ["spread", "lattice", "one place", "far", "line", "tiny"])
def test_tree_equals_full_search(kind):
    rng = np.random.default_rng(4)
    sites = rng.uniform(0, 1000, (3000, 2))
    if kind == "lattice":  # many ties, and every site twice
        sites = np.repeat(rng.permutation(np.stack(np.mgrid[0:30, 0:30], -1).reshape(-1, 2)) * 1.0, 2, axis=0)
    elif kind == "one place":
        sites[:2500] = 7.0
    elif kind == "far":
        sites[:20] *= 1e200
    elif kind == "line":
        sites[:, 0] = 3.0
    elif kind == "tiny":
        sites *= 1e-160
    points = np.r_[sites[rng.integers(0, len(sites), 700)], np.round(rng.uniform(-5, 35, (700, 2)) * 2) / 2, rng.uniform(-60000, 60000, (100, 2))]
    with np.errstate(over="ignore"):
        expected = full_search(*points.T, *sites.T)
    found = NearestTree(*sites.T).nearest(*points.T)
    np.testing.assert_array_equal(found[0], expected[0])
    np.testing.assert_array_equal(found[1], expected[1])


def test_tree_compares_few_sites():
    rng = np.random.default_rng(1)
    tree = NearestTree(*rng.uniform(0, 1000, (2, 100_000)))
    tree.nearest(*rng.uniform(0, 1000, (2, 5000)))
    assert tree.compared < 5000 * 500


def test_unusable_points_and_no_sites():
    tree = NearestTree(np.array([1.0]), np.array([1.0]))
    assert tree.nearest(np.array([np.nan, 1.0, np.inf]), np.array([0.0, 1.0, 0.0]))[0].tolist() == [-1, 0, -1]
    assert NearestTree(np.array([]), np.array([])).nearest(np.array([1.0]), np.array([1.0]))[0].tolist() == [-1]


def test_large_centroid_sets_assign_alike(spark, small, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = CentroidSet(np.arange(1500)[::-1], *np.round(rng.uniform(0, 1000, (2, 1500))))
    points = read_table(spark, small, "observations").select("obs_id", "x", "y")
    by_tree = sorted(map(repr, assign_nearest(points, centroids).collect()))
    monkeypatch.setattr(nearest, "TREE_CENTROIDS", 10**9)
    assert by_tree == sorted(map(repr, assign_nearest(points, centroids).collect()))


@pytest.mark.parametrize("part_sites", [1_000_000, 300])
def test_nearest_file_point(spark, small, part_sites):
    sites = sorted((r.file_name.encode(), r.line_no, r.x, r.y) for r in files.read_point_lines(spark, small).collect())
    points = sorted(map(tuple, usable_points(read_table(spark, small, "observations")).collect()))
    at, distance = full_search(*np.array([p[1:] for p in points]).T, *np.array([s[2:] for s in sites]).T)
    expected = [(p[0], sites[i][0].decode(), sites[i][1], d) for p, i, d in zip(points, at, distance.tolist())]
    assert sorted(map(tuple, files.nearest_file_point(spark, small, part_sites).collect())) == expected
