"""Searching a point's own tile and those within its distance finds what a search of all sites finds."""

import numpy as np
import pytest

from orrery.operators.nearest_tiles import Tiles


@pytest.mark.parametrize("kind", ["spread", "line", "lattice", "one place"])
def test_no_nearer_site_in_other_tiles(kind):
    rng = np.random.default_rng(3)
    sites = rng.uniform(0, 100, (4000, 2))
    if kind == "line":
        sites[:, 0] = 3.0
    elif kind == "lattice":  # many sites on the borders of tiles
        sites = np.floor(sites / 5)
    elif kind == "one place":
        sites[:] = 7.0
    tiles = Tiles(*sites[::4].T, 40)
    home = tiles.of(*sites.T)
    assert set(home) == set(range(len(tiles.left)))  # no tile is empty, so each bounds the distance
    points = np.r_[rng.uniform(-20, 120, (500, 2)), sites[:200]]
    gaps = np.sqrt(((points[:, None] - sites) ** 2).sum(axis=2))
    own = tiles.of(*points.T)
    bound = np.array([gap[home == tile].min() for gap, tile in zip(gaps, own)])
    searched = set(zip(*(part.tolist() for part in tiles.within(*points.T, bound)))) | set(enumerate(own.tolist()))
    assert all((i, tile) in searched for i, gap in enumerate(gaps) for tile in set(home[gap == gap.min()].tolist()))


def test_points_among_sites_meet_few_tiles():
    rng = np.random.default_rng(1)
    tiles = Tiles(*rng.uniform(0, 1000, (2, 50_000)), 100)
    assert len(tiles.left) == 100
    assert len(tiles.within(*rng.uniform(0, 1000, (2, 5000)), np.full(5000, 2.0))[0]) < 500
