"""Rectangles that cover the plane, so that points meet only the sites near them.

The plane is cut into upright strips and each strip into tiles, at places of a sample of
the sites, so that all tiles hold about equally many.  The nearest site in a point's own
tile bounds its distance.  Other tiles matter only where they begin within that distance,
which few do.
"""

from __future__ import annotations

import numpy as np

#: Comparisons of points with tiles that are held at once.
CELLS = 2_000_000


def _cuts(places: np.ndarray, parts: int) -> np.ndarray:
    """Up to ``parts - 1`` places that cut the others into parts of about equal size, none of them empty."""
    places = np.sort(places)
    cuts = np.unique(places[np.arange(1, parts) * len(places) // parts])
    return cuts[cuts > places[0]]


class Tiles:
    """About ``number`` tiles with equal shares of the sampled sites; each holds at least one of these."""

    def __init__(self, x: np.ndarray, y: np.ndarray, number: int):
        strips = max(1, round(number**0.5))
        self.x = _cuts(x, strips)
        strip = np.searchsorted(self.x, x, side="right")
        self.y = [_cuts(own, max(1, round(number * len(own) / len(y)))) for own in (y[strip == i] for i in range(len(self.x) + 1))]
        self.first = np.cumsum([0] + [len(cuts) + 1 for cuts in self.y])
        sides = np.r_[-np.inf, self.x, np.inf]
        across = np.diff(self.first)
        self.left, self.right = np.repeat(sides[:-1], across), np.repeat(sides[1:], across)
        self.low = np.concatenate([np.r_[-np.inf, cuts] for cuts in self.y])
        self.high = np.concatenate([np.r_[cuts, np.inf] for cuts in self.y])

    def of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of the tile that each point lies in."""
        strip, tile = np.searchsorted(self.x, x, side="right"), np.empty(len(x), np.int32)
        for i in np.unique(strip):
            here = strip == i
            tile[here] = self.first[i] + np.searchsorted(self.y[i], y[here], side="right")
        return tile

    def within(self, x: np.ndarray, y: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and another tile than its own that can hold a site at no more than ``distance``.

        Gaps are rounded like distances, and rounding keeps the order of numbers, so no site is missed.
        """
        own = self.of(x, y)
        edge = np.minimum(np.minimum(x - self.left[own], self.right[own] - x), np.minimum(y - self.low[own], self.high[own] - y))
        near = np.flatnonzero(np.sqrt(edge * edge) <= distance)
        points, tiles = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        step = max(1, CELLS // len(self.left))
        for start in range(0, len(near), step):
            some = near[start : start + step]
            px, py = x[some, None], y[some, None]
            dx = np.maximum(np.maximum(self.left - px, px - self.right), 0.0)
            dy = np.maximum(np.maximum(self.low - py, py - self.high), 0.0)
            at, tile = np.nonzero(np.sqrt(dx * dx + dy * dy) <= distance[some, None])
            other = tile != own[some[at]]
            points.append(some[at[other]])
            tiles.append(tile[other])
        return np.concatenate(points), np.concatenate(tiles)
