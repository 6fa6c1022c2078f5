"""Nearest of many sites in the plane, for whole batches of points at once.

A balanced tree halves the sites at the median of the wider side until few are left.
A batch of points walks it together: at every node each point goes to its own side
first, and only those whose best distance reaches across go to the other.  With k
sites a point is compared with some hundred of them instead of all k.

Distances and ties are those of a full search: Euclidean, each operation rounded to
double, and the first of equally near sites.  A node is only skipped when it cannot
hold such a distance, because rounding keeps the order of numbers.
"""

from __future__ import annotations

import numpy as np

#: Sites that are compared one by one.
LEAF = 64


class NearestTree:
    """Sites in the order that decides ties."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.places = np.column_stack([x, y]).astype(np.float64)
        self.compared = 0
        self.root = self._node(np.arange(len(self.places)))

    def _node(self, members: np.ndarray) -> tuple:
        places = self.places[members]
        spread = np.ptp(places, axis=0) if len(members) else np.zeros(2)
        axis = int(spread[1] > spread[0])
        if len(members) <= LEAF or not spread[axis] > 0:
            # of sites at one place only the first can be the nearest
            kept = np.sort(members) if spread.any() else np.sort(members)[:1]
            return kept, self.places[kept]
        split = np.median(places[:, axis])
        low = places[:, axis] < split
        if not low.any():
            low = places[:, axis] <= split
        return axis, places[low, axis].max(), places[~low, axis].min(), self._node(members[low]), self._node(members[~low])

    def nearest(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest site of each point, and its distance; -1 and infinity for points that are not finite."""
        points = np.column_stack([x, y]).astype(np.float64)
        site, distance = np.full(len(points), -1), np.full(len(points), np.inf)
        if len(self.places):
            with np.errstate(over="ignore"):
                self._visit(self.root, points, np.flatnonzero(np.isfinite(points).all(axis=1)), site, distance)
        return site, distance

    def _visit(self, node: tuple, points: np.ndarray, who: np.ndarray, site: np.ndarray, distance: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 2:
            members, places = node
            self.compared += len(who) * len(members)
            for start in range(0, len(who), 16384):
                some = who[start : start + 16384]
                gaps = points[some, None] - places
                found = np.sqrt(gaps[..., 0] * gaps[..., 0] + gaps[..., 1] * gaps[..., 1])
                at = found.argmin(axis=1)
                near, number = found[np.arange(len(some)), at], members[at]
                better = (near < distance[some]) | ((near == distance[some]) & ((number < site[some]) | (site[some] < 0)))
                distance[some[better]], site[some[better]] = near[better], number[better]
            return
        axis, low_end, high_start, low, high = node
        own = points[who, axis]
        below = own - low_end < high_start - own
        for side, first, other, edge in ((below, low, high, high_start), (~below, high, low, low_end)):
            here = who[side]
            self._visit(first, points, here, site, distance)
            gap = points[here, axis] - edge
            self._visit(other, points, here[np.sqrt(gap * gap) <= distance[here]], site, distance)
