"""Distance expressions between a point and a centroid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean(x: Column, y: Column, cx: Column, cy: Column, metric: str = "sqrt") -> Column:
    """Euclidean distance: root of the summed squares, or ``hypot``.

    The two formulas can differ in the last bit; ``sqrt`` is the default because
    it is what SQL engines compute for ``sqrt(dx*dx + dy*dy)``.
    """
    dx, dy = x - cx, y - cy
    if metric == "hypot":
        return F.hypot(dx, dy)
    if metric != "sqrt":
        raise ValueError(f"unknown metric {metric!r}")
    return F.sqrt(dx * dx + dy * dy)
