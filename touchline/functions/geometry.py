"""Distances and rectangle tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v) -> Column:
    return F.col(v) if isinstance(v, str) else v


def distance_3d(ax, ay, az, bx, by, bz) -> Column:
    """Euclidean distance between two points."""
    dx, dy, dz = _c(ax) - _c(bx), _c(ay) - _c(by), _c(az) - _c(bz)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def distance_2d(ax, ay, bx, by) -> Column:
    """Distance in the x-y plane."""
    dx, dy = _c(ax) - _c(bx), _c(ay) - _c(by)
    return F.sqrt(dx * dx + dy * dy)


def in_box(x, y, xmin, xmax, ymin, ymax) -> Column:
    """1 if (x, y) lies strictly inside the box, else 0 (nulls give 0)."""
    inside = (_c(x) > xmin) & (_c(x) < xmax) & (_c(y) > ymin) & (_c(y) < ymax)
    return F.when(inside, F.lit(1)).otherwise(F.lit(0))


def in_rect(x, y, rect) -> Column:
    """1 if (x, y) lies strictly inside a rectangle struct(xmin, xmax, ymin, ymax)."""
    r = _c(rect)
    return in_box(x, y, r.getField("xmin"), r.getField("xmax"),
                  r.getField("ymin"), r.getField("ymax"))
