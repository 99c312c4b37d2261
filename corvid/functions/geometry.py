"""Integer point geometry for the clustering jobs. Everything is 64-bit integer arithmetic; no
square root is taken, so distances compare exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """(x1 - x2)^2 + (y1 - y2)^2 in 64-bit integers."""
    dx = x1.cast("bigint") - x2.cast("bigint")
    dy = y1.cast("bigint") - y2.cast("bigint")
    return dx * dx + dy * dy


def centroid_array_sql(centroids: Sequence[tuple[int, int]]) -> str:
    """SQL text of a literal array of (x, y) structs; position i is cluster i. Centroids are few (k),
    so they travel inside the expression instead of through a join. Written as one SQL expression:
    building it call by call from Python costs far more than running it."""
    return "array(" + ", ".join(f"named_struct('x', {int(x)}L, 'y', {int(y)}L)"
                                for x, y in centroids) + ")"


def nearest_centroid(x: str, y: str, centroids: Sequence[tuple[int, int]]) -> Column:
    """struct(dist2, cluster) of the nearest centroid to the point in columns ``x``, ``y``; ties go
    to the lowest cluster because the smallest struct wins field by field."""
    dist = (f"(CAST(`{x}` AS BIGINT) - c.x) * (CAST(`{x}` AS BIGINT) - c.x)"
            f" + (CAST(`{y}` AS BIGINT) - c.y) * (CAST(`{y}` AS BIGINT) - c.y)")
    return F.expr(f"array_min(transform({centroid_array_sql(centroids)}, "
                  f"(c, i) -> named_struct('dist2', {dist}, 'cluster', i)))")
