"""Polygon geometry as column expressions (higher-order array functions).

Polygons are arrays of struct<x, y> in image pixels, taken in vertex order and
closed implicitly from the last vertex back to the first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drawing colours (B, G, R) of zones 1 to 6; other zones are white.
ZONE_COLORS = {
    1: (0, 255, 0),
    2: (255, 0, 0),
    3: (0, 165, 255),
    4: (255, 255, 0),
    5: (255, 0, 255),
    6: (0, 255, 255),
}
DEFAULT_COLOR = (255, 255, 255)


def box_center(x1: Column, y1: Column, x2: Column, y2: Column) -> tuple[Column, Column]:
    """Centre of a box: where a tracked person is anchored."""
    return (x1 + x2) / F.lit(2.0), (y1 + y2) / F.lit(2.0)


def edges(polygon: Column) -> Column:
    """Array of struct(a, b) edges, including the closing edge last -> first."""
    n = F.size(polygon)
    rotated = F.concat(F.slice(polygon, 2, n), F.slice(polygon, 1, 1))
    return F.zip_with(polygon, rotated, lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _on_edge(px: Column, py: Column, e: Column) -> Column:
    x1, y1, x2, y2 = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
    collinear = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == F.lit(0.0)
    within = (
        (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    )
    return collinear & within


def _crosses(px: Column, py: Column, e: Column) -> Column:
    """The horizontal ray from the point to +x crosses this edge (half-open in y)."""
    x1, y1, x2, y2 = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
    straddles = (y1 > py) != (y2 > py)
    side = (px - x1) * (y2 - y1) - (py - y1) * (x2 - x1)
    left_of_edge = F.when(y2 > y1, side < F.lit(0.0)).otherwise(side > F.lit(0.0))
    return straddles & left_of_edge


def point_in_polygon(px: Column, py: Column, polygon: Column) -> Column:
    """Strict interior test: on no edge, and an odd number of ray crossings.

    Points on an edge or a vertex are outside.  A null polygon or one with
    fewer than three vertices contains nothing.
    """
    es = edges(polygon)
    on_boundary = F.exists(es, lambda e: _on_edge(px, py, e))
    crossings = F.aggregate(es, F.lit(0), lambda acc, e: acc + F.when(_crosses(px, py, e), 1).otherwise(0))
    usable = polygon.isNotNull() & (F.size(polygon) >= 3)
    return F.coalesce(usable & ~on_boundary & (crossings % 2 == 1), F.lit(False))


def bounding_box(polygon: Column) -> Column:
    """struct(min_x, min_y, max_x, max_y) of a polygon's vertices."""
    xs = F.transform(polygon, lambda p: p["x"])
    ys = F.transform(polygon, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )


def closed_ring(polygon: Column) -> Column:
    """The vertices with the first appended unless the last already equals it."""
    first = F.get(polygon, 0)
    last = F.get(polygon, F.size(polygon) - 1)
    return F.when(first == last, polygon).otherwise(F.concat(polygon, F.array(first)))


def ring_centroid(ring: Column) -> Column:
    """struct(x, y) area centroid of a closed ring (shoelace), null for zero area."""
    n = F.size(ring)
    pairs = F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def cross(e):
        return e["a"]["x"] * e["b"]["y"] - e["b"]["x"] * e["a"]["y"]

    zero = F.lit(0.0)
    twice_area = F.aggregate(pairs, zero, lambda acc, e: acc + cross(e))
    sx = F.aggregate(pairs, zero, lambda acc, e: acc + (e["a"]["x"] + e["b"]["x"]) * cross(e))
    sy = F.aggregate(pairs, zero, lambda acc, e: acc + (e["a"]["y"] + e["b"]["y"]) * cross(e))
    ok = twice_area != zero
    return F.when(ok, F.struct((sx / (F.lit(3.0) * twice_area)).alias("x"), (sy / (F.lit(3.0) * twice_area)).alias("y")))


def zone_color(zone_id: Column) -> Column:
    """Palette colour (B, G, R) of a zone id."""
    palette = F.create_map(*[x for k, rgb in ZONE_COLORS.items() for x in (F.lit(k).cast("long"), F.array(*[F.lit(c) for c in rgb]))])
    return F.coalesce(F.try_element_at(palette, zone_id.cast("long")), F.array(*[F.lit(c) for c in DEFAULT_COLOR]))
