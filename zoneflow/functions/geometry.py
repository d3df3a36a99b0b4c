"""Planar geometry on ``array<struct<x, y>>`` polygons as column expressions.

Polygons are vertex lists in order, not closed.  Containment is strict: a
point on an edge or a vertex is outside.  Everything is built from Spark
higher-order functions, so it runs inside the JVM on any polygon, convex or
not; axis-aligned rectangles take a comparison-only fast path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edges(poly: Column) -> Column:
    """array<struct<a, b>> of consecutive vertex pairs, closing the ring."""
    n = F.size(poly)
    return F.transform(
        poly, lambda p, i: F.struct(p.alias("a"), F.element_at(poly, (i + 1) % n + 1).alias("b")))


def shoelace_area(poly: Column) -> Column:
    """Absolute polygon area by the shoelace rule (ring closed implicitly)."""
    twice = F.aggregate(
        _edges(poly), F.lit(0.0),
        lambda acc, e: acc + (e["a"]["x"] * e["b"]["y"] - e["b"]["x"] * e["a"]["y"]))
    return F.abs(twice) / F.lit(2.0)


def min_x(poly: Column) -> Column:
    return F.array_min(F.transform(poly, lambda p: p["x"]))


def max_x(poly: Column) -> Column:
    return F.array_max(F.transform(poly, lambda p: p["x"]))


def min_y(poly: Column) -> Column:
    return F.array_min(F.transform(poly, lambda p: p["y"]))


def max_y(poly: Column) -> Column:
    return F.array_max(F.transform(poly, lambda p: p["y"]))


def is_axis_rectangle(poly: Column) -> Column:
    """True for a 4-vertex polygon whose edges are all horizontal or vertical
    and whose area equals its bounding box: strict containment is then the
    strict bounding-box test."""
    axis_edges = F.forall(
        _edges(poly),
        lambda e: (e["a"]["x"] == e["b"]["x"]) | (e["a"]["y"] == e["b"]["y"]))
    box = (max_x(poly) - min_x(poly)) * (max_y(poly) - min_y(poly))
    return (F.size(poly) == 4) & axis_edges & (shoelace_area(poly) == box) & (box > 0)


def strictly_contains(poly: Column, x: Column, y: Column) -> Column:
    """Even-odd ray test for the interior, excluding points on the boundary."""
    edges = _edges(poly)

    def on_edge(e):
        ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        return ((cross == 0)
                & (x >= F.least(ax, bx)) & (x <= F.greatest(ax, bx))
                & (y >= F.least(ay, by)) & (y <= F.greatest(ay, by)))

    def crossing(acc, e):
        ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
        straddles = (ay > y) != (by > y)
        hit = straddles & (x < (bx - ax) * (y - ay) / F.when(straddles, by - ay).otherwise(F.lit(1.0)) + ax)
        return acc + F.when(hit, F.lit(1)).otherwise(F.lit(0))

    crossings = F.aggregate(edges, F.lit(0), crossing)
    return (crossings % 2 == 1) & ~F.exists(edges, on_edge)


def zone_contains(zone, x: Column, y: Column) -> Column:
    """Strict containment for a zone carrying precomputed bounds.

    ``zone`` maps a field name (``min_x``, ``max_x``, ``min_y``, ``max_y``,
    ``is_rect``, ``polygon``) to a column.  The strict box test is cheap and
    whole-stage compiled, so the polygon test only runs for non-rectangular
    zones whose box holds the point.
    """
    in_box = ((x > zone("min_x")) & (x < zone("max_x"))
              & (y > zone("min_y")) & (y < zone("max_y")))
    return in_box & (zone("is_rect") | strictly_contains(zone("polygon"), x, y))


def edge_columns(poly: Column, k: int) -> list[Column]:
    """The polygon's edges as plain, non-null columns, ``EDGE_FIELDS`` per edge.

    Edge i joins vertex i to vertex i+1 (the last one closes the ring).
    Polygons with fewer than ``k`` vertices are padded with the degenerate
    edge (v0, v0), which never crosses a ray and lies on the boundary only
    at v0, itself a vertex.  Everything that depends on the edge alone
    (differences, bounds, a divisor that is never zero) is computed here, on
    the small zone side, so the per-point test compiles to a short run of
    arithmetic inside whole-stage codegen.
    """
    n = F.size(poly)
    cols = []
    for i in range(k):
        a = F.when(F.lit(i) < n, F.element_at(poly, i + 1)).otherwise(F.element_at(poly, 1))
        b = (F.when(F.lit(i + 1) < n, F.element_at(poly, i + 2))
             .otherwise(F.element_at(poly, 1)))
        ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
        values = {"ax": ax, "ay": ay, "by": by, "dx": bx - ax, "dy": by - ay,
                  "sdy": F.when(by != ay, by - ay).otherwise(F.lit(1.0)),
                  "lox": F.least(ax, bx), "hix": F.greatest(ax, bx),
                  "loy": F.least(ay, by), "hiy": F.greatest(ay, by)}
        cols += [F.coalesce(v, F.lit(0.0)).alias(f"{name}{i}") for name, v in values.items()]
    return cols


def edge_tests(edge, k: int, x: Column, y: Column) -> tuple[Column, Column]:
    """Whether a ray from the point crosses an odd number of edges, and whether
    the point lies on an edge or vertex, over precomputed edges.

    ``edge(name)`` returns the column of one edge field (``ax0`` ... ``hiy{k-1}``).
    The arithmetic is that of :func:`strictly_contains`: the crossing abscissa
    is ``(bx - ax) * (y - ay) / (by - ay) + ax`` and a point is on an edge when
    the cross product is 0 inside the edge's bounds.
    """
    crossings = F.lit(0)
    on_boundary = F.lit(False)
    for i in range(k):
        ax, ay, by = edge(f"ax{i}"), edge(f"ay{i}"), edge(f"by{i}")
        dx, dy, sdy = edge(f"dx{i}"), edge(f"dy{i}"), edge(f"sdy{i}")
        straddles = (ay > y) != (by > y)
        hit = straddles & (x < dx * (y - ay) / sdy + ax)
        crossings = crossings + hit.cast("int")
        on_boundary = on_boundary | ((dx * (y - ay) - dy * (x - ax) == 0)
                                     & (x >= edge(f"lox{i}")) & (x <= edge(f"hix{i}"))
                                     & (y >= edge(f"loy{i}")) & (y <= edge(f"hiy{i}")))
    return crossings % 2 == 1, on_boundary


def strictly_contains_edges(edge, k: int, x: Column, y: Column) -> Column:
    """Even-odd interior test over precomputed edges, boundary excluded."""
    odd, on_boundary = edge_tests(edge, k, x, y)
    return odd & ~on_boundary
