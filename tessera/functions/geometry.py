"""Column expressions for planar geometry.

Every function takes and returns ``pyspark.sql.Column`` objects and is built
only from Spark's own expressions (arithmetic, ``greatest``/``least`` and the
higher-order array functions), so the work stays in the JVM and inside
whole-stage code generation where Spark can generate it.

Shapes are plain columns:

* point   ``x, y``
* box     ``x0, y0, x1, y1`` (closed, low corner first)
* circle  ``cx, cy, r``
* ring    ``array<struct<x: double, y: double>>``, closed (last vertex = first)

Distances are Euclidean and written with ``a * a`` rather than ``pow`` so the
same text gives the same doubles in other SQL engines.  Squares are summed in
coordinate order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | float | int


def _c(value: ColumnLike) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def sq(value: ColumnLike) -> Column:
    v = _c(value)
    return v * v


def point_dist(x: ColumnLike, y: ColumnLike, qx: ColumnLike, qy: ColumnLike) -> Column:
    """Distance between two points."""
    dx = _c(x) - _c(qx)
    dy = _c(y) - _c(qy)
    return F.sqrt(dx * dx + dy * dy)


def gap(lo: ColumnLike, hi: ColumnLike, v: ColumnLike) -> Column:
    """Distance from ``v`` to the closed interval ``[lo, hi]`` (0 inside)."""
    return F.greatest(_c(lo) - _c(v), F.lit(0.0), _c(v) - _c(hi))


def point_box_dist(x, y, x0, y0, x1, y1) -> Column:
    """Distance from a point to a closed box, 0 inside or on the box."""
    dx = gap(x0, x1, x)
    dy = gap(y0, y1, y)
    return F.sqrt(dx * dx + dy * dy)


def box_box_dist(ax0, ay0, ax1, ay1, bx0, by0, bx1, by1) -> Column:
    """Distance between two closed boxes, 0 when they touch or overlap."""
    dx = F.greatest(_c(ax0) - _c(bx1), F.lit(0.0), _c(bx0) - _c(ax1))
    dy = F.greatest(_c(ay0) - _c(by1), F.lit(0.0), _c(by0) - _c(ay1))
    return F.sqrt(dx * dx + dy * dy)


def boxes_overlap(ax0, ay0, ax1, ay1, bx0, by0, bx1, by1) -> Column:
    """Closed boxes share at least one point."""
    return ((_c(ax0) <= _c(bx1)) & (_c(bx0) <= _c(ax1))
            & (_c(ay0) <= _c(by1)) & (_c(by0) <= _c(ay1)))


def in_box(x, y, x0, y0, x1, y1) -> Column:
    """Point inside the closed box, edges included."""
    return _c(x).between(_c(x0), _c(x1)) & _c(y).between(_c(y0), _c(y1))


def furthest_corner_dist(qx, qy, x0, y0, x1, y1) -> Column:
    """Distance from a point to the farthest corner of a box."""
    fx = F.greatest(F.abs(_c(qx) - _c(x0)), F.abs(_c(qx) - _c(x1)))
    fy = F.greatest(F.abs(_c(qy) - _c(y0)), F.abs(_c(qy) - _c(y1)))
    return F.sqrt(fx * fx + fy * fy)


def circle_gap(centre_dist: Column, r: ColumnLike) -> Column:
    """Distance outside a circle given the distance to its centre, clamped at 0."""
    return F.greatest(F.lit(0.0), centre_dist - _c(r))


def vector_dist(a: ColumnLike, b: ColumnLike | Sequence[float], dims: int) -> Column:
    """Euclidean distance of two ``array<double>`` columns of length ``dims``.

    Unrolled over the positions so the sum is a flat expression that code
    generation compiles; positions are added in index order.
    """
    av = _c(a)
    if isinstance(b, (list, tuple)):
        terms = [(F.get(av, i) - F.lit(float(b[i]))) for i in range(dims)]
    else:
        bv = _c(b)
        terms = [(F.get(av, i) - F.get(bv, i)) for i in range(dims)]
    total = terms[0] * terms[0]
    for t in terms[1:]:
        total = total + t * t
    return F.sqrt(total)


# ---------------------------------------------------------------------------
# Rings (polygons)
# ---------------------------------------------------------------------------

def ring_edges(ring: ColumnLike) -> Column:
    """Edges of a closed ring as ``array<struct<ax, ay, bx, by>>``.

    Edge i joins vertex i to vertex i + 1.  Only meaningful for valid rings
    (at least 4 entries, closed).
    """
    r = _c(ring)
    return F.transform(
        F.sequence(F.lit(0), F.size(r) - 2),
        lambda i: F.struct(
            r[i]["x"].alias("ax"), r[i]["y"].alias("ay"),
            r[i + 1]["x"].alias("bx"), r[i + 1]["y"].alias("by")))


def _seg_point_dist(e: Column, px: Column, py: Column) -> Column:
    """Distance from a point to the closed segment ``e``."""
    ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
    ex = bx - ax
    ey = by - ay
    len2 = ex * ex + ey * ey
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), ((px - ax) * ex + (py - ay) * ey) / len2))).otherwise(F.lit(0.0))
    dx = px - (ax + t * ex)
    dy = py - (ay + t * ey)
    return F.sqrt(dx * dx + dy * dy)


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    """Sign of the cross product (b - a) x (c - a): -1, 0 or 1."""
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_segment(e: Column, px: Column, py: Column) -> Column:
    """Point lies on the closed segment (exact for exactly representable input)."""
    ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return ((cross == 0)
            & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))


def _crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """Edge crosses the horizontal ray from the point towards +x (even-odd rule)."""
    ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
    straddles = (ay > py) != (by > py)
    # Only evaluated where the edge straddles, so by != ay.
    x_at = F.when(straddles, (bx - ax) * (py - ay) / (by - ay) + ax)
    return straddles & (px < x_at)


def ring_crossings(edges: ColumnLike, px: ColumnLike, py: ColumnLike) -> Column:
    """Number of ring edges crossed by the ray from the point towards +x."""
    pxc, pyc = _c(px), _c(py)
    return F.size(F.filter(_c(edges), lambda e: _crosses_ray(e, pxc, pyc)))


def on_ring(edges: ColumnLike, px: ColumnLike, py: ColumnLike) -> Column:
    """Point lies on an edge or vertex of the ring."""
    pxc, pyc = _c(px), _c(py)
    return F.exists(_c(edges), lambda e: _on_segment(e, pxc, pyc))


def ring_contains(edges: ColumnLike, px: ColumnLike, py: ColumnLike) -> Column:
    """Point strictly inside the ring by the even-odd rule; boundary excluded."""
    return ((ring_crossings(edges, px, py) % 2 == 1)
            & ~on_ring(edges, px, py))


def ring_edge_dist(edges: ColumnLike, px: ColumnLike, py: ColumnLike) -> Column:
    """Smallest distance from the point to any ring edge (0 on the boundary)."""
    pxc, pyc = _c(px), _c(py)
    return F.array_min(F.transform(_c(edges), lambda e: _seg_point_dist(e, pxc, pyc)))


def point_ring_dist(edges: ColumnLike, px: ColumnLike, py: ColumnLike) -> Column:
    """0 strictly inside the ring, else the distance to its nearest edge."""
    inside = ring_crossings(edges, px, py) % 2 == 1
    return F.when(inside, F.lit(0.0)).otherwise(ring_edge_dist(edges, px, py))


def ring_dist_over_edges(edge: Column, px: ColumnLike, py: ColumnLike) -> Column:
    """``point_ring_dist`` as an aggregate over one row per ring edge.

    Unlike the array functions, flat rows run in generated code, which pays
    for rings of many vertices.
    """
    pxc, pyc = _c(px), _c(py)
    inside = F.sum(_crosses_ray(edge, pxc, pyc).cast("int")) % 2 == 1
    return F.when(inside, F.lit(0.0)).otherwise(F.min(_seg_point_dist(edge, pxc, pyc)))


def ring_box_bound(edge: Column, x0, y0, x1, y1) -> Column:
    """At most the distance from a ring to a closed box, as an aggregate over one row per ring edge.

    0 when the box lies inside the ring, else the distance to the nearest
    bounding box of an edge.
    """
    inside = F.sum(_crosses_ray(edge, _c(x0), _c(y0)).cast("int")) % 2 == 1
    ax, ay, bx, by = edge["ax"], edge["ay"], edge["bx"], edge["by"]
    gap_ = box_box_dist(F.least(ax, bx), F.least(ay, by), F.greatest(ax, bx), F.greatest(ay, by), x0, y0, x1, y1)
    return F.when(inside, F.lit(0.0)).otherwise(F.min(gap_))


def ring_within(edges: ColumnLike, px: ColumnLike, py: ColumnLike, r: float) -> Column:
    """``point_ring_dist(edges, px, py) <= r`` for r >= 0, evaluated with less work.

    The nearest edge is within r exactly when some edge is, so the test
    stops at the first such edge (``exists``) instead of measuring every
    edge; used as the filter, it leaves the full distance to the rows kept.
    """
    pxc, pyc = _c(px), _c(py)
    inside = ring_crossings(edges, pxc, pyc) % 2 == 1
    return inside | F.exists(_c(edges), lambda e: _seg_point_dist(e, pxc, pyc) <= F.lit(float(r)))


def _seg_box_meet(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Closed segment meets closed box (separating axis test)."""
    ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
    bbox = ((F.least(ax, bx) <= x1) & (F.greatest(ax, bx) >= x0)
            & (F.least(ay, by) <= y1) & (F.greatest(ay, by) >= y0))
    nx = ay - by
    ny = bx - ax
    s = [nx * (cx - ax) + ny * (cy - ay)
         for cx, cy in ((x0, y0), (x1, y0), (x0, y1), (x1, y1))]
    return bbox & (F.least(*s) <= 0) & (F.greatest(*s) >= 0)


def ring_meets_box(edges: ColumnLike, x0, y0, x1, y1) -> Column:
    """Ring and closed box intersect, boundaries included.

    True when an edge meets the box (which covers a vertex inside the box) or
    the box lies inside the ring; with no edge meeting the box, one corner
    decides the latter.
    """
    e_ = _c(edges)
    bx0, by0, bx1, by1 = _c(x0), _c(y0), _c(x1), _c(y1)
    edge_hit = F.exists(e_, lambda e: _seg_box_meet(e, bx0, by0, bx1, by1))
    corner_inside = ring_crossings(e_, bx0, by0) % 2 == 1
    return edge_hit | corner_inside


def ring_box_dist(edges: ColumnLike, x0, y0, x1, y1) -> Column:
    """0 when ring and box intersect, else the smallest edge-to-box distance.

    For disjoint convex pieces the minimum is reached at a vertex of one of
    them: a ring vertex against the box, or a box corner against an edge.
    """
    e_ = _c(edges)
    bx0, by0, bx1, by1 = _c(x0), _c(y0), _c(x1), _c(y1)
    vertex_min = F.array_min(F.transform(
        e_, lambda e: point_box_dist(e["ax"], e["ay"], bx0, by0, bx1, by1)))
    corner_min = F.least(*[ring_edge_dist(e_, cx, cy)
                           for cx, cy in ((bx0, by0), (bx1, by0), (bx0, by1), (bx1, by1))])
    return F.when(ring_meets_box(e_, bx0, by0, bx1, by1), F.lit(0.0)).otherwise(
        F.least(vertex_min, corner_min))


def _segs_meet(e: Column, f: Column) -> Column:
    """Two closed segments share a point."""
    ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
    cx, cy, dx, dy = f["ax"], f["ay"], f["bx"], f["by"]
    bbox = ((F.least(ax, bx) <= F.greatest(cx, dx)) & (F.least(cx, dx) <= F.greatest(ax, bx))
            & (F.least(ay, by) <= F.greatest(cy, dy)) & (F.least(cy, dy) <= F.greatest(ay, by)))
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    return bbox & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def rings_meet(edges_a: ColumnLike, edges_b: ColumnLike) -> Column:
    """Two rings intersect: an edge pair meets, or one holds a vertex of the other."""
    ea, eb = _c(edges_a), _c(edges_b)
    edge_hit = F.exists(ea, lambda e: F.exists(eb, lambda f: _segs_meet(e, f)))
    a_in_b = ring_crossings(eb, ea[0]["ax"], ea[0]["ay"]) % 2 == 1
    b_in_a = ring_crossings(ea, eb[0]["ax"], eb[0]["ay"]) % 2 == 1
    return edge_hit | a_in_b | b_in_a


def rings_dist(edges_a: ColumnLike, edges_b: ColumnLike) -> Column:
    """0 when the rings intersect, else the smallest vertex-to-edge distance."""
    ea, eb = _c(edges_a), _c(edges_b)
    a_to_b = F.array_min(F.transform(ea, lambda e: ring_edge_dist(eb, e["ax"], e["ay"])))
    b_to_a = F.array_min(F.transform(eb, lambda f: ring_edge_dist(ea, f["ax"], f["ay"])))
    return F.when(rings_meet(ea, eb), F.lit(0.0)).otherwise(F.least(a_to_b, b_to_a))


def ring_envelope(ring: ColumnLike) -> tuple[Column, Column, Column, Column]:
    """Bounding box of a ring: (x0, y0, x1, y1)."""
    r = _c(ring)
    xs = F.transform(r, lambda v: v["x"])
    ys = F.transform(r, lambda v: v["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
