"""Searches with one query shape: box, circle, circles, near a shape, polygon.

Each search ANDs a plain bounding-box predicate on the flat ``x``/``y``
columns in front of the exact test.  The box predicate reaches the Parquet
scan (``PushedFilters``) and skips row groups by their statistics; a distance
or ring expression alone would not.  On a tiled layout (see
``tessera.sources.tiled_index``) the same predicate also prunes tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G


def check_box(lo: Sequence[float], hi: Sequence[float]) -> None:
    if len(lo) != len(hi):
        raise ValueError("box corners differ in dimension")
    for a, b in zip(lo, hi):
        if a > b:
            raise ValueError(f"box low corner {tuple(lo)} is above high corner {tuple(hi)}")


def box_predicate(lo: Sequence[float], hi: Sequence[float], x: str = "x", y: str = "y") -> Column:
    """Closed box test on flat columns (pushable to Parquet)."""
    check_box(lo, hi)
    return (F.col(x).between(F.lit(float(lo[0])), F.lit(float(hi[0])))
            & F.col(y).between(F.lit(float(lo[1])), F.lit(float(hi[1]))))


def pad(*values: float) -> float:
    """A small margin so rounding can never push a true match out of a prefilter box."""
    return 1e-9 * (1.0 + sum(abs(float(v)) for v in values))


Box = tuple[tuple[float, float], tuple[float, float]]


def circle_box(centre: Sequence[float], r: float) -> Box:
    """Closed box holding every point within ``r`` of ``centre`` (with a rounding margin)."""
    qx, qy = float(centre[0]), float(centre[1])
    m = r + pad(qx, qy, r)
    return (qx - m, qy - m), (qx + m, qy + m)


def grown_box(lo: Sequence[float], hi: Sequence[float], r: float) -> Box:
    """Closed box holding every point within ``r`` of the box ``lo``..``hi``."""
    m = r + pad(*lo, *hi, r)
    return (float(lo[0]) - m, float(lo[1]) - m), (float(hi[0]) + m, float(hi[1]) + m)


def circles_box(circles: Sequence[tuple[Sequence[float], float]]) -> Box | None:
    """Intersection of the circles' boxes; None when it is empty."""
    lo_x = max(c[0] - r - pad(c[0], r) for c, r in circles)
    lo_y = max(c[1] - r - pad(c[1], r) for c, r in circles)
    hi_x = min(c[0] + r + pad(c[0], r) for c, r in circles)
    hi_y = min(c[1] + r + pad(c[1], r) for c, r in circles)
    if lo_x > hi_x or lo_y > hi_y:
        return None
    return (lo_x, lo_y), (hi_x, hi_y)


def ring_box(ring: DataFrame, r: float = 0.0) -> Box:
    """Envelope of a one-row ring table grown by ``r`` (one row read on the driver)."""
    _, (x0, y0, x1, y1) = _one_ring(ring)
    return grown_box((x0, y0), (x1, y1), r) if r else ((x0, y0), (x1, y1))


def box_search(points: DataFrame, lo: Sequence[float], hi: Sequence[float]) -> DataFrame:
    """Points inside the closed box ``lo``..``hi``."""
    return points.filter(box_predicate(lo, hi))


def circle_search(points: DataFrame, centre: Sequence[float], r: float) -> DataFrame:
    """Points within ``r`` of ``centre`` with their distance."""
    if r < 0:
        raise ValueError("radius must be >= 0")
    qx, qy = float(centre[0]), float(centre[1])
    return (points.filter(box_predicate(*circle_box(centre, r)))
            .withColumn("dist", G.point_dist("x", "y", qx, qy))
            .filter(F.col("dist") <= F.lit(float(r))))


def circles_all_search(points: DataFrame, circles: Sequence[tuple[Sequence[float], float]]) -> DataFrame:
    """Points inside every circle of the list; an empty list keeps all points."""
    if not circles:
        return points
    for _, r in circles:
        if r < 0:
            raise ValueError("radius must be >= 0")
    box = circles_box(circles)
    if box is None:
        return points.limit(0)
    cond = box_predicate(*box)
    for c, r in circles:
        cond = cond & (G.point_dist("x", "y", float(c[0]), float(c[1])) <= F.lit(float(r)))
    return points.filter(cond)


def near_box_search(points: DataFrame, lo: Sequence[float], hi: Sequence[float], r: float) -> DataFrame:
    """Points within ``r`` of a closed box (0 inside), with the distance."""
    check_box(lo, hi)
    if r < 0:
        raise ValueError("distance must be >= 0")
    return (points.filter(box_predicate(*grown_box(lo, hi, r)))
            .withColumn("dist", G.point_box_dist("x", "y", float(lo[0]), float(lo[1]),
                                                 float(hi[0]), float(hi[1])))
            .filter(F.col("dist") <= F.lit(float(r))))


def near_circle_search(points: DataFrame, centre: Sequence[float], rc: float, r: float) -> DataFrame:
    """Points within ``r`` of a circle of radius ``rc`` (0 inside), with the distance."""
    if r < 0 or rc < 0:
        raise ValueError("radius and distance must be >= 0")
    qx, qy = float(centre[0]), float(centre[1])
    return (points.filter(box_predicate(*circle_box(centre, rc + r)))
            .withColumn("dist", G.circle_gap(G.point_dist("x", "y", qx, qy), rc))
            .filter(F.col("dist") <= F.lit(float(r))))


def _one_ring(ring: DataFrame) -> tuple[DataFrame, tuple[float, float, float, float]]:
    """Edges and envelope of a one-row ring table (column ``ring``)."""
    x0, y0, x1, y1 = G.ring_envelope(F.col("ring"))
    shaped = ring.select(G.ring_edges(F.col("ring")).alias("_edges"),
                         x0.alias("_x0"), y0.alias("_y0"), x1.alias("_x1"), y1.alias("_y1"))
    env = shaped.select("_x0", "_y0", "_x1", "_y1").first()
    if env is None:
        raise ValueError("no ring given")
    return F.broadcast(shaped.select("_edges")), tuple(float(v) for v in env)


def polygon_search(points: DataFrame, ring: DataFrame) -> DataFrame:
    """Points strictly inside a closed ring (even-odd rule), boundary excluded.

    ``ring`` is a one-row table; its edges are broadcast to every task and
    its envelope becomes a pushed-down box prefilter.
    """
    edges, (x0, y0, x1, y1) = _one_ring(ring)
    return (points.filter(box_predicate((x0, y0), (x1, y1)))
            .crossJoin(edges)
            .filter(G.ring_contains(F.col("_edges"), F.col("x"), F.col("y")))
            .drop("_edges"))


def near_polygon_search(points: DataFrame, ring: DataFrame, r: float) -> DataFrame:
    """Points within ``r`` of a ring (0 strictly inside), with the distance."""
    if r < 0:
        raise ValueError("distance must be >= 0")
    edges, (x0, y0, x1, y1) = _one_ring(ring)
    m = r + pad(x0, y0, x1, y1, r)
    return (points.filter(box_predicate((x0 - m, y0 - m), (x1 + m, y1 + m)))
            .crossJoin(edges)
            .filter(G.ring_within(F.col("_edges"), F.col("x"), F.col("y"), r))
            .withColumn("dist", G.point_ring_dist(F.col("_edges"), F.col("x"), F.col("y")))
            .drop("_edges"))


# ---------------------------------------------------------------------------
# searches over a table of boxes
# ---------------------------------------------------------------------------

def boxes_overlapping(boxes: DataFrame, lo: Sequence[float], hi: Sequence[float]) -> DataFrame:
    """Boxes sharing at least one point with the closed query box."""
    check_box(lo, hi)
    return boxes.filter(G.boxes_overlap("x0", "y0", "x1", "y1",
                                        float(lo[0]), float(lo[1]), float(hi[0]), float(hi[1])))


def boxes_near_point(boxes: DataFrame, q: Sequence[float], r: float) -> DataFrame:
    """Boxes within ``r`` of a point, with the point-to-box distance."""
    if r < 0:
        raise ValueError("distance must be >= 0")
    qx, qy = float(q[0]), float(q[1])
    m = r + pad(qx, qy, r)
    pre = (F.col("x0") <= qx + m) & (F.col("x1") >= qx - m) & (F.col("y0") <= qy + m) & (F.col("y1") >= qy - m)
    return (boxes.filter(pre)
            .withColumn("dist", G.point_box_dist(qx, qy, "x0", "y0", "x1", "y1"))
            .filter(F.col("dist") <= F.lit(float(r))))


def boxes_inside_circle(boxes: DataFrame, q: Sequence[float], r: float) -> DataFrame:
    """Boxes whose farthest corner is within ``r`` of a point."""
    qx, qy = float(q[0]), float(q[1])
    m = r + pad(qx, qy, r)
    pre = (F.col("x0") >= qx - m) & (F.col("x1") <= qx + m) & (F.col("y0") >= qy - m) & (F.col("y1") <= qy + m)
    return (boxes.filter(pre)
            .withColumn("far", G.furthest_corner_dist(qx, qy, "x0", "y0", "x1", "y1"))
            .filter(F.col("far") <= F.lit(float(r))))


def vector_box_search(vectors: DataFrame, lo: Sequence[float], hi: Sequence[float],
                      coords: str = "coords") -> DataFrame:
    """Vectors inside a closed n-dimensional box."""
    check_box(lo, hi)
    c = F.col(coords)
    cond = F.lit(True)
    for i, (a, b) in enumerate(zip(lo, hi)):
        cond = cond & F.get(c, i).between(F.lit(float(a)), F.lit(float(b)))
    return vectors.filter(cond)
