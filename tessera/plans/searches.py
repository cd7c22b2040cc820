"""Jobs that search the point feed and the shape tables with one query shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions.cleaning import norm_text
from tessera.operators import search as S
from tessera.plans.common import (AREAS_SQL, POINTS_FULL_SQL, POINTS_SQL, QUERY_BOX,
                                  QUERY_POINT, ZONES_SQL, with_sql, work_dir)
from tessera.sources import tables as T
from tessera.sources import tiled_index as TI


def box_search(spark: SparkSession, root: str, lo: Sequence[float] = QUERY_BOX[0],
               hi: Sequence[float] = QUERY_BOX[1]) -> DataFrame:
    """Points inside a closed box.

    The box predicate is applied before copies are removed, so it is pushed
    into the Parquet scan and only matching rows are shuffled for the dedupe.
    """
    return T.points(spark, root, where=S.box_predicate(lo, hi))


def box_scan(spark: SparkSession, root: str, lo: Sequence[float] = QUERY_BOX[0],
             hi: Sequence[float] = QUERY_BOX[1]) -> DataFrame:
    """Brute-force twin of the box search: every valid point tested, no pruning help."""
    S.check_box(lo, hi)
    pts = T.points(spark, root)
    inside = ((F.col("x") >= float(lo[0])) & (F.col("x") <= float(hi[0]))
              & (F.col("y") >= float(lo[1])) & (F.col("y") <= float(hi[1])))
    return pts.filter(inside)


BOX_SEARCH_SQL = with_sql(POINTS_SQL) + """
SELECT point_id, x, y FROM points
WHERE x BETWEEN 400 AND 425 AND y BETWEEN 580 AND 595"""


def circle_search(spark: SparkSession, root: str, centre: Sequence[float] = QUERY_POINT,
                  r: float = 1.0) -> DataFrame:
    """Points within ``r`` of a centre, with the distance."""
    return S.circle_search(T.points(spark, root, where=S.box_predicate(*S.circle_box(centre, r))), centre, r).select("point_id", "x", "y", "dist")


CIRCLE_SEARCH_SQL = with_sql(POINTS_SQL) + """
SELECT point_id, x, y, sqrt((x - 412.5) * (x - 412.5) + (y - 587.25) * (y - 587.25)) AS dist
FROM points WHERE sqrt((x - 412.5) * (x - 412.5) + (y - 587.25) * (y - 587.25)) <= 1.0"""

DEFAULT_CIRCLES = (((412.0, 587.0), 1.5), ((413.0, 588.0), 1.5))


def circles_all_search(spark: SparkSession, root: str,
                       circles: Sequence[tuple[Sequence[float], float]] = DEFAULT_CIRCLES) -> DataFrame:
    """Points inside every circle of a list."""
    box = S.circles_box(list(circles)) if circles else None
    where = S.box_predicate(*box) if box else None
    return S.circles_all_search(T.points(spark, root, where=where), list(circles)).select("point_id", "x", "y")


CIRCLES_ALL_SEARCH_SQL = with_sql(POINTS_SQL) + """
SELECT point_id, x, y FROM points
WHERE sqrt((x - 412.0) * (x - 412.0) + (y - 587.0) * (y - 587.0)) <= 1.5
  AND sqrt((x - 413.0) * (x - 413.0) + (y - 588.0) * (y - 588.0)) <= 1.5"""


def near_box_search(spark: SparkSession, root: str, lo: Sequence[float] = (410.0, 585.0),
                    hi: Sequence[float] = (414.0, 589.0), r: float = 0.5) -> DataFrame:
    """Points within ``r`` of a box, 0 inside."""
    return S.near_box_search(T.points(spark, root, where=S.box_predicate(*S.grown_box(lo, hi, r))), lo, hi, r).select("point_id", "x", "y", "dist")


NEAR_BOX_SEARCH_SQL = with_sql(POINTS_SQL) + """,
d AS (SELECT point_id, x, y,
        sqrt(greatest(410 - x, 0, x - 414) * greatest(410 - x, 0, x - 414)
           + greatest(585 - y, 0, y - 589) * greatest(585 - y, 0, y - 589)) AS dist FROM points)
SELECT * FROM d WHERE dist <= 0.5"""


def near_circle_search(spark: SparkSession, root: str, centre: Sequence[float] = QUERY_POINT,
                       rc: float = 0.8, r: float = 0.4) -> DataFrame:
    """Points within ``r`` of a circle, 0 inside."""
    return S.near_circle_search(T.points(spark, root, where=S.box_predicate(*S.circle_box(centre, rc + r))),
                                centre, rc, r).select("point_id", "x", "y", "dist")


NEAR_CIRCLE_SEARCH_SQL = with_sql(POINTS_SQL) + """,
d AS (SELECT point_id, x, y,
        greatest(0, sqrt((x - 412.5) * (x - 412.5) + (y - 587.25) * (y - 587.25)) - 0.8) AS dist
      FROM points)
SELECT * FROM d WHERE dist <= 0.4"""


def _default_area(spark: SparkSession, root: str) -> int:
    """The valid area with the most vertices, ties to the smallest id."""
    row = (T.areas(spark, root).withColumn("n", F.size("ring"))
           .orderBy(F.col("n").desc(), F.col("area_id")).select("area_id").first())
    if row is None:
        raise ValueError("no valid area")
    return int(row[0])


def _ring_of(spark: SparkSession, root: str, area_id: int) -> DataFrame:
    """The one-row table of a valid ring; an error when unknown or invalid."""
    ring = T.areas(spark, root).filter(F.col("area_id") == area_id).select("ring")
    if ring.isEmpty():
        raise ValueError(f"area {area_id} is unknown or not a valid ring")
    return ring


def polygon_search(spark: SparkSession, root: str, area_id: int | None = None) -> DataFrame:
    """Points strictly inside one area polygon."""
    aid = _default_area(spark, root) if area_id is None else area_id
    ring = _ring_of(spark, root, aid)
    return S.polygon_search(T.points(spark, root, where=S.box_predicate(*S.ring_box(ring))), ring).select("point_id", "x", "y")


def near_polygon_search(spark: SparkSession, root: str, area_id: int | None = None,
                        r: float = 0.5) -> DataFrame:
    """Points within ``r`` of one area polygon, 0 strictly inside."""
    aid = _default_area(spark, root) if area_id is None else area_id
    ring = _ring_of(spark, root, aid)
    return S.near_polygon_search(T.points(spark, root, where=S.box_predicate(*S.ring_box(ring, r))), ring, r).select("point_id", "x", "y", "dist")


_THE_AREA_SQL = """,
the_area AS (SELECT area_id FROM areas_ok ORDER BY len(ring) DESC, area_id LIMIT 1),
e AS (SELECT edges.* FROM edges JOIN the_area USING (area_id)),
crossing AS (
  SELECT p.point_id, p.x, p.y,
         sum(CASE WHEN ((e.e_ay > p.y) <> (e.e_by > p.y))
                   AND p.x < (e.e_bx - e.e_ax) * (p.y - e.e_ay) / (e.e_by - e.e_ay) + e.e_ax THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.e_bx - e.e_ax) * (p.y - e.e_ay) - (e.e_by - e.e_ay) * (p.x - e.e_ax) = 0
                 AND p.x BETWEEN least(e.e_ax, e.e_bx) AND greatest(e.e_ax, e.e_bx)
                 AND p.y BETWEEN least(e.e_ay, e.e_by) AND greatest(e.e_ay, e.e_by)) AS on_edge,
         min(sqrt(
           (p.x - (e.e_ax + t.t * (e.e_bx - e.e_ax))) * (p.x - (e.e_ax + t.t * (e.e_bx - e.e_ax)))
         + (p.y - (e.e_ay + t.t * (e.e_by - e.e_ay))) * (p.y - (e.e_ay + t.t * (e.e_by - e.e_ay))))) AS edge_dist
  FROM points p CROSS JOIN e,
       LATERAL (SELECT CASE WHEN (e.e_bx - e.e_ax) * (e.e_bx - e.e_ax) + (e.e_by - e.e_ay) * (e.e_by - e.e_ay) > 0
                 THEN least(1.0, greatest(0.0, ((p.x - e.e_ax) * (e.e_bx - e.e_ax) + (p.y - e.e_ay) * (e.e_by - e.e_ay))
                      / ((e.e_bx - e.e_ax) * (e.e_bx - e.e_ax) + (e.e_by - e.e_ay) * (e.e_by - e.e_ay))))
                 ELSE 0.0 END AS t) t
  GROUP BY p.point_id, p.x, p.y)"""

POLYGON_SEARCH_SQL = with_sql(POINTS_SQL, AREAS_SQL) + _THE_AREA_SQL + """
SELECT point_id, x, y FROM crossing WHERE crossings % 2 = 1 AND NOT on_edge"""

NEAR_POLYGON_SEARCH_SQL = with_sql(POINTS_SQL, AREAS_SQL) + _THE_AREA_SQL + """,
d AS (SELECT point_id, x, y, CASE WHEN crossings % 2 = 1 THEN 0.0 ELSE edge_dist END AS dist FROM crossing)
SELECT * FROM d WHERE dist <= 0.5"""


def zones_overlapping_box(spark: SparkSession, root: str, lo: Sequence[float] = QUERY_BOX[0],
                          hi: Sequence[float] = QUERY_BOX[1]) -> DataFrame:
    """Valid zones sharing a point with a closed box."""
    return S.boxes_overlapping(T.zones(spark, root), lo, hi).select("zone_id", "x0", "y0", "x1", "y1")


ZONES_OVERLAPPING_BOX_SQL = with_sql(ZONES_SQL) + """
SELECT zone_id, x0, y0, x1, y1 FROM zones_ok
WHERE x0 <= 425 AND x1 >= 400 AND y0 <= 595 AND y1 >= 580"""


def zones_near_point(spark: SparkSession, root: str, q: Sequence[float] = QUERY_POINT,
                     r: float = 3.0) -> DataFrame:
    """Valid zones within ``r`` of a point, with the distance."""
    return S.boxes_near_point(T.zones(spark, root), q, r).select("zone_id", "dist")


ZONES_NEAR_POINT_SQL = with_sql(ZONES_SQL) + """,
d AS (SELECT zone_id,
        sqrt(greatest(x0 - 412.5, 0, 412.5 - x1) * greatest(x0 - 412.5, 0, 412.5 - x1)
           + greatest(y0 - 587.25, 0, 587.25 - y1) * greatest(y0 - 587.25, 0, 587.25 - y1)) AS dist
      FROM zones_ok)
SELECT * FROM d WHERE dist <= 3.0"""


def boxes_inside_circle(spark: SparkSession, root: str, q: Sequence[float] = QUERY_POINT,
                        r: float = 4.0) -> DataFrame:
    """Valid zones wholly within ``r`` of a point (farthest corner)."""
    return S.boxes_inside_circle(T.zones(spark, root), q, r).select("zone_id", "far")


BOXES_INSIDE_CIRCLE_SQL = with_sql(ZONES_SQL) + """,
d AS (SELECT zone_id,
        sqrt(greatest(abs(412.5 - x0), abs(412.5 - x1)) * greatest(abs(412.5 - x0), abs(412.5 - x1))
           + greatest(abs(587.25 - y0), abs(587.25 - y1)) * greatest(abs(587.25 - y0), abs(587.25 - y1))) AS far
      FROM zones_ok)
SELECT * FROM d WHERE far <= 4.0"""


def vector_box_search(spark: SparkSession, root: str, lo: Sequence[float] = (-5.0,) * 8,
                      hi: Sequence[float] = (5.0,) * 8) -> DataFrame:
    """Valid 8-dimensional vectors inside a closed box."""
    if len(lo) != 8 or len(hi) != 8:
        raise ValueError("box corners must have 8 values")
    return S.vector_box_search(T.vectors(spark, root), lo, hi).select("vec_id", "grp")


VECTOR_BOX_SEARCH_SQL = """
SELECT vec_id, grp FROM vectors
WHERE coords IS NOT NULL AND len(coords) = 8
  AND len(list_filter(coords, lambda v: v IS NULL OR isnan(v))) = 0
  AND len(list_filter(coords, lambda v: v < -5 OR v > 5)) = 0"""


def kind_counts_in_box(spark: SparkSession, root: str, lo: Sequence[float] = QUERY_BOX[0],
                       hi: Sequence[float] = QUERY_BOX[1]) -> DataFrame:
    """Points per normalised kind inside a box; null kind is its own group."""
    pts = T.points(spark, root, cols=["point_id", "kind"], where=S.box_predicate(lo, hi))
    return pts.groupBy(norm_text(F.col("kind")).alias("kind")).agg(F.count("*").alias("n"))


KIND_COUNTS_IN_BOX_SQL = with_sql(POINTS_FULL_SQL) + """
SELECT lower(trim(regexp_replace(kind, '^\\s+|\\s+$', '', 'g'))) AS kind, count(*) AS n
FROM points WHERE x BETWEEN 400 AND 425 AND y BETWEEN 580 AND 595 GROUP BY 1"""


def vector_radius_search(spark: SparkSession, root: str, q: Sequence[float] | None = None, r: float = 3.0,
                         dims: int = 8) -> DataFrame:
    """Vectors of finite values within ``r`` of ``q``, rim included, with their distance.

    Without ``q`` the search starts from the vector with the smallest id.
    """
    if r < 0 or (q is not None and len(q) != dims):
        raise ValueError(f"need a radius >= 0 and {dims} coordinates")
    rows = T.vectors(spark, root, dims).filter(F.forall("coords", lambda v: F.abs(v) < float("inf")))
    if q is None:
        first = rows.select("coords").orderBy("vec_id").first()
        if first is None:
            return rows.select("vec_id", "grp", F.lit(0.0).alias("dist"))
        q = first["coords"]
    return (rows.select("vec_id", "grp", G.vector_dist("coords", list(q), dims).alias("dist"))
            .filter(F.col("dist") <= F.lit(float(r))))


VECTOR_RADIUS_SEARCH_SQL = """
WITH v AS (SELECT * FROM vectors WHERE len(coords) = 8
           AND len(list_filter(coords, lambda c: c IS NULL OR NOT isfinite(c))) = 0),
q AS (SELECT coords AS q FROM v ORDER BY vec_id LIMIT 1),
d AS (SELECT vec_id, grp, list_distance(coords, q) AS dist FROM v, q)
SELECT * FROM d WHERE dist <= 3"""


def polygon_knn(spark: SparkSession, root: str, area_id: int | None = None, k: int = 200, n: int = 64,
                path: str | None = None) -> DataFrame:
    """The k points nearest one area polygon, 0 strictly inside, ties by point_id, from a stored tiled index.

    The area is the valid one with the most vertices unless ``area_id`` names
    another; without any valid area there are no rows.  Stores the points as an
    index of about ``n`` tiles first, unless ``path`` already holds one.
    """
    if path is None:
        path = work_dir(spark, "tiled_index")
        TI.save_tiled(TI.tile_points(T.points(spark, root, finite_only=True), n), path)
    if area_id is None and T.areas(spark, root).isEmpty():
        ring, k = spark.createDataFrame([([],)], "ring array<struct<x double, y double>>"), 0
    else:
        ring = _ring_of(spark, root, _default_area(spark, root) if area_id is None else area_id)
    return TI.tiled_ring_knn(spark, path, ring, k).select("point_id", "x", "y", "dist", "rn")


POLYGON_KNN_SQL = with_sql(POINTS_SQL, AREAS_SQL) + _THE_AREA_SQL + """,
d AS (SELECT point_id, x, y, round(CASE WHEN crossings % 2 = 1 THEN 0 ELSE edge_dist END, 9) AS dist
      FROM crossing WHERE isfinite(x) AND isfinite(y))
SELECT *, row_number() OVER (ORDER BY dist, point_id) AS rn FROM d QUALIFY rn <= 200"""
