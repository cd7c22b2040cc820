"""Join jobs: distance joins, containment joins and shape overlap/distance joins.

Every job is a grid equi join (``tessera.operators.grid``) with the exact
condition checked on candidate pairs.  The cell side comes from the
distance and from a typical shape size, each measured by one small
aggregate over the shape table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import joins as J
from tessera.operators.grid import SPAN, Cover, grid_join, point_cells, prefix, suggest_size, typical_extent
from tessera.operators.rings import box_edges, point_edges, spread, with_shape_gap
from tessera.plans.common import (AREAS_SQL, BEACONS_SQL, POINTS_FULL_SQL, POINTS_SQL,
                                  PROBES_SQL, ZONES_SQL, with_sql)
from tessera.session import materialize
from tessera.sources import tables as T

INFINITE = float("inf")


def _c(name: str) -> Column:
    return F.col(name)


def _zone_size(zones: DataFrame, tag: str) -> float | None:
    return typical_extent(zones, _c(f"{tag}x0"), _c(f"{tag}y0"), _c(f"{tag}x1"), _c(f"{tag}y1"), 0.5)


def _beacon_size(beacons: DataFrame, tag: str) -> float | None:
    r = _c(f"{tag}r")
    return typical_extent(beacons, -r, -r, r, r, 0.5)


def _area_size(areas: DataFrame, tag: str) -> float | None:
    return typical_extent(areas, _c(f"{tag}ex0"), _c(f"{tag}ey0"), _c(f"{tag}ex1"), _c(f"{tag}ey1"), 0.5)


def _points(spark, root, tag="b_", cols=None):
    return prefix(T.points(spark, root, cols=cols), tag)


def _probes(spark, root, tag="a_"):
    return prefix(T.probes(spark, root), tag)


def _zones(spark, root, tag):
    return prefix(T.zones(spark, root), tag)


def _beacons(spark, root, tag):
    return prefix(T.beacons(spark, root), tag)


def _areas(spark, root, tag):
    return J.with_envelope(prefix(T.areas(spark, root), tag), f"{tag}ring", tag)


def _envelope_gap(box: list[Column], tag: str) -> Column:
    """Distance from a box to the envelope of a ring: never more than to the ring itself."""
    return G.box_box_dist(*box, *[_c(f"{tag}{c}") for c in ("ex0", "ey0", "ex1", "ey1")])


def _slack(d: Column | float) -> Column:
    """A distance with room for rounding, for tests that come before the exact one."""
    return (d if isinstance(d, Column) else F.lit(float(d))) * (1 + 1e-9) + 1e-9


# ---------------------------------------------------------------------------
# point distance joins
# ---------------------------------------------------------------------------

def probe_point_pairs(spark: SparkSession, root: str, d: float) -> DataFrame:
    """``probe_id, point_id, dist`` for every valid probe and point within ``d``."""
    pairs = J.point_distance_join(_probes(spark, root), _points(spark, root), d,
                                  left_xy=("a_x", "a_y"), right_xy=("b_x", "b_y"),
                                  right_key=["b_point_id"])
    return pairs.select(F.col("a_probe_id").alias("probe_id"),
                        F.col("b_point_id").alias("point_id"), "dist")


def distance_join(spark: SparkSession, root: str, d: float = 0.05) -> DataFrame:
    """Each valid probe with every point within ``d``."""
    return probe_point_pairs(spark, root, d)


_PP = "sqrt((q.x - p.x) * (q.x - p.x) + (q.y - p.y) * (q.y - p.y))"

DISTANCE_JOIN_SQL = with_sql(POINTS_SQL, PROBES_SQL) + f"""
SELECT q.probe_id, p.point_id, {_PP} AS dist
FROM probes_ok q JOIN points p ON p.x BETWEEN q.x - 0.06 AND q.x + 0.06 AND p.y BETWEEN q.y - 0.06 AND q.y + 0.06
WHERE {_PP} <= 0.05"""


def distance_self_join(spark: SparkSession, root: str, d: float = 0.004) -> DataFrame:
    """Ordered pairs of points within ``d``, self pairs and both orders included."""
    pts = materialize(T.points(spark, root))
    pairs = J.point_distance_join(prefix(pts, "a_"), prefix(pts, "b_"), d,
                                  left_xy=("a_x", "a_y"), right_xy=("b_x", "b_y"),
                                  right_key=["b_point_id"])
    return pairs.select("a_point_id", "b_point_id", "dist")


DISTANCE_SELF_JOIN_SQL = with_sql(POINTS_SQL) + """
SELECT a.point_id AS a_point_id, b.point_id AS b_point_id,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
FROM points a JOIN points b ON b.x BETWEEN a.x - 0.005 AND a.x + 0.005 AND b.y BETWEEN a.y - 0.005 AND a.y + 0.005
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.004"""


def distance_group_join(spark: SparkSession, root: str, d: float = 0.05) -> DataFrame:
    """Per valid probe: ``n`` points within ``d`` and their ids by distance then id."""
    pairs = probe_point_pairs(spark, root, d)
    return J.distance_group_join(T.probes(spark, root), pairs, "probe_id", "point_id")


DISTANCE_GROUP_JOIN_SQL = with_sql(POINTS_SQL, PROBES_SQL) + f""",
j AS (SELECT q.probe_id, p.point_id, {_PP} AS dist
      FROM probes_ok q JOIN points p ON p.x BETWEEN q.x - 0.06 AND q.x + 0.06 AND p.y BETWEEN q.y - 0.06 AND q.y + 0.06
      WHERE {_PP} <= 0.05)
SELECT q.probe_id, count(j.point_id) AS n,
       coalesce(list(j.point_id ORDER BY j.dist, j.point_id) FILTER (WHERE j.point_id IS NOT NULL), []) AS point_ids
FROM probes_ok q LEFT JOIN j USING (probe_id) GROUP BY q.probe_id"""


def equal_position_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Points of different feeds at exactly the same position (a.source_id < b.source_id)."""
    pts = T.points(spark, root, cols=["point_id", "source_id", "x", "y"], where=F.col("source_id").isNotNull())
    a, b = prefix(pts, "a_"), prefix(pts, "b_")
    cond = (_c("a_x") == _c("b_x")) & (_c("a_y") == _c("b_y")) & (_c("a_source_id") < _c("b_source_id"))
    pairs = grid_join(a, b, 1e-3, Cover.point("a_x", "a_y"), Cover.point("b_x", "b_y"), cond,
                      right_key=["b_point_id"])
    return pairs.select("a_point_id", "b_point_id", F.col("a_x").alias("x"), F.col("a_y").alias("y"))


EQUAL_POSITION_PAIRS_SQL = with_sql(POINTS_FULL_SQL) + """
SELECT a.point_id AS a_point_id, b.point_id AS b_point_id, a.x, a.y
FROM points a JOIN points b ON a.x = b.x AND a.y = b.y AND a.source_id < b.source_id"""


# ---------------------------------------------------------------------------
# points against shape tables
# ---------------------------------------------------------------------------

def point_zone_pairs(spark: SparkSession, root: str, point_cols: list[str] | None = None,
                     zone_cols: list[str] | None = None) -> DataFrame:
    """Point x valid zone pairs with the point in the closed box (prefixed ``p_``/``z_``)."""
    pts = _points(spark, root, "p_", point_cols)
    zones = prefix(T.zones(spark, root, cols=zone_cols), "z_")
    box = ("z_x0", "z_y0", "z_x1", "z_y1")
    size = suggest_size(point_cells(zones, *map(_c, box)) or 0.0, J.MIN_CELL)
    return J.points_in_boxes(pts, zones, size, point_xy=("p_x", "p_y"), box=box, point_key=["p_point_id"], span=SPAN)


def points_in_zones_join(spark: SparkSession, root: str) -> DataFrame:
    """Each point with every valid zone box containing it, edges included."""
    return point_zone_pairs(spark, root).select(F.col("p_point_id").alias("point_id"),
                                                F.col("z_zone_id").alias("zone_id"))


POINTS_IN_ZONES_JOIN_SQL = with_sql(POINTS_SQL, ZONES_SQL) + """
SELECT p.point_id, z.zone_id FROM points p JOIN zones_ok z
ON p.x BETWEEN z.x0 AND z.x1 AND p.y BETWEEN z.y0 AND z.y1"""


def point_beacon_pairs(spark: SparkSession, root: str, point_cols: list[str] | None = None) -> DataFrame:
    """Point x valid beacon pairs within the radius (prefixed ``p_``/``c_``), with ``dist``."""
    pts = _points(spark, root, "p_", point_cols)
    beacons = _beacons(spark, root, "c_")
    r = _c("c_r")
    size = suggest_size(point_cells(beacons, -r, -r, r, r) or 0.0, J.MIN_CELL)
    return J.points_in_circles(pts, beacons, size, point_xy=("p_x", "p_y"),
                               circle=("c_cx", "c_cy", "c_r"), point_key=["p_point_id"], span=SPAN)


def points_in_beacons_join(spark: SparkSession, root: str) -> DataFrame:
    """Each point with every valid beacon circle covering it, rim included."""
    return point_beacon_pairs(spark, root).select(F.col("p_point_id").alias("point_id"),
                                                  F.col("c_beacon_id").alias("beacon_id"), "dist")


POINTS_IN_BEACONS_JOIN_SQL = with_sql(POINTS_SQL, BEACONS_SQL) + """
SELECT p.point_id, c.beacon_id, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS dist
FROM points p JOIN beacons_ok c ON p.x BETWEEN c.cx - c.r - 1e-9 AND c.cx + c.r + 1e-9
 AND p.y BETWEEN c.cy - c.r - 1e-9 AND c.cy + c.r + 1e-9
WHERE sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) <= c.r"""


def point_area_pairs(spark: SparkSession, root: str, point_cols: list[str] | None = None) -> DataFrame:
    """Point x valid area pairs with the point strictly inside (prefixed ``p_``/``g_``)."""
    pts = _points(spark, root, "p_", point_cols)
    areas = spread(_areas(spark, root, "g_"))
    size = suggest_size((point_cells(areas, *[_c(f"g_{c}") for c in ("ex0", "ey0", "ex1", "ey1")]) or 0.0) / 3, J.MIN_CELL)
    return J.points_in_rings(pts, areas, size, point_xy=("p_x", "p_y"), tag="g_", point_key=["p_point_id"])


def points_in_areas_join(spark: SparkSession, root: str) -> DataFrame:
    """Each point with every valid area polygon strictly containing it."""
    return point_area_pairs(spark, root).select(F.col("p_point_id").alias("point_id"),
                                                F.col("g_area_id").alias("area_id"))


_POINT_IN_RING_SQL = """
inside AS (
  SELECT p.point_id, e.area_id
  FROM points p JOIN (SELECT area_id, min(least(e_ax, e_bx)) AS x0, max(greatest(e_ax, e_bx)) AS x1,
                             min(least(e_ay, e_by)) AS y0, max(greatest(e_ay, e_by)) AS y1 FROM edges GROUP BY area_id) env
    ON p.x BETWEEN env.x0 AND env.x1 AND p.y BETWEEN env.y0 AND env.y1
  JOIN edges e ON e.area_id = env.area_id
  GROUP BY p.point_id, e.area_id
  HAVING sum(CASE WHEN ((e.e_ay > p.y) <> (e.e_by > p.y))
                   AND p.x < (e.e_bx - e.e_ax) * (p.y - e.e_ay) / (e.e_by - e.e_ay) + e.e_ax THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or((e.e_bx - e.e_ax) * (p.y - e.e_ay) - (e.e_by - e.e_ay) * (p.x - e.e_ax) = 0
                 AND p.x BETWEEN least(e.e_ax, e.e_bx) AND greatest(e.e_ax, e.e_bx)
                 AND p.y BETWEEN least(e.e_ay, e.e_by) AND greatest(e.e_ay, e.e_by)))"""

POINTS_IN_AREAS_JOIN_SQL = with_sql(POINTS_SQL, AREAS_SQL, _POINT_IN_RING_SQL) + """
SELECT point_id, area_id FROM inside"""


# ---------------------------------------------------------------------------
# shape overlap joins
# ---------------------------------------------------------------------------

def zone_overlap_join(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of valid zones sharing at least one point (a.zone_id < b.zone_id)."""
    a, b = _zones(spark, root, "a_"), _zones(spark, root, "b_")
    size = suggest_size(_zone_size(a, "a_") or 0.0, J.MIN_CELL)
    cond = (G.boxes_overlap(*[_c(f"a_{c}") for c in ("x0", "y0", "x1", "y1")],
                            *[_c(f"b_{c}") for c in ("x0", "y0", "x1", "y1")])
            & (_c("a_zone_id") < _c("b_zone_id")))
    pairs = grid_join(a, b, size, J.box_cover("a_"), J.box_cover("b_"), cond)
    return pairs.select("a_zone_id", "b_zone_id")


ZONE_OVERLAP_JOIN_SQL = with_sql(ZONES_SQL) + """
SELECT a.zone_id AS a_zone_id, b.zone_id AS b_zone_id FROM zones_ok a JOIN zones_ok b
ON a.zone_id < b.zone_id AND a.x0 <= b.x1 AND b.x0 <= a.x1 AND a.y0 <= b.y1 AND b.y0 <= a.y1"""


def _zone_beacon(spark, root, d: float) -> DataFrame:
    z, c = _zones(spark, root, "z_"), _beacons(spark, root, "c_")
    size = suggest_size(_zone_size(z, "z_") or 0.0, _beacon_size(c, "c_") or 0.0, 2 * d, J.MIN_CELL)
    gapd = G.circle_gap(G.point_box_dist(_c("c_cx"), _c("c_cy"), _c("z_x0"), _c("z_y0"),
                                         _c("z_x1"), _c("z_y1")), _c("c_r"))
    pairs = grid_join(z, c, size, J.box_cover("z_", d), J.circle_cover("c_cx", "c_cy", "c_r"),
                      gapd <= F.lit(float(d)))
    return pairs.withColumn("dist", gapd)


def zone_beacon_overlap_join(spark: SparkSession, root: str) -> DataFrame:
    """Valid zones with valid beacon circles that reach them."""
    return _zone_beacon(spark, root, 0.0).select(F.col("z_zone_id").alias("zone_id"),
                                                 F.col("c_beacon_id").alias("beacon_id"))


_ZB = """sqrt(greatest(z.x0 - c.cx, 0, c.cx - z.x1) * greatest(z.x0 - c.cx, 0, c.cx - z.x1)
            + greatest(z.y0 - c.cy, 0, c.cy - z.y1) * greatest(z.y0 - c.cy, 0, c.cy - z.y1))"""

ZONE_BEACON_OVERLAP_JOIN_SQL = with_sql(ZONES_SQL, BEACONS_SQL) + f"""
SELECT z.zone_id, c.beacon_id FROM zones_ok z JOIN beacons_ok c
ON z.x0 <= c.cx + c.r AND z.x1 >= c.cx - c.r AND z.y0 <= c.cy + c.r AND z.y1 >= c.cy - c.r
WHERE {_ZB} <= c.r"""


def _beacon_beacon(spark, root, d: float) -> DataFrame:
    a, b = _beacons(spark, root, "a_"), _beacons(spark, root, "b_")
    size = suggest_size(_beacon_size(a, "a_") or 0.0, 2 * d, J.MIN_CELL)
    centre = G.point_dist(_c("a_cx"), _c("a_cy"), _c("b_cx"), _c("b_cy"))
    gapd = F.greatest(F.lit(0.0), centre - _c("a_r") - _c("b_r"))
    # at d = 0 circles that just touch count, so the radii are added before they are compared
    near = centre <= _c("a_r") + _c("b_r") if d == 0 else gapd <= F.lit(float(d))
    cond = (_c("a_beacon_id") < _c("b_beacon_id")) & near
    pairs = grid_join(a, b, size, J.circle_cover("a_cx", "a_cy", "a_r", d + 1e-9),
                      J.circle_cover("b_cx", "b_cy", "b_r"), cond)
    return pairs.withColumn("dist", gapd)


def beacon_overlap_join(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of valid beacon circles that overlap or touch."""
    return _beacon_beacon(spark, root, 0.0).select("a_beacon_id", "b_beacon_id")


_BB = "sqrt((a.cx - b.cx) * (a.cx - b.cx) + (a.cy - b.cy) * (a.cy - b.cy))"

BEACON_OVERLAP_JOIN_SQL = with_sql(BEACONS_SQL) + f"""
SELECT a.beacon_id AS a_beacon_id, b.beacon_id AS b_beacon_id FROM beacons_ok a JOIN beacons_ok b
ON a.beacon_id < b.beacon_id AND abs(a.cx - b.cx) <= a.r + b.r + 1e-9 AND abs(a.cy - b.cy) <= a.r + b.r + 1e-9
WHERE {_BB} <= a.r + b.r"""


def _zone_area(spark, root, d: float) -> DataFrame:
    z, g = spread(_zones(spark, root, "z_")), spread(_areas(spark, root, "g_"))
    size = suggest_size(_zone_size(z, "z_") or 0.0, _area_size(g, "g_") or 0.0, 2 * d, J.MIN_CELL)
    box = [_c(f"z_{c}") for c in ("x0", "y0", "x1", "y1")]
    near = _envelope_gap(box, "g_") <= _slack(d)
    if d == 0:
        cond = near & G.ring_meets_box(_c("g_edges"), *box)
        pairs = grid_join(z, g, size, J.box_cover("z_"), J.envelope_cover("g_"), cond)
        return pairs.withColumn("dist", F.lit(0.0))
    pairs = grid_join(z, g, size, J.box_cover("z_", d), J.envelope_cover("g_"), near)
    # a box without end is cut off well beyond reach of the ring
    far = 2 * float(d) + 1
    ends = [F.when(F.abs(v) == INFINITE, _c(f"g_e{side}") + way).otherwise(v)
            for v, side, way in zip(box, ("x0", "y0", "x1", "y1"), (-far, -far, far, far), strict=True)]
    return with_shape_gap(pairs, _c("g_edges"), box_edges(*ends), F.lit(float(d)), ["z_zone_id", "g_area_id"])


def zone_area_overlap_join(spark: SparkSession, root: str) -> DataFrame:
    """Valid zones with valid area polygons they intersect, boundaries included."""
    return _zone_area(spark, root, 0.0).select(F.col("z_zone_id").alias("zone_id"),
                                               F.col("g_area_id").alias("area_id"))


def _beacon_area(spark, root, d: float) -> DataFrame:
    c, g = spread(_beacons(spark, root, "c_")), spread(_areas(spark, root, "g_"))
    size = suggest_size(_beacon_size(c, "c_") or 0.0, _area_size(g, "g_") or 0.0, 2 * d, J.MIN_CELL)
    x, y, reach = _c("c_cx"), _c("c_cy"), _slack(_c("c_r") + float(d))
    pairs = grid_join(c, g, size, J.circle_cover("c_cx", "c_cy", "c_r", d), J.envelope_cover("g_"),
                      _envelope_gap([x, y, x, y], "g_") <= reach)
    pairs = with_shape_gap(pairs, _c("g_edges"), point_edges(x, y), reach, ["c_beacon_id", "g_area_id", "c_r"])
    return pairs.withColumn("dist", G.circle_gap(_c("dist"), _c("c_r"))).where(_c("dist") <= float(d))


def beacon_area_overlap_join(spark: SparkSession, root: str) -> DataFrame:
    """Valid beacon circles with valid area polygons they reach."""
    return _beacon_area(spark, root, 0.0).select(F.col("c_beacon_id").alias("beacon_id"),
                                                 F.col("g_area_id").alias("area_id"))


def _area_area(spark, root, d: float) -> DataFrame:
    a, b = spread(_areas(spark, root, "a_")), spread(_areas(spark, root, "b_"))
    size = suggest_size(_area_size(a, "a_") or 0.0, 2 * d, J.MIN_CELL)
    near = ((_c("a_area_id") < _c("b_area_id"))
            & (_envelope_gap([_c(f"a_{c}") for c in ("ex0", "ey0", "ex1", "ey1")], "b_") <= _slack(d)))
    if d == 0:
        cond = near & G.rings_meet(_c("a_edges"), _c("b_edges"))
        pairs = grid_join(a, b, size, J.envelope_cover("a_"), J.envelope_cover("b_"), cond)
        return pairs.withColumn("dist", F.lit(0.0))
    pairs = grid_join(a, b, size, J.envelope_cover("a_", d), J.envelope_cover("b_"), near)
    return with_shape_gap(pairs, _c("a_edges"), _c("b_edges"), F.lit(float(d)), ["a_area_id", "b_area_id"])


def area_overlap_join(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of valid area polygons that intersect, touch or contain one another."""
    return _area_area(spark, root, 0.0).select("a_area_id", "b_area_id")


# ---------------------------------------------------------------------------
# shape distance joins
# ---------------------------------------------------------------------------

def probe_zone_distance_join(spark: SparkSession, root: str, d: float = 0.5) -> DataFrame:
    """Valid probes with valid zones within ``d``, with the point-to-box distance."""
    q, z = _probes(spark, root, "q_"), _zones(spark, root, "z_")
    size = suggest_size(_zone_size(z, "z_") or 0.0, 2 * d, J.MIN_CELL)
    dist = G.point_box_dist(_c("q_x"), _c("q_y"), _c("z_x0"), _c("z_y0"), _c("z_x1"), _c("z_y1"))
    pairs = grid_join(z, q, size, J.box_cover("z_", d), Cover.point("q_x", "q_y"),
                      dist <= F.lit(float(d)), right_key=["q_probe_id"])
    return pairs.select(F.col("q_probe_id").alias("probe_id"), F.col("z_zone_id").alias("zone_id"),
                        dist.alias("dist"))


PROBE_ZONE_DISTANCE_JOIN_SQL = with_sql(PROBES_SQL, ZONES_SQL) + """,
j AS (SELECT q.probe_id, z.zone_id,
        sqrt(greatest(z.x0 - q.x, 0, q.x - z.x1) * greatest(z.x0 - q.x, 0, q.x - z.x1)
           + greatest(z.y0 - q.y, 0, q.y - z.y1) * greatest(z.y0 - q.y, 0, q.y - z.y1)) AS dist
      FROM probes_ok q JOIN zones_ok z ON q.x BETWEEN z.x0 - 0.6 AND z.x1 + 0.6 AND q.y BETWEEN z.y0 - 0.6 AND z.y1 + 0.6)
SELECT * FROM j WHERE dist <= 0.5"""


def zone_distance_join(spark: SparkSession, root: str, d: float = 0.2) -> DataFrame:
    """Pairs of valid zones within ``d`` (a.zone_id < b.zone_id), with the box distance."""
    a, b = _zones(spark, root, "a_"), _zones(spark, root, "b_")
    size = suggest_size(_zone_size(a, "a_") or 0.0, 2 * d, J.MIN_CELL)
    dist = G.box_box_dist(*[_c(f"a_{c}") for c in ("x0", "y0", "x1", "y1")],
                          *[_c(f"b_{c}") for c in ("x0", "y0", "x1", "y1")])
    cond = (_c("a_zone_id") < _c("b_zone_id")) & (dist <= F.lit(float(d)))
    pairs = grid_join(a, b, size, J.box_cover("a_", d), J.box_cover("b_"), cond)
    return pairs.select("a_zone_id", "b_zone_id", dist.alias("dist"))


ZONE_DISTANCE_JOIN_SQL = with_sql(ZONES_SQL) + """,
j AS (SELECT a.zone_id AS a_zone_id, b.zone_id AS b_zone_id,
        sqrt(greatest(a.x0 - b.x1, 0, b.x0 - a.x1) * greatest(a.x0 - b.x1, 0, b.x0 - a.x1)
           + greatest(a.y0 - b.y1, 0, b.y0 - a.y1) * greatest(a.y0 - b.y1, 0, b.y0 - a.y1)) AS dist
      FROM zones_ok a JOIN zones_ok b ON a.zone_id < b.zone_id
       AND a.x0 <= b.x1 + 0.3 AND b.x0 <= a.x1 + 0.3 AND a.y0 <= b.y1 + 0.3 AND b.y0 <= a.y1 + 0.3)
SELECT * FROM j WHERE dist <= 0.2"""


def probe_beacon_distance_join(spark: SparkSession, root: str, d: float = 0.3) -> DataFrame:
    """Valid probes with valid beacons within ``d`` (0 inside the circle)."""
    q, c = _probes(spark, root, "q_"), _beacons(spark, root, "c_")
    size = suggest_size(_beacon_size(c, "c_") or 0.0, 2 * d, J.MIN_CELL)
    pairs = J.points_in_circles(q, c, size, point_xy=("q_x", "q_y"), circle=("c_cx", "c_cy", "c_r"),
                                point_key=["q_probe_id"], grow=d) if d > 0 else None
    if pairs is None:
        centre = G.point_dist(_c("q_x"), _c("q_y"), _c("c_cx"), _c("c_cy"))
        pairs = grid_join(c, q, size, J.circle_cover("c_cx", "c_cy", "c_r"), Cover.point("q_x", "q_y"),
                          centre <= _c("c_r"), right_key=["q_probe_id"]).withColumn("dist", F.lit(0.0))
    return pairs.select(F.col("q_probe_id").alias("probe_id"), F.col("c_beacon_id").alias("beacon_id"), "dist")


PROBE_BEACON_DISTANCE_JOIN_SQL = with_sql(PROBES_SQL, BEACONS_SQL) + """,
j AS (SELECT q.probe_id, c.beacon_id,
        greatest(0, sqrt((q.x - c.cx) * (q.x - c.cx) + (q.y - c.cy) * (q.y - c.cy)) - c.r) AS dist
      FROM probes_ok q JOIN beacons_ok c ON abs(q.x - c.cx) <= c.r + 0.31 AND abs(q.y - c.cy) <= c.r + 0.31)
SELECT * FROM j WHERE dist <= 0.3"""


def zone_beacon_distance_join(spark: SparkSession, root: str, d: float = 0.3) -> DataFrame:
    """Valid zones with valid beacons within ``d`` (0 when they overlap)."""
    return _zone_beacon(spark, root, d).select(F.col("z_zone_id").alias("zone_id"),
                                               F.col("c_beacon_id").alias("beacon_id"), "dist")


ZONE_BEACON_DISTANCE_JOIN_SQL = with_sql(ZONES_SQL, BEACONS_SQL) + f""",
j AS (SELECT z.zone_id, c.beacon_id, greatest(0, {_ZB} - c.r) AS dist
      FROM zones_ok z JOIN beacons_ok c
      ON z.x0 <= c.cx + c.r + 0.31 AND z.x1 >= c.cx - c.r - 0.31 AND z.y0 <= c.cy + c.r + 0.31 AND z.y1 >= c.cy - c.r - 0.31)
SELECT * FROM j WHERE dist <= 0.3"""


def beacon_distance_join(spark: SparkSession, root: str, d: float = 0.1) -> DataFrame:
    """Pairs of valid beacons within ``d`` of each other (0 when they overlap)."""
    return _beacon_beacon(spark, root, d).select("a_beacon_id", "b_beacon_id", "dist")


BEACON_DISTANCE_JOIN_SQL = with_sql(BEACONS_SQL) + f""",
j AS (SELECT a.beacon_id AS a_beacon_id, b.beacon_id AS b_beacon_id, greatest(0, {_BB} - a.r - b.r) AS dist
      FROM beacons_ok a JOIN beacons_ok b ON a.beacon_id < b.beacon_id
       AND abs(a.cx - b.cx) <= a.r + b.r + 0.11 AND abs(a.cy - b.cy) <= a.r + b.r + 0.11)
SELECT * FROM j WHERE dist <= 0.1"""


def probe_area_distance_join(spark: SparkSession, root: str, d: float = 0.5) -> DataFrame:
    """Valid probes with valid areas within ``d`` (0 strictly inside)."""
    q, g = spread(_probes(spark, root, "q_")), spread(_areas(spark, root, "g_"))
    size = suggest_size(_area_size(g, "g_") or 0.0, 2 * d, J.MIN_CELL)
    x, y = _c("q_x"), _c("q_y")
    pairs = grid_join(g, q, size, J.envelope_cover("g_", d), Cover.point("q_x", "q_y"),
                      _envelope_gap([x, y, x, y], "g_") <= _slack(d), right_key=["q_probe_id"])
    pairs = with_shape_gap(pairs, _c("g_edges"), point_edges(x, y), F.lit(float(d)), ["q_probe_id", "g_area_id"])
    return pairs.select(F.col("q_probe_id").alias("probe_id"), F.col("g_area_id").alias("area_id"), "dist")


def zone_area_distance_join(spark: SparkSession, root: str, d: float = 0.5) -> DataFrame:
    """Valid zones with valid areas within ``d`` (0 when they intersect)."""
    return _zone_area(spark, root, d).select(F.col("z_zone_id").alias("zone_id"),
                                             F.col("g_area_id").alias("area_id"), "dist")


def beacon_area_distance_join(spark: SparkSession, root: str, d: float = 0.5) -> DataFrame:
    """Valid beacons with valid areas within ``d`` (0 when they overlap)."""
    return _beacon_area(spark, root, d).select(F.col("c_beacon_id").alias("beacon_id"),
                                               F.col("g_area_id").alias("area_id"), "dist")


def area_distance_join(spark: SparkSession, root: str, d: float = 1.0) -> DataFrame:
    """Pairs of valid areas within ``d`` (a.area_id < b.area_id; 0 when they intersect)."""
    return _area_area(spark, root, d).select("a_area_id", "b_area_id", "dist")


# ---------------------------------------------------------------------------
# vectors
# ---------------------------------------------------------------------------

def vector_distance_join(spark: SparkSession, root: str, d: float = 0.5, dims: int = 8) -> DataFrame:
    """Pairs of valid vectors of different groups (a.grp < b.grp) within ``d``.

    Joined on a grid over the four axes of widest spread (see
    ``tessera.operators.joins.vector_distance_join``); the exact distance
    over all ``dims`` positions decides.
    """
    vecs = T.vectors(spark, root, dims)
    a, b = prefix(vecs, "a_"), prefix(vecs, "b_")
    pairs = J.vector_distance_join(a, b, d, left_coords="a_coords", right_coords="b_coords", dims=dims,
                                   right_key=["b_vec_id"], extra=_c("a_grp") < _c("b_grp"))
    return pairs.select("a_vec_id", "b_vec_id", "dist")


def _vdist(a: str, b: str, dims: int = 8) -> str:
    return "sqrt(" + " + ".join(
        f"({a}.coords[{i}] - {b}.coords[{i}]) * ({a}.coords[{i}] - {b}.coords[{i}])"
        for i in range(1, dims + 1)) + ")"


VECTOR_DISTANCE_JOIN_SQL = """
WITH vecs AS (SELECT vec_id, grp, coords FROM vectors
              WHERE coords IS NOT NULL AND len(coords) = 8
                AND len(list_filter(coords, lambda v: v IS NULL OR isnan(v))) = 0)
SELECT a.vec_id AS a_vec_id, b.vec_id AS b_vec_id, """ + _vdist("a", "b") + """ AS dist
FROM vecs a JOIN vecs b ON a.grp < b.grp AND abs(a.coords[1] - b.coords[1]) <= 0.5
 AND abs(a.coords[2] - b.coords[2]) <= 0.5
WHERE """ + _vdist("a", "b") + " <= 0.5"


# ---------------------------------------------------------------------------
# reference SQL for point-to-ring distances (probes and beacon centres)
# ---------------------------------------------------------------------------

def _ring_dist_sql(src: str, key: str, px: str, py: str, reach: str) -> str:
    """Per (row of ``src``, area) within ``reach`` of the envelope: crossings and edge distance."""
    t = (f"CASE WHEN (e.e_bx - e.e_ax) * (e.e_bx - e.e_ax) + (e.e_by - e.e_ay) * (e.e_by - e.e_ay) > 0 "
         f"THEN least(1.0, greatest(0.0, (({px} - e.e_ax) * (e.e_bx - e.e_ax) + ({py} - e.e_ay) * (e.e_by - e.e_ay)) "
         f"/ ((e.e_bx - e.e_ax) * (e.e_bx - e.e_ax) + (e.e_by - e.e_ay) * (e.e_by - e.e_ay)))) ELSE 0.0 END")
    return f"""
env AS (SELECT area_id, min(least(e_ax, e_bx)) AS x0, max(greatest(e_ax, e_bx)) AS x1,
               min(least(e_ay, e_by)) AS y0, max(greatest(e_ay, e_by)) AS y1 FROM edges GROUP BY area_id),
rd AS (
  SELECT s.{key}, env.area_id,
         sum(CASE WHEN ((e.e_ay > {py}) <> (e.e_by > {py}))
                   AND {px} < (e.e_bx - e.e_ax) * ({py} - e.e_ay) / (e.e_by - e.e_ay) + e.e_ax THEN 1 ELSE 0 END)
           AS crossings,
         min(sqrt(({px} - (e.e_ax + ({t}) * (e.e_bx - e.e_ax))) * ({px} - (e.e_ax + ({t}) * (e.e_bx - e.e_ax)))
                + ({py} - (e.e_ay + ({t}) * (e.e_by - e.e_ay))) * ({py} - (e.e_ay + ({t}) * (e.e_by - e.e_ay)))))
           AS edge_dist
  FROM {src} s JOIN env ON {px} BETWEEN env.x0 - {reach} AND env.x1 + {reach}
                      AND {py} BETWEEN env.y0 - {reach} AND env.y1 + {reach}
  JOIN edges e ON e.area_id = env.area_id
  GROUP BY s.{key}, env.area_id),
rdist AS (SELECT {key}, area_id, CASE WHEN crossings % 2 = 1 THEN 0.0 ELSE edge_dist END AS p FROM rd)"""


PROBE_AREA_DISTANCE_JOIN_SQL = with_sql(PROBES_SQL, AREAS_SQL) + "," + _ring_dist_sql(
    "probes_ok", "probe_id", "s.x", "s.y", "0.51") + """
SELECT probe_id, area_id, p AS dist FROM rdist WHERE p <= 0.5"""

BEACON_AREA_DISTANCE_JOIN_SQL = with_sql(BEACONS_SQL, AREAS_SQL) + "," + _ring_dist_sql(
    "beacons_ok", "beacon_id", "s.cx", "s.cy", "(s.r + 0.51)") + """,
j AS (SELECT rdist.beacon_id, area_id, greatest(0, p - b.r) AS dist FROM rdist JOIN beacons_ok b USING (beacon_id))
SELECT * FROM j WHERE dist <= 0.5"""

BEACON_AREA_OVERLAP_JOIN_SQL = with_sql(BEACONS_SQL, AREAS_SQL) + "," + _ring_dist_sql(
    "beacons_ok", "beacon_id", "s.cx", "s.cy", "(s.r + 0.01)") + """
SELECT rdist.beacon_id, area_id FROM rdist JOIN beacons_ok b USING (beacon_id) WHERE greatest(0, p - b.r) <= 0"""

ZONE_HITS_SQL = with_sql(POINTS_FULL_SQL, ZONES_SQL) + """
SELECT p.point_id, z.zone_id, p.seen_at FROM points p JOIN zones_ok z
ON p.x BETWEEN z.x0 AND z.x1 AND p.y BETWEEN z.y0 AND z.y1"""
