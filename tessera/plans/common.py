"""Shared pieces of the ready-made jobs: default parameters and SQL fragments.

The SQL texts beside each job state, for DuckDB over the same tables
registered as views under their names, what the job returns.  The tests
compare the Spark result with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tessera.session import checkpoint_dir

# Default query parameters of the ready-made jobs.
QUERY_POINT = (412.5, 587.25)
QUERY_BOX = ((400.0, 580.0), (425.0, 595.0))

# Valid points, one per point_id, -0.0 written as 0.0 (DuckDB).
POINTS_SQL = """
points AS (
  SELECT DISTINCT point_id,
         CASE WHEN x = 0 THEN 0.0 ELSE x END AS x,
         CASE WHEN y = 0 THEN 0.0 ELSE y END AS y
  FROM geo_points
  WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))"""

POINTS_FULL_SQL = """
points AS (
  SELECT DISTINCT point_id, source_id,
         CASE WHEN x = 0 THEN 0.0 ELSE x END AS x,
         CASE WHEN y = 0 THEN 0.0 ELSE y END AS y,
         kind, weight, seen_at
  FROM geo_points
  WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))"""

PROBES_SQL = """
probes_ok AS (
  SELECT probe_id, CASE WHEN x = 0 THEN 0.0 ELSE x END AS x,
         CASE WHEN y = 0 THEN 0.0 ELSE y END AS y, label
  FROM probes WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))"""

ZONES_SQL = """
zones_ok AS (
  SELECT * FROM zones
  WHERE x0 IS NOT NULL AND y0 IS NOT NULL AND x1 IS NOT NULL AND y1 IS NOT NULL
    AND NOT isnan(x0) AND NOT isnan(y0) AND NOT isnan(x1) AND NOT isnan(y1)
    AND x0 <= x1 AND y0 <= y1)"""

BEACONS_SQL = """
beacons_ok AS (
  SELECT * FROM beacons
  WHERE cx IS NOT NULL AND cy IS NOT NULL AND r IS NOT NULL
    AND isfinite(cx) AND isfinite(cy) AND isfinite(r) AND r >= 0)"""

AREAS_SQL = """
areas_ok AS (
  SELECT area_id, ring FROM areas
  WHERE ring IS NOT NULL AND len(ring) > 3
    AND len(list_filter(ring, lambda v: v IS NULL OR v.x IS NULL OR v.y IS NULL
                             OR NOT isfinite(v.x) OR NOT isfinite(v.y))) = 0
    AND ring[1].x = ring[len(ring)].x AND ring[1].y = ring[len(ring)].y),
edges AS (
  SELECT area_id, i, ring[i].x AS e_ax, ring[i].y AS e_ay, ring[i + 1].x AS e_bx, ring[i + 1].y AS e_by
  FROM areas_ok, range(1, len(ring)) t(i))"""


def with_sql(*ctes: str) -> str:
    """A WITH clause joining the given named subqueries."""
    return "WITH " + ",".join(ctes)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tessera-out/{name}-{uuid.uuid4().hex[:12]}"
