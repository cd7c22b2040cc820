"""Layout jobs: STR tiles (exact and approximate), tile assignment, leaf packing,
box hierarchies, Hilbert runs and the stored tiled index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import finite, unsigned_zero, usable
from tessera.operators import layout as L
from tessera.plans.common import POINTS_SQL, PROBES_SQL, QUERY_BOX, QUERY_POINT, with_sql, work_dir
from tessera.plans.quality import split_geo_points
from tessera.sources import tables as T
from tessera.sources import tiled_index as TI


def str_tiles(spark: SparkSession, root: str, n: int = 64) -> DataFrame:
    """Exact sort-tile-recursive tiles of the valid points with box and count."""
    return L.str_tiles(T.points(spark, root), n).select("slice", "sub", "n", "x0", "y0", "x1", "y1")


_STR_TILES_CTE = with_sql(POINTS_SQL) + """,
rx AS (SELECT *, row_number() OVER (ORDER BY x, point_id) - 1 AS r, count(*) OVER () AS total FROM points),
s AS (SELECT *, CAST(floor(r / ceil(total / 8.0)) AS INTEGER) AS slice FROM rx),
ry AS (SELECT *, row_number() OVER (PARTITION BY slice ORDER BY y, point_id) - 1 AS r2,
              count(*) OVER (PARTITION BY slice) AS len FROM s),
t AS (SELECT *, CAST(floor(r2 / ceil(len / 8.0)) AS INTEGER) AS sub FROM ry),
tiles AS (SELECT slice, sub, count(*) AS n, min(x) AS x0, min(y) AS y0, max(x) AS x1, max(y) AS y1
          FROM t GROUP BY 1, 2)"""

STR_TILES_SQL = _STR_TILES_CTE + "\nSELECT * FROM tiles"


def assign_tile(spark: SparkSession, root: str, n: int = 64) -> DataFrame:
    """Each valid probe's tile in the exact STR cut of the points."""
    tiles = L.str_tiles(T.points(spark, root), n)
    return L.assign_to_tiles(T.probes(spark, root), tiles).select("probe_id", "slice", "sub")


ASSIGN_TILE_SQL = _STR_TILES_CTE + """,
sb AS (SELECT slice, min(x0) AS sx0 FROM tiles GROUP BY slice),
q AS (SELECT probe_id, CASE WHEN x = 0 THEN 0.0 ELSE x END AS x, CASE WHEN y = 0 THEN 0.0 ELSE y END AS y
      FROM probes WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
qs AS (SELECT q.*, CAST((SELECT count(*) FROM sb WHERE sb.slice > 0 AND sb.sx0 <= q.x) AS INTEGER) AS slice FROM q)
SELECT probe_id, slice,
       CAST((SELECT count(*) FROM tiles t WHERE t.slice = qs.slice AND t.sub > 0 AND t.y0 <= qs.y) AS INTEGER) AS sub
FROM qs"""


def str_pack(spark: SparkSession, root: str, leaf: int = 25) -> DataFrame:
    """Leaf groups of at most ``leaf`` valid points in STR order, with their boxes."""
    cut, _ = L.str_pack(T.points(spark, root), leaf)
    return L.boxes_of(cut, ["slice", "leaf"]).select("slice", "leaf", "n", "x0", "y0", "x1", "y1")


STR_PACK_SQL = with_sql(POINTS_SQL) + """,
rx AS (SELECT *, row_number() OVER (ORDER BY x, point_id) - 1 AS r, count(*) OVER () AS total FROM points),
s AS (SELECT *, CAST(floor(r / ceil(total / ceil(sqrt(ceil(total / 25.0))))) AS INTEGER) AS slice FROM rx),
ry AS (SELECT *, row_number() OVER (PARTITION BY slice ORDER BY y, point_id) - 1 AS r2 FROM s)
SELECT slice, CAST(floor(r2 / 25) AS INTEGER) AS leaf, count(*) AS n,
       min(x) AS x0, min(y) AS y0, max(x) AS x1, max(y) AS y1 FROM ry GROUP BY 1, 2"""


def tile_levels(spark: SparkSession, root: str, leaf: int = 25, fan: int = 25) -> DataFrame:
    """All levels of an STR box hierarchy over the leaf groups, up to one root."""
    return L.tile_levels(T.points(spark, root), leaf, fan)


def coarse_tiles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """At most ``n`` boxes covering every valid point, from a coarse hierarchy level."""
    return L.coarse_tiles(L.tile_levels(T.points(spark, root)), n)


def approx_str_tiles(spark: SparkSession, root: str, n: int = 64) -> DataFrame:
    """STR tiles at approximate quantiles (no ranking), with box and exact counts."""
    return L.approx_str_tiles(T.points(spark, root), n).select("slice", "sub", "n", "x0", "y0", "x1", "y1")


def hilbert_layout(spark: SparkSession, root: str, runs: int = 16) -> DataFrame:
    """Hilbert order over the x and y ranks of the valid points, cut into ``runs``
    equal runs: ``run, n, x0, y0, x1, y1``."""
    _, boxes = L.hilbert_runs(T.points(spark, root), runs)
    return boxes.select("run", "n", "x0", "y0", "x1", "y1")


def _clean_points(spark: SparkSession, root: str) -> DataFrame:
    clean, _ = split_geo_points(T.table(spark, root, "geo_points"))
    return clean.select("point_id", "x", "y")


def build_tiled_index(spark: SparkSession, root: str, n: int = 64, path: str | None = None) -> DataFrame:
    """Tile the clean points into about ``n`` STR tiles and store them with a tile table."""
    path = path or work_dir(spark, "tiled_index")
    return TI.build_tiled(_clean_points(spark, root), path, n).select("point_id", "x", "y", "tile")


BUILD_TILED_INDEX_COUNT_SQL = """
SELECT count(DISTINCT point_id) FROM geo_points WHERE isfinite(x) AND isfinite(y)"""


def load_tiled_index(spark: SparkSession, root: str, n: int = 64, path: str | None = None) -> DataFrame:
    """Store the clean points as a tiled index (unless ``path`` holds one) and read it back,
    checking the rows against the tile table."""
    if path is None:
        path = work_dir(spark, "tiled_index")
        TI.save_tiled(TI.tile_points(_clean_points(spark, root), n), path)
    return TI.load_tiled(spark, path).select("point_id", "x", "y", "tile")


def tile_summary(spark: SparkSession, root: str, n: int = 64) -> DataFrame:
    """Box and row count of every tile of the stored tiled index."""
    rows = build_tiled_index(spark, root, n)
    return L.boxes_of(rows, ["tile"]).select("tile", "x0", "y0", "x1", "y1", "n")


def layout_invariance_check(spark: SparkSession, root: str, lo: Sequence[float] = QUERY_BOX[0],
                            hi: Sequence[float] = QUERY_BOX[1]) -> DataFrame:
    """The same box search on a one-tile and a fifty-tile index of the distinct
    positions, both answers joined on position: ``n_one, n_many, n_joined``."""
    df = T.table(spark, root, "geo_points").select("x", "y")
    positions = (df.filter(usable(F.col("x")) & usable(F.col("y")))
                 .select(unsigned_zero(F.col("x")).alias("x"), unsigned_zero(F.col("y")).alias("y"))
                 .distinct()
                 .withColumn("point_id", F.xxhash64("x", "y")))
    one = work_dir(spark, "invariance_one")
    many = work_dir(spark, "invariance_many")
    TI.save_tiled(TI.tile_points(positions, 1), one)
    TI.save_tiled(TI.tile_points(positions, 50), many)
    a = TI.tiled_box_search(spark, one, lo, hi).select("x", "y")
    b = TI.tiled_box_search(spark, many, lo, hi).select("x", "y")
    na, nb = a.count(), b.count()
    nj = a.join(b, ["x", "y"]).count()
    return spark.createDataFrame([(na, nb, nj)], "n_one long, n_many long, n_joined long")


LAYOUT_INVARIANCE_CHECK_SQL = with_sql(POINTS_SQL) + """,
pos AS (SELECT DISTINCT x, y FROM points WHERE x BETWEEN 400 AND 425 AND y BETWEEN 580 AND 595)
SELECT count(*) AS n_one, count(*) AS n_many, count(*) AS n_joined FROM pos"""


def tiled_knn(spark: SparkSession, root: str, q: Sequence[float] = QUERY_POINT, k: int = 25,
              n: int = 64, path: str | None = None) -> DataFrame:
    """The k valid points nearest ``q`` (ties by point_id) from a stored tiled index,
    reading only the tiles near ``q``: ``point_id, x, y, dist, rn``.

    Stores the valid points as an index of about ``n`` tiles first, unless
    ``path`` already holds one.
    """
    if path is None:
        path = work_dir(spark, "tiled_index")
        TI.save_tiled(TI.tile_points(T.points(spark, root), n), path)
    return TI.tiled_knn(spark, path, q, k).select("point_id", "x", "y", "dist", "rn")


def circle_search_tiled(spark: SparkSession, root: str, q: Sequence[float] = QUERY_POINT, r: float = 2.5005,
                        n: int = 64, path: str | None = None) -> DataFrame:
    """Valid points within ``r`` of ``q``, rim included, reading only the tiles that near.

    Stores the valid points as an index of about ``n`` tiles first, unless
    ``path`` already holds one.
    """
    if path is None:
        path = work_dir(spark, "tiled_index")
        TI.save_tiled(TI.tile_points(T.points(spark, root), n), path)
    return TI.tiled_circle_search(spark, path, q, r).select("point_id", "x", "y", "dist")


CIRCLE_SEARCH_TILED_SQL = with_sql(POINTS_SQL) + """,
d AS (SELECT point_id, x, y, sqrt((x - 412.5) * (x - 412.5) + (y - 587.25) * (y - 587.25)) AS dist FROM points)
SELECT * FROM d WHERE dist <= 2.5005"""


def box_search(spark: SparkSession, root: str, lo: Sequence[float] = QUERY_BOX[0], hi: Sequence[float] = QUERY_BOX[1],
               n: int = 64, path: str | None = None) -> DataFrame:
    """Valid points inside a closed box from a stored tiled index, reading only the tiles the box touches.

    Stores the valid points as an index of about ``n`` tiles first, unless
    ``path`` already holds one.
    """
    if path is None:
        path = work_dir(spark, "tiled_index")
        TI.save_tiled(TI.tile_points(T.points(spark, root), n), path)
    return TI.tiled_box_search(spark, path, lo, hi).select("point_id", "x", "y")


def tiled_distance_join(spark: SparkSession, root: str, d: float = 0.2005, n_left: int = 16, n_right: int = 64) -> DataFrame:
    """Store the probes and the clean points as tiled indexes and join them by distance, tile pair by tile pair."""
    if d < 0:
        raise ValueError("distance must be >= 0")
    left, right = work_dir(spark, "tiled_probes"), work_dir(spark, "tiled_points")
    probes = T.probes(spark, root).where(finite(F.col("x")) & finite(F.col("y")))
    TI.save_tiled(TI.tile_points(probes, n_left), left)
    TI.save_tiled(TI.tile_points(_clean_points(spark, root), n_right), right)
    return TI.tiled_distance_join(spark, left, right, d, "probe_id", "point_id")


TILED_DISTANCE_JOIN_SQL = with_sql(POINTS_SQL, PROBES_SQL) + """
SELECT q.probe_id, p.point_id, sqrt((q.x - p.x) * (q.x - p.x) + (q.y - p.y) * (q.y - p.y)) AS dist
FROM probes_ok q JOIN points p ON p.x BETWEEN q.x - 0.21 AND q.x + 0.21 AND p.y BETWEEN q.y - 0.21 AND q.y + 0.21
WHERE sqrt((q.x - p.x) * (q.x - p.x) + (q.y - p.y) * (q.y - p.y)) <= 0.2005"""


def refresh_tiled_index(spark: SparkSession, root: str, cut: str = "2026-03-01 00:00:00", n: int = 64,
                        path: str | None = None) -> DataFrame:
    """Index the clean points loaded before ``cut`` (UTC), add the later ones, and return every stored row.

    ``added`` tells the rows of the later load.  With ``path`` the index is
    stored there; it must not exist yet.
    """
    path = path or work_dir(spark, "refreshed_index")
    clean, _ = split_geo_points(T.table(spark, root, "geo_points"))
    later = F.col("loaded_at") >= F.lit(f"{cut}+00:00").cast("timestamp")
    clean = clean.select("point_id", "x", "y", later.alias("added"))
    TI.save_tiled(TI.tile_points(clean.where(~F.col("added")), n), path)
    TI.add_points(clean.where("added"), path, n_tiles=n)
    return TI.load_tiled(spark, path).select("point_id", "x", "y", "tile", "added")


REFRESH_TILED_INDEX_POINTS_SQL = """
SELECT DISTINCT point_id, CASE WHEN x = 0 THEN 0.0 ELSE x END AS x, CASE WHEN y = 0 THEN 0.0 ELSE y END AS y,
       loaded_at >= TIMESTAMP '2026-03-01 00:00:00' AS added
FROM geo_points WHERE isfinite(x) AND isfinite(y)"""
