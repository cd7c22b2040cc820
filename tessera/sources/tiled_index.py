"""A tiled point index stored as Parquet.

Layout under the index folder::

    <path>/data/tile=<t>/part-*.parquet   the rows, one folder per tile
    <path>/tiles/part-*.parquet           per tile: tile, n, x0, y0, x1, y1, version
    <path>/schema/part-*.parquet          no rows, only the columns of the index

The tile is a partition column, so a search that knows which tiles its box
touches reads only those folders (partition pruning), and inside them the
box predicate still skips row groups by their statistics.  The tile table is
small (one row per tile) and is the only thing read on the driver.

Rows can be added later.  The tiles they fall in get a new row in the tile
table, counted from what is stored, and the latest version of a tile holds.
Nothing stored is changed or deleted, so a load that was cut short is simply
run again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import point_box_dist
from tessera.operators.layout import approx_str_assign, boxes_of
from tessera.session import materialize

SLICE_STRIDE = 1 << 15          # tile = slice * SLICE_STRIDE + range within the slice


def tile_points(points: DataFrame, n_tiles: int, accuracy: int = 10000) -> DataFrame:
    """Rows with an int ``tile`` from an approximate STR cut into at most ``n_tiles`` tiles."""
    rows, _, _ = approx_str_assign(points, n_tiles, accuracy)
    return rows.withColumn("tile", (F.col("slice") * F.lit(SLICE_STRIDE) + F.col("sub")).cast("int")).drop("slice", "sub")


def _last_reached(bounds: Column, v: Column, value: str) -> Column:
    """``value`` of the last of the sorted ``bounds`` whose ``low`` is <= ``v``, else of the first."""
    reached = F.filter(bounds, lambda b: b["low"] <= v)
    return F.coalesce(F.get(reached, F.size(reached) - 1), F.get(bounds, 0))[value]


def place_points(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """Rows with the ``tile`` of an existing cut they fall in.

    A tile reaches from its lowest coordinates to those of the next slice or
    range, and the first ones are open below, so tiles stay disjoint cells
    whatever is added to them.
    """
    t = tiles.withColumn("slice", F.floor(F.col("tile") / SLICE_STRIDE))
    slices = t.groupBy("slice").agg(F.min("x0").alias("low")).agg(F.sort_array(F.collect_list(F.struct("low", "slice"))).alias("_slices"))
    ranges = t.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct(F.col("y0").alias("low"), "tile"))).alias("_ranges"))
    return (points.crossJoin(F.broadcast(slices))  # one row, with an entry per slice
            .withColumn("slice", _last_reached(F.col("_slices"), F.col("x"), "slice")).drop("_slices")
            .join(ranges, "slice").withColumn("tile", _last_reached(F.col("_ranges"), F.col("y"), "tile"))
            .drop("_ranges", "slice"))


def save_tiled(rows: DataFrame, path: str) -> None:
    """Store rows (with ``tile``, ``x``, ``y``) by tile plus the tile table.

    Rows are range-partitioned on (tile, y, row hash) rather than hashed on
    the tile: a tile holds about 1/n of all rows, far more than one task
    should write, so each tile is spread over consecutive tasks (a few files
    per tile), and the hash keeps even a run of equal positions splittable.
    Inside each file rows are sorted by y, so the row-group statistics of a
    tile narrow a box search further.  Refuses to write over an existing
    index (``errorifexists``).
    """
    _write_rows(rows, path, "errorifexists")
    # the schema is given because an index of no rows has no files to take it from
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/data")
    rows.limit(0).write.mode("errorifexists").parquet(f"{path}/schema")
    boxes_of(stored, ["tile"]).withColumn("version", F.lit(0)).write.mode("errorifexists").parquet(f"{path}/tiles")


def _write_rows(rows: DataFrame, path: str, mode: str) -> None:
    spread = F.xxhash64(*[F.col(c) for c in rows.columns])
    (rows.withColumn("_h", spread)
     .repartitionByRange("tile", "y", "_h")
     .sortWithinPartitions("tile", "y", "_h")
     .drop("_h")
     .write.mode(mode).partitionBy("tile").parquet(f"{path}/data"))


def add_points(points: DataFrame, path: str, key: str = "point_id", n_tiles: int = 64) -> None:
    """Add the rows of ``points`` that the index at ``path`` does not hold yet, and bring its tile table up to date.

    Rows are known by ``key`` and their tile; of several new rows with one key,
    one is added.  Adding the same rows again changes nothing.  The tiles that
    the given rows fall in are counted anew from the stored rows, including
    those of an earlier attempt that ended before the tile table was written.
    An index without rows is cut into about ``n_tiles`` tiles first.
    """
    spark = points.sparkSession
    tiles = spark.read.parquet(f"{path}/tiles")
    last = tiles.agg(F.max("version")).first()[0]
    if last is None and load_rows(spark, path).isEmpty():
        placed = tile_points(points, n_tiles)
    else:
        if last is None:  # rows whose tile table was never written
            tiles = boxes_of(load_rows(spark, path), ["tile"])
        placed = place_points(points, tiles)
    placed = materialize(placed.select(*load_rows(spark, path).columns).dropDuplicates([key]))
    known = load_rows(spark, path).select("tile", key)
    _write_rows(materialize(placed.join(known, ["tile", key], "left_anti").select(*placed.columns)), path, "append")
    touched = [int(r[0]) for r in placed.select("tile").distinct().collect()]
    (boxes_of(load_rows(spark, path).where(F.col("tile").isin(touched)), ["tile"])
     .withColumn("version", F.lit((last or 0) + 1)).write.mode("append").parquet(f"{path}/tiles"))


def build_tiled(points: DataFrame, path: str, n_tiles: int = 64) -> DataFrame:
    """Tile ``points`` into about ``n_tiles`` STR tiles, store them, and return the stored rows."""
    if n_tiles < 1:
        raise ValueError("n must be >= 1")
    save_tiled(tile_points(points, n_tiles), path)
    return load_rows(points.sparkSession, path)


def load_rows(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows of an index; an error when the data folder is missing."""
    return spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(f"{path}/data")


def load_tiles(spark: SparkSession, path: str) -> DataFrame:
    """Tile table of an index, one row per tile; an error when it is missing."""
    values = ["n", "x0", "y0", "x1", "y1"]
    return (spark.read.parquet(f"{path}/tiles").groupBy("tile").agg(F.max_by(F.struct(*values), "version").alias("v"))
            .select("tile", *[f"v.{c}" for c in values]))


def check_index(spark: SparkSession, path: str) -> None:
    """Raise when the stored rows disagree with the tile table (count or box per tile)."""
    rows = boxes_of(load_rows(spark, path), ["tile"])
    tiles = load_tiles(spark, path)
    cols = ["n", "x0", "y0", "x1", "y1"]
    joined = rows.alias("r").join(tiles.alias("t"), "tile", "full_outer")
    bad = F.lit(False)
    for c in cols:
        bad = bad | ~F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}"))
    wrong = joined.filter(bad).select("tile").limit(5).collect()
    if wrong:
        raise ValueError(f"index at {path} is inconsistent in tiles {[r[0] for r in wrong]}")


def load_tiled(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Every stored row once, after checking the rows against the tile table."""
    if check:
        check_index(spark, path)
    return load_rows(spark, path)


def tiles_touching(spark: SparkSession, path: str, lo: Sequence[float], hi: Sequence[float]) -> list[int]:
    """Tiles whose box meets the closed query box (read from the small tile table)."""
    t = load_tiles(spark, path)
    hit = t.filter((F.col("x0") <= float(hi[0])) & (F.col("x1") >= float(lo[0]))
                   & (F.col("y0") <= float(hi[1])) & (F.col("y1") >= float(lo[1])))
    return [int(r[0]) for r in hit.select("tile").collect()]


def rows_of_tiles(spark: SparkSession, path: str, tiles: Sequence[int]) -> DataFrame:
    """Stored rows of the given tiles; Spark opens no other folder."""
    return load_rows(spark, path).filter(F.col("tile").isin(list(tiles)))


def tiled_box_search(spark: SparkSession, path: str, lo: Sequence[float], hi: Sequence[float]) -> DataFrame:
    """Rows inside a closed box, reading only the tiles the box touches."""
    from tessera.operators.search import box_predicate
    return rows_of_tiles(spark, path, tiles_touching(spark, path, lo, hi)).filter(box_predicate(lo, hi))


def tiled_circle_search(spark: SparkSession, path: str, q: Sequence[float], r: float) -> DataFrame:
    """Rows within ``r`` of ``q`` with their ``dist``, reading only tiles whose box comes that near."""
    from tessera.functions.geometry import point_dist
    from tessera.operators.search import box_predicate
    if r < 0:
        raise ValueError("radius must be >= 0")
    x, y, pad = float(q[0]), float(q[1]), r * (1 + 1e-9) + 1e-12
    tiles = load_tiles(spark, path).filter(point_box_dist(x, y, "x0", "y0", "x1", "y1") <= F.lit(pad)).select("tile").collect()
    return (rows_of_tiles(spark, path, [int(t[0]) for t in tiles]).filter(box_predicate((x - pad, y - pad), (x + pad, y + pad)))
            .withColumn("dist", point_dist("x", "y", x, y)).filter(F.col("dist") <= F.lit(float(r))))


def tiled_distance_join(spark: SparkSession, left_path: str, right_path: str, d: float, left_key: str,
                        right_key: str) -> DataFrame:
    """Pairs of stored points within ``d``: ``left_key``, ``right_key``, ``dist``.

    The pairs of tiles whose boxes lie within ``d`` come from the two tile
    tables; tiles without a partner are never read.  A left row goes only to
    the partner tiles it is itself near enough to, and meets their rows by
    grid cell.  A right row lies in one tile, so each pair comes once.
    """
    from tessera.operators.joins import point_distance_join, tile_pairs
    right_tiles = load_tiles(spark, right_path)
    pairs = materialize(tile_pairs(load_tiles(spark, left_path), right_tiles, d * (1 + 1e-9)).select("a_tile", "b_tile"))
    sides = {c: [int(r[0]) for r in pairs.select(c).distinct().collect()] for c in ("a_tile", "b_tile")}
    partners = pairs.join(right_tiles.drop("n").withColumnRenamed("tile", "b_tile"), "b_tile")
    near = point_box_dist("px", "py", "x0", "y0", "x1", "y1") <= F.lit(d * (1 + 1e-9) + 1e-12)
    left = (rows_of_tiles(spark, left_path, sides["a_tile"])
            .select(F.col("tile").alias("a_tile"), F.col(left_key).alias("left_id"), F.col("x").alias("px"), F.col("y").alias("py"))
            .join(partners, "a_tile").where(near).select("left_id", "px", "py", F.col("b_tile").alias("partner")))
    right = rows_of_tiles(spark, right_path, sides["b_tile"]).select(F.col(right_key).alias("right_id"), "x", "y", "tile")
    found = point_distance_join(left, right, d, left_xy=("px", "py"), right_xy=("x", "y"), right_key=["right_id"],
                                extra=F.col("partner") == F.col("tile"))
    return found.select(F.col("left_id").alias(left_key), F.col("right_id").alias(right_key), "dist")


def _tiles_holding(tiles: list[Row], k: int) -> list[int]:
    """The first of ``tiles`` that hold ``k`` rows together, or all."""
    first, held = [], 0
    for t in tiles:
        if held >= k:
            break
        first.append(int(t["tile"]))
        held += int(t["n"])
    return first


def tiled_ring_knn(spark: SparkSession, path: str, ring: DataFrame, k: int, tie: Sequence[str] = ("point_id",)) -> DataFrame:
    """The k stored rows nearest a polygon (0 strictly inside; rounded to 9 decimals), reading only nearby tiles.

    ``ring`` is a one-row table with the closed ring.  Works in two waves like
    ``tiled_knn``: the tiles nearest the polygon that hold k rows bound the
    k-th distance, and only tiles within it can hold a nearer row.
    """
    from tessera.functions.geometry import ring_box_bound, ring_dist_over_edges, ring_edges
    from tessera.operators.knn import check_k, top_k
    check_k(k)
    edges = F.broadcast(ring.select(ring_edges("ring").alias("_edges")))  # one row

    def nearest(tiles: list[int]) -> DataFrame:
        rows = rows_of_tiles(spark, path, tiles)
        rows = (rows.crossJoin(edges).select(*rows.columns, F.explode("_edges").alias("_edge")).groupBy(*rows.columns)
                .agg(F.round(ring_dist_over_edges(F.col("_edge"), "x", "y"), 9).alias("dist")))
        return top_k(rows, [F.col("dist"), *[F.col(t) for t in tie]], k)

    tiles = (load_tiles(spark, path).crossJoin(edges).withColumn("_edge", F.explode("_edges"))
             .groupBy("tile", "n", "x0", "y0", "x1", "y1")
             .agg(ring_box_bound(F.col("_edge"), "x0", "y0", "x1", "y1").alias("d")).orderBy("d", "tile").collect())
    first = _tiles_holding(tiles, k)
    if not first or len(first) == len(tiles):
        return nearest(first)
    kth = nearest(first).agg(F.max("dist")).first()[0]
    return nearest([int(t["tile"]) for t in tiles if t["d"] <= kth + 1e-9])


def tiled_knn(spark: SparkSession, path: str, q: Sequence[float], k: int,
              tie: Sequence[str] = ("point_id",)) -> DataFrame:
    """The k stored rows nearest ``q`` (ties by ``tie``), reading only nearby tiles.

    Two waves over the tile table (one row per tile, read on the driver):

    1. tiles in order of their box's distance to ``q`` until their row
       counts reach k; the k-th smallest distance among their rows, ``dk``,
       bounds the answer, since those tiles alone hold k rows within ``dk``;
    2. every tile whose box comes within ``dk`` of ``q``; their rows, cut by
       the box ``q +- dk`` (pushed to the scan), are ranked by an ordered limit.

    A row closer than ``dk`` lies in a tile whose box is closer than ``dk``,
    so the answer equals the ordered limit over all rows, ties included.
    Output: the stored columns, ``dist`` and 1-based ``rn``.
    """
    from tessera.functions.geometry import point_dist
    from tessera.operators.knn import check_k, top_k
    check_k(k)
    qx, qy = float(q[0]), float(q[1])
    rows = load_rows(spark, path).withColumn("dist", point_dist("x", "y", qx, qy))
    order = [F.col("dist"), *[F.col(t) for t in tie]]
    if k == 0:
        return top_k(rows, order, 0)
    tiles = (load_tiles(spark, path)
             .select("tile", "n", point_box_dist(qx, qy, "x0", "y0", "x1", "y1").alias("d"))
             .orderBy("d", "tile").collect())
    first = _tiles_holding(tiles, k)
    if len(first) == len(tiles):
        return top_k(rows, order, k)
    dk = (top_k(rows.filter(F.col("tile").isin(first)).select("dist", *tie), order, k, rn=None)
          .agg(F.max("dist")).first()[0])
    second = [int(t["tile"]) for t in tiles if t["d"] <= dk]
    pad = dk * (1 + 1e-9) + 1e-12
    near = (rows.filter(F.col("tile").isin(second))
            .filter(F.col("x").between(qx - pad, qx + pad) & F.col("y").between(qy - pad, qy + pad))
            .filter(F.col("dist") <= F.lit(dk)))
    return top_k(near, order, k)
