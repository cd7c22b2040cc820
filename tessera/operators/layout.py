"""Clustered layouts: sort-tile-recursive tiles, leaf packing, box hierarchies,
Z-order and Hilbert order.

Exact cuts use distributed global ranks (``tessera.operators.ranking``):
no step sends a slice or the whole table through one task.  Approximate cuts
use ``percentile_approx`` and never rank at all, for tables too large to
sort twice.  Tile tables (one row per tile) are small by construction: at
most the number of tiles asked for.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.curves import hilbert_key, zorder_decode, zorder_key
from tessera.operators.ranking import global_rank
from tessera.session import materialize

BOX_AGGS = ("x0", "y0", "x1", "y1")


def boxes_of(df: DataFrame, group: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """Row count and bounding box per group."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("x0"), F.min(y).alias("y0"), F.max(x).alias("x1"), F.max(y).alias("y1"))


def str_assign(df: DataFrame, key: str, x: str, y: str,
               slice_size: Callable[[int], int], chunk: Callable[[Column], Column],
               inner: str = "sub") -> tuple[DataFrame, int]:
    """Sort-tile-recursive cut by exact ranks.

    Rows are ranked by (x, key) and cut into slices of ``slice_size(N)``
    consecutive rows; inside each slice they are ranked by (y, key) and cut
    into chunks of ``chunk(len)`` rows, ``len`` being the slice's row count.
    Adds ``slice`` and ``inner`` (both int) and returns the row count N.
    """
    ranked = global_rank(df, [F.col(x), F.col(key)], "_rx")
    n = ranked.count()
    if n == 0:
        return (ranked.drop("_rx").withColumn("slice", F.lit(0)).withColumn(inner, F.lit(0)), 0)
    size = max(1, slice_size(n))
    sliced = ranked.withColumn("slice", F.floor(F.col("_rx") / F.lit(size)).cast("int")).drop("_rx")
    ranked_y = global_rank(sliced, [F.col("slice"), F.col(y), F.col(key)], "_ry")
    starts = F.broadcast(ranked_y.groupBy("slice").agg(F.min("_ry").alias("_start"),
                                                        F.count(F.lit(1)).alias("_len")))
    out = (ranked_y.join(starts, "slice")
           .withColumn(inner, F.floor((F.col("_ry") - F.col("_start")) / chunk(F.col("_len"))).cast("int"))
           .drop("_ry", "_start", "_len"))
    return out, n


def str_tiles(points: DataFrame, n_tiles: int, key: str = "point_id") -> DataFrame:
    """Exact STR tiles: ``slice, sub, n, x0, y0, x1, y1``.

    m = ceil(sqrt(n)) slices of ceil(N/m) points by x, each cut by y into
    chunks of ceil(len/m) points.
    """
    if n_tiles < 1:
        raise ValueError("n must be >= 1")
    m = math.ceil(math.sqrt(n_tiles))
    cut, _ = str_assign(points, key, "x", "y", lambda n: math.ceil(n / m),
                        lambda ln: F.ceil(ln / F.lit(m)))
    return boxes_of(cut, ["slice", "sub"])


def str_pack(points: DataFrame, leaf: int = 25, key: str = "point_id",
             x: str = "x", y: str = "y") -> tuple[DataFrame, int]:
    """Rows with ``slice, leaf``: groups of at most ``leaf`` rows in STR order.

    L = ceil(N/leaf) leaves, s = ceil(sqrt(L)) slices of ceil(N/s) rows.
    """
    if leaf < 1:
        raise ValueError("leaf size must be >= 1")

    def slice_size(n: int) -> int:
        s = math.ceil(math.sqrt(math.ceil(n / leaf)))
        return math.ceil(n / s)

    return str_assign(points, key, x, y, slice_size, lambda ln: F.lit(leaf), inner="leaf")


def _number_groups(groups: DataFrame) -> DataFrame:
    """Number (slice, leaf) groups 0.. in that order as ``grp``."""
    return global_rank(groups, [F.col("slice"), F.col("leaf")], "grp")


def tile_levels(points: DataFrame, leaf: int = 25, fan: int = 25, key: str = "point_id") -> DataFrame:
    """All levels of an STR box hierarchy: ``level, grp, n, x0, y0, x1, y1``.

    Level 0 holds the leaf groups of ``str_pack``; each next level packs the
    previous level's boxes by their centres (ties by grp) into parents of at
    most ``fan`` children, whose box is the union and n the sum.  Stops after
    the first level with one row.
    """
    cut, n = str_pack(points, leaf, key)
    groups = boxes_of(cut, ["slice", "leaf"])
    level = materialize(_number_groups(groups).select("grp", "n", *BOX_AGGS)
                        .withColumn("level", F.lit(0)))
    levels = [level]
    count = level.count()
    depth = 0
    while count > 1:
        depth += 1
        centred = (level.withColumn("_cx", (F.col("x0") + F.col("x1")) / 2)
                   .withColumn("_cy", (F.col("y0") + F.col("y1")) / 2))
        packed, _ = str_pack(centred, fan, "grp", "_cx", "_cy")
        parents = packed.groupBy("slice", "leaf").agg(
            F.sum("n").alias("n"), F.min("x0").alias("x0"), F.min("y0").alias("y0"),
            F.max("x1").alias("x1"), F.max("y1").alias("y1"))
        level = materialize(_number_groups(parents).select("grp", "n", *BOX_AGGS)
                            .withColumn("level", F.lit(depth)))
        levels.append(level)
        count = level.count()
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(F.col("level").cast("int"), F.col("grp").cast("long"), "n", *BOX_AGGS)


def coarse_tiles(levels: DataFrame, n: int) -> DataFrame:
    """At most ``n`` covering boxes: the finest hierarchy level with no more than n rows."""
    if n < 1:
        raise ValueError("n must be >= 1")
    sizes = levels.groupBy("level").count().filter(F.col("count") <= n).agg(F.min("level")).first()[0]
    if sizes is None:
        return levels.limit(0).select(F.col("grp").alias("box_id"), "n", *BOX_AGGS)
    return (levels.filter(F.col("level") == sizes)
            .select(F.col("grp").alias("box_id"), "n", *BOX_AGGS))


# ---------------------------------------------------------------------------
# approximate STR and tile assignment
# ---------------------------------------------------------------------------

def _bounds_index(bounds: Column, v: Column) -> Column:
    """Number of bounds <= v (the index of the half-open range holding v)."""
    return F.size(F.filter(bounds, lambda b: b <= v)).cast("int")


def approx_str_assign(points: DataFrame, n_tiles: int, accuracy: int = 10000,
                      x: str = "x", y: str = "y") -> tuple[DataFrame, list[float], DataFrame]:
    """Tile rows at approximate quantiles: (rows with slice, sub; x bounds; y bounds per slice).

    m = ceil(sqrt(n)) slices and floor(n/m) ranges per slice, so never more
    than n tiles.  Slices and ranges are half-open with open ends, so every
    row lies in exactly one tile.  Quantiles come from ``percentile_approx``
    with rank error about 1/accuracy of the rows.
    """
    if n_tiles < 1:
        raise ValueError("n must be >= 1")
    m = math.ceil(math.sqrt(n_tiles))
    subs = max(1, n_tiles // m)
    spark = points.sparkSession
    if m > 1:
        qs = [i / m for i in range(1, m)]
        xb = points.agg(F.percentile_approx(x, qs, accuracy)).first()[0] or []
        xb = sorted(set(float(v) for v in xb))
    else:
        xb = []
    # Plain comparisons: the optimizer carries this expression into the join
    # below, and gets the inputs of one with a lambda function wrong.
    sliced = points.withColumn("slice", sum((F.when(F.col(x) >= v, 1).otherwise(0) for v in xb), F.lit(0)))
    if subs > 1:
        qs = [i / subs for i in range(1, subs)]
        ybounds = F.broadcast(sliced.groupBy("slice")
                              .agg(F.array_sort(F.array_distinct(F.percentile_approx(y, qs, accuracy)))
                                   .alias("_yb")))
        out = (sliced.join(ybounds, "slice", "left")
               .withColumn("sub", _bounds_index(F.coalesce(F.col("_yb"), F.array().cast("array<double>")),
                                                F.col(y)))
               .drop("_yb"))
    else:
        ybounds = spark.createDataFrame([(i, []) for i in range(len(xb) + 1)],
                                        "slice int, _yb array<double>")
        out = sliced.withColumn("sub", F.lit(0))
    return out, xb, ybounds


def approx_str_tiles(points: DataFrame, n_tiles: int, accuracy: int = 10000) -> DataFrame:
    """Tile boxes of the approximate STR cut: ``slice, sub, n, x0, y0, x1, y1``."""
    rows, _, _ = approx_str_assign(points, n_tiles, accuracy)
    return boxes_of(rows, ["slice", "sub"])


def assign_to_tiles(probes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Place rows (x, y) into tiles of a tile table (slice, sub, x0, y0, ...).

    Slice bounds are the x0 of slices 1.., sub bounds inside a slice the y0
    of subs 1..; the end ranges are open.  The tile table is small (one row
    per tile) and is broadcast.
    """
    slices = tiles.groupBy("slice").agg(F.min("x0").alias("_sx0"))
    xb = [float(r[0]) for r in slices.filter(F.col("slice") > 0).orderBy("slice").select("_sx0").collect()]
    xbounds = F.array(*[F.lit(v) for v in xb]) if xb else F.array().cast("array<double>")
    w = Window.partitionBy("slice").orderBy("sub")
    subb = F.broadcast(tiles.withColumn("_i", F.row_number().over(w))
                       .groupBy("slice")
                       .agg(F.sort_array(F.collect_list(F.when(F.col("_i") > 1, F.struct("sub", "y0"))))
                            .alias("_yb"))
                       .select("slice", F.transform("_yb", lambda s: s["y0"]).alias("_yb")))
    return (probes.withColumn("slice", _bounds_index(xbounds, F.col("x")))
            .join(subb, "slice", "left")
            .withColumn("sub", _bounds_index(F.coalesce(F.col("_yb"), F.array().cast("array<double>")),
                                             F.col("y")))
            .drop("_yb"))


# ---------------------------------------------------------------------------
# curves
# ---------------------------------------------------------------------------

def zorder_cells(points: DataFrame, bits: int = 10, cell: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """(keyed rows in range, rows outside the grid): ``gx, gy, z`` on a ``cell`` km grid."""
    gx = F.floor(F.col("x") / F.lit(float(cell)))
    gy = F.floor(F.col("y") / F.lit(float(cell)))
    top = (1 << bits) - 1
    with_g = points.withColumn("gx", gx).withColumn("gy", gy)
    inside = (F.col("gx").between(0, top)) & (F.col("gy").between(0, top))
    keyed = (with_g.filter(inside)
             .withColumn("gx", F.col("gx").cast("int")).withColumn("gy", F.col("gy").cast("int"))
             .withColumn("z", zorder_key(F.col("gx"), F.col("gy"), bits)))
    return keyed, with_g.filter(~inside)


def zorder_density(keyed: DataFrame, bits: int = 10, drop: int = 3) -> DataFrame:
    """Rows per coarse cell (``z >> 2*drop``) with the cell's decoded grid corner.

    A partial aggregate: each task counts its own cells before the shuffle,
    so a crowded cell costs no more than any other.
    """
    counted = keyed.groupBy(F.shiftright("z", 2 * drop).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    cx, cy = zorder_decode(F.col("cell"), bits - drop)
    return counted.select("cell", F.shiftleft(cx, drop).cast("int").alias("cx"),
                          F.shiftleft(cy, drop).cast("int").alias("cy"), "n")


def hilbert_runs(points: DataFrame, runs: int, key: str = "point_id") -> tuple[DataFrame, DataFrame]:
    """Hilbert order over x and y ranks, cut into ``runs`` equal runs.

    Returns (rows with ``hkey`` and ``run``, run boxes ``run, n, x0, y0, x1, y1``).
    """
    if runs < 1:
        raise ValueError("runs must be >= 1")
    rx = global_rank(points, [F.col("x"), F.col(key)], "_rx")
    both = global_rank(rx, [F.col("y"), F.col(key)], "_ry")
    n = both.count()
    order = max(1, math.ceil(math.log2(max(n, 2))))
    keyed = both.withColumn("hkey", hilbert_key(F.col("_rx"), F.col("_ry"), order)).drop("_rx", "_ry")
    ranked = global_rank(keyed, [F.col("hkey"), F.col(key)], "_rh")
    rows = ranked.withColumn("run", F.floor(F.col("_rh") * F.lit(runs) / F.lit(max(n, 1))).cast("int")).drop("_rh")
    return rows, boxes_of(rows, ["run"])
