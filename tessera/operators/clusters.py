"""Density clusters of points, and the connected components they rest on.

Points are dropped into cells whose diagonal is just under the reach ``d``, so
all points of a cell are near each other.  A cell of ``m`` points or more needs no
counting: all its points are core and belong together.  Only points of thinner
cells are joined with their surroundings, and each point has few of those around,
however crowded its own cell is.

Clusters are components of a graph of cells.  Two cells are first compared by a
handful of their points, spread over the cell; only where that proves nothing,
and the two are not connected some other way, are all their distinct positions
near the gap compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators.joins import point_distance_join
from tessera.session import materialize

SALTS = 32
CORNERS = 4                     # a cell is represented by one point of each of CORNERS x CORNERS parts


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of an undirected graph given as ``a, b`` edges; a component is known by its smallest node.

    Each round hangs every node's larger neighbours on its smallest one, then
    its smaller neighbours, until nothing moves: a number of rounds that grows
    with the logarithm of the size, also for long chains.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.greatest("b", "low").alias("b"), "low").where("b <> low")
        edges = materialize(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def _spread_join(rows: DataFrame, cells: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` with their cell's row, a crowded cell's rows spread over several tasks."""
    copies = cells.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (rows.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int"))
            .join(copies, ["gx", "gy", "_salt"], how).drop("_salt"))


def _neighbours(cells: DataFrame, key: list[Column]) -> DataFrame:
    """Each row once for every cell within two steps that comes after its own, as ``nx, ny``."""
    steps = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)]
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps])
    return (cells.withColumn("_o", F.explode(offsets))
            .select(*key, (F.col("gx") + F.col("_o.i")).alias("nx"), (F.col("gy") + F.col("_o.j")).alias("ny")))


def density_clusters(points: DataFrame, d: float, m: int, key: str = "point_id") -> DataFrame:
    """``key, cluster_id, core`` of every point (finite ``x, y``).

    A point is core when at least ``m`` points lie within ``d``, itself
    included.  Core points within ``d`` of each other share a cluster, named by
    its smallest core key.  Another point joins the smallest-named cluster
    that has a core point within ``d``, or none (null).
    """
    if not d > 0 or m < 1:
        raise ValueError("d must be > 0 and m >= 1")
    side = d / math.sqrt(2) * (1 - 1e-9)
    cell = [F.floor(F.col(c) / side).alias(f"g{c}") for c in "xy"]
    points = materialize(points.select(key, "x", "y", *cell))
    dense = points.groupBy("gx", "gy").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= m).withColumn("full", F.lit(True)).drop("n")
    flagged = materialize(_spread_join(points, dense, key, "left").withColumn("full", F.coalesce("full", F.lit(False))))

    thin = flagged.where("NOT full").select(F.col(key).alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    sides = {"left_xy": ("ax", "ay"), "right_xy": ("x", "y"), "right_key": [key]}
    crowded = (point_distance_join(thin, points.select(key, "x", "y"), d, **sides)
               .groupBy(F.col("a").alias(key)).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= m))
    cores = materialize(flagged.where("full").drop("full").unionByName(
        flagged.where("NOT full").drop("full").join(crowded.select(key), key, "left_semi")))

    # one node per cell with core points, known by its smallest core key
    cells = materialize(cores.groupBy("gx", "gy").agg(F.min(key).alias("node"), F.min("x").alias("x0"), F.min("y").alias("y0"),
                                                      F.max("x").alias("x1"), F.max("y").alias("y1")))
    corner = [F.floor((F.col(c) / side - F.col(f"g{c}")) * CORNERS) for c in "xy"]
    some = (cores.groupBy("gx", "gy", *corner).agg(F.min(F.struct("x", "y")).alias("p"))
            .groupBy("gx", "gy").agg(F.collect_list("p").alias("ps")).join(cells.select("gx", "gy", "node"), ["gx", "gy"]))
    some = materialize(some)
    ahead = _neighbours(some, [F.col("node").alias("a"), F.col("ps").alias("pa")])
    touching = F.exists("pa", lambda p: F.exists("ps", lambda q: G.point_dist(p["x"], p["y"], q["x"], q["y"]) <= d))
    tried = materialize(ahead.join(some, (F.col("nx") == F.col("gx")) & (F.col("ny") == F.col("gy")))
                        .select("a", F.col("node").alias("b"), touching.alias("near")))
    part = connected_components(tried.where("near").select("a", "b"))

    def named(pairs: DataFrame, column: str) -> DataFrame:
        names = part.select(F.col("node").alias(column), F.col("component").alias(f"{column}_part"))
        return pairs.join(names, column, "left").withColumn(f"{column}_part", F.coalesce(f"{column}_part", column))

    open_ = named(named(tried.where("NOT near").select("a", "b"), "a"), "b").where("a_part <> b_part")
    edges = tried.where("near").select("a", "b").unionByName(_close_cells(open_, cores, cells, d))
    whole = connected_components(edges)
    labels = (cells.join(whole, "node", "left").select("gx", "gy", F.coalesce("component", "node").alias("cluster_id")))
    cores = materialize(_spread_join(cores, labels, key))

    rest = points.join(cores.select(key), key, "left_anti")
    border = (point_distance_join(rest.select(F.col(key).alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay")),
                                  cores.select(key, "x", "y", "cluster_id"), d, **sides)
              .groupBy(F.col("a").alias(key)).agg(F.min("cluster_id").alias("cluster_id")))
    return (cores.select(key, "cluster_id", F.lit(True).alias("core"))
            .unionByName(rest.select(key).join(border, key, "left").select(key, "cluster_id", F.lit(False).alias("core"))))


def _close_cells(pairs: DataFrame, cores: DataFrame, cells: DataFrame, d: float) -> DataFrame:
    """The ``a, b`` pairs of cells that have core positions within ``d``."""
    pairs = materialize(pairs.select("a", "b"))
    boxes = cells.select("gx", "gy", "node", "x0", "y0", "x1", "y1")

    def facing(own: str, other: str, tag: str) -> DataFrame:
        """Positions of one cell that come within ``d`` of the box of the other cell's core points."""
        targets = (pairs.join(boxes.select(F.col("node").alias(own), "gx", "gy"), own)
                   .join(boxes.drop("gx", "gy").withColumnRenamed("node", other), other))
        inside = G.point_box_dist("x", "y", "x0", "y0", "x1", "y1") <= d * (1 + 1e-9)
        return (_spread_join(cores, targets, "x").where(inside)
                .select("a", "b", F.col("x").alias(f"{tag}x"), F.col("y").alias(f"{tag}y")).distinct())

    near = G.point_dist("px", "py", "qx", "qy") <= d
    return facing("a", "b", "p").join(facing("b", "a", "q"), ["a", "b"]).where(near).select("a", "b").distinct()
