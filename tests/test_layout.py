"""Global ranks, STR cuts, hierarchies and curve keys."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.curves import hilbert_key, zorder_decode, zorder_key
from tessera.operators import layout as L
from tessera.operators.ranking import global_rank


def _pts(spark, n=500, seed=11):
    # Made-up points with many equal x values, so ties are broken by the key.
    rnd = random.Random(seed)
    return spark.createDataFrame([(i, float(rnd.randint(0, 40)), rnd.uniform(0, 10)) for i in range(n)],
                                 "point_id long, x double, y double").repartition(7)


def test_global_rank_equals_row_number(spark):
    pts = _pts(spark)
    got = {r["point_id"]: r["rank"] for r in global_rank(pts, ["x", "point_id"]).collect()}
    exp = {r["point_id"]: r["rn"] - 1 for r in
           pts.withColumn("rn", F.row_number().over(Window.orderBy("x", "point_id"))).collect()}
    assert got == exp


def test_str_tiles_by_exact_ranks(spark):
    pts = _pts(spark)
    tiles = L.str_tiles(pts, 16).collect()
    rows = sorted((r["x"], r["point_id"], r["y"]) for r in pts.collect())
    n, m = len(rows), 4
    size = math.ceil(n / m)
    expected = {}
    for s in range(m):
        part = sorted(rows[s * size:(s + 1) * size], key=lambda t: (t[2], t[1]))
        chunk = math.ceil(len(part) / m)
        for j in range(0, len(part), chunk):
            c = part[j:j + chunk]
            expected[(s, j // chunk)] = len(c)
    assert {(t["slice"], t["sub"]): t["n"] for t in tiles} == expected


def test_str_pack_groups_at_most_leaf(spark):
    cut, n = L.str_pack(_pts(spark), 25)
    sizes = [r["count"] for r in cut.groupBy("slice", "leaf").count().collect()]
    assert n == 500 and sum(sizes) == 500 and max(sizes) <= 25


def test_tile_levels_reach_one_root(spark):
    pts = _pts(spark)
    levels = L.tile_levels(pts, 10, 4).collect()
    top = max(r["level"] for r in levels)
    by_level = {}
    for r in levels:
        by_level.setdefault(r["level"], []).append(r)
    assert len(by_level[top]) == 1
    assert all(sum(r["n"] for r in rows) == 500 for rows in by_level.values())
    ext = pts.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    root = by_level[top][0]
    assert (root["x0"], root["y0"], root["x1"], root["y1"]) == tuple(ext)
    cover = L.coarse_tiles(L.tile_levels(pts, 10, 4), 5).collect()
    assert len(cover) <= 5 and sum(r["n"] for r in cover) == 500


def test_approx_tiles_cover_every_point(spark):
    pts = _pts(spark)
    tiles = L.approx_str_tiles(pts, 16).collect()
    assert sum(t["n"] for t in tiles) == 500 and len(tiles) <= 16


def test_zorder_round_trip(spark):
    df = spark.createDataFrame([(gx, gy) for gx in (0, 1, 2, 513, 1023) for gy in (0, 3, 700, 1023)],
                               "gx int, gy int")
    out = df.withColumn("z", zorder_key(F.col("gx"), F.col("gy"), 10))
    dec = out.select("gx", "gy", *[c.alias(n) for c, n in zip(zorder_decode(F.col("z"), 10), ("dx", "dy"))])
    assert all(r["gx"] == r["dx"] and r["gy"] == r["dy"] for r in dec.collect())
    z = {(r["gx"], r["gy"]): r["z"] for r in out.collect()}
    assert z[(1, 0)] == 2 and z[(0, 3)] == 5 and z[(1023, 1023)] == (1 << 20) - 1


def test_hilbert_visits_neighbours_in_turn(spark):
    df = spark.createDataFrame([(x, y) for x in range(8) for y in range(8)], "x int, y int")
    rows = sorted(df.withColumn("h", hilbert_key(F.col("x"), F.col("y"), 3)).collect(), key=lambda r: r["h"])
    assert [r["h"] for r in rows] == list(range(64))
    for a, b in zip(rows, rows[1:]):
        assert abs(a["x"] - b["x"]) + abs(a["y"] - b["y"]) == 1


def test_hilbert_keys_of_large_ranks_are_computed_in_batches(spark):
    def key(x, y, order):
        d, side = 0, (1 << order) - 1
        for i in reversed(range(order)):
            rx, ry = x >> i & 1, y >> i & 1
            d += (3 * rx ^ ry) << 2 * i
            if ry == 0:
                x, y = (side - y, side - x) if rx else (y, x)
        return d

    places = [(0, 0), (123_456_789, 98_765_432), (2**31 - 1, 0), (2**31 - 1, 2**31 - 1), (5, None)]
    df = spark.createDataFrame(places, "x long, y long").withColumn("h", hilbert_key(F.col("x"), F.col("y"), 31))
    assert [r["h"] for r in df.collect()] == [None if y is None else key(x, y, 31) for x, y in places]
    assert "ArrowEvalPython" in df._jdf.queryExecution().toString()    # not folded over row by row


def test_hilbert_runs_are_equal(spark):
    rows, boxes = L.hilbert_runs(_pts(spark), 10)
    sizes = [r["n"] for r in boxes.collect()]
    assert sum(sizes) == 500 and max(sizes) - min(sizes) <= 1
