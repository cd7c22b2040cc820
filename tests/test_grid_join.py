"""The grid equi join equals the brute-force theta join, also where crowded cells are split."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import grid
from tessera.operators import joins as J
from tessera.operators.grid import SPAN, Cover, all_of, grid_join, point_cells, prefix, split_crowds


def _points(spark, n, seed, crowd=0):
    # Made-up points: uniform, snapped to a grid so positions repeat, plus a crowded spot
    # and signed zeros.
    rnd = random.Random(seed)
    rows = [(i, round(rnd.uniform(-5, 5), 1), round(rnd.uniform(-5, 5), 1)) for i in range(n)]
    rows += [(n + i, 1.25, 1.25) for i in range(crowd)]
    rows += [(n + crowd, -0.0, 0.0), (n + crowd + 1, 0.0, -0.0)]
    return spark.createDataFrame(rows, "id long, x double, y double")


@pytest.mark.parametrize("d", [0.0, 0.3, 1.0])
def test_point_distance_join_equals_cross_join(spark, d):
    a = prefix(_points(spark, 150, 1), "a_")
    b = prefix(_points(spark, 300, 2, crowd=40), "b_")
    got = J.point_distance_join(a, b, d, left_xy=("a_x", "a_y"), right_xy=("b_x", "b_y"),
                                right_key=["b_id"]).select("a_id", "b_id").collect()
    brute = (a.crossJoin(b).filter(G.point_dist("a_x", "a_y", "b_x", "b_y") <= d)
             .select("a_id", "b_id").collect())
    assert sorted(got) == sorted(brute)
    assert len(got) == len(set(got))


def test_crowded_cells_keep_every_pair(spark):
    a = prefix(_points(spark, 100, 3, crowd=30), "a_")
    b = prefix(_points(spark, 200, 4, crowd=200), "b_")
    cond = G.point_dist("a_x", "a_y", "b_x", "b_y") <= 0.5
    split = grid_join(a, b, 1.0, Cover.grown_point("a_x", "a_y", 0.5), Cover.point("b_x", "b_y"), cond,
                      right_key=["b_id"], max_pairs=50)
    got = sorted(split.select("a_id", "b_id").collect())
    assert got == sorted(a.crossJoin(b).filter(cond).select("a_id", "b_id").collect())
    assert split.columns == [*a.columns, *b.columns]


def test_a_crowd_on_both_sides_is_split_by_its_pairs(spark):
    # made-up rows: one cell with 600 x 900 rows, and one with a single row on each side
    a = spark.range(601).select(F.col("id").alias("a_id"), (F.col("id") == 600).cast("long").alias("a_cell"))
    b = spark.range(901).select(F.col("id").alias("b_id"), (F.col("id") == 900).cast("long").alias("b_cell"))
    left, right, shares = split_crowds(a, b, ["a_cell"], ["b_cell"], 10_000)
    pairs = left.join(right, all_of([F.col("a_cell") == F.col("b_cell"), *shares]))
    sizes = [r["count"] for r in pairs.groupBy("a_cell", "_l_ls", "_l_rs").count().collect()]
    assert sum(sizes) == 600 * 900 + 1 == pairs.select("a_id", "b_id").distinct().count()
    assert max(sizes) < 2 * 10_000      # shares are dealt by hash, so they vary a little
    assert left.count() < 600 * 12 and right.count() < 900 * 12


def test_crowds_are_sought_among_a_bounded_number_of_buckets(spark, monkeypatch):
    # made-up rows: 5,000 cells with one row on each side, and one crowded cell
    written = []
    monkeypatch.setattr(grid, "materialize", lambda df: written.append(df.collect()) or df)
    monkeypatch.setattr(grid, "BUCKETS", 16, raising=False)
    a = spark.range(5000).select(F.col("id").alias("a_id"), F.col("id").alias("a_cell"))
    b = spark.range(5000).select(F.col("id").alias("b_id"), F.col("id").alias("b_cell"))
    tallied = []
    group_by = type(a).groupBy
    monkeypatch.setattr(type(a), "groupBy", lambda df, *keys: tallied.append(df.select(*keys).distinct().count()) or group_by(df, *keys))
    assert split_crowds(a, b, ["a_cell"], ["b_cell"], 10**6) == (a, b, [])
    assert tallied == [16] and written == [[]]
    crowd = spark.range(2000).select(F.col("id").alias("b_id"), F.lit(7).cast("long").alias("b_cell"))
    split_crowds(a.unionByName(crowd.toDF("a_id", "a_cell")), b.unionByName(crowd), ["a_cell"], ["b_cell"], 10**6)
    assert len(written[-2]) == 1 and [r["_h0"] for r in written[-1]] == [7]
    assert tallied[1] == 16 and tallied[2] < 1000


def _boxes(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, y = rnd.uniform(0, 20), rnd.uniform(0, 20)
        w, h = rnd.choice([0.0, 0.5, 2.0, 7.0]), rnd.choice([0.0, 1.0, 3.0])
        rows.append((i, x, y, x + w, y + h))
    return spark.createDataFrame(rows, "id long, x0 double, y0 double, x1 double, y1 double")


@pytest.mark.parametrize("size,d,max_pairs", [(1.0, 0.0, 10**8), (3.0, 0.0, 20), (1.0, 0.7, 5)])
def test_box_join_reports_each_pair_once(spark, size, d, max_pairs):
    a, b = prefix(_boxes(spark, 80, 5), "a_"), prefix(_boxes(spark, 90, 6), "b_")
    dist = G.box_box_dist(*[F.col(f"a_{c}") for c in ("x0", "y0", "x1", "y1")],
                          *[F.col(f"b_{c}") for c in ("x0", "y0", "x1", "y1")])
    got = grid_join(a, b, size, J.box_cover("a_", d), J.box_cover("b_"), dist <= d,
                    max_pairs=max_pairs).select("a_id", "b_id").collect()
    brute = a.crossJoin(b).filter(dist <= d).select("a_id", "b_id").collect()
    assert sorted(got) == sorted(brute)
    assert len(got) == len(set(got))


def test_distance_group_join_keeps_empty_probes(spark):
    probes = spark.createDataFrame([(1, 0.0, 0.0), (2, 100.0, 100.0)], "probe_id long, x double, y double")
    pts = spark.createDataFrame([(10, 0.1, 0.0), (11, 0.0, 0.05), (12, 0.1, 0.0)], "point_id long, x double, y double")
    pairs = (J.point_distance_join(prefix(probes, "a_"), prefix(pts, "b_"), 0.2, left_xy=("a_x", "a_y"),
                                   right_xy=("b_x", "b_y"), right_key=["b_point_id"])
             .select(F.col("a_probe_id").alias("probe_id"), F.col("b_point_id").alias("point_id"), "dist"))
    out = {r["probe_id"]: (r["n"], r["point_ids"]) for r in
           J.distance_group_join(probes, pairs, "probe_id", "point_id").collect()}
    assert out == {1: (3, [11, 10, 12]), 2: (0, [])}


def test_tile_pairs_equal_cross_product(spark):
    # made-up tile tables: a row of unit tiles and a few wider, one far away
    a = spark.createDataFrame([(i, float(i), 0.0, i + 1.0, 1.0) for i in range(10)],
                              "tile int, x0 double, y0 double, x1 double, y1 double")
    b = spark.createDataFrame([(0, 0.5, 1.2, 3.0, 2.0), (1, 5.0, -3.0, 5.0, -0.5),
                               (2, 40.0, 40.0, 41.0, 41.0), (3, 9.5, 0.5, 9.6, 0.6)],
                              "tile int, x0 double, y0 double, x1 double, y1 double")
    got = sorted((r[0], r[1]) for r in J.tile_pairs(a, b, 0.5).collect())
    cross = (a.alias("a").crossJoin(b.alias("b"))
             .filter(G.box_box_dist("a.x0", "a.y0", "a.x1", "a.y1", "b.x0", "b.y0", "b.x1", "b.y1") <= 0.5))
    assert got == sorted((r[0], r[5]) for r in cross.collect())
    assert (9, 3) in got and (5, 1) in got and all(p[1] != 2 for p in got)


def test_as_points_drops_unusable_rows(spark):
    from tessera.sources.tables import as_points
    df = spark.createDataFrame([(1, 2000.0, 3.0), (2, None, 1.0), (3, float("nan"), 1.0), (4, -0.0, 5.0)],
                               "id long, a double, b double")
    rows = sorted(as_points(df, F.col("a") / 1000, "b", keep=["id"]).collect())
    assert [tuple(r) for r in rows] == [(1, 2.0, 3.0), (4, 0.0, 5.0)]
    assert str(rows[1]["x"]) == "0.0"


@pytest.mark.parametrize("max_pairs", [10**8, 25])
def test_vector_grid_join_equals_cross_join(spark, max_pairs):
    # made-up 5-d vectors on a coarse lattice (equal vectors and exact-distance ties),
    # a crowded spot, and axes of very different spread
    rnd = random.Random(3)
    rows = [(i, [round(rnd.uniform(-3, 3), 1), round(rnd.uniform(-1, 1), 1), 0.0,
                 round(rnd.uniform(-2, 2), 1), round(rnd.uniform(-3, 3), 1)]) for i in range(300)]
    rows += [(300 + i, [1.0, 0.5, 0.0, -1.0, 2.0]) for i in range(25)]
    v = spark.createDataFrame(rows, "id long, c array<double>")
    a = v.select(F.col("id").alias("a_id"), F.col("c").alias("a_c"))
    b = v.select(F.col("id").alias("b_id"), F.col("c").alias("b_c"))
    got = sorted((r[0], r[1]) for r in J.vector_distance_join(
        a, b, 0.6, left_coords="a_c", right_coords="b_c", dims=5, right_key=["b_id"],
        max_pairs=max_pairs).select("a_id", "b_id").collect())
    brute = (a.crossJoin(b).filter(G.vector_dist("a_c", "b_c", 5) <= 0.6).select("a_id", "b_id"))
    assert got == sorted((r[0], r[1]) for r in brute.collect())
    assert J.widest_axes(b, "b_c", 5, 2) == [0, 4]


def test_vectors_are_told_apart_by_single_axes_first(spark):
    # made-up vectors: the distance is the last thing that a pair of one cell is asked for
    v = spark.createDataFrame([(1, [0.1, 0.2, 0.3]), (2, [0.1, 0.2, 0.8])], "id long, c array<double>")
    pairs = J.vector_distance_join(prefix(v, "a_"), prefix(v, "b_"), 0.5, left_coords="a_c", right_coords="b_c", dims=3,
                                   right_key=["b_id"], axes=[0, 1])
    assert sorted((r["a_id"], r["b_id"]) for r in pairs.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert pairs.columns == ["a_id", "a_c", "b_id", "b_c", "dist"]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    joined = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert 0 < joined.find("abs(") < joined.find("SQRT(") and "[2]" not in joined


def test_boxes_of_any_size_meet_once(spark):
    """Made-up boxes from single points to a million times the usual size, and some without end."""
    inf, dice = float("inf"), random.Random(8)
    sizes = [0.0, 0.1, 0.5, 1.0, 3.0, 8.0, 40.0, 1e6]

    def boxes(tag, n, seed):
        rows = []
        for i in range(n):
            x, y, w = dice.uniform(-20, 20), dice.uniform(-20, 20), dice.choice(sizes)
            rows.append((i, x, y, x + w, y + dice.choice([w, 0.2])))
        rows += [(n, 1.0, 1.0, inf, 2.0), (n + 1, -inf, -inf, inf, inf), (n + 2, inf, 0.0, inf, inf), (n + 3, -1e300, 0.0, 1e300, 1.0)]
        return prefix(spark.createDataFrame(rows, "id long, x0 double, y0 double, x1 double, y1 double"), tag)

    a, b, points = boxes("a_", 60, 1), boxes("b_", 80, 2), _points(spark, 200, 3, crowd=20)
    overlap = G.boxes_overlap("a_x0", "a_y0", "a_x1", "a_y1", "b_x0", "b_y0", "b_x1", "b_y1")
    got = grid_join(a, b, 1.0, J.box_cover("a_"), J.box_cover("b_"), overlap).select("a_id", "b_id").collect()
    assert sorted(got) == sorted(a.crossJoin(b).where(overlap).select("a_id", "b_id").collect())
    inside = J.points_in_boxes(points, a, 1.0, point_xy=("x", "y"), box=("a_x0", "a_y0", "a_x1", "a_y1"), point_key=["id"])
    brute = a.crossJoin(points).where(G.in_box("x", "y", "a_x0", "a_y0", "a_x1", "a_y1"))
    assert sorted(inside.select("a_id", "id").collect()) == sorted(brute.select("a_id", "id").collect())


def test_all_boxes_of_a_point_follow_one_another(spark):
    # made-up boxes around the origin, up to 20 small cells wide; results in this order take far less room when written
    boxes = spark.createDataFrame([(i, -0.1 * i, -0.1 * i, 0.1 * i, 0.2 * i) for i in range(1, 40)],
                                  "b_id long, b_x0 double, b_y0 double, b_x1 double, b_y1 double")
    points = prefix(_points(spark, 400, 8, crowd=60), "a_")
    box = ("b_x0", "b_y0", "b_x1", "b_y1")
    got = J.points_in_boxes(points, boxes, 0.4, point_xy=("a_x", "a_y"), box=box, point_key=["a_id"], span=SPAN)
    runs = got.select("a_id", "b_id").rdd.mapPartitions(
        lambda rows: [(k, sorted(r.b_id for r in g)) for k, g in itertools.groupby(rows, lambda r: r.a_id)]).collect()
    brute = (points.crossJoin(boxes).filter(G.in_box("a_x", "a_y", *box)).groupBy("a_id")
             .agg(F.sort_array(F.collect_list("b_id")).alias("ids")).collect())
    assert sorted(runs) == sorted((r.a_id, r.ids) for r in brute)


def test_cells_for_points_follow_the_typical_box(spark):
    # made-up sides: most boxes are 3 wide, one is huge and one has no end
    sides = spark.createDataFrame([(3.0,)] * 300 + [(1e9,), (float("inf"),)], "w double")
    assert point_cells(sides, F.lit(0.0), F.lit(0.0), F.col("w"), F.lit(1.0)) == pytest.approx(1.0)
    assert point_cells(sides.limit(0), F.lit(0.0), F.lit(0.0), F.col("w"), F.lit(1.0)) is None


def test_points_in_rings_need_no_test_inside(spark):
    # a made-up concave ring with many vertices, and a small triangle
    star = [(4 * (1 + 0.5 * math.cos(7 * t)) * math.cos(t), 3 * (1 + 0.5 * math.cos(7 * t)) * math.sin(t))
            for t in [2 * math.pi * i / 200 for i in range(200)]]
    rings = spark.createDataFrame([(1, [*star, star[0]]), (2, [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)])],
                                  "g_id long, g_ring array<struct<x double, y double>>")
    rings = J.with_envelope(rings, "g_ring", "g_")
    points = prefix(_points(spark, 800, 9), "a_")
    brute = points.crossJoin(rings).filter(G.ring_contains("g_edges", "a_x", "a_y")).select("a_id", "g_id").collect()
    for size in (0.01, 0.5, 20.0):
        got = J.points_in_rings(points, rings, size, point_xy=("a_x", "a_y"), tag="g_", point_key=["a_id"])
        assert sorted(got.select("a_id", "g_id").collect()) == sorted(brute)
    pieces = J.ring_pieces(rings, "g_", 0.5)
    assert pieces.where("g_edges IS NULL").count() > 20
    assert pieces.where("g_id = 1").agg(F.max(F.size("g_edges"))).first()[0] < 100
