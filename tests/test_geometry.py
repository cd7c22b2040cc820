"""Geometry expressions on hand-built shapes, including boundary cases."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import geometry as G

SQUARE = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
# Concave L: the notch (2..4, 2..4) is outside.
ELL = [(0.0, 0.0), (4.0, 0.0), (4.0, 2.0), (2.0, 2.0), (2.0, 4.0), (0.0, 4.0), (0.0, 0.0)]


def _ring_df(spark, ring, pts):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id int, x double, y double")
    lit = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in ring])
    return df.withColumn("edges", G.ring_edges(lit))


def test_strict_inside_excludes_boundary(spark):
    pts = [(2, 2), (0, 0), (4, 2), (2, 4), (5, 5), (-1, 2), (3.999, 0.001)]
    df = _ring_df(spark, SQUARE, pts).withColumn("in", G.ring_contains("edges", F.col("x"), F.col("y")))
    got = {r["id"]: r["in"] for r in df.collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True}


def test_concave_ring(spark):
    pts = [(1, 1), (3, 3), (1, 3), (3, 1), (2, 3)]
    df = _ring_df(spark, ELL, pts).withColumn("in", G.ring_contains("edges", F.col("x"), F.col("y")))
    got = {r["id"]: r["in"] for r in df.collect()}
    assert got == {0: True, 1: False, 2: True, 3: True, 4: False}


def test_point_ring_distance(spark):
    pts = [(2, 2), (6, 2), (6, 7), (2, 0)]
    df = _ring_df(spark, SQUARE, pts).withColumn("d", G.point_ring_dist("edges", F.col("x"), F.col("y")))
    got = {r["id"]: r["d"] for r in df.collect()}
    assert got[0] == 0.0 and got[1] == 2.0 and got[3] == 0.0
    assert math.isclose(got[2], math.hypot(2, 3))


def test_box_distances(spark):
    df = spark.createDataFrame([(5.0, 5.0), (1.0, 1.0), (-3.0, 0.0), (-0.0, 0.0)], "x double, y double")
    out = df.select(G.point_box_dist("x", "y", 0.0, 0.0, 2.0, 2.0).alias("d"),
                    G.box_box_dist(F.col("x"), F.col("y"), F.col("x") + 1, F.col("y") + 1,
                                   0.0, 0.0, 2.0, 2.0).alias("bb"),
                    G.furthest_corner_dist(0.0, 0.0, "x", "y", F.col("x"), F.col("y")).alias("far")).collect()
    assert math.isclose(out[0]["d"], math.hypot(3, 3))
    assert out[1]["d"] == 0.0 and out[1]["bb"] == 0.0
    assert out[2]["d"] == 3.0 and out[2]["bb"] == 2.0
    assert out[3]["d"] == 0.0 and out[0]["far"] == math.hypot(5, 5)


def test_ring_meets_box(spark):
    boxes = [(1, 1, 2, 2), (1.5, 1.5, 3, 3), (4, 4, 5, 5), (5, 5, 6, 6), (-1, -1, 5, 5), (2.5, 2.5, 3.5, 3.5),
             (3, 3, 5, 5)]
    df = spark.createDataFrame([(i, *map(float, b)) for i, b in enumerate(boxes)],
                               "id int, x0 double, y0 double, x1 double, y1 double")
    lit = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in ELL])
    out = df.withColumn("e", G.ring_edges(lit)).select(
        "id", G.ring_meets_box("e", "x0", "y0", "x1", "y1").alias("m"),
        G.ring_box_dist("e", "x0", "y0", "x1", "y1").alias("d")).collect()
    got = {r["id"]: (r["m"], r["d"]) for r in out}
    # inside, across the notch corner, beyond the notch, outside, containing, in the notch, notch and beyond
    assert got[0] == (True, 0.0)
    assert got[1] == (True, 0.0)
    assert got[2][0] is False and math.isclose(got[2][1], 2.0)
    assert got[3][0] is False and math.isclose(got[3][1], math.hypot(3, 1))
    assert got[4] == (True, 0.0)
    assert got[5][0] is False and math.isclose(got[5][1], 0.5)
    assert got[6][0] is False and math.isclose(got[6][1], 1.0)


@pytest.mark.parametrize("other,meets", [
    ([(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)], True),          # inside
    ([(4, 0), (6, 0), (6, 2), (4, 2), (4, 0)], True),          # shares an edge
    ([(5, 5), (6, 5), (6, 6), (5, 6), (5, 5)], False),         # apart
    ([(-1, -1), (9, -1), (9, 9), (-1, 9), (-1, -1)], True),    # contains
])
def test_rings_meet(spark, other, meets):
    a = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in SQUARE])
    b = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in other])
    row = spark.range(1).select(G.rings_meet(G.ring_edges(a), G.ring_edges(b)).alias("m"),
                                G.rings_dist(G.ring_edges(a), G.ring_edges(b)).alias("d")).first()
    assert row["m"] is meets
    if not meets:
        assert math.isclose(row["d"], math.hypot(1, 1))


def test_vector_distance(spark):
    df = spark.createDataFrame([([1.0, 2.0, 2.0],)], "c array<double>")
    assert df.select(G.vector_dist("c", [0.0, 0.0, 0.0], 3)).first()[0] == 3.0


def test_ring_within_equals_distance_test(spark):
    # made-up concave ring (an L) and points inside, outside, on edges and near corners
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 1.0), (1.0, 1.0), (1.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    pts = [(x / 4.0, y / 4.0) for x in range(-6, 24) for y in range(-6, 24)]
    df = spark.createDataFrame([(ring, x, y) for x, y in pts],
                               "ring array<struct<x:double,y:double>>, x double, y double")
    df = df.withColumn("e", G.ring_edges(F.col("ring")))
    for r in (0.0, 0.25, 0.7, 1.5):
        rows = df.select(G.ring_within("e", "x", "y", r).alias("fast"),
                         (G.point_ring_dist("e", "x", "y") <= r).alias("slow")).collect()
        assert all(row["fast"] == row["slow"] for row in rows)
