"""Nearest-neighbour operators against brute force, with ties, k = 0 and k > N."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import knn as K
from tessera.operators.grid import Cover


def _pts(spark, n=300, seed=7):
    # Made-up points with repeated positions (snapped) and a far outlier.
    rnd = random.Random(seed)
    rows = [(i, float(round(rnd.gauss(0, 3))), float(round(rnd.gauss(0, 3)))) for i in range(n)]
    rows.append((n, 900.0, -900.0))
    return spark.createDataFrame(rows, "point_id long, x double, y double")


def test_knn_orders_ties_by_id(spark):
    pts = _pts(spark)
    got = [r["point_id"] for r in K.knn(pts, (0.0, 0.0), 12).orderBy("rn").collect()]
    exp = [r["point_id"] for r in pts.withColumn("d", G.point_dist("x", "y", 0.0, 0.0))
           .orderBy("d", "point_id").limit(12).collect()]
    assert got == exp


def test_knn_edge_k(spark):
    pts = _pts(spark, 5)
    assert K.knn(pts, (0.0, 0.0), 0).count() == 0
    assert K.knn(pts, (0.0, 0.0), 50).count() == 6
    with pytest.raises(ValueError):
        K.knn(pts, (0.0, 0.0), -1)


def test_knn_with_ties_keeps_all_tied(spark):
    pts = _pts(spark)
    got = K.knn_with_ties(pts, (0.0, 0.0), 10)
    dk = (pts.withColumn("d", G.point_dist("x", "y", 0.0, 0.0)).orderBy("d", "point_id")
          .limit(10).agg(F.max("d")).first()[0])
    exp = pts.filter(G.point_dist("x", "y", 0.0, 0.0) <= dk).count()
    assert got.count() == exp >= 10


@pytest.mark.parametrize("k", [1, 3, 7])
def test_knn_join_equals_brute_force(spark, k):
    pts = _pts(spark)
    probes = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in
                                    enumerate([(0, 0), (0.5, 0.5), (10, 10), (-50, 3), (900, -899), (2, 2)])],
                                   "probe_id long, px double, py double")
    got = K.knn_join(probes, pts, k, left_key="probe_id", right_key="point_id", left_xy=("px", "py"),
                     right_xy=("x", "y"), dist=G.point_dist("px", "py", "x", "y"),
                     start_cell=0.25, span=2000.0)
    w = Window.partitionBy("probe_id").orderBy("dist", "point_id")
    brute = (probes.crossJoin(pts).withColumn("dist", G.point_dist("px", "py", "x", "y"))
             .withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)
             .select("probe_id", "rn", "point_id", "dist"))
    assert sorted(got.collect()) == sorted(brute.collect())


def test_knn_join_over_boxes(spark):
    boxes = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0), (2, 5.0, 5.0, 9.0, 6.0), (3, -4.0, 0.0, -3.0, 0.0)],
                                  "zone_id long, x0 double, y0 double, x1 double, y1 double")
    probes = spark.createDataFrame([(10, 0.5, 0.5), (11, 7.0, 20.0), (12, -3.5, -1.0)],
                                   "probe_id long, px double, py double")
    got = K.knn_join(probes, boxes, 1, left_key="probe_id", right_key="zone_id", left_xy=("px", "py"),
                     right_cover=lambda s: Cover.box("x0", "y0", "x1", "y1"),
                     dist=G.point_box_dist("px", "py", "x0", "y0", "x1", "y1"), start_cell=0.5, span=40.0)
    assert {(r["probe_id"], r["zone_id"]) for r in got.collect()} == {(10, 1), (11, 2), (12, 3)}


def test_nearest_until_count(spark):
    boxes = spark.createDataFrame([(i, float(i), 0.0, float(i) + 0.5, 1.0) for i in range(10)],
                                  "zone_id long, x0 double, y0 double, x1 double, y1 double")

    def counts(near):
        return near.select("zone_id", F.lit(3).cast("long").alias("n"))

    out = K.nearest_until_count(boxes, counts, (0.0, 0.0), 7, first=2, growth=2).orderBy("dist").collect()
    assert [r["zone_id"] for r in out] == [0, 1, 2]
    assert [r["running"] for r in out] == [0, 3, 6]


def test_nearest_until_count_inside_many_boxes(spark):
    # made-up boxes: twelve nested boxes around the query (distance 0), then a row of far ones
    rows = [(i, -1.0 - i, -1.0 - i, 1.0 + i, 1.0 + i) for i in range(12)]
    rows += [(100 + i, 5.0 + i, 0.0, 5.5 + i, 1.0) for i in range(6)]
    boxes = spark.createDataFrame(rows, "zone_id long, x0 double, y0 double, x1 double, y1 double")

    def counts(near):
        return near.select("zone_id", F.when(F.col("zone_id") < 100, F.lit(0)).otherwise(F.lit(2))
                           .cast("long").alias("n"))

    out = K.nearest_until_count(boxes, counts, (0.0, 0.0), 3, first=2).collect()
    got = sorted((r["dist"], r["zone_id"], r["running"]) for r in out)
    assert [g[1] for g in got] == list(range(12)) + [100, 101]
    assert [g[2] for g in got] == [0] * 12 + [0, 2]


def test_prefix_sum_equals_window(spark):
    from pyspark.sql import Window
    from tessera.operators.ranking import prefix_sum
    # made-up rows with repeated order values (ties broken by id) and null values
    rows = [(i, float(i % 17), None if i % 11 == 0 else i % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, d double, n long").repartition(7)
    got = sorted((r["id"], r["running"]) for r in prefix_sum(df, ["d", "id"], "n").collect())
    w = Window.orderBy("d", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = sorted((r["id"], r["running"]) for r in df.withColumn(
        "running", F.coalesce(F.sum("n").over(w), F.lit(0))).collect())
    assert got == want


@pytest.mark.parametrize("held", [7, 500_000])
def test_tasks_pass_on_only_the_nearest_candidates(spark, monkeypatch, held):
    monkeypatch.setattr(K, "PAIRS_AT_ONCE", held)
    rnd = random.Random(3)
    rows = [(i % 3, i, float(rnd.randint(0, 40))) for i in range(600)]
    pairs = spark.createDataFrame(rows, "a long, b long, dist double").coalesce(1)
    kept = {tuple(r) for r in K.nearest_in_task(pairs, 4).collect()}
    best = {r for a in range(3) for r in sorted((r for r in rows if r[0] == a), key=lambda r: (r[2], r[1]))[:4]}
    assert best <= kept <= set(rows)
    assert held == 7 or kept == best
