"""Hand-worked answers for shapes that just touch, rings without area, and stored indexes."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import pairs, searches
from tessera.sources import tables as T
from tessera.sources import tiled_index


def test_circles_that_just_touch_overlap(spark, scratch):
    rows = [(1, 0.0, 0.0, 0.84), (2, 1.87, 0.0, 1.03), (3, 10.0, 0.0, 1.0), (4, 12.01, 0.0, 1.0)]
    spark.createDataFrame(rows, "beacon_id long, cx double, cy double, r double").write.parquet(f"{scratch}/beacons.parquet")
    assert [tuple(r) for r in pairs.beacon_overlap_join(spark, scratch).collect()] == [(1, 2)]


def test_ring_that_returns_over_its_own_edge_has_too_few_points(spark, scratch):
    rows = [(1, [(0.0, 0.0), (1.0, 1.0), (0.0, 0.0)]), (2, [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)])]
    (spark.createDataFrame(rows, "area_id long, ring array<struct<x: double, y: double>>")
     .withColumn("name", F.lit("a")).write.parquet(f"{scratch}/areas.parquet"))
    assert {r.area_id: r.reason for r in T.area_check(spark, scratch).collect()} == {1: "too_few", 2: None}


def test_index_of_no_points_holds_no_rows_and_a_missing_one_raises(spark, scratch):
    none = spark.createDataFrame([], "point_id long, x double, y double, tile int")
    tiled_index.save_tiled(none, scratch)
    assert tiled_index.load_tiled(spark, scratch).count() == 0
    assert tiled_index.tiled_circle_search(spark, scratch, (0, 0), 5).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tiled_index.load_rows(spark, scratch + "-missing")


def test_circle_search_of_an_index_reads_near_tiles_only(spark, scratch):
    points = spark.range(2500).selectExpr("id AS point_id", "double(id % 50) AS x", "double(floor(id / 50)) AS y")
    tiled_index.build_tiled(points, scratch, 25)
    found = tiled_index.tiled_circle_search(spark, scratch, (10, 10), 5)
    want = {x + 50 * y for x in range(50) for y in range(50) if (x - 10) ** 2 + (y - 10) ** 2 <= 25}
    assert {r.point_id for r in found.collect()} == want and found.count() == len(want)
    assert len(tiled_index.tiles_touching(spark, scratch, (5, 5), (15, 15))) < 10


def test_vectors_within_a_radius(spark, scratch):
    rows = [(2, [0.0, 0.0]), (1, [3.0, 4.0]), (3, [0.0, 5.1]), (4, [float("inf"), 0.0]), (5, [0.0]), (6, None)]
    (spark.createDataFrame(rows, "vec_id long, coords array<double>").withColumn("grp", F.lit("g"))
     .write.parquet(f"{scratch}/vectors.parquet"))
    found = searches.vector_radius_search(spark, scratch, q=(0.0, 0.0), r=5.0, dims=2)
    assert sorted((r.vec_id, r.dist) for r in found.collect()) == [(1, 5.0), (2, 0.0)]
    assert [r.vec_id for r in searches.vector_radius_search(spark, scratch, r=0.0, dims=2).collect()] == [1]
    with pytest.raises(ValueError):
        searches.vector_radius_search(spark, scratch, q=(0.0,), dims=2)
