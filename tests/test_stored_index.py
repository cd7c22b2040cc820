"""Stored indexes that grow and that are joined with each other."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.operators import joins as J
from tessera.plans import layouts
from tessera.sources import tiled_index as TI


def made_up_points(spark, n, seed, key="point_id"):
    """Points made up for the test: uniform on a coarse grid, with a crowded position."""
    dice = random.Random(seed)
    rows = [(i, dice.randint(0, 80) / 4, dice.randint(0, 80) / 4) for i in range(n)] + [(n + i, 5.0, 5.0) for i in range(n // 5)]
    return spark.createDataFrame(rows, f"{key} long, x double, y double")


def tile_rows(spark, path):
    return sorted(map(tuple, TI.load_tiles(spark, path).collect()))


def test_adding_points_twice_changes_nothing(spark, scratch):
    early, late = made_up_points(spark, 300, 1), made_up_points(spark, 900, 2).where("point_id >= 360").withColumn("x", F.col("x") * 2 - 9)
    TI.save_tiled(TI.tile_points(early, 9), scratch)
    TI.add_points(late.union(late.limit(50)), scratch)
    rows, tiles = sorted(TI.load_tiled(spark, scratch).collect()), tile_rows(spark, scratch)
    assert [r[:3] for r in rows] == sorted(map(tuple, early.union(late).collect()))
    TI.add_points(late, scratch)
    TI.add_points(early, scratch)
    assert sorted(TI.load_tiled(spark, scratch).collect()) == rows and tile_rows(spark, scratch) == tiles
    boxes = [t[2:] for t in tiles]
    for i, a in enumerate(boxes):
        assert not any(a[0] < b[2] and b[0] < a[2] and a[1] < b[3] and b[1] < a[3] for b in boxes[i + 1:])


def test_a_load_that_ended_before_the_tile_table_is_repaired(spark, scratch):
    early, late = made_up_points(spark, 300, 1), made_up_points(spark, 600, 2).where("point_id >= 360")
    TI.save_tiled(TI.tile_points(early, 9), scratch)
    TI._write_rows(TI.place_points(late.where("point_id < 500"), TI.load_tiles(spark, scratch)), scratch, "append")
    with pytest.raises(ValueError):
        TI.check_index(spark, scratch)
    TI.add_points(late, scratch)
    assert TI.load_tiled(spark, scratch).count() == early.count() + late.count()


@pytest.mark.parametrize("first, second", [(0, 200), (200, 0), (0, 0)])
def test_adding_to_and_from_nothing(spark, scratch, first, second):
    a, b = made_up_points(spark, 250, 1).where(F.col("point_id") < first), made_up_points(spark, 250, 1).where(F.col("point_id") < second)
    TI.save_tiled(TI.tile_points(a, 9), scratch)
    TI.add_points(b, scratch)
    stored = TI.load_tiled(spark, scratch)
    assert stored.count() == max(first, second) and stored.where("tile IS NULL").count() == 0


def test_refreshed_index_holds_all_points(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        root = f"{data_dir}/{folder}"
        con = duckdb.connect()
        con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW geo_points AS SELECT * FROM '{root}/geo_points.parquet'")
        want = sorted(con.execute(layouts.REFRESH_TILED_INDEX_POINTS_SQL).fetchall())
        got = layouts.refresh_tiled_index(spark, root).select("point_id", "x", "y", "added").collect()
        assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("n_left, n_right, d", [(1, 1, 0.3), (9, 25, 0.3), (25, 4, 0.0), (16, 16, 2.0)])
def test_tile_pairs_give_the_plain_distance_join(spark, scratch, n_left, n_right, d):
    a, b = made_up_points(spark, 150, 3, "probe_id"), made_up_points(spark, 300, 4)
    TI.save_tiled(TI.tile_points(a, n_left), f"{scratch}/a")
    TI.save_tiled(TI.tile_points(b, n_right), f"{scratch}/b")
    got = TI.tiled_distance_join(spark, f"{scratch}/a", f"{scratch}/b", d, "probe_id", "point_id")
    left = a.select("probe_id", F.col("x").alias("px"), F.col("y").alias("py"))
    want = J.point_distance_join(left, b, d, left_xy=("px", "py"), right_xy=("x", "y"), right_key=["point_id"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("probe_id", "point_id", "dist").collect()))


def test_far_tiles_are_not_read(spark, scratch):
    near, far = made_up_points(spark, 300, 5), made_up_points(spark, 300, 6).withColumn("x", F.col("x") + 19)
    TI.save_tiled(TI.tile_points(near, 16), f"{scratch}/a")
    TI.save_tiled(TI.tile_points(far.withColumnRenamed("point_id", "id"), 16), f"{scratch}/b")
    joined = TI.tiled_distance_join(spark, f"{scratch}/a", f"{scratch}/b", 0.5, "point_id", "id")
    assert 0 < joined.count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"PartitionFilters: \[tile#\d+ IN \(([\d,]+)\)", plan)
    assert len(scans) >= 2 and all(len(tiles.split(",")) < 8 for tiles in scans)
    circle = TI.tiled_circle_search(spark, f"{scratch}/a", (10.0, 10.0), 1.0)
    assert circle.count() == near.where("(x - 10) * (x - 10) + (y - 10) * (y - 10) <= 1").count()
    with pytest.raises(Exception):
        TI.tiled_distance_join(spark, f"{scratch}/a", f"{scratch}/none", 0.5, "point_id", "id")


def test_jobs_over_stored_indexes_match_their_plain_twins(spark, data_dir):
    root = f"{data_dir}/odd"
    got = layouts.tiled_distance_join(spark, root).select("probe_id", "point_id").collect()
    con = duckdb.connect()
    for t in ("geo_points", "probes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    want = con.execute(f"SELECT probe_id, point_id FROM ({layouts.TILED_DISTANCE_JOIN_SQL})").fetchall()
    assert sorted(map(tuple, got)) == sorted(want)


def test_points_nearest_a_polygon(spark, scratch):
    """A made-up ring with a notch, in both directions and from another starting vertex."""
    from tessera.functions import geometry as G
    from tessera.operators.knn import top_k
    corners = [(4.0, 4.0), (12.0, 4.0), (12.0, 12.0), (8.0, 6.0), (4.0, 12.0)]
    points = made_up_points(spark, 500, 9)
    TI.save_tiled(TI.tile_points(points, 25), scratch)
    answers = set()
    for ring in (corners, corners[::-1], corners[2:] + corners[:2]):
        ring = spark.createDataFrame([([*ring, ring[0]],)], "ring array<struct<x double, y double>>")
        dist = F.round(G.point_ring_dist(G.ring_edges("ring"), "x", "y"), 9)
        want = top_k(points.crossJoin(ring).withColumn("dist", dist), [F.col("dist"), F.col("point_id")], 260)
        got = TI.tiled_ring_knn(spark, scratch, ring, 260).select("point_id", "dist", "rn").collect()
        assert sorted(got) == sorted(want.select("point_id", "dist", "rn").collect())
        answers.add(str(sorted(got)))
    assert len(answers) == 1
