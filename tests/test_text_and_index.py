"""Text line parsing, the stored tiled index, and the streaming ingest restart."""

import pytest

from tessera.sources import text_points as TP
from tessera.sources import tiled_index as TI

# Made-up upload lines covering each rule.
LINES = [
    (1, "1 2.5 3.5", (1, 2.5, 3.5)),
    (2, "7 1e2 -4.25\r", (7, 100.0, -4.25)),
    (3, "+8 .5 5. extra", (8, 0.5, 5.0)),
    (4, "-2147483648 0 0", (-2147483648, 0.0, 0.0)),
    (5, "2147483648 0 0", None),
    (6, "1  2 3", None),
    (7, " 1 2 3", None),
    (8, "1\t2\t3", None),
    (9, "id x y", None),
    (10, "", None),
    (11, "1 2,5 3", None),
    (12, "1 2", None),
    (13, "1 2 n/a", None),
    (14, "1 1e999 2", None),
    (15, "99999999999999999999999 1 2", None),
    (16, "1 2 3 ", (1, 2.0, 3.0)),
    (17, "1 2\t 3", (1, 2.0, 3.0)),
    (18, "12\r 3 4", None),
    (19, "12\n 3 4", None),
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(n, "f", line) for n, line, _ in LINES], "line_no long, file_name string, line string")
    good, bad = TP.split_lines(df)
    got = {r["line_no"]: (r["id"], r["x"], r["y"]) for r in good.collect()}
    assert got == {n: exp for n, _, exp in LINES if exp is not None}
    assert {r["line_no"] for r in bad.collect()} == {n for n, _, exp in LINES if exp is None}


def test_positions_merge_signed_zero(spark):
    pts = spark.createDataFrame([(1, "f", 5, -0.0, 1.0), (2, "f", 3, 0.0, 1.0), (3, "f", 9, 0.0, 1.0)],
                                "line_no long, file_name string, id int, x double, y double")
    rows = TP.distinct_positions(pts).collect()
    assert len(rows) == 1 and rows[0]["id"] == 3 and rows[0]["n"] == 3 and str(rows[0]["x"]) == "0.0"


def _grid(spark):
    return spark.createDataFrame([(i * 10 + j, float(i), float(j)) for i in range(10) for j in range(10)],
                                 "point_id long, x double, y double")


def test_index_round_trip_and_pruning(spark, scratch):
    pts = _grid(spark)
    stored = TI.build_tiled(pts, scratch, 9)
    assert sorted(stored.select("point_id", "x", "y").collect()) == sorted(pts.collect())
    loaded = TI.load_tiled(spark, scratch)
    assert loaded.count() == 100
    hit = TI.tiled_box_search(spark, scratch, (2.0, 2.0), (4.0, 3.0))
    assert sorted(r["point_id"] for r in hit.collect()) == sorted([22, 23, 32, 33, 42, 43])
    assert len(TI.tiles_touching(spark, scratch, (2.0, 2.0), (4.0, 3.0))) < 9
    with pytest.raises(Exception):
        TI.save_tiled(TI.tile_points(pts, 4), scratch)


def test_missing_index_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        TI.load_tiled(spark, f"{scratch}/nothing").count()


@pytest.mark.parametrize("tiles", [1, 7, 50])
def test_tiled_knn_equals_full_scan(spark, scratch, tiles):
    import random
    from tessera.operators import knn as K
    # made-up points on a coarse grid so distances tie, plus a crowded position
    rnd = random.Random(tiles)
    rows = [(i, float(rnd.randint(0, 40)), float(rnd.randint(0, 40))) for i in range(600)]
    rows += [(600 + i, 20.0, 20.0) for i in range(30)]
    pts = spark.createDataFrame(rows, "point_id long, x double, y double")
    path = f"{scratch}/idx{tiles}"
    TI.save_tiled(TI.tile_points(pts, tiles), path)
    for q, k in [((20.0, 20.0), 10), ((20.5, 3.0), 25), ((-50.0, 90.0), 5), ((7.0, 7.0), 700), ((1.0, 1.0), 0)]:
        got = [tuple(r) for r in TI.tiled_knn(spark, path, q, k).select("point_id", "dist", "rn").collect()]
        want = [tuple(r) for r in K.knn(pts, q, k).select("point_id", "dist", "rn").collect()]
        assert sorted(got, key=lambda r: r[2]) == sorted(want, key=lambda r: r[2]), (q, k)
