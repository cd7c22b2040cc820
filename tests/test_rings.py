import math

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import rings
from tessera.plans import pairs

ROUND = 600


def circle(x, y, r, n=ROUND):
    ring = [(x + r * math.cos(2 * math.pi * i / n), y + r * math.sin(2 * math.pi * i / n)) for i in range(n)]
    return [*ring, ring[0]]


@pytest.fixture(scope="module")
def folder(spark):
    """24 rings of many vertices in a row, 2.5 apart, with a zone, a beacon and a probe right of the first."""
    import uuid
    root = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/tests/{uuid.uuid4().hex[:12]}"
    inf = math.inf
    tables = {
        "areas": ([(i, circle(2.5 * i, 0.0, 1.0)) for i in range(24)], "area_id long, ring array<struct<x: double, y: double>>"),
        "zones": ([(1, -1.5, -9.0, -1.25, 9.0), (2, -inf, -inf, -1.25, inf), (3, 0.0, 0.0, 0.1, 0.1), (4, -9.0, 1.6, 99.0, 2.0)],
                  "zone_id long, x0 double, y0 double, x1 double, y1 double"),
        "beacons": ([(1, -3.0, 0.0, 1.75), (2, -3.0, 0.0, 2.5), (3, 0.0, 0.0, 0.0), (4, -3.0, 0.0, 0.1)],
                    "beacon_id long, cx double, cy double, r double"),
        "probes": ([(1, -1.25, 0.0), (2, 0.5, 0.5), (3, -1.75, 0.0)], "probe_id long, x double, y double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def found(df):
    return {tuple(r)[:2]: pytest.approx(r["dist"], abs=1e-9) for r in df.collect()}


def test_areas_of_many_vertices_by_distance(spark, folder):
    assert found(pairs.area_distance_join(spark, folder)) == {(i, i + 1): 0.5 for i in range(23)}


def test_beacons_by_distance_from_areas(spark, folder):
    assert found(pairs.beacon_area_distance_join(spark, folder)) == {(1, 0): 0.25, (2, 0): 0.0, (3, 0): 0.0}


def test_beacons_that_reach_areas(spark, folder):
    assert {tuple(r) for r in pairs.beacon_area_overlap_join(spark, folder).collect()} == {(2, 0), (3, 0)}


def test_probes_by_distance_from_areas(spark, folder):
    assert found(pairs.probe_area_distance_join(spark, folder)) == {(1, 0): 0.25, (2, 0): 0.0}


def test_zones_by_distance_from_areas_with_boxes_without_end(spark, folder):
    assert found(pairs.zone_area_distance_join(spark, folder)) == {(1, 0): 0.25, (2, 0): 0.25, (3, 0): 0.0}


def test_gaps_do_not_depend_on_how_many_edges_are_measured_together(monkeypatch):
    dice = np.random.default_rng(4)
    def shapes():
        return pa.array([[dict(ax=a[0], ay=a[1], bx=b[0], by=b[1]) for a, b in zip(ring, ring[1:], strict=False)]
                         for x, y, r, n in zip(*dice.uniform(0, 6, (2, 60)), dice.uniform(0.1, 2, 60), dice.integers(3, 30, 60), strict=True)
                         for ring in [circle(x, y, r, int(n))]])
    left, right, reach = shapes(), shapes(), np.full(60, 1.5)
    whole = rings.shape_gaps(left, right, reach)
    monkeypatch.setattr(rings, "EDGES_AT_ONCE", 7)
    assert np.array_equal(whole, rings.shape_gaps(left, right, reach))
    assert (whole == 0).any() and np.isfinite(whole[whole > 0]).any() and (whole > 1.5).any()
