"""Box-polygon and polygon-polygon joins against a brute force over every pair.

The brute force works on the collected rows with numpy: closed segment
tests, even-odd containment and segment distances, one pair at a time.
Pairs whose boundaries come within 1e-9 km of each other (for overlap) or
whose distance lies within 1e-9 km of d are not judged: double rounding
may place them on either side.
"""

import itertools
import math

import numpy as np
import pytest

from tessera.plans import pairs
from tessera.sources import tables as T

EPS = 1e-9


def _edges(ring):
    pts = np.array([(v["x"], v["y"]) for v in ring], dtype=float)
    return pts[:-1], pts[1:]


def _box_edges(x0, y0, x1, y1):
    c = np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1)], dtype=float)
    return c, np.roll(c, -1, axis=0)


def _orient(a, b, c):
    return (b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0])


def _on_seg(a, b, p):
    return ((np.minimum(a[..., 0], b[..., 0]) <= p[..., 0]) & (p[..., 0] <= np.maximum(a[..., 0], b[..., 0]))
            & (np.minimum(a[..., 1], b[..., 1]) <= p[..., 1]) & (p[..., 1] <= np.maximum(a[..., 1], b[..., 1])))


def _segs_meet(a, b, c, d):
    """Closed segments ab and cd meet; arrays broadcast against each other."""
    o1, o2 = _orient(a, b, c), _orient(a, b, d)
    o3, o4 = _orient(c, d, a), _orient(c, d, b)
    proper = (((o1 > 0) & (o2 < 0)) | ((o1 < 0) & (o2 > 0))) & (((o3 > 0) & (o4 < 0)) | ((o3 < 0) & (o4 > 0)))
    touch = (((o1 == 0) & _on_seg(a, b, c)) | ((o2 == 0) & _on_seg(a, b, d))
             | ((o3 == 0) & _on_seg(c, d, a)) | ((o4 == 0) & _on_seg(c, d, b)))
    return proper | touch


def _pt_seg(p, a, b):
    ab = b - a
    ap = p - a
    den = (ab ** 2).sum(-1)
    t = np.where(den > 0, np.clip((ap * ab).sum(-1) / np.where(den > 0, den, 1), 0, 1), 0)
    proj = a + t[..., None] * ab
    return np.sqrt(((p - proj) ** 2).sum(-1))


def _seg_seg_dist(a, b, c, d):
    """Distance between segments ab (shape n,1,2) and cd (shape 1,m,2), ignoring crossings."""
    return np.minimum(np.minimum(_pt_seg(a, c, d), _pt_seg(b, c, d)),
                      np.minimum(_pt_seg(c, a, b), _pt_seg(d, a, b)))


def _inside(p, a, b):
    """Even-odd test of point p against edges a->b."""
    crosses = ((a[:, 1] > p[1]) != (b[:, 1] > p[1]))
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = a[:, 0] + (p[1] - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1])
    return bool(np.count_nonzero(crosses & (p[0] < xint)) % 2)


def _pair(ea, eb, verts_a, verts_b, inside_a, inside_b):
    """(meet, boundary distance) of two edge sets."""
    a, b = ea[0][:, None, :], ea[1][:, None, :]
    c, d = eb[0][None, :, :], eb[1][None, :, :]
    meet = bool(_segs_meet(a, b, c, d).any())
    bdist = float(_seg_seg_dist(a, b, c, d).min())
    if meet:
        bdist = 0.0
    if not meet:
        meet = any(inside_b(v) for v in verts_a) or any(inside_a(v) for v in verts_b)
    return meet, bdist


def _envelope(ring):
    xs = [v["x"] for v in ring]
    ys = [v["y"] for v in ring]
    return min(xs), min(ys), max(xs), max(ys)


def _env_gap(a, b):
    """Distance between two boxes; a lower bound of the distance of the shapes inside."""
    dx = max(a[0] - b[2], 0.0, b[0] - a[2])
    dy = max(a[1] - b[3], 0.0, b[1] - a[3])
    return math.hypot(dx, dy)


FAR = 2.0  # beyond every d used here: such pairs are neither overlapping nor near


def _zone_area_truth(spark, root):
    zones = T.zones(spark, root).collect()
    areas = T.areas(spark, root).collect()
    out = {}
    for z in zones:
        be = _box_edges(z["x0"], z["y0"], z["x1"], z["y1"])
        for g in areas:
            gap = _env_gap((z["x0"], z["y0"], z["x1"], z["y1"]), _envelope(g["ring"]))
            if gap > FAR:
                out[(z["zone_id"], g["area_id"])] = (False, gap)
                continue
            ge = _edges(g["ring"])

            def in_box(v, z=z):
                return z["x0"] <= v[0] <= z["x1"] and z["y0"] <= v[1] <= z["y1"]

            def in_ring(v, ge=ge):
                return _inside(np.asarray(v), ge[0], ge[1])

            meet, bdist = _pair(ge, be, ge[0], be[0], in_ring, in_box)
            out[(z["zone_id"], g["area_id"])] = (meet, bdist)
    return out


def _area_area_truth(spark, root):
    areas = T.areas(spark, root).collect()
    out = {}
    for a, b in itertools.combinations(sorted(areas, key=lambda r: r["area_id"]), 2):
        gap = _env_gap(_envelope(a["ring"]), _envelope(b["ring"]))
        if gap > FAR:
            out[(a["area_id"], b["area_id"])] = (False, gap)
            continue
        ea, eb = _edges(a["ring"]), _edges(b["ring"])
        meet, bdist = _pair(ea, eb, ea[0], eb[0],
                            lambda v: _inside(np.asarray(v), ea[0], ea[1]),
                            lambda v: _inside(np.asarray(v), eb[0], eb[1]))
        out[(a["area_id"], b["area_id"])] = (meet, bdist)
    return out


def _check_overlap(got, truth):
    expected = {k for k, (meet, _) in truth.items() if meet}
    for key in got ^ expected:
        assert truth[key][1] < EPS, f"pair {key} differs and is not a boundary case"


def _check_distance(got, truth, d):
    expected = {k: (0.0 if meet else bd) for k, (meet, bd) in truth.items()}
    want = {k for k, v in expected.items() if v <= d}
    for key in set(got) ^ want:
        assert abs(expected[key] - d) < EPS or truth[key][1] < EPS, f"pair {key} differs"
    for key in set(got) & want:
        assert math.isclose(got[key], expected[key], abs_tol=1e-6), (key, got[key], expected[key])


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def test_zone_area_overlap_and_distance(spark, root):
    truth = _zone_area_truth(spark, root)
    got = {(r[0], r[1]) for r in pairs.zone_area_overlap_join(spark, root).collect()}
    assert len(got) == len(set(got))
    _check_overlap(got, truth)
    got_d = {(r[0], r[1]): r[2] for r in pairs.zone_area_distance_join(spark, root, 0.5).collect()}
    _check_distance(got_d, truth, 0.5)


def test_area_overlap_and_distance(spark, root):
    truth = _area_area_truth(spark, root)
    rows = pairs.area_overlap_join(spark, root).collect()
    got = {(r[0], r[1]) for r in rows}
    assert len(rows) == len(got)
    assert all(a < b for a, b in got)
    _check_overlap(got, truth)
    got_d = {(r[0], r[1]): r[2] for r in pairs.area_distance_join(spark, root, 1.0).collect()}
    _check_distance(got_d, truth, 1.0)


# Made-up shapes for the test, with answers worked out by hand: a shared edge,
# a ring inside a ring, a box inside a ring, a ring inside a box, a corner
# touch, a 0.5 km gap, a 0.3 km gap, and invalid rows that must be ignored.
def _SQ(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


AREAS = [
    (1, "a", _SQ(0, 0, 4, 4)),
    (2, "b", _SQ(4, 0, 8, 4)),                      # shares the edge x = 4 with 1
    (3, "c", [(1, 1), (2, 1), (1, 2), (1, 1)]),     # inside 1
    (4, "d", _SQ(20, 20, 21, 21)),
    (5, "e", _SQ(8.5, 0, 9, 1)),                    # 0.5 from 2
    (6, "open", [(30, 30), (31, 30), (31, 31)]),    # not closed
    (7, "none", None),
    (8, "two", [(40, 40), (40, 40)]),
]
ZONES = [
    (1, 3.0, 3.0, 5.0, 5.0),        # across areas 1 and 2
    (2, 0.5, 0.5, 0.6, 0.6),        # inside area 1; 0.566 from area 3
    (3, 19.0, 19.0, 22.0, 22.0),    # holds area 4
    (4, 21.3, 20.0, 21.5, 21.0),    # 0.3 from area 4
    (5, 9.0, 0.0, 8.0, 1.0),        # inverted
    (6, -1.0, -1.0, 0.0, 0.0),      # touches area 1 at a corner
    (7, 1.0, float("nan"), 2.0, 2.0),
]


@pytest.fixture()
def made_up(spark, scratch):
    ring_t = "array<struct<x:double,y:double>>"
    spark.createDataFrame(
        [(i, n, None if r is None else [(float(x), float(y)) for x, y in r]) for i, n, r in AREAS],
        f"area_id long, name string, ring {ring_t}").write.parquet(f"{scratch}/areas.parquet")
    spark.createDataFrame([(i, "k", "l", *c) for i, *c in ZONES],
                          "zone_id long, zone_kind string, label string, x0 double, y0 double, "
                          "x1 double, y1 double").write.parquet(f"{scratch}/zones.parquet")
    return scratch


def test_made_up_shapes(spark, made_up):
    assert sorted(tuple(r) for r in pairs.zone_area_overlap_join(spark, made_up).collect()) == [
        (1, 1), (1, 2), (2, 1), (3, 4), (6, 1)]
    assert sorted(tuple(r) for r in pairs.area_overlap_join(spark, made_up).collect()) == [(1, 2), (1, 3)]
    zd = {(r[0], r[1]): r[2] for r in pairs.zone_area_distance_join(spark, made_up, 0.5).collect()}
    assert set(zd) == {(1, 1), (1, 2), (2, 1), (3, 4), (6, 1), (4, 4)}
    assert math.isclose(zd[(4, 4)], 0.3, abs_tol=1e-9)
    assert all(v == 0.0 for k, v in zd.items() if k != (4, 4))
    ad = {(r[0], r[1]): r[2] for r in pairs.area_distance_join(spark, made_up, 1.0).collect()}
    assert set(ad) == {(1, 2), (1, 3), (2, 5)}
    assert ad[(1, 2)] == 0.0 and ad[(1, 3)] == 0.0
    assert math.isclose(ad[(2, 5)], 0.5, abs_tol=1e-9)
