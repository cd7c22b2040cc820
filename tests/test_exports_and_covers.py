"""Jobs without an SQL statement of their answer, checked by round trip or by their laws."""

import glob
import re

import pytest

from tessera.plans import layouts
from tessera.sources import tables as T

NUM = r"([-+0-9.eEinfINFaN]+)"


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _lines(folder):
    out = []
    for f in sorted(glob.glob(f"{folder}/part-*")):
        with open(f) as fh:
            out += [line.rstrip("\n") for line in fh if line.strip()]
    return out


def test_coarse_tiles_cover_every_point_once(spark, odd):
    boxes = layouts.coarse_tiles(spark, odd, 10).collect()
    pts = T.points(spark, odd).collect()
    assert 1 <= len(boxes) <= 10
    assert sum(b["n"] for b in boxes) == len(pts)
    assert len({b["box_id"] for b in boxes}) == len(boxes)
    for p in pts:
        assert any(b["x0"] <= p["x"] <= b["x1"] and b["y0"] <= p["y"] <= b["y1"] for b in boxes)
    assert min(b["x0"] for b in boxes) == min(p["x"] for p in pts)
    assert max(b["y1"] for b in boxes) == max(p["y"] for p in pts)


def test_tile_summary_laws(spark, odd):
    rows = layouts.build_tiled_index(spark, odd, 16).collect()
    tiles = {t["tile"]: t for t in layouts.tile_summary(spark, odd, 16).collect()}
    assert sum(t["n"] for t in tiles.values()) == len(rows) == len({r["point_id"] for r in rows})
    for r in rows:
        t = tiles[r["tile"]]
        assert t["x0"] <= r["x"] <= t["x1"] and t["y0"] <= r["y"] <= t["y1"]
    assert min(t["x0"] for t in tiles.values()) == min(r["x"] for r in rows)
    assert max(t["x1"] for t in tiles.values()) == max(r["x"] for r in rows)
    assert min(t["y0"] for t in tiles.values()) == min(r["y"] for r in rows)
    assert max(t["y1"] for t in tiles.values()) == max(r["y"] for r in rows)
