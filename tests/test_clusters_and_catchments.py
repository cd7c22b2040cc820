"""Nearest joins over boxes and points, and density clusters, against plain comparisons."""

import math
import os
import random

import duckdb
import pytest
from tessera.operators import clusters

INF = float("inf")


def made_up_points(spark, seed, spot=60):
    """Points made up for the test: clusters on a grid, one crowded position, far and infinite outliers."""
    dice = random.Random(seed)
    rows = [(i, round(dice.gauss(dice.choice([0, 6, 20]), 1.0), 1), round(dice.gauss(0, 1.0), 1)) for i in range(400)]
    rows += [(1000 - i, 3.0, 3.0) for i in range(spot)] + [(2000, 90000.0, 1.0), (2001, INF, 0.0), (2002, -INF, 5.0)]
    return spark.createDataFrame(rows, "point_id long, x double, y double")


def brute_clusters(rows, d, m):
    near = {a: [b for b, u, v in rows if math.sqrt((x - u) * (x - u) + (y - v) * (y - v)) <= d] for a, x, y in rows}
    core = sorted(a for a in near if len(near[a]) >= m)
    label = {}
    for a in core:
        todo = [a] if a not in label else []
        while todo:
            b = todo.pop()
            if b not in label:
                label[b] = a
                todo += [c for c in near[b] if len(near[c]) >= m]
    return sorted((a, label.get(a) or min((label[b] for b in near[a] if b in label), default=-1), a in label) for a in near)


@pytest.mark.parametrize("d, m", [(0.5, 10), (0.3, 2)])
def test_clusters_match_a_plain_search(spark, d, m):
    """With a crowded position, a long chain of single points, and a point between two clusters."""
    points = made_up_points(spark, 2).where("abs(x) < 1e9")
    chain = [(3000 - i, 40 + i * 0.3, 7.0) for i in range(70)] + [(4000 + i, 100.0 + i % 2 * 1.9, 0.0) for i in range(24)] + [(1, 100.95, 0.0)]
    points = points.where("point_id <> 1").union(spark.createDataFrame(chain, points.schema))
    got = sorted((r[0], -1 if r[1] is None else r[1], r[2]) for r in clusters.density_clusters(points, d, m).collect())
    assert got == brute_clusters([tuple(r) for r in points.collect()], d, m)
