"""Exact distances of candidate pairs of shapes, measured edge against edge.

A grid join finds the candidates by their envelopes, which is cheap.  Rings of
many vertices make the exact distance the costly part, so it is measured for
whole batches of pairs at once, and only between edges close enough to matter.
Every shape is a list of edges: a ring, the four sides of a box, or one edge
without length for a point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGES_AT_ONCE = 250_000         # edge pairs measured together


def point_edges(x: Column, y: Column) -> Column:
    """A point as one edge without length."""
    return F.array(F.struct(x.alias("ax"), y.alias("ay"), x.alias("bx"), y.alias("by")))


def box_edges(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """The four sides of a box with finite corners."""
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return F.array(*[F.struct(a.alias("ax"), b.alias("ay"), c.alias("bx"), d.alias("by"))
                     for (a, b), (c, d) in zip(corners, corners[1:], strict=False)])


def _point_gap(e: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    ax, ay, bx, by = e
    ex, ey = bx - ax, by - ay
    len2 = ex * ex + ey * ey
    t = np.clip(((px - ax) * ex + (py - ay) * ey) / np.where(len2 > 0, len2, 1.0), 0.0, 1.0)
    dx, dy = px - (ax + t * ex), py - (ay + t * ey)
    return np.sqrt(dx * dx + dy * dy)


def _side(e: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    ax, ay, bx, by = e
    return np.sign((bx - ax) * (py - ay) - (by - ay) * (px - ax))


def edge_gaps(e: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Distance of each edge of ``e`` to the edge of ``f`` at the same place, 0 where they meet."""
    gap = np.minimum(np.minimum(_point_gap(e, f[0], f[1]), _point_gap(e, f[2], f[3])),
                     np.minimum(_point_gap(f, e[0], e[1]), _point_gap(f, e[2], e[3])))
    overlap = np.all((np.minimum(e[:2], e[2:]) <= np.maximum(f[:2], f[2:]))
                     & (np.minimum(f[:2], f[2:]) <= np.maximum(e[:2], e[2:])), axis=0)
    cross = ((_side(e, f[0], f[1]) * _side(e, f[2], f[3]) <= 0) & (_side(f, e[0], e[1]) * _side(f, e[2], e[3]) <= 0))
    return np.where(overlap & cross, 0.0, gap)


class Shapes:
    """The edges of one side of a batch of pairs, end to end, with the pair each belongs to."""

    def __init__(self, lists: pa.ListArray) -> None:
        self.edges = np.vstack([c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten()])
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        self.pair, self.first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        self.low = np.minimum.reduceat(np.minimum(self.edges[:2], self.edges[2:]), self.first, axis=1)
        self.high = np.maximum.reduceat(np.maximum(self.edges[:2], self.edges[2:]), self.first, axis=1)

    def holds_start_of(self, other: Shapes) -> np.ndarray:
        """Per pair: the other shape's first vertex lies inside this ring (even-odd rule)."""
        px, py = other.edges[:2, other.first][:, self.pair]
        ax, ay, bx, by = self.edges
        astride = (ay > py) != (by > py)
        at = (bx - ax) * (py - ay) / np.where(astride, by - ay, 1.0) + ax
        return np.bincount(self.pair[astride & (px < at)], minlength=len(self.first)) % 2 == 1

    def near(self, other: Shapes, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The edges within ``reach`` of the other shape's envelope along both axes, and their pairs."""
        low, high = np.minimum(self.edges[:2], self.edges[2:]), np.maximum(self.edges[:2], self.edges[2:])
        gap = np.maximum(low - other.high[:, self.pair], other.low[:, self.pair] - high)
        kept = np.all(gap <= reach[self.pair], axis=0)
        return self.edges[:, kept], self.pair[kept]


def shape_gaps(left: pa.ListArray, right: pa.ListArray, reach: np.ndarray) -> np.ndarray:
    """Distance of each pair of shapes, 0 where they meet or one holds the other; infinite beyond ``reach``."""
    a, b = Shapes(left), Shapes(right)
    reach = reach * (1 + 1e-9) + 1e-9
    (ea, pa_), (eb, pb) = a.near(b, reach), b.near(a, reach)
    n_right = np.bincount(pb, minlength=len(reach))
    first_right = np.cumsum(n_right) - n_right
    met = n_right[pa_] > 0
    ea, pa_ = ea[:, met], pa_[met]
    ends = np.cumsum(n_right[pa_])
    out = np.full(len(reach), np.inf)
    at = 0
    while at < len(pa_):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + EDGES_AT_ONCE, "right")))
        sizes = n_right[pa_[at:stop]]
        starts = np.cumsum(sizes) - sizes
        others = np.arange(sizes.sum()) + np.repeat(first_right[pa_[at:stop]] - starts, sizes)
        gaps = edge_gaps(np.repeat(ea[:, at:stop], sizes, axis=1), eb[:, others])
        np.minimum.at(out, pa_[at:stop], np.minimum.reduceat(gaps, starts))
        at = stop
    out[a.holds_start_of(b) | b.holds_start_of(a)] = 0.0
    return out


def with_shape_gap(pairs: DataFrame, left: Column, right: Column, reach: Column, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``pairs`` and ``dist``, for pairs of shapes at most ``reach`` apart."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                *kept, a, b, far = batch.columns
                far = far.to_numpy(zero_copy_only=False)
                gaps = shape_gaps(a, b, far)
                out = pa.RecordBatch.from_arrays([*kept, pa.array(gaps)], [*keep, "dist"])
                yield out.filter(pa.array(gaps <= far))

    rows = pairs.select(*keep, left.alias("_left"), right.alias("_right"), reach.cast("double").alias("_reach"))
    schema = T.StructType([*rows.select(*keep).schema.fields, T.StructField("dist", T.DoubleType())])
    return rows.mapInArrow(measure, schema)


def spread(shapes: DataFrame) -> DataFrame:
    """A shape table dealt over all cores: few bytes, but much work once paired."""
    return shapes.repartition(3 * shapes.sparkSession.sparkContext.defaultParallelism)
