"""Nearest-neighbour queries.

Single query point
------------------
``orderBy(dist, tie).limit(k)`` is planned as ``TakeOrderedAndProject``:
every task keeps its own k best rows and only those reach the final merge,
so the cost is one scan with no shuffle of the data.  Ranks ``rn`` are then
numbered over the k rows.

kNN join
--------
For every left row, its k nearest right rows.  The join runs in rounds over
a grid whose cell side grows by ``growth`` each round.  In a round each
unresolved left row is paired with the right rows of the cells within one
cell side ``s`` of it (a grid equi join), the k best candidates are kept per
left row (first in memory inside each task, see ``nearest_in_task``, then by a
``row_number`` window over what is left), and the left row is *resolved* when it has k candidates and
the k-th lies within ``s``: every right row closer than that was a candidate,
so the answer and its tie order are exact.  Left rows not yet resolved go to
the next round with a larger cell.  Each round's output and the remaining
left rows are written to the checkpoint folder, so the loop keeps a short
lineage and survives lost executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators.grid import Cover, grid_join
from tessera.session import materialize


def check_k(k: int) -> None:
    if k < 0:
        raise ValueError("k must be >= 0")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rn: str | None = "rn") -> DataFrame:
    """First ``k`` rows by ``order`` with 1-based rank ``rn``."""
    check_k(k)
    if k == 0:
        return df.limit(0).withColumn(rn, F.lit(1)) if rn else df.limit(0)
    limited = df.orderBy(*order).limit(k)
    if rn is None:
        return limited
    return limited.withColumn(rn, F.row_number().over(Window.orderBy(*order)))


def knn(points: DataFrame, q: Sequence[float], k: int, tie: Sequence[str] = ("point_id",)) -> DataFrame:
    """The k points nearest ``q``; ties broken by ``tie`` columns."""
    df = points.withColumn("dist", G.point_dist("x", "y", float(q[0]), float(q[1])))
    return top_k(df, [F.col("dist"), *[F.col(t) for t in tie]], k)


def knn_with_ties(points: DataFrame, q: Sequence[float], k: int,
                  tie: Sequence[str] = ("point_id",)) -> DataFrame:
    """Every point no farther than the k-th nearest one.

    The k-th distance comes from an ordered limit, then one filtering scan
    keeps every point within it, so repeated positions may add rows.
    """
    check_k(k)
    df = points.withColumn("dist", G.point_dist("x", "y", float(q[0]), float(q[1])))
    if k == 0:
        return df.limit(0)
    dk = (top_k(df.select("dist", *tie), [F.col("dist"), *[F.col(t) for t in tie]], k, rn=None)
          .agg(F.max("dist").alias("_dk")))
    return df.crossJoin(F.broadcast(dk)).filter(F.col("dist") <= F.col("_dk")).drop("_dk")


def knn_in_range(points: DataFrame, q: Sequence[float], k: int, r: float,
                 tie: Sequence[str] = ("point_id",)) -> DataFrame:
    """The k nearest points no farther than ``r``."""
    from tessera.operators.search import circle_search
    return top_k(circle_search(points, q, r), [F.col("dist"), *[F.col(t) for t in tie]], k)


def knn_by(df: DataFrame, dist: Column, k: int, tie: Sequence[str], name: str = "d") -> DataFrame:
    """The k rows smallest under a caller's distance expression."""
    return top_k(df.withColumn(name, dist), [F.col(name), *[F.col(t) for t in tie]], k)


def knn_boxes(boxes: DataFrame, lo: Sequence[float], hi: Sequence[float], k: int,
              tie: Sequence[str] = ("zone_id",)) -> DataFrame:
    """The k boxes nearest a query box by box-to-box distance."""
    from tessera.operators.search import check_box
    check_box(lo, hi)
    dist = G.box_box_dist(float(lo[0]), float(lo[1]), float(hi[0]), float(hi[1]),
                          "x0", "y0", "x1", "y1")
    return knn_by(boxes, dist, k, tie, name="dist")


def vector_knn(vectors: DataFrame, q: Sequence[float], k: int, dims: int,
               coords: str = "coords", tie: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The k vectors nearest ``q``."""
    if len(q) != dims:
        raise ValueError(f"query has {len(q)} values, expected {dims}")
    return knn_by(vectors, G.vector_dist(coords, list(q), dims), k, tie, name="dist")


def nearest_until_count(boxes: DataFrame, counts: Callable[[DataFrame], DataFrame],
                        q: Sequence[float], k: int, key: str = "zone_id",
                        first: int = 256, growth: float = 2.0) -> DataFrame:
    """Boxes nearest ``q`` taken in order until the rows they hold reach ``k``.

    Output: every box whose preceding boxes' counts sum to less than ``k``,
    with ``running`` = that sum.  ``counts(boxes)`` must return ``key, n``
    for the boxes it is given.

    Boxes are taken in batches of a growing radius: every box within ``r``
    of ``q`` (a filter, so a batch of any size stays spread over tasks).
    Such a batch is a prefix of the order by (distance, key), so the running
    sums inside it are the final ones; once its counts reach ``k`` no box
    outside it can qualify.  The first radius is the distance of the
    ``first``-th nearest box (an ordered limit of ``first`` rows); each next
    one is ``growth`` times larger.  The running sum is a distributed prefix
    sum (``tessera.operators.ranking.prefix_sum``).
    """
    from tessera.operators.ranking import prefix_sum
    check_k(k)
    qx, qy = float(q[0]), float(q[1])
    ranked = boxes.withColumn("dist", G.point_box_dist(qx, qy, "x0", "y0", "x1", "y1"))
    r = (ranked.select("dist").orderBy("dist").limit(max(1, first)).agg(F.max("dist")).first()[0])
    if r is None:
        return ranked.withColumn("n", F.lit(0).cast("long")).withColumn("running", F.lit(0).cast("long"))
    while True:
        near = materialize(ranked.filter(F.col("dist") <= F.lit(float(r))))
        n = counts(near)
        batch = (near.join(n, key, "left")
                 .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
        if (batch.agg(F.sum("n")).first()[0] or 0) >= k:
            break
        # at least up to the next box, so a radius of 0 (q inside many boxes) still moves
        nxt = ranked.filter(F.col("dist") > F.lit(float(r))).agg(F.min("dist")).first()[0]
        if nxt is None:
            break
        r = max(r * growth, float(nxt))
    return prefix_sum(batch, [F.col("dist"), F.col(key)], "n", "running").filter(F.col("running") < k)


# ---------------------------------------------------------------------------
# kNN join
# ---------------------------------------------------------------------------

PAIRS_AT_ONCE = 500_000         # candidate pairs a task holds before it keeps the best of them


def nearest_in_task(pairs: DataFrame, k: int) -> DataFrame:
    """The rows of ``pairs`` (left key, right key, distance) that may be among the k nearest of their left key.

    Each task ranks a bounded number of pairs at a time, together with the
    best before them, and passes on the k best of each left key.  A window
    alone would sort every candidate pair first, and spill most of them.
    """
    def best(rows: pa.Table) -> pa.Table:
        left, right, dist = (c.to_numpy() for c in rows.columns)
        order = np.lexsort((right, dist, left))
        keys = left[order]
        first = np.r_[True, keys[1:] != keys[:-1]]
        at = np.arange(len(keys))
        return rows.take(pa.array(np.sort(order[at - np.maximum.accumulate(np.where(first, at, 0)) < k])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= PAIRS_AT_ONCE:
                kept = best(pa.Table.from_batches(held))
                held, n = kept.to_batches(), len(kept)
                if n > PAIRS_AT_ONCE // 2:  # too many left keys to wait for more of each
                    yield from held
                    held, n = [], 0
        if n:
            yield from best(pa.Table.from_batches(held)).to_batches()

    return pairs.mapInArrow(run, pairs.schema)


def knn_join(left: DataFrame, right: DataFrame, k: int, *,
             left_key: str, right_key: str,
             left_xy: tuple[str, str], right_cover: Callable[[float], Cover] | None = None,
             right_xy: tuple[str, str] | None = None,
             dist: Column, start_cell: float, growth: float = 4.0,
             span: float | None = None, exclude_same: bool = False) -> DataFrame:
    """For each left row its k nearest right rows: ``left_key, rn, right_key, dist``.

    ``left_xy``/``right_xy`` are the two coordinates the grid is built on;
    ``dist`` is the exact distance over the joined columns and must be at
    least the planar distance over those two coordinates (true for points,
    for boxes via their covers, and for vectors projected on two positions).
    ``right_cover(s)`` may replace ``right_xy`` for rows that are boxes.
    Column names of the two sides must not collide.  ``span`` bounds every
    coordinate difference; once a cell is that large every right row is a
    candidate and the remaining left rows are resolved, so the rounds end.
    ``span`` must be finite: rows with an infinite coordinate have no nearest
    rows by distance and are left out by the callers.
    """
    check_k(k)
    spark = left.sparkSession
    schema = f"{left_key} long, rn int, {right_key} long, dist double"
    if k == 0:
        return spark.createDataFrame([], schema)
    lx, ly = left_xy
    if span is None or not math.isfinite(span):
        raise ValueError("a finite span is required")
    todo = materialize(left)
    # Every round scans the right side twice (hot cells, then the join); one
    # written copy replaces re-running its plan (a scan plus a de-duplication
    # shuffle for the point table) two times per round.
    right = materialize(right)
    results: list[DataFrame] = []
    size = max(float(start_cell), 1e-9)
    order = Window.partitionBy(left_key).orderBy(F.col("dist"), F.col(right_key))
    while not todo.isEmpty():
        everything = size >= span
        rc = right_cover(size) if right_cover else Cover.point(*right_xy)
        cond = F.lit(True)
        if exclude_same:
            cond = F.col(left_key) != F.col(right_key)
        pairs = grid_join(todo, right, size, Cover.grown_point(lx, ly, size), rc, cond,
                          right_key=[right_key])
        best = (nearest_in_task(pairs.select(left_key, right_key, dist.alias("dist")), k)
                .withColumn("rn", F.row_number().over(order))
                .filter(F.col("rn") <= k))
        best = materialize(best)
        stats = best.groupBy(left_key).agg(F.count("*").alias("_m"), F.max("dist").alias("_dk"))
        if everything:
            done_keys = stats.select(left_key)
        else:
            done_keys = stats.filter((F.col("_m") >= k) & (F.col("_dk") <= F.lit(size))).select(left_key)
        results.append(best.join(done_keys, left_key, "left_semi")
                       .select(left_key, "rn", right_key, "dist"))
        if everything:
            break
        todo = materialize(todo.join(done_keys, left_key, "left_anti"))
        size *= growth
    if not results:
        return spark.createDataFrame([], schema)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def coordinate_span(frames: Sequence[tuple[DataFrame, Sequence[Column]]]) -> float:
    """Largest difference between any two values of the given coordinate expressions.

    One aggregate per frame, each returning one row.
    """
    lo, hi = math.inf, -math.inf
    for df, cols in frames:
        aggs = []
        for c in cols:
            aggs += [F.min(c), F.max(c)]
        row = df.agg(*aggs).first()
        vals = [v for v in row if v is not None]
        if vals:
            lo = min(lo, *vals)
            hi = max(hi, *vals)
    if lo == math.inf:
        return 1.0
    return max(hi - lo, 1e-9) * (1 + 1e-9) + 1e-9


def start_cell_for(n_right: int, k: int, span_robust: float, shrink: float = 8.0) -> float:
    """A first cell side that holds about k/shrink^2 right rows on average."""
    n_right = max(n_right, 1)
    return max(span_robust / math.sqrt(max(n_right / max(k, 1), 1.0)) / shrink, 1e-6)
