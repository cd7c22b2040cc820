"""Grid-cell equi joins: the rewrite that turns a spatial condition into a hash key.

Spark plans a distance or overlap condition as a nested-loop join.  Here each
side is given the integer grid cells its *cover box* touches (a point covers
one cell; a box, or a point grown by a distance, covers a few), the two sides
are joined on equal cells, and the exact condition is checked on the
candidate pairs.  Correctness needs one property from the caller: whenever
the exact condition holds, the two cover boxes intersect.

Pairs found in several shared cells are reported once: a pair is kept only
in the cell holding the low corner of the intersection of the two cover
boxes (the *reference point*), which both sides cover.  No distinct or extra
shuffle is needed.

Sizes.  A box much larger than a cell would be copied into very many cells.
So each box has a *level*: the first one whose cells, ``LEVEL_STEP`` times
larger each, are no smaller than the box, which then covers at most four.  A pair
meets on the coarser level of its two rows: the row of finer level is copied
to the coarser levels that the other side really has, mostly none or one or
two.  Boxes without a finite size share one cell that spans everything.

Points against shapes.  A cell much larger than a shape pairs the shape with
many points it does not hold.  Where points far outnumber the shapes, a shape
may take up to ``span`` small cells along each axis instead of at most two
(``point_cells`` gives a side that keeps such copies few).  The shapes of a cell
are then held in memory while its points stream past, so the points need no
sorting, and all shapes of a point follow one another in the result.

Skew.  Equal or crowded positions put many rows of both sides into one cell.
``split_crowds`` cuts every cell of more than ``max_pairs`` candidate pairs
into a grid of row shares, so that no share has much more than that.  There may
be nearly as many cells as rows, so they are first counted in a fixed number of
buckets: only the cells of a bucket with that many pairs are counted one by one.
The table of crowded cells is written and joined like any other; Spark
broadcasts it when its size allows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

MAX_PAIRS = 200_000_000         # candidate pairs of one cell that are checked together
BUCKETS = 1 << 17               # groups of cells that are counted first when crowded cells are looked for
LEVEL_STEP = 8
TOP_LEVEL = 200                 # one cell for everything
SPAN = 32                       # small cells that a shape joined with points may take along an axis


@dataclass(frozen=True)
class Cover:
    """Cover box of each row of one side, as four column expressions."""

    x0: Column
    y0: Column
    x1: Column
    y1: Column
    single: bool = False  # True when every row covers exactly one cell (points)
    even: bool = False    # True when every cover has the same size, about that of a cell

    @staticmethod
    def point(x: str | Column, y: str | Column) -> "Cover":
        xc = F.col(x) if isinstance(x, str) else x
        yc = F.col(y) if isinstance(y, str) else y
        return Cover(xc, yc, xc, yc, single=True, even=True)

    @staticmethod
    def grown_point(x: str | Column, y: str | Column, d: float | Column) -> "Cover":
        xc = F.col(x) if isinstance(x, str) else x
        yc = F.col(y) if isinstance(y, str) else y
        dc = d if isinstance(d, Column) else F.lit(float(d))
        return Cover(xc - dc, yc - dc, xc + dc, yc + dc, even=not isinstance(d, Column))

    @staticmethod
    def box(x0, y0, x1, y1, grow: float | Column = 0.0) -> "Cover":
        cols = [F.col(c) if isinstance(c, str) else c for c in (x0, y0, x1, y1)]
        g = grow if isinstance(grow, Column) else F.lit(float(grow))
        return Cover(cols[0] - g, cols[1] - g, cols[2] + g, cols[3] + g)

    def level(self, size: float) -> Column:
        """The level of each row's cells; 0 for cells of side ``size``."""
        if self.even:
            return F.lit(0)
        side = F.greatest(self.x1 - self.x0, self.y1 - self.y0) * 1.001
        steps = F.ceil(F.log(side / F.lit(float(size))) / math.log(LEVEL_STEP)).cast("int")
        return (F.when(F.isnan(side) | (side > size * float(LEVEL_STEP) ** (TOP_LEVEL - 1)), TOP_LEVEL)
                .when(side <= size, 0).otherwise(F.greatest(steps, F.lit(0))))

    def levels(self, df: DataFrame, size: float) -> list[int]:
        """The levels that occur in ``df``: one small number per power of the step."""
        return [0] if self.even else sorted(r[0] for r in df.select(self.level(size)).distinct().collect())


def cell_of(v: Column, size: float | Column) -> Column:
    """Integer grid cell of a coordinate."""
    return F.floor(v / (size if isinstance(size, Column) else F.lit(float(size))))


def _with_cells(df: DataFrame, cover: Cover, size: float, tag: str, own: list[int], other: list[int],
                span: int = 1) -> DataFrame:
    """Add ``{tag}lv, {tag}cx, {tag}cy`` (one row per covered cell) and the cover's low corner.

    ``own`` and ``other`` are the levels of this side and of the other one.
    ``lv`` is twice the level a pair meets on, plus 1 where only the right
    row belongs there, so two rows copied to the same coarser cell do not meet.
    """
    out = df.withColumn(f"{tag}bx", cover.x0).withColumn(f"{tag}by", cover.y0)
    if own == other == [0]:
        side, out = F.lit(float(size)), out.withColumn(f"{tag}lv", F.lit(0))
        everywhere = F.lit(False)
    else:
        left = tag == "_l"
        level = cover.level(size * span)
        coarser = F.filter(F.array(*map(F.lit, other)), lambda k: (k > level) if left else (k >= level))
        meets = F.concat(F.transform(coarser, lambda k: 2 * k + int(left)), F.array(2 * level + int(not left)))
        out = out.withColumn(f"{tag}lv", F.explode(meets))
        step = F.floor(F.col(f"{tag}lv") / 2)
        side, everywhere = F.lit(float(size)) * F.pow(F.lit(float(LEVEL_STEP)), step), step == TOP_LEVEL

    def cell(v: Column) -> Column:
        return F.when(everywhere, 0).otherwise(cell_of(v, side)).cast("long")

    if cover.single:
        return out.withColumn(f"{tag}cx", cell(F.col(f"{tag}bx"))).withColumn(f"{tag}cy", cell(F.col(f"{tag}by")))
    return (out.withColumn(f"{tag}cx", F.explode(F.sequence(cell(F.col(f"{tag}bx")), cell(cover.x1))))
            .withColumn(f"{tag}cy", F.explode(F.sequence(cell(F.col(f"{tag}by")), cell(cover.y1)))))


def split_crowds(left: DataFrame, right: DataFrame, left_cell: list[str], right_cell: list[str],
                 max_pairs: int, right_key: list[str] | None = None) -> tuple[DataFrame, DataFrame, list[Column]]:
    """Both sides with crowded cells cut into shares, and the further join conditions that takes.

    A crowded cell's left rows are dealt into ``_ls`` shares and its right
    rows into ``_rs``.  Each row is copied once per share of the other side,
    so every pair still meets exactly once.  The shares follow the sizes of
    the sides, which keeps the copies fewest.
    """
    cell = [f"_h{i}" for i in range(len(left_cell))]

    def tally(df: DataFrame, names: list[str], n_left: int) -> DataFrame:
        return df.select(*[F.col(n).alias(h) for n, h in zip(names, cell, strict=True)],
                         F.lit(n_left).alias("nl"), F.lit(1 - n_left).alias("nr"))

    def crowded(rows: DataFrame, *keys: str) -> DataFrame:
        return (rows.groupBy(*keys).agg(F.sum("nl").alias("nl"), F.sum("nr").alias("nr"))
                .withColumn("parts", F.ceil(F.col("nl").cast("double") * F.col("nr") / max_pairs)).where("parts > 1"))

    rows = (tally(left, left_cell, 1).unionByName(tally(right, right_cell, 0))
            .withColumn("_bucket", F.pmod(F.xxhash64(*cell), F.lit(BUCKETS))))
    busy = materialize(crowded(rows, "_bucket").select("_bucket"))
    if busy.isEmpty():
        return left, right, []
    crowds = materialize(
        crowded(rows.join(F.broadcast(busy), "_bucket", "left_semi"), *cell)
        .withColumn("_ls", F.least("parts", F.ceil(F.sqrt(F.col("parts") * F.col("nl") / F.col("nr")))))
        .select(*cell, "_ls", F.ceil(F.col("parts") / F.col("_ls")).alias("_rs")))
    if crowds.isEmpty():
        return left, right, []

    def deal(df: DataFrame, names: list[str], key: list[str], tag: str, own: str, other: str) -> DataFrame:
        same = all_of([F.col(n) == F.col(h) for n, h in zip(names, cell, strict=True)])
        share = F.when(F.col(own) > 1, F.pmod(F.xxhash64(*key), F.col(own))).otherwise(F.lit(0))
        return (df.join(crowds, same, "left").withColumn(f"{tag}{own}", share)
                .withColumn(f"{tag}{other}", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1)))
                .drop(*cell, "_ls", "_rs"))

    return (deal(left, left_cell, left.columns, "_l", "_ls", "_rs"),
            deal(right, right_cell, right_key or right.columns, "_r", "_rs", "_ls"),
            [F.col("_l_ls") == F.col("_r_ls"), F.col("_l_rs") == F.col("_r_rs")])


SHARES = ["_l_ls", "_l_rs", "_r_ls", "_r_rs"]


def all_of(conditions: list[Column]) -> Column:
    return reduce(and_, conditions)


def grid_join(left: DataFrame, right: DataFrame, size: float,
              left_cover: Cover, right_cover: Cover, condition: Column,
              right_key: list[str] | None = None, how: str = "inner",
              max_pairs: int = MAX_PAIRS, span: int = 1) -> DataFrame:
    """Rows of ``left`` x ``right`` satisfying ``condition``, via a grid equi join.

    Column names of the two sides must not collide.  ``condition`` refers to
    the columns of both sides.  ``right_key`` names the columns that tell right
    rows apart when a crowded cell is split (all columns when not given).
    ``how='inner'`` only; outer results are built by the callers from pairs.
    ``span`` is the number of cells a cover may be wide before it moves to
    larger ones.
    """
    if size <= 0 or not math.isfinite(size):
        raise ValueError(f"cell size must be positive and finite, got {size}")
    if how != "inner":
        raise ValueError("grid_join builds inner pairs only")
    levels = left_cover.levels(left, size * span), right_cover.levels(right, size * span)
    lc = _with_cells(left, left_cover, size, "_l", *levels, span)
    rc = _with_cells(right, right_cover, size, "_r", *reversed(levels), span)

    cells = [[f"{tag}{c}" for c in ("lv", "cx", "cy")] for tag in ("_l", "_r")]
    lc, rc, shares = split_crowds(lc, rc, *cells, max_pairs, right_key)
    same_cell = [F.col(a) == F.col(b) for a, b in zip(*cells, strict=True)]
    if right_cover.single and not left_cover.even:
        lc, rc = rc, lc.hint("shuffle_hash")
    elif left_cover.single and not right_cover.even:
        rc = rc.hint("shuffle_hash")
    joined = lc.join(rc, all_of([*same_cell, *shares, condition]), "inner")

    if not (left_cover.single or right_cover.single):
        step = F.floor(F.col("_llv") / 2)
        side = F.lit(float(size)) * F.pow(F.lit(float(LEVEL_STEP)), step)
        for c in "xy":
            low = cell_of(F.greatest(F.col(f"_lb{c}"), F.col(f"_rb{c}")), side)
            joined = joined.filter((step == TOP_LEVEL) | (F.col(f"_lc{c}") == low))

    return joined.drop(*cells[0], *cells[1], "_lbx", "_lby", "_rbx", "_rby", *SHARES)


def prefix(df: DataFrame, tag: str, keep: list[str] | None = None) -> DataFrame:
    """Rename every column ``c`` to ``{tag}c`` (names in ``keep`` stay)."""
    keep = keep or []
    return df.select(*[F.col(c).alias(c if c in keep else f"{tag}{c}") for c in df.columns])


def suggest_size(*lengths: float, floor: float = 1e-6) -> float:
    """A cell side no smaller than any given length (cover widths, 2*d)."""
    vals = [v for v in lengths if v is not None and math.isfinite(v) and v > 0]
    return max([floor, *vals])


def typical_extent(df: DataFrame, x0: Column, y0: Column, x1: Column, y1: Column,
                   q: float = 0.9) -> float | None:
    """Approximate ``q`` quantile of the larger side of the boxes (one small aggregate)."""
    row = df.select(F.percentile_approx(F.greatest(x1 - x0, y1 - y0), q, 1000).alias("w")).first()
    return None if row is None or row["w"] is None else float(row["w"])


def point_cells(df: DataFrame, x0: Column, y0: Column, x1: Column, y1: Column) -> float | None:
    """A cell side for joining boxes with points at ``span=SPAN``: a third of the typical box side.

    The typical side is the root mean square over all but the largest
    hundredth, so however the sizes vary a box takes 16 cells on average, and
    the largest ones add about 11 to that.
    """
    cuts = df.select(F.percentile_approx(F.greatest(x1 - x0, y1 - y0), [i / 100 for i in range(1, 100)], 1000)).first()[0]
    sides = [v for v in cuts or [] if math.isfinite(v)]
    return math.sqrt(sum(v * v for v in sides) / len(sides)) / 3 if sides else None
