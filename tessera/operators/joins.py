"""Spatial joins, each a grid equi join plus an exact condition.

The tables passed in carry the usual shape columns under a side prefix
(``a_x``/``b_x`` etc., see ``tessera.operators.grid.prefix``) so the two
sides never collide.  Which side is copied into several cells follows from
its cover: points cover one cell, boxes, circles and rings cover the cells
their bounding box touches, and a distance join grows one side by ``d``.

Cell side.  A cell no smaller than the grown cover of a point keeps copies
at <= 4 per row.  For box tables a typical box size (an approximate
quantile) keeps the copies of boxes small while cells stay fine enough for
points.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators.grid import LEVEL_STEP, MAX_PAIRS, SHARES, SPAN, Cover, all_of, grid_join, split_crowds, suggest_size
from tessera.session import materialize

MIN_CELL = 1e-3


def _col(name: str) -> Column:
    return F.col(name)


def point_distance_join(left: DataFrame, right: DataFrame, d: float, *,
                        left_xy: tuple[str, str], right_xy: tuple[str, str],
                        right_key: list[str], extra: Column | None = None,
                        dist_name: str = "dist", size: float | None = None) -> DataFrame:
    """Pairs of points with distance <= d, with the distance.

    The left side is grown by ``d``; the right side keeps one cell per row,
    so copies stay few.
    """
    if d < 0:
        raise ValueError("distance must be >= 0")
    lx, ly = left_xy
    rx, ry = right_xy
    dist = G.point_dist(_col(lx), _col(ly), _col(rx), _col(ry))
    margin = d * (1 + 1e-9) + 1e-12
    cond = dist <= F.lit(float(d))
    if extra is not None:
        cond = cond & extra
    cell = size or suggest_size(2 * margin, MIN_CELL)
    pairs = grid_join(left, right, cell, Cover.grown_point(lx, ly, margin),
                      Cover.point(rx, ry), cond, right_key=right_key)
    return pairs.withColumn(dist_name, dist)


def distance_group_join(probes: DataFrame, pairs: DataFrame, probe_key: str,
                        item_key: str, dist: str = "dist") -> DataFrame:
    """Per probe: ``n`` matches and their keys ordered by distance then key.

    Probes without matches get ``n = 0`` and an empty array.  The lists are
    built by a partial aggregate (``collect_list`` merges per task first) and
    sorted once per probe.
    """
    grouped = (pairs.groupBy(probe_key)
               .agg(F.count("*").alias("n"),
                    F.sort_array(F.collect_list(F.struct(F.col(dist).alias("d"),
                                                         F.col(item_key).alias("k")))).alias("_l")))
    return (probes.select(probe_key).join(grouped, probe_key, "left")
            .select(probe_key,
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.transform("_l", lambda s: s["k"]),
                               F.array().cast(f"array<{pairs.schema[item_key].dataType.simpleString()}>"))
                    .alias(f"{item_key}s")))


def points_in_boxes(points: DataFrame, boxes: DataFrame, size: float, *,
                    point_xy: tuple[str, str], box: tuple[str, str, str, str],
                    point_key: list[str], grow: float = 0.0, span: int = 1) -> DataFrame:
    """Point x box pairs with the point inside the closed box (grown by ``grow``)."""
    px, py = point_xy
    x0, y0, x1, y1 = box
    if grow:
        cond = G.point_box_dist(_col(px), _col(py), _col(x0), _col(y0), _col(x1), _col(y1)) <= F.lit(float(grow))
    else:
        cond = G.in_box(_col(px), _col(py), _col(x0), _col(y0), _col(x1), _col(y1))
    margin = grow * (1 + 1e-9) + (1e-12 if grow else 0.0)
    return grid_join(boxes, points, size, Cover.box(x0, y0, x1, y1, margin),
                     Cover.point(px, py), cond, right_key=point_key, span=span)


def points_in_circles(points: DataFrame, circles: DataFrame, size: float, *,
                      point_xy: tuple[str, str], circle: tuple[str, str, str],
                      point_key: list[str], grow: float = 0.0,
                      dist_name: str = "dist", span: int = 1) -> DataFrame:
    """Point x circle pairs within ``r + grow``; ``dist`` = distance outside the circle
    when ``grow > 0``, else the centre distance."""
    px, py = point_xy
    cx, cy, r = circle
    centre = G.point_dist(_col(px), _col(py), _col(cx), _col(cy))
    if grow:
        gapd = G.circle_gap(centre, _col(r))
        cond = gapd <= F.lit(float(grow))
    else:
        gapd = centre
        cond = centre <= _col(r)
    reach = _col(r) * (1 + 1e-9) + F.lit(float(grow) * (1 + 1e-9) + 1e-12)
    cover = Cover(_col(cx) - reach, _col(cy) - reach, _col(cx) + reach, _col(cy) + reach)
    return (grid_join(circles, points, size, cover, Cover.point(px, py), cond, right_key=point_key, span=span)
            .withColumn(dist_name, gapd))


def ring_cover(edges: str, grow: float = 0.0) -> Cover:
    """Cover box of a ring from its edge array, grown by ``grow``."""
    e = _col(edges)
    xs0 = F.array_min(F.transform(e, lambda s: F.least(s["ax"], s["bx"])))
    ys0 = F.array_min(F.transform(e, lambda s: F.least(s["ay"], s["by"])))
    xs1 = F.array_max(F.transform(e, lambda s: F.greatest(s["ax"], s["bx"])))
    ys1 = F.array_max(F.transform(e, lambda s: F.greatest(s["ay"], s["by"])))
    g = F.lit(float(grow) * (1 + 1e-9) + (1e-12 if grow else 0.0))
    return Cover(xs0 - g, ys0 - g, xs1 + g, ys1 + g)


def with_envelope(df: DataFrame, ring: str, tag: str) -> DataFrame:
    """Add the ring's edges ``{tag}edges`` and envelope ``{tag}ex0 .. {tag}ey1``."""
    x0, y0, x1, y1 = G.ring_envelope(F.col(ring))
    return (df.withColumn(f"{tag}edges", G.ring_edges(F.col(ring)))
            .withColumn(f"{tag}ex0", x0).withColumn(f"{tag}ey0", y0)
            .withColumn(f"{tag}ex1", x1).withColumn(f"{tag}ey1", y1))


def cut_ring(rings: DataFrame, tag: str, xs: Column, ys: Column) -> DataFrame:
    """Rings cut into the cells of side ``{tag}side`` around ``xs`` x ``ys``: ``{tag}mx, {tag}my`` the cell's centre.

    ``{tag}edges`` keeps the edges that can matter to a point of the cell: those
    at its height that do not lie wholly to its left.  It is null where the
    cell lies inside the ring, so that its points need no test; cells outside
    the ring are left out.
    """
    def at(name: str) -> Column:
        return _col(f"{tag}{name}")

    slack = at("side") * 1e-6
    rows = (rings.withColumn(f"{tag}my", F.explode(ys))
            .withColumn(f"{tag}edges", F.filter(at("edges"), lambda e: (
                (F.least(e["ay"], e["by"]) <= at("my") + at("side") / 2 + slack)
                & (F.greatest(e["ay"], e["by"]) >= at("my") - at("side") / 2 - slack))))
            .withColumn(f"{tag}mx", F.explode(xs)))

    def not_left(e: Column) -> Column:
        return F.greatest(e["ax"], e["bx"]) >= at("mx") - at("side") / 2 - slack

    cut = F.exists(at("edges"), lambda e: not_left(e) & (F.least(e["ax"], e["bx"]) <= at("mx") + at("side") / 2 + slack))
    return (rows.withColumn("_cut", cut).where(F.col("_cut") | G.ring_contains(at("edges"), at("mx"), at("my")))
            .withColumn(f"{tag}edges", F.when(F.col("_cut"), F.filter(at("edges"), not_left))).drop("_cut"))


def cell_centres(low: Column, high: Column, side: Column) -> Column:
    """Centres of the cells of this side from ``low`` to ``high``."""
    return F.transform(F.sequence(F.floor(low / side), F.floor(high / side)), lambda i: (i + 0.5) * side)


def ring_pieces(rings: DataFrame, tag: str, size: float) -> DataFrame:
    """Rings with envelope cut into grid cells as by ``cut_ring``, larger cells for very large rings."""
    side = _col(f"{tag}side")
    rows = rings.withColumn(f"{tag}side", F.lit(float(size)) * F.pow(F.lit(float(LEVEL_STEP)), envelope_cover(tag).level(size * SPAN)))
    return cut_ring(rows, tag, *[cell_centres(_col(f"{tag}e{c}0"), _col(f"{tag}e{c}1"), side) for c in "xy"])


def points_in_rings(points: DataFrame, rings: DataFrame, size: float, *, point_xy: tuple[str, str], tag: str,
                    point_key: list[str]) -> DataFrame:
    """Point x ring pairs with the point strictly inside; ``rings`` as ``with_envelope(..., tag)`` gives them."""
    px, py = map(_col, point_xy)
    pieces = materialize(ring_pieces(rings, tag, size).drop(f"{tag}ring"))
    reach = _col(f"{tag}side") * 0.4  # well inside the cell, so a piece meets the points of that cell only
    mx, my = _col(f"{tag}mx"), _col(f"{tag}my")
    inside = _col(f"{tag}edges").isNull() | G.ring_contains(_col(f"{tag}edges"), px, py)
    return grid_join(pieces, points, size, Cover(mx - reach, my - reach, mx + reach, my + reach),
                     Cover.point(*point_xy), inside, right_key=point_key)


def envelope_cover(tag: str, grow: float = 0.0) -> Cover:
    g = float(grow) * (1 + 1e-9) + (1e-12 if grow else 0.0)
    return Cover.box(f"{tag}ex0", f"{tag}ey0", f"{tag}ex1", f"{tag}ey1", g)


def circle_cover(cx: str, cy: str, r: str, grow: float = 0.0) -> Cover:
    reach = _col(r) * (1 + 1e-9) + F.lit(float(grow) * (1 + 1e-9) + 1e-12)
    return Cover(_col(cx) - reach, _col(cy) - reach, _col(cx) + reach, _col(cy) + reach)


def box_cover(prefix_: str, grow: float = 0.0) -> Cover:
    g = float(grow) * (1 + 1e-9) + (1e-12 if grow else 0.0)
    return Cover.box(f"{prefix_}x0", f"{prefix_}y0", f"{prefix_}x1", f"{prefix_}y1", g)


def shape_join(left: DataFrame, right: DataFrame, size: float, left_cover: Cover,
               right_cover: Cover, condition: Column, right_key: list[str] | None = None) -> DataFrame:
    """Pairs of two shape tables under an exact condition (overlap or distance)."""
    return grid_join(left, right, size, left_cover, right_cover, condition, right_key=right_key)


def tile_pairs(a_tiles: DataFrame, b_tiles: DataFrame, d: float, size: float | None = None) -> DataFrame:
    """Pairs of tiles of two tiled indexes whose boxes lie within ``d``: ``a_tile, b_tile, dist``.

    Both inputs are tile tables (``tile, x0, y0, x1, y1``), one row per tile.
    They are small, but their size follows the tile count the caller chose,
    so the pairs come from the same grid equi join as any box table rather
    than a broadcast cross product.  Only tile pairs whose boxes come within
    ``d`` can hold row pairs within ``d``.
    """
    if d < 0:
        raise ValueError("distance must be >= 0")
    from tessera.operators.grid import prefix, typical_extent
    a, b = prefix(a_tiles.select("tile", "x0", "y0", "x1", "y1"), "a_"), prefix(
        b_tiles.select("tile", "x0", "y0", "x1", "y1"), "b_")
    dist = G.box_box_dist(*[_col(f"a_{c}") for c in ("x0", "y0", "x1", "y1")],
                          *[_col(f"b_{c}") for c in ("x0", "y0", "x1", "y1")])
    if size is None:
        w = typical_extent(b, _col("b_x0"), _col("b_y0"), _col("b_x1"), _col("b_y1"), 0.5)
        size = suggest_size(w or 0.0, 2 * d, MIN_CELL)
    pairs = grid_join(a, b, size, box_cover("a_", d), box_cover("b_"), dist <= F.lit(float(d)))
    return pairs.select(F.col("a_tile"), F.col("b_tile"), dist.alias("dist"))


def widest_axes(df: DataFrame, coords: str, dims: int, count: int) -> list[int]:
    """The ``count`` positions of an array column with the largest spread (one aggregate)."""
    c = F.col(coords)
    row = df.agg(*[F.stddev_pop(F.get(c, i)).alias(f"s{i}") for i in range(dims)]).first()
    spread = [(row[f"s{i}"] or 0.0, -i) for i in range(dims)]
    return sorted(-i for _, i in sorted(spread, reverse=True)[:count])


def vector_distance_join(left: DataFrame, right: DataFrame, d: float, *, left_coords: str,
                         right_coords: str, dims: int, right_key: list[str],
                         extra: Column | None = None, axes: list[int] | None = None,
                         grid_axes: int = 4, dist_name: str = "dist",
                         max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Pairs of ``dims``-dimensional vectors within ``d``, with the distance.

    A grid over several axes (by default the ``grid_axes`` of widest spread
    on the right side): cells have side 2d, a right vector sits in one cell,
    a left vector grown by d covers at most two cells per axis (2^g copies),
    and the two meet on equal cell coordinates.  A pair within d differs by
    at most d on every axis, so it meets in exactly one cell: no pair is
    found twice.  More axes mean more copies of the left side but far fewer
    candidates per cell than a two-axis projection, whose cells fill up as
    the table grows.  Cells of more than ``max_pairs`` candidate pairs are
    split as in ``grid_join``.
    """
    if d < 0:
        raise ValueError("distance must be >= 0")
    if axes is None:
        axes = widest_axes(right, right_coords, dims, min(grid_axes, dims))
    margin = d * (1 + 1e-9) + 1e-12
    size = max(2 * margin, MIN_CELL)
    # plain numbers are compared much faster than positions of an array
    lc = left.select("*", *[F.get(left_coords, i).alias(f"_lv{i}") for i in range(dims)])
    rc = right.select("*", *[F.get(right_coords, i).alias(f"_rv{i}") for i in range(dims)])
    gaps = [F.col(f"_lv{i}") - F.col(f"_rv{i}") for i in range(dims)]
    for j, i in enumerate(axes):
        lo, hi = [F.floor((F.col(f"_lv{i}") + F.lit(m)) / F.lit(size)) for m in (-margin, margin)]
        lc = lc.withColumn(f"_lc{j}", F.explode(F.sequence(lo, hi)))
        rc = rc.withColumn(f"_rc{j}", F.floor(F.col(f"_rv{i}") / F.lit(size)))
    left_cell, right_cell = [f"_lc{j}" for j in range(len(axes))], [f"_rc{j}" for j in range(len(axes))]
    lc, rc, shares = split_crowds(lc, rc, left_cell, right_cell, max_pairs, right_key)
    same_cell = [F.col(a) == F.col(b) for a, b in zip(left_cell, right_cell, strict=True)]

    # most candidates differ too much on a single axis
    near = [F.abs(gaps[i]) <= F.lit(margin) for i in sorted(range(dims), key=lambda i: i in axes)]
    dist = F.sqrt(reduce(add, [g * g for g in gaps]))
    exact = [*([] if extra is None else [extra]), dist <= F.lit(float(d))]
    joined = lc.join(rc, all_of([*same_cell, *shares, *near, *exact]), "inner").withColumn(dist_name, dist)
    return joined.drop(*left_cell, *right_cell, *SHARES, *[f"_{side}v{i}" for side in "lr" for i in range(dims)])
