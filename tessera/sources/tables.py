"""Readers for the input tables, with the validity rules the operators rely on.

Every reader takes the folder that holds the tables (``<root>/<name>.parquet``)
and returns a lazy DataFrame.  Filters are plain column predicates, so they
are pushed into the Parquet scan; only the columns a query selects are read.

Validity rules
--------------
points    x and y non-null and not NaN (``finite=True`` also drops infinities);
          one row per ``point_id`` (re-delivered copies are identical)
probes    x and y non-null and not NaN
zones     all four corners non-null, not NaN, x0 <= x1 and y0 <= y1
beacons   cx, cy, r non-null and finite, r >= 0
areas     ring non-null, finite vertices, more than 2 points, closed
vectors   exactly ``dims`` coordinates, none null or NaN
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import finite, unsigned_zero, usable


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def as_points(df: DataFrame, x: str | Column, y: str | Column, keep: list[str] | None = None) -> DataFrame:
    """Any table as points: ``x, y`` from the given columns or expressions, plus ``keep``.

    The coordinates may be expressions over the record (a unit change, a
    centre of two columns); rows whose coordinates are null or NaN are
    dropped and -0.0 is written as 0.0, as for the point table.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    keep = [c for c in (keep or []) if c not in ("x", "y")]
    return point_rows(df.select(*keep, xc.alias("x"), yc.alias("y"))).select(*keep, "x", "y")


# ---------------------------------------------------------------------------
# points
# ---------------------------------------------------------------------------

def point_rows(df: DataFrame, finite_only: bool = False) -> DataFrame:
    """Rows with usable coordinates, -0.0 written as 0.0; copies not yet removed."""
    ok = (finite(F.col("x")) & finite(F.col("y"))) if finite_only else (
        usable(F.col("x")) & usable(F.col("y")))
    return (df.filter(ok)
            .withColumn("x", unsigned_zero(F.col("x")))
            .withColumn("y", unsigned_zero(F.col("y"))))


def one_per_id(df: DataFrame, key: str = "point_id") -> DataFrame:
    """One row per key; copies are identical so any of them may stay.

    A hash aggregate on the key: partial aggregation removes copies inside
    each task before the shuffle, and the key is close to unique, so no task
    receives more than its share.
    """
    return df.dropDuplicates([key])


def points(spark: SparkSession, root: str, cols: list[str] | None = None,
           where: Column | None = None, finite_only: bool = False) -> DataFrame:
    """Valid points, one per point_id.

    ``where`` is applied first, to the stored columns: a range predicate (a
    box) then reaches the Parquet scan as pushed filters and shrinks the
    dedupe shuffle to the rows it keeps.  A predicate over the rewritten
    coordinates, or one placed after the dedupe, would do neither: Catalyst
    cannot turn the -0.0 rewrite into a source filter, nor move a predicate
    on ``x``/``y`` below an aggregate keyed on ``point_id``.  Range predicates
    give the same answer on stored values, as -0.0 compares equal to 0.0.
    """
    cols = cols or ["point_id", "x", "y"]
    need = list(dict.fromkeys(["point_id", "x", "y", *cols]))
    df = table(spark, root, "geo_points").select(*need)
    if where is not None:
        df = df.filter(where)
    return one_per_id(point_rows(df, finite_only)).select(*cols)


# ---------------------------------------------------------------------------
# probes
# ---------------------------------------------------------------------------

def probes(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Probes with x, y non-null and not NaN (probe_id is unique)."""
    cols = cols or ["probe_id", "x", "y"]
    df = table(spark, root, "probes")
    return (df.filter(usable(F.col("x")) & usable(F.col("y")))
            .withColumn("x", unsigned_zero(F.col("x")))
            .withColumn("y", unsigned_zero(F.col("y")))
            .select(*cols))


# ---------------------------------------------------------------------------
# zones (boxes)
# ---------------------------------------------------------------------------

def zone_reason() -> Column:
    """Why a zone box is rejected: 'null', 'nan', 'inverted', or null if valid."""
    corners = [F.col(c) for c in ("x0", "y0", "x1", "y1")]
    any_null = corners[0].isNull()
    any_nan = F.isnan(corners[0])
    for c in corners[1:]:
        any_null = any_null | c.isNull()
        any_nan = any_nan | F.isnan(c)
    inverted = (F.col("x0") > F.col("x1")) | (F.col("y0") > F.col("y1"))
    return (F.when(any_null, F.lit("null"))
            .when(any_nan, F.lit("nan"))
            .when(inverted, F.lit("inverted")))


def zone_check(spark: SparkSession, root: str) -> DataFrame:
    """Every zone with ``valid`` and ``reason``."""
    return (table(spark, root, "zones")
            .withColumn("reason", zone_reason())
            .withColumn("valid", F.col("reason").isNull()))


def zones(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Valid zone boxes."""
    cols = cols or ["zone_id", "x0", "y0", "x1", "y1"]
    return zone_check(spark, root).filter(F.col("valid")).select(*cols)


# ---------------------------------------------------------------------------
# beacons (circles)
# ---------------------------------------------------------------------------

def beacons(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Valid beacon circles: cx, cy, r finite and r >= 0."""
    cols = cols or ["beacon_id", "cx", "cy", "r"]
    df = table(spark, root, "beacons")
    ok = finite(F.col("cx")) & finite(F.col("cy")) & finite(F.col("r")) & (F.col("r") >= 0)
    return df.filter(ok).select(*cols)


# ---------------------------------------------------------------------------
# areas (polygons)
# ---------------------------------------------------------------------------

def area_reason() -> Column:
    """Why a ring is rejected: 'null', 'too_few', 'not_closed', or null if valid.

    A ring with a null or non-finite vertex counts as 'null'.
    """
    ring = F.col("ring")
    bad_vertex = F.exists(ring, lambda v: v.isNull() | ~finite(v["x"]) | ~finite(v["y"]))
    n = F.size(ring)
    first, last = ring[0], F.element_at(ring, -1)
    closed = (first["x"] == last["x"]) & (first["y"] == last["y"])
    return (F.when(ring.isNull() | bad_vertex, F.lit("null"))
            .when(n <= 3, F.lit("too_few"))
            .when(~closed, F.lit("not_closed")))


def area_check(spark: SparkSession, root: str) -> DataFrame:
    """Every area with ``n_vertices``, ``valid`` and ``reason``."""
    return (table(spark, root, "areas")
            .withColumn("n_vertices", F.size("ring"))
            .withColumn("n_vertices", F.when(F.col("ring").isNull(), F.lit(None))
                        .otherwise(F.col("n_vertices")).cast("int"))
            .withColumn("reason", area_reason())
            .withColumn("valid", F.col("reason").isNull()))


def areas(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Valid area rings."""
    cols = cols or ["area_id", "ring"]
    return area_check(spark, root).filter(F.col("valid")).select(*cols)


# ---------------------------------------------------------------------------
# vectors
# ---------------------------------------------------------------------------

def vectors(spark: SparkSession, root: str, dims: int = 8,
            cols: list[str] | None = None) -> DataFrame:
    """Vectors with exactly ``dims`` coordinates, none null or NaN."""
    cols = cols or ["vec_id", "grp", "coords"]
    c = F.col("coords")
    ok = (c.isNotNull() & (F.size(c) == dims)
          & ~F.exists(c, lambda v: v.isNull() | F.isnan(v)))
    return table(spark, root, "vectors").filter(ok).select(*cols)
