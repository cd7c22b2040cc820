"""Jobs over uploaded ``id x y`` text lines: ingest, dedupe by position, box count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.search import box_predicate
from tessera.plans.common import QUERY_BOX, work_dir
from tessera.sources import text_points as TP


def ingest_point_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every line, quarantine invalid ones, store the valid points and report counts."""
    out = out or work_dir(spark, "ingest_point_text")
    return TP.ingest(TP.read_lines(spark, root), out).select(*TP.POINT_COLUMNS)


# Valid lines, as DuckDB states the parsing rule (regular expressions, then casts).
_VALID_LINES_SQL = """
WITH f AS (
  SELECT line_no, file_name, string_split(line, ' ') AS parts FROM point_lines),
g AS (
  SELECT line_no, file_name, parts[1] AS f1, parts[2] AS f2, parts[3] AS f3 FROM f WHERE len(parts) >= 3),
h AS (
  SELECT line_no, file_name,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS HUGEINT) END AS id,
         CASE WHEN regexp_full_match(f2, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
              THEN TRY_CAST(trim(f2, ' \t\r\n') AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(f3, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
              THEN TRY_CAST(trim(f3, ' \t\r\n') AS DOUBLE) END AS y
  FROM g),
valid AS (
  SELECT line_no, file_name, CAST(id AS INTEGER) AS id, x, y FROM h
  WHERE id BETWEEN -2147483648 AND 2147483647 AND isfinite(x) AND isfinite(y))"""

INGEST_POINT_TEXT_SQL = _VALID_LINES_SQL + "\nSELECT * FROM valid"


def text_point_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct uploaded position: smallest id and number of lines."""
    good, _ = TP.split_lines(TP.read_lines(spark, root))
    return TP.distinct_positions(good).select("x", "y", "id", "n")


TEXT_POINT_DEDUPE_SQL = _VALID_LINES_SQL + """
SELECT CASE WHEN x = 0 THEN 0.0 ELSE x END AS x, CASE WHEN y = 0 THEN 0.0 ELSE y END AS y,
       min(id) AS id, count(*) AS n FROM valid GROUP BY 1, 2"""


def text_box_count(spark: SparkSession, root: str, lo: Sequence[float] = QUERY_BOX[0],
                   hi: Sequence[float] = QUERY_BOX[1]) -> DataFrame:
    """Number of distinct uploaded positions inside a closed box."""
    pred = box_predicate(lo, hi)
    good, _ = TP.split_lines(TP.read_lines(spark, root))
    return TP.distinct_positions(good).filter(pred).agg(F.count(F.lit(1)).alias("n"))


TEXT_BOX_COUNT_SQL = _VALID_LINES_SQL + """
SELECT count(*) AS n FROM (
  SELECT DISTINCT CASE WHEN x = 0 THEN 0.0 ELSE x END AS x, CASE WHEN y = 0 THEN 0.0 ELSE y END AS y FROM valid)
WHERE x BETWEEN 400 AND 425 AND y BETWEEN 580 AND 595"""
