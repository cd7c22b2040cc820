"""Ingest of uploaded ``id x y`` text lines.

Each input row is one line with its ``line_no`` and ``file_name``.  Valid
lines become typed points; every other line goes to the quarantine with its
raw text, so the two outputs together hold every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import unsigned_zero
from tessera.functions.text import line_fields, line_is_valid, parse_number, parsed_id

POINT_COLUMNS = ["line_no", "file_name", "id", "x", "y"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with the parsed fields ``id, x, y`` and a ``valid`` flag.

    Built in steps so each field's pattern test and cast appears once in the
    plan; ``id, x, y`` are meaningful only where ``valid`` holds.
    """
    return (lines.withColumn("_f", line_fields(F.col("line")))
            .select("line_no", "file_name", "line",
                    parsed_id(F.col("_f.f1")).alias("_id"),
                    parse_number(F.col("_f.f2")).alias("x"), parse_number(F.col("_f.f3")).alias("y"))
            .withColumn("valid", line_is_valid(F.col("_id"), F.col("x"), F.col("y")))
            .withColumn("id", F.col("_id").cast("int"))
            .drop("_id"))


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid points, quarantined lines) of a table of text lines."""
    parsed = parse_lines(lines)
    good = parsed.filter(F.col("valid")).select(*POINT_COLUMNS)
    bad = parsed.filter(~F.col("valid")).select("line_no", "file_name", "line")
    return good, bad


def ingest(lines: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/points``, ``<out>/quarantine`` and a one-row ``<out>/report``
    with the valid and quarantined line counts; return the stored points."""
    spark = lines.sparkSession
    good, bad = split_lines(lines)
    good.write.mode("errorifexists").parquet(f"{out}/points")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/points")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    (stored.agg(F.count(F.lit(1)).alias("valid"))
     .crossJoin(quarantined.agg(F.count(F.lit(1)).alias("quarantined")))
     .write.mode("errorifexists").parquet(f"{out}/report"))
    return stored


def distinct_positions(points: DataFrame) -> DataFrame:
    """One row per position (-0.0 = 0.0): smallest id and number of lines there.

    A partial aggregate, so a position repeated by many lines is combined in
    each task before the shuffle.
    """
    return (points.select(unsigned_zero(F.col("x")).alias("x"), unsigned_zero(F.col("y")).alias("y"), "id")
            .groupBy("x", "y").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded lines table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/point_lines.parquet")
