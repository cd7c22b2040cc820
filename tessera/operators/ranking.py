"""Global ranks without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned and sorted by the order columns, each
row gets its position inside its partition (``monotonically_increasing_id``
keeps the partition index in its upper bits and the position in the lower
33), the frame is written to the checkpoint folder so that positions are
fixed, and each partition's offset is the sum of the counts of the
partitions before it.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add a 0-based ``name`` column: the row's position in ``order``.

    ``order`` must be unique per row (add a key as the last column) for the
    rank to be deterministic.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = materialize(df.orderBy(*cols).withColumn("_mid", F.monotonically_increasing_id()))
    counts = (ordered.groupBy(F.shiftright("_mid", 33).alias("_pid"))
              .agg(F.count(F.lit(1)).alias("_n")).orderBy("_pid").collect())
    offsets, total = [], 0
    for row in counts:
        offsets.append((int(row["_pid"]), total))
        total += int(row["_n"])
    off = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long"))
    return (ordered.withColumn("_pid", F.shiftright("_mid", 33))
            .join(off, "_pid")
            .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
            .drop("_pid", "_off", "_mid"))


def prefix_sum(df: DataFrame, order: Sequence[Column | str], value: str, name: str = "running") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    Same plan shape as ``global_rank``: a range-partitioned sort written to
    the checkpoint folder, one total per partition on the driver, and a
    running sum inside each partition (a window partitioned by the range
    partition, so no task receives more than its range).  ``order`` must be
    unique per row.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = materialize(df.orderBy(*cols).withColumn("_mid", F.monotonically_increasing_id()))
    with_pid = ordered.withColumn("_pid", F.shiftright("_mid", 33))
    totals = (with_pid.groupBy("_pid").agg(F.sum(value).alias("_s")).orderBy("_pid").collect())
    offsets, total = [], 0
    for row in totals:
        offsets.append((int(row["_pid"]), total))
        total += int(row["_s"] or 0)
    off = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long"))
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return (with_pid.join(off, "_pid")
            .withColumn(name, (F.col("_off") + F.coalesce(F.sum(value).over(w), F.lit(0))).cast("long"))
            .drop("_pid", "_off", "_mid"))
