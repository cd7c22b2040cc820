"""Pieces the document operators share: table reading, the learning split, numbered rows.

Every operator takes a DataFrame plus the names of its id and text columns,
reads only those two, and returns a frame of its own columns, so further
columns of the input (whatever their names) can never clash with results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand texts to Python tasks in batches of about ``size``, unless the session sets its own.

    Spark's usual batches of 64 MB exist several times over on their way into
    a task, which small executors have no room for.
    """
    if spark.conf.get(BATCH_SIZE, None) is None:
        spark.conf.set(BATCH_SIZE, size)


def held_out(id_col: str) -> Column:
    """True for the third of the ids that no model learns from; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(True))


def id_share(id_col: str, share: Column | float) -> Column:
    """A repeatable pseudo-random ``share`` (0 to 1) of the ids."""
    spread = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) / float(1 << 30)
    return spread < share


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
