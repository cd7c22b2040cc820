"""Session settings and lineage cuts.

Jobs that iterate (nearest-neighbour rounds, hierarchy levels) or that rank
rows globally cut lineage by writing a checkpoint under the folder the
cluster names in ``spark.checkpoint.dir``.  A checkpoint survives the loss
of executors, unlike a local checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC time."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return a frame reading it back.

    Used where a plan is read twice and must give the same rows both times
    (ranks, sampled boundaries) or where a loop would grow the lineage.  The
    plan runs once (an RDD checkpoint would run it a second time to write
    it), the result is columnar, and the frame read back carries its true
    size for the next join's broadcast decision.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tessera-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
