"""Token ids of a corpus as compact binary files that can be read from any position.

Documents are range-partitioned and sorted by id; each task writes one shard.
A shard is a run of chunks of whole documents.  Inside a chunk the ids are cut
into fixed-size blocks, each block is transposed into its four byte planes
(all lowest bytes together, and so on), and every plane is compressed with
zstandard: the upper planes of a vocabulary under 65,536 are all zeros, and
the lower ones compress better apart than interleaved.

Chunks are rows of Parquet files, so Spark's commit protocol keeps each shard
whole when an executor is lost, on any storage Spark can write.  A small index
table gives the position of every chunk in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.bpe import LibraryBpe, encoder
from tessera.llm.common import bound_batches, read_table, tokenizer_path
from tessera.plans.common import work_dir

BLOCK_IDS = 16_384
CHUNK_IDS = 262_144             # a chunk is closed once it holds so many ids
PLANES = 4
END_ID = 2


def to_planes(ids: bytes) -> list[bytes]:
    """The compressed byte planes of each block of little-endian 32-bit ids, block after block."""
    pack = zstandard.ZstdCompressor(level=1).compress
    data = np.frombuffer(ids, np.uint8).reshape(-1, PLANES)
    return [pack(plane.tobytes()) for at in range(0, len(data), BLOCK_IDS) for plane in data[at:at + BLOCK_IDS].T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[at:at + PLANES]], 1)
              for at in range(0, len(planes), PLANES)]
    return b"".join(b.tobytes() for b in blocks)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` in ascending id order into new files under ``path``.

    Every document ends with ``end_id``; a null text counts as empty and has
    that id alone.  Null ids come first, rows that repeat an id follow each
    other ordered by text.  No rows make an empty set of files.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.uint32(end_id).tobytes()
    names = ["shard", "chunk", "n_tokens", "ids", "lengths", "planes"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, shard, chunk = encoder(LibraryBpe, tokenizer), TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        texts: list[bytes] = []

        def close() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays(keys)
            data = b"".join(texts)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()), pa.array([len(data) // PLANES], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                 pa.array([[len(t) // PLANES for t in texts]], pa.list_(pa.int64())),
                 pa.array([to_planes(data)], pa.list_(pa.binary()))], names)

        size = 0
        for batch in batches:
            start = 0
            for row, text in enumerate(batch.column(1)):
                texts.append(bpe.encode(text.as_py()) + end)
                size += len(texts[-1]) // PLANES
                if size >= CHUNK_IDS:
                    keys.append(batch.column(0).slice(start, row + 1 - start))
                    yield close()
                    keys, texts, size, start, chunk = [], [], 0, row + 1, chunk + 1
            keys.append(batch.column(0).slice(start))
        if texts:
            yield close()

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, f"shard int, chunk int, n_tokens long, ids array<{kind}>, lengths array<long>, planes array<binary>")
     .write.option("compression", "none").parquet(f"{path}/chunks"))

    chunks = docs.sparkSession.read.parquet(f"{path}/chunks").select("shard", "chunk", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = (chunks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # one short row per written file
              .select("shard", F.coalesce(F.sum("total").over(before.orderBy("shard")), F.lit(0)).alias("shard_start")))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("shard").orderBy("chunk")), F.lit(0))
    (chunks.withColumn("inside", inside).join(shards, "shard")
     .select("shard", "chunk", (F.col("shard_start") + F.col("inside")).alias("start"), "n_tokens")
     .write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per written document: id, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit numbers.
    """
    chunks = spark.read.parquet(f"{path}/chunks")
    kind = chunks.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, chunk, keys, lengths, planes = (batch.column(i)[row] for i in range(5))
                data = from_planes(planes.as_py())
                ends = np.cumsum([0, *lengths.as_py()])
                n = len(ends) - 1
                texts = [data[PLANES * a:PLANES * b] for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard.as_py(), np.int32)), pa.array(np.full(n, chunk.as_py(), np.int32)),
                     keys.values, pa.array(ends[:-1]), pa.array(texts, pa.binary())],
                    ["shard", "chunk", "id", "inside", "ids"])

    return (chunks.select("shard", "chunk", "ids", "lengths", "planes")
            .mapInArrow(decode, f"shard int, chunk int, id {kind}, inside long, ids binary")
            .join(spark.read.parquet(f"{path}/index"), ["shard", "chunk"])
            .select(F.col("id").alias(id_col), (F.col("start") + F.col("inside")).alias("start"), "ids"))


def store_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and list the documents found in them."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / PLANES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
