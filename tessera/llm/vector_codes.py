"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds over all vectors.  A round does not
compare every vector with every entry: tasks keep their vectors in cover trees,
one per part and block.  A node knows how far its farthest vector lies from its
centre, so when one entry is nearer to the centre than any other by more than
twice that reach, the whole node belongs to it (triangle inequality) and its
sum is the difference of two cumulative sums.  Only nodes that could fall to
several entries are opened, in the end down to single vectors, which are
compared exactly.

All arithmetic is on integers (components times 1,024, rounded down), so the
codebooks do not depend on how the vectors were spread over tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.session import materialize

SCALE = 1024
LARGEST = 1 << 23               # of a scaled component; sums of squares then stay exact in doubles
PARTS, ENTRIES, ROUNDS = 4, 256, 4
BLOCK = 1024                    # vectors of one tree
SALTS = 32


@dataclass
class CoverTree:
    """Nodes over ``points[order]``: node i holds the positions ``low[i]`` to ``high[i]``, its centre first.

    A node's children are numbered ``child[i]`` to ``child_end[i]``.  Their
    centres are more than half the node's reach apart, and every point lies
    within that distance of its child's centre.
    """

    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    reach: np.ndarray
    child: np.ndarray
    child_end: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact for whole numbers up to ``LARGEST``."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def build_tree(points: np.ndarray) -> CoverTree:
    """Cover tree of the rows of ``points``, by splitting nodes until all points of a node are equal."""
    apart = np.sqrt(squared_distances(points, points))
    order = np.arange(len(points))
    low, high, reach, child, child_end = [0], [len(points)], [float(apart[0].max())], [], []
    node = 0
    while node < len(low):
        child.append(len(low))
        at, left, half = low[node], order[low[node]:high[node]].copy(), reach[node] / 2
        while half and len(left):
            away = apart[left[0], left]
            near = away <= half
            inside = left[near]
            order[at:at + len(inside)] = inside
            low.append(at)
            at += len(inside)
            high.append(at)
            reach.append(float(away[near].max()))
            left = left[~near]
        child_end.append(len(low))
        node += 1
    return CoverTree(order, *map(np.array, (low, high, reach, child, child_end)))


def nearest_entries(points: np.ndarray, tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(low, high, entry) of nodes that together hold every point once; ties go to the lower entry."""
    found = []
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        away = squared_distances(points[tree.order[tree.low[nodes]]], entries)
        best = away.argmin(1)
        reach = tree.reach[nodes]
        limit = np.sqrt(away[np.arange(len(nodes)), best]) + 2 * reach + 1e-6
        whole = (reach == 0) | ((np.sqrt(away) <= limit[:, None]).sum(1) == 1)
        found.append((tree.low[nodes[whole]], tree.high[nodes[whole]], best[whole]))
        open_ = nodes[~whole]
        n = tree.child_end[open_] - tree.child[open_]
        nodes = np.repeat(tree.child[open_] - np.cumsum(n) + n, n) + np.arange(n.sum())
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _grow(vectors: DataFrame, dims: int, parts: int) -> DataFrame:
    """Blocks of (id, label, vector) rows as trees: ids, labels, and the scaled vectors with a tree per part."""
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                ids, labels, raw = batch.slice(start, BLOCK).columns
                scaled = np.floor(raw.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(-1, dims)
                if np.abs(scaled).max() > LARGEST:
                    raise ValueError(f"vector components beyond {LARGEST // SCALE} cannot be compared exactly")
                trees = [build_tree(part) for part in np.split(scaled, parts, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(ids)], ids), pa.ListArray.from_arrays([0, len(ids)], labels),
                     pa.array([pickle.dumps((scaled.astype(np.int32), trees))], pa.binary())], ["ids", "labels", "trees"])

    return vectors.select("id", "label", "vector").mapInArrow(
        grow, f"ids array<{id_type}>, labels array<{label_type}>, trees binary")


def _parts_of(packed: bytes, parts: int) -> Iterator[tuple[np.ndarray, CoverTree]]:
    scaled, trees = pickle.loads(packed)
    return zip(np.split(scaled.astype(np.float64), parts, axis=1), trees, strict=True)


def _sums(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """Per part and entry: how many vectors have it as their nearest, and their componentwise sums."""
    parts, k, width = books.shape
    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, k, width + 1), np.int64)
        for batch in batches:
            for packed in batch.column(0):
                for part, (points, tree) in enumerate(_parts_of(packed.as_py(), parts)):
                    low, high, entry = nearest_entries(points, tree, books[part])
                    running = np.zeros((len(points) + 1, width + 1), np.int64)
                    running[1:, 0] = np.arange(1, len(points) + 1)
                    np.cumsum(points[tree.order].astype(np.int64), axis=0, out=running[1:, 1:])
                    np.add.at(total[part], entry, running[high] - running[low])
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, *total[part, entry].T)], names)

    return (blocks.select("trees").mapInArrow(add, ", ".join(f"{n} long" for n in names))
            .groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]]))


def learn_codebooks(blocks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """``books`` after ``rounds`` of Lloyd; the driver sees one row of sums per entry."""
    for _ in range(rounds):
        books = books.copy()
        for part, entry, n, *sums in _sums(blocks, books).collect():
            books[part, entry] = [s // n for s in sums]
    return books


def _codes(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """id, label, ``code`` and ``error`` of every vector."""
    kinds = {f.name: f.dataType.elementType.simpleString() for f in blocks.schema if f.name != "trees"}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = (batch.column(c).slice(row, 1).flatten() for c in (0, 1))
                codes, error = np.zeros((len(ids), len(books)), np.uint8), np.zeros(len(ids))
                for part, (points, tree) in enumerate(_parts_of(batch.column(2)[row].as_py(), len(books))):
                    low, high, entry = nearest_entries(points, tree, books[part])
                    turn = np.argsort(low)
                    codes[tree.order, part] = np.repeat(entry[turn], (high - low)[turn])
                    error += ((points - books[part][codes[:, part]]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in codes]),
                                                  pa.array(error.astype(np.int64))], ["id", "label", "code", "error"])

    return blocks.select("ids", "labels", "trees").mapInArrow(
        encode, f"id {kinds['ids']}, label {kinds['labels']}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per usable vector: id, ``code``, ``error``, ``label_error``, ``codebooks_sha256``.

    ``code`` has two hex digits per part, the number of its codebook entry;
    ``error`` is the squared distance to the coded vector, ``label_error`` its
    sum over all vectors of an equal label (nulls count as one label), both in
    scaled units.  ``codebooks_sha256`` digests the learned entries.

    Vectors that are null, hold a null or non-finite component, or differ in
    length from most are left out.  The codebooks start from the ``entries``
    (256 at most) smallest ids, nulls last, repeated ids by vector; with fewer
    vectors there are fewer entries, with none the result is empty.  Repeated
    rows count as often as they occur.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
            .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & usable))
    dims = kept.agg(F.mode(F.size("vector"), True)).first()[0] or parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components do not split into {parts} equal parts")
    kept = kept.where(F.size("vector") == dims)
    first = [r.vector for r in kept.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    books = np.floor(np.array(first, np.float64).reshape(-1, parts, dims // parts) * SCALE).transpose(1, 0, 2)

    blocks = materialize(_grow(kept, dims, parts))
    if first:
        books = learn_codebooks(blocks, books, rounds)
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()
    coded = materialize(_codes(blocks, books))

    # A label may hold a large share of all rows, so its total is met under several salts.
    salt = F.pmod(F.xxhash64("code", "id"), F.lit(SALTS))
    totals = (coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return (coded.withColumn("own", salt).join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("own") == F.col("salt")))
            .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def compress_table(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
