"""Near duplicates by SimHash: pigeonhole blocks, verified bit distances, connected groups.

A fingerprint is cut into ``max_bits + 3`` blocks.  Two fingerprints at most
``max_bits`` apart differ in at most that many blocks, so at least three blocks
agree: every choice of three blocks is a join key, and close pairs share one.

Work is per distinct fingerprint, so exact copies cost nothing.  Inside a key
the fingerprints are not paired off.  A search from one fingerprint takes all
within reach out of those still unseen, and goes on from the ones it took; it
returns one link per fingerprint, which connects whatever all pairs would
connect.  A key that very many fingerprints share is cut into tiles, and each
pair of tiles is searched as a task's work of bounded size.

All tables here grow with the corpus and are joined round after round, so no
join may broadcast one: each would pass through the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bound_batches, free_name, read_table
from tessera.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TILE = 4096                     # fingerprints of one key that are searched together, per tile
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(stops), HASHES_AT_ONCE):
        part = stops[at:at + HASHES_AT_ONCE]
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[at:], part, strict=False)), np.uint64, len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(stops), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: Column, shingle_words: int) -> Column:
    bound_batches(SparkSession.active())

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def block_keys(bits: Column, max_bits: int) -> Column:
    """One key per choice of three blocks: the choice's number and the bits of its blocks."""
    n = max_bits + 3
    edges = [64 * i // n for i in range(n + 1)]
    masks = []
    for chosen in combinations(range(n), 3):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return F.array(*[F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])


def join_by_key(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """A join that meets in tasks only, however small Spark takes a side to be."""
    return left.join(right.hint("merge"), on, how)


def reach(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Connected sets among ``prints``: the start of each search and the others it reached."""
    unseen = prints
    while len(unseen) > 1:
        start, unseen = unseen[0], unseen[1:]
        found, queue = [], [start]
        while queue and len(unseen):
            near = np.bitwise_count(unseen ^ queue.pop()) <= max_bits
            if near.any():
                found.append(unseen[near])
                queue.extend(found[-1])
                unseen = unseen[~near]
        if found:
            yield start, np.concatenate(found)


def search_groups(max_bits: int):
    """A task function from rows sorted by group to (a, b) links inside each group."""
    def links(rows: np.ndarray) -> pa.RecordBatch:
        groups, prints = rows[:, :4], np.ascontiguousarray(rows[:, 4]).view(np.uint64)
        cuts = np.flatnonzero(np.any(groups[1:] != groups[:-1], axis=1)) + 1
        starts, stops = np.r_[0, cuts], np.r_[cuts, len(prints)]
        two = stops - starts == 2
        left, right = prints[starts[two]], prints[starts[two] + 1]
        near = np.bitwise_count(left ^ right) <= max_bits
        a, b = [left[near]], [right[near]]
        for at, end in zip(starts[stops - starts > 2], stops[stops - starts > 2], strict=True):
            for start, others in reach(prints[at:end], max_bits):
                a.append(np.full(len(others), start))
                b.append(others)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 5), np.int64)
        for batch in batches:
            rows = np.vstack([rest, np.column_stack([c.to_numpy() for c in batch.columns]).astype(np.int64)])
            if not len(rows):
                continue
            last = int(np.argmax(np.all(rows[:, :4] == rows[-1, :4], axis=1)))  # the last group may go on
            rest = rows[last:]
            if last:
                yield links(rows[:last])
        if len(rest):
            yield links(rest)

    return run


def close_links(prints: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all ``print`` values at most ``max_bits`` apart, directly or in steps."""
    keyed = prints.select("print", F.explode(block_keys(F.col("print"), max_bits)).alias("key")).select("print", "key.*")
    shared = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    mine = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    members = (join_by_key(keyed, shared, ["choice", "bits"]).withColumn("tiles", tiles).withColumn("mine", mine)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
               .select("choice", "bits", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                       "print"))
    groups = ["choice", "bits", "low", "high"]
    return (members.repartition(*groups).sortWithinPartitions(*groups, "print")
            .mapInArrow(search_groups(max_bits), "a long, b long").distinct())


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b); the root is its set's smallest node.

    Every round hangs each node's larger neighbours on its smallest one, then
    its smaller neighbours and itself too, until all links point at a root.
    The number of rounds grows with the logarithm of the longest chain.
    """
    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        joined = join_by_key(both, lowest, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
                lowest.select("a", F.col("root").alias("b")))
        return moved.where("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, state(pairs)
    while now != before:
        pairs = materialize(hang(hang(pairs, larger=True), larger=False))
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """id, print, and ``first`` (no_id, id, print): the row that stands for the group."""
    rows = materialize(docs.select(F.col(id_col).alias("id"), fingerprint_of(F.col(text_col), shingle_words).alias("print")))
    prints = materialize(rows.groupBy("print").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "print")).alias("first")))
    roots = materialize(connect(close_links(prints.select("print"), max_bits)))
    sets = (join_by_key(prints, roots, F.col("print") == F.col("node"), "left")
            .select("print", "first", F.coalesce("root", "print").alias("root")))
    firsts = sets.groupBy("root").agg(F.min("first").alias("first"))
    return join_by_key(rows, join_by_key(sets.select("print", "root"), firsts, "root").select("print", "first"), "print")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (hex), ``component_id`` (smallest id reachable).

    Texts link when their fingerprints differ in at most ``max_bits`` bits.
    ASCII capitals count as small letters.  A text without words, null
    included, has fingerprint zero and links like any other.  Null ids take
    part but never name a group that has another id.  No rows give no rows.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of near duplicates."""
    key = free_name(docs, "row_key")
    firsts = _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        F.concat_ws(":", F.col("first.id").cast("string"), F.col("first.print").cast("string")).alias(key)).distinct()
    own = F.concat_ws(":", F.col(id_col).cast("string"), fingerprint_of(F.col(text_col), shingle_words).cast("string"))
    return join_by_key(docs.withColumn(key, own), firsts, key, "left_semi").dropDuplicates([key]).drop(key)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates over the ``documents`` table."""
    return near_groups(read_table(spark, folder, "documents"))
