"""Packing of tokenised documents into sequences of fixed capacity, by best fit in rounds.

Each task tokenises its documents and packs their pieces best-fit, largest
first.  Sequences that come out nearly full are final and never move again.
The others become items themselves: they meet in groups of bounded size, whole
sequences are joined best-fit, and what is still underfull goes on to the next
round with fewer, larger groups' worth of neighbours.  Only the lengths of
underfull sequences travel; the token ids stay in the table written by the
first step until the final places are known.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import LibraryBpe, encoder
from tessera.llm.common import bound_batches, read_table, tokenizer_path
from tessera.session import materialize

CAPACITY = 1024
END_ID = 2
NEARLY_FULL = 0.99              # share of the capacity from which a sequence is final
BUFFER_IDS = 4_000_000          # ids a task packs at a time
PIECES_PER_BATCH = 200          # pieces a task hands back at a time
GROUP_ITEMS = 100_000           # underfull sequences that meet in one task


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of every item, and the fill of every bin; largest items first.

    ``waiting[room]`` lists the bins with that much room, and bit ``room`` of
    ``rooms`` tells whether there are any, so the tightest fit is the lowest
    set bit at or above the item's size.
    """
    bins, offsets, fill = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = at, fill[at]
        fill[at] += size
        if room > size:
            waiting[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins, offsets, fill


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, but for the first."""
    first = n_ids % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n_ids, capacity))]


def pack_in_tasks(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces with their ids and their place in a sequence of the task that read them."""
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids", "bin", "offset", "fill"]
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, next_bin = encoder(LibraryBpe, tokenizer), TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal pieces, held, next_bin
            bins, offsets, fill = best_fit(np.array([p[3] for p in pieces]), capacity)
            filled = np.array(fill)[bins]
            for at in range(0, len(pieces), PIECES_PER_BATCH):
                part = slice(at, at + PIECES_PER_BATCH)
                keys, numbers, starts, lengths, ids = zip(*pieces[part], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, key_type), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(bins[part] + next_bin),
                     pa.array(offsets[part]), pa.array(filled[part])], names)
            pieces, held, next_bin = [], 0, next_bin + len(fill)

        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = bpe.encode(text.as_py()) + end
                for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    pieces.append((key, number, start, length, ids[4 * start:4 * (start + length)]))
                held += len(ids) // 4
                if held >= BUFFER_IDS:
                    yield from flush()
        if pieces:
            yield from flush()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        pack, f"id {kind}, piece int, start long, length long, ids binary, bin long, offset long, fill long")


def join_underfull(places: DataFrame, capacity: int, nearly_full: float) -> DataFrame:
    """Rounds over (leaf, bin, base, fill) rows: where each first-step sequence finally lies.

    A round ends the work when all open sequences met in one group, or when
    meeting saved less than one in a hundred of them.
    """
    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bin", ignore_index=True)
        bins, base, fill = best_fit(rows["fill"].to_numpy(), capacity)
        first = rows["bin"].groupby(bins).min()
        return pd.DataFrame({"bin": rows["bin"], "into": first.loc[bins].to_numpy(), "shift": base,
                             "filled": np.array(fill)[bins]})

    done = None
    turn = 0
    while True:
        is_open = F.col("fill") < int(capacity * nearly_full)
        closed, open_ = places.where(~is_open), places.where(is_open)
        done = closed if done is None else done.unionByName(closed)
        n = open_.select("bin").distinct().count()
        if n < 2:
            return done.unionByName(open_)
        groups = -(-n // GROUP_ITEMS)
        moves = (open_.select("bin", "fill").distinct()
                 .groupBy(F.pmod(F.xxhash64("bin", F.lit(turn)), F.lit(groups)).alias("group"))
                 .applyInPandas(meet, "bin long, into long, shift long, filled long"))
        places = materialize(open_.join(moves, "bin").select(
            "leaf", F.col("into").alias("bin"), (F.col("base") + F.col("shift")).alias("base"), F.col("filled").alias("fill")))
        left = places.select("bin").distinct().count()
        if groups == 1 or left > 0.99 * n:
            return done.unionByName(places)
        turn += 1


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   nearly_full: float = NEARLY_FULL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    Every document ends with ``end_id``; null counts as empty and is that id
    alone.  Only documents longer than ``capacity`` are cut, into full pieces
    after a first one that may be shorter.  Pieces fill their sequence from
    offset 0 without gaps.  ``ids`` is binary (little-endian unsigned 32-bit).
    Repeated rows are packed as often as they occur; no rows give no pieces.
    """
    packed = materialize(pack_in_tasks(docs, tokenizer, capacity, end_id, id_col, text_col))
    is_open = F.col("fill") < int(capacity * nearly_full)
    leaves = materialize(packed.where(is_open).select(
        F.col("bin").alias("leaf"), "bin", F.lit(0).cast("long").alias("base"), "fill").distinct())
    places = join_underfull(leaves, capacity, nearly_full).select(
        F.col("leaf").alias("bin"), F.col("bin").alias("sequence_id"), "base")
    columns = [F.col("id").alias(id_col), "piece", "start", "length", "ids"]
    return (packed.where(~is_open).select(*columns, F.col("bin").alias("sequence_id"), "offset")
            .unionByName(packed.where(is_open).join(places, "bin")
                         .select(*columns, "sequence_id", (F.col("base") + F.col("offset")).alias("offset"))))


def pack_table(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the ``documents`` table; token ids are returned as their checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
