"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every coordinate has its own learning
rate, and an L1 penalty keeps all but the telling n-grams at exactly zero, so
the weights of a table with millions of hash slots fit in a small broadcast.
Training reads a bounded, repeatable sample of labelled documents in one task;
scoring touches every document where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import held_out, id_share, read_table

BITS = 22                       # hash slots: 2 ** BITS
MAX_TRAINING_DOCS = 12_000      # expected size of the training sample
EPOCHS = 6
THRESHOLD = 0.7
TOKEN = re.compile(r"\w+")
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def features(text: str | None) -> np.ndarray:
    """Distinct hash slots of a text's words, word pairs, and pairs with one or two words skipped.

    Slot 0 is always on and carries the bias.
    """
    words = TOKEN.findall((text or "").lower())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    shift = np.uint64(64 - BITS)
    parts = [np.zeros(1, np.uint64), (hashes * MIX[0]) >> shift]
    for gap in (1, 2, 3):
        if len(hashes) > gap:
            parts.append(((hashes[:-gap] ^ (hashes[gap:] * MIX[gap])) * MIX[0]) >> shift)
    return np.unique(np.concatenate(parts)).astype(np.int32)


@dataclass
class Ftrl:
    """FTRL-proximal state for binary features."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    z: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS))
    n: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS))

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient * gradient


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, label, text) rows to (id, label, slots)."""
    for batch in batches:
        slots = pa.array([features(t.as_py()).tobytes() for t in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), slots], ["id", "label", "slots"])


def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Non-zero weights learned from the (id, label, slots) rows, in their order."""
    rows = [(np.frombuffer(s.as_py(), np.int32), y.as_py()) for b in batches
            for y, s in zip(b.column(1), b.column(2), strict=True)]
    model = Ftrl()
    for _ in range(EPOCHS):
        for slots, label in rows:
            model.learn(slots, label)
    used = np.flatnonzero(np.abs(model.z) > model.l1)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(model.weights(used))], ["slot", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_docs: int = MAX_TRAINING_DOCS) -> pd.DataFrame:
    """Weights (slot, weight) from the labelled documents outside the held-out third.

    ``max_docs`` bounds the expected sample: whole documents picked by a hash
    of their id.  Null labels and labels without a document are ignored.
    """
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col))
    n = max(known.count(), 1)
    sample = known.where(id_share(id_col, max_docs / n)).select(
        F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = (docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), "id")  # about max_docs short rows
            .select("id", "label", "text").mapInArrow(extract, "id string, label int, slots binary"))
    return (rows.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "slots")
            .mapInArrow(train, "slot int, weight double").toPandas())


def score_toxicity(docs: DataFrame, weights: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without words.  Without any
    labelled document the model is empty and every score is 0.5.  Equal texts
    get equal scores; long texts are scored whole.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((weights["slot"].to_numpy(np.int32), weights["weight"].to_numpy(np.float32)))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << BITS, np.float32)
        table[shared.value[0]] = shared.value[1]
        for texts in parts:
            margin = np.array([table[features(t)].sum(dtype=np.float64) for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return (docs.select(F.col(id_col), held_out(id_col).alias("held_out"), score(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def judge_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels.toxic``."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))
