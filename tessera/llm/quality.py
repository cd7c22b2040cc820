"""Document quality from surface statistics: random Fourier features, ridge regression, isotonic scores.

A text becomes a dozen statistics (length, letters, symbols, repeats, lines).
Random Fourier features turn them into inputs on which a linear model
approximates a Gaussian-kernel one.  Each task sums its share of the normal
equations, Spark adds the shares cell by cell, and the driver solves one small
system.  Isotonic regression over binned outputs turns scores into
probabilities.  All labelled documents outside the held-out third take part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bound_batches, free_name, held_out, read_table
from tessera.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[^\w\s.,;:'\"()?-]")
LETTER, UPPER, DIGIT = re.compile(r"[^\W\d_]"), re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"\d")
N_STATS = 12
N_FEATURES = 256
BANDWIDTH = 3.0
RIDGE = 1.0
BINS = 400
THRESHOLD = 0.5


def statistics(text: str | None) -> list[float]:
    """``N_STATS`` numbers that describe a text; all zero without words."""
    words = WORD.findall(text or "")
    n = len(words)
    if not n:
        return [0.0] * N_STATS
    sizes = np.fromiter(map(len, words), np.int64, n)
    chars = int(sizes.sum())
    letters = len(LETTER.findall(text))
    lines = [x for x in text.split("\n") if x.strip()]
    return [np.log1p(n), np.log(sizes.mean()), np.log1p(sizes.std()), letters / chars,
            len(UPPER.findall(text)) / max(letters, 1), len(DIGIT.findall(text)) / chars,
            np.log1p(20 * len(SYMBOL.findall(text)) / n),
            sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
            max(Counter(words).values()) / n, float((sizes <= 3).mean()),
            (text.count(".") + text.count("?")) / n, 1 - len(set(lines)) / max(len(lines), 1)]


@dataclass
class QualityModel:
    """Scaling, random projection, ridge weights, and the calibrated steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    edges: np.ndarray | None = None
    levels: np.ndarray | None = None

    def expand(self, stats: np.ndarray) -> np.ndarray:
        """Statistics to random Fourier features, a constant and the scaled statistics themselves."""
        x = np.clip((stats - self.mean) / self.scale, -6, 6)
        dice = np.random.default_rng(7)
        turn = dice.normal(size=(N_STATS, N_FEATURES)) / BANDWIDTH
        waves = np.cos(x @ turn + dice.uniform(0, 2 * np.pi, N_FEATURES)) * np.sqrt(2 / N_FEATURES)
        return np.hstack([waves, np.ones((len(x), 1)), x])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.expand(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of good quality; 0.5 for an untrained model."""
        if self.levels is None:
            return np.full(len(stats), 0.5)
        return np.interp(self.raw(stats), self.edges, self.levels)


def stack(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), N_STATS)


def isotonic(mean: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing step values closest to ``mean`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for m, w in zip(mean, weight, strict=True):
        blocks.append([m, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (m1, w1, n1), (m2, w2, n2) = blocks[-2:]
            blocks[-2:] = [[(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, n1 + n2]]
    return np.concatenate([np.full(int(n), m) for m, _, n in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Fit on every labelled document outside the held-out third; null labels are ignored."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    known = (labels.where(F.col(label_col).isNotNull() & ~held_out(id_col))
             .select(F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("double").alias("label")))
    rows = materialize(docs.where(~held_out(id_col))
                       .select(F.col(id_col).cast("string").alias("id"), describe(F.col(text_col)).alias("stats"))
                       .join(known, "id").select("label", "stats"))
    moments = rows.select(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATS)]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(N_STATS), np.ones(N_STATS))
    model = QualityModel(np.array(moments[:N_STATS]), np.maximum(moments[N_STATS:], 1e-3))
    width = N_FEATURES + 1 + N_STATS

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            x = model.expand(stack(batch.column(1)))
            total += x.T @ np.column_stack([x, batch.column(0).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (rows.mapInArrow(normal_equations, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    system = cells["value"].to_numpy().reshape(width, width + 1)
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * np.eye(width), system[:, -1])

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(stack(batch.column(1)))), batch.column(0)], ["raw", "label"])

    steps = (rows.mapInArrow(outputs, "raw double, label double")
             .groupBy(F.floor(F.col("raw") * BINS / 2).alias("bin"))
             .agg(F.avg("raw").alias("raw"), F.avg("label").alias("label"), F.count(F.lit(1)).alias("n"))
             .toPandas().sort_values("bin"))
    model.edges = steps["raw"].to_numpy()
    model.levels = np.clip(isotonic(steps["label"].to_numpy(), steps["n"].to_numpy(float)), 0, 1)
    return model


def quality_of(text: Column, model: QualityModel) -> Column:
    """The quality score of each text, evaluated once per row."""
    spark = SparkSession.active()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.array([statistics(t) for t in texts]).reshape(-1, N_STATS)))

    return score.asNondeterministic()(text)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without words; an untrained
    model scores everything 0.5.  Equal texts get equal scores.
    """
    return (docs.select(F.col(id_col), held_out(id_col).alias("held_out"),
                        quality_of(F.col(text_col), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def good_documents(docs: DataFrame, model: QualityModel, text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``threshold`` or more."""
    score = free_name(docs, "quality_score")
    return docs.withColumn(score, quality_of(F.col(text_col), model)).where(F.col(score) >= threshold).drop(score)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the ``documents`` table, learned from ``labels.quality``."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
