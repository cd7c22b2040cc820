"""Language identification by prediction by partial matching over bytes.

For every language a variable-order context tree holds how often each byte
followed each context of up to ``ORDER`` bytes.  A byte seen after its longest
context costs ``-log2(count / (total + distinct))`` bits; otherwise the model
pays the escape ``-log2(distinct / (total + distinct))`` and asks the next
shorter context, down to a uniform byte.  The statistics are frozen after
training, so the cost of a byte depends on its context alone, and a text's
code length under each language is the sum over its distinct (context, byte)
grams times their counts.  The language with the shortest code wins.  A text whose
shortest code is still far longer than that of the language's own documents is in
none of the languages.

The trees are learned from a bounded, repeatable sample of labelled documents;
only gram counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import bound_batches, free_name, held_out, id_share, read_table

ORDER = 3                       # bytes of context
DOCS_PER_LANGUAGE = 1500        # expected size of the training sample of one language
MAX_GRAMS = 2_000_000           # most frequent (context, byte) counts kept of each language
LIMIT_DOCS = 20                 # fewest documents that set a language's limit of bits per byte
MARGIN = 2.0                    # the limit over the bits per byte that 99 of 100 documents stay within
FREE_BITS = 256                 # what numbers or names may cost besides, in a text of any length
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
SCORE_SCHEMA = "lang_pred string, score double, fits boolean"


def grams_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (context, byte) grams of a text as 32-bit numbers, and their counts."""
    data = np.frombuffer(b" " * ORDER + text.lower().encode(), np.uint8).astype(np.uint32)
    n = len(data) - ORDER
    grams = np.zeros(n, np.uint32)
    for k in range(ORDER + 1):
        grams = (grams << np.uint32(8)) | data[k:k + n]
    return np.unique(grams, return_counts=True)


@dataclass
class Level:
    """Contexts of one length: known grams with their costs, known contexts with their escapes."""

    grams: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class ContextTrees:
    """The frozen trees of all languages, as sorted arrays with one column per language."""

    languages: list[str]
    levels: list[Level]         # from the longest context to none
    limits: np.ndarray | None = None    # bits per byte up to which a text is in the language

    @classmethod
    def fit(cls, languages: list[str], grams: np.ndarray, lang: np.ndarray, counts: np.ndarray) -> ContextTrees:
        """Trees from counts of full-length grams; shorter contexts are their sums."""
        width = len(languages)
        tables = []
        for order in range(ORDER, -1, -1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            keys, at = np.unique(grams & mask, return_inverse=True)
            seen = np.zeros((len(keys), width))
            np.add.at(seen, (at, lang), counts)
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), width))
            np.add.at(total, of, seen)
            np.add.at(distinct, of, seen > 0)
            tables.append((keys, seen, contexts, of, total + distinct, distinct))
        levels: list[Level] = []
        for keys, seen, contexts, of, mass, distinct in reversed(tables):
            escapes = np.where(distinct > 0, -np.log2(np.maximum(distinct, 1) / np.maximum(mass, 1)), 0.0)
            shorter = cls(languages, levels).costs(keys)
            costs = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / np.maximum(mass, 1)[of]), escapes[of] + shorter)
            levels = [Level(keys, costs.astype(np.float32), contexts, escapes.astype(np.float32)), *levels]
        return cls(languages, levels)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits each gram's last byte takes after its context, one column per language."""
        out = np.zeros((len(grams), len(self.languages)))
        open_ = np.arange(len(grams))
        for depth, level in enumerate(self.levels):
            keys = grams[open_] & np.uint32((1 << 8 * (len(self.levels) - depth)) - 1)
            at = np.minimum(np.searchsorted(level.grams, keys), len(level.grams) - 1)
            known = level.grams[at] == keys
            out[open_[known]] += level.costs[at[known]]
            open_, context = open_[~known], keys[~known] >> np.uint32(8)
            if not len(open_):
                return out
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            out[open_] += np.where((level.contexts[at] == context)[:, None], level.escapes[at], 0.0)
        out[open_] += 8.0
        return out

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language with the shortest code, its share of the posterior, and if the code is short enough for it."""
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        grams, counts = grams_of(text)
        bits = counts @ self.costs(grams)
        best = int(bits.argmin())
        fits = self.limits is None or bits[best] <= self.limits[best] * counts.sum() + FREE_BITS
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), bool(fits)

    def bits_per_byte(self, text: str | None) -> float | None:
        """Length of the shortest code; None for a text without letters."""
        if not text or not LETTER.search(text):
            return None
        grams, counts = grams_of(text)
        return float((counts @ self.costs(grams)).min() / counts.sum())


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) rows, summed within each batch."""
    for batch in batches:
        found: dict[str, list] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if value := text.as_py():
                found.setdefault(lang, []).append(grams_of(value))
        for lang, parts in found.items():
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([c for _, c in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  docs_per_language: int = DOCS_PER_LANGUAGE, max_grams: int = MAX_GRAMS) -> ContextTrees:
    """Learn the trees of every non-null value of ``lang_col``, leaving out the held-out third of ids.

    ``docs_per_language`` bounds the expected sample of each language (whole
    texts, picked by a hash of the id); ``max_grams`` bounds what is kept of
    each language's counts, the most frequent first.  A tenth of the sample is kept from
    the trees and sets the limits of bits per byte.
    """
    known = docs.where(F.col(lang_col).isNotNull() & ~held_out(id_col))
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return ContextTrees([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)]),
                         F.col(lang_col))
    sample = (known.where(id_share(id_col, share))
              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                      (F.crc32(F.concat(F.lit("limit"), F.col(id_col).cast("string"))) % 10 == 0).alias("spare")))
    counts = (sample.where("not spare").select("lang", "text")
              .mapInArrow(count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
              .where(F.col("place") <= max_grams).drop("place").toPandas())
    if counts.empty:
        return ContextTrees([], [])
    languages = sorted(counts["lang"].unique())
    trees = ContextTrees.fit(languages, counts["gram"].to_numpy().astype(np.uint32),
                             np.searchsorted(languages, counts["lang"].to_numpy(dtype=str)), counts["n"].to_numpy())
    return replace(trees, limits=fit_limits(sample.where("spare"), trees))


def fit_limits(docs: DataFrame, trees: ContextTrees) -> np.ndarray | None:
    """Each language's limit from its ``docs``; with too few of them the widest of the others, None without any."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.bits_per_byte(t) for t in texts], dtype="float64")

    rates = docs.select("lang", rate("text").alias("rate")).where("rate is not null and not isnan(rate)")
    found = {r.lang: r.most * MARGIN for r in rates.groupBy("lang").agg(
        F.count("*").alias("n"), F.percentile("rate", F.lit(0.99)).alias("most")).where(F.col("n") >= LIMIT_DOCS).collect()}
    return np.array([found.get(lang, max(found.values())) for lang in trees.languages]) if found else None


def language_of(text: Column, trees: ContextTrees) -> Column:
    """A struct (lang_pred, score, fits) for each text, evaluated once per row."""
    spark = SparkSession.active()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf(SCORE_SCHEMA)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "fits"])

    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``lang_pred``, ``score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when there was nothing to learn from.  Equal texts get equal results.
    """
    return (docs.select(F.col(id_col), held_out(id_col).alias("held_out"),
                        language_of(F.col(text_col), trees).alias("found"))
            .select(id_col, "held_out", "found.lang_pred", "found.score"))


def known_language(docs: DataFrame, trees: ContextTrees, min_score: float = 0.5,
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in a learned language with ``min_score`` or more.

    Texts whose code is too long for the best language are in none and go.
    """
    found = free_name(docs, "found_language")
    return (docs.withColumn(found, language_of(F.col(text_col), trees))
            .where((F.col(found)["lang_pred"] != UNKNOWN) & (F.col(found)["score"] >= min_score) & F.col(found)["fits"])
            .drop(found))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from its own ``lang`` column."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, fit_languages(docs))
