"""Masked pseudo-likelihood: how well every word of a document fits between its neighbours.

A small network sees the ``REACH`` words on both sides of a masked position and
predicts the word there; a document's score is the sum of the log-probabilities
of all its words.  Words are counted over the whole corpus.  The ``FREQUENT`` most
frequent ones are predicted as themselves, the others as one of ``CLASSES`` hash
classes, times the word's own share of its class in the corpus.  A prediction has
two steps, the group of words and the word within it, so its cost grows with the
root of their number.  Tasks know the counts of common words and which others occur
once; the counts of the rest stay a Spark table, joined by word hash.

The network learns from every document.  Documents are dealt evenly over tasks,
more of them the larger the corpus, and over ``ROUNDS`` rounds.  In each round
every task goes on from the shared weights with its documents of that round, and
the mean of what the tasks arrive at is shared next.  The weights are about
a megabyte, and scoring happens where the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table

GROUPS = 32                     # the network predicts a word's group, then its place there
MEMBERS = 64
CLASSES = MEMBERS               # hash classes of all other words; they fill the last group
FREQUENT = (GROUPS - 1) * MEMBERS   # words with an output of their own, the most frequent first
NEAR_WORDS = 192                # words that neighbours tell apart; the others are seen as hash classes
OUTSIDE = GROUPS * MEMBERS      # the token of places outside a text
COMMON = 2_000_000              # tasks know the counts of words with more than one in so many places
REPEAT_BITS = 1 << 26           # size of the table that tells words seen once from others
REACH = 3                       # words seen on either side
HIDDEN = 32
ROUNDS = 4                      # times the tasks' weights are brought together
TASK_WORDS = 2_000_000          # expected words that one task learns from in all rounds
BLOCK = 500_000                 # words a task mixes before it learns from them
BATCH = 4096
SCORED = 50_000                 # words of short texts that are scored together
RATE = 0.1
UNIT = 2.0 ** -32               # sums over tasks are in whole units, so that their order is free
GRAIN = 2.0 ** 16               # scoring uses weights and hidden values in such parts: their products sum exactly
OFFSETS = [*range(-REACH, 0), *range(1, REACH + 1)]
# How a neighbour is seen, by its token.
SEEN = np.arange(OUTSIDE + 1)
SEEN = np.where(SEEN < NEAR_WORDS, SEEN, NEAR_WORDS + SEEN % CLASSES).astype(np.int16)
SEEN[OUTSIDE] = NEAR_WORDS + CLASSES


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").lower().encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


@dataclass
class Vocabulary:
    """Word counts of a corpus; word hashes are in ascending order."""

    frequent: np.ndarray        # words with an output of their own
    ranks: np.ndarray           # their tokens
    log_totals: np.ndarray      # log of each class's occurrences, and one for a word the corpus lacks
    n_words: int
    common: np.ndarray
    log_counts: np.ndarray      # of the common words
    repeated: np.ndarray        # bit table of all other words seen more than once
    counts: DataFrame | None    # (word, n) of all words, persisted; not sent to tasks

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counts": None}

    def tokens_of(self, hashes: np.ndarray) -> np.ndarray:
        other = FREQUENT + (hashes.view(np.uint64) % np.uint64(CLASSES)).astype(np.int64)
        if not len(self.frequent):
            return other
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.ranks[at], other)

    def tokens(self, text: str | None) -> np.ndarray:
        return self.tokens_of(word_hashes(text))

    def class_shares(self, hashes: np.ndarray, tokens: np.ndarray) -> tuple[float, np.ndarray]:
        """Summed logs of the words' shares of their classes, and the words taken as seen once that may have more."""
        in_class = tokens >= FREQUENT
        hashes, total = hashes[in_class], -self.log_totals[tokens[in_class] - FREQUENT].sum()
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
            known = self.common[at] == hashes
            total, hashes = total + self.log_counts[at[known]].sum(), hashes[~known]
        spot = hashes & (REPEAT_BITS - 1)
        return total, hashes[(self.repeated[spot >> 6] >> (spot & 63)) & 1 == 1]


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How the neighbours of every word of some texts are seen, and the words' own tokens."""
    gap = np.full(REACH, OUTSIDE, np.int16)
    flat = np.concatenate([gap, *(part for text in texts for part in (text.astype(np.int16), gap))])
    at, seen = np.flatnonzero(flat != OUTSIDE), SEEN[flat]
    return np.stack([seen[at + o] for o in OFFSETS]), flat[at]


def within_groups(hidden: np.ndarray, leaf: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A column per row of ``hidden`` with the logits of its group's members; rows are in the order of groups."""
    logits = np.empty((leaf.shape[2], len(hidden)), hidden.dtype)
    for g in np.flatnonzero(np.diff(ends)):
        np.matmul(leaf[g].T, hidden[ends[g]:ends[g + 1]].T, out=logits[:, ends[g]:ends[g + 1]])
    return logits


def log_softmax(logits: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-probability of one row per column."""
    logits -= logits.max(0)
    shares = np.exp(logits)
    # numpy sums a single column in another order
    total = shares.sum(0) if len(own) > 1 else np.add.accumulate(shares, 0)[-1]
    return logits[own, np.arange(len(own))] - np.log(total)


def softmax_slopes(logits: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Slope of the mean loss by each logit, in place."""
    logits -= logits.max(0)
    np.exp(logits, out=logits)
    logits *= 1 / (logits.sum(0) * len(own))
    logits[own, np.arange(len(own))] -= 1 / len(own)
    return logits


class WindowNetwork:
    """Tables of hidden inputs per neighbour position, a tanh layer, and a softmax over groups, then one within the group.

    The last hidden value is always 1, so its weights are the outputs' own tendencies.
    """

    def __init__(self, weights: list[np.ndarray] | None = None, squares: list[np.ndarray] | None = None) -> None:
        dice = np.random.default_rng(11)
        shapes = (len(OFFSETS), SEEN.max() + 1, HIDDEN), (HIDDEN, GROUPS), (GROUPS, HIDDEN, MEMBERS)
        self.weights = weights or [dice.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
        self.squares = squares or [np.full_like(w, 1e-6) for w in self.weights]

    def hidden(self, near: np.ndarray) -> np.ndarray:
        out = self.weights[0][0].take(near[0], 0)
        for table, row in zip(self.weights[0][1:], near[1:], strict=True):
            out += table.take(row, 0)
        np.tanh(out, out=out)
        out[:, -1] = 1
        return out

    def log_probs(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-probability of every token of some texts given its neighbours, whatever the other texts are."""
        near, target = windows(texts)
        top, leaf = (np.rint(w * GRAIN) / GRAIN for w in map(np.float64, self.weights[1:]))
        out = np.zeros(len(target))
        for at in range(0, len(target), BATCH):
            pick = at + np.argsort(target[at:at + BATCH], kind="stable")
            group, member = np.divmod(target[pick], MEMBERS)
            hidden = np.rint(self.hidden(near[:, pick]).astype(np.float64) * GRAIN) / GRAIN
            inner = within_groups(hidden, leaf, np.searchsorted(group, np.arange(GROUPS + 1)))
            out[pick] = log_softmax((top.T @ hidden.T).astype(np.float32), group)
            out[pick] += log_softmax(inner.astype(np.float32), member)
        return out

    def learn(self, near: np.ndarray, target: np.ndarray) -> None:
        """One AdaGrad step on a batch whose targets are in ascending order."""
        table, top, leaf = self.weights
        group, member = np.divmod(target, MEMBERS)
        ends = np.searchsorted(group, np.arange(GROUPS + 1))
        hidden = self.hidden(near)
        outer = softmax_slopes(top.T @ hidden.T, group)
        inner = softmax_slopes(within_groups(hidden, leaf, ends), member)
        back, leaf_slope = outer.T @ top.T, np.zeros_like(leaf)
        for g in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[g], ends[g + 1])
            leaf_slope[g] = (inner[:, rows] @ hidden[rows]).T
            back[rows] += inner[:, rows].T @ leaf[g].T
        back *= 1 - hidden * hidden
        table_slope = np.zeros_like(table)
        for slope, row in zip(table_slope, near, strict=True):
            order = np.argsort(row, kind="stable")
            seen = row[order]
            first = np.flatnonzero(np.diff(seen, prepend=-1))
            slope[seen[first]] = np.add.reduceat(back.take(order, 0), first)
        for weight, square, slope in zip(self.weights, self.squares, (table_slope, (outer @ hidden).T, leaf_slope), strict=True):
            square += slope * slope
            weight -= RATE * slope / np.sqrt(square)

    def study(self, texts: list[np.ndarray]) -> None:
        """Learn once from every token of some texts, in mixed order."""
        near, target = windows(texts)
        order = np.random.default_rng(5).permutation(len(target))
        for at in range(0, len(order), BATCH):
            pick = order[at:at + BATCH]
            pick = pick[np.argsort(target[pick], kind="stable")]
            self.learn(near[:, pick], target[pick])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) rows, summed within each batch."""
    for batch in batches:
        parts = [word_hashes(t.as_py()) for t in batch.column(0)]
        words, n = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], ["word", "n"])


def to_arrays(rows: DataFrame, order: str | None = None) -> list[np.ndarray]:
    """The columns of ``rows`` on the driver, in order of one of them; no Python object per row is made."""
    table = rows.toArrow()
    return [column.to_numpy() for column in (table.sort_by(order) if order else table).columns]


def fit_vocabulary(docs: DataFrame, text_col: str = "text", common: int = COMMON) -> Vocabulary:
    """Counts over every word of ``docs``; only words with more than one in ``common`` places reach the driver."""
    counts = (docs.select(text_col).mapInArrow(count_words, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).persist(StorageLevel.DISK_ONLY))
    top, top_n = to_arrays(counts.orderBy(F.desc("n"), "word").limit(FREQUENT))
    ranks = np.argsort(top)
    frequent = top[ranks]
    unsigned = F.pmod(F.col("word"), F.lit(CLASSES))  # 2 ** 64 is a multiple of CLASSES
    sizes = {r[0]: r[1] for r in counts.groupBy(unsigned).agg(F.sum("n")).collect()}
    n_words = sum(sizes.values())
    words, n = to_arrays(counts.where(F.col("n") > n_words / common), "word")
    own = np.bincount((top.view(np.uint64) % np.uint64(CLASSES)).astype(np.int64), top_n, CLASSES)
    totals = np.array([sizes.get(i, 0) for i in range(CLASSES)]) - own + 1
    # Words seen once need no look-up when scoring: the table has no bit for them, or another word's.
    at = F.col("word").bitwiseAND(REPEAT_BITS - 1)
    bit = F.expr(f"shiftleft(1L, cast(word & {REPEAT_BITS - 1} & 63 as int))")
    places, bits = to_arrays(counts.where((F.col("n") > 1) & (F.col("n") <= n_words / common))
                             .groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")))
    repeated = np.zeros(REPEAT_BITS // 64, np.int64)
    repeated[places] = bits
    return Vocabulary(frequent, ranks, np.log(totals), n_words, words, np.log(n), repeated, counts)


def fit_network(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                task_words: int = TASK_WORDS) -> WindowNetwork:
    """Train on every word of ``docs``, in tasks of about ``task_words`` words each."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [vocabulary.tokens(t.as_py()).astype(np.int16).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.binary())], ["tokens"])

    mixed = F.xxhash64("tokens")
    texts = (docs.select(text_col).mapInArrow(tokenize, "tokens binary").where(F.length("tokens") > 0)
             .repartition(-(-vocabulary.n_words // task_words) or 1).sortWithinPartitions(mixed, "tokens")
             .withColumn("turn", F.pmod(mixed, F.lit(ROUNDS))).persist(StorageLevel.DISK_ONLY))
    network = WindowNetwork()
    for turn in range(ROUNDS):
        network = train_round(texts.where(F.col("turn") == turn).select("tokens"), network)
    texts.unpersist()
    return network


def train_round(texts: DataFrame, network: WindowNetwork) -> WindowNetwork:
    """The mean of the networks that the tasks of ``texts`` make of ``network``, each from all its rows."""
    shared = texts.sparkSession.sparkContext.broadcast((network.weights, network.squares))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WindowNetwork(*([a.copy() for a in arrays] for arrays in shared.value))
        waiting, size, seen = [], 0, False
        for batch in batches:
            for text in batch.column(0):
                waiting.append(np.frombuffer(text.as_py(), np.int16))
                size, seen = size + len(waiting[-1]), True
                if size >= BLOCK:
                    own.study(waiting)
                    waiting, size = [], 0
        if waiting:
            own.study(waiting)
        if seen:
            values = np.concatenate([a.ravel() for a in own.weights + own.squares]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)),
                                              pa.array(np.rint(values / UNIT).astype(np.int64))], ["place", "units"])

    _, means = to_arrays(texts.mapInArrow(train, "place int, units long").groupBy("place")
                         .agg((F.sum("units") / F.count("*")).alias("mean")), "place")
    shared.unpersist()
    if not len(means):
        return network
    arrays = network.weights + network.squares
    parts = np.split((means * UNIT).astype(np.float32), np.cumsum([a.size for a in arrays])[:-1])
    arrays = [part.reshape(a.shape) for part, a in zip(parts, arrays, strict=True)]
    return WindowNetwork(arrays[:len(network.weights)], arrays[len(network.weights):])


def score_fluency(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``log_likelihood``, ``mean_log_prob`` (natural logs).

    Every word of the whole text counts.  A text without words, null included,
    has a sum of 0 and a null mean.  Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.weights))

    @F.pandas_udf("n_words long, log_likelihood double, rare array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        words, net = shared.value[0], WindowNetwork(shared.value[1])
        rows, waiting = [], []

        def flush() -> None:
            ends = np.cumsum([0, *map(len, waiting)])
            logs = net.log_probs(waiting)
            for row, start, end in zip(rows[-len(waiting):], ends, ends[1:], strict=False):
                row[1] += float(logs[start:end].sum())
            waiting.clear()

        for text in texts:
            hashes = word_hashes(text)
            tokens = words.tokens_of(hashes)
            rows.append([len(tokens), *words.class_shares(hashes, tokens)])
            waiting.append(tokens)
            if sum(map(len, waiting)) >= SCORED:
                flush()
        if waiting:
            flush()
        return pd.DataFrame(rows, columns=["n_words", "log_likelihood", "rare"])

    # Each text becomes one row with its id and sums, at place 0, and one for each word still to be looked up.
    first = F.col("at") == 0
    places = (docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                          score.asNondeterministic()(F.col(text_col)).alias("found"))
              .select("id", "row", "found", F.posexplode(F.concat(F.array("row"), "found.rare")).alias("at", "word"))
              .select("row", "word", first.alias("first"), F.when(first, F.col("id")).alias("id"),
                      F.when(first, F.col("found.n_words")).alias("n_words"),
                      F.when(first, F.col("found.log_likelihood")).alias("log_likelihood")))
    units = F.when(~F.col("first"), F.round(F.log("n") / UNIT).cast("long"))
    return (places.join(vocabulary.counts, "word", "left").groupBy("row")
            .agg(F.first("id", ignorenulls=True).alias(id_col), F.max("n_words").alias("n_words"),
                 (F.max("log_likelihood") + F.coalesce(F.sum(units), F.lit(0)) * UNIT).alias("log_likelihood"))
            .select(id_col, "n_words", "log_likelihood",
                    F.expr("log_likelihood / nullif(n_words, 0)").alias("mean_log_prob")))


def judge_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of the ``documents`` table under a model of its own words."""
    docs = read_table(spark, folder, "documents")
    vocabulary = fit_vocabulary(docs)
    return score_fluency(docs, vocabulary, fit_network(docs, vocabulary))
