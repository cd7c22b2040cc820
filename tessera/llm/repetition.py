"""Quality rule on repetition: how much of a text sits in passages it says more than once.

Words are hashed once; hashes of longer n-grams roll from one length to the
next (``h[n+1] = h[n] * BASE + word``), so each length costs one multiply-add
over the text and one sort.  Coverage counts characters, not n-grams: a text
that repeats one long paragraph and one that repeats a thousand short phrases
are judged on the same scale.  Lines are covered the same way.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ASCII_SPACE, read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
BASE = np.uint64(0x9E3779B97F4A7C15)

# Largest share of a text's word characters that may lie in n-grams (by length
# in words) found at least twice, and in lines found at least twice.  Every
# occurrence counts, the first included, so a short page whose header returns
# as its footer reaches 0.3 without being junk.
MAX_COVERAGE = {5: 0.45, 6: 0.43, 7: 0.41, 8: 0.39, 9: 0.37, 10: 0.35}
MAX_LINE_COVERAGE = 0.45

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, top_coverage double, line_coverage double")


def covered_words(grams: np.ndarray, length: int, n_words: int) -> np.ndarray | None:
    """Which words lie in an n-gram that occurs at least twice; None when no n-gram does."""
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return None
    starts = np.flatnonzero(np.isin(grams, twice))
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + length, 1)
    return np.cumsum(edges[:-1]) > 0


def measure(text: str | None, max_coverage: dict[int, float], max_line_coverage: float) -> tuple:
    """The counts and verdicts of one text, in the order of ``SCHEMA``."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    chars = int(sizes.sum())

    seen: set[str] = set()
    n_dup_lines = 0
    line_chars: dict[str, list[int]] = {}
    for line in text.split("\n"):
        if line.strip(ASCII_SPACE):
            if line in seen:
                n_dup_lines += 1
                line_chars.setdefault(line, [0])[0] += 1
            seen.add(line)
    repeated = sum((k[0] + 1) * sum(map(len, WORD.findall(line))) for line, k in line_chars.items())
    line_coverage = repeated / chars if chars else 0.0

    n_repeat_words, worst, failed = 0, 0.0, line_coverage > max_line_coverage
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    grams, length = hashes, 1
    for wanted in sorted({*max_coverage, WINDOW}):
        while length < wanted and len(grams) > 1:
            grams = grams[:-1] * BASE + hashes[length:]
            length += 1
        if length < wanted or len(grams) < 2:
            break
        covered = covered_words(grams, length, n)
        if covered is None:
            break  # a longer n-gram can only repeat where a shorter one does
        if wanted == WINDOW:
            n_repeat_words = int(covered.sum())
        if wanted in max_coverage:
            share = float(sizes[covered].sum()) / chars
            worst = max(worst, share)
            failed |= share > max_coverage[wanted]
    base_failed = n < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n
    return (n, chars, sum(map(text.count, SYMBOLS)), n_dup_lines, n_repeat_words,
            base_failed, not base_failed and not failed, worst, line_coverage)


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_coverage: dict[int, float] | None = None,
                     max_line_coverage: float = MAX_LINE_COVERAGE) -> DataFrame:
    """One row per row of ``docs``: its id, the counts below, and whether it is ``kept``.

    * ``n_words``, ``word_chars``: words (runs without ASCII white space) and their characters;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_dup_lines``: lines holding a word that equal an earlier line;
    * ``n_repeat_words``: words inside 8-word windows that occur at least twice;
    * ``base_failed``: under 20 words, or over 30 % of the words repeat in such windows;
    * ``top_coverage``, ``line_coverage``: largest share of characters inside repeated n-grams
      of any measured length, and the share inside repeated lines;
    * ``kept``: neither ``base_failed`` nor over a coverage limit.

    A null or empty text has zero counts and is not kept.  Rows are judged on
    their own, so repeated rows and null ids give equal rows and null ids back.
    The whole text is measured, however long it is; no row leaves its task.
    """
    limits = dict(MAX_COVERAGE if max_coverage is None else max_coverage)

    @F.pandas_udf(SCHEMA)
    def rules(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, limits, max_line_coverage) for t in texts],
                            columns=[part.split()[0] for part in SCHEMA.split(", ")])

    return docs.select(F.col(id_col), rules(F.col(text_col)).alias("rule")).select(id_col, "rule.*")


def judge_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition rules over the ``documents`` table."""
    return repetition_rules(read_table(spark, folder, "documents"))
