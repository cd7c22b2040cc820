"""Token counts of documents, most of them read off the vocabulary without any merging.

The merge rules turn many vocabulary strings back into their own single token.
Which ones is proved once, before the work is handed out, by encoding each of
them.  A pre-token that equals such a string then counts as one without being
merged; only the others go through the merge rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import OTHER_SPACE, SPACED, Memory
from tessera.llm.common import bound_batches, read_table, tokenizer_path

TOKEN_LIMIT = 512


def lone_tokens(path: str) -> frozenset[str]:
    """The pre-tokens that the file's merge rules encode as exactly one token."""
    tokenizer = Tokenizer.from_file(path)
    suffix = tokenizer.model.end_of_word_suffix or ""
    names = (name.removesuffix(suffix) for name in tokenizer.get_vocab(with_added_tokens=False) if name.endswith(suffix))
    return frozenset(name for name in names if name and len(tokenizer.model.tokenize(name)) == 1)


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library would encode them."""

    def __init__(self, path: str, lone: frozenset[str]) -> None:
        tokenizer = Tokenizer.from_file(path)
        self.lone, self.model = lone, tokenizer.model
        self.normalizer, self.split = tokenizer.normalizer, tokenizer.pre_tokenizer.pre_tokenize_str
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.words = Memory(self.count_pieces)

    def count_pieces(self, text: str) -> int:
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return sum(piece in self.lone or len(self.model.tokenize(piece)) for piece, _ in self.split(text))

    def count(self, text: str | None) -> int:
        """Tokens of a text; null counts as empty, the string of an added token as one."""
        total = 0
        for k, part in enumerate(self.added.split(text or "")):
            total += k > 0
            # a rule that looks beyond a word stops at ASCII white space, but not at other kinds
            total += self.count_pieces(part) if OTHER_SPACE.search(part) else sum(map(self.words.__getitem__, SPACED.findall(part)))
        return total


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a tokenizers JSON file on every machine.  No
    tokens are added for the beginning or end of a text.  A null text counts
    as empty and has none.  Every row is counted on its own, whole, so repeated
    rows and null ids come back as they are; no rows give no rows.
    """
    bound_batches(docs.sparkSession)
    lone = docs.sparkSession.sparkContext.broadcast(lone_tokens(tokenizer))  # at most one entry per vocabulary string

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer, lone.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    n_bytes = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long")
    return (docs.select(F.col(id_col), n_bytes.alias("n_bytes"), tokens(F.col(text_col)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_table_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer or tokenizer_path("byte_bpe_50k.json"))
