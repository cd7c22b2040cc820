"""From raw documents to packed training sequences, one written table per stage.

``STAGES`` names the stages in order.  Each takes (spark, docs, folder) and
works on every document its predecessor kept; ``run`` applies them to the
``documents`` table of a folder, writing and rereading Parquet in between, so
a lost executor repeats at most the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import exact_dedup, language, packing, quality, simhash
from tessera.llm.common import read_table, tokenizer_path
from tessera.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in none of the languages the corpus names."""
    trees = language.fit_languages(read_table(spark, folder, "documents"))
    return language.known_language(docs, trees)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that look like those labelled as low quality."""
    model = quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality.good_documents(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the longest of each group of texts that differ in white space at most."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table: pieces with their ids, sequence and offset."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
