"""Exact duplicates by full content, safe for a text that a third of all rows share.

Copies are combined in three steps, each comparing the whole normalised text
(it is part of every grouping key, the digest only spreads the work):

1. inside each task, by the map-side half of the first aggregate;
2. per digest and salt, so copies of one text meet in many tasks;
3. per digest, where at most one row per salt is left.

Members then learn their group through the digest alone.  Should two texts
ever share a digest, those few digests are grouped and joined by full text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read_table
from tessera.session import materialize

SALTS = 32


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _keyed(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """id, normalised text, its digest, and ``rank``: smallest for the row that should stay."""
    text = F.col(text_col)
    return (docs.select(F.col(id_col).alias("id"), without_space(text).alias("body"),
                        F.coalesce(F.length(text), F.lit(0)).alias("n_chars"))
            .select("id", "body", digest(F.col("body")).alias("digest"),
                    F.struct((-F.col("n_chars")).alias("minus_chars"), F.col("id").isNull().alias("no_id"),
                             F.col("id").alias("id")).alias("rank")))


def _combine(keyed: DataFrame, salts: int) -> DataFrame:
    """One row per distinct text: digest, body, best rank, number of copies."""
    salt = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(salts)).alias("salt")
    return (keyed.groupBy("digest", salt, "body")
            .agg(F.min("rank").alias("rank"), F.count(F.lit(1)).alias("copies"))
            .repartition("digest").groupBy("digest", "body")
            .agg(F.min("rank").alias("rank"), F.sum("copies").alias("copies")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; null
    equals empty.  The longest original stays, then the smallest id; a null id
    stays only when no other row of the group has one.  Rows that repeat an id
    with an equal text cannot be told apart and are all marked ``kept``
    (``distinct_documents`` returns one of them).  No rows give no rows.
    """
    keyed = _keyed(docs, id_col, text_col, digest)
    groups = materialize(
        _combine(keyed, salts).groupBy("digest")
        .agg(F.min("rank").alias("rank"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("texts")))
    members = keyed.select("id", "digest").join(groups.where("texts = 1"), "digest")
    shared = groups.where("texts > 1").select("digest")
    if not shared.isEmpty():
        clashing = keyed.join(shared, "digest", "left_semi")
        members = members.select("id", "digest", "rank", "copies").unionByName(
            clashing.select("id", "digest", "body").join(_combine(clashing, salts), ["digest", "body"])
            .select("id", "digest", "rank", "copies"))
    return members.select(F.col("id").alias(id_col), F.col("rank.id").alias("keep_id"),
                          F.col("copies").alias("group_size"), F.col("id").eqNullSafe(F.col("rank.id")).alias("kept"),
                          F.col("digest").alias("text_sha256"))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of equal texts."""
    key = free_name(docs, "row_key")

    def row_key(digest: Column) -> Column:
        return F.concat_ws(":", F.col(id_col).cast("string"), digest)

    kept = exact_groups(docs, id_col, text_col).where("kept").select(row_key(F.col("text_sha256")).alias(key))
    return (docs.withColumn(key, row_key(sha256(without_space(F.col(text_col)))))
            .join(kept, key, "left_semi").dropDuplicates([key]).drop(key))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the ``documents`` table."""
    return exact_groups(read_table(spark, folder, "documents"))


GROUP_EXACT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', '', 'g') AS body
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       sha256(body) AS text_sha256
FROM d
WINDOW w AS (PARTITION BY body ORDER BY n_chars DESC, doc_id)"""
