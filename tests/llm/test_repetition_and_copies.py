import os
import sys
from collections import Counter

import duckdb
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from helpers import DOCS, docs_frame

from tessera.llm import exact_dedup, repetition

PARAGRAPH = " ".join(f"word{i}" for i in range(40))
ODD = [None, "", "   \n\t", "one", PARAGRAPH, PARAGRAPH + "\n" + PARAGRAPH, PARAGRAPH.replace(" ", "\n"),
       "a b c d e f g h " * 30, "same line here\nsame line here\n" + PARAGRAPH, "x y # | <tag>\n\n",
       " ".join(str(i * i) for i in range(30000))]


def brute_repeat_words(words, window=8):
    grams = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    count = Counter(grams)
    hit = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(window)}
    return len(hit)


def test_repetition_counts_match_a_plain_count(spark):
    got = {r.doc_id: r for r in repetition.repetition_rules(docs_frame(spark, ODD, "kept n_words")).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        words = repetition.WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == brute_repeat_words(words)
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert [i for i in got if got[i].kept] == [4, 6, 8, 10]


def test_repetition_of_short_phrases_is_caught_by_shorter_ngrams(spark):
    phrase = "buy five cheap red shoes "
    text = " ".join(f"{phrase}item{i} lot{i}" for i in range(30))
    row = repetition.repetition_rules(docs_frame(spark, [text])).first()
    assert not row.base_failed and not row.kept and row.top_coverage > 0.5


def test_exact_groups_match_sql(spark, data_dir):
    con = duckdb.connect()
    for folder in ("sf0.001", "odd"):
        path = f"{data_dir}/{folder}"
        con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
        want = sorted(con.execute(exact_dedup.GROUP_EXACT_COPIES_SQL).fetchall())
        assert sorted(map(tuple, exact_dedup.group_exact_copies(spark, path).collect())) == want


def test_exact_groups_survive_digest_clashes(spark):
    texts = ["a b", "ab ", "abc", None, "", "x", "x", "x "]
    docs = docs_frame(spark, texts, "rank body digest")
    plain = {r.doc_id: r[1:4] for r in exact_dedup.exact_groups(docs).collect()}
    clash = {r.doc_id: r[1:4] for r in exact_dedup.exact_groups(docs, digest=lambda c: F.lit("same")).collect()}
    assert plain == clash
    assert plain == {0: (0, 2, True), 1: (0, 2, False), 2: (2, 1, True), 3: (3, 2, True), 4: (3, 2, False),
                     5: (7, 3, False), 6: (7, 3, False), 7: (7, 3, True)}


def test_distinct_documents_keep_one_row_of_repeated_rows_and_null_ids(spark):
    rows = [(1, "a b", "en", None, 3), (1, "a b", "en", None, 3), (1, "other", "en", None, 5),
            (None, "ab", None, None, 2), (None, "alone", None, None, 5), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("row_key", F.lit(1))
    out = exact_dedup.distinct_documents(docs)
    assert out.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in out.collect()) == [
        ("1", "a b"), ("1", "other"), ("None", "None"), ("None", "alone")]
    assert exact_dedup.distinct_documents(docs.limit(0)).count() == 0
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0
    assert repetition.repetition_rules(docs.limit(0)).count() == 0
