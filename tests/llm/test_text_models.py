import os
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from helpers import docs_frame

from tessera.llm import language, quality, toxicity

ODD = [None, "", " \n", "12 34 !! ½ ² ①", "x", "the and of " * 20000, "the and of " * 20000]


def held_out_rows(result, labels, column):
    return (result.where("held_out").join(labels.select("doc_id", F.col(column).alias("truth")), "doc_id")
            .where("truth is not null").toPandas())


def code_length(text, sample, order=3):
    """Bits of ``text`` under frozen counts of ``sample``, one byte at a time."""
    def counts(context):
        after = [sample[i + len(context)] for i in range(order - len(context), len(sample) - len(context))
                 if sample[i:i + len(context)] == context]
        return {b: after.count(b) for b in set(after)}

    bits, data = 0.0, b" " * order + text
    for i in range(order, len(data)):
        for k in range(order, -1, -1):
            seen = counts(data[i - k:i])
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= np.log2(seen[data[i]] / total)
                break
            bits -= np.log2(len(seen) / total) if seen else 0
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_byte_by_byte_coder():
    sample = "the cat sat on the mat and the rat ran"
    grams, n = language.grams_of(sample)
    trees = language.ContextTrees.fit(["en"], grams, np.zeros(len(grams), int), n)
    for text in ("the hat", "zebra?", "a", "mat and rat"):
        grams, n = language.grams_of(text)
        assert (n @ trees.costs(grams))[0] == pytest.approx(code_length(text.encode(), b"   " + sample.encode()), rel=1e-5)


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = held_out_rows(language.predict_languages(spark, f"{data_dir}/sf0.01"), docs, "lang")
    assert len(rows) > 200 and (rows.lang_pred == rows.truth).mean() > 0.98


def test_languages_of_odd_texts_and_without_training(spark):
    docs = docs_frame(spark, ODD, "lang_pred score found")
    trees = language.fit_languages(docs)
    assert trees.languages == []
    taught = docs_frame(spark, ["the cat and the hat"] * 9).withColumn("lang", F.lit("en"))
    trained = language.fit_languages(taught)
    for model, known in ((trees, set()), (trained, {4, 5, 6})):
        rows = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
        assert {i for i, r in rows.items() if r.lang_pred == "en"} == known
        assert all(0 <= r.score <= 1 for r in rows.values())
        kept = language.known_language(docs, model)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == known
    assert language.identify_languages(docs.limit(0), trained).count() == 0


def test_texts_in_no_learned_language_go_and_documents_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    trees = language.fit_languages(docs)
    letters = np.random.default_rng(3).choice(list("abcdefghijklmnopqrstuvwxyz "), 400)
    strange = docs_frame(spark, [
        "Nel mezzo del cammin di nostra vita mi ritrovai per una selva oscura, che la diritta via era smarrita. " * 3,
        "Litwo, ojczyzno moja, ty jesteś jak zdrowie, ile cię trzeba cenić, ten tylko się dowie, kto cię stracił. " * 3,
        "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему.", "".join(letters)])
    assert language.known_language(strange, trees).count() == 0
    labelled = docs.where(language.held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").rlike("[a-z]"))
    kept, every = language.known_language(labelled, trees).count(), labelled.count()
    assert kept >= 0.99 * every


def test_a_small_language_keeps_its_grams_beside_a_large_one(spark):
    docs = docs_frame(spark, ["the cat and the hat"] * 60 + ["zwölf boxkämpfer jagen viktor"] * 6)
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 60, "en").otherwise("xx"))
    trees = language.fit_languages(docs, max_grams=12)
    assert trees.languages == ["en", "xx"] and trees.predict("zwölf boxkämpfer")[0] == "xx"


def test_quality_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = held_out_rows(quality.judge_quality(spark, f"{data_dir}/sf0.01"), labels, "quality")
    assert (rows.predicted == rows.truth).mean() > 0.95


def test_toxicity_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = held_out_rows(toxicity.judge_toxicity(spark, f"{data_dir}/sf0.1"), labels, "toxic")
    flagged = rows[rows.predicted == 1]
    assert (flagged.truth == 1).mean() > 0.95 and len(flagged) > 0.5 * (rows.truth == 1).sum()


@pytest.mark.parametrize("labelled", [False, True])
def test_scores_of_odd_texts(spark, labelled):
    docs = docs_frame(spark, ODD, "score predicted label")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(7 if labelled else 0)] + [(None, 1, 1), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    bad = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    model = quality.fit_quality(docs, labels)
    good = quality.score_quality(docs, model).collect()
    for rows in (bad, good):
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
        scores = {r.doc_id: r.score for r in rows}
        assert scores[0] == scores[1] == scores[2] and scores[5] == scores[6]
    assert quality.good_documents(docs, model).columns == docs.columns
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_isotonic_steps_never_fall():
    mean = np.array([0.1, 0.5, 0.3, 0.3, 0.9, 0.8])
    out = quality.isotonic(mean, np.ones(6))
    assert out == pytest.approx([0.1, 1.1 / 3, 1.1 / 3, 1.1 / 3, 0.85, 0.85])
