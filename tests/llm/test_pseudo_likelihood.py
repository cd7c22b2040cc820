import os
import random
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
from helpers import docs_frame

from tessera.llm import pseudo_likelihood as lm


def test_log_probabilities_equal_a_word_by_word_network():
    net, tokens = lm.WindowNetwork(), np.array([3, 200, 3, 7, 1999, 0, 2047])
    table, top, leaf = net.weights
    got = net.log_probs([np.array([5, 6]), tokens, np.array([], int)])[2:]
    assert (got == net.log_probs([tokens])).all()

    def seen(at):
        if not 0 <= at < len(tokens):
            return lm.NEAR_WORDS + lm.CLASSES
        return tokens[at] if tokens[at] < lm.NEAR_WORDS else lm.NEAR_WORDS + tokens[at] % lm.CLASSES

    for i, token in enumerate(tokens):
        hidden = np.append(np.tanh(sum(table[k][seen(i + o)] for k, o in enumerate(lm.OFFSETS)))[:-1], 1)
        groups = np.exp(hidden @ top)
        shares = np.concatenate([groups[g] / groups.sum() * np.exp(row) / np.exp(row).sum()
                                 for g, row in enumerate(hidden @ leaf)])
        assert shares.sum() == pytest.approx(1, rel=1e-5) and got[i] == pytest.approx(np.log(shares[token]), rel=1e-4)


def test_learning_follows_the_slope_of_the_mean_log_probability():
    dice = np.random.default_rng(3)
    texts = [dice.integers(0, lm.OUTSIDE, 40) for _ in range(3)]
    near, target = lm.windows(texts)
    order = np.argsort(target)
    net = lm.WindowNetwork()
    net.squares = [np.zeros_like(w) + 1e-30 for w in net.weights]
    before = [w.copy() for w in net.weights]
    net.learn(near[:, order], target[order])
    slopes = [np.sqrt(s) for s in net.squares]
    for part, weight in enumerate(before):
        place = np.unravel_index(slopes[part].argmax(), weight.shape)
        means = []
        for step in (-0.01, 0.01):
            moved = [w.copy() for w in before]
            moved[part][place] += step
            means.append(lm.WindowNetwork(moved).log_probs(texts).mean())
        assert abs(means[1] - means[0]) / 0.02 == pytest.approx(slopes[part][place], rel=0.02)
        assert (means[1] > means[0]) == (net.weights[part][place] > weight[place])


def test_texts_in_order_score_above_shuffled_ones(spark, monkeypatch):
    dice = random.Random(4)
    names, verbs, things = "anna ben carla dan".split(), "sees buys sells".split(), "apples pears books".split()
    texts = [" ".join(f"{dice.choice(names)} {dice.choice(verbs)} the {dice.choice(things)} ." for _ in range(150))
             for _ in range(120)]
    docs = docs_frame(spark, texts)
    words = lm.fit_vocabulary(docs)
    net = lm.fit_network(docs, words)
    fresh = " ".join(f"{dice.choice(names)} {dice.choice(verbs)} the {dice.choice(things)} ." for _ in range(50))
    mixed = fresh.split()
    dice.shuffle(mixed)
    tested = docs_frame(spark, [fresh, " ".join(mixed), None, "", "zzz", fresh, fresh + " " + fresh * 400], "n_words found")
    rows = {r.doc_id: r for r in lm.score_fluency(tested, words, net).collect()}
    assert rows[0].mean_log_prob > rows[1].mean_log_prob + 1
    assert (rows[2].n_words, rows[2].log_likelihood, rows[2].mean_log_prob) == (0, 0.0, None) == tuple(rows[3])[1:]
    assert rows[4].n_words == 1 and rows[4].log_likelihood < 0 and rows[5].log_likelihood == rows[0].log_likelihood
    assert rows[6].n_words > 90_000


def test_every_document_is_learned_from_in_several_tasks(spark, monkeypatch):
    docs = docs_frame(spark, [f"w{i} " * (i % 7) for i in range(400)])
    words, trained, sizes = lm.fit_vocabulary(docs), lm.train_round, []

    def count_round(texts, network):
        sizes.extend(texts.rdd.mapPartitions(lambda rows: [sum(len(r.tokens) // 2 for r in rows)]).collect())
        return trained(texts, network)

    monkeypatch.setattr(lm, "train_round", count_round)
    net = lm.fit_network(docs, words, task_words=300)
    assert sum(sizes) == words.n_words == sum(i % 7 for i in range(400))
    assert sum(n > 0 for n in sizes) == 4 * lm.ROUNDS
    assert all(np.isfinite(w).all() for w in net.weights)


def test_a_round_ends_with_the_mean_of_its_tasks(spark):
    texts = [np.array([i, i + 1, i + 700] * 20, np.int16).tobytes() for i in range(2)]
    frame = spark.createDataFrame([(bytearray(t),) for t in texts], "tokens binary").repartition(2)
    got, own = lm.train_round(frame, lm.WindowNetwork()), []
    for text in texts:
        own.append(lm.WindowNetwork())
        own[-1].study([np.frombuffer(text, np.int16)])
    for mean, one, two in zip(got.weights, own[0].weights, own[1].weights, strict=True):
        assert np.allclose(mean, (one + two) / 2, atol=1e-5)


def test_words_of_a_class_score_by_their_own_counts(spark):
    counts = {f"top{i}": 50 for i in range(lm.FREQUENT)} | {f"word{i}": 1 + i % 40 for i in range(300)}
    docs = docs_frame(spark, [f"{word} " * n for word, n in counts.items()])
    tested = [*counts, "missing", "word7 word8 word7"]
    net, found = lm.WindowNetwork(), []
    for common in (10 ** 9, 500, 1):  # all counts known to tasks, some, none but by the join
        words = lm.fit_vocabulary(docs, common=common)
        rows = lm.score_fluency(docs_frame(spark, tested), words, net).collect()
        found.append([r.log_likelihood for r in sorted(rows)])
    assert np.allclose(found[0], found[1]) and np.allclose(found[0], found[2])

    token = {word: int(words.tokens(word)[0]) for word in tested[:-1]}
    for word, got in zip(tested[:-1], found[0], strict=False):
        share = 1.0
        if token[word] >= lm.FREQUENT:
            share = counts.get(word, 1) / (1 + sum(n for w, n in counts.items() if token[w] == token[word]))
        assert got == pytest.approx(net.log_probs([np.array([token[word]])])[0] + np.log(share), rel=1e-5)


def test_empty_table(spark):
    docs = docs_frame(spark, ["x"]).limit(0)
    words = lm.fit_vocabulary(docs)
    assert lm.score_fluency(docs, words, lm.fit_network(docs, words)).count() == 0
