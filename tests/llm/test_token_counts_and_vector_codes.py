import hashlib
import math
import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
from helpers import docs_frame
from test_tokens import FILES, odd_texts

from tessera.llm import token_counts, vector_codes


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    lone = token_counts.lone_tokens(path)
    assert 30_000 < len(lone) <= library.get_vocab_size()
    counter = token_counts.TokenCounter(path, lone)
    every_character = ["a" + chr(c) + "1 b" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for texts in (odd_texts(), every_character):
        want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [counter.count(text) for text in texts] == want


def test_token_counts_of_documents(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs_frame(spark, [None, "", "Hello there", "Hello there", "é" * 3, "long " * 50000], "n_tokens n_bytes")
    got = [tuple(r) for r in token_counts.count_tokens(docs, path).orderBy("doc_id").collect()]
    assert got == [(0, 0, 0, False), (1, 0, 0, False), (2, 11, 2, False), (3, 11, 2, False), (4, 6, 3, False),
                   (5, 250000, 50001, True)]
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0
    library = Tokenizer.from_file(path)
    odd = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id or -1, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in odd)
    assert sorted((r.doc_id or -1, r.n_tokens) for r in token_counts.count_table_tokens(spark, f"{data_dir}/odd").collect()) == want


def brute_force_codes(rows, parts=4, entries=256, rounds=4):
    """Lloyd's rounds that compare every vector with every entry, in whole numbers."""
    rows = sorted((r for r in rows if r[1] is not None and all(v is not None and math.isfinite(v) for v in r[1])),
                  key=lambda r: (r[0] is None, r[0], r[1]))
    scaled = np.array([[math.floor(1024 * v) for v in r[1]] for r in rows]).reshape(len(rows), parts, -1).transpose(1, 0, 2)
    books = scaled[:, :entries].copy()

    def assign():
        away = ((scaled[:, :, None] - books[:, None]) ** 2).sum(3)
        return away.argmin(2), away.min(2)

    for _ in range(rounds):
        nearest, _ = assign()
        for p in range(parts):
            for e in set(nearest[p].tolist()):
                mine = scaled[p][nearest[p] == e]
                books[p, e] = mine.sum(0) // len(mine)
    nearest, away = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = away.sum(0).tolist()
    by_label = {}
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    return sorted((str(r[0]), bytes(nearest[:, i].astype(np.uint8)).hex(), errors[i], by_label[r[2]], digest) for i, r in enumerate(rows))


VECTORS = "vec_id long, embedding array<float>, label int, id string, code int"


def test_codes_match_plain_lloyd(spark, data_dir):
    """Made-up vectors in clusters, many of them equal, with rows that must be left out."""
    dice = random.Random(4)
    centres = [[dice.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = []
    for i in range(3000):
        centre = dice.choice(centres)
        spread = dice.choice([0.0, 0.01, 0.5])
        rows.append((i * 7 % 3001, [float(np.float32(c + dice.gauss(0, spread))) for c in centre], dice.choice([None, 1, 1, 1, 2])))
    rows += rows[:20] + [(-5, None, 1), (-4, [1.0] * 7 + [None], 1), (-3, [1.0] * 7 + [float("nan")], 1),
                         (-2, [float("inf")] + [1.0] * 7, 1), (None, [2.0] * 8, 2)]
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], VECTORS).repartition(4)
    got = vector_codes.compress_vectors(docs, entries=40)
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == brute_force_codes(rows, entries=40)
    short = spark.createDataFrame([(1, [0.5] * 8, None, "", 1), (2, [0.5] * 7, None, "", 1), (3, [0.25] * 8, None, "", 1)], VECTORS)
    assert [r[:4] for r in vector_codes.compress_vectors(short).orderBy("vec_id").collect()] == [(1, "00000000", 0, 0), (3, "01010101", 0, 0)]
    assert vector_codes.compress_vectors(docs.limit(0)).count() == 0

    table = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got = vector_codes.compress_table(spark, f"{data_dir}/odd").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == brute_force_codes([tuple(r) for r in table])
