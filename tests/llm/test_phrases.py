import os
import random
import re
import sys
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(__file__))
from helpers import DOCS

from tessera.llm import phrases


def brute_force(rows, min_count, top, percent=80):
    """The same phrases by plain counting of tuples."""
    count, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lowered):
            words = re.findall("[^\\x20\\x09]+", piece)
            n[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in count.items():
        if len(words) > 1 and a >= min_count:
            cuts = []
            for k in range(1, len(words)):
                left, right = count[lang, *words[:k]], count[lang, *words[k:]]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            found[lang, *words] = a, min(cuts)
    covered = {(lang, *words[i:i + k]) for (lang, *words), (a, _) in found.items() for k in range(2, len(words))
               for i in range(len(words) - k + 1) if 100 * a >= percent * found[lang, *words[i:i + k]][0]}
    out = []
    for lang in n:
        own = sorted((-score, -a, " ".join(key[1:]).encode(), left, right)
                     for key, (a, (score, _, left, right)) in found.items() if key[0] == lang and key not in covered)
        out += [(lang, i + 1, phrase.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(own[:top])]
    return sorted(out)


def made_up_rows():
    """Texts made up for the test: set phrases between random words, odd separators, repeated rows, rare languages."""
    dice = random.Random(3)
    parts = ["New York City", "new  york", "in\tspite of", "in spite of it", "ab ab ab ab", "a", "b", "c", "é É", ".", ", ", "\n", "\r\x0b",
             "x\x1cy", "中 文", "\x00"]
    rows = [(dice.choice(["en", "en", "en", "fr", None]), " ".join(dice.choices(parts, k=dice.randint(0, 40)))) for _ in range(400)]
    return [*rows, *rows[:50], *[("fr", "en b")] * 9, *[("en", "fr b")] * 9, ("en", None), ("en", ""), ("", "no language name"), ("de", "rare words"), ("en", "word " * 3000)]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 300}, {"bits": 9}])
def test_phrases_match_plain_counting(spark, options):
    """Also with texts cut into small blocks, and with fingerprints so short that most phrases share one."""
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, text, lang, None, None) for i, (lang, text) in enumerate(rows)], DOCS).repartition(3)
    got = phrases.mine_phrases(docs, min_count=8, top=25, **options)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 8, 25)


def test_phrases_of_the_documents_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.mine_table(spark, f"{data_dir}/odd").collect())) == brute_force(rows, 30, 2000)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0
