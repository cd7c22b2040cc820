import os
import random
import re
import sys

import numpy as np
import pytest
import xxhash

sys.path.insert(0, os.path.dirname(__file__))
from helpers import DOCS, docs_frame

from tessera.llm import simhash


def plain_fingerprint(text, k=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=4):
    root = {p: p for p in prints}
    for p in root:
        near = [q for q in root if (p ^ q).bit_count() <= max_bits]
        names = {root[q] for q in near}
        for q in root:
            if root[q] in names:
                root[q] = min(names)
    return root


def test_groups_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()
    prints = {d.doc_id: plain_fingerprint(d.text) for d in docs}
    root = plain_groups(sorted(set(prints.values())))
    first = {}
    for i in sorted(prints):
        first.setdefault(root[prints[i]], i)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_copies(spark, f"{data_dir}/odd").collect()}
    assert got == {i: (f"{p:016x}", first[root[p]]) for i, p in prints.items()}
    assert len(set(first.values())) < len(set(prints.values())) < len(docs)


@pytest.mark.parametrize("tile", [simhash.TILE, 16])
def test_crowded_fingerprints_and_chains_connect_exactly(spark, tile):
    dice = random.Random(2)
    crowd = [0x123456789ABCDEF0 ^ sum(1 << b for b in dice.sample(range(64), dice.randint(0, 6))) for _ in range(300)]
    chain = [((1 << 3 * i) - 1) ^ 0xF00F for i in range(1, 21)]
    far = [dice.getrandbits(64) for _ in range(200)]
    prints = sorted({*crowd, *chain, *far})
    want = plain_groups(prints)
    signed = [int(np.array([p], np.uint64).view(np.int64)[0]) for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4, tile=tile)
    rows = simhash.connect(links).collect()
    found = {r.node % 2**64: r.root for r in rows}
    assert len(found) == len(rows)
    groups = lambda label: {frozenset(q for q in prints if label(q) == label(p)) for p in prints}
    assert groups(lambda p: found.get(p, p)) == groups(want.get)


def test_odd_rows_and_one_row_left_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(100_000))
    rows = [(1, None), (2, ""), (None, "\n "), (3, "a b"), (3, "a b"), (4, "A  B"), (None, "x y z q"), (5, long), (6, long.upper())]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS).withColumnRenamed("source", "print")
    got = {(r.doc_id, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert got == {(1, 1), (2, 1), (None, 1), (3, 3), (4, 3), (None, None), (5, 5), (6, 5)}
    left = simhash.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted((str(r.doc_id), (r.text or "")[:7]) for r in left.collect()) == [
        ("1", ""), ("3", "a b"), ("5", "w0 w1 w"), ("None", "x y z q")]
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_fingerprint_of_a_long_text_adds_up_its_parts(monkeypatch):
    text = " ".join(f"Word{i % 977}" for i in range(3000))
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 100)
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_no_join_sends_a_table_through_the_driver(spark, monkeypatch):
    plans, write = [], simhash.materialize

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(simhash, "materialize", noted)
    docs = docs_frame(spark, [f"a b c d e f g {i % 7}" for i in range(40)])
    noted(simhash.near_groups(docs))
    noted(simhash.one_of_each_group(docs))
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)
