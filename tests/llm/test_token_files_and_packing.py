import os
import sys
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
from helpers import docs_frame

from tessera.llm import packing, token_files

ODD = [None, "", "Hello there", "Hello there", "word " * 30000, "x y z " * 900]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "word_bpe_49k.json"), os.path.join(folder, "byte_bpe_50k.json")


def encoded(path, texts):
    library = Tokenizer.from_file(path)
    return [array("I", [*library.encode(t or "", add_special_tokens=False).ids, 2]).tobytes() for t in texts]


def test_planes_round_trip():
    for n in (0, 1, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 3):
        ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint32).tobytes()
        assert token_files.from_planes(token_files.to_planes(ids)) == ids


def test_token_files_hold_every_document_in_order(spark, scratch, paths, monkeypatch):
    docs = docs_frame(spark, ODD, "ids start shard")
    token_files.write_token_files(docs, scratch, paths[0])
    rows = token_files.read_token_files(spark, scratch).orderBy("start").collect()
    want = encoded(paths[0], ODD)
    assert [r.doc_id for r in rows] == list(range(len(ODD)))
    assert [bytes(r.ids) for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *(len(w) // 4 for w in want)])[:-1].tolist()
    token_files.write_token_files(docs.limit(0), scratch + "-none", paths[0])
    assert token_files.read_token_files(spark, scratch + "-none").count() == 0


def test_stored_table_reads_back(spark, data_dir, paths):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").orderBy("doc_id").collect()
    rows = token_files.store_token_ids(spark, f"{data_dir}/odd").orderBy("doc_id").collect()
    start = 0
    for doc, row, ids in zip(docs, rows, encoded(paths[0], [d.text for d in docs]), strict=True):
        assert tuple(row) == (doc.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def check_packing(rows, texts, path, capacity):
    want = dict(enumerate(encoded(path, texts)))
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(by_doc.get(r.doc_id, b"")) and r.length * 4 == len(r.ids)
        by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + bytes(r.ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == capacity or r.piece == 0
    assert by_doc == want
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence), sum(map(len, want.values())) / 4 / capacity


def test_packed_pieces_rebuild_documents_and_fill_sequences(spark, data_dir, paths, monkeypatch):
    docs = docs_frame(spark, ODD, "ids bin fill")
    check_packing(packing.pack_documents(docs, paths[1]).collect(), ODD, paths[1], 1024)
    assert packing.pack_documents(docs.limit(0), paths[1]).count() == 0
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    monkeypatch.setattr(packing, "GROUP_ITEMS", 20)  # several groups and rounds even for this table
    rows = packing.pack_documents(docs_frame(spark, texts).repartition(5), paths[1]).collect()
    used, least = check_packing(rows, texts, paths[1], 1024)
    assert used <= 1.03 * least + 1


def test_best_fit_equals_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 400)
    bins, offsets, fill = packing.best_fit(sizes, 100)
    plain = []
    for size in sorted(sizes.tolist(), reverse=True):
        fits = [i for i, used in enumerate(plain) if used + size <= 100]
        if fits:
            plain[max(fits, key=lambda i: plain[i])] += size
        else:
            plain.append(size)
    assert sorted(fill) == sorted(plain)
    assert [int(sizes[bins == b].sum()) for b in range(len(fill))] == fill
