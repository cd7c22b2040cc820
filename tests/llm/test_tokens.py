import hashlib
import os
import random
import sys
from array import array

import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
from helpers import docs_frame

from tessera.llm import bpe
from tessera.llm.bpe import Bpe, LibraryBpe

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made up to try the rules: other scripts, joined and split accents, white space of all kinds, token names.
PARTS = ["the", "The", " ", "  ", "\n", "\n\n", "\t", "\r\n", "don't", "'s", "'LL", "123", "4.5", "...", "!?", "_", "x" * 70,
         "<|endoftext|>", "<|startoftext|>", "<|end", "naïve", "Straße", "ñ", "中文字", "ΣΑΣ", "😀👍🏽",
         *map(chr, (0, 0x1C, 0x1F, 0x85, 0xA0, 0xBD, 0x130, 0x17F, 0x301, 0x967, 0x2003, 0x200B, 0x212A, 0x3000, 0xFB01,
                    0xFEFF, 0x1D4B3, 0x378, 0x1C89, 0xA7CB, 0x10D50, 0x1E5D0))]


def odd_texts(n=3000):
    dice = random.Random(5)
    return ["", " ", "a" * 5000, "ab" * 3000] + ["".join(dice.choices(PARTS, k=dice.randint(1, 9))) for _ in range(n)]


@pytest.mark.parametrize("name", FILES)
def test_ids_and_text_equal_the_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own, mixed = Tokenizer.from_file(path), Bpe(path), LibraryBpe(path)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert array("I", own.encode(text)).tolist() == ids, repr(text)
        assert array("I", mixed.encode(text)).tolist() == ids, repr(text)
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False), repr(text)


def test_encoded_documents_and_their_digests(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    library = Tokenizer.from_file(path)
    docs = docs_frame(spark, [None, "", "Hello there", "Hello there", "long " * 50000], "ids decoded id")
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, path).collect()}
    assert rows[0].ids == rows[1].ids == [] and rows[0].decoded == ""
    assert rows[2].ids == rows[3].ids == library.encode("Hello there", add_special_tokens=False).ids
    assert len(rows[4].ids) == 50000
    assert bpe.encode_documents(docs.limit(0), path).count() == 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    for r in bpe.digest_encodings(spark, f"{data_dir}/odd").collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
