"""Byte-pair encoding and decoding of documents from a tokenizer's JSON file.

Encoding a piece keeps its symbols in a doubly linked list and all mergeable
neighbours in a priority queue by merge rank.  The best pair is popped, its
right symbol unlinked, and the two new neighbours are queued; queue entries
whose symbols have changed since are stale and skipped.  A piece of n bytes
takes O(n log n), so a page without a single space is no danger.  Decoding
concatenates vocabulary strings.

Documents repeat their words, so each task remembers the ids of words and
pieces it has seen, up to a fixed number.  A text may be cut for that at ASCII
white space, which no rule of these tokenizers looks across; texts holding
other kinds of space are encoded whole.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import bound_batches, read_table, tokenizer_path

CACHED_WORDS = 400_000          # per cache; a worker process keeps them between its tasks
CACHED_LENGTH = 64              # characters; longer words are encoded each time
ROWS_PER_BATCH = 200

# White space outside ASCII.
OTHER_SPACE = re.compile("[%s]" % "".join(map(chr, (
    *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))))
# Words alone, and words with the white space character before them (the rest of a longer run stands alone).
BARE = re.compile(r"[^\x20\x09-\x0D]+")
SPACED = re.compile(r"[\x20\x09-\x0D]?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+(?![^\x20\x09-\x0D])")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def normalizer(spec: dict | None) -> Callable[[str], str]:
    """The text clean-up a tokenizer file asks for."""
    match (spec or {}).get("type"):
        case None:
            return lambda text: text
        case "Sequence":
            steps = [normalizer(s) for s in spec["normalizers"]]

            return lambda text: reduce(lambda done, step: step(done), steps, text)
        case "NFC" | "NFD" | "NFKC" | "NFKD" as form:
            return partial(unicodedata.normalize, form)
        case "Lowercase":
            # character by character: no rule looks at the neighbours of a letter
            return lambda text: text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
        case "Replace":
            pattern = regex.compile(spec["pattern"].get("Regex") or regex.escape(spec["pattern"]["String"]))
            return partial(pattern.sub, spec["content"].replace("\\", r"\\"))
        case other:
            raise ValueError(f"normalizer {other} is not supported")


def splitter(spec: dict) -> Callable[[str], list[str]]:
    """The rule that cuts normalised text into pieces before merging."""
    steps = spec["pretokenizers"] if spec["type"] == "Sequence" else [spec]
    split = next((s for s in steps if s["type"] == "Split"), None)
    if [s["type"] for s in steps] not in (["Split", "ByteLevel"], ["ByteLevel"]) or steps[-1]["add_prefix_space"]:
        raise ValueError(f"pre-tokenizer {steps} is not supported")
    if split:
        if split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError(f"split behaviour {split} is not supported")
        return regex.compile(split["pattern"]["Regex"]).findall
    return regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall


@cache
def library_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Memory(dict):
    """Results of ``compute`` by text: the first ``CACHED_WORDS`` short ones are kept."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> bytes:
        out = self.compute(text)
        if len(text) <= CACHED_LENGTH and len(self) < CACHED_WORDS:
            self[text] = out
        return out


class Bpe:
    """Encoder and decoder for byte-level BPE files in the tokenizers JSON format."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError(f"{path} is not a plain BPE file")
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.normalize, self.split = normalizer(spec.get("normalizer")), splitter(spec["pre_tokenizer"])
        self.added: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)))
        self.strings = {i: s for s, i in (self.vocab | self.added).items()}
        self.decoder = (spec.get("decoder") or {}).get("type")
        self.bytes_of = {c: b for b, c in enumerate(self.symbols)}
        drops_space = bool(self.suffix) and not self.split(" ")
        self.cut = (BARE if drops_space else SPACED).findall
        self.library = partial(library_tokenizer, path)
        self.pieces = Memory(lambda piece: array("I", self.merge(piece)).tobytes())
        self.words = Memory(self.encode_plain)

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece."""
        chars = [self.symbols[b] for b in piece.encode()]
        chars[-1] += self.suffix
        ids = [self.vocab[c] for c in chars]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(*merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, merged, at, left, right = heapq.heappop(queue)
            next_ = after[at]
            if ids[at] != left or next_ >= n or ids[next_] != right:
                continue  # stale: one of the two has been merged since
            ids[at], ids[next_] = merged, -1
            after[at] = end = after[next_]
            if end < n:
                before[end] = at
                if found := merges.get((merged, ids[end])):
                    heapq.heappush(queue, (*found, at, merged, ids[end]))
            if (start := before[at]) >= 0 and (found := merges.get((ids[start], merged))):
                heapq.heappush(queue, (*found, start, ids[start], merged))
        return [i for i in ids if i >= 0]

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens.

        Characters newer than Python's Unicode tables may be letters to the tokenizers library, which
        then cuts and folds them in its own way; it encodes such texts itself.
        """
        if not text.isascii() and "Cn" in map(unicodedata.category, text):
            return array("I", self.library().encode(text, add_special_tokens=False).ids).tobytes()
        pieces = self.split(self.normalize(text))
        if len(pieces) == 1:  # remembered as a word, so not once more as a piece
            return self.pieces.get(pieces[0]) or self.pieces.compute(pieces[0])
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers; null counts as empty.

        The string of an added token becomes that token's id.
        """
        if not text:
            return b""
        if any(token in text for token in self.added):
            out, at = [], 0
            for found in self.added_pattern.finditer(text):
                out += self.encode_plain(text[at:found.start()]), array("I", [self.added[found[0]]]).tobytes()
                at = found.end()
            return b"".join([*out, self.encode_plain(text[at:])])
        if OTHER_SPACE.search(text):
            return self.encode_plain(text)
        return b"".join(map(self.words.__getitem__, self.cut(text)))

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings joined: by a space, or back to bytes where the file names that decoder."""
        strings = [self.strings[i] for i in ids]
        if self.decoder is None:
            return " ".join(strings)
        if self.decoder != "ByteLevel":
            raise ValueError(f"decoder {self.decoder} is not supported")
        raw = b"".join(bytes(self.bytes_of[c] for c in s) if all(c in self.bytes_of for c in s) else s.encode()
                       for s in strings)
        return raw.decode(errors="replace")


class LibraryBpe(Bpe):
    """The same cutting and remembering, with each new piece encoded by the tokenizers library."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.model = library_tokenizer(path).model
        self.merges.clear()  # the library holds its own

    def merge(self, piece: str) -> list[int]:
        if not (piece.isascii() and piece.isalnum()):  # those stand for themselves
            piece = "".join([self.symbols[b] for b in piece.encode()])
        return [token.id for token in self.model.tokenize(piece)]


@cache
def encoder(kind: type[Bpe], path: str) -> Bpe:
    """One encoder per file and worker process, so that later tasks know the words of earlier ones."""
    return kind(path)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An Arrow list column from encoded texts, without a Python object per id."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``ids`` (array of token ids), ``decoded`` (those ids as text again).

    ``tokenizer`` is the path of a tokenizers JSON file on every machine.  A
    null text counts as empty and has no ids.  Whole texts are encoded, one
    at a time, and sent on in small batches.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(Bpe, tokenizer)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                ids = [bpe.encode(text.as_py()) for text in part.column(1)]
                decoded = pa.array([bpe.decode(array("I", x).tolist()) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), id_lists(ids), decoded], ["id", "ids", "decoded"])

    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col))
            .mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col))


def digest_encodings(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text over the ``documents`` table."""
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    rows = encode_documents(read_table(spark, folder, "documents"), tokenizer)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
