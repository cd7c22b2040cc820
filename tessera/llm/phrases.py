"""Phrases whose words occur together more often than apart, counted by fingerprints.

Texts are written once as blocks of plain bytes, each of one language.  A prefix
polynomial over a block gives the hash of every word, and from those the hash of
every phrase rolls on by one multiply-add per length.  The shuffle sees numbers
only: a phrase's fingerprint, its count in the block, and a pointer to the
block.  Phrases frequent enough to matter are looked up there afterwards, so no
rare phrase is ever spelled out.

A pointer also holds some bits of a second hash.  Where these differ within one
fingerprint, two phrases share it, and their occurrences are counted apart.

Phrases of three and more words are counted in a second pass, and only where all
their word pairs may be frequent.  That is read off a bit table of fixed size: a
pair that is missing from it is certainly rare, so no frequent phrase is lost,
however full the table gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import bound_batches, read_table
from tessera.session import materialize

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
COVERED_PERCENT = 80            # a phrase goes when a longer one holds this share of its occurrences
SCORE_SCALE = 2_000_000

BLOCK_BYTES = 1_000_000         # text a task holds before it writes its blocks
ROWS_PER_BATCH = 10_000         # counts a task hands back at a time
FILTER_BITS = 1 << 26
SALTS = 32

# Lower case for A-Z; a line feed for every character that ends a piece, a space for a tab.
BREAKS = b".,;:!?\x0b\x0c\r"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + BREAKS + b"\t", bytes(range(97, 123)) + b"\n" * len(BREAKS) + b" ")

# Per hash: a random odd number for each byte, the base of the polynomial over bytes, and that over words.
LETTERS = [np.random.default_rng(seed).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1) for seed in (1, 2)]
BYTE_BASE = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]
WORD_BASE = [np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)]

BLOCK_BITS = 40                 # of a pointer; the bits above are from the second hash


def slices(body: bytes, size: int) -> Iterator[bytes]:
    """``body`` in parts that end at the first break after ``size`` bytes, so no phrase is cut."""
    start = 0
    while len(body) - start > size:
        end = body.find(b"\n", start + size) + 1 or len(body)
        yield body[start:end]
        start = end
    yield body[start:]


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and piece number of every word of a block."""
    inside = np.concatenate([[False], (text != 10) & (text != 32), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2], np.cumsum(text == 10, dtype=np.int32)[edges[::2]]


def word_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray, kind: int) -> np.ndarray:
    """Hash of every word, as the difference of two values of the prefix polynomial."""
    powers = np.full(len(text), BYTE_BASE[kind], np.uint64)
    np.cumprod(powers, out=powers)
    prefix = np.zeros(len(text) + 1, np.uint64)
    np.take(LETTERS[kind], text, out=prefix[1:])
    prefix[1:] *= powers
    np.cumsum(prefix, out=prefix)
    at_start = powers[start]
    del powers
    back = at_start.copy()      # becomes 1 / at_start modulo 2 ** 64; each step doubles the right bits
    for _ in range(5):
        back *= np.uint64(2) - at_start * back
    return (prefix[end] - prefix[start]) * back


def phrase_hashes(text: np.ndarray, lang: str, lengths: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For 1 to ``lengths`` words: length, first word of each phrase, its two hashes, and the byte spans of the words."""
    start, end, piece = word_spans(text)
    spans = np.stack([start, end])
    salt = np.frombuffer(lang.encode() + b"\n", np.uint8)
    words = [word_hashes(text, start, end, kind) for kind in (0, 1)]
    # the language counts as a word before each phrase
    rolled = [w + WORD_BASE[kind] * word_hashes(salt, np.zeros(1, np.int64), np.array([len(salt)]), kind)
              for kind, w in enumerate(words)]
    for n in range(1, min(lengths, len(start)) + 1):
        if n > 1:
            rolled = [h[:-1] * WORD_BASE[kind] + words[kind][n - 1:] for kind, h in enumerate(rolled)]
        first = np.flatnonzero(piece[:len(piece) - n + 1] == piece[n - 1:])
        hashes = [h[first] ^ (h[first] >> np.uint64(31)) for h in rolled]
        yield n, first, hashes[0].view(np.int64), hashes[1].view(np.int64), spans


def text_blocks(docs: DataFrame, text_col: str, lang_col: str, size: int) -> DataFrame:
    """Blocks of about ``size`` bytes or less: ``block``, ``lang``, ``n_words``, ``body``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, waiting = TaskContext.get().partitionId() << 16, 0, {}

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal block, held
            for lang, parts in waiting.items():
                for body in slices(b"".join(parts), size):
                    n_words = len(word_spans(np.frombuffer(body, np.uint8))[0])
                    yield pa.RecordBatch.from_pydict({"block": [block], "lang": [lang], "n_words": [n_words], "body": [body]})
                    block += 1
            waiting.clear()
            held = 0

        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                body = text.encode().translate(PLAIN) + b"\n"
                waiting.setdefault(lang, []).append(body)
                held += len(body)
                if held >= size:
                    yield from flush()
        yield from flush()

    bound_batches(docs.sparkSession)
    return (docs.select(F.coalesce(F.col(lang_col), F.lit("und")), F.coalesce(F.col(text_col), F.lit("")))
            .mapInArrow(write, "block long, lang string, n_words long, body binary"))


def count_phrases(blocks: DataFrame, lengths: tuple[int, ...], bits: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Per block and phrase of the given ``lengths`` in words: ``gram`` (fingerprint), ``n``, ``spot`` (pointer).

    ``pairs`` is the table of word pairs that may be frequent; ``bits`` shortens the fingerprint.
    """
    table = None if pairs is None else blocks.sparkSession.sparkContext.broadcast(pairs)
    mask = np.int64((1 << (bits - 1)) - 1) if bits < 64 else np.int64(-1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, body in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                known = None
                for n, first, gram, check, spans in phrase_hashes(np.frombuffer(body, np.uint8), lang, max(lengths)):
                    gram = gram & mask
                    if table is not None and n == 2:
                        known = np.zeros(spans.shape[1], bool)
                        at = gram & (FILTER_BITS - 1)
                        known[first] = (table.value[at >> 6] >> (at & 63)) & 1 == 1
                    if n not in lengths:
                        continue
                    if known is not None:
                        hit = np.logical_and.reduce([known[first + k] for k in range(n - 1)])
                        gram, check = gram[hit], check[hit]
                    spot = (check & ((1 << 23) - 1)) << BLOCK_BITS
                    turn = np.argsort(gram)
                    gram, spot = gram[turn], spot[turn]
                    new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (spot[1:] != spot[:-1])])[:len(gram)])
                    rows = pa.RecordBatch.from_arrays([pa.array(gram[new]), pa.array(np.diff(new, append=len(gram))),
                                                       pa.array(spot[new] | block)], ["gram", "n", "spot"])
                    yield from (rows.slice(at, ROWS_PER_BATCH) for at in range(0, len(rows), ROWS_PER_BATCH))

    return blocks.select("block", "lang", "body").mapInArrow(count, "gram long, n long, spot long")


def frequent_phrases(blocks: DataFrame, lengths: tuple[int, ...], min_count: int, bits: int,
                     pairs: np.ndarray | None = None) -> DataFrame:
    """``gram``, ``a`` (occurrences) and ``spot`` of all phrases found ``min_count`` times or more."""
    counts = count_phrases(blocks, lengths, bits, pairs)
    found = materialize(counts.groupBy("gram").agg(F.sum("n").alias("a"), F.min("spot").alias("spot"), F.max("spot").alias("last"))
                        .where(F.col("a") >= min_count))
    second = F.shiftright("spot", BLOCK_BITS)
    alone = second == F.shiftright("last", BLOCK_BITS)
    shared = found.where(~alone).select("gram")
    found = found.where(alone).select("gram", "a", "spot")
    if shared.isEmpty():
        return found
    apart = (counts.join(shared, "gram", "left_semi").groupBy("gram", second.alias("second"))
             .agg(F.sum("n").alias("a"), F.min("spot").alias("spot")).where(F.col("a") >= min_count))
    return materialize(found.unionByName(apart.select("gram", "a", "spot")))


def pair_table(frequent: DataFrame) -> np.ndarray:
    """Bit table of the fingerprints in ``frequent``: at most ``FILTER_BITS`` bits reach the driver."""
    at = F.col("gram").bitwiseAND(FILTER_BITS - 1)
    words = (frequent.select(F.shiftright(at, 6).alias("word"), F.expr(f"shiftleft(1L, cast((gram & {FILTER_BITS - 1}) & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def spell_out(blocks: DataFrame, frequent: DataFrame, max_words: int, bits: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``a`` of frequent phrases, read from the blocks their pointers name."""
    mask = np.int64((1 << (bits - 1)) - 1) if bits < 64 else np.int64(-1)
    block = F.col("spot").bitwiseAND((1 << BLOCK_BITS) - 1)
    wanted = materialize(frequent.groupBy(block.alias("block")).agg(F.collect_list(F.struct("gram", "spot", "a")).alias("w"))
                         .select("block", "w.gram", "w.spot", "w.a"))  # no longer than the block has phrases

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lang, body = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                grams, spots, counts = (batch.column(c)[row].values.to_numpy() for c in (2, 3, 4))
                turn = np.lexsort((spots, grams))
                keys = np.rec.fromarrays([grams[turn], spots[turn] >> BLOCK_BITS], names="gram,second")
                counts = counts[turn]
                for n, first, gram, check, spans in phrase_hashes(np.frombuffer(body, np.uint8), lang, max_words):
                    gram = gram & mask
                    hit = np.flatnonzero(np.isin(gram, grams))
                    _, once = np.unique(np.stack([gram[hit], check[hit] & ((1 << 23) - 1)]), axis=1, return_index=True)
                    hit = hit[once]
                    own = np.rec.fromarrays([gram[hit], check[hit] & ((1 << 23) - 1)], names="gram,second")
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    right = keys[at] == own
                    phrases = [b" ".join(body[s:e] for s, e in spans[:, f:f + n].T).decode() for f in first[hit[right]]]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                                                      pa.array([n] * len(phrases), pa.int32()), pa.array(counts[at[right]])],
                                                     ["lang", "phrase", "size", "a"])

    return (blocks.join(wanted, "block").select("lang", "body", "gram", "spot", "a")
            .mapInArrow(read, "lang string, phrase string, size int, a long"))


def _words(start: int | str, length: int | str) -> F.Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')")


def score_phrases(named: DataFrame) -> DataFrame:
    """Phrases of two words and more with ``l``, ``r`` and ``score`` of their weakest cut, the first of equals."""
    parts = named.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("a").alias("times"))
    cuts = (named.where("size > 1").withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("head", _words(1, "k")).withColumn("tail", _words("k + 1", "size - k")))
    for name, part in (("l", "head"), ("r", "tail")):
        cuts = (cuts.join(parts, (F.col("lang") == F.col("of")) & (F.col(part) == F.col("part")))
                .withColumnRenamed("times", name).drop("of", "part"))
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div (cast(l as decimal(20, 0)) + r)")
    return (cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"))


def drop_covered(scored: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that mostly occur inside one longer phrase."""
    longer = (scored.where("size > 2").withColumn("n", F.explode(F.expr("sequence(2, size - 1)")))
              .withColumn("k", F.explode(F.expr("sequence(1, size - n + 1)")))
              .groupBy("lang", _words("k", "n").alias("phrase")).agg(F.max("a").alias("longest")))
    covered = F.col("longest").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * percent
    return scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))


def mine_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 covered_percent: int = COVERED_PERCENT, text_col: str = "text", lang_col: str = "lang",
                 block_bytes: int = BLOCK_BYTES, bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends,
    and pieces into words at spaces and tabs.  A phrase has 2 to ``max_words``
    words of one piece and at least ``min_count`` occurrences ``a``,
    overlapping ones included.  Cut in two, its parts occur ``l`` and ``r``
    times; the score is 2,000,000 * a / (l + r), rounded down, of the cut where
    that is lowest.  Phrases go that occur mostly inside a longer one.  ``n``
    is the number of words of the language.

    Equal scores are ordered by occurrences, then by the phrase's bytes.  A null
    language is ``und``; a null text has no words.  Repeated rows count as
    often as they occur; a language without frequent phrases gives no rows.
    """
    blocks = materialize(text_blocks(docs, text_col, lang_col, block_bytes))
    frequent = frequent_phrases(blocks, (1, 2), min_count, bits)
    if max_words > 2:
        longer = frequent_phrases(blocks, tuple(range(3, max_words + 1)), min_count, bits, pair_table(frequent))
        frequent = frequent.unionByName(longer)
    phrases = drop_covered(score_phrases(materialize(spell_out(blocks, frequent, max_words, bits))), covered_percent)

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for name, within in (("place", ["lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))]), ("rank", ["lang"])):
        phrases = phrases.withColumn(name, F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col(name) <= top)
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return (phrases.join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def mine_table(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of the ``documents`` table."""
    return mine_phrases(read_table(spark, folder, "documents"))
