"""Phrases whose words occur together far more often than apart.

Frequent phrases are mined with a sample.  Phrases that are frequent in the sample are proposed, and
one pass over all texts counts them by hash, together with their border: all phrases of two or more words
that aren't proposed, though both their parts of one word less are.  A border phrase that turns out frequent
is a failure of the sample: phrases that it is a part of were never counted.  A second pass counts exactly, by
their words, the phrases found so far and all those that failures left out, however long.  That closes the
set, since failures are rare and phrases around them few.  Results don't depend on the sample, only the work
does.

Phrases are handed to the passes as bitmaps of fixed size.  Where two share a bit or a hash, one more phrase is
counted than needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.session import materialize

from .word_hashes import Words, find_words, mix, separator_table, small_batches

#: Bytes that end a piece of text; phrases don't cross them.  Spaces and tabs part words within it.
PIECE_ENDS = np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)
IN_WORD = separator_table(np.array([b for b in range(128) if b not in (9, 32) and b not in PIECE_ENDS]))
_ENDS_PIECE = np.isin(np.arange(256), PIECE_ENDS)
#: Share of the texts that proposes phrases.
SAMPLE_SHARE = 1 / 32
#: Bits of the bitmap of phrases, as a power of two: 16 MB.
BITMAP_BITS = 27
#: Bytes of text whose phrases a task counts at once.
COUNTED_BYTES = 1 << 22
#: Bytes of counted phrases that it keeps before it hands them on.
KEPT_BYTES = 1 << 25
#: Phrases that it hands on at once.
BATCH_PHRASES = 1 << 15
_BASE = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, phrase string, n_words int, count long"
#: Bits of a phrase's hash by which it is counted at first.
_KEY_BITS = 40


def _pieces(words: Words) -> np.ndarray:
    """Number of each word's piece."""
    ends = np.cumsum(_ENDS_PIECE[words.data], dtype=np.int32)[words.starts] if len(words.starts) else words.starts
    fresh = np.ones(len(words.rows), bool)
    fresh[1:] = (words.rows[1:] != words.rows[:-1]) | (ends[1:] != ends[:-1])
    return np.cumsum(fresh)


def _phrase_keys(words: Words, pieces: np.ndarray, salts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: whether a phrase of that length begins at each word, and its key."""
    total = np.zeros(len(words.hashes), np.uint64)
    for length in range(1, longest + 1):
        count = max(0, len(words.hashes) - length + 1)
        total = total[:count] * _BASE + words.hashes[length - 1:]
        yield pieces[:count] == pieces[length - 1:], mix(total + salts[words.rows[:count]] + np.uint64(length))


def _texts(words: Words, at: np.ndarray, length: int) -> pa.Array:
    """The phrases of ``length`` words that begin at the words ``at``, joined by single spaces."""
    sizes = words.ends - words.starts
    spans = np.stack([words.starts[at + i] for i in range(length)], axis=1)
    widths = np.stack([sizes[at + i] + (i < length - 1) for i in range(length)], axis=1)
    offsets = np.concatenate([[0], np.cumsum(widths.ravel())])
    source = np.arange(offsets[-1]) + np.repeat(spans.ravel() - offsets[:-1], widths.ravel())
    data = words.data[np.minimum(source, len(words.data) - 1)]
    last = offsets[1:].reshape(len(at), length)[:, :-1].ravel() - 1
    data[last] = 32
    return pa.StringArray.from_buffers(
        len(at), pa.py_buffer(offsets[::length].astype(np.int32)), pa.py_buffer(data))


def _holds(bitmap: np.ndarray, keys: np.ndarray, where: np.ndarray) -> np.ndarray:
    """Whether ``bitmap`` has the keys, looked up only ``where`` they could matter."""
    at = np.flatnonzero(where)
    bits = keys[at] >> np.uint64(64 - BITMAP_BITS)
    out = np.zeros(len(keys), bool)
    out[at] = bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
    return out


def _salts(langs: pa.Array) -> np.ndarray:
    return mix(np.array([zlib.crc32(lang.encode()) for lang in langs.to_pylist()], np.uint64))


def _parts(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple]:
    """Languages, words and phrase keys of slices of the texts."""
    for batch in batches:
        for part in small_batches(batch, 1, COUNTED_BYTES):
            words = find_words(part.column(1), IN_WORD)
            yield part.column(0), words, _phrase_keys(words, _pieces(words), _salts(part.column(0)), longest)


def _with_parts(valid: np.ndarray, held: np.ndarray | None) -> np.ndarray:
    """Where phrases have both their parts ``held``; words have no parts."""
    return valid if held is None else valid & held[:-1] & held[1:]


def _unpack(bitmap) -> np.ndarray | None:
    return None if bitmap is None else np.frombuffer(zlib.decompress(bitmap.value), np.uint8)


def _count_keys(proposed, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count by key all words and the phrases with both parts in the bitmap ``proposed``; without it, all phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = _unpack(proposed)
        for _, _, phrases in _parts(batches, longest):
            held = None
            for valid, keys in phrases:
                if bitmap is not None:
                    valid = _with_parts(valid, held)
                    held = _holds(bitmap, keys, valid)
                found, counts = np.unique(keys[valid] >> np.uint64(64 - _KEY_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "count"])
    return run


class _Totals:
    """Phrases that a task has met, each once however much text it reads, and how often they occurred."""

    def __init__(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.phrases: list[tuple[pa.Array, pa.Array, int]] = []
        self.bytes = 0

    def count(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add ``counts`` of distinct, sorted ``keys``; returns where they are new, for :meth:`name` to name in this order."""
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        self.counts[self.places[at[~new]]] += counts[~new]
        fresh = np.flatnonzero(new)
        self.keys = np.insert(self.keys, at[fresh], keys[fresh])
        self.places = np.insert(self.places, at[fresh], len(self.counts) + np.arange(len(fresh)))
        self.counts = np.concatenate([self.counts, counts[fresh]])
        return fresh

    def name(self, langs: pa.Array, phrases: pa.Array, length: int) -> None:
        self.phrases.append((langs, phrases, length))
        self.bytes += langs.nbytes + phrases.nbytes

    def rows(self) -> Iterator[pa.RecordBatch]:
        at = 0
        for langs, phrases, length in self.phrases:
            yield _count_rows(langs, phrases, length, self.counts[at:at + len(phrases)])
            at += len(phrases)


def _count_rows(langs: pa.Array, phrases: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [langs, phrases, pa.array(np.full(len(counts), length, np.int32)), pa.array(counts.astype(np.int64))],
        ["lang", "phrase", "n_words", "count"])


def _count_phrases(frequent, proposed, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count phrases in the bitmap ``frequent`` and those that counting with ``proposed`` left out, though both
    their parts are counted here; and the words of each language, as a null phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, before = _unpack(frequent), _unpack(proposed)
        totals = _Totals()
        for langs, words, phrases in _parts(batches, longest):
            yield _count_rows(langs, pa.nulls(len(langs), pa.string()), 0, np.bincount(words.rows, minlength=len(langs)))
            chosen = held = None
            for length, (valid, keys) in enumerate(phrases, 1):
                counted, possible = _with_parts(valid, held), _with_parts(valid, chosen)
                held = _holds(before, keys, counted)
                chosen = (possible & ~counted) | _holds(wanted, keys, possible)
                at = np.flatnonzero(chosen)
                found, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first[totals.count(found, counts)]]
                for a in range(0, len(at), BATCH_PHRASES):
                    some = at[a:a + BATCH_PHRASES]
                    totals.name(langs.take(pa.array(words.rows[some])), _texts(words, some, length), length)
            if totals.bytes >= KEPT_BYTES:
                yield from totals.rows()
                totals = _Totals()
        yield from totals.rows()
    return run


def _bitmap(keys: DataFrame) -> Broadcast:
    """The keys' leading bits as a bitmap, put together by Spark in chunks of 4 KB and sent to all tasks."""
    place = F.shiftright("key", _KEY_BITS - BITMAP_BITS) + 1
    chunks = keys.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for chunk, bits in chunks:
        begin = (chunk - 1) * len(bits)
        out[begin:begin + len(bits)] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(zlib.compress(out, 1))


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, text: str = "text",
                     lang: str = "lang", share: float = SAMPLE_SHARE) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``count`` of all phrases of up to ``longest`` words that
    occur ``least`` times or more in their language, and how many words each language has in all
    (``phrase`` null, ``n_words`` 0).

    Null texts are empty and a null language is ``und``.  Only A to Z are put in lower case.  All
    occurrences count, also those that overlap.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))

    def frequent(source: DataFrame, proposed: Broadcast | None, longest: int, bound: float) -> Broadcast:
        counts = source.mapInArrow(_count_keys(proposed, longest), "key long, count long").groupBy("key").agg(
            F.sum("count").alias("count"))
        return _bitmap(counts.where(F.col("count") >= bound))

    proposed = frequent(texts.sample(fraction=share, seed=1), None, longest - 1, max(2, least * share / 2))
    found = frequent(texts, proposed, longest, least)
    counted = texts.mapInArrow(_count_phrases(found, proposed, longest), _COUNTS)
    return (counted.groupBy("lang", "phrase", "n_words").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | F.col("phrase").isNull()))


def _whole(name: str) -> Column:
    return F.col(name).cast("decimal(18,0)")


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text",
                 lang: str = "lang", share: float = SAMPLE_SHARE) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase that occurs a times, cut into parts that occur l and r times among n words, scores
    1000 * a * n / (l * r), rounded down.  Its lowest-scoring cut counts, the first of equal ones.  A
    phrase that occurs only inside a longer one is left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``; ties rank by ``a``, then by the phrase.  Texts are read as in
    :func:`frequent_phrases`.
    """
    found = materialize(frequent_phrases(documents, least, longest, text, lang, share))
    totals = found.where("phrase is null").select("lang", F.col("count").alias("n"))
    counts = found.where("phrase is not null")
    phrases = counts.where("n_words > 1").withColumnRenamed("count", "a")

    def part(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("count").alias(name))

    inside = phrases.where("n_words > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)"))).alias("phrase"))
    absorbed = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(absorbed, ["lang", "phrase"], "left").where("longer is null or longer < a")
    cuts = (kept.select("lang", "phrase", "n_words", "a", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
            .withColumn("l_part", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("r_part", F.expr("substring_index(phrase, ' ', cut - n_words)"))
            .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(F.broadcast(totals), "lang")
            .withColumn("above", F.lit(1000).cast("decimal(4,0)") * _whole("a") * F.col("n").cast("decimal(16,0)"))
            .withColumn("below", _whole("l") * _whole("r")).withColumn("score", F.expr("above div below")))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
