"""Drawing the documents that look most like a target collection (importance resampling).

Every text is a bag of features: its runs of one or more consecutive words, hashed into buckets. A bucket that is
more frequent in the target than in the documents speaks for a document that has it; the sum over a document's
features is its log importance weight. Documents are drawn without replacement with chances in proportion to their
weights, by adding Gumbel noise to the logarithms and keeping the highest.

A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased. Words are found by an
Aho-Corasick automaton whose entries are words between delimiters and carry the word's CRC-32 and length. The CRC-32
of a run follows from the payloads of its words, so no run is ever spelt out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftguard.llm.scratch import Scratch
from driftguard.llm.terms import FOLD, SPACE
from driftguard.llm.words import BLOCK_BYTES, batches_by_size, text_bytes

BUCKETS = 10_000
# Words that a worker's automaton holds at most, and the longest of them; others are hashed where they occur.
DICTIONARY_WORDS, DICTIONARY_WORD_BYTES = 100_000, 40


class WordDictionary:
    """An automaton that learns the words of the texts it scans.

    Words it doesn't hold yet are hashed one by one and join it when there are enough of them to pay for building it
    again. What it holds decides how fast a text is read, never what is found.
    """

    def __init__(self, max_words: int = DICTIONARY_WORDS):
        import ahocorasick

        self.max_words = max_words
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.payloads = np.empty((0, 2), np.int64)
        self.waiting: dict[bytes, int] = {}

    def _learn(self) -> None:
        room = self.max_words - len(self.payloads)
        words = list(self.waiting.items())[:room]
        for number, (word, _) in enumerate(words, len(self.payloads)):
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        self.payloads = np.concatenate([self.payloads, np.array([(crc, len(word)) for word, crc in words], np.int64).reshape(-1, 2)])
        self.waiting.clear()

    def scan(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of ``text`` starts, and its payload: CRC-32 and length in bytes. ``text`` is folded and has a
        delimiter at both ends."""
        space = text == SPACE
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        numbers = np.full(len(starts), -1, np.int64)
        if len(self.payloads):
            found = np.fromiter(chain.from_iterable(self.automaton.iter(text.tobytes().decode("latin-1"))), np.int64).reshape(-1, 2)
            numbers[np.searchsorted(ends, found[:, 0])] = found[:, 1]
        payloads = np.stack([numbers, ends - starts], axis=1)
        known = numbers >= 0
        payloads[known] = self.payloads[numbers[known]]
        new = np.flatnonzero(~known)
        data, full = text.tobytes(), len(self.payloads) >= self.max_words
        for k, start, end in zip(new.tolist(), starts[new].tolist(), ends[new].tolist()):
            word = data[start:end]
            crc = self.waiting.get(word)
            if crc is None:
                crc = zlib.crc32(word)
                if not full and end - start <= DICTIONARY_WORD_BYTES:
                    self.waiting[word] = crc
            payloads[k, 0] = crc
        if len(self.waiting) > 1000 + len(self.payloads) // 2 or len(self.waiting) + len(self.payloads) >= self.max_words > len(self.payloads):
            self._learn()
        return starts, payloads


def _apply(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The product of a 32 by 32 bit matrix (a number for each column) with each value, over single bits."""
    product = np.zeros_like(values)
    for bit in range(32):
        product ^= np.where(values >> bit & 1, matrix[bit], 0)
    return product


# What a zero bit after a message does to its CRC-32: shift, and add the polynomial if a one falls out.
_ZERO_BIT = np.array([0xEDB88320, *(1 << bit for bit in range(31))], np.int64)


def join_checksums(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """The CRC-32 of each first message followed by its second, from their CRC-32s and the second's length."""
    moved, matrix = first.copy(), _ZERO_BIT
    for _ in range(3):
        matrix = _apply(matrix, matrix)
    for bit in range(int(second_bytes.max(initial=0)).bit_length()):
        longer = (second_bytes >> bit & 1).astype(bool)
        moved[longer] = _apply(matrix, moved[longer])
        matrix = _apply(matrix, matrix)
    return moved ^ second


class Features:
    """The hashed features of some texts: ``buckets``, and to which text each belongs; ``words`` counts each text's words."""

    def __init__(self, texts: pa.Array, dictionary: WordDictionary, max_run: int, buckets: int):
        data, offsets = text_bytes(texts)
        places, payloads = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
        for at, to in _pieces(data, offsets):
            # Each text keeps a delimiter to itself, so no word runs from one into the next.
            inner = offsets[(offsets > at) & (offsets < to)] - at
            block = np.insert(FOLD[data[at:to]], [0, *inner, to - at], SPACE)
            starts, found = dictionary.scan(block)
            moved = np.searchsorted(inner + np.arange(1, len(inner) + 1), starts, "left")
            places.append(starts - 1 - moved + at)
            payloads.append(found)
        first = np.searchsorted(np.concatenate(places), offsets, "left")
        self.words = np.diff(first)
        text_of = np.repeat(np.arange(len(texts)), self.words)
        last = np.repeat(first[1:], self.words)
        crcs, lengths = np.concatenate(payloads).T
        after_space = join_checksums(np.full(len(crcs), zlib.crc32(b" ")), crcs, lengths) if max_run > 1 else crcs
        runs, self.buckets, self.texts = crcs, [crcs % buckets], [text_of]
        for size in range(2, max_run + 1):
            whole = np.flatnonzero(np.arange(len(crcs)) + size <= last)
            runs = np.append(join_checksums(runs[: len(crcs) - size + 1], after_space[size - 1 :], lengths[size - 1 :] + 1), np.zeros(size - 1, np.int64))[: len(crcs)]
            self.buckets.append(runs[whole] % buckets)
            self.texts.append(text_of[whole])
        self.buckets, self.texts = np.concatenate(self.buckets), np.concatenate(self.texts)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Blocks of about ``BLOCK_BYTES`` that end between two words."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(end, at + BLOCK_BYTES)
        while to < end and FOLD[data[to]] != SPACE:
            to += 1
        yield at, to
        at = to


def bucket_counts(docs: DataFrame, text_col: str = "text", max_run: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket: ``bucket`` and ``features``, for buckets that have any.
    Each task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, counts = WordDictionary(), np.zeros(buckets, np.int64)
        for whole in batches:
            for batch in batches_by_size(whole, "text"):
                counts += np.bincount(Features(batch.column("text"), dictionary, max_run, buckets).buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, features bigint")
    return found.groupBy("bucket").agg(F.sum("features").alias("features"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", max_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """What a feature in each bucket adds to a document's weight: the logarithm, in thousandths, of how much more frequent
    the bucket is in the target, each bucket counting one feature more than it has."""
    counts = [np.zeros(buckets), np.zeros(buckets)]
    for side, table in zip(counts, (docs, target)):
        found = bucket_counts(table, text_col, max_run, buckets).toArrow()  # one row for each bucket at most
        side[found["bucket"].to_numpy()] = found["features"].to_numpy()
    here, there = counts
    ratios = (there + 1) * (here.sum() + buckets) / ((here + 1) * (there.sum() + buckets))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()])


def target_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", max_run: int = 1) -> DataFrame:
    """Each document's ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = WordDictionary()
        for whole in batches:
            for batch in batches_by_size(whole, "text"):
                found = Features(batch.column("text"), dictionary, max_run, len(gains))
                weight = np.bincount(found.texts, gains[found.buckets], len(batch)).astype(np.int64)
                counts = np.bincount(found.texts, minlength=len(batch))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (found.words, counts, weight))], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by a document's id and the seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    place = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(place)))


def _ranked(rows: DataFrame, order: list[Column], scratch: Scratch) -> DataFrame:
    """``rows`` with their ``place`` in the order, from 1. Rows are sorted in ranges, so none sees them all; only the number
    of rows in each range comes together."""
    row_id = F.monotonically_increasing_id()  # the task in the upper bits, the place within it in the lower 33
    stored = scratch.save(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row_id", row_id), "ranges")
    part = F.shiftright("row_id", 33)
    sizes = stored.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return stored.join(F.broadcast(starts), part == starts["part"]).withColumn("place", F.col("before") + F.col("row_id").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before", "row_id")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_run: int = 1, buckets: int = BUCKETS, seed: int = 2024,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``min_words`` words, those most like the target.

    Returns a row for every row of ``docs``: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (weight and
    noise, in thousandths) and ``rank``, from 1 for the highest score, null if not drawn. Equal scores go by ascending id; a
    missing id comes first. Rows that repeat an id are ranked one by one. A null or empty text has no features and weight 0.
    Without a target, rare features count for more. Other columns are neither read nor returned. Needs pyahocorasick on
    the executors.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    weighed = target_weights(docs, bucket_gains(docs, target, text_col, max_run, buckets), id_col, text_col, max_run)
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).withColumn("in_draw", F.col("n_words") >= min_words)
    scored = scratch.save(scored, "scores")  # sorting in ranges reads its rows twice
    placed = _ranked(scored, [F.desc("in_draw"), F.desc("score"), F.asc_nulls_first("doc_id")], scratch)
    wanted = placed.where("in_draw").count() * percent // 100
    rank = F.when(F.col("in_draw") & (F.col("place") <= wanted), F.col("place"))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
