"""Passages that documents share word by word, found by seeds that grow.

Seeds are winnowed anchors: of every window of 13 words, the run of five words with the smallest hash. Two
documents that share a window share its anchor, so a join on anchors misses nothing. From each seed the match
grows both ways over all windows that have this anchor, as long as an earlier document has the same window;
windows that touch merge into maximal repeats. No pairs of documents are formed: each window is held against the
first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftguard.llm.scratch import Scratch
from driftguard.llm.words import Words, batches_by_size, read_words

MIN_WORDS = 13
ANCHOR_WORDS = 5


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all windows of 13 words, their codes, and the codes of their anchors."""
    windows, inside = words.windows(MIN_WORDS)
    places = np.flatnonzero(inside)
    runs = words.windows(ANCHOR_WORDS)[0]
    anchors = runs[places]
    for k in range(1, MIN_WORDS - ANCHOR_WORDS + 1):
        np.minimum(anchors, runs[places + k], out=anchors)
    return places, windows[places], anchors


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32), pa.array(values))


def _anchor_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in batches_by_size(whole, "text"):
            words = read_words(batch.column("text"))
            places, _, anchors = _windows(words)
            owner = words.documents()[places]
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), _lists(anchors[new].view(np.int64), owner[new], len(batch))], ["doc_id", "text_key", "anchors"])


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each document that have one of its ``seeds`` as their anchor."""
    for whole in batches:
        for batch in batches_by_size(whole, "text"):
            words = read_words(batch.column("text"))
            places, windows, anchors = _windows(words)
            owner = words.documents()[places]
            seeds, first = batch.column("seeds"), np.searchsorted(owner, np.arange(len(batch) + 1))
            chosen = np.zeros(len(anchors), bool)
            for row in range(len(batch)):
                at, to = first[row], first[row + 1]
                chosen[at:to] = np.isin(anchors[at:to], seeds[row].values.to_numpy().view(np.uint64))
            owner = owner[chosen]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), batch.column("text_key").take(pa.array(owner)), pa.array(windows[chosen].view(np.int64)), pa.array((places[chosen] - words.first[owner]).astype(np.int32))],
                ["doc_id", "text_key", "window", "place"],
            )


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents repeat an earlier one: ``doc_id``, ``text_key`` (a hash of the text) and ``places``, the first
    words of all windows of 13 words that a document with a smaller id has too. Documents without any are left out.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    key = ["doc_id", "text_key"]
    anchors = scratch.save(source.mapInArrow(_anchor_lists, "doc_id bigint, text_key bigint, anchors array<bigint>"), "anchors").select(*key, F.explode("anchors").alias("anchor"))
    shared = scratch.save(anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("anchor"), "shared")
    seeds = scratch.save(anchors.join(shared, "anchor").groupBy(*key).agg(F.collect_set("anchor").alias("seeds")), "seeds")
    scratch.remove("anchors", "shared")
    grown = scratch.save(source.join(seeds, key).select(*key, "text", "seeds").mapInArrow(_grown, "doc_id bigint, text_key bigint, window bigint, place int"), "grown")
    scratch.remove("seeds")
    first = scratch.save(grown.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("window", "first"), "first")
    found = scratch.save(grown.join(first, "window").where("doc_id > first").groupBy(*key).agg(F.collect_set("place").alias("places")), "places")
    scratch.remove("grown", "first")
    return found


def _kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, places in batches:
        kept, counts, removed, repeats = [], [], [], []
        for text, windows in zip(texts, places):
            words = (text.as_py() or "").encode().split()
            drop = np.zeros(len(words) + 1, np.int32)
            if windows.is_valid:
                starts = windows.values.to_numpy()
                drop[starts] += 1
                np.subtract.at(drop, np.minimum(starts + MIN_WORDS, len(words)), 1)
            covered = np.concatenate(([False], np.cumsum(drop[:-1]) > 0, [False]))
            edges = np.flatnonzero(covered[1:] != covered[:-1])
            if len(edges):
                bounds = [0, *edges.tolist(), len(words)]
                words_left = [word for a, b in zip(bounds[::2], bounds[1::2]) for word in words[a:b]]
            else:
                words_left = words
            kept.append(b" ".join(words_left))
            counts.append(len(words))
            removed.append(len(words) - len(words_left))
            repeats.append([{"start": int(a), "words": int(b - a)} for a, b in zip(edges[::2], edges[1::2])])
        yield pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "repeats", "text"],
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``deduplicated``: ``n_words``, ``n_removed``, ``repeats`` (first word and length of every
    maximal passage of 13 words or more whose windows an earlier document has) and ``text``, the words left, joined
    by one space.

    Words are taken as they are; a null text has none. Earlier means a smaller id: the first document with a passage
    keeps it. Rows that share an id don't take from each other, and rows without id neither give nor take. Repeats
    are judged on the input, not on what is left of it.
    """

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, repeats: array<struct<start: bigint, words: bigint>>, text: string>")
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _kept(batches)

    found = repeated_windows(docs, id_col, text_col).toDF("repeat_id", "repeat_key", "repeat_places")
    same = (docs[id_col].cast("bigint") == found["repeat_id"]) & (F.xxhash64(docs[text_col]) == found["repeat_key"])
    return docs.join(found, same, "left").select(docs["*"], kept(docs[text_col], found["repeat_places"]).alias("deduplicated"))
