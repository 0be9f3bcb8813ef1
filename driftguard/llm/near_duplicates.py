"""Near-duplicate documents by fast similarity sketching.

Documents are compared by their sets of five-word shingles. A sketch of 160 coordinates stands for each set:
in rounds, every shingle is hashed into one coordinate, and each coordinate keeps the smallest hash of the first
round that reached it. One or two rounds fill the sketch of an ordinary text, and as many extra rounds, one for
each coordinate, guarantee that the sketch of the shortest text fills too, so that two sketches agree in each
coordinate with a chance equal to the similarity of the sets (Dahlgaard, Knudsen and Thorup, 2017).

Sketches that agree in all five coordinates of any of 32 bands make a candidate pair; a pair at the least
similarity of 0.75 is missed once in 6,000 times, one at 0.8 once in 300,000. Candidates are confirmed on the
full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from driftguard.llm.components import connected_components
from driftguard.llm.scratch import Scratch
from driftguard.llm.words import BLOCK_BYTES, Words, batches_by_size, mix, read_words

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 5
COORDINATES = BANDS * BAND_ROWS
# How often each bucket is compared with one of its sets before all that is still apart is compared.
STAR_TURNS = 2
# Of the 128 sketch bits that two documents compare first, those at the least similarity differ in 16 on average
# with a deviation of 3.7; more than 40 differ once in 10^9 times.
MOST_BITS_APART = 40

# The same for sketches of 2048 bits: 256 on average, a deviation of 15, and more than 335 once in 10^7 times.
WIDE_BITS, MOST_WIDE_BITS_APART = 2048, 335

# How many of its rarer shingles an entry of a set keeps, to tell whether a pair has met before.
SHINGLES_BEFORE = 16

# Rows whose sketches are made at a time: a wide one takes 16 KB until only its bits are kept.
ROWS_A_PART = 256

_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, sorted, end to end, and where each document's begin. A document of
    fewer words has one shingle, its whole sequence."""
    codes, inside = words.windows(size)
    for k in range(1, size):
        short = words.first[:-1][words.counts == k]
        if len(short):
            codes[short] = words.windows(k)[0][short]
            inside[short] = True
    owner = words.documents()[inside]
    codes = codes[inside]
    first = np.searchsorted(owner, np.arange(len(words.first)))
    for at, to in zip(first[:-1], first[1:]):
        codes[at:to].sort()
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.searchsorted(owner[new], np.arange(len(words.first)))


def sketches(codes: np.ndarray, first: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates for each set; coordinates of an empty set are all ones."""
    count = len(first) - 1
    owner = np.repeat(np.arange(count), np.diff(first))
    unfilled = np.flatnonzero(np.diff(first))
    best = np.full((count, size), _EMPTY)
    value_bits = 64 - (2 * size - 1).bit_length()  # the bits above hold the round
    for turn in range(2 * size):
        if not len(codes):
            break
        hashes = mix(codes, turn)
        place = ((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32) if turn < size else turn - size
        value = (hashes & np.uint64(2**value_bits - 1)) | np.uint64(turn << value_bits)
        np.minimum.at(best.reshape(-1), owner * size + np.asarray(place).astype(np.int64), value)
        filled = (best[unfilled] != _EMPTY).all(axis=1)
        if filled.any():
            unfilled = unfilled[~filled]
            wanting = np.isin(owner, unfilled)
            codes, owner = codes[wanting], owner[wanting]
    return best


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in batches_by_size(whole, "text", BLOCK_BYTES):
            codes, first = shingle_sets(read_words(batch.column("text"), lower=True))
            sketch = sketches(codes, first)
            bands = np.zeros((len(batch), BANDS), np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands ^ sketch[:, row::BAND_ROWS], row)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64), BAND_ROWS)
            bits = np.packbits((sketch[:, :128] & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(codes, seed), dtype=np.uint64))) for seed in (501, 502)]
            key1, key2 = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.diff(first)),
                    pa.array(key1),
                    pa.array(key2),
                    pa.array(bits[:, 0]),
                    pa.array(bits[:, 1]),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                ],
                ["id", "n_shingles", "key1", "key2", "bits1", "bits2", "bands"],
            )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for whole in batches:
        for batch in batches_by_size(whole, "text_a", BLOCK_BYTES):
            for part in batches_by_size(batch, "text_b", BLOCK_BYTES):
                sets_a = shingle_sets(read_words(part.column("text_a"), lower=True))
                sets_b = shingle_sets(read_words(part.column("text_b"), lower=True))
                similar = np.zeros(len(part), bool)
                for k in range(len(part)):
                    a = sets_a[0][sets_a[1][k] : sets_a[1][k + 1]]
                    b = sets_b[0][sets_b[1][k] : sets_b[1][k + 1]]
                    both = np.concatenate((a, b))
                    both.sort()
                    common = int(np.count_nonzero(both[1:] == both[:-1]))
                    similar[k] = 100 * common >= MIN_SIMILARITY_PERCENT * (len(a) + len(b) - common) and common > 0
                yield part.select(["a", "b"]).filter(pa.array(similar))


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a, b = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a bigint, b bigint")


def _sets_in_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingle sets of a few texts at a time, so that memory doesn't grow with the rows of a batch."""
    for at in range(0, len(texts), ROWS_A_PART):
        rows = pa.RecordBatch.from_arrays([texts.slice(at, ROWS_A_PART)], ["text"])
        for part in batches_by_size(rows, "text", BLOCK_BYTES):
            yield shingle_sets(read_words(part.column("text"), lower=True))


@F.arrow_udf(ArrayType(LongType()))
def _shingles(texts: pa.Array) -> pa.Array:
    lists = [pa.ListArray.from_arrays(first.astype(np.int32), codes.view(np.int64)) for codes, first in _sets_in_parts(texts)]
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(LongType()))
def _wide_bits(texts: pa.Array) -> pa.Array:
    parts = [np.packbits((sketches(*sets, WIDE_BITS) & np.uint64(1)).astype(bool), axis=1) for sets in _sets_in_parts(texts)]
    bits = np.concatenate([np.empty((0, WIDE_BITS // 8), np.uint8), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(0, bits.size + 1, bits.shape[1], dtype=np.int32), bits.ravel())


def _pairs_by_rare_shingles(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of different components that can be similar enough, among ``sets``.

    Order the shingles of every set by how many sets have them, rarest first. Where two sets that are similar enough
    first have one in common, each must still have as many to come as the two share at least. Those of near copies
    that differ too much are mostly their own, so that few such copies meet, and those that do are compared by long
    sketches before their texts are. Each entry also knows the shingles just before it: a pair that has one of these
    in common has met there already and isn't made again.
    """
    open_texts = texts.join(sets.select("id"), "id", "left_semi")
    shingles = open_texts.select("id", F.explode(_shingles("text")).alias("shingle")).distinct()
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = shingles.join(shared, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle")))["shingle"].alias("rare"))
    percent = MIN_SIMILARITY_PERCENT
    wide = open_texts.select("id", _wide_bits("text").alias("wide"))
    first = ordered.join(sets, "id").join(wide, "id").select(
        "id", "n", "component_id", "bits1", "bits2", *(F.coalesce(F.col("wide")[k], F.lit(0)).alias(f"wide{k}") for k in range(WIDE_BITS // 64)),
        "rare", F.posexplode(F.expr(f"slice(rare, 1, greatest(0, size(rare) - int(ceil({percent} * n / 100)) + 1))")).alias("place", "shingle"),
    ).withColumn("to_come", F.expr("size(rare) - place")).withColumn(
        "before", F.expr(f"slice(rare, greatest(place - {SHINGLES_BEFORE} + 1, 1), least(place, {SHINGLES_BEFORE}))")
    ).drop("rare", "place")
    smaller = first.where(f"to_come >= int(ceil({2 * percent} * n / {100 + percent}))")
    ahead = "(x.n < y.n or x.n = y.n and x.id < y.id) and x.component_id != y.component_id"
    enough = f"{100 + percent} * least(x.to_come, y.to_come) >= {percent} * (x.n + y.n)"
    apart = " + ".join(f"bit_count(x.wide{k} ^ y.wide{k})" for k in range(WIDE_BITS // 64))
    alike = f"{_plausible('x', 'y')} and {apart} <= {MOST_WIDE_BITS_APART}"
    pairs = smaller.alias("x").join(first.alias("y"), F.expr(f"x.shingle = y.shingle and {ahead} and {enough} and {alike} and not arrays_overlap(x.before, y.before)"))
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _plausible(a: str, b: str) -> str:
    """Condition on two entries of a bucket that every pair of similar enough sets meets."""
    return (
        f"100 * least({a}.n, {b}.n) >= {MIN_SIMILARITY_PERCENT} * greatest({a}.n, {b}.n) "
        f"and bit_count({a}.bits1 ^ {b}.bits1) + bit_count({a}.bits2 ^ {b}.bits2) <= {MOST_BITS_APART}"
    )


def _first_of_mixed_buckets(entries: DataFrame, turn: int) -> DataFrame:
    """For each bucket with sets of several components, the one that comes first in the random order of a turn."""
    ranked = F.struct(F.xxhash64(F.lit(turn), "id").alias("rank"), "id", "n", "bits1", "bits2", "component_id")
    first = entries.groupBy("bucket").agg(F.min(ranked).alias("first"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    return first.where("low < high").select("bucket", "first")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked by near-duplicate pairs, directly or through others.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id it can reach, its own included) and ``kept`` (true for the document that names its group).
    Upper-case A-Z count as lower case. A null text, or one without words, has no shingles and is linked with
    nothing. Rows that share an id are one document; a row without id is linked with nothing and kept, and has no
    ``component_id``.

    Exact copies merge first, by a 128-bit hash of their sets. Within a band's bucket each set is then compared
    only with one set of the bucket, and once more with another, which joins most of a group of near copies. What is still apart afterwards and
    shares a bucket is compared wherever two sets have rare shingles in common, as similar sets must, so no link
    that could join two groups is left out.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signatures = scratch.save(
        source.mapInArrow(_signatures, "id bigint, n_shingles bigint, key1 bigint, key2 bigint, bits1 bigint, bits2 bigint, bands array<bigint>"),
        "signatures",
    )
    usable = signatures.where("n_shingles > 0 and id is not null")
    sets = usable.groupBy("key1", "key2").agg(F.min("id").alias("id"), F.any_value("n_shingles").alias("n"), *(F.any_value(x).alias(x) for x in ("bits1", "bits2", "bands")))
    entries = sets.select("id", "n", "bits1", "bits2", F.explode("bands").alias("bucket"), F.col("id").alias("component_id"))
    texts = near = None
    for turn in range(STAR_TURNS):
        with_first = scratch.save(entries.join(_first_of_mixed_buckets(entries, turn), "bucket"), f"buckets-{turn}")
        stars = with_first.alias("x").where("x.component_id != first.component_id and " + _plausible("x", "first"))
        if texts is None:
            texts = scratch.save(source.join(with_first.select("id").distinct(), "id", "left_semi").dropDuplicates(["id", "text"]), "texts")
        found = scratch.save(_confirm(stars.select(F.col("first.id").alias("a"), F.col("x.id").alias("b")).distinct(), texts), f"near-{turn}")
        near = found if near is None else near.union(found)
        components = connected_components(near, scratch, f"stars-{turn}")
        entries = with_first.drop("first", "component_id").join(components, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))

    entries = scratch.save(entries, "apart")
    open_ = entries.join(_first_of_mixed_buckets(entries, 0).select("bucket"), "bucket", "left_semi").drop("bucket").distinct()
    more = scratch.save(_confirm(_pairs_by_rare_shingles(open_, texts), texts), "more")
    components = connected_components(near.union(more), scratch)

    copies = sets.select("key1", "key2", "id").join(components, "id", "left").select("key1", "key2", F.coalesce("component_id", "id").alias("group"))
    known = signatures.select("id", "n_shingles", "key1", "key2").join(copies, ["key1", "key2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("group"))).otherwise(F.col("id"))
    return known.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of :func:`near_duplicate_groups`, with all its columns unchanged: the document with the
    smallest id, and of rows that share this id any one. Rows without id, and texts without words, all stay."""
    groups = near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), id_col, text_col).groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows"), F.max("n_shingles").alias("n_shingles")
    )
    id_ = docs[id_col].cast("bigint")
    dropped = groups.where("not kept").select(F.col("doc_id").alias("dropped_id"))
    repeated = groups.where("kept and rows > 1 and n_shingles > 0").select(F.col("doc_id").alias("repeated_id"))
    stay = docs.join(dropped, id_ == dropped["dropped_id"], "left_anti")
    once = stay.join(repeated, id_ == repeated["repeated_id"], "left_anti")
    return once.union(stay.join(repeated, id_ == repeated["repeated_id"], "left_semi").dropDuplicates([id_col]))
