"""How many tokens each document has, however long it is.

A call of the tokenizer holds all tokens of its text in memory, and a document of hundreds of megabytes would keep one
task busy long after all others. Long documents are therefore encoded in overlapping chunks, spread over all executors.
Two neighbouring chunks are joined where both begin a word at the same place of their overlap.

Such a place is a proven one. The split pattern of a byte-level tokenizer reads a text from left to right, and what it does
next depends only on the text from there on. So from a common place on, the later chunk is split as the whole text is, up to
its own last few characters, which might look different if the text went on. Where an overlap has no common place, as in
a very long word, the document is encoded again in larger chunks that overlap more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftguard.llm.encoding import TEXT_BYTES_A_CALL, encoder_for
from driftguard.llm.scratch import Scratch
from driftguard.llm.words import batches_by_size

CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 1 << 8
_WIDEN = 8
# How far the split pattern looks ahead of where a word begins: contractions such as 're have three characters.
_LOOKS_AHEAD = 3


def _count_batches(definition: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        for whole in batches:
            for batch in batches_by_size(whole, "text", TEXT_BYTES_A_CALL):
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(encoder.count(batch.column("text")))], ["doc_id", "n_bytes", "n_tokens"])

    return count


def _cut(chunk: int, overlap: int):
    """Chunks of ``chunk`` characters with ``overlap`` more on both sides."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                for number, start in enumerate(range(0, len(text), chunk)):
                    begin, end = max(0, start - overlap), start + chunk + overlap
                    yield pa.RecordBatch.from_pylist([{"row": row, "chunk": number, "begin": begin, "last": start + chunk >= len(text), "text": text[begin:end]}])

    return cut


def _encode_chunks(definition: Broadcast, chunk: int, overlap: int):
    """For each chunk its tokens, and for the overlaps at its ends where words begin and how many tokens are before each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        ahead = max(_LOOKS_AHEAD, encoder.longest_added)
        for batch in batches:
            for part in batch.to_pylist():
                encoded = encoder.tokenizer.encode(part["text"], add_special_tokens=False)
                words = np.array(encoded.word_ids, np.int64)
                tokens = np.flatnonzero(np.diff(words, prepend=-1))
                places = np.array([start for start, _ in encoded.offsets], np.int64)[tokens]
                if not part["last"]:
                    sure = places <= len(part["text"]) - ahead
                    tokens, places = tokens[sure], places[sure]
                places = places + part["begin"]
                row = {"row": part["row"], "chunk": part["chunk"], "n_tokens": len(words)}
                for side, border in (("left", part["chunk"] * chunk), ("right", (part["chunk"] + 1) * chunk)):
                    shared = (places >= border - overlap) & (places <= border + overlap) & (border > 0)
                    row[side] = [{"place": p, "tokens": t} for p, t in zip(places[shared].tolist(), tokens[shared].tolist())]
                yield pa.RecordBatch.from_pylist([row], _ENCODED)

    return encode


_BORDER = pa.list_(pa.struct([("place", pa.int64()), ("tokens", pa.int64())]))
_ENCODED = pa.schema([("row", pa.int64()), ("chunk", pa.int64()), ("n_tokens", pa.int64()), ("left", _BORDER), ("right", _BORDER)])
_ENCODED_DDL = "row bigint, chunk bigint, n_tokens bigint, left array<struct<place bigint, tokens bigint>>, right array<struct<place bigint, tokens bigint>>"


def _spliced(parts: DataFrame) -> DataFrame:
    """Each document's tokens from those of its chunks: ``row`` and ``n_tokens``, null if two chunks can't be joined."""
    earlier = parts.select("row", (F.col("chunk") + 1).alias("chunk"), F.col("n_tokens").alias("before_tokens"), F.col("right").alias("ends"))
    later = parts.select("row", "chunk", F.col("left").alias("begins"))
    place = F.array_min(F.array_intersect("ends.place", "begins.place"))
    before = lambda side: F.get(F.filter(side, lambda at: at["place"] == F.col("place")), F.lit(0))["tokens"]
    borders = earlier.join(later, ["row", "chunk"]).withColumn("place", place)
    # At a border, the earlier chunk's tokens after the common place and the later one's before it are counted too often.
    twice = borders.select("row", F.lit(0).alias("n_tokens"), (F.col("before_tokens") - before("ends") + before("begins")).alias("twice"), F.col("place").isNull().alias("apart"))
    whole = parts.select("row", "n_tokens", F.lit(0).alias("twice"), F.lit(False).alias("apart"))
    sums = whole.union(twice).groupBy("row").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("twice").alias("twice"), F.bool_or("apart").alias("apart"))
    return sums.select("row", F.when(~F.col("apart"), F.col("n_tokens") - F.col("twice")).alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """Each document's ``doc_id``, ``n_bytes`` of its text in UTF-8, and ``n_tokens``, as the ``tokenizers`` library counts them
    for the whole text without special tokens of its own. A special token's name inside a text is that token.

    A null or empty text has none of either. Repeated and missing ids give a row each; other columns are neither read nor
    returned. Texts over ``chunk_chars`` are encoded in chunks if the tokenizer is a byte-level one with the usual split
    pattern, and whole otherwise. ``tokenizer_file`` is read where this function is called.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    definition = spark.sparkContext.broadcast(content)
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"), F.coalesce(text, F.lit("")).alias("text"))
    counted = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    if not encoder_for(content).by_word:
        return rows.mapInArrow(_count_batches(definition), counted)
    is_long = F.length("text") > chunk_chars
    short = rows.where(~is_long).mapInArrow(_count_batches(definition), counted)

    scratch = Scratch(spark, "token-counts")
    long = open_rows = scratch.save(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long")
    turn, found = 0, None
    while open_rows.take(1):
        chunks = open_rows.select("row", "text").mapInArrow(_cut(chunk_chars, overlap_chars), "row bigint, chunk bigint, begin bigint, last boolean, text string")
        parts = scratch.save(chunks.repartition("row", "chunk").mapInArrow(_encode_chunks(definition, chunk_chars, overlap_chars), _ENCODED_DDL), f"parts-{turn}")
        joined = scratch.save(_spliced(parts), f"joined-{turn}")
        found = joined.where("n_tokens is not null") if found is None else found.union(joined.where("n_tokens is not null"))
        open_rows = long.join(joined.where("n_tokens is null").select("row"), "row")
        turn, chunk_chars, overlap_chars = turn + 1, _WIDEN * chunk_chars, _WIDEN * overlap_chars
    return short if found is None else short.union(long.join(found, "row").select("doc_id", "n_bytes", "n_tokens"))
