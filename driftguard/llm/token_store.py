"""Token ids of a document collection in ORC files.

Each row holds one document: its id, its token ids (32-bit integers, run-length encoded by the format) and its
place in the sequence of all tokens. Rows lie in ascending order of document id, file after file, so readers can
skip files, stripes and row groups by their ranges and find single documents through Bloom filters, and stripes
can be read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftguard.llm.encoding import TEXT_BYTES_A_CALL, encoder_for
from driftguard.llm.words import batches_by_size

STRIPE_BYTES = 64 << 20
ROW_INDEX_STRIDE = 1000


def _encode_batches(definition: Broadcast, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file_no, before = encoder_for(definition.value), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in batches_by_size(whole, "text", TEXT_BYTES_A_CALL):
                ids, counts = encoder.encode(batch.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                offsets = np.concatenate(([0], np.cumsum(counts + 1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(len(batch), file_no, np.int32)), pa.array(before + offsets[:-1]), pa.array(counts + 1), pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids, pa.int32()))],
                    ["doc_id", "file_no", "file_start", "n_tokens", "ids"],
                )
                before += int(offsets[-1])

    return encode


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path``, a folder that must not exist.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library, read where this function is called. A null
    text counts as empty: its row holds ``end_id`` alone. Rows without id come first; rows that share an id keep
    together, in the order of a hash of their text. An empty input makes an empty table.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    by_id = F.col("doc_id").asc_nulls_first()
    (
        rows.repartitionByRange(by_id).sortWithinPartitions(by_id, F.xxhash64("text"))
        .mapInArrow(_encode_batches(definition, end_id), "doc_id bigint, file_no int, file_start bigint, n_tokens bigint, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", ROW_INDEX_STRIDE).option("orc.stripe.size", STRIPE_BYTES)
        .orc(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (how many ids all documents before it have), ``n_tokens`` and
    ``ids``. Filters on ``doc_id`` and the choice of columns reach the files."""
    table = spark.read.schema("doc_id bigint, file_no int, file_start bigint, n_tokens bigint, ids array<int>").orc(path)
    files = table.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    starts = files.select("file_no", (F.sum("size").over(Window.orderBy("file_no")) - F.col("size")).alias("before"))
    return table.join(F.broadcast(starts), "file_no").select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids")
