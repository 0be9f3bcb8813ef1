"""Ready-made runs of the operators over a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels``.

Each function takes the session and the folder, works on every row of its table, and returns one row for each.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from driftguard.llm import decontamination, language_id, main_text, mixing, near_duplicates, quality, ranked_search, repeated_passages, site_lines, suffix_tree, target_resampling, token_counts, token_store
from driftguard.llm.scratch import Scratch

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by its id, for holding out documents; a document without id is in fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that never saw the documents held out (a third of them)."""
    docs = _table(spark, tables, "documents").withColumn("held_out", _fold(F.col("doc_id"), 3) == 1)
    model = language_id.fit_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.language_of(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and which document stands for it."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables, "documents"))


@F.arrow_udf(LongType())
def _ids_checksum(ids: pa.Array) -> pa.Array:
    values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place and length in the stored token sequence, with a checksum of its ids as read back."""
    path = f"{Scratch(spark, 'tokens').path}/tokens"
    token_store.write_token_table(_table(spark, tables, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_DOCUMENT)
    stored = token_store.read_token_table(spark, path)
    return stored.select("doc_id", "start", "n_tokens", _ids_checksum("ids").alias("ids_crc32"))


def count_words(text: Column) -> Column:
    """Words of a text, as a measure of its tokens; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def text_kind(text: Column) -> Column:
    """What a text is about as far as its form tells: a listing, notation rich in symbols, a note, or prose."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]=", ""))
    return (
        F.when(text.contains(" | "), "listing").when(symbols * 20 > F.length(text), "notation")
        .when(F.length(text) < 300, "note").when(text.isNotNull(), "prose")
    )


def source_mixture(docs: DataFrame, keep_share: float = 0.8) -> tuple[DataFrame, mixing.Mixture]:
    """The documents with columns ``mixing_topic`` and ``mixing_tokens``, and a mixture that flattens the shares of
    sources, languages and topics."""
    sized = docs.select("*", text_kind(docs["text"]).alias("mixing_topic"), count_words(docs["text"]).alias("mixing_tokens"))
    margins = ["source", "lang", "mixing_topic"]
    totals = Scratch(docs.sparkSession, "mixing").save(sized.groupBy(*margins).agg(F.sum("mixing_tokens").alias("tokens")), "totals")
    targets = {name: mixing.tempered_shares(totals, name, F.col("tokens")) for name in margins}
    return sized, mixing.fit_mixture(totals, targets, F.col("tokens"), keep_share)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How often every document should be used to reach the target mixture, and whether it is in the sample."""
    sized, mixture = source_mixture(_table(spark, tables, "documents").select("doc_id", "text", "source", "lang"))
    rated = mixture.rate(sized)
    return rated.select(
        "doc_id", "source", "lang", F.col("mixing_topic").alias("topic"), F.col("mixing_tokens").alias("n_tokens"),
        F.col("mixing.rate").alias("rate"), F.col("mixing.probability").alias("probability"),
        mixing.is_sampled(F.col("doc_id"), F.col("mixing.probability")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain a benchmark item (``kept`` is false), how many, and how much of it agrees at best."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    marked = decontamination.mark_leaks(docs, decontamination.leaked_texts(docs, _table(spark, tables, "benchmark")))
    return marked.select(
        "doc_id", F.col("leaks").isNull().alias("kept"), F.coalesce(F.size(F.array_distinct("leaks.item")), F.lit(0)).alias("n_items"),
        F.coalesce(F.array_max("leaks.agreeing"), F.lit(0)).alias("agreeing_words"),
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a digest of the words left."""
    left = repeated_passages.remove_repeated_passages(_table(spark, tables, "documents").select("doc_id", "text"))
    return left.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed", F.sha2("deduplicated.text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality counts, probabilities and verdict for every document, by a model learned from ``labels``."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, _table(spark, tables, "labels"))
    judged = docs.select("doc_id", quality.quality_of(model, "text").alias("judged"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *(F.col(f"judged.{name}") for name in [*counts, "kept", "low_quality", "toxic"]))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    text = _table(spark, tables, "pages").select("page_id", "url", main_text.main_text_of("html").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


def pages_without_site_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's text without the lines that its site repeats, and how many lines went."""
    pages = site_lines.drop_site_lines(_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.size("site_text.lines").alias("n_lines"), "site_text.n_removed", F.array_join("site_text.lines", "\n").alias("text"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of every document by a suffix tree and by single words, both learned from the four fifths of
    the documents that aren't held out."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", (_fold(F.col("doc_id"), 5) == 1).alias("held_out"))
    scratch = Scratch(spark, "suffix-tree")
    tree = suffix_tree.fit_suffix_tree(docs.where(~F.col("held_out")), scratch)
    scored = suffix_tree.score_documents(docs, tree, scratch)
    return scored.select("doc_id", "held_out", "scored.n_tokens", "scored.n_known", F.lit(tree.n_tokens).cast("bigint").alias("train_tokens"), "scored.base_score", "scored.score")


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like the benchmark's, with every document's weight."""
    drawn = target_resampling.draw_like_target(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def documents_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, ranked."""
    found = ranked_search.search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")


def document_token_counts(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """How long every document is in bytes and tokens, and whether it has more than ``limit`` tokens."""
    counted = token_counts.count_tokens(_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
