"""From a raw document collection to a mixed, encoded training corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of input tables, and
returns a DataFrame. :func:`run` writes each stage's result to shared storage and hands it to the next, so a
failure repeats one stage at most. All stages but the last return the columns of ``documents`` unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftguard.llm import decontamination, language_id, mixing, near_duplicates, queries, token_store
from driftguard.llm.scratch import Scratch


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the collection's own labels teach; nulls and texts without letters go."""
    return language_id.keep_known_languages(docs, language_id.fit_language_model(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which large sources, languages and kinds of text weigh less than in the collection."""
    # The whole row travels in one column, so that no name of it clashes with those that the mixture adds.
    packed = docs.select(F.struct(docs["*"]).alias("document"), "doc_id", "text", "source", "lang")
    sized, mixture = queries.source_mixture(packed)
    return mixture.rate(sized).where(mixing.is_sampled(F.col("doc_id"), F.col("mixing.probability"))).select("document.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus as token ids, read back from its ORC files."""
    path = f"{Scratch(spark, 'corpus').path}/tokens"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    token_store.write_token_table(docs, path, tokenizer, queries.END_OF_DOCUMENT)
    return token_store.read_token_table(spark, path)


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token table", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the stored token table."""
    scratch, docs = Scratch(spark, "pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            scratch.remove(f"stage-{number - 1}")
    return docs
