"""What each stage of the corpus pipeline keeps, over made-up documents with columns named like the stages' own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from driftguard.llm import decontamination, language_id

STAGES = dict(corpus_pipeline.STAGES)
EXTRA = ["mixing", "mixing_tokens", "mixing_topic", "place_0", "document", "words", "leaks", "key1", "found"]


def _text(rng: random.Random, letters: str, words: int = 60) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    rng = random.Random(6)
    folder = str(tmp_path_factory.mktemp("tables"))
    item = _text(rng, "abcdef", 30)
    texts = {k: (_text(rng, "abcdef" if k % 2 else "uvwxyz"), "aa" if k % 2 else "zz") for k in range(100)}
    texts |= {200: (texts[7][0] + " more", "aa"), 201: (f"{texts[9][0][:100]} {item} end", "aa"), 202: (None, "aa"), 203: ("12 34 --", "zz"), 204: ("", None)}
    rows = [(i, text, lang, f"s{i % 3}", 1, *("clash" for _ in EXTRA)) for i, (text, lang) in texts.items()]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {', '.join(f'{name} string' for name in EXTRA)}")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder


@pytest.mark.parametrize(("stage", "gone"), [("language ID", {202, 203, 204}), ("near duplicates", {200}), ("benchmark decontamination", {201})])
def test_a_stage_drops_what_it_should_and_nothing_else(spark, inputs, stage, gone):
    docs, folder = inputs
    kept = STAGES[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == gone


def test_mixing_keeps_rows_as_they_are(spark, inputs):
    docs, folder = inputs
    kept = STAGES["source mixing"](spark, docs, folder)
    assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0 and 60 < kept.count() < 105


def test_whole_pipeline_and_no_rows(spark, inputs):
    docs, folder = inputs
    stored = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert 50 < len(stored) and not stored & {200, 201, 202, 203, 204}
    for stage in STAGES.values():
        assert stage(spark, docs.limit(0), folder).collect() == []


def test_scattered_agreement_is_no_leak(spark):
    """18 words of 72 agree, but never more than 8 within 24; a copy with a quarter of its words replaced is a leak."""
    item = [f"w{k}" for k in range(72)]
    scattered = [word if k % 24 < 8 and (k // 24 < 2 or k % 24 < 2) else f"x{k}" for k, word in enumerate(item)]
    replaced = [f"x{k}" if k % 4 == 0 else word for k, word in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(scattered)), (2, " ".join(replaced))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert sum(a == b for a, b in zip(item, scattered)) == 18
    assert [r.doc_id for r in decontamination.drop_leaked(docs, benchmark).collect()] == [1]


def test_as_many_languages_as_there_are(spark):
    rng = random.Random(8)
    alphabets = ["".join(chr(0x4E00 + 9 * lang + k) for k in range(9)) for lang in range(400)]
    docs = spark.createDataFrame([(f"l{lang}", _text(rng, alphabet, 40)) for lang, alphabet in enumerate(alphabets) for _ in range(3)], "lang string, text string")
    model = language_id.fit_language_model(docs)
    found = docs.select("lang", language_id.language_of(model, "text")["lang"].alias("found"))
    assert len(model.languages) == 400 and found.where("lang = found").count() > 1150
