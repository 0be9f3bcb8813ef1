"""Drawing documents that look like a target, against plain Python over made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from driftguard.llm import target_resampling
from driftguard.llm.target_resampling import Features, WordDictionary, draw_like_target

ODD = {1: None, 2: "", 3: " .,\n", 4: "Only", 5: "é-ü 12a\0b Ünd", 6: "x" * 3000 + " Y", 7: "same words " * 30, 8: "same words " * 30}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 5))) for _ in range(400)]
    return ODD | {k: rng.choice([" ", ", ", "\t"]).join(rng.choices(words, k=rng.randint(5, 90))) for k in range(10, 200)}


def _runs(text: str | None, longest: int) -> list[bytes]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return [b" ".join(words[k : k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1)]


@pytest.mark.parametrize("dictionary_words", [0, 50, 100_000])
def test_buckets_are_the_checksums_of_word_runs(texts, monkeypatch, dictionary_words):
    monkeypatch.setattr(target_resampling, "BLOCK_BYTES", 100)
    dictionary = WordDictionary(dictionary_words)
    for _ in range(8):  # later turns find the words that earlier ones taught
        found = Features(pa.array(texts.values()), dictionary, 3, 997)
        for place, text in enumerate(texts.values()):
            assert Counter(found.buckets[found.texts == place].tolist()) == Counter(zlib.crc32(run) % 997 for run in _runs(text, 3))
    learned = [WordDictionary(dictionary_words)]
    learned[0].waiting = {run: zlib.crc32(run) for text in texts.values() for run in _runs(text, 1)}
    learned[0]._learn()
    assert len(learned[0].payloads) <= dictionary_words
    assert np.array_equal(Features(pa.array(texts.values()), learned[0], 3, 997).buckets, found.buckets)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_python(spark, texts, longest):
    target = [texts[20], "same words again", None]
    here, there = (Counter(zlib.crc32(run) % 100 for text in side for run in _runs(text, longest)) for side in (texts.values(), target))
    size, target_size = here.total() + 100, there.total() + 100
    expected = {}
    for doc_id, text in texts.items():
        runs = [zlib.crc32(run) % 100 for run in _runs(text, longest)]
        weight = sum(math.floor(1000 * math.log((there[b] + 1) * size / ((here[b] + 1) * target_size))) for b in runs)
        noise = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[doc_id] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    usable = sorted((-expected[i][2], i) for i, text in texts.items() if len(_runs(text, 1)) >= 20)
    for rank, (_, doc_id) in enumerate(usable[: 30 * len(usable) // 100], 1):
        expected[doc_id][3] = rank
    rows = [(i, text, "clash", 1) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string, place int")
    drawn = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, max_run=longest, buckets=100)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in drawn.collect()} == expected


def test_repeated_missing_and_no_rows(spark, texts):
    docs = spark.createDataFrame([(7, ODD[7]), (7, ODD[7]), (None, ODD[7]), (None, None)], "doc_id bigint, text string")
    drawn = draw_like_target(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in drawn) == [0, 1, 2, 3]
    assert draw_like_target(docs.limit(0), docs).collect() == []
