"""Ranked search against plain Python that scores every document for every query, over made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from driftguard.llm import ranked_search
from driftguard.llm.ranked_search import search


def _terms(text: str | None) -> list[bytes]:
    return [word.lower() for word in re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode())]


def _expected(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    frequency, rows = Counter(term for _, c in counts for term in c), []
    for query_id, text in queries:
        scored = []
        for doc_id, c in counts:
            relative = 50 + 50 * c.total() * total // max(length, 1)
            weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) for t in set(_terms(text)) & set(c)}
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * relative)) for t, w in weight.items()), doc_id is not None, doc_id or 0, doc_id))
        rows += [(query_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1) if score < 0]
    return Counter(rows)


@pytest.fixture(scope="module")
def texts() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeéF7", k=rng.randint(1, 4))) for _ in range(300)]
    often = [1 / (k + 1) for k in range(300)]
    docs = [(k, " ".join(rng.choices(words, often, k=rng.randint(1, 80)))) for k in range(600)]
    docs += [(700 + k, docs[5][1]) for k in range(30)]  # many equal scores
    docs += [(None, docs[5][1]), (5, docs[5][1]), (800, None), (801, ""), (802, " -\n"), (803, "long " * 20000 + words[0])]
    queries = [(k, ", ".join(rng.choices(words, k=rng.randint(1, 40)))) for k in range(40)]
    return docs, [*queries, (7, docs[5][1]), (50, None), (51, "?"), (52, "unknownterm"), (None, "long a")]


@pytest.mark.parametrize(("shard", "queries_a_pass"), [(50_000, 2000), (40, 17)])
def test_search_equals_scoring_everything(spark, texts, monkeypatch, shard, queries_a_pass):
    monkeypatch.setattr(ranked_search, "QUERIES_A_PASS", queries_a_pass)
    docs, queries = texts
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        table = spark.createDataFrame([(i, text, 1, "x") for i, text in docs], "doc_id bigint, text string, score int, query string")
        found = search(table, spark.createDataFrame(queries, "item_id int, text string"), k=12, shard_documents=shard)
        assert Counter(map(tuple, found.collect())) == _expected(docs, queries, 12)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reading_stops_early():
    """Once the best documents are clear, the rest of the lists stays unread."""
    rng = np.random.default_rng(1)
    terms = np.tile(np.arange(3), 20_000)
    documents = np.repeat(np.arange(20_000), 3)
    shard = ranked_search.Shard.build(terms, documents, np.repeat(rng.pareto(1, 20_000) * 1000 + 1, 3).astype(np.int64), 3)
    looked_up, look_up = [], shard.look_up
    shard.look_up = lambda term, some: (looked_up.append(len(some)), look_up(term, some))[1]
    ranked_search.best_positions(shard, np.arange(3), 20_000, 10)
    assert sum(looked_up) < 1000


@pytest.mark.parametrize("depth", [1, 7])
def test_ties_with_the_last_place_are_found(monkeypatch, depth):
    monkeypatch.setattr(ranked_search, "_FIRST_DEPTH", depth)
    rng = np.random.default_rng(2)
    for _ in range(200):
        impacts = rng.integers(0, 4, (30, 5))  # few different values, so most scores tie
        documents, terms = np.nonzero(impacts)
        shard = ranked_search.Shard.build(terms, documents, impacts[documents, terms], 5)
        found, scores = ranked_search.best_positions(shard, np.arange(5), 30, 6)
        whole = impacts.sum(axis=1)
        wanted = np.flatnonzero(whole >= max(1, np.sort(whole)[-6]))
        assert set(wanted) <= set(found) and np.array_equal(scores, whole[found])


def test_no_rows(spark, texts):
    docs, queries = (spark.createDataFrame(rows[:5], f"{name} bigint, text string") for rows, name in zip(texts, ("doc_id", "item_id")))
    assert search(docs.limit(0), queries).collect() == search(docs, queries.limit(0)).collect() == []
