"""Ranked search: the documents that match each of many queries best.

A document's score is the sum of what each query term adds to it (its impact), which grows with how often the term
occurs in the document and how rare it is elsewhere, and falls with the document's length. All arithmetic is in whole
numbers, so equal documents have equal scores on every machine.

Documents are searched in shards, each with a list of documents for every term, highest impact first. The Best Position
Algorithm (Akbarinia, Pacitti and Valduriez, 2007) reads a query's lists side by side and looks up each new document in
all of them at once. A look-up also tells the document's position in every list. No document that is still unseen can
score more than the impacts at the first unseen position of each list, so a list often counts as read further than it
was. Once that bound is below the k-th best score so far, the rest of the shard can't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from driftguard.llm.scratch import Scratch
from driftguard.llm.terms import folded
from driftguard.llm.words import batches_by_size, read_words

# Queries of one pass over the index, and documents and postings of one shard: bounds of what a worker holds.
QUERIES_A_PASS, QUERY_CHARS_A_PASS = 2000, 4 << 20
SHARD_DOCUMENTS, SHARD_POSTINGS = 50_000, 4_000_000
_FIRST_DEPTH = 64
_SALTS = 64


def term_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all terms, text after text, and where each text's terms begin."""
    words = read_words(folded(texts))
    return words.codes, words.first


@dataclass
class Shard:
    """Some documents' postings for the terms of the queries. ``lists[t]`` to ``lists[t + 1]`` are those of term ``t``, by falling
    impact in ``documents`` and ``impacts``, and by document in ``sorted_documents``, with ``positions`` in the former."""

    lists: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    sorted_documents: np.ndarray
    positions: np.ndarray

    @classmethod
    def build(cls, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_terms: int) -> Shard:
        """From postings in the order of documents."""
        by_impact = np.lexsort((-impacts, terms))
        lists = np.searchsorted(terms[by_impact], np.arange(n_terms + 1))
        by_document = np.argsort(terms, kind="stable")
        place = np.empty(len(terms), np.int64)
        place[by_impact] = np.arange(len(terms))
        return cls(lists, documents[by_impact], impacts[by_impact], documents[by_document], place[by_document])

    def look_up(self, term: int, documents: np.ndarray) -> np.ndarray:
        """The places of some documents in a term's list, those that are there."""
        start, end = self.lists[term], self.lists[term + 1]
        among = self.sorted_documents[start:end]
        at = np.minimum(np.searchsorted(among, documents), len(among) - 1)
        return np.where(among[at] == documents, self.positions[start + at], -1)


def best_positions(shard: Shard, terms: np.ndarray, n_documents: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a shard that can be among the ``k`` best of a query, with their scores.

    ``least`` is a score that a document must have to matter. The answer has every document of the shard that is among the
    ``k`` best, ties with the k-th included, and others.
    """
    terms = terms[shard.lists[terms] < shard.lists[terms + 1]]
    starts, ends = shard.lists[terms], shard.lists[terms + 1]
    position = starts.copy()  # the first unseen position of each list
    seen_places = [np.zeros(end - start + 1, bool) for start, end in zip(starts, ends)]
    seen, scores, found = np.zeros(n_documents, bool), np.zeros(n_documents, np.int64), []
    depth, step = 0, _FIRST_DEPTH
    while len(terms):
        unread = [shard.documents[max(start + depth, at) : min(start + depth + step, end)] for start, at, end in zip(starts, position, ends)]
        new = np.unique(np.concatenate(unread))
        new = new[~seen[new]]
        seen[new] = True
        found.append(new)
        for k_list, term in enumerate(terms):
            places = shard.look_up(term, new)
            there = places >= 0
            places = places[there]
            scores[new[there]] += shard.impacts[places]
            seen_places[k_list][places - starts[k_list]] = True
            # One place after the list's end is never seen, so there is always a first unseen one.
            position[k_list] += int(np.argmin(seen_places[k_list][position[k_list] - starts[k_list] :]))
        open_lists = position < ends
        bound = int(shard.impacts[position[open_lists]].sum())
        documents = np.concatenate(found)
        if len(documents) >= k:
            least = max(least, int(np.partition(scores[documents], len(documents) - k)[len(documents) - k]))
        if bound < least or not open_lists.any():
            break
        depth, step = depth + step, 2 * step
    documents = np.concatenate(found) if found else np.empty(0, np.int64)
    documents = documents[scores[documents] >= least]
    return documents, scores[documents]


@dataclass
class _Queries:
    """Queries of one pass: their ids, the codes of all their terms in order, and which of them each query has."""

    ids: list
    codes: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def read(cls, rows: list[Row]) -> _Queries:
        codes, first = term_codes(pa.array([row["text"] for row in rows], pa.string()))
        distinct, numbers = np.unique(codes, return_inverse=True)
        return cls([row["id"] for row in rows], distinct, [np.unique(numbers[a:b]) for a, b in zip(first[:-1], first[1:])])


def _passes(queries: DataFrame) -> Iterator[_Queries]:
    """All queries, as many at a time as a worker can hold."""
    rows, chars = [], 0
    for row in queries.toLocalIterator():
        if rows and (len(rows) == QUERIES_A_PASS or chars + len(row["text"] or "") > QUERY_CHARS_A_PASS):
            yield _Queries.read(rows)
            rows, chars = [], 0
        rows.append(row)
        chars += len(row["text"] or "")
    if rows:
        yield _Queries.read(rows)


def _postings(docs: DataFrame, codes: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which of the queries' terms it has how often."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_by_size(whole, "text"):
                found, first = term_codes(batch.column("text"))
                place = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
                asked = np.flatnonzero(codes[place] == found) if len(codes) else np.empty(0, np.int64)
                document = np.searchsorted(first, asked, "right") - 1
                pairs, counts = np.unique(document * len(codes) + place[asked], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(batch) + 1) * len(codes)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs % max(len(codes), 1), counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(read, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>")


def _search(postings: DataFrame, queries: _Queries, k: int, length_percent: int, shard_documents: int) -> DataFrame:
    """The best documents of each query among those that a task reads: ``query``, ``doc_id`` and ``score``."""
    documents, length = postings.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    frequency = np.zeros(len(queries.codes), np.int64)
    found = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row for each term asked for
    frequency[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    asked = queries.terms

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each query the best so far, with missing ids apart since they come before all others.
        best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))] * len(asked)
        for table in _shards(batches, shard_documents):
            ids, missing = table["doc_id"].fill_null(0).to_numpy(), table["doc_id"].is_null().to_numpy()
            terms, counts = (table[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            document = np.repeat(np.arange(len(table)), table["terms"].combine_chunks().value_lengths().to_numpy())
            relative = np.array([100 - length_percent + length_percent * n * documents // length for n in table["n_terms"].to_pylist()], np.int64)
            shard = Shard.build(terms, document, weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * relative[document])), len(weights))
            for query, its_terms in enumerate(asked):
                scores, *_ = best[query]
                places, new = best_positions(shard, its_terms, len(table), k, max(1, int(scores[-1])) if len(scores) == k else 1)
                if len(places):
                    merged = [np.concatenate(pair) for pair in zip(best[query], (new, ids[places], missing[places]))]
                    order = np.lexsort((merged[1], ~merged[2], -merged[0]))[:k]
                    best[query] = tuple(column[order] for column in merged)
        sizes = [len(scores) for scores, *_ in best]
        if sum(sizes):
            scores, ids, missing = map(np.concatenate, zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, mask=missing), pa.array(scores)], ["query", "doc_id", "score"])

    return postings.where(F.size("terms") > 0).mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def _shards(batches: Iterator[pa.RecordBatch], most_documents: int) -> Iterator[pa.Table]:
    """A task's documents in tables of bounded size."""
    some, documents, postings = [], 0, 0
    for batch in batches:
        some.append(batch)
        documents, postings = documents + len(batch), postings + len(batch.column("terms").flatten())
        if documents >= most_documents or postings >= SHARD_POSTINGS:
            yield pa.Table.from_batches(some)
            some, documents, postings = [], 0, 0
    if some:
        yield pa.Table.from_batches(some)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, length_percent: int = 50, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """The ``k`` best documents of every query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A query's terms count once each. Documents that share no term with it, or only terms that all documents have, aren't
    returned, so a query may have fewer rows or none; a null or empty text matches nothing. Equal scores go by ascending id,
    a missing id first; rows that repeat a document or a query each count. ``length_percent`` says how much a document's
    length matters. Other columns are neither read nor returned. All documents are searched, by each group of queries that
    fits a worker's memory in turn.
    """
    spark = docs.sparkSession
    scratch, texts = Scratch(spark, "search"), docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text"))
    id_type, answers = asked.schema["id"].dataType.simpleString(), None
    for number, some in enumerate(_passes(asked)):
        postings = scratch.save(_postings(texts, some.codes), f"postings-{number}")
        rows = _search(postings, some, k, length_percent, shard_documents)
        # Tasks hand in their best; a first choice in parts keeps the last one small however many tasks there were.
        for group in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS))], ["query"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
            rows = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(some.ids)), f"query bigint, query_id {id_type}")
        answer = scratch.save(rows.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score"), f"answers-{number}")
        scratch.remove(f"postings-{number}")
        answers = answer if answers is None else answers.union(answer)
    return answers if answers is not None else spark.createDataFrame([], f"query_id {id_type}, rank int, doc_id bigint, score bigint")
