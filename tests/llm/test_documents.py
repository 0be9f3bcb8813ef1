"""Operators on document tables, against brute force over small made-up rows with odd ones among them."""

from __future__ import annotations

import gc
import itertools
import math
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftguard.llm import decontamination, language_id, mixing, near_duplicates, quality, repeated_passages, suffix_tree, token_store
from driftguard.llm.scratch import Scratch

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, id string, seed int"


def _words(rng: random.Random, count: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: near copies in a chain, exact copies, shared passages, short, empty and missing ones."""
    rng, texts = random.Random(3), {}
    base = _words(rng, 120)
    for k in range(12):  # each copy changes one more word
        base[9 * k % 120] = f"changed{k}"
        texts[40 - k] = " ".join(base)
    passage = _words(rng, 20)
    for k in range(50, 60):
        texts[k] = " ".join([*_words(rng, rng.randint(0, 30)), *passage[: rng.randint(10, 20)], *_words(rng, 9)]) + "\n"
    texts |= {1: texts[52], 2: texts[52].upper(), 3: "one two", 4: "One\ttwo ", 5: "", 6: None, 7: " \n ", 8: "é ü x", 9: "long " * 30000}
    return texts


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves, a repeated row, and a row without id."""
    rows = [(i, t, "xx", "s", "kept", "clash", i) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, None, None, None)], SCHEMA)


def _shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:  # spread the smallest id along links until nothing changes
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
    assert group[40] == 29 and group[2] == 1


def test_rare_shingles_bring_all_similar_pairs_together(spark):
    rng, base = random.Random(8), _words(random.Random(7), 300)
    rows = []
    for k in range(60):  # made-up near copies, some similar enough and some not
        copy = list(base[: rng.randint(240, 300)])
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = f"own{rng.randrange(40)}"
        rows.append((k, " ".join(copy)))
    texts = spark.createDataFrame(rows, "id bigint, text string")
    sets = {k: {tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)} for k, text in rows}
    table = spark.createDataFrame([(k, len(s), k, 0, 0) for k, s in sets.items()], "id bigint, n bigint, component_id bigint, bits1 bigint, bits2 bigint")
    found = {frozenset(pair) for pair in near_duplicates._pairs_by_rare_shingles(table, texts).collect()}
    similar = {frozenset((a, b)) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert 0 < len(similar) < 60 * 59 / 2
    assert similar <= found


def test_one_row_of_each_group_stays_with_its_columns(docs):
    stay = near_duplicates.drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    ids = Counter(row.doc_id for row in stay.collect())
    assert ids[29] == ids[1] == ids[5] == ids[6] == ids[None] == 1 and not ids[40] and not ids[2] and not ids[4]


def test_sketches_estimate_similarity_and_fill_for_small_sets():
    rng = np.random.default_rng(5)
    common, own = rng.integers(0, 2**63, 600, np.uint64), rng.integers(0, 2**63, 200, np.uint64)
    sets = [np.sort(np.concatenate((common, own[:100]))), np.sort(np.concatenate((common, own[100:]))), common[:1]]
    rows = near_duplicates.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 1024)
    assert abs((rows[0] == rows[1]).mean() - 600 / 800) < 0.07
    assert (rows != np.uint64(2**64 - 1)).all()


def test_repeated_passages_match_every_window(docs, texts):
    first, words = {}, {i: (texts[i] or "").encode().split() for i in sorted(texts)}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    out = repeated_passages.remove_repeated_passages(docs)
    assert out.columns == [*docs.columns, "deduplicated"]
    for row in out.collect():
        if row.doc_id is not None:
            own, gone = words[row.doc_id], set()
            for k in range(len(own) - 12):
                if first[tuple(own[k : k + 13])] < row.doc_id:
                    gone |= set(range(k, k + 13))
            found = row.deduplicated
            assert found.text.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
            assert (found.n_words, found.n_removed) == (len(own), len(gone)) and sum(r["words"] for r in found.repeats) == len(gone)


def test_benchmark_items_are_found_with_words_replaced(spark, docs):
    rng = random.Random(8)
    items = [_words(rng, n, "mnopqrst") for n in (16, 30, 60, 5)]
    changed = [*items[1]]
    changed[7] = changed[19] = "other"
    leaked = {100: " ".join(items[0]), 101: "Before, " + ", ".join(changed).upper() + "!! after", 102: " ".join(_words(rng, 300) + items[2][10:50])}
    leaked[104] = "so: " + " ".join(items[3]) + "."
    clean = {103: " ".join(items[2][:9] + _words(rng, 40)), 105: " ".join([*items[3][:2], "other", *items[3][3:]])}  # a short phrase in common; a short item changed
    more = spark.createDataFrame([(i, t, "xx", "s", "", "", 0) for i, t in (leaked | clean).items()], SCHEMA)
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(9, None), (None, "")], "item_id bigint, text string")
    every = docs.union(more)
    stay = decontamination.drop_leaked(every, benchmark)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in every.collect()} - {r.doc_id for r in stay.collect()} == set(leaked)
    assert stay.count() == every.count() - len(leaked)
    assert decontamination.drop_leaked(every, benchmark.limit(0)).count() == every.count()


def test_benchmark_items_are_found_wherever_words_are_replaced(spark):
    copies, items = [], {size: [f"w{size}x{k}" for k in range(size)] for size in (10, 12, 15, 16)}
    for size, item in items.items():
        for places in itertools.combinations(range(size), size // 4):
            copies.append((len(copies), "before it " + " ".join("other" if k in places else word for k, word in enumerate(item)) + " after"))
    docs = spark.createDataFrame(copies, "doc_id int, text string")
    benchmark = spark.createDataFrame([(size, " ".join(item)) for size, item in items.items()], "item_id int, text string")
    assert decontamination.drop_leaked(docs, benchmark).count() == 0


class _Tree:
    """The suffix tree's probabilities by their definition, from plain counts."""

    def __init__(self, texts: list[str]):
        self.n = Counter()
        for text in texts:
            words = (*text.lower().split(), None)
            self.n.update(words[k : k + size] for size in range(1, 5) for k in range(len(words) - size + 1))
        self.words = [key[0] for key in self.n if len(key) == 1]
        self.unit = sum(self.n[w,] for w in self.words) + 0.5 * (len(self.words) + 1)
        self.states = {(): None}

    def rest(self, context: tuple) -> float | None:
        if context not in self.states:
            n, own = self.n[context], {w: self.n[*context, w] for w in self.words if self.n[*context, w] >= 2}
            rest = 1 - sum(c - 0.75 for c in own.values()) / max(n, 1)
            lower = {w: self.chance(context[1:], w) for w in own}
            gain = sum(c * math.log(((c - 0.75) / n + rest * lower[w]) / lower[w]) for w, c in own.items()) + (n - sum(own.values())) * math.log(rest)
            self.states[context] = rest if gain > 2 * len(own) else None
        return self.states[context]

    def chance(self, context: tuple, word: str | None) -> float:
        if not context:
            return (self.n[word,] + 0.5) / self.unit
        rest, lower, n = self.rest(context), self.chance(context[1:], word), self.n[*context, word]
        return lower if rest is None else rest * lower + ((n - 0.75) / self.n[context] if n >= 2 else 0)

    def score(self, text: str) -> float:
        words = (*text.lower().split(), None)
        return sum(math.log10(self.chance(words[max(0, k - 3) : k], word)) for k, word in enumerate(words))


# In a large corpus, most sequences are below the share that is sent, and the tables have many parts.
@pytest.mark.parametrize("sent_share,part_bytes", [(suffix_tree.SENT_SHARE, suffix_tree.PART_BYTES), (0.02, suffix_tree.PART_BYTES), (0.02, 500)])
def test_suffix_tree_is_a_distribution_and_beats_single_words(spark, monkeypatch, sent_share, part_bytes):
    monkeypatch.setattr(suffix_tree, "SENT_SHARE", sent_share)
    monkeypatch.setattr(suffix_tree, "PART_BYTES", part_bytes)
    rng = random.Random(2)
    follow = {w: rng.choices("abcdefgh", k=2) for w in "abcdefgh"}
    def text() -> str:
        word, out = "a", []
        for _ in range(60):
            out.append(word)
            word = rng.choice(follow[word])
        return " ".join(out)
    made = [(i, text() + " rare pair of words" * (i in (1, 2)), i % 4 == 0) for i in range(80)] + [(90, None, True), (91, "unseen A", True), (92, "a rare pair of words", True)]
    docs = spark.createDataFrame(made, "doc_id int, text string, score boolean")
    scratch = Scratch(spark, "test")
    tree = suffix_tree.fit_suffix_tree(docs.where("not score"), scratch)
    rows = {r.doc_id: r for r in suffix_tree.score_documents(docs, tree, scratch).collect()}
    held = [r.scored for i, r in rows.items() if r.score and i < 90]
    assert sum(s.score for s in held) > 0.7 * sum(s.base_score for s in held)
    assert (rows[90].scored.n_tokens, rows[90].scored.n_known, rows[91].scored.n_tokens, rows[91].scored.n_known) == (1, 1, 3, 2)
    exact = _Tree([t for _, t, score in made if not score])
    for i, t, _ in made:
        assert math.isclose(rows[i].scored.score, exact.score(t or ""), rel_tol=1e-6)
    for context in ((), ("a",), ("b", follow["b"][0]), ("rare", "pair")):  # over all known words and one for all others, chances sum to one
        assert math.isclose(sum(exact.chance(context, word) for word in [*exact.words, "unknown"]), 1, rel_tol=1e-6)


def test_longer_sequences_are_looked_up_only_if_their_parts_repeat():
    rng = random.Random(5)
    made = [" ".join(rng.choices([*"abcdefgh", *(f"once{k}" for k in range(400))], [50] * 8 + [1] * 400, k=40)) for _ in range(30)] + ["", "a"]
    texts = [(*text.split(), None) for text in made]
    [packed] = suffix_tree._pack([pa.RecordBatch.from_pydict({"row": list(range(len(made))), "text": made})])
    own = pa.Table.from_batches([packed])
    for size in (2, 3, 4):
        if size > 2:
            at, keys, which = suffix_tree._sequences(own, size - 1)
            own = suffix_tree._keep(own, at, keys, which, np.bincount(which, minlength=len(keys)) >= 2)
        n = Counter(text[k : k + size - 1] for text in texts for k in range(len(text) - size + 2))
        expected = Counter(text[k : k + size] for text in texts for k in range(len(text) - size + 1))
        expected = {key: count for key, count in expected.items() if size == 2 or min(n[key[1:]], n[key[:-1]]) >= 2}
        _, keys, which = suffix_tree._sequences(own, size)
        assert sorted(np.bincount(which, minlength=len(keys))) == sorted(expected.values())


def test_hashes_are_ordered_whatever_their_bits():
    high = np.random.default_rng(1).integers(0, 2**64, 500, np.uint64)
    for keys in (high, high >> np.uint64(55), np.repeat(high[:9], 50) + np.arange(450, dtype=np.uint64) % np.uint64(7), high[:1], high[:0]):
        assert (suffix_tree._order(keys) == np.argsort(keys, kind="stable")).all()


def test_stored_tables_leave_no_shuffle_files(spark, monkeypatch):
    folder = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0]

    def files() -> set[str]:
        return {name for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}

    left, before = [], files()

    def wait() -> None:  # Spark deletes them in the background, before unused plans are collected
        end = time.monotonic() + 10
        while files() - before and time.monotonic() < end:
            time.sleep(0.1)
        left.append(files() - before)

    monkeypatch.setattr(gc, "collect", wait)
    assert len(Scratch(spark, "test").save(spark.range(1000).repartition(4, "id"), "ids").collect()) == 1000
    assert left == [set()]


def test_sets_of_a_large_batch_take_little_memory():
    texts = pa.array([" ".join(_words(random.Random(k), 60)) for k in range(3000)] + [None, ""])
    for of_batch in (near_duplicates._shingles.func, near_duplicates._wide_bits.func):
        tracemalloc.start()
        whole = of_batch(texts)
        assert tracemalloc.get_traced_memory()[1] < 25 << 20
        tracemalloc.stop()
        assert whole.to_pylist() == [row for k in range(0, len(texts), 100) for row in of_batch(texts.slice(k, 100)).to_pylist()]
        assert len(of_batch(texts[:0])) == 0


def test_language_by_letters_seen(spark):
    rng = random.Random(4)
    made = [(i, " ".join(_words(rng, 12, letters)), lang) for i in range(120) for lang, letters in (("aa", "abcdeé"), ("bb", "cdefgh"))]
    docs = spark.createDataFrame([*made, (1, None, "aa"), (2, "12 34 !", "aa"), (3, "abc", None), (4, "", None)], "doc_id int, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 60"))
    rows = docs.where("doc_id >= 60 or text is null or lang is null or text like '12%'").select("text", "lang", language_id.language_of(model, "text").alias("p")).collect()
    assert all(r.p.lang == "und" and r.p.score == 0 for r in rows if not r.text or r.text[0] == "1")
    right = [r.p.lang == r.lang for r in rows if r.text and len(r.text) > 20]
    assert len(right) == 120 and sum(right) > 115 and all(0 <= r.p.score <= 1 for r in rows)
    assert language_id.keep_known_languages(docs, model).columns == docs.columns
    nothing = language_id.fit_language_model(docs.limit(0))
    assert {r.p.lang for r in docs.select(language_id.language_of(nothing, "text").alias("p")).collect()} == {"und"}


def test_quality_counts_and_verdict(spark):
    rng = random.Random(6)
    good = [(i, " ".join(_words(rng, 80)), 1, 0) for i in range(150)]
    bad = [(i, " ".join(w + "***" for w in _words(rng, 80)), 0, 0) for i in range(150, 250)]
    rude = [(i, " ".join(_words(rng, 70) + ["nastyword"] * 10), 1, 1) for i in range(250, 350)]  # made up for the test
    table = spark.createDataFrame([*good, *bad, *rude], "doc_id int, text string, quality int, toxic int")
    model = quality.fit_quality_model(table.where("doc_id % 5 != 0"), table.select("doc_id", "quality", "toxic"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a b c a b c d\nxé #|\n\nxé #|"), (-4, "same old line " * 40)], "doc_id int, text string")
    rows = {r.doc_id: r.q for r in table.where("doc_id % 5 = 0").select("doc_id", "text").union(odd).select("doc_id", quality.quality_of(model, "text").alias("q")).collect()}
    right = [q.kept == (i < 150) for i, q in rows.items() if i >= 0]
    assert sum(right) >= 0.95 * len(right)
    q = rows[-3]
    assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == (11, 15, 4, 1, 6, True)
    assert rows[-1].n_words == rows[-2].n_words == 0 and rows[-4].base_failed and not rows[-1].kept


def test_mixture_meets_its_margins(spark):
    rng = np.random.default_rng(1)
    tokens, places = rng.integers(1, 900, 24).astype(float), [np.arange(24) % 4, np.arange(24) // 4 % 3, np.arange(24) // 12]
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.25, 0.25]), np.array([0.6, 0.4])]
    weights = mixing.rake(tokens, places, targets)
    for place, target in zip(places, targets):
        assert np.allclose(np.bincount(place, weights), target, atol=1e-6)
    docs = spark.createDataFrame([(i, "big" if i % 3 else None, "en", "x") for i in range(3000)], "doc_id int, source string, lang string, mixing string")
    mixture = mixing.fit_mixture(docs, {"source": {"big": 0.5, None: 0.5}, "lang": {"en": 1.0}}, F.lit(10), keep_share=0.6)
    rated = mixture.rate(docs)
    kept = rated.where(mixing.is_sampled(F.col("doc_id"), F.col("mixing.probability"))).groupBy("source").count().collect()
    assert all(abs(r["count"] - 900) < 120 for r in kept) and len(kept) == 2
    assert mixing.fit_mixture(docs.limit(0), {"source": {"big": 1.0}}, F.lit(1)).rate(docs).where("mixing.rate > 0").count() == 0


@pytest.mark.parametrize("small_cells", [mixing.SMALL_CELLS, 0])
def test_each_of_many_sources_has_its_own_target(spark, monkeypatch, small_cells):
    monkeypatch.setattr(mixing, "SMALL_CELLS", small_cells)
    docs = spark.range(4400).selectExpr("id", "if(id < 4000, string(id % 2000), if(id < 4200, 'large', null)) as source", "if(id % 3 = 0, 'aa', 'bb') as lang")
    targets = {name: mixing.tempered_shares(docs, name, F.lit(10)) for name in ("source", "lang")}
    assert math.isclose(targets["source"].agg(F.sum("share")).first()[0], 1)
    rated = mixing.fit_mixture(docs, targets, F.lit(10), keep_share=0.6).rate(docs)
    rates = {(r.source, r.lang): r.mixing.rate for r in rated.collect()}
    sources = Counter(r.source for r in docs.collect())
    used = Counter()
    for row in rated.collect():
        used[row.source] += row.mixing.rate
    for source, size in sources.items():  # the sources' uses are to each other as their tempered sizes
        assert math.isclose(used[source] / used["7"], (size / 2) ** 0.7, rel_tol=1e-4)
    assert len(rates) > 2002 and math.isclose(sum(min(1, r.mixing.rate) for r in rated.collect()), 0.6 * 4400, rel_tol=1e-4)


def test_token_table_round_trip(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokenizers.Tokenizer.from_file(file)
    odd = {200: "a  b \n c", 201: " lead", 202: "trail ", 203: "<|endoftext|> it's x   y"}
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id bigint, text string"))
    path = f"{Scratch(spark, 'test').path}/tokens"
    token_store.write_token_table(table, path, file, 2)
    rows, start = sorted(token_store.read_token_table(spark, path).collect(), key=lambda r: r.start), 0
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in table.collect()), key=lambda i: (i is not None, i))
    for row in rows:
        text = "no id here" if row.doc_id is None else (texts | odd)[row.doc_id]
        assert row.ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 2] and (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates, repeated_passages.remove_repeated_passages])
def test_empty_tables_stay_empty(docs, operator):
    assert operator(docs.limit(0)).collect() == []

