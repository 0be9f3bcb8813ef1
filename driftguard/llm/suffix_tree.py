"""A language model with contexts of variable length: a probabilistic suffix tree over words.

The root of the tree is the distribution of single words. A longer context (up to three words) becomes a state of
the tree only if it is frequent and its next-word distribution diverges from that of its own suffix by more than
storing it costs. Each state keeps its frequent followers, discounted, and leaves the rest of its probability to its
suffix, so every state's distribution is smoothed and sums to one. A text is scored word by word in the longest
state that matches what came before.

Every sequence that occurs twice can take part, whatever the size of the corpus. The tree is kept as tables, one for
each length of sequence, and a text's score is a sum of one value for each sequence in it: what its last word gains
over the shorter context, and what it leaves to its suffix as a state.

Sequences are known by 64-bit hashes. A table has one row for each part of the range of hashes, with the part's
sequences in lists kept as bytes, so that shuffles move few large rows. Texts are kept in batches, whose words are numbered
once. A batch names each of its sequences once, so a frequent word is no burden on the part that holds it, and is answered in
the order it asked in. It then goes on with the repeated ones alone: a longer sequence can only repeat if its parts do, and
most sequences occur once. Values of sequences that make up one part in 2^20 of the corpus, which are few, are sent to
every executor for scoring; the others are looked up in their parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftguard.llm.scratch import Scratch
from driftguard.llm.words import Words, batches_by_size, mix, read_words

MAX_CONTEXT = 3
LEAST_COUNT = 2
SENT_SHARE = 2.0**-20
DISCOUNT = 0.75
# Nats of training text that a state must save for each follower it stores.
LEAST_GAIN = 2.0
END = np.uint64(0x2545F4914F6CDD1D)
_BATCH_BYTES = 8 << 20
# Bytes of training text for each part of the tables.
PART_BYTES = 8 << 20
# Texts are scored in up to so many slices, one after the other, each for so many parts: what is stored meanwhile is less.
MOST_SLICES = 4
SLICE_PARTS = 8


@dataclass
class SuffixTree:
    """``levels[k]`` has the sequences of ``k + 1`` words: for each ``part``, their ``key``, ``n`` and ``value`` in nats."""

    n_tokens: int
    n_words: int
    n_parts: int
    levels: list[DataFrame]

    @property
    def unit(self) -> float:
        return self.n_tokens + 0.5 * (self.n_words + 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of values in a sorted array, -1 where absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words with an end after each document, and where documents begin."""
    return np.insert(words.codes, words.first[1:], END), words.first + np.arange(len(words.first))


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of a sequence from those of its parts without the last and without the first word."""
    return mix(mix(context, 1) + suffix, 2)


def _order(keys: np.ndarray) -> np.ndarray:
    """``np.argsort(keys, kind="stable")`` for hashes. It sorts their high bits and their places as one number, which takes
    a tenth of the time, and then puts right the few that only differ in their low bits."""
    bits = np.uint64(max(1, len(keys).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    ordered = keys[order]
    return order[np.argsort(ordered, kind="stable")] if (ordered[1:] < ordered[:-1]).any() else order


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of hashes, which of them in that order differ from the one before, and where those are."""
    order = _order(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return order, new, np.flatnonzero(new)


def _different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes, sorted, and which of them each hash is."""
    order, new, first = _groups(keys)
    which = np.empty(len(keys), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - 1
    return keys[order[first]], which


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    """Lists of numbers, as bytes, which Spark copies whole."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((values.itemsize * cuts).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


_KINDS = dict.fromkeys(("key", "context", "suffix", "state", "row", "first"), np.uint64) | dict.fromkeys(("n", "context_n", "size", "stored"), np.int64) | {"place": np.int32, "found": np.bool_}


def _flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of lists."""
    kind, parts = _KINDS.get(name, np.float64), []
    for chunk in table.column(name).chunks:
        _, offsets, data = chunk.buffers()
        if len(chunk) and data is not None:
            ends = np.frombuffer(offsets, np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
            parts.append(np.frombuffer(data, np.uint8)[ends[0] : ends[1]].view(kind))
    return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, kind), *parts])


def _turned(place: np.ndarray) -> np.ndarray:
    """The first bytes of all numbers, then their second ones, and so on: the higher ones are much alike and take little room."""
    return np.ascontiguousarray(place.view(np.uint8).reshape(-1, 4).T).reshape(-1).view(np.int32)


def _places(own: pa.Table) -> np.ndarray:
    """Undoes ``_turned`` for a batch of texts."""
    return np.ascontiguousarray(_flat(own, "place").view(np.uint8).reshape(4, -1).T).reshape(-1).view(np.int32)


def _cuts(table: pa.Table, name: str) -> np.ndarray:
    """Where each row's list begins among all values of a column, and the end of the last."""
    return np.concatenate(([0], np.cumsum(pc.binary_length(table[name]).to_numpy() // 8, dtype=np.int64)))


def _deal(keys: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that sorted keys belong to, and where each part's keys begin (one more entry than parts)."""
    edges = np.arange(1, n_parts, dtype=np.uint64) * np.uint64(2**64 // n_parts if n_parts > 1 else 0)
    cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
    parts = np.flatnonzero(np.diff(cuts))
    return parts, np.append(cuts[parts], len(keys))


def _sums(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(place, values, size).astype(float)  # without values, numpy gives whole numbers


def _row(number: int, by: str = "part", **lists: np.ndarray) -> pa.Table:
    return pa.table({by: pa.array([number], pa.int64()), **{name: _lists(np.array([0, len(x)]), x) for name, x in lists.items()}})


def _schema(**names: str) -> str:
    kinds = {"n": "bigint", "x": "binary", "k": "binary", "s": "binary"}
    return ", ".join(f"{name} {kinds[kind]}" for kind, some in names.items() for name in some.split())


_SUMS = ["n_tokens", "n_known", "base", "value"]
_PACKED = _schema(n="asker", k="key place first row", x=" ".join(_SUMS))


def _rows(batches: Iterator[pa.RecordBatch], by: str = "part") -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.column(by)[k].as_py(), pa.Table.from_batches([batch.slice(k, 1)])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each batch of texts: ``row`` and sums for every text, where its words begin (``first``), the batch's
    different words (``key``), and which of them stands at each ``place``."""
    for whole in batches:
        for batch in batches_by_size(whole, "text", _BATCH_BYTES):
            codes, first = _tokens(read_words(batch.column("text"), lower=True))
            keys, place = _different(codes)
            rows = batch.column("row").to_numpy()
            none = np.zeros(len(rows))
            yield from _row(int(rows[0]), "asker", key=keys, place=_turned(place), first=first, row=rows, n_tokens=np.diff(first).astype(float), n_known=none, base=none, value=none).to_batches()


def _sequences(own: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequences of one length in a batch of texts whose parts without the first and without the last word are both
    known: the places of their last words, the different keys, and which of these stands at each place."""
    keys, place = _flat(own, "key"), _places(own)
    if length == 1:
        return np.arange(len(place)), keys, place
    known = place >= 0
    both = known[1:] & known[:-1]
    if length == 2:
        both[_flat(own, "first")[1:-1].astype(np.int64) - 1] = False  # the words of two texts
    at = np.flatnonzero(both) + 1
    return at, *_different(mix(mix(keys, 1)[place[at - 1]] + keys[place[at]], 2))


def _keep(own: pa.Table, at: np.ndarray, keys: np.ndarray, which: np.ndarray, repeated: np.ndarray, **totals: np.ndarray) -> pa.Table:
    """A batch of texts with those of its ``_sequences`` that are repeated in place of the shorter ones."""
    place = np.full(len(_flat(own, "place")), -1, np.int32)
    place[at] = np.where(repeated, np.cumsum(repeated) - 1, -1)[which]
    same = {name: _flat(own, name) for name in ("first", "row", *_SUMS) if name not in totals}
    return _row(own["asker"][0].as_py(), "asker", key=keys[repeated], place=_turned(place), **same, **totals).select(own.column_names)


def _count_sequences(packed: DataFrame, length: int, n_parts: int) -> DataFrame:
    """Sequences that occur, of two words or more those that are repeated: ``key``, ``context``, ``suffix`` and ``n``.
    Rows with an ``asker`` tell a batch of texts which of its sequences are repeated (``found``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asker, own in _rows(batches, "asker"):
            at, keys, which = _sequences(own, length)
            n, one = np.bincount(which, minlength=len(keys)), np.empty(len(keys), np.int64)
            one[which] = at  # any place of each sequence
            shorter, place = _flat(own, "key"), _places(own)
            parts, cuts = _deal(keys, n_parts)
            lists = (shorter[place[one - (length > 1)]], shorter[place[one]], n)
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), asker)), *(_lists(cuts, x) for x in lists)], ["part", "asker", "context", "suffix", "n"])

    def add_up(table: pa.Table) -> pa.Table:
        context, suffix, n = (_flat(table, name) for name in ("context", "suffix", "n"))
        keys = _joined(context, suffix) if length > 1 else suffix
        order, new, first = _groups(keys)
        n = np.add.reduceat(n[order], first) if len(first) else n
        kept = n >= (LEAST_COUNT if length > 1 else 1)
        found = np.empty(len(keys), bool)
        found[order] = kept[np.cumsum(new) - 1]
        at = order[first[kept]]
        own = _row(table["part"][0].as_py(), key=keys[at], context=context[at], suffix=suffix[at], n=n[kept])
        told = pa.table({"part": table["part"], "asker": table["asker"], "found": _lists(_cuts(table, "n"), found)})
        both = pa.concat_tables([own, told], promote_options="default")
        return both.select(["part", "asker", "key", "context", "suffix", "n", "found"])

    counted = packed.select("asker", "key", "place", "first").mapInArrow(count, _schema(n="part asker", k="context suffix n"))
    return counted.groupBy("part").applyInArrow(add_up, _schema(n="part asker", k="key context suffix n found"))


def _keep_repeated(packed: DataFrame, counted: DataFrame, length: int) -> DataFrame:
    """``packed`` with its repeated sequences of one length, of which alone longer ones that repeat can consist."""

    def keep(own: pa.Table, told: pa.Table) -> pa.Table:
        return _keep(own, *_sequences(own, length), _flat(told.sort_by("part"), "found"))

    told = counted.where("asker is not null").select("part", "asker", "found")
    return packed.groupBy("asker").cogroup(told.groupBy("asker")).applyInArrow(keep, _PACKED)


def _add_level(shorter: DataFrame, sequences: DataFrame, n_parts: int, scratch: Scratch, length: int) -> tuple[DataFrame, DataFrame]:
    """The level of ``sequences``, and ``shorter``, the level of the sequences one word shorter, with what those that pass
    as states leave to their suffix. Until its states are known, a level also has ``chance``, the log chance of each
    sequence's last word."""

    def parts_of(own: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different contexts and suffixes of a part's sequences, and which of them each sequence has."""
        context = _flat(own, "context")
        keys, which = _different(np.concatenate((context, _flat(own, "suffix"))))
        return keys, which[: len(context)], which[len(context) :]

    def left(n: np.ndarray, size: np.ndarray, stored: np.ndarray) -> np.ndarray:
        """What a context leaves to its suffix if it is a state that stores so many followers, seen ``size`` times."""
        return np.maximum(1e-12, 1 - (size - DISCOUNT * stored) / n)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row in _rows(batches):
            keys, context, _ = parts_of(row)
            parts, cuts = _deal(keys, n_parts)
            lists = (keys, _sums(context, _flat(row, "n"), len(keys)).astype(np.int64), np.bincount(context, minlength=len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), part)), *(_lists(cuts, x) for x in lists)], ["part", "asker", "key", "size", "stored"])

    def answer(level: pa.Table, asked: pa.Table) -> pa.Table:
        place, cuts, n = _find(_flat(level, "key"), _flat(asked, "key")), _cuts(asked, "key"), _flat(level, "n")
        lists = {name: _sums(place, _flat(asked, name), len(n)).astype(np.int64) for name in ("size", "stored")}
        lists |= {"context_n": n, "lower": _flat(level, "chance")}
        return pa.table({"part": asked["asker"], "teller": asked["part"], **{name: _lists(cuts, x[place]) for name, x in lists.items()}})

    def weigh(own: pa.Table, told: pa.Table) -> pa.Table:
        (keys, context, suffix), told, n = parts_of(own), told.sort_by("teller"), _flat(own, "n")
        context_n, size, stored, lower = (_flat(told, name) for name in ("context_n", "size", "stored", "lower"))
        chance = np.log((n - DISCOUNT) / context_n[context] + left(context_n, size, stored)[context] * np.exp(lower[suffix]))
        gain = _sums(context, n * (chance - lower[suffix]), len(keys))
        asked = np.bincount(context, minlength=len(keys)) > 0
        return _row(
            own["part"][0].as_py(), key=_flat(own, "key"), n=n, context=_flat(own, "context"), lower=lower[suffix], chance=chance,
            state=keys[asked], gain=gain[asked], size=size[asked], stored=stored[asked],
        )

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row in _rows(batches):
            parts, cuts = _deal(_flat(row, "state"), n_parts)
            lists = [_lists(cuts, _flat(row, name)) for name in ("state", "gain", "size", "stored")]
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), part)), *lists], ["part", "asker", "key", "gain", "size", "stored"])

    def decide(level: pa.Table, asked: pa.Table) -> pa.Table:
        keys, states, value = _flat(level, "key"), _flat(asked, "key"), _flat(level, "value").copy()
        place, size, stored = _find(keys, states), _flat(asked, "size"), _flat(asked, "stored")
        n = _flat(level, "n")[place]
        rest = np.log(left(n, size, stored))
        passed = _sums(place, _flat(asked, "gain"), len(keys))[place] > LEAST_GAIN * stored - (n - size) * rest
        value[place[passed]] = _flat(level, "value")[place[passed]] + rest[passed]
        ends = np.concatenate(([0], np.cumsum(passed)))[_cuts(asked, "key")]
        told = pa.table({"part": asked["asker"], "key": _lists(ends, states[passed]), "n": _lists(0 * ends, states[:0]), "value": _lists(ends, rest[passed])})
        own = _row(level["part"][0].as_py(), key=keys, n=_flat(level, "n"), value=value)
        both = pa.concat_tables([own, told])
        return both.append_column("is_level", pa.array(np.arange(both.num_rows) == 0))

    def finish(own: pa.Table, told: pa.Table) -> pa.Table:
        keys, rest = _flat(told, "key"), _flat(told, "value")
        order = _order(keys)
        place = _find(keys[order], _flat(own, "context"))
        passed, lower, chance = place >= 0, _flat(own, "lower"), _flat(own, "chance")
        value = np.zeros(len(place))
        value[passed] = (chance - lower)[passed] - rest[order[place[passed]]]
        return _row(own["part"][0].as_py(), key=_flat(own, "key"), n=_flat(own, "n"), chance=np.where(passed, chance, lower), value=value)

    def meet(left: DataFrame, right: DataFrame, work, schema: str) -> DataFrame:
        return left.groupBy("part").cogroup(right.groupBy("part")).applyInArrow(work, schema)

    asked = sequences.mapInArrow(ask, _schema(n="part asker", k="key size stored"))
    told = meet(shorter, asked, answer, _schema(n="part teller", k="size stored context_n", x="lower"))
    weighed = scratch.save(meet(sequences, told, weigh, _schema(n="part", k="key n context", x="lower chance", s="state gain size stored")), f"weighed-{length}")
    scratch.remove(f"sequences-{length}")
    proposed = weighed.select("part", "state", "gain", "size", "stored").mapInArrow(propose, _schema(n="part asker", k="key", x="gain", s="size stored"))
    decided = scratch.save(meet(shorter, proposed, decide, _schema(n="part", k="key n", x="value") + ", is_level boolean"), f"decided-{length}")
    level = scratch.save(meet(weighed.select("part", "key", "n", "context", "lower", "chance"), decided.where("not is_level"), finish, _schema(n="part", k="key n", x="chance value")), f"level-{length}")
    scratch.remove(f"weighed-{length}", f"level-{length - 1}")
    return level, decided.where("is_level").drop("is_level")


def fit_suffix_tree(docs: DataFrame, scratch: Scratch, text_col: str = "text") -> SuffixTree:
    """Learn from the whole texts of ``docs``.

    A-Z count as lower case. Null texts are empty, and an empty text is an end alone. Without documents the tree has
    only its root, in which every word is unknown.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    n_parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    packed = scratch.save(docs.mapInArrow(_pack, _PACKED), "learned-1")
    counts = scratch.save(_count_sequences(packed, 1, n_parts).where("asker is null"), "sequences-1")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row in _rows(batches):
            n = _flat(row, "n")
            yield pa.RecordBatch.from_pydict({"n": [int(n.sum())], "words": [len(n)]})

    totals = counts.mapInArrow(add_up, "n bigint, words bigint")
    tree = SuffixTree(*totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first(), n_parts, [])
    unit = tree.unit

    def weigh_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row in _rows(batches):
            n = _flat(row, "n")
            yield from _row(part, key=_flat(row, "key"), n=n, chance=np.log((n + 0.5) / unit), value=np.log((n + 0.5) / 0.5)).to_batches()

    level = scratch.save(counts.mapInArrow(weigh_words, _schema(n="part", k="key n", x="chance value")), "level-1")
    scratch.remove("sequences-1")
    for length in range(2, MAX_CONTEXT + 2):
        counted = scratch.save(_count_sequences(packed, length, n_parts), f"sequences-{length}")
        if length <= MAX_CONTEXT:
            packed = scratch.save(_keep_repeated(packed, counted, length), f"learned-{length}")
        scratch.remove(f"learned-{length - 1}")
        level, shorter = _add_level(level, counted.where("asker is null"), n_parts, scratch, length)
        tree.levels.append(shorter)
    tree.levels.append(level.drop("chance"))
    return tree


def _send_frequent(tree: SuffixTree, length: int) -> Broadcast:
    """``key``, ``n`` and ``value`` of the frequent sequences of one length, sorted, for every executor."""
    least, level = max(LEAST_COUNT, SENT_SHARE * tree.n_tokens), tree.levels[length - 1]

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row in _rows(batches):
            n = _flat(row, "n")
            yield pa.RecordBatch.from_arrays([pa.array(_flat(row, name)[n >= least].view(kind)) for name, kind in (("key", np.int64), ("n", np.int64), ("value", float))], ["key", "n", "value"])

    sent = level.mapInArrow(frequent, "key bigint, n bigint, value double").toArrow()
    keys = sent["key"].to_numpy().view(np.uint64)
    order = _order(keys)
    return level.sparkSession.sparkContext.broadcast((keys[order], sent["n"].to_numpy()[order], sent["value"].to_numpy()[order]))


def _score_level(packed: DataFrame, tree: SuffixTree, length: int, frequent: Broadcast) -> DataFrame:
    """``packed`` with the values of sequences of one length added to its sums, and with the repeated ones in place of
    those one word shorter. Each batch of texts asks once for each sequence that isn't frequent, and is answered in the
    order it asked in."""
    n_parts = tree.n_parts

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asker, own in _rows(batches, "asker"):
            _, keys, _ = _sequences(own, length)
            keys = keys[_find(frequent.value[0], keys) < 0]
            parts, cuts = _deal(keys, n_parts)
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), asker)), _lists(cuts, keys)], ["part", "asker", "key"])

    def answer(level: pa.Table, asked: pa.Table) -> pa.Table:
        place, cuts = _find(_flat(level, "key"), _flat(asked, "key")), _cuts(asked, "key")
        found = place >= 0
        ends = np.concatenate(([0], np.cumsum(found)))[cuts]
        lists = {name: _lists(ends, _flat(level, name)[place[found]]) for name in ("n", "value")}
        return pa.table({"part": asked["part"], "asker": asked["asker"], "found": _lists(cuts, found), **lists})

    def add(own: pa.Table, told: pa.Table) -> pa.Table:
        at, keys, which = _sequences(own, length)
        told, sent = told.sort_by("part"), _find(frequent.value[0], keys)
        found, n, value = np.flatnonzero(sent < 0)[_flat(told, "found")], np.zeros(len(keys)), np.zeros(len(keys))
        n[found], value[found] = _flat(told, "n"), _flat(told, "value")
        n[sent >= 0], value[sent >= 0] = (x[sent[sent >= 0]] for x in frequent.value[1:])
        first = _flat(own, "first").astype(np.int64)
        size = len(first) - 1
        text = np.repeat(np.arange(size), np.diff(first))[at]
        added = {"value": value}
        if length == 1:
            added |= {"n_known": (n > 0).astype(float), "base": np.log((n + 0.5) / 0.5)}
        totals = {name: _flat(own, name) + _sums(text, values[which], size) for name, values in added.items()}
        return _keep(own, at, keys, which, (n >= LEAST_COUNT) & (length <= MAX_CONTEXT), **totals)

    asked = packed.select("asker", "key", "place", "first").mapInArrow(ask, _schema(n="part asker", k="key"))
    level = tree.levels[length - 1].select("part", "key", "n", "value")
    told = level.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(answer, _schema(n="part asker", k="found n", x="value"))
    return packed.groupBy("asker").cogroup(told.groupBy("asker")).applyInArrow(add, _PACKED)


def score_documents(docs: DataFrame, tree: SuffixTree, scratch: Scratch, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with a struct ``scored``: ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in the training text), ``base_score`` (log10 probability by single words) and ``score`` (by the tree).

    A null or empty text is an end alone. Repeated rows are scored each for itself.
    """
    others = [name for name in docs.columns if name != text_col]
    source = scratch.save(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *(docs[f"`{x}`"] for x in others)).alias("others"), docs[text_col].alias("text")), "texts")
    packed = scratch.save(source.select("row", "text").mapInArrow(_pack, _PACKED), "packed")
    rows = scratch.save(source.select("row", "others"), "rows")
    scratch.remove("texts")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in _rows(batches, "asker"):
            yield pa.RecordBatch.from_arrays([pa.array(_flat(own, "row").view(np.int64)), *(pa.array(_flat(own, name)) for name in _SUMS)], ["row", *_SUMS])

    frequent = [_send_frequent(tree, length) for length in range(1, len(tree.levels) + 1)]
    slices, scores = min(MOST_SLICES, 1 + tree.n_parts // SLICE_PARTS), []
    for k in range(slices):
        part = packed.where(F.pmod(F.xxhash64("asker"), F.lit(slices)) == k)
        for length in range(1, len(tree.levels) + 1):
            part = scratch.save(_score_level(part, tree, length, frequent[length - 1]), f"scored-{k}-{length}")
            scratch.remove(f"scored-{k}-{length - 1}")
        scores.append(part.select("asker", "row", *_SUMS).mapInArrow(unpack, "row bigint, " + ", ".join(f"{name} double" for name in _SUMS)))
    scratch.remove("packed")
    unknown = F.col("n_tokens") * math.log(0.5 / tree.unit)
    scored = F.struct(
        *(F.col(name).cast("bigint").alias(name) for name in _SUMS[:2]),
        *(((unknown + F.col(part)) / math.log(10)).alias(name) for part, name in (("base", "base_score"), ("value", "score"))),
    )
    return reduce(DataFrame.union, scores).join(rows, "row").select(*(F.col("others")[x].alias(x) for x in others), scored.alias("scored"))
