"""Words of whole texts as 64-bit codes, computed for many documents at once.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D). Every operator that compares
word sequences shares this kernel: it hashes all words of an Arrow batch with a few vector operations and
makes no Python object per word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time. The working arrays take about 40 times as much, whatever the length of a text.
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_KEEP = np.arange(256, dtype=np.uint8)
_LOWER = _KEEP.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes (the SplitMix64 finaliser); each seed gives another hash function."""
    with np.errstate(over="ignore"):
        x = codes + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 7)
_BASE = 0x5851F42D4C957F2D
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= BLOCK_BYTES + 1:
            _powers[base] = table
    return table


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Codes of the words ``data[start:end]``: a polynomial in the bytes, read off one running sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[fold[data]] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 2**64), len(data))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of consecutive documents: ``codes`` of all words, and ``first``, where each document's words
    begin (one more entry than documents)."""

    def __init__(self, codes: np.ndarray, first: np.ndarray):
        self.codes, self.first = codes, first

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """For each word, the place of its document in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of every run of ``size`` words at the place of its first word, and which of these runs lie
        inside one document."""
        n = len(self.codes)
        codes = np.zeros(n, np.uint64)
        inside = np.zeros(n, bool)
        if n >= size:
            whole = self.codes[: n - size + 1].copy()
            for k in range(1, size):
                whole *= np.uint64(_BASE)
                whole += self.codes[k : n - size + 1 + k]
            codes[: n - size + 1] = mix(whole, size)
            inside[: n - size + 1] = True
        last = np.repeat(self.first[1:], self.counts)
        inside &= np.arange(n) + size <= last
        return codes, inside


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row (nulls are empty), without copying."""
    column = column.fill_null("").cast(pa.large_string()) if column.null_count else column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts and ends; a word never spans two documents."""
    word = np.empty(len(data) + 2, bool)
    word[0] = word[-1] = False
    np.logical_not(_IS_SPACE[data], out=word[1:-1])
    starts = word[1:-1] & ~word[:-2]
    ends = np.concatenate(([False], word[1:-1] & ~word[2:]))
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] |= word[1:-1][inner]
    ends[inner] |= word[1:-1][inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes of some documents into blocks that end where a document or a word ends."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(end, at + BLOCK_BYTES)
        if to < end:
            k = int(np.searchsorted(offsets, to, "right")) - 1
            if offsets[k] > at:
                to = int(offsets[k])
            else:
                while to < end and not _IS_SPACE[data[to]]:
                    to += 1
                to = min(to, int(offsets[k + 1])) if offsets[k + 1] > at else to
        yield at, to
        at = to


def read_words(column: pa.Array, lower: bool = False) -> Words:
    """Codes of all words of a text column; ``lower`` first turns A-Z to lower case."""
    data, offsets = text_bytes(column)
    fold = _LOWER if lower else _KEEP
    codes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at, to in _pieces(data, offsets):
        part = data[at:to]
        starts, ends = word_spans(part, offsets[(offsets >= at) & (offsets <= to)] - at)
        codes.append(_hash_block(part, starts, ends, fold))
        places.append(starts + at)
    return Words(np.concatenate(codes), np.searchsorted(np.concatenate(places), offsets, "left"))


def batches_by_size(table: pa.RecordBatch, column: str, max_bytes: int = 8 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that the texts of each part have about ``max_bytes`` (a longer text stands alone)."""
    _, offsets = text_bytes(table.column(table.schema.get_field_index(column)))
    at = 0
    while at < table.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield table.slice(at, to - at)
        at = to
