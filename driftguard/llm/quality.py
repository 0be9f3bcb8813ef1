"""Which texts are good enough to learn from.

A few counts catch texts that are too short or repeat themselves. Everything else is learned from labelled
documents: logistic regression over the hashed words and character sequences that occur in a text gives the
probability that it is of low quality, and that it is toxic. Both are calibrated on labelled documents that the
weights never saw and held against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftguard.llm.words import BLOCK_BYTES, batches_by_size, read_words, text_bytes

SLOTS = 1 << 15  # for words, and as many again for character sequences
GRAM_BYTES = 5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Least probability of low quality, and of toxicity, at which a text is turned down.
LOW_QUALITY, TOXIC = 0.5, 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WORD_START = np.ones(256, bool)  # first bytes of printing characters: neither white space nor a continuation
_WORD_START[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False


def _features(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the slots of its lower-cased words and of its runs of five bytes."""
    words, (data, offsets) = read_words(texts, lower=True), text_bytes(texts)
    slots = (words.codes >> np.uint64(64 - 15)).astype(np.int64)
    rows = []
    for row in range(len(texts)):
        found = np.zeros(2 * SLOTS, bool)
        found[slots[words.first[row] : words.first[row + 1]]] = True
        for at in range(int(offsets[row]), int(offsets[row + 1]), BLOCK_BYTES):
            part = data[at : min(int(offsets[row + 1]), at + BLOCK_BYTES + GRAM_BYTES - 1)].astype(np.uint32)
            size = len(part) - GRAM_BYTES + 1
            if size > 0:
                code = part[:size].copy()
                for k in range(1, GRAM_BYTES):
                    code *= np.uint32(0x01000193)
                    code ^= part[k : k + size]
                code *= np.uint32(0x9E3779B1)
                found[SLOTS + (code >> np.uint32(32 - 15)).astype(np.int64)] = True
        rows.append(np.flatnonzero(found))
    return rows


def _sum_logits(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """Weighted sums over each text's slots, divided by the root of their number."""
    return np.array([weights[slots].sum(axis=0) / np.sqrt(max(len(slots), 1)) for slots in rows]).reshape(len(rows), weights.shape[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _train(rows: list[np.ndarray], targets: np.ndarray, epochs: int = 12, step: float = 0.5) -> np.ndarray:
    """Logistic regression by adaptive gradient steps, in an order fixed by a seed; returns the mean of the weights
    after each epoch of the second half."""
    weights, squares, total = np.zeros((2 * SLOTS, targets.shape[1])), np.full((2 * SLOTS, targets.shape[1]), 1e-3), 0.0
    order = np.random.default_rng(1)
    for epoch in range(epochs):
        for row in order.permutation(len(rows)):
            slots = rows[row]
            if len(slots):
                scale = 1 / np.sqrt(len(slots))
                change = (_sigmoid(weights[slots].sum(axis=0) * scale) - targets[row]) * scale
                squares[slots] += change**2
                weights[slots] -= step * change / np.sqrt(squares[slots])
        if epoch >= epochs // 2:
            total = total + weights
    return total / (epochs - epochs // 2)


def _calibrate(logits: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities (Platt's method, by Newton steps)."""
    positive, negative = target.sum(), len(target) - target.sum()
    wanted = np.where(target > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    design, fit = np.stack([logits, np.ones(len(logits))], axis=1), np.zeros(2)
    for _ in range(50):
        now = _sigmoid(design @ fit)
        curvature = (design * (now * (1 - now))[:, None]).T @ design + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(curvature, design.T @ (now - wanted) + 1e-3 * fit)
    return float(fit[0]), float(fit[1])


@dataclass
class QualityModel:
    """Weights of each slot for low quality and toxicity, with the slopes and offsets of their calibration."""

    weights: np.ndarray
    slopes: np.ndarray
    offsets: np.ndarray

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        return _sigmoid(_sum_logits(self.weights, rows) * self.slopes + self.offsets)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents, a third of them for each of good, low-quality and toxic.

    ``labels`` has ``quality`` (0 is low) and ``toxic`` (1 is toxic). The sample is the documents with the smallest
    hashes of their ids. Rows with a null label or text teach nothing; without any, every text is let through.
    Only the slots of the sampled texts (at most 65,536 bits each) reach the driver.
    """
    kind = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    usable = labels.where("quality is not null and toxic is not null").select(F.col(id_col).alias("label_id"), "quality", "toxic", kind.alias("kind"), F.xxhash64(id_col).alias("order")).distinct()
    chosen = None
    for k in range(3):
        part = usable.where(F.col("kind") == k).orderBy("order", "label_id", "quality", "toxic").limit(sample_rows // 3)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), F.col("id") == F.col("label_id"))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_by_size(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("quality"), batch.column("toxic"), pa.array([x.astype(np.int32) for x in _features(batch.column("text"))], pa.list_(pa.int32()))], ["order", "quality", "toxic", "slots"])

    sample = texts.select("order", F.col("quality").cast("int"), F.col("toxic").cast("int"), "text").mapInArrow(slots, "order bigint, quality int, toxic int, slots array<int>").dropDuplicates(["order"]).toArrow().sort_by("order")
    if not sample.num_rows:
        return QualityModel(np.zeros((2 * SLOTS, 2), np.float32), np.zeros(2), np.full(2, -35.0))
    rows = [x.values.to_numpy() for x in sample["slots"]]
    targets = np.stack([sample["quality"].to_numpy() == 0, sample["toxic"].to_numpy() == 1], axis=1).astype(float)
    held = np.arange(len(rows)) % 4 == 3
    weights = _train([row for row, out in zip(rows, held) if not out], targets[~held])
    logits = _sum_logits(weights, [row for row, out in zip(rows, held) if out])
    fits = [_calibrate(logits[:, k], targets[held][:, k]) for k in range(2)]
    return QualityModel(weights.astype(np.float32), np.array([a for a, _ in fits]), np.array([b for _, b in fits]))


def _repeated_words(codes: np.ndarray, inside: np.ndarray) -> int:
    """Words in runs of three that occur at least twice in the text."""
    windows = codes[inside]
    if len(windows) < 2:
        return 0
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(codes), bool)
    starts = np.flatnonzero(count[place] > 1)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


QUALITY_FIELDS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, low_quality double, toxic double, kept boolean"


def quality_of(model: QualityModel, text: Column | str) -> Column:
    """The counts, the two probabilities and the verdict for a whole text, as a struct of :data:`QUALITY_FIELDS`.

    A text fails the counts with fewer than 50 words, or with more than half of them in runs of three words that
    occur at least twice. A null or empty text has no words and fails. ``kept`` is true for a text that passes the
    counts and stays under both thresholds.
    """

    @F.arrow_udf(QUALITY_FIELDS)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            parts = []
            for batch in batches_by_size(pa.RecordBatch.from_arrays([whole], ["text"]), "text"):
                texts = batch.column("text")
                data, offsets = text_bytes(texts)
                words = read_words(texts)
                runs, inside = words.windows(3)
                raw = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                counts = np.array(
                    [
                        (int(_WORD_START[x].sum()), int(_SYMBOL[x].sum()), _repeated_lines(x.tobytes()), _repeated_words(runs[a:b], inside[a:b]))
                        for x, a, b in zip(raw, words.first[:-1], words.first[1:])
                    ],
                    np.int64,
                ).reshape(-1, 4)
                failed = (words.counts < MIN_WORDS) | (100 * counts[:, 3] > MAX_REPEATED_PERCENT * words.counts)
                chance = model.probabilities(_features(texts))
                kept = ~failed & (chance[:, 0] < LOW_QUALITY) & (chance[:, 1] < TOXIC)
                columns = [words.counts, *counts.T, failed, *chance.T.astype(float), kept]
                names = [field.split()[0] for field in QUALITY_FIELDS.split(", ")]
                parts.append(pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], names))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return judge(text)
