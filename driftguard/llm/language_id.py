"""Language identification with a string kernel.

Two texts are as alike as the character sequences they share: the blended-spectrum presence kernel counts the
distinct runs of one to four bytes that occur in both, divided by the geometric mean of how many each has. A run's
place among 16,384 is its hash. Ridge regression in this kernel, one language against the rest, is made affordable
by the Nyström method: the kernel is only ever taken against a few hundred landmark texts, so that scoring a batch
of documents is two matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftguard.llm.words import BLOCK_BYTES, text_bytes

UNDETERMINED = "und"
GRAM_BYTES = (1, 2, 3, 4)
DIMENSIONS = 1 << 14
_ROWS = 128
_PARTS = 64

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32


def _presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, which hashed byte runs occur in it."""
    found = np.zeros((len(offsets) - 1, DIMENSIONS), bool)
    flat = found.reshape(-1)
    for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(int(start), int(end), BLOCK_BYTES):  # blocks overlap by the length of a run
            text = _FOLD[data[at : min(int(end), at + BLOCK_BYTES + GRAM_BYTES[-1] - 1)]]
            for size in GRAM_BYTES:
                if len(text) >= size:
                    code = np.full(len(text) - size + 1, size, np.uint32)
                    for k in range(size):
                        code *= np.uint32(0x01000193)
                        code ^= text[k : len(text) - size + 1 + k]
                    code *= np.uint32(0x9E3779B1)
                    flat[row * DIMENSIONS + (code >> np.uint32(18)).astype(np.int64)] = True
    return found


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pa.compute.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)


def _unit_rows(found: np.ndarray) -> np.ndarray:
    rows = found.astype(np.float32)
    return rows / np.sqrt(np.maximum(found.sum(axis=1, dtype=np.int64), 1)).astype(np.float32)[:, None]


@dataclass
class LanguageModel:
    """Landmarks (packed presence bits) and, for each of them, its weight for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self) -> Callable[[np.ndarray], np.ndarray]:
        landmarks = _unit_rows(np.unpackbits(self.landmarks, axis=1).astype(bool)).T.copy()
        return lambda found: _unit_rows(found) @ landmarks @ self.weights


def _packed_features() -> Callable[[Column], Column]:
    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        rows = [np.packbits(_presence(data, offsets[k : k + 2])).tobytes() for k in range(len(texts))]
        return pa.array(rows, pa.binary())

    return features


def fit_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 3000, landmarks: int = 256, ridge: float = 1e-3
) -> LanguageModel:
    """Learn from at most ``sample_rows`` distinct labelled texts, shared equally among the languages. Every language has two
    texts at least, so sample and landmarks grow with the number of languages where they would not reach otherwise.

    The sample is the texts with the smallest hashes, so it depends neither on row order nor on copies. Rows
    without a label, without text or without a letter teach nothing. Without labelled rows the model knows no language. Only the sample's presence bits (2 KB a text) reach the driver.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = rows.select("lang", F.xxhash64("text").alias("hash"))
    languages = sorted(row["lang"] for row in hashed.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, DIMENSIONS // 8), np.uint8), np.zeros((0, 0), np.float32))
    chosen = hashed.distinct()
    for group in (["lang", F.pmod("hash", F.lit(_PARTS))], ["lang"]):  # a first choice in parts, so that no task gets a whole language
        place = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= max(2, sample_rows // len(languages)))
    texts = rows.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "hash"])
    sample = texts.select("lang", "hash", "place", _packed_features()("text").alias("bits")).dropDuplicates(["lang", "hash"]).toArrow().sort_by([("place", "ascending"), ("lang", "ascending")])

    bits = np.frombuffer(b"".join(sample["bits"].to_pylist()), np.uint8).reshape(-1, DIMENSIONS // 8)
    targets = np.array(sample["lang"].to_pylist())[:, None] == np.array(languages)[None, :]
    landmarks = bits[: max(landmarks, 2 * len(languages))]  # the first places of every language in turn
    basis = _unit_rows(np.unpackbits(landmarks, axis=1).astype(bool))
    kernel = np.concatenate([_unit_rows(np.unpackbits(bits[k : k + _ROWS], axis=1).astype(bool)) @ basis.T for k in range(0, len(bits), _ROWS)]).astype(np.float64)
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    mapped = kernel @ whiten
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(bits) * np.eye(mapped.shape[1]), mapped.T @ targets.astype(np.float64))
    return LanguageModel(languages, landmarks, (whiten @ solved).astype(np.float32))


def language_of(model: LanguageModel, text: Column | str) -> Column:
    """The language of a whole text, as a struct of ``lang`` and ``score``.

    ``score`` is the regression's answer for that language, cut to 0 to 1: near 1 for a text like those learned
    from, low for a text unlike all of them. A null text, one without a letter, and every text if the model knows
    no language, is ``und`` with score 0. Ties go to the language that comes first in alphabetical order.
    """

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_rows = model.scores()
        for texts in batches:
            data, offsets = text_bytes(texts)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            known = _has_letter(texts) & bool(model.languages)
            if model.languages:
                for at in range(0, len(texts), _ROWS):
                    found = score_rows(_presence(data, offsets[at : at + _ROWS + 1]))
                    best[at : at + _ROWS], score[at : at + _ROWS] = found.argmax(axis=1), found.max(axis=1)
            names = np.array([*model.languages, UNDETERMINED], object)
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, np.clip(score, 0, 1), 0.0))], ["lang", "score"]
            )

    return predict(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = 0.1, text_col: str = "text") -> DataFrame:
    """The rows whose text is in a language the model knows, with all their columns unchanged. Texts without a
    letter, nulls, and texts unlike anything learned (``score`` under ``min_score``) go."""
    found = language_of(model, docs[text_col])
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= min_score))
