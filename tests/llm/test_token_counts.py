"""Token counts of texts encoded in chunks, against the library's own count of the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from driftguard.llm.encoding import Encoder
from driftguard.llm.token_counts import count_tokens

tokenizers = pytest.importorskip("tokenizers")
# Pieces that a chunk's end can cut in two: contractions, runs of white space, special tokens, characters of many bytes.
PIECES = ["they're", "we've", "  ", "\n\n \t", "<|endoftext|>", "<|endoftext", "é", "日本語", "👩‍👩‍👧", "12345", "...!!", "plain", "words", "   ", "'"]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    mixed = ["".join(rng.choice(PIECES) + rng.choice(["", " "]) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    long = ["a" * 3000, " " * 2500 + "x", "é" * 900 + " end", "ab " * 50 + "z" * 700 + " ab" * 50]  # no place to join chunks for a while
    return [*enumerate([*mixed, *long, "", " ", None]), (None, mixed[0]), (3, mixed[1]), (3, mixed[1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(("chunk", "overlap"), [(60, 20), (500, 40), (1 << 15, 1 << 8)])
def test_chunks_give_the_tokens_of_the_whole_text(spark, texts, name, chunk, overlap):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = tokenizers.Tokenizer.from_file(file)
    docs = spark.createDataFrame([(i, text, "clash", 0) for i, text in texts], "doc_id bigint, text string, row string, n_tokens int")
    expected = [(i, len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids)) for i, text in texts]
    order = lambda row: tuple((value is not None, value or 0) for value in row)
    assert sorted(map(tuple, count_tokens(docs, file, chunk_chars=chunk, overlap_chars=overlap).collect()), key=order) == sorted(expected, key=order)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect() == []


def test_a_word_is_encoded_once_whatever_signs_stand_around_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    encoder.encode(pa.array(["a word, word. word!\nword (word) word12"]))
    assert set(encoder.known) == {"a", " word", ",", ".", "!", "\n", "word", " (", ")", "12"}
    # Made-up texts in which splits depend on what stands around them.
    parts = ["it's", "'", "'re", " ", "  ", "\n", "\n\n", "\t", "é", "Ö.", "€", "...", "12", "²", "\u00a0", "\u2028", "漢字", "<|endoftext|>", "<|", "endoftext", "word", " word", "\x00"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    ids, counts = encoder.encode(pa.array(texts))
    ends = np.cumsum([0, *counts])
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [x.ids for x in whole]
