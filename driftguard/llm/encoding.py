"""Token ids of many texts at once, by a definition for the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from driftguard.llm.words import text_bytes

# Pieces that a Python worker remembers, and the longest of them: about 110 MB.
PIECES_REMEMBERED, LONGEST_REMEMBERED = 500_000, 64
TEXT_BYTES_A_CALL, PIECES_A_CALL = 8 << 20, 20_000

_SPACE, _NEW_LINE, _APOSTROPHE = 0x20, 0x0A, 0x27
# How byte-level vocabularies write each byte: printing characters of Latin-1 as they are, all others from U+0100 on.
_PRINTING = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WRITTEN = dict(zip([*_PRINTING, *sorted(set(range(256)) - set(_PRINTING))], map(chr, [*_PRINTING, *range(0x100, 0x200)])))
# Pieces that the usual split pattern leaves whole: letters of large scripts, digits, or signs.
_IS_WHOLE = re.compile(r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u048a-\u052f\u4e00-\u9fa5\uac00-\ud7a3]+|[0-9]+|[!-/:-@\[-`{-~]+)").fullmatch
# First bytes of characters that are surely no white space. Those of some white space in Unicode begin with C2, E1, E2 or E3.
_BEGINS_WORD = np.zeros(256, bool)
_BEGINS_WORD[0x21:0x7F] = _BEGINS_WORD[0xC3:] = True
_BEGINS_WORD[[0xE1, 0xE2, 0xE3]] = False

# What two bytes in a row tell: the text can be cut before the first, between them, or between them if it is cut before the first too.
_BEFORE, _BETWEEN, _AFTER_LINE = 1, 2, 4


def _cuts(added: list[str]) -> np.ndarray:
    """Where the usual split pattern surely splits, for each pair of bytes; never inside one of the ``added`` tokens."""
    kind = np.zeros(256, np.uint8)  # ASCII letters, digits and signs; 0 for all else
    kind[0x21:0x7F] = 3
    kind[ord("0") : ord("9") + 1] = 2
    kind[ord("A") : ord("Z") + 1] = kind[ord("a") : ord("z") + 1] = 1
    cuts = np.where((kind[:, None] != kind) & (kind[:, None] > 0) & (kind > 0), _BETWEEN, 0).astype(np.uint8)
    cuts[_APOSTROPHE, kind == 1] = 0  # as in "it's"
    for content in added:
        data = np.frombuffer(content.encode(), np.uint8)
        cuts[data[:-1], data[1:]] = 0
    cuts[kind > 0, _NEW_LINE] = _BETWEEN
    cuts[_NEW_LINE, _BEGINS_WORD] = _AFTER_LINE
    cuts[_SPACE, _BEGINS_WORD] = _BEFORE
    return cuts.reshape(-1)


class Encoder:
    """Encodes texts, remembering the ids of frequent words.

    A byte-level tokenizer with the usual split pattern encodes words, numbers and signs each for itself, so a text can be
    cut between them and each distinct piece of a batch be encoded once. New pieces are encoded in one call, with a new
    line between them, which is a token of its own there; those that need no splitting go to the tokenizer's model at once.
    Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        parts = json.loads(definition)
        first = parts.get("pre_tokenizer") or {}
        added = parts.get("added_tokens") or []
        self.by_word = (
            parts.get("normalizer") is None and first.get("type") == "ByteLevel" and not first.get("add_prefix_space") and first.get("use_regex", True)
            and all(not x["lstrip"] and not x["rstrip"] and not x["single_word"] and not set(" \n") & set(x["content"]) for x in added)
        )
        self.cuts = _cuts([x["content"] for x in added])
        self.longest_added = max((len(x["content"]) for x in added), default=0)
        self.new_line = self.tokenizer.token_to_id(_WRITTEN[_NEW_LINE])
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = Split(_WRITTEN[_NEW_LINE], "isolated")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4").tobytes()

    def _ids_of_whole(self, text: str) -> bytes:
        """The ids of a text with nothing to split but new lines."""
        written = text.encode().decode("latin-1").translate(_WRITTEN)
        return np.array(self.model.encode_batch_fast([written], add_special_tokens=False)[0].ids, "<i4").tobytes()

    def _encode_joined(self, pieces: list[str], ids_of: Callable[[str], bytes]) -> list[bytes]:
        """The ids of pieces without white space but a space at their start. Should the new lines between them not be found
        again, the pieces are halved."""
        data = ids_of("\n".join(pieces))
        if len(pieces) == 1:
            return [data]
        ends = 4 * np.flatnonzero(np.frombuffer(data, "<i4") == self.new_line)
        if len(ends) == len(pieces) - 1:
            return [data[start:end] for start, end in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(data)])]
        half = len(pieces) // 2
        return self._encode_joined(pieces[:half], ids_of) + self._encode_joined(pieces[half:], ids_of)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.known.get, pieces))
        new = [k for k, ids in enumerate(found) if ids is None]
        whole, plain = [], []
        for k in new if self.by_word else []:
            piece = pieces[k]
            if _IS_WHOLE(piece):
                whole.append(k)
            elif piece.isprintable() and piece.rfind(" ") < 1 < len(piece):
                plain.append(k)
        for chosen, ids_of in ((whole, self._ids_of_whole), (plain, self._ids)):
            for at in range(0, len(chosen), PIECES_A_CALL):
                some = chosen[at : at + PIECES_A_CALL]
                for k, ids in zip(some, self._encode_joined([pieces[k] for k in some], ids_of)):
                    found[k] = ids
        for k in new:
            if found[k] is None:
                found[k] = self._ids(pieces[k])
        if len(self.known) + len(new) > PIECES_REMEMBERED:  # frequent pieces soon come back
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        self.known.update((pieces[k], found[k]) for k in new if len(pieces[k]) <= LONGEST_REMEMBERED)
        return found

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all texts, and where each text's pieces begin."""
        data, offsets = text_bytes(texts)
        start, end = int(offsets[0]), int(offsets[-1])
        begins = np.zeros(end - start + 1, bool)
        if self.by_word and end > start:
            found = self.cuts[(data[start : end - 1].astype(np.uint16) << 8) | data[start + 1 : end]]
            begins[:-2] = found & _BEFORE
            begins[1:-1] |= (found & _BETWEEN).astype(bool)
            begins[2:-1] |= (found[1:] & (found[:-1] << 1) & _AFTER_LINE).astype(bool)
            begins[offsets[1:] - start - 1] = False  # a space at a text's end belongs to what is before it
        begins[offsets - start] = True
        at = np.flatnonzero(begins) + start
        pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
        return pieces.dictionary_encode(), np.searchsorted(at, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each has; a null text has none."""
        pieces, first = self._pieces(texts)
        encoded = self._encode_pieces(pieces.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))]))
        ids = lists.take(pieces.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[first]).astype(np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        pieces, first = self._pieces(texts)
        sizes = np.array([len(ids) // 4 for ids in self._encode_pieces(pieces.dictionary.to_pylist())], np.int64)
        return np.diff(np.concatenate(([0], np.cumsum(sizes[pieces.indices.to_numpy()])))[first])


_encoders: dict[str, Encoder] = {}


def encoder_for(definition: str) -> Encoder:
    """The encoder of this Python worker, which later tasks use again."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]
