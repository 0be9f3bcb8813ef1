"""Search terms of a text: runs of ASCII letters, digits and non-ASCII characters, with only A-Z lower-cased."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from driftguard.llm.words import text_bytes

SPACE = 0x20
# Each byte as terms have it; what separates terms becomes a space.
FOLD = np.full(256, SPACE, np.uint8)
FOLD[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
FOLD[ord("a") : ord("z") + 1] = FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLD[0x80:] = np.arange(0x80, 0x100)


def folded(texts: pa.Array) -> pa.Array:
    """The texts with their terms in lower case and single-byte spaces for all else; nulls are empty."""
    data, offsets = text_bytes(texts)
    start, end = int(offsets[0]), int(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - start), pa.py_buffer(FOLD[data[start:end]]))
