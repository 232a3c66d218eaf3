"""Terms of whole texts: runs of letters, where every character beyond ASCII counts as one."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash

_LETTER = np.zeros(256, bool)
_LETTER[list(string.ascii_letters.encode())] = True
_LETTER[128:] = True  # bytes of characters beyond ASCII

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def terms_of(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """The distinct terms; for each occurrence in order, the number of its term and of its text.

    A-Z are lower-cased and no other letters.  A null text has no terms.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[int(offsets[0]) : int(offsets[-1])]
    inside = _LETTER[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1] - offsets[0]
    firsts = firsts[firsts < len(raw)]
    opens[firsts] = inside[firsts]
    starts = np.flatnonzero(opens)
    letters = _LOWER[raw[inside]]
    cuts = np.append(np.flatnonzero(opens[inside]), len(letters)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(offsets - offsets[0], starts, side="right") - 1


def digests(terms: pa.BinaryArray, seed: int = 0) -> np.ndarray:
    """A 64-bit digest of each term."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(x, seed) for x in terms.to_pylist()), np.uint64, len(terms))
