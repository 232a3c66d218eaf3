"""Token ids of whole texts, encoding every distinct word once."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Distinct words remembered between batches.  Beyond that, those not met again are forgotten.
REMEMBERED = 250_000

#: New words handed to the tokenizer as one text.
JOINED = 200


class Encoder:
    """Encodes texts with a tokenizer given as the contents of its JSON file.

    The ids equal those of `Tokenizer.encode(text, add_special_tokens=False)`, with the
    names of special tokens read as ordinary text.  A byte-level tokenizer always
    starts a new piece at a space or line break that follows a word, so texts are cut
    there and each distinct word is encoded once.  Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer: str, end: int | None = None) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks of an executor share its cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.end = end
        self.by_word = cuts_at_spaces(json.loads(tokenizer))
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[0] in "\u0120\u010A"]] = True  # how a space and a line break are written
        self.known: dict[str, int] = {}
        self.flat, self.ends = array("I"), array("i", [0])
        self.again = np.zeros(0, bool)  # which of the first words have been met in a later batch

    def _forget(self) -> None:
        """Keep the words met again since the last time, or none if those are too many."""
        if np.count_nonzero(self.again) > REMEMBERED // 2:
            self.again[:] = False
        again = np.pad(self.again, (0, len(self.ends) - 1 - len(self.again)))
        flat, sizes = np.frombuffer(self.flat, np.uint32), np.diff(np.frombuffer(self.ends, np.int32))
        self.known = {word: i for i, word in enumerate(word for word, at in self.known.items() if again[at])}
        self.flat = array("I", flat[np.repeat(again, sizes)].tobytes())
        self.ends = array("i", np.append(0, np.cumsum(sizes[again])).astype(np.int32).tobytes())
        self.again = np.zeros(len(self.known), bool)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has; null is empty.

        If `end` is given, it follows the ids of each text.
        """
        texts = texts.fill_null("").cast(pa.large_string())
        words, per_text = words_at_spaces(texts) if self.by_word else (texts, np.ones(len(texts), np.int64))
        coded = words.dictionary_encode()
        places = self._places(coded.dictionary.to_pylist())
        flat, ends = np.frombuffer(self.flat, np.uint32), np.frombuffer(self.ends, np.int32)
        which = places[coded.indices.to_numpy()]
        if self.end is not None:
            which = np.insert(which, np.cumsum(per_text), -1)
            per_text = per_text + 1
        sizes = np.where(which < 0, 1, ends[which + 1] - ends[which])
        after = np.cumsum(sizes)
        source = np.repeat((ends[which] - (after - sizes)).astype(np.int32), sizes)
        source += np.arange(len(source), dtype=np.int32)
        if self.end is not None:
            source[after[which < 0] - 1] = 0
        ids = flat[source] if len(flat) else np.zeros(len(source), np.uint32)
        if self.end is not None:
            ids[after[which < 0] - 1] = self.end
        counts = np.diff(np.append(0, after)[np.append(0, np.cumsum(per_text))])
        return ids, counts

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word are kept, encoding those not seen before."""
        if len(self.known) > REMEMBERED:
            self._forget()
        before = len(self.ends) - 1
        new = [x for x in words if x not in self.known]
        # A space or line break, and more text with no white space at either end.
        plain = [x for x in new if x.rfind(" ") <= 0 and x.strip() == x[1:] != "" and x[0] in " \n"] if self.by_word else []
        groups = [plain[at : at + JOINED] for at in range(0, len(plain), JOINED)]
        for group, found in zip(groups, self._encode(["".join(x) for x in groups])):
            starts = np.flatnonzero(self.opens[found])
            if len(starts) == len(group):
                self.known.update(zip(group, range(len(self.ends) - 1, len(self.ends) - 1 + len(group))))
                self.ends.extend((np.append(starts[1:], len(found)) + len(self.flat)).tolist())
                self.flat.extend(found)
        new = [x for x in new if x not in self.known]
        for word, found in zip(new, self._encode(new)):
            self.known[word] = len(self.ends) - 1
            self.flat.extend(found)
            self.ends.append(len(self.flat))
        places = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
        self.again = np.pad(self.again, (0, before - len(self.again)))
        self.again[places[places < before]] = True
        return places

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(texts), 1000):
            for found in self.tokenizer.encode_batch_fast(texts[at : at + 1000], add_special_tokens=False):
                yield found.ids


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, end: int | None = None) -> Encoder:
    """An encoder that the tasks of a Python worker use one after the other, with the words it knows."""
    return Encoder(tokenizer, end)


def cuts_at_spaces(spec: dict) -> bool:
    """Whether a tokenizer never joins white space to the word before it."""
    before = spec.get("pre_tokenizer") or {}
    return (
        before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        and not spec.get("normalizer") and not any(x.get("lstrip") or x.get("rstrip") for x in spec.get("added_tokens", []))
    )


def words_at_spaces(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Cut texts before each space or line break that follows a letter, digit or mark; pieces per text.

    Nothing is copied or lost: the pieces are views that join up to the texts.  A text
    without such a place, an empty one too, is one piece.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]
    spaces = np.flatnonzero((data[1:] == 32) | (data[1:] == 10)) + 1
    one = data[spaces - 1]
    # White space beyond ASCII starts with C2 or, in three bytes, with E1, E2 or E3.
    two, three = data[np.maximum(spaces - 2, 0)], data[np.maximum(spaces - 3, 0)]
    word = (one > 32) & (one < 127) | (one >= 128) & ((two > 0xC2) & (two < 0xE0) | (two < 0xC0) & (two >= 128) & ~np.isin(three, (0xE1, 0xE2, 0xE3)))
    inside = spaces[word] + first
    inside = inside[~np.isin(inside, offsets)]
    cuts = np.sort(np.concatenate([offsets, inside]))
    per_text = 1 + np.searchsorted(inside, offsets[1:]) - np.searchsorted(inside, offsets[:-1])
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), texts.buffers()[2] or pa.py_buffer(b""))
    return pieces, per_text
