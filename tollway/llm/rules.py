"""Quality rules applied as a short-circuit cascade.

Each rule rejects a text on its own, so their order does not change which texts stay.
It changes the work: a text that one rule rejects is not shown to the next.  The cost of
every rule and the share of texts it rejects are measured on a sample, and the rules run
in the order of rejections per cost.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import pieces, texts_of

Rule = Callable[[str], bool]

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words

_SPACES = " \t\n\r\x0b\x0c"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def too_many_symbols(text: str) -> bool:
    """Over one symbol of `SYMBOLS` for ten words."""
    return 10 * sum(map(text.count, SYMBOLS)) > len(text.encode().split())


def shouted(text: str) -> bool:
    """Over three in ten ASCII letters are capitals, or over one exclamation mark for ten words."""
    raw = text.encode()
    small = len(raw) - len(raw.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    large = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return 7 * large > 3 * small or 10 * raw.count(b"!") > len(raw.split())


def stuttering(text: str) -> bool:
    """Over three in ten words repeat the word before them."""
    words = text.split()
    return 10 * sum(map(eq, words, words[1:])) > 3 * len(words)


def repeated_lines(text: str) -> bool:
    """Over half of the lines are copies of an earlier one."""
    lines = text.split("\n")
    return 2 * (len(lines) - len(set(lines))) > len(lines)


def odd_words(text: str) -> bool:
    """Words have under 2 or over 15 characters on average."""
    words = text.split()
    return not 2 * len(words) <= sum(map(len, words)) <= 15 * len(words)


RULES: tuple[Rule, ...] = (too_many_symbols, shouted, stuttering, repeated_lines, odd_words)


def ordered(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = 2000, key: str = "doc_id", text: str = "text") -> tuple[Rule, ...]:
    """The rules by rejections per second on about `sample` texts, best first."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts, spent, rejected = texts_of(piece["text"]), [], []
                for rule in rules:
                    began = time.perf_counter()
                    rejected.append(sum(map(rule, texts)))
                    spent.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "spent": spent, "rejected": rejected})

    one_in = max(1, docs.count() // sample)
    some = docs.where(F.pmod(F.xxhash64(key), F.lit(one_in)) == 0).select(F.col(text).alias("text"))
    found = some.mapInArrow(measure, "rule long, spent double, rejected long").groupBy("rule").agg(F.sum("spent"), F.sum("rejected")).collect()
    gain = {rule: rejected / max(spent, 1e-9) for rule, spent, rejected in found}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0)))


def judge(docs: DataFrame, rules: tuple[Rule, ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, its counts, `base_failed`, `kept` and `rejected_by`.

    The counts are `n_words`, `word_chars` (characters in words), `n_symbols`,
    `n_dup_lines` (lines with a word that equal an earlier line) and `n_repeat_words`
    (words in 8-word windows that the text has more than once).  A text fails at the
    base with under 20 words or with over 30 % repeated words; only others go through
    the rules, and `rejected_by` names the first that it breaks in their order.  Null counts
    as empty, and so fails; repeated rows are each judged; other columns are ignored.
    """
    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts = texts_of(piece["text"])
                counts = text_counts(texts)
                words, repeated = counts[0], counts[4]
                failed = (words < 20) | (100 * repeated > 30 * words)
                verdicts: list[str | None] = [None] * len(texts)
                left = np.flatnonzero(~failed).tolist()
                for rule in rules:
                    passed = []
                    for i in left:
                        if rule(texts[i]):
                            verdicts[i] = rule.__name__
                        else:
                            passed.append(i)
                    left = passed
                kept = np.zeros(len(texts), bool)
                kept[left] = True
                yield pa.RecordBatch.from_arrays(
                    [piece["id"], *map(pa.array, counts), pa.array(failed), pa.array(kept), pa.array(verdicts, pa.string())],
                    ["id", *_COUNTS, "base_failed", "kept", "rejected_by"],
                )

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    schema = f"id long, {', '.join(x + ' long' for x in _COUNTS)}, base_failed boolean, kept boolean, rejected_by string"
    return rows.mapInArrow(judged, schema).withColumnRenamed("id", key)


def text_counts(texts: list[str]) -> list[np.ndarray]:
    """The counts of each text, in the order of the result's columns."""
    words = [x.encode().split() for x in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(texts))
    chars = [len(x) - sum(map(x.count, _SPACES)) for x in texts]
    symbols = [sum(map(x.count, SYMBOLS)) for x in texts]
    coded = pa.array([w for some in words for w in some], pa.binary()).dictionary_encode().indices.to_numpy()
    return [sizes, np.array(chars, np.int64), np.array(symbols, np.int64), np.array([*map(_copied_lines, texts)], np.int64), _repeated_words(coded, sizes)]


def _copied_lines(text: str) -> int:
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [x for x in lines if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _repeated_words(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, its words that lie in a window found at least twice in it.

    `codes` numbers the words of all texts, one text after the other.  Windows are
    compared by a 64-bit hash, and those with equal hashes word by word.
    """
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(len(codes)) + WINDOW <= ends[text]) if len(codes) else np.zeros(0, np.int64)
    factors = np.random.default_rng(8).integers(1, 1 << 63, WINDOW + 1, np.uint64) | np.uint64(1)
    spread = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(29)
    hashes = text[starts].astype(np.uint64) * factors[WINDOW]
    for i in range(WINDOW):
        hashes += spread[starts + i] * factors[i]
    order = np.argsort(hashes, kind="stable")
    first, second = starts[order[:-1]], starts[order[1:]]
    same = np.flatnonzero(hashes[order[:-1]] == hashes[order[1:]])
    first, second = first[same], second[same]
    same = text[first] == text[second]
    for i in range(WINDOW):
        same &= codes[first + i] == codes[second + i]
    found = np.concatenate([first[same], second[same]])
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, np.unique(found), 1)
    covered[WINDOW:] -= covered[:-WINDOW].copy()
    inside = np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))
    return inside[ends] - inside[ends - sizes]
