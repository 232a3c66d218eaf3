"""Toxic spans and document scores from a linear-chain conditional random field.

The labels are of documents, the field tags words.  So the toxic words of the labelled
documents are found first: word beginnings are picked, the one that explains most of the
toxic documents left at each step, among those that clean documents hardly use.  The
field learns from these tagged words what toxic words look like and how they follow each
other.  In a new text, forward-backward gives each word's probability of being toxic;
together they give the document's score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import pieces

#: Lengths of the word beginnings that are looked at.
BEGINNINGS = (4, 5, 6, 7, 8)

#: How much more frequent a toxic word must be in toxic texts than in clean ones.
RATIO = 8

#: Toxic words looked for in each toxic text.
REASONS = 3

#: Chance of being toxic from which a word counts for its text.
LEAST = 0.2

#: Words whose score is remembered between batches.
REMEMBERED = 200_000

_RESULT = "struct<score:double, spans:array<struct<start:bigint, end:bigint>>>"


@dataclass
class Field:
    """Feature weights, transitions between clean (0) and toxic (1) words, and how a text's evidence becomes its score."""

    weights: dict[str, float]
    moves: np.ndarray
    scale: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, sample: int = 1000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Field:
    """Learn from at most `sample` toxic and `sample` clean labelled documents, chosen at random.

    `labels` has the documents' `key` and the 0/1 `label`; null labels are left out.
    Only these rows' texts come to the driver.  Without labels of both kinds, or without a
    word that sets toxic texts apart, every text gets the share of toxic documents.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic"))
    picked = [known.where(f"toxic = {y}").orderBy(F.xxhash64("id"), "id").limit(sample) for y in (0, 1)]
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    both = F.broadcast(picked[0].union(picked[1]))
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(both, "id").select("text", "toxic").toArrow()
    return train(found["text"].combine_chunks(), found["toxic"].to_numpy(), share)


def toxicity(text: Column, field: Field) -> Column:
    """`score` (0 to 1) of a text and its toxic `spans`, as `start` and `end` in UTF-8 bytes.

    Words more likely toxic than not give the spans.  A null text, or one without words,
    has the score of a text without toxic words.
    """
    tagger = Tagger(field)

    @F.arrow_udf(_RESULT)
    def tag(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([tagger(x["text"]) for x in pieces(pa.record_batch([texts], ["text"]))] or [pa.array([], _arrow_result())])

    return tag(text)


def score_documents(docs: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `score` and `spans` of every document; repeated rows are returned as often as they occur."""
    return docs.select(F.col(key), toxicity(F.col(text), field).alias("found")).select(key, "found.score", "found.spans")


def _arrow_result() -> pa.DataType:
    return pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


@dataclass
class Words:
    """The words of some texts: where they are, and where texts and sentences begin."""

    words: list[str]  # distinct
    which: np.ndarray
    starts: np.ndarray  # in bytes, in the text
    ends: np.ndarray
    text: np.ndarray
    opens: np.ndarray  # first words of sentences


_IN_WORD = np.array([b >= 128 or chr(b).isalnum() or b == ord("'") for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".!?\n"))


def words_of(texts: pa.Array) -> Words:
    """Cut texts into words of letters, digits and characters beyond ASCII."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    inside = _IN_WORD[data]
    limits = np.unique(offsets - offsets[0])
    edge = np.append(inside, False) != np.append(False, inside)
    edge[limits] = True
    cuts = np.flatnonzero(edge)
    is_word = inside[cuts[:-1]] if len(cuts) > 1 else np.zeros(0, bool)
    starts, ends = cuts[:-1][is_word], cuts[1:][is_word]
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(len(cuts) - 1, 0), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data.tobytes())])
    coded = parts.filter(pa.array(is_word)).dictionary_encode()
    text = np.searchsorted(offsets - offsets[0], starts, side="right") - 1
    stops = np.append(0, np.cumsum(_STOP[data]))[starts]
    opens = np.flatnonzero(np.append(True, (np.diff(stops) > 0) | (np.diff(text) > 0))) if len(starts) else starts
    begin = (offsets - offsets[0])[text]
    return Words([x.decode(errors="replace").lower() for x in coded.dictionary.to_pylist()], coded.indices.to_numpy(), starts - begin, ends - begin, text, opens)


def features(word: str) -> list[str]:
    """What a word's odds depend on: a part for any word, the word and its beginnings."""
    return ["", word + " ", *(word[:n] for n in BEGINNINGS)]


def chain(odds: np.ndarray, opens: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of the toxic state for each word.

    All sentences advance together, longest first, one word at a time.
    """
    lengths = np.diff(np.append(opens, len(odds)))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = opens[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    (m00, m01), (m10, m11) = np.exp(moves)
    forward, backward = odds.copy(), np.zeros(len(odds))
    for t in range(1, len(active)):
        now = first[: active[t]] + t
        r = np.exp(np.clip(forward[now - 1], -30, 30))
        forward[now] += np.log((m01 + m11 * r) / (m00 + m10 * r))
    for t in range(len(active) - 1, 0, -1):
        now = first[: active[t]] + t
        r = np.exp(np.clip(odds[now] + backward[now], -30, 30))
        backward[now - 1] = np.log((m10 + m11 * r) / (m00 + m01 * r))
    return forward, backward


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class Tagger:
    """Applies a field to texts."""

    def __init__(self, field: Field) -> None:
        self.field, self.known = field, {}

    def word_odds(self, words: list[str]) -> np.ndarray:
        """Log-odds of each word by its own features."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        weight = self.field.weights.get
        for word in words:
            if word not in self.known:
                self.known[word] = sum(weight(x, 0.0) for x in features(word))
        return np.fromiter(map(self.known.__getitem__, words), float, len(words))

    def evidence(self, found: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and what that says of each text.

        A text's measures are how many toxic words it should have, and how unlikely it
        is to have none, both as logarithms, and 1.  Words under a chance of LEAST are
        left out, so that long texts don't add up to toxic ones.
        """
        odds = self.word_odds(found.words)[found.which]
        forward, backward = chain(odds, found.opens, self.field.moves)
        toxic = _probability(forward + backward)
        likely = np.where(toxic < LEAST, 0.0, toxic)
        sums = [np.bincount(found.text, x, texts) for x in (likely, -np.log1p(-likely))]
        return toxic, np.stack([np.log(0.1 + x) for x in sums] + [np.ones(texts)], axis=1)

    def __call__(self, texts: pa.Array) -> pa.Array:
        found = words_of(texts)
        toxic, evidence = self.evidence(found, len(texts))
        score = _probability(evidence @ self.field.scale)
        marked = np.flatnonzero(toxic > 0.5)
        offsets = np.searchsorted(found.text[marked], np.arange(len(texts) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(found.starts[marked].astype(np.int64)), pa.array(found.ends[marked].astype(np.int64))], ["start", "end"])
        return pa.StructArray.from_arrays([pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)], ["score", "spans"])


def toxic_beginnings(found: Words, toxic: np.ndarray) -> set[str]:
    """Word beginnings that explain the toxic texts, each text by up to REASONS of them.

    Candidates are at least RATIO times as frequent in toxic texts as in clean ones.
    """
    texts_with = (toxic == 1).sum()
    # Of ten thousand harmless beginnings, about one is in so many texts that all happen to be toxic.
    least = max(2, 0.03 * texts_with, np.log(10_000) / np.log(len(toxic) / texts_with))
    in_toxic = toxic[found.text] == 1
    times = np.bincount(found.which[in_toxic], minlength=len(found.words))
    uses: Counter[str] = Counter()
    for i in np.flatnonzero(times).tolist():
        for part in _beginnings(found.words[i]):
            uses[part] += int(times[i])
    uses = Counter({x: n for x, n in uses.items() if n >= least})
    times = np.bincount(found.which[~in_toxic], minlength=len(found.words))
    clean_uses: Counter[str] = Counter()
    for i in np.flatnonzero(times).tolist():
        for part in _beginnings(found.words[i]) & uses.keys():
            clean_uses[part] += int(times[i])
    rate = RATIO * in_toxic.sum() / max(1, (~in_toxic).sum())
    likely = {x for x, n in uses.items() if n >= rate * (clean_uses[x] + 1)}
    parts = {i: some for i, x in enumerate(found.words) if (some := _beginnings(x) & likely)}
    texts: list[dict[str, set[int]]] = [defaultdict(set), defaultdict(set)]
    pairs = np.unique(found.which.astype(np.int64) * len(toxic) + found.text)
    for word, text in zip((pairs // len(toxic)).tolist(), (pairs % len(toxic)).tolist()):
        for part in parts.get(word, ()):
            texts[toxic[text]][part].add(text)
    left, clean = texts[1], texts[0]
    price = texts_with / max(1, len(toxic) - texts_with)
    wanted = np.where(toxic == 1, REASONS, 0)
    chosen: set[str] = set()
    while left:
        best = max(left, key=lambda x: (len(left[x]) - price * len(clean.get(x, ())), len(x), x))
        if len(left[best]) < least:
            break
        chosen.add(best)
        wanted[list(left[best])] -= 1
        same = best.strip()
        left = {
            x: rest for x, y in left.items()
            if not x.startswith(same) and not same.startswith(x.strip()) and len(rest := {i for i in y if wanted[i]}) >= least
        }
    return chosen


def _beginnings(word: str) -> set[str]:
    return {word[:n] for n in BEGINNINGS} | {word + " "} if len(word) >= BEGINNINGS[0] else set()


def train(texts: pa.Array, toxic: np.ndarray, share: float, steps: int = 40) -> Field:
    """Fit a field to texts with 0/1 labels; `share` is the share of toxic texts at large."""
    field = Field({}, np.zeros((2, 2)), np.zeros(3))
    found = words_of(texts)
    tags = np.zeros(len(found.which), bool)
    if len(tags) and toxic.any() and not toxic.all():
        chosen = toxic_beginnings(found, toxic)
        marked = np.array([not chosen.isdisjoint(_beginnings(x)) for x in found.words])
        tags = marked[found.which] & (toxic[found.text] == 1)
    if not tags.any():  # no word tells toxic texts apart
        field.scale[2] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return field
    # All sentences with toxic words, and about as many others.
    sentence = np.searchsorted(found.opens, np.arange(len(tags)), side="right") - 1
    with_toxic = np.bincount(sentence, tags) > 0
    others = np.random.default_rng(0).random(len(with_toxic)) < 3 * with_toxic.sum() / max(1, (~with_toxic).sum())
    used = (with_toxic | others)[sentence]
    which, tags = found.which[used], tags[used].astype(float)
    opens = np.flatnonzero(np.append(True, np.diff(sentence[used]) > 0))
    inner = np.ones(len(tags), bool)
    inner[opens] = False
    now = np.flatnonzero(inner)
    words, which = np.unique(which, return_inverse=True)
    number: dict[str, int] = {}
    places = np.array([[number.setdefault(x, len(number)) for x in features(found.words[i])] for i in words])
    weights = np.zeros(len(number))
    weights[number[""]] = np.log(tags.mean() / (1 - tags.mean()))  # so that unknown words count as usual ones
    seen = np.stack([np.bincount((2 * tags[now - 1] + tags[now]).astype(int), minlength=4)]).reshape(2, 2)
    momentum, speed = ([np.zeros(len(number)), np.zeros((2, 2))] for _ in range(2))
    for step in range(1, steps + 1):
        odds = weights[places].sum(axis=1)[which]
        forward, backward = chain(odds, opens, field.moves)
        surprise = np.bincount(which, _probability(forward + backward) - tags, len(words))
        # Chances of each pair of states for neighbouring words.
        pair = np.stack([
            i * forward[now - 1] + field.moves[i, j] + j * (odds[now] + backward[now]) for i in (0, 1) for j in (0, 1)
        ])
        pair = np.exp(pair - pair.max(axis=0))
        expected = (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2)
        slopes = [
            np.bincount(places.ravel(), np.repeat(surprise, places.shape[1]), len(number)) + 0.1 * weights,
            expected - seen + 0.1 * field.moves,
        ]
        for k, value in enumerate((weights, field.moves)):  # Adam steps
            momentum[k] = 0.9 * momentum[k] + 0.1 * slopes[k]
            speed[k] = 0.99 * speed[k] + 0.01 * slopes[k] ** 2
            value -= 0.3 * (momentum[k] / (1 - 0.9**step)) / (np.sqrt(speed[k] / (1 - 0.99**step)) + 1e-8)
    field.weights = {x: float(weights[i]) for x, i in number.items() if abs(weights[i]) > 0.05}
    _, evidence = Tagger(field).evidence(found, len(texts))
    field.scale = _logistic(evidence, toxic, share)
    return field


def _logistic(design: np.ndarray, y: np.ndarray, share: float) -> np.ndarray:
    """Weights of a logistic regression, where a `share` of all y is 1."""
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    found = np.zeros(design.shape[1])
    for _ in range(50):
        p = _probability(design @ found)
        slope = design.T @ (weight * (y - p)) - 0.01 * found
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(found))
        found += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return found
