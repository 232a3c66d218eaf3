"""Document quality by kernel ridge regression on random Fourier features.

A text is measured by a few numbers: how long its words are, how much it shouts, stutters
or repeats lines, and so on.  Cosines of random projections of these numbers have inner
products close to a Gaussian kernel, so a linear fit on them is a kernel fit.  Each
partition sums its share of the fit's normal equations; only the sums leave it.  An
isotonic step function then turns the fitted value into the chance of good quality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import pieces, saved, texts_of

#: Random projections.
FEATURES = 200

#: Distance, in standard deviations, over which the kernel falls to 0.6.
REACH = 3.0

RIDGE = 1e-3

#: Steps per unit of the fitted value in which calibration counts labels.
STEPS = 500

_SMALL, _LARGE, _DIGITS, _SYMBOLS = (bytes(range(*map(ord, x))) for x in ("a{", "A[", "0:", "!0"))


def measures_of(text: str) -> list[float]:
    """What the fit knows of a text.  All are 0 for a text without words."""
    raw = text.encode()
    words = raw.split()
    count = len(words)
    if not count:
        return [0.0] * 9
    share = lambda kind: len(raw) - len(raw.translate(None, kind))
    small, large, lines = share(_SMALL), share(_LARGE), text.split("\n")
    return [
        np.log1p(count),
        np.log(len(raw) / count),
        large / (small + large + 1),
        np.log1p(10 * share(b"#*$%&|<>") / count),
        np.log1p(10 * share(b"!?") / count),
        np.log1p(10 * share(_DIGITS) / len(raw)),
        np.log1p(share(_SYMBOLS) / count),
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(lines)) / len(lines),
    ]


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and the `measures` of every document's text, computed once."""
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [measures_of(x) for piece in pieces(pa.record_batch([texts], ["text"])) for x in texts_of(piece["text"])]
        return pa.array(found, pa.list_(pa.float64()))

    return saved(docs.select(F.col(key), measure(text).alias("measures")))


@dataclass
class Model:
    """Centre and width of the measures, their projections, the fit and its calibration."""

    centre: np.ndarray
    width: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def features(self, measures: np.ndarray) -> np.ndarray:
        scaled = np.clip((measures - self.centre) / self.width, -5, 5)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.concatenate([waves, np.ones((len(measures), 1))], axis=1)

    def value(self, measures: np.ndarray) -> np.ndarray:
        return self.features(measures) @ self.weights

    def chance(self, measures: np.ndarray) -> np.ndarray:
        return np.interp(self.value(measures), self.values, self.chances)


def fit(measured_docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", seed: int = 0) -> Model:
    """Fit to all documents with a 0/1 `label`; null labels are left out.

    Without labels every chance is a half; with equal labels it is that label.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("good"))
    rows = saved(measured_docs.join(known, key).select("measures", "good"))
    size = len(measures_of(""))
    spread = rows.agg(*[f(F.col("measures")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    centre, width = np.array([x or 0.0 for x in spread]).reshape(2, size)
    rng = np.random.default_rng(seed)
    model = Model(
        centre, np.where(width > 1e-9, width, 1.0), rng.normal(0, 1 / REACH, (size, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    both = FEATURES + 1

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((both, both + 1))
        for batch in batches:
            features = model.features(_matrix(batch["measures"], size))
            total += features.T @ np.column_stack([features, batch["good"].to_numpy()])
        yield pa.RecordBatch.from_pydict({"line": np.arange(both), "sums": list(total)})

    def add(table: pa.Table) -> pa.Table:
        total = _matrix(table["sums"].combine_chunks(), both + 1).sum(axis=0)
        return pa.table({"line": table["line"][:1], "sums": [total]})

    equations = "line long, sums array<double>"
    found = rows.mapInArrow(sums, equations).groupBy("line").applyInArrow(add, equations).orderBy("line").toArrow()
    if not found.num_rows or not (total := _matrix(found["sums"].combine_chunks(), both + 1))[-1, -2]:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * total[-1, -2] * np.eye(both) / both, total[:, -1])
    step = F.round(_applied(model.value, F.col("measures")) * STEPS)
    counts = rows.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum("good").alias("good")).orderBy("step").toArrow()
    steps, n, good = (counts[x].to_numpy().astype(float) for x in ("step", "n", "good"))
    model.values, model.chances = steps / STEPS, rising(good / n, n)
    return model


def rising(heights: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest values that never fall, by pooling neighbours that do."""
    pools: list[list[float]] = []  # height, weight, members
    for height, weight in zip(heights.tolist(), weights.tolist()):
        pools.append([height, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            height, weight, members = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + height * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + members
    return np.repeat([x[0] for x in pools], [int(x[2]) for x in pools])


def score_documents(measured_docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """`key` and `score`, the chance of good quality, of every measured document.

    Repeated rows are returned as often as they occur; null texts count as empty.
    """
    return measured_docs.select(key, _applied(model.chance, F.col("measures")).alias("score"))


def _applied(function, measures: Column) -> Column:
    size = len(measures_of(""))

    @F.arrow_udf("double")
    def apply(column: pa.Array) -> pa.Array:
        return pa.array(function(_matrix(column, size)))

    return apply(measures)


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)
