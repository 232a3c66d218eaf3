"""Document fingerprints from the words of middling frequency that a text has.

Very frequent words say little about a text, very rare ones are often misspelt.  The words
in between form the lexicon.  A fingerprint has many parts, and each comes from a random
subset of the lexicon: the text's distinct words in it, sorted, are hashed together.  The
subset is thinned by halves down to the last words that the text has in it, so a part
changes only if one of these few does.  Texts that share most of their words share most parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import pieces, texts_of
from tollway.llm.terms import digests, terms_of

#: Shares of all documents between which a lexicon word's number of documents lies.
BAND = (1 / 2000, 1 / 5)

#: Random subsets of the lexicon.
SUBSETS = 64


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND, text: str = "text") -> np.ndarray:
    """Sorted digests of the words whose share of documents lies in the band.

    The lower bound limits their number, whatever the size of the corpus: documents with
    250 distinct words on average have at most 250 / `band[0]` such words.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=8 << 20):
                dictionary, term, text = terms_of(piece["text"])
                each = np.unique(text * max(1, len(dictionary)) + term) % max(1, len(dictionary))
                yield pa.RecordBatch.from_pydict({"digest": digests(dictionary).view(np.int64), "docs": np.bincount(each, minlength=len(dictionary))})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "digest long, docs long")
    total = docs.count()
    words = counted.groupBy("digest").agg(F.sum("docs").alias("docs")).where(F.col("docs").between(band[0] * total, band[1] * total))
    return np.sort(words.select("digest").toArrow()["digest"].to_numpy().view(np.uint64))


class Fingerprinter:
    """Fingerprints of texts: a row of 16-bit parts each."""

    def __init__(self, words: np.ndarray, subsets: int = SUBSETS, seed: int = 0) -> None:
        self.words = words
        self.factors = np.random.default_rng(seed).integers(1 << 62, 1 << 63, subsets, np.uint64) | np.uint64(1)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Equal texts have equal fingerprints; null counts as empty.

        A text without words of the lexicon is represented by all its words, and one without
        words by itself.
        """
        dictionary, term, text = terms_of(texts)
        codes = digests(dictionary)
        known = np.isin(codes, self.words)[term]
        used = known | ~np.isin(text, np.unique(text[known]))
        size = np.int64(max(1, len(dictionary)))
        rank = np.argsort(np.argsort(codes, kind="stable"))
        text, place = np.divmod(np.unique(text[used] * size + rank[term[used]]), size)  # distinct words in order
        codes = np.sort(codes)[place]
        rows, starts = np.unique(text, return_index=True)
        parts = np.zeros((len(texts), len(self.factors)), np.uint16)
        if len(rows):
            sizes = np.diff(np.append(starts, len(codes)))
            for i, factor in enumerate(self.factors):
                parts[rows, i] = _thinned(codes * factor, starts, sizes)
        bare = np.setdiff1d(np.arange(len(texts)), rows)
        for i, raw in zip(bare.tolist(), texts_of(texts.take(pa.array(bare)))):
            parts[i] = (np.uint64(int.from_bytes(hashlib.sha256(raw.encode()).digest()[:8])) * self.factors) >> np.uint64(48)
        return parts


def _thinned(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, a hash of its words in the smallest subset that has any.

    Halving a subset keeps the words whose mixed digest is below half of the old limit.
    """
    codes = codes ^ codes >> np.uint64(32)
    codes *= np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    lowest = np.minimum.reduceat(codes, starts)
    limit = np.frexp((lowest >> np.uint64(11)).astype(float))[1].astype(np.uint64) + np.uint64(11)
    kept = np.where(codes >> (np.repeat(limit, sizes) - np.uint64(1)) > 1, np.uint64(0), codes)
    return np.add.reduceat(kept, starts) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of parts in which fingerprints agree, row by row."""
    return (one == other).mean(axis=1)


def as_text(prints: np.ndarray) -> pa.Array:
    """Fingerprints as hexadecimal digits, four for each part."""
    return pa.array([x.tobytes().hex() for x in prints.astype(">u2")], pa.string())


def fingerprints(docs: DataFrame, words: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `fingerprint` of every document, with the words of a `lexicon`.

    Repeated rows are returned as often as they occur; other columns are ignored.
    """
    printer = Fingerprinter(words)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [as_text(printer(x["text"])) for x in pieces(pa.record_batch([texts], ["text"]))]
        return pa.concat_arrays(found or [pa.array([], pa.string())])

    return docs.select(F.col(key), fingerprint(text).alias("fingerprint"))


def in_order(docs: DataFrame, parts: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents `id`, `text` in about `parts` partitions by ascending `key`, each followed by the next one's first.

    That row is marked as `guest`, so a task sees every document with the one after it.
    The last partition is followed by the very first document.  Rows without identifier
    come first.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text).alias("text"), F.col(key).isNull().alias("unnamed"))
    cuts = np.unique(np.array(rows.stat.approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else [], float))

    def part(ids: pa.Array) -> np.ndarray:
        return np.searchsorted(cuts, ids.to_numpy().astype(float), side="right").astype(np.int32)

    own = F.arrow_udf(lambda ids: pa.array(part(ids)), "int")
    firsts = rows.groupBy(own("id").alias("part")).agg(F.min("id").alias("id")).orderBy("part").collect()  # a row per partition
    before = {first.id: firsts[i - 1].part for i, first in enumerate(firsts)}

    @F.arrow_udf("array<int>")
    def seats(ids: pa.Array) -> pa.Array:
        return pa.array([[p, before[x]] if x in before else [p] for x, p in zip(ids.to_pylist(), part(ids).tolist())], pa.list_(pa.int32()))

    seated = rows.select("*", F.posexplode(seats("id")).alias("guest", "seat"))
    dealt = seated.repartitionById(len(cuts) + 1, F.col("seat"))
    return dealt.sortWithinPartitions("guest", "id", F.xxhash64("text")).select("id", "text", "unnamed", (F.col("guest") > 0).alias("guest"))
