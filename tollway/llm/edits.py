"""How well fingerprints hold when a text is edited, and how far they keep texts apart."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import pieces, texts_of
from tollway.llm.imatch import Fingerprinter, as_text, in_order, likeness


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of the one after it."""
    count = len(text) // 4
    return text[: len(text) - count] + following[:count]


def edit_survival(docs: DataFrame, words: np.ndarray, parts: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its fingerprint and that of its edited text.

    Columns: `key`, `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`,
    `near_edited` and `near_next`, the likeness of its fingerprint to that of the edited
    text and of the next document by ascending `key`.  The first document follows the last.
    Null texts are empty; repeated rows follow each other; other columns are ignored.
    """
    printer = Fingerprinter(words)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for piece in pieces(batch):
                texts, prints = texts_of(piece["text"]), printer(piece["text"])
                rows = list(zip(piece["id"].to_pylist(), piece["unnamed"].to_pylist(), piece["guest"].to_pylist()))
                if held is not None:
                    rows, texts, prints = [held[0], *rows], [held[1], *texts], np.concatenate([held[2], prints])
                held = rows[-1], texts[-1], prints[-1:]
                # A guest only ends its partition; those after the first are copies of it.
                own = [i for i, row in enumerate(rows[:-1]) if not row[2]]
                if not own:
                    continue
                changed = [edited(texts[i], texts[i + 1]) for i in own]
                after = printer(pa.array(changed, pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None if rows[i][1] else rows[i][0] for i in own], pa.int64()),
                        pa.array([len(texts[i]) for i in own], pa.int64()),
                        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in changed]),
                        as_text(prints[own]),
                        as_text(after),
                        pa.array(likeness(prints[own], after)),
                        pa.array(likeness(prints[own], prints[[i + 1 for i in own]])),
                    ],
                    ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    types = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(docs, parts, key, text).mapInArrow(compare, types).withColumnRenamed("id", key)
