"""What the corpus operators share: cutting lineage, bounded pieces of text, checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.session import checkpoint_root

#: Bytes of text turned into Python objects at a time.
PIECE = 2 << 20

#: Rows up to which a table of a few numbers per row is broadcast.
SMALL = 200_000


def saved(frame: DataFrame) -> DataFrame:
    """The frame computed once and written to the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def if_small(frame: DataFrame, rows: int = SMALL) -> DataFrame:
    """The saved frame, marked for a broadcast if it has at most `rows` rows."""
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


def pieces(batch: pa.RecordBatch, text: str = "text", limit: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about `limit` bytes of text each, one row at least."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(total):
        done = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts, an empty one for null."""
    return ["" if x is None else x for x in column.to_pylist()]


def grouped(keys: np.ndarray, ids: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """The distinct keys in order, and the identifiers of each."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    offsets = pa.array(np.append(starts, len(keys)).astype(np.int32))
    return distinct, pa.ListArray.from_arrays(offsets, ids.take(pa.array(order)))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal keys is cut in two."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        last = table.num_rows - 1
        same = np.ones(table.num_rows, bool)
        for key in keys:
            column = table[key]
            same &= pc.equal(column, column[last]).to_numpy(zero_copy_only=False)
        start = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if start:
            yield table.slice(0, start).combine_chunks()
        held = table.slice(start)
    if held is not None:
        yield held.combine_chunks()
