"""Pack documents into sequences of bounded length with little padding.

Every document is cut into full sequences and a rest.  The rests of a block of
documents are shared out over as few windows as can hold them by multiway differencing
(Karmarkar-Karp): the two partial partitions with the largest imbalance are merged,
fullest window with emptiest, until one partition is left.  Its windows are nearly
equal; what a window still holds beyond its capacity is cut off and moved to windows
with room.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.encoding import shared_encoder
from tollway.llm.frames import pieces

#: Rests shared out together.  More of them leave less padding and take longer.
BLOCK = 256

_PIECE = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' pieces: `key`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.

    A document is its ids followed by `end`; `start` counts its ids before the piece and
    `doc_tokens` all of them.  `ids` holds little-endian unsigned 32-bit integers.  The
    pieces of a sequence lie from `offset` 0 on without gaps and fill at most `capacity`.
    A null text is empty and gives one piece with `end`; repeated rows are packed as
    often as they occur; other columns are ignored.  No row is shuffled: each task packs
    the documents it reads, and numbers its sequences in a range of its own.
    """
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = None, TaskContext.get().partitionId() << 40
        held = Block()
        for batch in batches:
            for piece in pieces(batch):
                encoder = encoder or shared_encoder(tokenizer, end)
                ids, counts = encoder(piece["text"])
                held.add(piece["id"], ids.astype("<u4"), counts)
                while (block := held.take(BLOCK)) is not None:
                    found, sequence = _pack_block(*block, capacity, sequence)
                    yield found
        if (block := held.take(0)) is not None:
            yield _pack_block(*block, capacity, sequence)[0]

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(packed, _PIECE).withColumnRenamed("id", key)


class Block:
    """Encoded documents that wait to be packed."""

    def __init__(self) -> None:
        self.names, self.ids, self.counts = pa.array([], pa.int64()), np.empty(0, "<u4"), np.empty(0, np.int64)

    def add(self, names: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.names = pa.concat_arrays([self.names, names])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])

    def take(self, least: int) -> tuple[pa.Array, np.ndarray, np.ndarray] | None:
        """The first `least` documents, or all if it is 0; None if there are not enough."""
        count = least or len(self.counts)
        if not count or count > len(self.counts):
            return None
        cut = int(self.counts[:count].sum())
        block = self.names[:count], self.ids[:cut], self.counts[:count]
        self.names, self.ids, self.counts = self.names[count:], self.ids[cut:], self.counts[count:]
        return block


def share_out(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, so that the windows' sums are nearly equal."""
    heap, merges = [], [None] * len(sizes)
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, one, sums = heapq.heappop(heap)
        _, two, others = heap[0]
        sums = sums + others[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), len(merges), sums))
        merges.append((one, two, order))
    # Hand the final windows down to the parts that were merged.
    found = np.empty(len(sizes), np.int64)
    places = {len(merges) - 1: np.arange(windows)}
    for i in range(len(merges) - 1, -1, -1):
        own = places.pop(i)
        if merges[i] is None:
            found[i] = own[0]
            continue
        one, two, order = merges[i]
        before = np.empty(windows, np.int64)
        before[order] = own
        places[one], places[two] = before, before[::-1]
    return found


def windows_of(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """For each window its parts (item, start within the item, length), all within capacity.

    There are as many windows as the sizes need; one more is added whenever they would
    hold more than their capacity together.
    """
    count = max(1, -(-int(sizes.sum()) // capacity))
    windows: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    for item, window in enumerate(share_out(sizes, count).tolist()):
        windows[window].append((item, 0, int(sizes[item])))
    room = [capacity - sum(x[2] for x in w) for w in windows]
    spare = [i for i in range(count) if room[i] > 0]
    for i in range(count):
        while room[i] < 0:
            item, start, length = windows[i].pop()
            to = spare[-1]
            moved = min(-room[i], length, room[to])
            if moved < length:
                windows[i].append((item, start, length - moved))
            windows[to].append((item, start + length - moved, moved))
            room[i], room[to] = room[i] + moved, room[to] - moved
            if not room[to]:
                spare.pop()
    return windows


def _pack_block(names: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of a block's documents, and the number of the next free sequence."""
    full, rest = counts // capacity, counts % capacity
    document = np.repeat(np.arange(len(counts)), full)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    length, offset = np.full(len(document), capacity), np.zeros(len(document), np.int64)
    number = sequence + np.arange(len(document))
    sequence += len(document)
    if len(items := np.flatnonzero(rest)):
        parts = []
        for window in windows_of(rest[items], capacity):
            at = 0
            for item, begin, size in window:
                parts.append((items[item], full[items[item]] * capacity + begin, size, at, sequence))
                at += size
            sequence += 1
        more = np.array(parts, np.int64).T
        document, start, length, offset, number = (np.concatenate(x) for x in zip((document, start, length, offset, number), more))
    first = (np.cumsum(counts) - counts)[document] + start
    raw = ids.tobytes()
    cut = [raw[4 * a : 4 * b] for a, b in zip(first.tolist(), (first + length).tolist())]
    columns = [names.take(pa.array(document)), pa.array(start), pa.array(length), pa.array(cut, pa.binary()), pa.array(counts[document]), pa.array(number), pa.array(offset)]
    return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), sequence
