"""Near-duplicate groups from 64-bit SimHash fingerprints.

`simhash_components` is the operator.  Fingerprints link when they differ in at most
`max_bits` bits; linked documents form groups, named by their smallest identifier.

Finding links.  Two 8-byte fingerprints that differ in at most b bits agree in at
least 8 - b byte positions.  An inverted index lists fingerprints by the bytes at a
few positions at once; the position sets are chosen so that every pair with 8 - b
shared bytes meets in at least one list.  Inside a list the shared positional bytes of
each pair are tallied, pairs below the guaranteed minimum are dropped, and the bit
distance of the rest is verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.llm.components import smallest_reachable
from tollway.llm.frames import grouped, if_small, pieces, saved, texts_of, whole_groups

#: Shingles hashed at a time, so that one huge text needs little memory.
CHUNK = 1 << 16

#: Lists longer than this are compared in blocks of this many fingerprints, spread over tasks.
BLOCK = 2048

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    A-Z are lower-cased; words are runs without ASCII white space.  Each run of
    `shingle` words, joined by spaces, is hashed with XXH64; a text of fewer words is
    hashed whole.  A bit is set if it is set in over half of the hashes.  A null text,
    or one without words, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)
        ones += bit_counts(hashes)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit numbers have each bit set, lowest bit first."""
    ones = np.zeros((8, 8), np.int64)
    cuts = np.arange(0, len(hashes), 255)  # a byte-wide lane counts up to 255
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, cuts)
        ones[:, shift] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return ones.reshape(64)


def simhash_components(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest identifier that can be reached over links of at most
    `max_bits` differing bits, the document's own included.  Texts without words share
    fingerprint 0 and link like any other.  A row without identifier gets its
    fingerprint and no component, and joins no others together.  Repeated rows are
    returned as often as they occur; other columns are ignored.
    """
    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = np.array([fingerprint(x, shingle) for x in texts_of(piece["text"])], np.uint64)
                distinct, ids = grouped(found.view(np.int64), piece["id"])
                yield pa.RecordBatch.from_arrays([pa.array(distinct), ids], ["print", "ids"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    members = saved(rows.mapInArrow(prints, "print long, ids array<long>"))
    # Equal fingerprints are one node, named by its smallest document.
    nodes = saved(members.groupBy("print").agg(F.min(F.array_min("ids")).alias("node")))
    roots = smallest_reachable(links(nodes.where("node IS NOT NULL"), max_bits))
    named = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component"))
    each = members.join(named, "print").select("print", "component", F.explode("ids").alias("id"))
    return each.select(
        F.col("id").alias(key),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that have the smallest identifier of their group.

    Rows without identifier stay.
    """
    groups = simhash_components(docs, shingle, max_bits, key, text)
    gone = saved(groups.where(F.col(key) != F.col("component_id")).select(key).distinct())
    return docs.join(if_small(gone), key, "left_anti").select(docs.columns)


def position_sets(max_bits: int, width: int) -> list[tuple[int, ...]]:
    """Sets of `width` byte positions, one of them within any 8 - `max_bits` positions."""
    left = set(combinations(range(8), 8 - max_bits))
    chosen = []
    while left:
        best = max(combinations(range(8), width), key=lambda s: sum(set(s) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def byte_at(position: Column) -> Column:
    """The byte of `print` at a position, 0 being the lowest."""
    return F.call_function("shiftrightunsigned", F.col("print"), position * 8).bitwiseAND(F.lit(255))


def lists_above(index: DataFrame, block: int) -> DataFrame:
    """Lists of the index with more than `block` fingerprints, and their `count`."""
    return index.groupBy("list").count().where(F.col("count") > block)


def links(nodes: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all nodes (print, node) at most `max_bits` bits apart.

    Each list of the index yields a spanning forest of its links, so a dense group gives
    no more links than it has members.  Lists of over `block` fingerprints are split by one
    more byte, and compared in blocks if that is not enough.  Wider keys keep the lists short when there are
    very many fingerprints; they cost more index rows and find the same links.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must lie between 0 and 6")
    width = min(8 - max_bits, 3 if nodes.count() < 1 << 27 else 4)
    chosen = position_sets(max_bits, width)
    keys = [
        sum((byte_at(F.lit(p)) * F.lit(1 << 8 * i) for i, p in enumerate(places)), F.lit(n << 8 * width))
        for n, places in enumerate(chosen)
    ]
    index = nodes.select(F.explode(F.array(*keys)).alias("list"), "print", "node")
    long_lists = saved(lists_above(index, block))
    if width < 8 - max_bits and not long_lists.isEmpty():
        # Pairs to be found share one more byte, so a long list splits by the bytes at its other positions.
        others = F.array(*(F.array(*(F.lit(p) for p in range(8) if p not in places)) for places in chosen))
        finer = F.transform(others[F.shiftright("list", 8 * width).cast("int")], lambda p: -1 - (F.col("list") * 2048 + p * 256 + byte_at(p)))
        index = index.join(if_small(long_lists), "list", "left")
        lists = F.when(F.col("count").isNull(), F.array("list")).otherwise(finer)
        index = index.select(F.explode(lists).alias("list"), "print", "node")
        long_lists = saved(lists_above(index, block))
    zero = F.lit(0).cast("long")
    if long_lists.isEmpty():
        index = index.select("list", zero.alias("low"), zero.alias("high"), "print", "node")
    else:
        # Members of a long list fall into blocks; every pair of blocks is compared on its own.
        blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1))
        index = index.join(if_small(long_lists), "list", "left").withColumn("blocks", blocks)
        index = index.withColumn("own", F.pmod(F.xxhash64("print"), "blocks"))
        index = index.withColumn("other", F.explode(F.sequence(zero, F.col("blocks") - 1)))
        index = index.select("list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print", "node")

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["list", "low", "high"]):
            a, b = forest(*(table[x].to_numpy() for x in ("list", "low", "high", "print", "node")), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    place = ["list", "low", "high"]
    return index.repartition(*place).sortWithinPartitions(*place).mapInArrow(linked, "a long, b long")


def forest(lists: np.ndarray, low: np.ndarray, high: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all rows that are in one list; links to the smallest node of each linked group."""
    ends = np.flatnonzero(np.append((np.diff(lists) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0), True))
    end = ends[np.searchsorted(ends, np.arange(len(lists)))]
    first, second, rows, step = [], [], np.arange(len(lists)), 1
    while len(rows := rows[rows + step <= end[rows]]):
        apart = prints[rows] ^ prints[rows + step]
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        likely = shared >= 8 - max_bits
        found = rows[likely][np.bitwise_count(apart[likely].view(np.uint64)) <= max_bits]
        first.append(found)
        second.append(found + step)
        step += 1
    if not first:
        return nodes[:0], nodes[:0]
    first, second = np.concatenate(first), np.concatenate(second)
    root = nodes.copy()
    while True:
        least = np.minimum(root[first], root[second])
        before = root.copy()
        np.minimum.at(root, first, least)
        np.minimum.at(root, second, least)
        if (root == before).all():
            break
    joined = root != nodes
    return nodes[joined], root[joined]
