"""Exact duplicates by a tree-merge of sorted digest runs.

Every partition condenses its texts into a run: one row per distinct digest, with the
best identifier seen and the number of texts.  The runs are then merged in rounds.  In
each round the partitions whose numbers differ in one digit exchange their runs, each
taking the digests with its own digit there, and merge what they receive, so groups
shrink at every level and no partition ever gathers a whole run of the corpus.  After
the last round a digest lives in one partition only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import if_small, pieces, saved, texts_of, whole_groups

#: Partitions that exchange runs with each other in a round: two to this power.
FAN_BITS = 2

_RUN = "digest binary, bytes long, best long, run long, copies long, home long"


def exact_groups(docs: DataFrame, keep: str = "largest", key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when they are identical; null counts as empty.  Of equal texts the
    row with the `largest` (or `smallest`) identifier is kept, one row only if it is
    repeated.  A row without identifier is kept only if no equal text has one, and its
    `keep_id` is then null.  Two texts count as equal if both their SHA-256 digests and
    their lengths agree; a length that differs under one digest raises an error.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    sign = 1 if keep == "largest" else -1
    rows = docs.select((F.col(key).cast("long") * sign).alias("id"), F.col(text).alias("text"))
    condensed = rows.mapInArrow(_condense, "digest binary, bytes long, ids array<long>")
    runs = saved(condensed.withColumn("run", F.monotonically_increasing_id()).withColumn("home", F.spark_partition_id().cast("long")))
    first = runs.select("digest", "bytes", F.col("ids")[0].alias("best"), "run", F.size("ids").cast("long").alias("copies"), "home")
    best = merged(first).select("digest", F.col("best").alias("keep_id"), F.col("run").alias("winner"), "copies")
    each = runs.join(best, "digest").select("digest", "run", "keep_id", "winner", "copies", F.posexplode("ids").alias("place", "id"))
    return each.select(
        (F.col("id") * sign).alias(key),
        (F.col("keep_id") * sign).alias("keep_id"),
        F.col("copies").alias("group_size"),
        ((F.col("run") == F.col("winner")) & (F.col("place") == 0)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def merged(runs: DataFrame) -> DataFrame:
    """Merge runs until each digest has one row, with its largest `best` and all copies."""
    wanted = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, -(-(wanted - 1).bit_length() // FAN_BITS))
    count, fan = 1 << rounds * FAN_BITS, 1 << FAN_BITS
    cell = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("long")
    home: Column = F.pmod("home", F.lit(count))
    for level in range(rounds):
        unit = fan**level
        # The home's digit at this level becomes the digest's digit; the others stay.
        home = home + (F.pmod(F.floor(cell / unit), F.lit(fan)) - F.pmod(F.floor(home / unit), F.lit(fan))) * unit
        runs = runs.withColumn("home", home).repartitionById(count, F.col("home").cast("int"))
        runs = runs.sortWithinPartitions("digest").mapInArrow(_merge, _RUN)
        home = F.col("home")
    return runs


def _condense(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of (digest, length in bytes, identifiers with the largest first, nulls last)."""
    for batch in batches:
        for piece in pieces(batch):
            groups: dict[tuple[bytes, int], list[int | None]] = {}
            for text, name in zip(texts_of(piece["text"]), piece["id"].to_pylist()):
                raw = text.encode()
                groups.setdefault((hashlib.sha256(raw).digest(), len(raw)), []).append(name)
            order = sorted(groups)
            ids = [sorted(groups[x], key=lambda i: (i is None, -(i or 0))) for x in order]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in order], pa.binary()), pa.array([x[1] for x in order], pa.int64()), pa.array(ids, pa.list_(pa.int64()))],
                ["digest", "bytes", "ids"],
            )


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbours with one digest in a sorted partition."""
    for table in whole_groups(batches, ["digest"]):
        digests = table["digest"].combine_chunks().dictionary_encode()
        digests = (digests.chunk(0) if isinstance(digests, pa.ChunkedArray) else digests).indices.to_numpy()
        starts = np.flatnonzero(np.append(True, np.diff(digests) != 0))
        lengths = table["bytes"].to_numpy()
        if (np.minimum.reduceat(lengths, starts) != np.maximum.reduceat(lengths, starts)).any():
            raise ValueError("texts of different lengths share a SHA-256 digest")
        missing = table["best"].is_null().to_numpy()
        best = table["best"].fill_null(0).to_numpy()
        # Largest identifier first in each group, nulls last, ties by the earlier run.
        order = np.lexsort((table["run"].to_numpy(), -best, missing, digests))
        top = table.take(pa.array(order[starts])).combine_chunks()
        copies = pa.array(np.add.reduceat(table["copies"].to_numpy(), starts))
        top = top.set_column(top.schema.get_field_index("copies"), "copies", copies)
        yield from top.to_batches()


def without_copies(docs: DataFrame, keep: str = "largest", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, of which `exact_groups` keeps one row per text."""
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    groups = exact_groups(docs, keep, key, text).groupBy(key, "text_sha256")
    rows = saved(groups.agg(F.max("kept").alias("kept"), F.count("*").alias("copies")).where("NOT kept OR copies > 1"))
    gone, repeated = rows.where("NOT kept"), rows.where("kept")

    def same(other: DataFrame):
        return docs[key].eqNullSafe(other[key]) & (digest == other["text_sha256"])

    if repeated.isEmpty():
        return docs.join(if_small(gone), same(gone), "left_anti")
    # Rows that repeat an identifier and its text: one of each stays.
    mark = "digest" + "_" * max(map(len, docs.columns))
    once = docs.join(if_small(repeated), same(repeated), "left_semi").withColumn(mark, digest).dropDuplicates([key, mark]).drop(mark)
    return docs.join(if_small(rows), same(rows), "left_anti").unionByName(once)
