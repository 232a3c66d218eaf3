"""Allow or block pages by a list of hosts and path prefixes.

A listed entry covers its host, all subdomains, and every path that starts with its own.
A page is looked up under each host suffix and path prefix that an entry could have.  A
blocked Bloom filter of the list, held by every task, passes the few lookups that may
hit; an exact hash join with the list then removes the false ones.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import if_small, saved

#: Blocks of 512 bits that the filter has at most (64 MB).  A longer list makes it pass
#: more lookups to the join, with the same result.
MAX_BLOCKS = 1 << 20

#: Listed entries per block.
PER_BLOCK = 32


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return _lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, listed: DataFrame, unlisted: str = "allow", key: str = "page_id", url: str = "url", further: DataFrame | None = None) -> DataFrame:
    """One row per page: `key`, `host`, `path`, `rule` and `verdict`.

    `listed` has `host`, `path` (a prefix) and `verdict`.  The longest entry that covers
    the page gives the verdict and, as host and path together, the `rule`; of an entry
    listed twice the smallest verdict counts.  `further` has entries of the same form for
    the pages that none of `listed` covers.  Pages that no entry covers, null and
    malformed URLs among them, get the verdict `unlisted` and a null rule.  Repeated
    pages are returned as often as they occur; other columns are ignored.
    """
    listed = listed.select("host", "path", "verdict", F.lit(True).alias("first"))
    if further is not None:
        listed = listed.union(further.select("host", "path", "verdict", F.lit(False)))
    entries = listed.where("host IS NOT NULL AND path IS NOT NULL").select(_lower(F.col("host")).alias("host"), "path", "verdict", "first")
    entries = entries.groupBy("host", "path", "first").agg(F.min("verdict").alias("verdict"))
    entries = saved(entries.select(F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"), "verdict", "first"))
    shapes = [(r.labels, r.length) for r in entries.select("labels", "length").distinct().collect()]  # few: labels by prefix lengths
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    if not shapes:
        return rows.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    lookups = F.array_compact(F.array(*[
        F.when(
            (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
        )
        for labels, length in shapes
    ]))
    may_hit = _filter_of(entries)
    some = rows.withColumn("lookups", lookups)
    some = some.withColumn("lookups", may_hit("lookups", F.transform("lookups", _first), F.transform("lookups", _second)))
    # Only pages with a possible hit are looked up; the others need no shuffle.
    found = some.where(F.size("lookups") > 0).withColumn("rule", F.explode("lookups")).join(if_small(entries.select("rule", "verdict", "first")), "rule", "left")
    covering = F.when(F.col("verdict").isNotNull(), F.struct("first", F.length("rule").alias("length"), "rule", "verdict"))
    best = found.groupBy("row").agg(F.first("key").alias(key), F.first("host").alias("host"), F.first("path").alias("path"), F.max(covering).alias("best"))
    covered = best.select(key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
    others = some.where(F.size("lookups") == 0)
    return covered.unionByName(others.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict")))


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _first(rule: Column) -> Column:
    return F.xxhash64(rule)


def _second(rule: Column) -> Column:
    return F.xxhash64(F.lit(1), rule)


def _filter_of(entries: DataFrame):
    """A function that keeps those of an array of lookups which the list may hold.

    An entry's first hash picks its block; its second one picks a bit in each of the
    block's eight words.
    """
    blocks = min(MAX_BLOCKS, max(1, entries.count() // PER_BLOCK))
    bit = lambda i: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(second, {6 * i}) & 63 AS int))")
    hashed = entries.select(F.pmod(_first(F.col("rule")), F.lit(blocks)).alias("block"), _second(F.col("rule")).alias("second"))
    filled = hashed.groupBy("block").agg(*[F.bit_or(bit(i)).alias(f"w{i}") for i in range(8)]).toArrow()
    words = np.zeros((blocks, 8), np.uint64)
    words[filled["block"].to_numpy()] = np.stack([filled[f"w{i}"].to_numpy() for i in range(8)], axis=1).view(np.uint64)
    shared = entries.sparkSession.sparkContext.broadcast(words)
    shifts = np.arange(0, 48, 6, dtype=np.uint64)

    @F.arrow_udf("array<string>")
    def may_hit(lookups: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        block = np.mod(first.flatten().to_numpy(), blocks)
        bits = np.uint64(1) << ((second.flatten().to_numpy().view(np.uint64)[:, None] >> shifts) & np.uint64(63))
        hit = ((shared.value[block] & bits) == bits).all(axis=1)
        ends = np.cumsum(lookups.value_lengths().to_numpy())
        offsets = np.append(0, np.append(0, np.cumsum(hit))[ends]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), lookups.flatten().filter(pa.array(hit)))

    return may_hit
