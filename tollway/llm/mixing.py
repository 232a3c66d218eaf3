"""Mix the sources of a corpus to target weights.

The documents of a source fall into blocks at random.  A source's target says how many
whole passes over its blocks the mix takes, and which further blocks in random order.
Of the last of these it takes whole documents in random order, and the first words of the
one that crosses the target.  The drawn
blocks of all sources are then dealt out to the output shards by a splitting tree: the
shards are halved again and again, and each half gets a random share of every source's
blocks, drawn from the multivariate hypergeometric distribution.  That deals exactly as
many blocks as there are and gives each shard a fair sample of the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway.llm.frames import saved

#: Blocks of a source.
BLOCKS = 1024

#: Full sources up to which the driver plans all blocks; beyond it tasks plan some sources each.
MAX_SOURCES = 1000

#: Blocks that one such task plans, about.
PER_TASK = 100 * BLOCKS

WORD = r"[^\x20\x09-\x0D]+"

#: A word with the white space after it, and before it at the start of a text.
SPACED_WORD = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

#: Columns that say where a document lies in the plan.
_PLACE = ("plan_order", "plan_source", "plan_block")

_PLAN = pa.schema([
    ("plan_source", pa.string()), ("plan_block", pa.int64()), ("source_size", pa.int64()), ("target", pa.float64()),
    ("draws", pa.list_(pa.struct([("copy", pa.int32()), ("shard", pa.int32()), ("left", pa.int64())]))),
])


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float = 2.0) -> np.ndarray:
    """Share out `total` by weight; what would exceed `repeats` times a size goes to the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    found, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        share = (total - found[~open_].sum()) * weights / weights[open_].sum()
        over = open_ & (share > repeats * sizes)
        if not over.any():
            found[open_] = share[open_]
            break
        found[over] = repeats * sizes[over]
        open_ &= ~over
    return found


def deal(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split the blocks of every source (a column each) exactly among the shards (a row each)."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    count = int(round(quotas.sum() * left / shards))
    taken = rng.multivariate_hypergeometric(quotas, count, method="marginals")
    return np.concatenate([deal(taken, left, rng), deal(quotas - taken, shards - left, rng)])


def draw(docs: DataFrame, weights: Sequence[float], share: float, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents with what the mix takes of them.

    Adds `size` (words), `source_size`, `target` (words of its source) and `takes`: for
    each time that the mix takes the document, the `shard` it goes to and how many of
    its `words`.  An input column of the same name is replaced; `plan_order`,
    `plan_source` and `plan_block` are dropped.  The sources in order,
    null last, weigh `weights`, over and over; they share `share` times the words of the
    corpus, and none is taken more than twice.  At most one document of a source is taken
    in part.  Texts without words, null ones too, are
    drawn like others and take no words; repeated rows are drawn together.
    """
    own = {"size", "source_size", "target", "takes", *_PLACE} - {key, text, source}
    placed = docs.drop(*own).withColumns({"plan_order": F.xxhash64(F.lit(seed), F.col(key)), "plan_source": F.col(source).cast("string")})
    placed = placed.withColumn("plan_block", F.pmod("plan_order", F.lit(BLOCKS)))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = placed.withColumn("size", size)
    blocks = saved(sized.groupBy("plan_source", "plan_block").agg(F.sum("size").alias("words")))
    totals = blocks.groupBy("plan_source").agg(F.sum("words").alias("source_size"), F.count("*").alias("blocks")).toArrow()
    goals = docs.sparkSession.createDataFrame(_goals(totals, weights, share))
    aimed = blocks.join(goals, blocks.plan_source.eqNullSafe(goals.plan_source)).drop(goals.plan_source)
    if sum(totals["blocks"].to_pylist()) <= BLOCKS * MAX_SOURCES:
        plan, marked = docs.sparkSession.createDataFrame(_plan(aimed.toArrow(), shards, seed)), F.broadcast
    else:
        types = "plan_source string, plan_block long, source_size long, target double, draws array<struct<copy: int, shard: int, left: long>>"
        plan, marked = saved(aimed.groupBy("task").applyInArrow(lambda some: _plan(some, shards, seed), types)), lambda frame: frame
    last = plan.select("plan_source", "plan_block", F.array_max("draws.left").alias("left")).where("left IS NOT NULL")
    cuts = _cuts(_in_blocks(placed, marked(last)).select("plan_source", "plan_order", "left", size.alias("words")))
    plan = plan.join(cuts, plan.plan_source.eqNullSafe(cuts.cut_source), "left")
    both = _in_blocks(sized, marked(plan))
    at_cut = F.when(F.col("plan_order") == F.col("cut"), F.round(F.col("size") * F.col("cut_share"))).otherwise(0)
    words = lambda d: F.when(d.left.isNull() | (F.col("plan_order") < F.col("cut")), F.col("size")).otherwise(at_cut).cast("long")
    takes = F.transform("draws", lambda d: F.struct(d.copy.alias("copy"), d.shard.alias("shard"), words(d).alias("words")))
    return both.select(*[sized[x] for x in sized.columns if x not in _PLACE], "source_size", "target", takes.alias("takes"))


def _in_blocks(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """The documents of the given blocks, with the blocks' other columns."""
    both = docs.join(blocks, docs.plan_source.eqNullSafe(blocks.plan_source) & (docs.plan_block == blocks.plan_block))
    return both.drop(blocks.plan_source, blocks.plan_block)


def _cuts(docs: DataFrame) -> DataFrame:
    """For each source, at which document of its last block the target is met, and the share taken of it."""
    each = docs.groupBy("plan_source", "plan_order", "left").agg(F.sum("words").alias("words"))
    before = F.sum("words").over(Window.partitionBy("plan_source").orderBy("plan_order")) - F.col("words")
    crossing = each.withColumn("before", before).where("before < left AND before + words >= left")
    return saved(crossing.select(F.col("plan_source").alias("cut_source"), F.col("plan_order").alias("cut"), ((F.col("left") - F.col("before")) / F.col("words")).alias("cut_share")))


def mix(docs: DataFrame, weights: Sequence[float], share: float, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: the documents' own columns, one partition per shard in random order.

    A document taken twice gives two rows; of one taken in part the first words are
    kept, with the white space between them.  A take without words gives a row only if the
    text has none to begin with.
    """
    drawn = draw(docs.select(F.struct("*").alias("row"), F.col(key).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source")), weights, share, shards, seed)
    each = drawn.select("row", "size", F.explode("takes").alias("take")).where("take.words > 0 OR size = 0")
    whole = F.col("row")[text]
    first = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(SPACED_WORD), F.lit(0)), 1, F.col("take.words").cast("int")), "")
    first = F.rtrim(first, F.lit(" \t\n\v\f\r"))
    cut = F.when(F.col("take.words") < F.col("size"), first).otherwise(whole)
    dealt = each.repartitionById(shards, F.col("take.shard"))
    order = F.xxhash64(F.lit(seed), F.col("row")[key], F.col("take.copy"))
    return dealt.sortWithinPartitions(order).select(*[(cut if x == text else F.col("row")[x]).alias(x) for x in docs.columns])


def _goals(totals: pa.Table, weights: Sequence[float], share: float) -> pa.Table:
    """Size and target of each source, and which task may plan it."""
    rows = sorted(totals.to_pylist(), key=lambda x: (x["plan_source"] is None, x["plan_source"] or ""))
    sizes = [x["source_size"] for x in rows]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share * sum(sizes))
    tasks = np.cumsum([x["blocks"] for x in rows], dtype=np.int64) // PER_TASK
    columns = [pa.array([x["plan_source"] for x in rows], pa.string()), pa.array(sizes, pa.int64()), pa.array(wanted, pa.float64()), pa.array(tasks, pa.int64())]
    return pa.table(columns, ["plan_source", "source_size", "target", "task"])


def _plan(blocks: pa.Table, shards: int, seed: int) -> pa.Table:
    """For each block of some whole sources, what is drawn of it."""
    words: dict[str | None, np.ndarray] = {}
    aims: dict[str | None, tuple[int, float]] = {}
    for name, block, count, *aim in zip(*(blocks[x].to_pylist() for x in ("plan_source", "plan_block", "words", "source_size", "target"))):
        words.setdefault(name, np.full(BLOCKS, -1))[block] = count
        aims[name] = tuple(aim)
    names = sorted(words, key=lambda x: (x is None, x or ""))
    rng = np.random.default_rng([seed, *sorted(set(blocks["task"].to_pylist()))[:1]])  # whatever the rows' order
    drawn = []
    for name in names:
        size, target = aims[name]
        present = rng.permutation(np.flatnonzero(words[name] >= 0))
        passes = min(int(target // size), 2) if size else 1
        draws = [(block, copy, None) for copy in range(passes) for block in present]
        left = target - passes * size
        for block in present:
            if left < 0.5:
                break
            if count := words[name][block]:
                draws.append((block, passes, int(left + 0.5) if left < count else None))
                left -= count
        drawn.append([draws[i] for i in rng.permutation(len(draws))])
    quotas = deal(np.array([len(x) for x in drawn], np.int64), shards, rng) if names else np.zeros((shards, 0), np.int64)
    rows = []
    for i, (name, draws) in enumerate(zip(names, drawn)):
        by_block: dict[int, list[dict]] = {int(x): [] for x in np.flatnonzero(words[name] >= 0)}
        for (block, copy, rest), shard in zip(draws, np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            by_block[int(block)].append({"copy": copy, "shard": shard, "left": rest})
        rows += [{"plan_source": name, "plan_block": k, "source_size": aims[name][0], "target": aims[name][1], "draws": v} for k, v in by_block.items()]
    return pa.Table.from_pylist(rows, _PLAN)
