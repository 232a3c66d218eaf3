"""How far the sources of a language differ in their words, and which words set them apart.

Words are counted and shuffled as 64-bit digests.  Only the digests of the words that are
frequent enough to be kept get their spelling back: the smallest and the largest word of
each.  Where the two differ, two words share a digest, and these few are counted once more
by their spelling.  A word's text meets the counts only for the rows that are returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollway.llm.frames import SMALL, if_small, pieces, saved
from tollway.llm.terms import digests, terms_of

#: Shares are whole numbers of this, so that they can be compared exactly.
UNIT = 1_000_000_000

#: Uses added to every word's count, so that an unseen word has a share too.
EXTRA = 5

#: Numbers of a term table held at a time while sources are compared.
CELLS = 1 << 20


def source_divergence(
    docs: DataFrame, least: int = 30, top: int = 50, text: str = "text", lang: str = "lang", source: str = "source", bits: int = 64
) -> DataFrame:
    """One row per pair of sources of a language, and per word that sets a source apart.

    Columns: `lang`, `source`, `part`, `item`, `value`, `rank`.  A language's words are
    those in at least `least` of its documents.  A word's share, of a source or of the
    language, is `1 + UNIT * (uses + 5) // (all uses + 5 * words)`.  In part `pair` the item
    is another source of the language, and the value how much the two sources' shares
    differ over all words.  In part `term` the item is a word that the source has, with a
    larger share than in the language, and the value the excess; the `top` largest are
    returned.  Ranks count from 1, largest value first, then by item.

    Null texts, languages and sources count as empty, repeated rows each count, and other
    columns are ignored.  A source without words is compared like any other.  All
    arithmetic is exact up to 9 * 10^15 uses.  `bits` shortens the digests.
    """
    fill = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = docs.select(fill(lang).alias("lang"), fill(source).alias("source"), F.col(text).alias("text"))
    named = rows.groupBy("lang", "source").agg(F.count("*").alias("documents"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1  # a row per source
    sources = saved(named.select("lang", "source", number.alias("number")))
    few = if_small(sources)

    def by_word(counts: DataFrame, *keys: str) -> DataFrame:
        """A row per kept word of a language, with its uses by source."""
        each = counts.groupBy("lang", "source", *keys).agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
        uses = F.collect_list(F.struct("number", "uses"))
        return each.join(few, ["lang", "source"]).groupBy("lang", *keys).agg(F.sum("docs").alias("docs"), uses.alias("uses")).where(F.col("docs") >= least)

    kept = saved(by_word(_counted(rows, bits, False), "digest"))
    wanted = if_small(saved(kept.select("digest").distinct()))
    spelled = _counted(rows, bits, True).join(wanted, "digest", "left_semi")
    names = saved(spelled.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("other")))
    shared = saved(names.where("term <> other").select("digest"))
    kept = kept.withColumn("term", F.lit(None).cast("string"))
    if not shared.isEmpty():
        few_shared = if_small(shared)
        split = by_word(_counted(rows, bits, True).join(few_shared, "digest", "left_semi"), "digest", "term")
        kept = saved(kept.join(few_shared, "digest", "left_anti").unionByName(split))

    # Uses and words in all, by source and language.
    words = kept.groupBy("lang").agg(F.count("*").alias("words"))
    found = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.number").agg(F.sum("use.uses").alias("all"))
    each = sources.join(found, ["lang", "number"], "left").join(words, "lang")
    total = F.coalesce("all", F.lit(0)) + EXTRA * F.col("words")
    by_number = F.sort_array(F.collect_list(F.struct("number", total.alias("total"))))
    totals = saved(each.groupBy("lang").agg(
        by_number["total"].alias("totals"), (F.sum(F.coalesce("all", F.lit(0))) + EXTRA * F.first("words")).alias("total")))
    kept = kept.join(F.broadcast(totals) if sources.count() <= SMALL else totals, "lang")
    return _pairs(kept, sources).unionByName(_terms(kept, names, sources, top))


def _counted(rows: DataFrame, bits: int, spelled: bool) -> DataFrame:
    """Uses of each word, and documents with it, by language and source; a batch of texts at a time."""
    mask = np.uint64((1 << bits) - 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=4 << 20):
                dictionary, term, text = terms_of(piece["text"])
                langs, sources = (piece[x].dictionary_encode() for x in ("lang", "source"))
                group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                size = max(1, len(dictionary))
                by_text, uses = np.unique(text * size + term, return_counts=True)
                both, place = np.unique(group[by_text // size] * size + by_text % size, return_inverse=True)
                group, term = np.divmod(both, size)
                columns = {
                    "lang": langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                    "source": sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                    "digest": (digests(dictionary) & mask).view(np.int64)[term],
                    "uses": np.bincount(place, uses, len(both)).astype(np.int64),
                    "docs": np.bincount(place, minlength=len(both)).astype(np.int64),
                }
                if spelled:
                    columns["term"] = dictionary.take(pa.array(term)).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(count, "lang string, source string, digest long, uses long, docs long" + ", term string" * spelled)


def share(uses: Column, total: Column) -> Column:
    """`1 + UNIT * (uses + 5) // total`, three digits at a time so that nothing overflows."""
    left, found = uses + EXTRA, F.lit(0).cast("long")
    for _ in range(3):
        left = left * 1000
        found, left = found * 1000 + F.call_function("div", left, total), left % total
    return found + 1


def _shares(uses: np.ndarray, totals: np.ndarray) -> np.ndarray:
    left, found = uses + EXTRA, np.zeros_like(uses)
    for _ in range(3):
        more, left = np.divmod(left * 1000, totals)
        found = found * 1000 + more
    return found + 1


def _pairs(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """Every pair of a language's sources with the sum of their shares' differences.

    A task adds up the differences over its own words, in one number per pair.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, sums = None, np.zeros((0, 0), np.int64)

        def done() -> Iterator[pa.RecordBatch]:
            if len(sums) > 1:
                a, b = np.triu_indices(len(sums), 1)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(a), "a": a.astype(np.int32), "b": b.astype(np.int32), "value": sums[a, b]})

        for batch in batches:
            names = batch["lang"].to_pylist()
            at = 0
            while at < len(names):
                totals = np.array(batch["totals"][at].as_py(), np.int64)
                if names[at] != lang:
                    yield from done()
                    lang, sums = names[at], np.zeros((len(totals), len(totals)), np.int64)
                end = at + 1
                while end < len(names) and names[end] == lang and (end - at) * len(totals) < CELLS:
                    end += 1
                uses = batch["uses"].slice(at, end - at)
                table = np.zeros((end - at, len(totals)), np.int64)
                word = np.repeat(np.arange(end - at), uses.value_lengths().to_numpy())
                flat = uses.flatten()
                table[word, flat.field("number").to_numpy()] = flat.field("uses").to_numpy()
                columns = np.ascontiguousarray(_shares(table, totals).T)
                for i in range(len(totals) - 1):
                    sums[i, i + 1 :] += np.abs(columns[i + 1 :] - columns[i]).sum(axis=1)
                at = end
        yield from done()

    parts = kept.select("lang", "uses", "totals").sortWithinPartitions("lang").mapInArrow(compare, "lang string, a int, b int, value long")
    values = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = sources.alias("one"), sources.alias("other")
    both = one.join(other, (F.col("one.lang") == F.col("other.lang")) & (F.col("one.number") != F.col("other.number"))).select(
        "one.lang", "one.source", F.col("other.source").alias("item"),
        F.least("one.number", "other.number").alias("a"), F.greatest("one.number", "other.number").alias("b"))
    valued = both.join(values, ["lang", "a", "b"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    return _ranked(valued, "pair")


def _terms(kept: DataFrame, names: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    """The words whose share in a source exceeds that in its language the most."""
    overall = share(F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use.uses), F.col("total"))
    each = kept.select("lang", "digest", "term", "totals", overall.alias("usual"), F.explode("uses").alias("use"))
    excess = share(F.col("use.uses"), F.col("totals")[F.col("use.number")]) - F.col("usual")
    above = saved(each.select("lang", "use.number", "digest", "term", excess.alias("value")).where("value > 0"))
    # The smallest value that can be among the first, from how often each value occurs.
    by_value = Window.partitionBy("lang", "number").orderBy(F.desc("value"))
    values = above.groupBy("lang", "number", "value").agg(F.count("*").alias("n"))
    highest = values.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
    before = F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    cuts = highest.withColumn("before", before).where(F.col("before") < top).groupBy("lang", "number").agg(F.min("value").alias("cut"))
    first = above.join(if_small(saved(cuts)), ["lang", "number"]).where("value >= cut")
    named = first.join(names.select("digest", F.col("term").alias("only")), "digest").withColumn("item", F.coalesce("term", "only"))
    return _ranked(named.join(if_small(sources), ["lang", "number"]), "term").where(F.col("rank") <= top)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))


SOURCE_DIVERGENCE_SQL = r"""WITH docs AS (
  SELECT row_number() OVER () AS id, COALESCE(lang, '') AS lang, COALESCE(source, '') AS source, COALESCE(text, '') AS text FROM documents
), uses AS (
  SELECT id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs
), kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT id) >= 30),
words AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (SELECT s.lang, s.source, k.term, COALESCE(c.n, 0) AS n FROM sources s JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v)::HUGEINT AS p
  FROM cells JOIN words USING (lang)
), overall AS (
  SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 5) // (sum(n) OVER (PARTITION BY lang) + 5 * v)::HUGEINT AS q
  FROM (SELECT lang, term, sum(n)::BIGINT AS n FROM cells GROUP BY ALL) JOIN words USING (lang)
), pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, COALESCE(sum(abs(x.p - y.p)), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
), terms AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM (FROM pairs UNION ALL FROM terms)
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50"""
