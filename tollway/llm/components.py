"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import saved

#: Parts that the links of one node fall into, so that no task gets all links of a hub.
PARTS = 256


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node it can reach.

    Alternating star steps: first each node hands its larger neighbours to the smallest
    node it knows, then its smaller ones.  The links shrink towards one star per
    component in about log(nodes) steps.  Links from a node to itself, and links with a
    null end, are ignored.
    """
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = _mark(stars)
    while mark[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()
        # A node's link to its smallest neighbour stays; its other neighbours move there.
        small = with_least(large).select(F.when(F.col("v") > F.col("low"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("low").alias("v"))
        stars = saved(small.distinct())
        before, mark = mark, _mark(stars)
        if mark == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))


def with_least(links: DataFrame, parts: int = PARTS) -> DataFrame:
    """The links (u, v) with `low`, the smallest v of their u.

    A node's links are spread over `parts` parts.  Only the smallest v of each part meets
    those of the others, and the answer goes back to the parts that the node has.
    """
    spread = links.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(parts)))
    least = spread.groupBy("u", "part").agg(F.min("v").alias("v"))
    least = least.groupBy("u").agg(F.min("v").alias("low"), F.collect_list("part").alias("parts"))
    return spread.join(least.select("u", "low", F.explode("parts").alias("part")), ["u", "part"]).select("u", "v", "low")


def _mark(stars: DataFrame) -> tuple[int, int | None]:
    """Number and joint hash of the links, to tell when they stop changing."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
