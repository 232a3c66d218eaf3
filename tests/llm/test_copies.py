import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, texts
from tollway.llm import exact, simhash
from tollway.llm.components import smallest_reachable, with_least


def plain_fingerprint(text):
    """The fingerprint by its definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(x), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    """Smallest member of each node's component, by search."""
    near = {x: {x} for x in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for node in sorted(nodes):
        todo = [node] if node not in found else []
        while todo:
            if (x := todo.pop()) not in found:
                found[x] = node
                todo += near[x]
    return found


def near_copies(count, seed=3):
    rng, base = random.Random(seed), texts(1, 300)[0].split()
    found = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        found.append(" ".join(words))
    return found


@pytest.mark.parametrize("text", [*ODD, *texts(5), "Some FEW words"])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = texts(1, 900)[0]
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 100)
    assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize("bits,width", [(4, 3), (4, 4), (3, 3), (0, 3), (6, 2)])
def test_position_sets_meet_every_agreement(bits, width):
    from itertools import combinations

    chosen = [set(x) for x in simhash.position_sets(bits, width)]
    assert all(any(s <= set(x) for s in chosen) for x in combinations(range(8), 8 - bits))


def test_groups_equal_those_of_all_pairs(spark):
    contents = texts(60) + near_copies(60) + ODD + ["", "one"]
    got = {r.doc_id: r for r in simhash.simhash_components(documents(spark, contents)).collect()}
    prints = {i: simhash.fingerprint(x) for i, x in enumerate(contents)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components(links, prints)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert max(Counter(want.values()).values()) > 20


@pytest.mark.parametrize("bits,spread", [(2, 12), (4, 30), (6, 40)])
def test_long_lists_are_split_and_compared_in_blocks(spark, bits, spread):
    rng = np.random.default_rng(0)
    prints = np.unique(rng.integers(0, 1 << spread, 300) | -0x5A5A << 48)
    nodes = spark.createDataFrame([(int(x), i) for i, x in enumerate(prints)], "print long, node long")
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (int(prints[i]) ^ int(prints[j])).bit_count() <= bits]
    want = components(pairs, range(len(prints)))
    found = [(r.a, r.b) for r in simhash.links(nodes, bits, block=16).collect()]
    assert components(found, range(len(prints))) == want


def test_rows_without_identifier_join_nothing(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (5, "a b"), (5, "a b"), (7, "c")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.simhash_components(docs).collect()), key=str)
    assert got == [(5, 5), (5, 5), (7, 7), (None, None), (None, None)]
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_links_of_a_hub_are_spread(spark):
    links = spark.createDataFrame([(1, x) for x in range(500, 20, -1)] + [(2, 9)], "u long, v long")
    got = with_least(links, parts=8)
    assert sorted(map(tuple, got.collect())) == [(1, x, 21) for x in range(21, 501)] + [(2, 9, 9)]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{x: 100 for x in range(101, 160)}}


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_exact_groups(spark, keep, best):
    contents = texts(30) * 3 + ODD + ["same"] * 50
    got = {r.doc_id: tuple(r)[1:] for r in exact.exact_groups(documents(spark, contents).repartition(7), keep).collect()}
    members = {}
    for i, x in enumerate(contents):
        members.setdefault(x or "", []).append(i)
    want = {
        i: (best(ids), len(ids), i == best(ids), hashlib.sha256(x.encode()).hexdigest()) for x, ids in members.items() for i in ids
    }
    assert got == want


def test_one_row_of_a_repeated_document_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None), (None, ""), (5, "b"), (7, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("copies", F.lit("own"))
    assert sorted((r.doc_id, r.keep_id) for r in exact.exact_groups(docs).where("kept").collect() if r.doc_id) == [(1, 1), (7, 7)]
    got = exact.without_copies(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text or "") for r in got.collect()), key=str) == [(1, "a"), (7, "b"), (None, "")]
    assert exact.without_copies(docs.limit(0)).count() == 0


def test_near_copies_leave_one_document(spark):
    docs = documents(spark, near_copies(30, seed=5) + texts(10))
    groups = simhash.simhash_components(docs)
    got = simhash.one_of_each_group(docs)
    assert got.columns == docs.columns
    assert {r.doc_id for r in got.collect()} == {r.component_id for r in groups.collect()}
