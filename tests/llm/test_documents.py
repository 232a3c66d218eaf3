import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, texts
from tollway.llm import mixing, quality, queries, rules, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_targets_share_out_by_weight_up_to_a_limit():
    assert mixing.targets([100, 100, 100], [3, 1, 2], 300).tolist() == pytest.approx([150, 50, 100])
    assert mixing.targets([10, 100, 100], [3, 1, 1], 210).tolist() == pytest.approx([20, 95, 95])
    assert mixing.targets([0, 10], [1, 1], 15).tolist() == pytest.approx([0, 15])


def test_splitting_tree_deals_every_block_once():
    quotas = np.array([5, 0, 200, 31])
    dealt = mixing.deal(quotas, 7, np.random.default_rng(0))
    assert dealt.shape == (7, 4) and (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert np.ptp(dealt.sum(axis=1)) <= 3


def test_mix_meets_its_targets(spark):
    contents = texts(200, 60) + ODD
    docs = documents(spark, contents)
    drawn = mixing.draw(docs, (3, 1, 2), 1.5, 4).toPandas()
    assert drawn["size"].tolist() == [len(WORD.findall(contents[i] or "")) for i in drawn.doc_id]
    drawn["taken"] = drawn.takes.map(lambda x: sum(t["words"] for t in x))
    assert (drawn.taken <= 2 * drawn["size"]).all()
    by_source = drawn.assign(source=drawn.source.fillna("~")).groupby("source").agg({"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    want = mixing.targets(by_source["size"], [3, 1, 2, 3], 1.5 * by_source["size"].sum())
    assert by_source.target.tolist() == pytest.approx(want.tolist())
    assert (by_source.taken - by_source.target).abs().max() < 5
    mixed = mixing.mix(docs, (3, 1, 2), 1.5, 4)
    assert mixed.columns == docs.columns and mixed.rdd.getNumPartitions() == 4
    rows = mixed.collect()
    assert sum(len(WORD.findall(r.text or "")) for r in rows) == drawn.taken.sum()
    for r in rows:  # whole texts, or their first words
        assert r.text == contents[r.doc_id] or WORD.findall(contents[r.doc_id])[: len(r.text.split(" "))] == r.text.split(" ")
    assert [tuple(r) for r in mixing.mix(docs, (3, 1, 2), 1.5, 4).collect()] == [tuple(r) for r in rows]
    assert mixing.mix(docs.limit(0), (3, 1, 2), 1.5, 4).count() == 0


def test_mix_cuts_one_document_of_a_source_and_keeps_its_lines(spark):
    contents = [f"  a{i}\n\nb\tc  d\n" + "\n ".join(f"w{k}" for k in range(i % 50)) + " \n" for i in range(9000)]
    docs = documents(spark, contents)
    for share in (0.3, 1.5):
        rows = mixing.mix(docs, (3, 1, 2), share, 4).collect()
        cut = [r for r in rows if r.text != contents[r.doc_id]]
        assert len({r.source for r in cut}) == len(cut) > 0
        assert all(contents[r.doc_id].startswith(r.text) and r.text == r.text.rstrip() for r in cut)


def test_plan_does_not_depend_on_the_order_of_its_rows():
    blocks = pa.Table.from_pylist([
        {"plan_source": f"s{i}", "plan_block": k, "words": 10, "source_size": 40, "target": 55.0, "task": i // 100} for i in range(300) for k in range(4)
    ])
    turned = blocks.take(pa.array(np.random.default_rng(1).permutation(len(blocks))))
    place = [("plan_source", "ascending"), ("plan_block", "ascending")]
    assert mixing._plan(blocks, 8, 0).sort_by(place) == mixing._plan(turned, 8, 0).sort_by(place)


def test_mix_of_more_sources_than_the_driver_plans(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 0)
    monkeypatch.setattr(mixing, "PER_TASK", 100)
    contents = texts(900, 30) + ODD
    docs = documents(spark, contents).withColumn("source", F.when(F.col("doc_id") % 41 > 0, F.concat(F.lit("s"), F.col("doc_id") % 41)))
    drawn = mixing.draw(docs, (3, 1, 2), 1.5, 4).toPandas()
    assert sorted(drawn.doc_id) == list(range(len(contents)))
    drawn["taken"] = drawn.takes.map(lambda x: sum(t["words"] for t in x))
    by_source = drawn.assign(source=drawn.source.fillna("~")).groupby("source").agg({"size": "sum", "target": "max", "taken": "sum"})
    want = mixing.targets(by_source["size"], [(3, 1, 2)[i % 3] for i in range(41)], 1.5 * by_source["size"].sum())
    assert by_source.target.tolist() == pytest.approx(want.tolist())
    assert (by_source.taken - by_source.target).abs().max() <= 0.5
    shards = Counter(t["shard"] for takes in drawn.takes for t in takes)
    assert len(shards) == 4 and max(shards.values()) < 1.2 * min(shards.values())


LISTED = [("org", "/", "allow"), ("Example.ORG", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/fr/", "block"), (None, "/", "block")]


def plain_verdict(url):
    """The longest fitting entry, tried one by one."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h.lower() + p, v) for h, p, v in LISTED if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    longest = max(fits, default=(0, None, "allow"))[0]
    best = min((x for x in fits if x[0] == longest), default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_urls_get_the_longest_entry(spark):
    urls = [
        "http://A.Example.ORG/es/x?u", "x.org/", "", None, "http://org", "http://org/", "http://notexample.org/es/#", "a://b://org/",
        "https://example.org/en/12", "https://m.example.org/en/2", "http://x.com/fr/", "http://x.com/fr", "http://x.com?/fr/", "http://É.org/é",
        *(f"http://h{i}.example.{top}/{lang}/{i}" for i in range(40) for top in ("org", "com", "net") for lang in ("es", "en", "fr")),
    ]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + urls[:5])], "page_id long, url string, verdict string")
    listed = spark.createDataFrame(LISTED, "host string, path string, verdict string")
    got = Counter(tuple(r) for r in url_filter.filter_urls(pages, listed).collect())
    assert got == Counter((i, *plain_verdict(u)) for i, u in enumerate(urls + urls[:5]))
    assert {r.verdict for r in url_filter.filter_urls(pages, listed.limit(0), "block").collect()} == {"block"}
    assert url_filter.filter_urls(pages.limit(0), listed).count() == 0


def test_further_entries_count_where_no_first_one_fits(spark):
    urls = {  # made-up addresses
        "http://m.bets.example.com/en/1": "block", "http://bets.example.com/fr/1": "allow", "http://pills.example.net": "block",
        "http://bets.example.org/en/2": "allow", "http://my-bets.example.com/en/1": "allow", "http://plain.example.net/en/1": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    further = spark.createDataFrame([("bets.example.com", "", "block"), ("pills.example.net", "", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame(LISTED, "host string, path string, verdict string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, listed, further=further).collect()}
    assert got == dict(enumerate(urls.values()))


def test_false_hits_of_a_crowded_filter_are_removed(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 1)
    listed = spark.createDataFrame([(f"h{i}.net", "/", "block") for i in range(0, 2000, 2)], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"http://h{i}.net/") for i in range(2000)], "page_id long, url string")
    got = url_filter.filter_urls(pages, listed).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(0, 2000, 2)) and len(got) == 2000


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_text_counts():
    sentence = texts(1, 20)[0]
    contents = [x or "" for x in ODD] + texts(30) + [f"{sentence} between {sentence}", "a b " * 9, "# x\n# x\n\n\n y|<", sentence * 3]
    assert np.stack(rules.text_counts(contents), axis=1).tolist() == [plain_counts(x) for x in contents]


def test_rules_reject_in_any_order(spark):
    good = texts(20, 60)
    bad = {
        "too_many_symbols": " ".join(f"{w}###" for w in good[0].split()), "shouted": good[1].upper().replace(" ", "!! "),
        "stuttering": " ".join(f"{w} {w} {w}" for w in good[2].split()),
    }
    docs = documents(spark, good + list(bad.values()) + ODD)
    order = rules.ordered(docs)
    assert set(order) == set(rules.RULES)
    for some in (order, order[::-1]):
        got = {r.doc_id: r for r in rules.judge(docs, some).collect()}
        assert all(got[i].kept for i in range(20))
        assert not any(got[20 + i].kept for i in range(len(bad)))
        assert all(r.kept == (not r.base_failed and r.rejected_by is None) for r in got.values())
    assert [got[20 + i].rejected_by or "base" for i in range(3)][0] == "too_many_symbols"
    assert rules.judge(docs.limit(0), order).count() == 0


def labelled(spark, contents, column, positive):
    return spark.createDataFrame([(i, int(i in positive)) for i in range(len(contents))] + [(10**6, None)], f"doc_id long, {column} int")


def test_toxic_words_are_found_where_they_stand(spark):
    contents = texts(400, 80, seed=9)
    toxic = set(range(0, 400, 5))
    for i in toxic:  # made-up insults
        words = contents[i].split(" ")
        words[3], words[9] = ("Grobnak", "zumpfer") if i % 2 else ("zumpfel,", "grobnak")
        contents[i] = " ".join(words)
    contents += ODD
    docs = documents(spark, contents)
    field = toxicity.fit(docs, labelled(spark, contents, "toxic", toxic).where("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in toxicity.score_documents(docs, field).collect()}
    wrong = [i for i in range(400) if (got[i].score >= 0.5) != (i in toxic)]
    assert len(wrong) <= 4
    assert all(got[i].score < 0.5 for i in range(400, len(contents)))
    found = {contents[i].encode()[s.start : s.end].decode().lower() for i in toxic for s in got[i].spans}
    assert {"grobnak", "zumpfer", "zumpfel"} <= found
    none = toxicity.fit(docs, labelled(spark, contents, "toxic", toxic).limit(0))
    assert toxicity.score_documents(docs, none).where("score IS NULL OR score >= 0.5").count() == 0 and toxicity.score_documents(docs.limit(0), field).count() == 0


def test_marginals_equal_those_of_all_taggings():
    from itertools import product

    rng = np.random.default_rng(3)
    odds, moves, opens = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 5])
    forward, backward = toxicity.chain(odds, opens, moves)
    got = 1 / (1 + np.exp(-(forward + backward)))
    for a, b in ((0, 4), (4, 5), (5, 9)):
        ways = list(product((0, 1), repeat=b - a))
        weight = np.array([np.exp(sum(odds[a + i] for i, y in enumerate(w) if y) + sum(moves[x, y] for x, y in zip(w, w[1:]))) for w in ways])
        want = weight @ np.array(ways) / weight.sum()
        assert got[a:b] == pytest.approx(want)


def test_words_keep_their_places():
    contents = ["Aé b. c", None, "", "it's\nüx"]
    found = toxicity.words_of(pa.array(contents))
    assert [found.words[i] for i in found.which] == ["aé", "b", "c", "it's", "üx"]
    assert found.opens.tolist() == [0, 2, 3, 4] and found.text.tolist() == [0, 0, 0, 3, 3]
    assert [contents[t].encode()[a:b].decode() for t, a, b in zip(found.text, found.starts, found.ends)] == ["Aé", "b", "c", "it's", "üx"]


def test_quality_follows_the_labels(spark):
    contents = texts(300, 80, seed=11)
    poor = set(range(0, 300, 4))
    for i in poor:
        contents[i] = contents[i].upper().replace(" ", "!! ") if i % 8 else " | ".join(contents[i].split(" "))
    contents += ODD
    measured = quality.measured(documents(spark, contents))
    good = set(range(300)) - poor
    model = quality.fit(measured, labelled(spark, contents[:300], "quality", good).where("doc_id % 3 > 0 OR doc_id > 1000"))
    got = {r.doc_id: r.score for r in quality.score_documents(measured, model).collect()}
    assert len(got) == len(contents) and all(0 <= x <= 1 for x in got.values())
    assert np.mean([(got[i] >= 0.5) == (i in good) for i in range(300)]) > 0.97
    none = quality.fit(measured, labelled(spark, [], "quality", good))
    assert {r.score for r in quality.score_documents(measured, none).collect()} == {0.5}


def test_calibration_never_falls():
    assert quality.rising(np.array([0.0, 1, 0, 0.5, 1]), np.ones(5)).tolist() == pytest.approx([0, 0.5, 0.5, 0.5, 1])
    assert quality.rising(np.array([3.0, 1.0]), np.array([1.0, 3.0])).tolist() == pytest.approx([1.5, 1.5])
