"""Operators on the words of all documents: source divergence and fingerprints."""

import hashlib
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data
from tests.llm.rows import ODD, documents, texts
from tollway.llm import divergence, edits, imatch, queries
from tollway.llm.terms import terms_of

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def test_terms_are_runs_of_letters():
    contents = [*ODD, "Élan ÉLAN x2y", "", "a", *texts(20)]
    for start in (0, 3):  # a slice keeps its place in the buffer
        words, term, text = terms_of(pa.array(contents).slice(start))
        found = [[] for _ in contents[start:]]
        for t, i in zip(term, text):
            found[i].append(words[t].as_py().decode())
        assert found == [plain_terms(x) for x in contents[start:]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_divergence_equals_sql(spark, folder):
    got = queries.source_divergence(spark, data(folder)).collect()
    with duckdb.connect() as base:
        base.execute(f"CREATE VIEW documents AS FROM '{data(folder)}/documents.parquet'")
        assert sorted(map(tuple, got)) == sorted(base.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("bits", [64, 6, 0])
def test_words_that_share_a_digest_are_told_apart(spark, bits):
    rows = [("en", f"s{i % 4}", f"{text} Tie tie tied") for i, text in enumerate(texts(400, 12))]
    rows += [(None, None, None), ("en", "quiet", "..."), ("xx", "a", "lone"), ("xx", "b", ""), rows[0]]
    docs = spark.createDataFrame([(*x, 1, "own") for x in rows], "lang string, source string, text string, digest int, term string")
    with duckdb.connect() as base:
        base.register("documents", docs.toArrow())
        want = base.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert len({x[3] for x in want if x[2] == "term"}) > 5
    assert sorted(map(tuple, divergence.source_divergence(docs, bits=bits).collect())) == sorted(want)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_lexicon_holds_words_of_middling_frequency(spark):
    docs = documents(spark, ["common rare%s mid%s" % (chr(97 + i), chr(97 + i % 3)) for i in range(20)] + [None])
    words = {digest_of(x) for x in ("mida", "midb", "midc")}
    assert set(imatch.lexicon(docs, (0.1, 0.5)).tolist()) == words


def digest_of(word):
    return int(imatch.digests(pa.array([word.encode()]))[0])


def test_fingerprints_show_how_much_two_texts_share(spark):
    contents = texts(60, 80) + ODD
    docs = documents(spark, contents + contents[:3])
    words = imatch.lexicon(docs)
    printer = imatch.Fingerprinter(words)
    prints = printer(pa.array(contents))
    # The same, text by text and in another order.
    alone = np.concatenate([printer(pa.array([x], pa.string())) for x in reversed(contents)])[::-1]
    assert (prints == alone).all()
    assert (imatch.likeness(prints, prints) == 1).all()
    assert imatch.likeness(prints[:59], prints[1:60]).mean() < 0.3
    moved = [" ".join(reversed(x.split())) for x in contents[:60]]  # the order of words does not count
    assert (printer(pa.array(moved)) == prints[:60]).all()
    got = sorted((r.doc_id, r.fingerprint) for r in imatch.fingerprints(docs, words).collect())
    assert got == [(i, imatch.as_text(prints[[i % len(contents)]])[0].as_py()) for i in range(len(contents) + 3)]


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_every_document_meets_the_next_one(spark, parts):
    contents = texts(80, 50) + ODD
    docs = documents(spark, contents).repartition(5)
    words = imatch.lexicon(docs)
    got = sorted(edits.edit_survival(docs, words, parts).collect())
    plain = [x or "" for x in contents]
    printer = imatch.Fingerprinter(words)
    prints = printer(pa.array(plain))
    for i, (row, text) in enumerate(zip(got, plain, strict=True)):
        count, after = len(text) // 4, (i + 1) % len(plain)
        changed = text[: len(text) - count] + plain[after][:count]
        assert (row.doc_id, row.n_chars, row.edited_sha256) == (i, len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert row.fingerprint == imatch.as_text(prints[[i]])[0].as_py()
        assert row.near_next == (prints[i] == prints[after]).mean()
        assert row.near_edited == (prints[i] == printer(pa.array([changed]))[0]).mean()
    assert np.mean([r.near_edited for r in got[:80]]) > 0.4


def test_documents_in_order_may_repeat_or_lack_their_identifier(spark):
    rows = [(None, "first"), (5, "b b"), (5, "b b"), (7, None), (None, "first")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = edits.edit_survival(docs, imatch.lexicon(docs), 3).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 5), (0, 5), (5, 3), (5, 3), (7, 0)]
    assert edits.edit_survival(docs.limit(0), imatch.lexicon(docs.limit(0)), 3).count() == 0
