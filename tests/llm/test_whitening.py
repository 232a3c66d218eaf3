import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from tollway.llm import queries, whitening


def plain(vectors):
    """Everything from numpy's own eigenvalues of the distinct vectors' covariance."""
    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True).reshape(x.shape[1], -1))
    deviation = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    return x - distinct.mean(axis=0), values[::-1], components[:, ::-1], deviation, len(distinct)


@pytest.mark.parametrize("count,width", [(300, 5), (40, 20), (8, 20)])
def test_whitening_equals_plain_eigenvectors(spark, count, width):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(count, width)) * np.geomspace(3, 0.05, width)).tolist()
    rows = [(i, v, "own") for i, v in enumerate(vectors + vectors[:4])]
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [1.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, "own") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, x string")
    whole = whitening.whole_vectors(table)
    found = whitening.fit(whole, most=16)
    centred, values, components, deviation, distinct = plain(vectors + vectors[:4])
    rank = len(found.values)
    assert found.count == distinct and rank == min(width, distinct - 1)
    np.testing.assert_allclose(found.values, values[:rank], rtol=1e-9)
    assert found.error < 1e-9 and found.trace == pytest.approx(values.sum())
    got = sorted(whitening.whiten(whole, found, most=16).collect())
    assert [r.vec_id for r in got] == list(range(count + 4)) and [r.deviation for r in got] == deviation.tolist()
    wanted = centred @ components[:, : min(16, rank)] / np.sqrt(values[: min(16, rank)])
    white = np.array([r.whitened for r in got])
    np.testing.assert_allclose(white, wanted * np.sign((white * wanted).sum(axis=0)), atol=1e-6)


def test_eigenvalues_of_very_different_size_keep_their_digits():
    rng = np.random.default_rng(3)
    turned, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    exact = np.geomspace(1e6, 1e-3, 12)
    values, components = whitening.eigen(turned * exact @ turned.T)
    np.testing.assert_allclose(values, exact, rtol=1e-6)
    np.testing.assert_allclose(components.T @ components, np.eye(12), atol=1e-12)
    assert whitening.eigen(np.zeros((3, 3)))[0].size == 0


def test_huge_entries_and_equal_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.5]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    whole = whitening.whole_vectors(table)
    got = whitening.whiten(whole, whitening.fit(whole)).collect()
    assert {r.deviation for r in got if r.vec_id < 3} == {None} and all(np.isfinite(r.whitened).all() for r in got)
    same = whitening.whole_vectors(table.where("vec_id = 3"))
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[]]
    none = whitening.whole_vectors(table.limit(0))
    assert whitening.fit(none) is None and whitening.whiten(none, None).count() == 0


def test_query_returns_a_row_per_vector_and_component(spark):
    rows = queries.whitened_embeddings(spark, data("odd"))
    table = spark.read.parquet(data("odd") + "/embeddings.parquet").where(F.col("embedding").isNotNull())
    assert rows.count() == 16 * table.count()
    one = rows.agg(F.max("identity_error"), F.countDistinct("identity_error"), F.min("component"), F.max("component")).first()
    assert one[0] < 1e-4 and tuple(one[1:]) == (1, 1, 16)
