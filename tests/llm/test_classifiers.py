"""The registered classifiers: held-out labels stay unseen, and the fits equal plain ones."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from tests.llm.rows import documents, texts
from tollway.llm import quality, queries, toxicity


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("query,label,least", [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)])
def test_held_out_labels_change_no_score(spark, scratch, query, label, least):
    docs, labels = (spark.read.parquet(f"{data('sf0.01')}/{x}.parquet") for x in ("documents", "labels"))
    for name, hidden in (("as-given", F.col(label)), ("turned", F.when(queries.held_out(F.col("doc_id")), 1 - F.col(label)).otherwise(F.col(label)))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.withColumn(label, hidden).coalesce(1).write.parquet(f"{scratch}/{name}/labels.parquet")
    first, second = (query(spark, f"{scratch}/{x}").toPandas().sort_values("doc_id") for x in ("as-given", "turned"))
    np.testing.assert_allclose(first.score, second.score, atol=1e-9)
    assert first.doc_id.is_unique and len(first) == docs.count()
    assert first.held_out.tolist() == [*map(held_out, first.doc_id)]
    assert first.score.between(0, 1).all() and (first.predicted == (first.score >= least)).all()
    known = first.merge(labels.toPandas(), on="doc_id")
    known = known[known.held_out & known[label].notna()]
    assert (known.predicted == known[label]).mean() > 0.9


def test_labels_that_no_word_explains_give_the_share(spark):
    docs = documents(spark, [f"{x} plain" for x in texts(40)])
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 3).cast("int").alias("toxic"))
    field = toxicity.fit(docs, labels)
    scores = {round(r.score, 3) for r in toxicity.score_documents(docs, field).collect()}
    assert scores == {0.1}


def test_quality_fit_equals_a_direct_solution(spark):
    contents = texts(300, 30)
    docs = documents(spark, [x.upper() if i % 3 == 0 else x for i, x in enumerate(contents)]).repartition(4)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    measured = quality.measured(docs)
    model = quality.fit(measured, labels)
    rows = measured.join(labels, "doc_id").toPandas()
    measures, good = np.stack(rows.measures), rows.quality.to_numpy(float)
    np.testing.assert_allclose(model.centre, measures.mean(axis=0), atol=1e-9)
    features = model.features(measures)
    size = features.shape[1]
    # Ridge regression as a least-squares problem with extra rows.
    extra = np.sqrt(quality.RIDGE * len(rows) / size) * np.eye(size)
    direct = np.linalg.lstsq(np.vstack([features, extra]), np.append(good, np.zeros(size)), rcond=None)[0]
    np.testing.assert_allclose(features @ model.weights, features @ direct, atol=1e-6)
    assert ((model.chance(measures) > 0.5) == (good == 1)).all()
