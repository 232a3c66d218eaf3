import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, texts


def test_stages_work_on_what_the_one_before_kept(spark, scratch):
    contents = texts(120, 80, seed=2)
    toxic = set(range(0, 60, 3))
    for i in toxic:  # made-up insults
        contents[i] = contents[i].replace(" ", " grobnak ", 4)
    contents += contents[100:110] + ODD
    documents(spark, contents).drop("score", "ids").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, scratch)
        if name != "packing":
            assert found.columns == docs.columns
        found.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not left["toxicity"] & toxic and len(left["toxicity"]) >= len(contents) - len(toxic) - 3
    assert not left["exact_dedup"] & set(range(100, 110)) and set(range(120, 130)) <= left["exact_dedup"]
    assert left["near_dedup"] <= left["exact_dedup"] and set(range(61, 100)) <= left["near_dedup"]
    assert left["packing"] == left["source_mix"] <= left["near_dedup"]
    whole = corpus_pipeline.run(spark, scratch)
    assert whole.agg(F.sum("length")).first()[0] == docs.agg(F.sum("length")).first()[0]


@pytest.mark.parametrize("contents", [[], [*texts(12), *ODD, None, "one"]])
def test_odd_rows_and_columns_pass_all_stages(spark, scratch, contents):
    names = "kept copies digest text_sha256 fingerprint component_id size target takes source_size plan_block row take shard id toxic".split()
    docs = documents(spark, contents).withColumns({x: F.lit("own") for x in names})
    docs = docs.union(docs.where("doc_id < 3"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns
        found.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.where("kept <> 'own' OR row <> 'own' OR score <> 0.5").count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, scratch)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.collect()}
    assert docs.isEmpty() == (not contents)
