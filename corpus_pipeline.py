"""Prepare a corpus for training: drop toxic texts and copies, mix the sources, pack.

Each stage takes the documents that the stage before it has written, and works on all of
them.  All but the last return documents with the columns they came with; the last one
returns the packed sequences' pieces.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

reads the tables `documents` and `labels` in FOLDER and writes the pieces to OUTPUT.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.llm import exact, mixing, packing, queries, simhash, toxicity
from tollway.session import run_folder, tolling_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a tagger fitted to the labelled ones.

    Null and empty texts are judged like texts without toxic words; each of repeated rows is judged.
    """
    field = queries.toxicity_field(spark, sf_dir)
    return docs.where(toxicity.toxicity(F.col("text"), field)["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id.

    A null text equals an empty one, and a repeated row stays once.  A row without id
    stays only if no row with an id has its text.
    """
    return exact.without_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Texts without words are near-duplicates of each other.  Rows without id stay.
    """
    return simhash.one_of_each_group(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares: some documents twice, some cut, some left out.

    Documents with a null source are a source of their own.  Null and empty texts are
    drawn like others, and repeated rows together.
    """
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = mixing.mix(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, shards)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids in sequences of 1024.

    A null or empty text gives one piece that holds only the end id.
    """
    return packing.pack(docs, queries.tokenizer_json(), end=0, capacity=1024)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table in `sf_dir`; each one's result is kept in a new shared folder.

    Further columns of the table are carried along until packing, whatever their names.
    An empty table gives no pieces.
    """
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(tolling_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
