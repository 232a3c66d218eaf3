"""Ready-to-run corpus jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.llm import (
    divergence, edits, exact, imatch, mixing, packing, quality, rules, simhash, token_counts, token_files, toxicity, url_filter, whitening,
)
from tollway.session import run_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """Contents of a tokenizer's JSON file."""
    with open(tokenizer_file(name), encoding="utf-8") as source:
        return source.read()


#: Weights of the sources in order, over and over, and the mix's share of the corpus.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5

#: Hosts and path prefixes with their verdicts.
URL_LIST = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _fitting_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))


def toxicity_field(spark: SparkSession, sf_dir: str) -> toxicity.Field:
    """A toxicity field fitted to the labelled documents that are not held out."""
    return toxicity.fit(_table(spark, sf_dir, "documents"), _fitting_labels(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, and where."""
    found = toxicity.score_documents(_table(spark, sf_dir, "documents"), toxicity_field(spark, sf_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "spans")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    measured = quality.measured(_table(spark, sf_dir, "documents"))
    found = quality.score_documents(measured, quality.fit(measured, _fitting_labels(spark, sf_dir)))
    predicted = (F.col("score") >= 0.3).cast("int")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(_table(spark, sf_dir, "documents"), shingle=4, max_bits=4)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the documents with identical text stays: the one with the largest id."""
    return exact.exact_groups(_table(spark, sf_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = mixing.draw(_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, shards)
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, take: total + take.words)
    return drawn.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by the list of hosts and path prefixes; pages not listed are allowed."""
    listed = spark.createDataFrame(URL_LIST, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, sf_dir, "pages"), listed, unlisted="allow")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    docs = _table(spark, sf_dir, "documents")
    return rules.judge(docs, rules.ordered(docs))


def token_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as equal-length sequences; what the files hold of each document."""
    folder = run_folder(spark, "token-files")
    files = token_files.write_tokens(_table(spark, sf_dir, "documents"), folder, tokenizer_json(), end=2, length=2048)
    return token_files.read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies after packing into sequences of 1024 tokens."""
    pieces = packing.pack(_table(spark, sf_dir, "documents"), tokenizer_json(), end=0, capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens every document has under a BPE model of 32,000 pieces."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as source:
        return token_counts.bpe_token_counts(_table(spark, sf_dir, "documents"), source.read())


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence.source_divergence(_table(spark, sf_dir, "documents"), least=30, top=50)


def fingerprint_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, and how much of it is left when a quarter of the text changes."""
    docs = _table(spark, sf_dir, "documents")
    return edits.edit_survival(docs, imatch.lexicon(docs), int(spark.conf.get("spark.sql.shuffle.partitions")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, a row each."""
    vectors = whitening.whole_vectors(_table(spark, sf_dir, "embeddings"))
    found = whitening.fit(vectors, most=16)
    each = whitening.whiten(vectors, found, most=16).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = (found.values[:16] / found.trace).tolist() if found and len(found.values) else [0.0]
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count if found else 0).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares))[F.col("place")].alias("explained"), F.lit(found.error if found else 0.0).alias("identity_error"),
    )
