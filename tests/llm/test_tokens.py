import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.rows import ODD, documents, texts
from tollway.llm import packing, queries, token_counts, token_files
from tollway.llm.encoding import Encoder


@pytest.fixture(scope="module")
def byte_level():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        return source.read()


def ids_of(tokenizer, contents):
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    return [x.ids for x in plain.encode_batch([x or "" for x in contents], add_special_tokens=False)]


def scrambled(count, seed=1):
    """Made-up texts of spaces of all kinds, letters and signs in any order."""
    rng, parts = random.Random(seed), ["a", "b", " ", " ", "  ", "\n", "\t", "\xa0", "　", "é", "中", "😀", "'s", "12", ".", "\x85", "\x1c", "in", "th", "▁"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def test_words_encoded_once_give_the_tokenizers_ids(byte_level):
    contents = scrambled(3000) + ODD + texts(50) + ["<|endoftext|> x <|endoftext|>"]
    want = ids_of(byte_level, contents)
    for end in (None, 2):
        encoder = Encoder(byte_level, end)
        tail = [] if end is None else [end]
        for some in (slice(0, 1500), slice(1500, None), slice(0, 100)):
            ids, counts = encoder(pa.array(contents[some]))
            assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [x + tail for x in want[some]]


def test_other_tokenizers_get_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        tokenizer = source.read()
    contents = texts(20) + ODD[:7]
    ids, counts = Encoder(tokenizer)(pa.array(contents))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == ids_of(tokenizer, contents)


def test_token_files_hold_every_document(spark, scratch, byte_level):
    contents = texts(40, 200) + ODD
    docs = documents(spark, contents, first=-3).repartition(5)
    files = token_files.write_tokens(docs, f"file://{scratch}/tokens", byte_level, end=2, length=64)
    got = token_files.read_documents(files).orderBy("start").collect()
    want = [x + [2] for x in ids_of(byte_level, contents)]
    assert [r.doc_id for r in got] == list(range(-3, len(contents) - 3))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    assert [r.start for r in got] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert [r.n_tokens for r in got] == list(map(len, want))
    path = files.orderBy("part").first().path
    tokens, mask = token_files.read_sequences(path, 2, 3)
    flat = [i for x in want for i in x]
    assert mask.all() and tokens.ravel().tolist() == flat[128:320]


def test_token_files_of_no_documents(spark, scratch, byte_level):
    files = token_files.write_tokens(documents(spark, []), f"{scratch}/tokens", byte_level, end=2)
    assert token_files.read_documents(files).count() == 0


def test_small_batches_of_sequences(spark, scratch, byte_level, monkeypatch):
    monkeypatch.setattr(token_files, "BUFFERED", 100)
    writer = token_files.SequenceFile(f"{scratch}/tokens", 16, 50_000)
    counts = [5, 1, 700, 33, 2]
    ids = np.arange(sum(counts))
    for some in np.split(ids, [3, 400]):
        writer.add(some)
    path = writer.close(pa.table({"id": [1, 2, 3, 4, 5], "tokens": counts}))
    found = [np.frombuffer(x, "<u4").tolist() for batch in token_files._documents(path, 10) for x in batch["ids"].to_pylist()]
    assert found == [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    tokens, mask = token_files.read_sequences(path, 40, 100)
    assert tokens.shape == (7, 16) and mask.sum() == 741 - 40 * 16


def test_packing_loses_nothing_and_pads_little(spark, byte_level):
    contents = texts(300, 400) + ODD
    got = packing.pack(documents(spark, contents).coalesce(1), byte_level, end=0, capacity=256).toPandas()
    want = [x + [0] for x in ids_of(byte_level, contents)]
    for doc_id, rows in got.sort_values("start").groupby("doc_id"):
        assert rows.start.tolist() == [0, *rows.length.cumsum()[:-1]]
        assert np.frombuffer(b"".join(rows.ids), "<u4").tolist() == want[doc_id]
        assert set(rows.doc_tokens) == {len(want[doc_id])}
    assert got.doc_id.nunique() == len(contents)
    used = []
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]]
        used.append(rows.length.sum())
    assert max(used) <= 256 and sum(used) > 0.98 * 256 * len(used)
    assert packing.pack(documents(spark, []), byte_level).count() == 0


def test_differencing_levels_the_windows():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(packing.share_out(sizes, 2), sizes)) == [14, 16]
    rng = np.random.default_rng(0)
    for count in (1, 5, 200):
        sizes = rng.integers(1, 100, count)
        windows = packing.windows_of(sizes, 100)
        assert len(windows) == -(-sizes.sum() // 100)
        assert max(sum(x[2] for x in w) for w in windows) <= 100
        parts = sorted(x for w in windows for x in w)
        for item, size in enumerate(sizes):
            own = [x[1:] for x in parts if x[0] == item]
            assert own[0][0] == 0 and sum(x[1] for x in own) == size
            assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))


def vocabularies():
    pieces = token_counts.vocabulary_of(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(4)
    ties = [("<unk>", 0.0)] + [(x, -float(rng.randint(1, 4))) for x in ["▁", "a", "b", "ab", "ba", "aa", "▁a", "th", "the", "e", "h", "bab", "t", "in", "g"]]
    return {"bytes": pieces, "no bytes": [x for x in pieces if not x[0].startswith("<0x")], "ties": ties}


@pytest.mark.parametrize("kind", ["bytes", "no bytes", "ties"])
def test_counts_are_those_of_the_unigram_tokenizer(kind):
    vocabulary = vocabularies()[kind]
    counter = token_counts.Counter(vocabulary)
    plain = Tokenizer(models.Unigram(vocabulary, 0, counter.by_byte))
    plain.pre_tokenizer = pre_tokenizers.Metaspace()
    contents = scrambled(2000, 2) + texts(50) + [x for x in ODD if x is not None]
    want = [len(x.ids) for x in plain.encode_batch(contents, add_special_tokens=False)]
    assert counter.of_texts(pa.array(contents)).tolist() == want


def test_token_counts_of_odd_rows(spark):
    docs = documents(spark, [None, "", "a b"])
    got = token_counts.token_counts(docs.union(docs), vocabularies()["ties"]).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens) for r in got] == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 3), (2, 3)]
    assert token_counts.token_counts(docs.limit(0), vocabularies()["ties"]).count() == 0


@pytest.mark.parametrize("extra", [False, True])
def test_bpe_counts_are_those_of_sentencepiece(extra):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as source:
        spec = model_format.ModelProto.FromString(source.read())
    spec.normalizer_spec.remove_extra_whitespaces = extra
    counter = token_counts.BpeCounter(spec.SerializeToString())
    assert counter.by_word != extra
    plain = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    contents = scrambled(3000, 3) + texts(50) + [x or "" for x in ODD] + ["the government", "<s> a </s><unk>", "a ", " a", "a\0b"]
    for some in (contents[:1000], contents[1000:], contents[:10], []):
        assert counter.of_texts(pa.array(some, pa.string())).tolist() == [len(x) for x in plain.encode(some)]


def test_documents_have_the_tokens_of_the_model_file(spark, scratch):
    contents = ["government", "The government's  own\n\nwords", None, "", *texts(20)]
    documents(spark, contents).write.parquet(f"{scratch}/documents.parquet")
    plain = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r.n_tokens for r in queries.document_token_counts(spark, scratch).collect()}
    assert got == {i: len(plain.encode(x or "")) for i, x in enumerate(contents)} and got[0] == 1


def test_checksums_read_the_ids_as_stored(spark, byte_level):
    row = packing.pack(documents(spark, ["some words"]), byte_level).select("ids", F.crc32("ids").alias("sum")).first()
    assert row["sum"] == zlib.crc32(np.array(ids_of(byte_level, ["some words"])[0] + [0], "<u4").tobytes())
