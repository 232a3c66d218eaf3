"""Token ids in Arrow files of equal-length sequences.

Each file holds record batches with two columns of fixed-size lists: `tokens` and
`mask` (false where the last sequence of a file is padded).  Memory-mapped, any
sequence of a file can be read without parsing or copying what lies before it.  Beside
each data file lies a small Arrow file with the documents it holds, in order.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollway.llm.encoding import shared_encoder
from tollway.llm.frames import pieces, saved

#: Token ids written or read at a time.
BUFFERED = 1 << 20


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end: int, length: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all texts, each followed by `end`, in ascending order of `key`.

    `folder` must be new and in storage that all executors share; `tokenizer` is the
    contents of a tokenizer's JSON file.  Returns one row per file: `part`, `path`,
    `documents` and `tokens`.  Null texts are empty, rows without identifier come first
    and repeated rows are all written; other columns are ignored.  A file appears under its final name only when
    it is complete, so a task that runs again does no harm.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, files, names, counts = None, None, [], []
        for batch in batches:
            for piece in pieces(batch):
                encoder = encoder or shared_encoder(tokenizer, end)
                files = files or SequenceFile(folder, length, encoder.tokenizer.get_vocab_size())
                ids, per_text = encoder(piece["text"])
                files.add(ids)
                names.append(piece["id"])
                counts.append(per_text)
        if files:
            documents = pa.table({"id": pa.chunked_array(names), "tokens": np.concatenate(counts)})
            yield pa.RecordBatch.from_pydict({"path": [files.close(documents)], "documents": [len(documents)], "tokens": [files.total]})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    written = ordered.mapInArrow(write, "path string, documents long, tokens long")
    return saved(written.select(F.spark_partition_id().alias("part"), "*"))


def read_documents(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in written files: `key`, `start`, `n_tokens` and `ids`.

    `start` counts the ids of all documents before; `ids` holds the document's ids as
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))  # a row per file

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                yield from _documents(path, start)

    each_file = starts.repartition(max(1, files.count()), "path")
    return each_file.mapInArrow(read, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", key)


def read_sequences(path: str, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and mask of `count` sequences of a file from number `first` on, a row each."""
    with _open(path) as source:
        reader = pa.ipc.open_file(source)
        size = reader.get_batch(0).num_rows
        tokens, mask = [], []
        while count > 0 and first // size < reader.num_record_batches:
            batch = reader.get_batch(first // size).slice(first % size, count)
            if not batch.num_rows:
                break
            width = batch.schema.field("tokens").type.list_size
            tokens.append(batch["tokens"].flatten().to_numpy().reshape(-1, width))
            mask.append(batch["mask"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
            first, count = first + batch.num_rows, count - batch.num_rows
    return (tokens[0], mask[0]) if len(tokens) == 1 else (np.concatenate(tokens), np.concatenate(mask))


class SequenceFile:
    """Writes a stream of ids as one file, under a temporary name until it is complete."""

    def __init__(self, folder: str, length: int, vocabulary: int) -> None:
        self.store, root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(root, recursive=True)
        self.folder, self.name = folder, uuid.uuid4().hex
        self.root, self.length, self.total = root, length, 0
        self.kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32
        self.rows = max(1, BUFFERED // length)
        self.schema = pa.schema({"tokens": pa.list_(pa.from_numpy_dtype(self.kind), length), "mask": pa.list_(pa.bool_(), length)})
        self.sink = self.store.open_output_stream(self._temporary("tokens"))
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.held = np.empty(0, self.kind)

    def _temporary(self, kind: str) -> str:
        return posixpath.join(self.root, f"_{self.name}.{kind}")

    def add(self, ids: np.ndarray) -> None:
        self.total += len(ids)
        self.held = np.concatenate([self.held, ids.astype(self.kind)])
        whole = self.rows * self.length
        while len(self.held) >= whole:
            self._write(self.held[:whole], whole)
            self.held = self.held[whole:]

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < used), self.length),
        ]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self, documents: pa.Table) -> str:
        """Finish both files and return the data file's path."""
        if used := len(self.held):
            self._write(np.pad(self.held, (0, -used % self.length)), used)
        self.writer.close()
        self.sink.close()
        with self.store.open_output_stream(self._temporary("documents")) as sink, pa.ipc.new_file(sink, documents.schema) as writer:
            writer.write_table(documents)
        for kind in ("documents", "tokens"):
            self.store.move(self._temporary(kind), posixpath.join(self.root, f"{self.name}.{kind}.arrow"))
        return posixpath.join(self.folder, f"{self.name}.tokens.arrow")


def _open(path: str) -> pa.NativeFile:
    store, place = fs.FileSystem.from_uri(path)
    return pa.memory_map(place) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(place)


def _documents(path: str, start: int) -> Iterator[pa.RecordBatch]:
    """A file's documents in order, in batches of about BUFFERED ids."""
    with _open(path.removesuffix("tokens.arrow") + "documents.arrow") as source:
        documents = pa.ipc.open_file(source).read_all().combine_chunks()
    names, counts = documents["id"], documents["tokens"].to_numpy()
    ends = np.cumsum(counts)
    with _open(path) as source:
        reader = pa.ipc.open_file(source)
        held, batch, done = np.empty(0, np.uint32), 0, 0
        while done < len(counts):
            before = int(ends[done - 1]) if done else 0
            while len(held) < min(BUFFERED, ends[-1] - before) or len(held) < counts[done]:
                found = reader.get_batch(batch)
                ids, mask = found["tokens"].flatten(), found["mask"].flatten()
                held = np.concatenate([held, ids.filter(mask).to_numpy().astype("<u4")])
                batch += 1
            upto = int(np.searchsorted(ends, before + len(held), side="right"))
            cuts = (np.append(before, ends[done:upto]) - before) * 4
            ids = pa.Array.from_buffers(pa.binary(), upto - done, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(held)])
            yield pa.RecordBatch.from_arrays(
                [names.slice(done, upto - done).combine_chunks(), pa.array(start + ends[done:upto] - counts[done:upto]), pa.array(counts[done:upto]), ids],
                ["id", "start", "n_tokens", "ids"],
            )
            held, done = held[int(ends[upto - 1]) - before :], upto
