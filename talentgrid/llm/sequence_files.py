"""Token sequences of equal length in Arrow stream files.

The documents' ids stand in a row, in the order of ``doc_id``, and are cut into
sequences of a fixed length.  A file holds record batches of equally many
sequences: ``input_ids`` and ``mask``, both fixed-size lists, so a memory-mapped
file gives any sequence without copying it.  The last sequence of a file is padded,
and masked there.  A second file beside it says where each document lies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.llm.encoding import encoded_groups, encoder
from talentgrid.sources.stage import staged

SEQUENCE = 2048
BATCH = 256
#: Names of file systems that differ between Spark and Arrow.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss"}
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def file_schema(length: int, vocabulary: int = 1 << 32) -> pa.Schema:
    """Ids take 16 bits if the vocabulary allows it, and the mask one bit each."""
    ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("input_ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


def _filesystem(path: str):
    """The file system and the name there of a path as Spark writes it."""
    from pyarrow import fs

    if ":" not in path:
        return fs.LocalFileSystem(), path
    scheme, rest = path.split(":", 1)
    if scheme == "dbfs":
        return fs.LocalFileSystem(), f"/dbfs/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")


class SequenceWriter:
    """Writes ids to a stream file, ``BATCH`` sequences at a time."""

    def __init__(self, sink, length: int, vocabulary: int = 1 << 32):
        self.length, self.schema = length, file_schema(length, vocabulary)
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BATCH * self.length:
            ids = np.concatenate(self.waiting)
            full = len(ids) // (BATCH * self.length) * BATCH * self.length
            for part in np.split(ids[:full], full // (BATCH * self.length)):
                self._write(part)
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        kind = self.schema.field("input_ids").type.value_type
        columns = [pa.array(np.pad(ids, (0, padding)).astype(kind.to_pandas_dtype())), pa.array(np.arange(len(ids) + padding) < len(ids))]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        self.writer.close()


class SequenceFile:
    """Random access to a stream file: ``file[i]`` is the i-th sequence and its mask, both views of the file."""

    def __init__(self, path: str):
        filesystem, name = _filesystem(path)
        source = pa.memory_map(name) if filesystem.type_name == "local" else filesystem.open_input_file(name)
        self.batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch, row = self.batches[i // BATCH], i % BATCH
        ids, mask = batch["input_ids"], batch["mask"]
        size = ids.type.list_size
        return ids.values.to_numpy()[row * size : (row + 1) * size], mask.values.slice(row * size, size)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end`` of the file, padding not counted."""
        if start >= end:
            return np.zeros(0, np.uint32)
        size = self.batches[0]["input_ids"].type.list_size
        parts, each = [], BATCH * size
        for b in range(start // each, (end - 1) // each + 1):
            parts.append(self.batches[b]["input_ids"].values.to_numpy()[max(0, start - b * each) : end - b * each])
        return np.concatenate(parts)


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = SEQUENCE, by_word: bool = False) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``) below ``folder``; returns the files.

    Each row of the result is a file: ``part`` (its place), ``path``, ``index_path``,
    ``n_docs``, ``n_tokens`` and ``start``, the ids in all files before it.  A file
    that a lost or repeated task leaves behind is not listed.  Null texts are empty
    and hold the end id alone; rows with a null ``doc_id`` come first; repeated rows
    are written as often as they occur.  An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
        filesystem, name = _filesystem(path)
        writer, start, n_docs = None, 0, 0
        for batch in batches:
            if writer is None:
                filesystem.create_dir(name.rpartition("/")[0], recursive=True)
                sink, index_sink = filesystem.open_output_stream(f"{name}.arrow"), filesystem.open_output_stream(f"{name}.index.arrow")
                writer, index = SequenceWriter(sink, length, max(end_id + 1, encoder(tokenizer, by_word).vocabulary)), pa.ipc.new_stream(index_sink, INDEX)
            done = 0
            for ids, counts in encoded_groups(batch["text"], tokenizer, by_word, end_id):
                writer.add(ids)
                starts = start + np.cumsum(counts) - counts
                index.write_batch(pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(counts)).cast(pa.int64()), pa.array(starts), pa.array(counts)], schema=INDEX))
                start, done = start + int(counts.sum()), done + len(counts)
            n_docs += done
        if writer is not None:
            for open_file in (writer, sink, index, index_sink):
                open_file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{path}.arrow"], "index_path": [f"{path}.index.arrow"], "n_docs": [n_docs], "n_tokens": [start]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = staged(ordered.mapInArrow(write, "part long, path string, index_path string, n_docs long, n_tokens long"), "sequence_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the ``files`` that ``write_sequences`` returned: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds the ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = SequenceFile(row["path"])
                filesystem, name = _filesystem(row["index_path"])
                for index in pa.ipc.open_stream(filesystem.open_input_file(name)):
                    if not len(index):
                        continue
                    starts, counts = index["start"].to_numpy(), index["n_tokens"].to_numpy()
                    data = file.ids(int(starts[0]), int(starts[-1] + counts[-1])).astype("<u4")
                    offsets = pa.py_buffer(np.r_[0, np.cumsum(counts * 4)].astype(np.int32))
                    ids = pa.Array.from_buffers(pa.binary(), len(index), [None, offsets, pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays([index["doc_id"], pa.array(starts + row["start"]), index["n_tokens"], ids], ["doc_id", "start", "n_tokens", "ids"])

    # One file is one task's work.
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
