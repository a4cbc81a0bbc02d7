"""Token ids as Arrow files of equal-length sequences with masks.

Each file is in Arrow's random-access file format and holds record batches of
two fixed-size-list columns: ``ids`` (one sequence of token ids) and ``mask``
(which of them are real; only a file's last sequence is filled up). Neither is
compressed, so a reader that maps the file into memory gets any sequence
without copying. Beside it lies a small Arrow file that says where each
document begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.files import locate, one_task_each
from snapfeed.llm.tokens import library_encoder, tokenizer_json

BATCH = 256  # sequences in a record batch


@dataclass(frozen=True)
class TokenFile:
    """One written file, and the number of ids in all files before it."""

    path: str
    first: int
    tokens: int


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        self.length, self.dtype, self.tokens = length, dtype, 0
        files, at = locate(path)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.out = files.open_output_stream(at)
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.tokens += len(ids)
        if self.held >= BATCH * self.length:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % (BATCH * self.length)
            for i in range(0, whole, BATCH * self.length):
                self._write(ids[i:i + BATCH * self.length], BATCH * self.length)
            self.waiting, self.held = [ids[whole:].copy()], len(ids) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)],
            schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()
        self.out.close()


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = 2, length: int = 2048) -> list[TokenFile]:
    """Write all documents' ids in ascending id order; returns the files in order.

    A document is the ids of its whole text (null: none) and ``end_id``.
    Rows with equal ids are ordered by their text; those without an id come
    first. Each task writes one file under a name of its own, and only files
    of tasks that succeeded are returned, so a repeated task does no harm.
    An empty table gives no files.
    """
    spark = docs.sparkSession
    text = tokenizer_json(tokenizer)
    content = spark.sparkContext.broadcast(text)
    id_type = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(content.value)
        small = max(len(encoder.starts), end_id + 1) <= 1 << 16
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                path = f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
                writer = SequenceWriter(path, length, np.dtype("<u2" if small else "<u4"))
                files, at = locate(path + ".documents")
                schema = pa.schema([("id", batch.column(0).type), ("n_tokens", pa.int64())])
                index_out = files.open_output_stream(at)
                index = pa.ipc.new_file(index_out, schema)
            sizes = []
            for ids in encoder.encode(batch.column(1)):
                writer.add(np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
                sizes.append(len(ids) // 4 + 1)
            index.write_batch(pa.record_batch([batch.column(0), pa.array(sizes, pa.int64())], schema=schema))
        if writer is not None:
            writer.close()
            index.close()
            index_out.close()
            yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                   "path": [path], "tokens": pa.array([writer.tokens], pa.int64())})

    files, at = locate(folder)
    files.create_dir(at, recursive=True)
    written = (docs.select(F.col(id_col).cast(id_type).alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text")
               .mapInArrow(write, "part long, path string, tokens long").collect())  # a row a task
    out, first = [], 0
    for row in sorted(written, key=lambda r: r.part):
        out.append(TokenFile(row.path, first, row.tokens))
        first += row.tokens
    return out


def read_batches(path: str) -> Iterator[np.ndarray]:
    """The real ids of each record batch of a file."""
    files, at = locate(path)
    with files.open_input_file(at) as source:
        file = pa.ipc.open_file(source)
        for i in range(file.num_record_batches):
            batch = file.get_batch(i)
            mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
            yield batch.column("ids").flatten().to_numpy()[mask]


def read_documents(spark: SparkSession, files: list[TokenFile], id_type: str = "long") -> DataFrame:
    """Read the files back: each document's id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """
    schema = f"id {id_type}, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first in ((r["path"], r["first"]) for b in batches for r in b.to_pylist()):
            place, at = locate(path + ".documents")
            with place.open_input_file(at) as source:
                index = pa.ipc.open_file(source).read_all()
            sizes = index.column("n_tokens").to_numpy()
            checks = np.zeros(len(sizes), np.int64)
            ids, chunks = np.empty(0, "<u4"), read_batches(path)
            for i, size in enumerate(sizes.tolist()):
                check = 0
                while size:
                    if not len(ids):
                        ids = next(chunks).astype("<u4")
                    check = zlib.crc32(ids[:size].tobytes(), check)
                    ids, size = ids[size:], size - len(ids[:size])
                checks[i] = check
            yield from pa.table({"id": index.column("id"), "start": first + np.cumsum(sizes) - sizes,
                                 "n_tokens": sizes, "ids_crc32": checks}).to_batches()

    return one_task_each(spark, [(f.path, f.first) for f in files], "path string, first long").mapInArrow(read, schema)
