"""Pack documents into power-of-two sequences that never mix documents.

A document of n tokens is cut into as many sequences of the full length as it
holds, and then into one sequence for each binary digit of what is left. Every
sequence therefore has a power-of-two length, needs no padding, and holds
tokens of one document only. Sequences of equal length are stored together, so
that a trainer draws each batch from one length bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.tokens import CACHE_SIZE, library_encoder, tokenizer_json
from snapfeed.session import scratch_path

ROWS_AT_ONCE = 1000  # documents whose ids are in memory together

def piece_lengths(n: int, longest: int) -> list[int]:
    """Power-of-two lengths, falling, that add up to n; none above ``longest``."""
    left = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if left >> b & 1]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, end_id: int = 1, longest: int = 2048,
                   folder: str | None = None, cache_size: int = CACHE_SIZE) -> DataFrame:
    """Write the sequences by length under ``folder`` and return them.

    Columns: the document's id, ``start`` (tokens of the document before this
    piece), ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``
    (with the end id), ``sequence_id``, ``offset`` (always 0) and ``length``.

    Each task remembers the ids of up to ``cache_size`` pieces of text; fewer
    save memory and cost time.

    A null or empty text is a document of just the end id. Repeated rows are
    packed each on its own, a null id stays null, and other columns are
    ignored. An empty table gives no sequences.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest length must be a power of two")
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(content.value, cache_size)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        parts = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE))
        for batch in parts:
            rows, start, ids, total = [], [], [], []
            for i, encoded in enumerate(encoder.encode(batch.column(1))):
                encoded += end
                at = 0
                for size in piece_lengths(len(encoded) // 4, longest):
                    rows.append(i)
                    start.append(at)
                    ids.append(encoded[4 * at:4 * (at + size)])
                    total.append(len(encoded) // 4)
                    at += size
            numbers = pa.array(range(sequence, sequence + len(rows)), pa.int64())
            sequence += len(rows)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(start, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(total, pa.int64()), numbers,
                 pa.array(np.zeros(len(rows), np.int64)), pa.array([len(x) // 4 for x in ids], pa.int64())],
                names=["id", "start", "ids", "doc_tokens", "sequence_id", "offset", "length"])

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, f"id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long, length long")
    path = folder or scratch_path(spark, "packed")
    pieces.write.partitionBy("length").parquet(path)
    return spark.read.schema(pieces.schema).parquet(path).withColumnRenamed("id", id_col)
