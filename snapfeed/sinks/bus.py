"""Publish change events to a message bus in size-bounded batches.

Each Spark task sends its partition's events through its own producer:
messages are added to a batch until the next one would exceed
``max_batch_bytes`` (or ``max_batch_messages``), then the batch is sent,
with up to ``retries`` further attempts on failure; the rest is flushed at
the end. Messages carry no key. An event larger than an empty batch cannot
be sent and fails the job, after earlier batches went out. Delivery is at
least once: a retried task sends its partition again, and events are
deterministic, so consumers can de-duplicate.

The producer is any picklable object with ``send(batch: list[bytes])``; it
is created per task by ``make_producer()``. For Kafka, Spark's own Kafka sink
is used instead (``publish_kafka``), with ``kafka.batch.size`` and
``kafka.retries``.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame

REPORT_SCHEMA = "task_attempt string, batch long, messages long, bytes long, attempts int"


class Producer(Protocol):
    def send(self, batch: list[bytes]) -> None: ...

    def close(self) -> None: ...


class EventTooLarge(Exception):
    """An event that cannot fit even an empty batch."""


@dataclass
class FolderProducer:
    """A stand-in bus: every batch becomes one JSON-lines file in a shared folder.

    Files are written through ``pyarrow.fs``, so the folder may be on any file
    system the executors can reach (``file:``, ``hdfs://``, object stores), and
    appear under their final name only when complete.
    """

    folder: str

    def __post_init__(self):
        self._tag = uuid.uuid4().hex[:12]
        self._n = 0
        self._fs = None

    def _target(self):
        from pyarrow import fs as pafs
        uri = self.folder
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:"):]
        if "://" not in uri:
            uri = "file://" + os.path.abspath(uri)
        if self._fs is None:
            self._fs, self._base = pafs.FileSystem.from_uri(uri)
            self._fs.create_dir(self._base, recursive=True)
        return self._fs, self._base

    def send(self, batch: list[bytes]) -> None:
        fs, base = self._target()
        self._n += 1
        final = f"{base}/batch-{self._tag}-{self._n:06d}.jsonl"
        tmp = f"{base}/.{self._tag}-{self._n:06d}.tmp"
        with fs.open_output_stream(tmp) as out:
            out.write(b"\n".join(batch) + b"\n")
        fs.move(tmp, final)

    def close(self) -> None:
        pass


def send_with_retries(producer: Producer, batch: list[bytes], retries: int, backoff_seconds: float) -> int:
    """Send a batch, trying again up to ``retries`` times; returns the attempts it took."""
    attempt = 1
    while True:
        try:
            producer.send(batch)
            return attempt
        except Exception:
            if attempt > retries:
                raise
        time.sleep(backoff_seconds * attempt)
        attempt += 1


def _sender(make_producer: Callable[[], Producer], max_batch_bytes: int,
            max_batch_messages: int, retries: int, backoff_seconds: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        producer = make_producer()
        task = uuid.uuid4().hex[:12]
        report = []
        batch: list[bytes] = []
        size = 0

        def flush():
            nonlocal batch, size
            if not batch:
                return
            attempt = send_with_retries(producer, batch, retries, backoff_seconds)
            report.append((task, len(report) + 1, len(batch), size, attempt))
            batch, size = [], 0

        try:
            for frame in frames:
                for value in frame["value"]:
                    if value is None:
                        continue
                    data = value.encode("utf-8")
                    if len(data) > max_batch_bytes:
                        raise EventTooLarge(f"event of {len(data)} bytes exceeds "
                                            f"the {max_batch_bytes}-byte batch limit")
                    if batch and (size + len(data) > max_batch_bytes
                                  or len(batch) >= max_batch_messages):
                        flush()
                    batch.append(data)
                    size += len(data)
            flush()
        finally:
            producer.close()
        yield pd.DataFrame(report, columns=["task_attempt", "batch", "messages", "bytes", "attempts"])

    return run


def publish(events: DataFrame, make_producer: Callable[[], Producer],
            max_batch_bytes: int = 1_048_576, max_batch_messages: int = 10_000,
            retries: int = 8, backoff_seconds: float = 0.5) -> DataFrame:
    """Send every ``value`` as one message; returns the per-batch delivery report.

    The report is lazy: sending happens when it is computed (count or write it).
    """
    run = _sender(make_producer, max_batch_bytes, max_batch_messages, retries, backoff_seconds)
    return events.select("value").mapInPandas(run, REPORT_SCHEMA)


def publish_kafka(events: DataFrame, bootstrap_servers: str, topic: str,
                  max_batch_bytes: int = 1_048_576, retries: int = 8,
                  options: dict[str, str] | None = None) -> None:
    """Send every ``value`` to a Kafka topic with Spark's Kafka sink (no key)."""
    (events.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
     .option("kafka.batch.size", str(max_batch_bytes)).option("kafka.retries", str(retries))
     .options(**(options or {})).save())
