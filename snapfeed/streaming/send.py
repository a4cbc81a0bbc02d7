"""Send backfill events to a message bus as a stream, with a delivery report.

The events folder is read as a file stream. Each micro-batch is first stored
with a number for every message, then sent by Spark tasks in size-bounded
batches. A task's confirmed messages are stored as soon as the task ends, so
they stay confirmed even if the rest of the micro-batch fails::

    <report>/messages/batch=<n>/             numbered messages of a micro-batch
    <report>/confirmed/batch=<n>/attempt=*/  numbers of the messages the bus took

If the bus refuses messages, the stream ends with an error once everything
else in the micro-batch was sent. Started again from its checkpoint, it sends
only what has no confirmation. Delivery is at least once: messages of a task
that was lost are sent again. An event above the size limit is never sent and
holds nothing else up. Reading the report sends nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapfeed.jobs.backfill import routed
from snapfeed.sinks import folder
from snapfeed.sinks.bus import Producer, send_with_retries
from snapfeed.streaming.publish import events_stream

MESSAGES = "id long, schema_name string, table_name string, op string, value string, batch long"
CONFIRMED = "id long, batch long, attempt string"
# Refused batches in a row after which a task takes the bus to be down.
BUS_IS_DOWN = 3


class DeliveryError(Exception):
    """Messages that the bus refused; a restart sends them again."""


def bounded_batches(frames: Iterator[pd.DataFrame], max_bytes: int, max_messages: int
                    ) -> Iterator[tuple[list[int], list[bytes]]]:
    """Message numbers and bodies in batches of a bounded size."""
    ids, bodies, size = [], [], 0
    for frame in frames:
        for number, value in zip(frame["id"], frame["value"]):
            body = value.encode("utf-8")
            if bodies and (size + len(body) > max_bytes or len(bodies) >= max_messages):
                yield ids, bodies
                ids, bodies, size = [], [], 0
            ids.append(number)
            bodies.append(body)
            size += len(body)
    if bodies:
        yield ids, bodies


def send_messages(messages: DataFrame, make_producer: Callable[[], Producer], max_batch_bytes: int,
                  max_batch_messages: int, retries: int, backoff_seconds: float) -> DataFrame:
    """Each message's ``id`` and whether the bus took it. Sending happens when this is computed."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        producer, refused = make_producer(), 0
        try:
            for ids, bodies in bounded_batches(frames, max_batch_bytes, max_batch_messages):
                taken = False
                if refused < BUS_IS_DOWN:
                    try:
                        send_with_retries(producer, bodies, retries, backoff_seconds)
                        taken, refused = True, 0
                    except Exception:  # reported per message; the stream fails after the others were sent
                        refused += 1
                yield pd.DataFrame({"id": ids, "taken": taken})
        finally:
            producer.close()

    return messages.select("id", "value").mapInPandas(run, "id long, taken boolean")


def start_sending(spark: SparkSession, events_folder: str, report: str, checkpoint: str,
                  make_producer: Callable[[], Producer], max_batch_bytes: int = 1_048_576,
                  max_batch_messages: int = 10_000, retries: int = 8, backoff_seconds: float = 0.5,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start sending all events there are; resumes from ``checkpoint`` and ``report``."""
    def send(batch: DataFrame, number: int) -> None:
        numbered = f"{report}/messages/batch={number}"
        if not folder.exists(spark, numbered):
            folder.write_table(routed(batch.select("value")).select(F.monotonically_increasing_id().alias("id"), "*"),
                               numbered, staging_root=f"{report}/_staging")
        waiting = (read_messages(spark, report).where(F.col("batch") == number)
                   .where(F.octet_length("value") <= max_batch_bytes)
                   .join(read_confirmed(spark, report).where(F.col("batch") == number), "id", "left_anti"))
        seen = Observation("sent")
        sent = send_messages(waiting, make_producer, max_batch_bytes, max_batch_messages, retries, backoff_seconds)
        # This commit algorithm publishes a task's file when the task ends, not when all have.
        (sent.observe(seen, F.count_if(~F.col("taken")).alias("refused")).where("taken").select("id")
         .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .parquet(f"{report}/confirmed/batch={number}/attempt={uuid.uuid4().hex}"))
        if seen.get["refused"]:
            raise DeliveryError(f"the bus refused {seen.get['refused']} messages of micro-batch {number}")

    for name in ("messages", "confirmed"):  # readable even before anything arrives
        folder.create(spark, f"{report}/{name}")
    return (events_stream(spark, events_folder, max_files_per_trigger).writeStream.foreachBatch(send)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_messages(spark: SparkSession, report: str) -> DataFrame:
    return spark.read.schema(MESSAGES).parquet(f"{report}/messages")


def read_confirmed(spark: SparkSession, report: str) -> DataFrame:
    """Confirmed messages, each once however often it was sent."""
    return spark.read.schema(CONFIRMED).parquet(f"{report}/confirmed").select("batch", "id").distinct()


def delivery_report(spark: SparkSession, report: str) -> DataFrame:
    """Per table and operation: its events and how many of them the bus confirmed."""
    confirmed = read_confirmed(spark, report).withColumn("taken", F.lit(True))
    return (read_messages(spark, report).drop("value").join(confirmed, ["batch", "id"], "left")
            .groupBy("schema_name", "table_name", "op")
            .agg(F.count("*").alias("events"), F.count("taken").alias("delivered")))
