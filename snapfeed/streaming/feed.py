"""Streaming jobs over the live change feed.

* De-duplication keeps every ``(partition_id, seq_no)`` seen in the state
  store, so a repeat is dropped however late it arrives. That state grows with
  the number of messages and is spread over the shuffle partitions; use the
  RocksDB state store provider for large feeds.
* Quarantine and upsert outputs are written per micro-batch into a folder
  named by the batch id, staged and moved into place, and skipped if already
  there; a batch replayed after a restart therefore lands exactly once.
* The upsert keeps a change log of per-batch latest events per account and
  merges it on read with the starting snapshot, taking the latest event by
  ``(ts_ms, seq_no, partition_id)``: an older event can never override a newer
  one, whatever the arrival order, and repeats are harmless.
* Window counts run an update-mode aggregation without a watermark, so every
  late event still counts; each batch logs the windows it changed and the
  newest logged count per window wins on read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapfeed.functions.encode import floor_div
from snapfeed.operators import feed as FD
from snapfeed.sinks import folder

# Length of the event-time windows counted by the window job, in ms.
WINDOW_MS = 600_000


def commit_batch(df: DataFrame, final: str, staging_root: str) -> None:
    """Write one micro-batch output once: skipped when a replay finds it committed."""
    if folder.exists(df.sparkSession, final):
        return
    folder.write_table(df, final, staging_root=staging_root)


def _start(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(each).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not folder.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


# -- de-duplication ----------------------------------------------------------

def start_dedupe(stream: DataFrame, sink_folder: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Pass each message on once to a parquet file sink."""
    writer = (FD.dedupe(stream).select("seq_no", "partition_id", "enqueued_at", "body")
              .writeStream.format("parquet").option("path", sink_folder)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- quarantine ------------------------------------------------------------------

def start_quarantine(stream: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Divert unusable messages to ``<out>/quarantine``, pass the rest to ``<out>/accepted``."""
    staging = f"{out.rstrip('/')}/_staging"

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = FD.extracted(batch).persist()
        try:
            commit_batch(classified.where(F.col("reason").isNotNull())
                         .select("seq_no", "partition_id", "enqueued_at", "body", "reason"),
                         f"{out}/quarantine/batch_id={batch_id}", staging)
            commit_batch(classified.where(F.col("reason").isNull())
                         .select("seq_no", "partition_id", "enqueued_at", "body"),
                         f"{out}/accepted/batch_id={batch_id}", staging)
        finally:
            classified.unpersist()

    return _start(FD.dedupe(stream), each, checkpoint, available_now)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, f"{out}/quarantine",
                         "seq_no long, partition_id int, enqueued_at timestamp, body string, "
                         "reason string, batch_id int").drop("batch_id")


# -- upsert ------------------------------------------------------------------------

CHANGE_LOG_SCHEMA = ("account_id long, last_op string, last_ts_ms long, deleted boolean, "
                     "status string, balance decimal(14,2), row_version int, last_seq_no long, "
                     "last_partition_id int, batch_id int")


def start_upsert(stream: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Log, per micro-batch, each account's latest usable event to ``<out>/changes``."""
    staging = f"{out.rstrip('/')}/_staging"

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = FD.latest_state(FD.usable_events(batch, deduplicate=False))
        commit_batch(latest, f"{out}/changes/batch_id={batch_id}", staging)

    return _start(stream, each, checkpoint, available_now)


def current_accounts(snapshot: DataFrame, out: str) -> DataFrame:
    """The starting snapshot merged with everything the upsert stream has logged."""
    log = _read_batches(snapshot.sparkSession, f"{out}/changes", CHANGE_LOG_SCHEMA)
    events = log.select("account_id", F.col("last_op").alias("op"),
                        F.col("last_ts_ms").alias("ts_ms"), F.col("last_seq_no").alias("seq_no"),
                        F.col("last_partition_id").alias("partition_id"),
                        "status", "balance", "row_version")
    return FD.apply_latest(snapshot, FD.latest_state(events))


# -- window counts ---------------------------------------------------------------

def window_counts(stream: DataFrame) -> DataFrame:
    """Running count of usable events per ten-minute event-time window and op."""
    ev = FD.usable_events(stream)
    start = F.timestamp_millis(floor_div(F.col("ts_ms"), WINDOW_MS) * WINDOW_MS)
    return ev.select(start.alias("window_start"), "op").groupBy("window_start", "op").agg(
        F.count(F.lit(1)).alias("events"))


def start_window_counts(stream: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    staging = f"{out.rstrip('/')}/_staging"

    def each(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, f"{out}/counts/batch_id={batch_id}", staging)

    return _start(window_counts(stream), each, checkpoint, available_now, "update")


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    log = _read_batches(spark, f"{out}/counts",
                        "window_start timestamp, op string, events long, batch_id int")
    return (log.groupBy("window_start", "op")
            .agg(F.max_by("events", "batch_id").alias("events")))
