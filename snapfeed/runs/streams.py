"""Streaming jobs over an export: each runs to the end of the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfeed.runs.backfill import MAX_BATCH_BYTES
from snapfeed.runs.backfill import run as run_backfill
from snapfeed.runs.common import ACCOUNTS, open_export
from snapfeed.session import scratch_path
from snapfeed.sinks.bus import FolderProducer
from snapfeed.sinks.folder import write_table
from snapfeed.streaming import feed as SF
from snapfeed.streaming import publish as SP
from snapfeed.streaming import send as SS
from snapfeed.jobs.backfill import events_dir


def stream_publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Backfill events published from the event folder to a sink folder as a stream."""
    out = run_backfill(spark, root)
    work = scratch_path(spark, "publish-stream")
    SP.start_publish(spark, events_dir(out), f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    return SP.read_published(spark, f"{work}/sink")


def stream_send_events(spark: SparkSession, root: str, max_batch_bytes: int = MAX_BATCH_BYTES,
                       retries: int = 8) -> DataFrame:
    """Backfill events sent from their folder to a bus as a stream; how many it confirmed.

    The bus is a folder producer, as in ``publish_events_bus``.
    """
    out, work = run_backfill(spark, root), scratch_path(spark, "send-stream")
    SS.start_sending(spark, events_dir(out), f"{work}/report", f"{work}/checkpoint",
                     lambda: FolderProducer(f"{work}/bus"), max_batch_bytes, retries=retries).awaitTermination()
    return SS.delivery_report(spark, f"{work}/report")


def stream_dedupe_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed read as a stream, each message passed on once."""
    work = scratch_path(spark, "feed-dedupe")
    stream = open_export(spark, root).feed_stream()
    SF.start_dedupe(stream, f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/sink")


def stream_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table filled by streaming the raw feed."""
    work = scratch_path(spark, "feed-quarantine-stream")
    stream = open_export(spark, root).feed_stream()
    SF.start_quarantine(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return SF.read_quarantine(spark, f"{work}/out")


def stream_feed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The accounts table kept current by streaming the feed into it, then written out."""
    export = open_export(spark, root)
    work = scratch_path(spark, "feed-upsert-stream")
    SF.start_upsert(export.feed_stream(), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    current = SF.current_accounts(export.new(*ACCOUNTS), f"{work}/out")
    write_table(current, f"{work}/accounts", staging_root=f"{work}/_staging")
    return spark.read.parquet(f"{work}/accounts")


def stream_feed_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usable feed events per ten-minute event-time window and op, counted as a stream."""
    work = scratch_path(spark, "feed-windows")
    stream = open_export(spark, root).feed_stream()
    SF.start_window_counts(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return SF.read_window_counts(spark, f"{work}/out")
