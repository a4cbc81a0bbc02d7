"""Jobs over the live change feed read from the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfeed.operators import feed as FD
from snapfeed.runs.common import ACCOUNTS, open_export
from snapfeed.session import scratch_path
from snapfeed.sinks.folder import write_table


def parse_json_images(spark: SparkSession, root: str) -> DataFrame:
    """Every feed message with its parsed pieces; malformed bodies give NULLs."""
    return FD.extracted(open_export(spark, root).feed()).select(
        "partition_id", "seq_no", "valid", "op", "ts_ms", "before_account_id", "after_account_id")


def dedupe_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered message, repeated deliveries removed."""
    return FD.dedupe(open_export(spark, root).feed()).select(
        "seq_no", "partition_id", "enqueued_at", "body")


def feed_quarantine_malformed(spark: SparkSession, root: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Messages that cannot be applied, with the reason, written to their own table."""
    out = out_dir or scratch_path(spark, "feed-quarantine")
    write_table(FD.quarantined(open_export(spark, root).feed()), out)
    return spark.read.parquet(out)


def feed_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each account's last operation and resulting values according to the feed."""
    latest = FD.latest_state(FD.usable_events(open_export(spark, root).feed(), deduplicate=False))
    return latest.select("account_id", "last_op", "last_ts_ms", "deleted", "status",
                         "balance", "row_version")


def apply_feed_to_snapshot(spark: SparkSession, root: str, out_dir: str | None = None
                           ) -> DataFrame:
    """The new accounts snapshot brought up to date with the feed, written as a table."""
    export = open_export(spark, root)
    latest = FD.latest_state(FD.usable_events(export.feed(), deduplicate=False))
    merged = FD.apply_latest(export.new(*ACCOUNTS), latest)
    out = out_dir or scratch_path(spark, "accounts-current")
    write_table(merged, out)
    return spark.read.parquet(out)


def feed_continuity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Live events that show a lost change: they do not continue their account's known version."""
    export = open_export(spark, root)
    events = FD.usable_events(export.feed(), deduplicate=False).dropDuplicates(FD.MESSAGE_KEY)
    return FD.continuity_gaps(export.new(*ACCOUNTS), events)


def feed_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per bus partition: how late valid events were delivered after their commit."""
    return FD.delivery_lag(open_export(spark, root).feed())


# SQL stating the expected result (DuckDB, tables registered as views under their names).

DEDUPED_FEED_SQL = """
SELECT DISTINCT ON (partition_id, seq_no) seq_no, partition_id, enqueued_at, body
FROM feed_raw
"""
