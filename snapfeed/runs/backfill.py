"""Backfill jobs: the whole multi-table run and the views of its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.jobs import backfill as B
from snapfeed.jobs.initial_load import read_snapshot_events, run_initial_load
from snapfeed.jobs.parts import backfill_in_parts, read_part_events
from snapfeed.runs.common import open_export
from snapfeed.session import scratch_path
from snapfeed.sinks import folder

# The largest batch the bus accepts (1 MiB); an event above it cannot be sent.
MAX_BATCH_BYTES = 1_048_576


def run(spark: SparkSession, root: str, options: B.BackfillOptions = B.BackfillOptions(),
        out: str | None = None) -> str:
    """Run a backfill into ``out`` (a new scratch folder by default); returns the folder."""
    out = out or scratch_path(spark, "backfill")
    B.run_backfill(spark, root, out, options)
    return out


def backfill_change_feed(spark: SparkSession, root: str,
                         options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """Change events of every selected table, as written to the output folder."""
    return B.read_events(spark, run(spark, root, options)).select(*B.EVENT_COLUMNS)


def backfill_from_new_york(spark: SparkSession, root: str) -> DataFrame:
    """Change events of a database whose wall-clock timestamps are New York time."""
    return backfill_change_feed(spark, root, B.BackfillOptions(assume_tz="America/New_York"))


def backfill_to_bus(spark: SparkSession, root: str, max_batch_bytes: int = MAX_BATCH_BYTES,
                    retries: int = 8, options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """Send each table's events to a bus as soon as they are computed; per-table outcome.

    The bus is a folder producer, as in ``publish_events_bus``.
    """
    from snapfeed.sinks.bus import FolderProducer

    out, target = scratch_path(spark, "backfill-sent"), scratch_path(spark, "bus")
    B.send_backfill(spark, root, out, lambda: FolderProducer(target), options, max_batch_bytes, retries)
    return B.summary(spark, out)


def backfill_run_summary(spark: SparkSession, root: str,
                         options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """Per selected table: events sent, 'no differences', or the error that stopped it."""
    return B.summary(spark, run(spark, root, options))


def backfill_single_table(spark: SparkSession, root: str, schema_name: str = "core",
                          table_name: str = "grants",
                          options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """The change events of one named table, written like a backfill run."""
    export = open_export(spark, root)
    out = scratch_path(spark, "backfill-table")
    plans = B.single_table_plans(export, schema_name, table_name)
    B.run_backfill(spark, root, out, options, plans=plans)
    if not folder.exists(spark, B.events_dir(out)):
        return spark.createDataFrame([], "schema_name string, table_name string, op string, value string")
    return B.read_events(spark, out).select(*B.EVENT_COLUMNS)


def backfill_table_in_parts(spark: SparkSession, root: str, schema_name: str = "ledger",
                            table_name: str = "postings", parts: int = 16,
                            options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """The change events of one large table, written in parts that are each committed on their own."""
    out = scratch_path(spark, "backfill-parts")
    backfill_in_parts(spark, root, out, schema_name, table_name, parts, options)
    return read_part_events(spark, out, schema_name, table_name)


def initial_load_events(spark: SparkSession, root: str,
                        options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """Every row of the new snapshot as a snapshot event, for a consumer that has nothing yet."""
    out = scratch_path(spark, "initial-load")
    run_initial_load(spark, root, out, options)
    return read_snapshot_events(spark, out)


def verify_published_counts(spark: SparkSession, root: str) -> DataFrame:
    """After a run, events found in the folder per table against the summary's counts."""
    return B.published_counts(spark, run(spark, root))


def publish_events_folder(spark: SparkSession, root: str) -> DataFrame:
    """The event lines read back from a written output folder."""
    out = run(spark, root)
    return folder.read_lines(spark, B.events_dir(out))


def publish_events_bus(spark: SparkSession, root: str, bus_folder: str | None = None,
                       max_batch_bytes: int = MAX_BATCH_BYTES, retries: int = 8,
                       options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """Send every backfill event as one message in size-bounded batches; delivery report.

    The bus here is a folder producer (one file per batch) under the session's
    checkpoint root; pass another producer to ``snapfeed.sinks.bus.publish``
    for a real bus.
    """
    from snapfeed.sinks.bus import FolderProducer, publish

    out = run(spark, root, options)
    target = bus_folder or scratch_path(spark, "bus")
    report = publish(folder.read_lines(spark, B.events_dir(out)),
                     lambda: FolderProducer(target), max_batch_bytes, retries=retries)
    final = scratch_path(spark, "bus-report")
    folder.write_table(report, final)
    return spark.read.parquet(final)


def oversized_events(spark: SparkSession, root: str, max_batch_bytes: int = MAX_BATCH_BYTES,
                     options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """Events larger than the bus's largest batch, which would fail their table mid-send."""
    from snapfeed.plans.catalog import plans_for_publications
    from snapfeed.plans.validate import validate_pairs

    export = open_export(spark, root)
    plans = plans_for_publications(export, options.publications)
    parts = [B.table_events(export, p, options)
             for p, v in zip(plans, validate_pairs(export, plans)) if v.ok]
    if not parts:
        return spark.createDataFrame(
            [], "schema_name string, table_name string, op string, event_bytes long, "
                "max_batch_bytes long, value string")
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    size = F.octet_length("value").cast("long")
    return (events.where(size > max_batch_bytes)
            .select("schema_name", "table_name", "op", size.alias("event_bytes"),
                    F.lit(max_batch_bytes).cast("long").alias("max_batch_bytes"), "value"))
