"""Backfill a change feed: diff every selected table, encode, wrap, write, report.

Output folder layout::

    <out>/events/<table>/part-*.txt    one JSON change event per line, per table
    <out>/summary/<table>.json         one summary record per finished table
    <out>/runs/<run id>.json           start, end and elapsed time of each run
    <out>/_staging/<id>/               tables being written (never read)

``<table>`` is ``schema.table`` spelled file-name-safe. A table's events are
written into a staging folder and moved into place only when complete, and
its summary record is written after that; so a stopped run leaves either a
complete table or nothing visible. Running again into the same folder
resumes: tables with a summary record are kept as they are unless they
failed, a table whose events were committed but whose record is missing gets its record, and every
other table is redone. Restarting a finished run changes nothing.

One table's failure (missing side, drifted columns, repeated keys, a read
error) is recorded as an 'error' outcome and does not stop the others. Every
table is one Spark job that uses the whole cluster; change rows never pass
through the Spark driver, only per-table counts do.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions.events import DEFAULT_INSTANT, EventSource, envelope, serialize
from snapfeed.functions.images import encode_changes
from snapfeed.operators.diff import diff_table
from snapfeed.plans.catalog import (
    DEFAULT_PUBLICATIONS, TablePlan, plans_for_publications, plans_for_table,
)
from snapfeed.plans.validate import Validation, validate_pairs
from snapfeed.sinks import folder
from snapfeed.sinks.bus import Producer, publish
from snapfeed.sources.export import SnapshotExport
from snapfeed.sources.pair import read_pair

log = logging.getLogger("snapfeed.backfill")

SENT, NO_DIFFERENCES, ERROR = "sent", "no differences", "error"
SUMMARY_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("events", T.LongType()),
    T.StructField("message", T.StringType())])
EVENT_COLUMNS = ["schema_name", "table_name", "op", "value"]


@dataclass(frozen=True)
class BackfillOptions:
    publications: tuple[str, ...] = DEFAULT_PUBLICATIONS
    instant: str = DEFAULT_INSTANT
    source: EventSource = field(default_factory=EventSource)
    assume_tz: str = "UTC"
    # Per-value units for timestamp text without a declared precision.
    observed_units: bool = False


def table_dir(plan_or_names) -> str:
    if isinstance(plan_or_names, TablePlan):
        schema_name, table_name = plan_or_names.schema_name, plan_or_names.table_name
    else:
        schema_name, table_name = plan_or_names
    return folder.safe_name(f"{schema_name}.{table_name}")


def events_dir(out: str) -> str:
    return f"{out.rstrip('/')}/events"


def summary_dir(out: str) -> str:
    return f"{out.rstrip('/')}/summary"


def table_events(export: SnapshotExport, plan: TablePlan,
                 options: BackfillOptions = BackfillOptions()) -> DataFrame:
    """The lazily computed change events of one table: schema_name, table_name, op, value."""
    return events_between(*read_pair(export, plan.schema_name, plan.table_name, plan.column_names), plan, options)


def events_between(old: DataFrame, new: DataFrame, plan: TablePlan,
                   options: BackfillOptions = BackfillOptions()) -> DataFrame:
    """The change events that lead from one set of a table's rows to another."""
    st = {c.name: c.source_type for c in plan.columns}
    return change_events(diff_table(old, new, plan.key_columns, plan.diff_kind, plan.compared_columns, st), plan, options)


def change_events(changes: DataFrame, plan: TablePlan, options: BackfillOptions = BackfillOptions()) -> DataFrame:
    """Change rows of one table as events."""
    enc = encode_changes(changes, plan.types, options.assume_tz, options.observed_units)
    event = envelope(F.col("before"), F.col("after"), F.col("op"), plan.schema_name,
                     plan.table_name, options.instant, options.source)
    return enc.select(F.lit(plan.schema_name).alias("schema_name"),
                      F.lit(plan.table_name).alias("table_name"), "op",
                      serialize(event).alias("value"))


def outcome_record(plan: TablePlan, outcome: str, events: int, message: str | None) -> dict:
    return {"schema_name": plan.schema_name, "table_name": plan.table_name,
            "outcome": outcome, "events": events, "message": message}


def write_record(spark: SparkSession, out: str, record: dict) -> None:
    """Write a table's record; that of a repeated attempt goes beside the earlier ones."""
    name = table_dir((record["schema_name"], record["table_name"]))
    attempt, path = 1, f"{summary_dir(out)}/{name}.json"
    while folder.exists(spark, path):
        attempt += 1
        path = f"{summary_dir(out)}/{name}~attempt{attempt}.json"
    folder.write_small_text(spark, path, json.dumps(record, ensure_ascii=False))


def read_records(spark: SparkSession, out: str) -> dict[tuple[str, str], dict]:
    """The latest summary record of each table in an output folder."""
    def attempt(name: str) -> int:
        found = re.search(r"~attempt(\d+)\.json$", name)
        return int(found[1]) if found else 1

    records = {}
    for name in sorted(folder.list_names(spark, summary_dir(out)), key=attempt):
        if name.startswith("_") or not name.endswith(".json"):
            continue
        rec = json.loads(folder.read_small_text(spark, f"{summary_dir(out)}/{name}"))
        records[(rec["schema_name"], rec["table_name"])] = rec
    return records


def backfill_table(spark: SparkSession, export: SnapshotExport, plan: TablePlan, out: str,
                   options: BackfillOptions = BackfillOptions(),
                   check: Validation | None = None) -> dict:
    """Validate (unless ``check`` is given), diff, encode and write one table.

    Returns the table's summary record.
    """
    final = f"{events_dir(out)}/{table_dir(plan)}"
    if folder.exists(spark, final):
        # Committed by an earlier, stopped run: count it, do not rewrite it.
        n = folder.read_lines(spark, final).count()
        return outcome_record(plan, SENT if n else NO_DIFFERENCES, n, None)
    try:
        if check is None:
            check = validate_pairs(export, [plan])[0]
        if not check.ok:
            return outcome_record(plan, ERROR, 0, check.message)
        obs = Observation("events")
        values = table_events(export, plan, options).select("value").observe(
            obs, F.count(F.lit(1)).alias("n"))
        folder.write_lines(values, final, staging_root=f"{out.rstrip('/')}/_staging")
        n = int(obs.get["n"])
        return outcome_record(plan, SENT if n else NO_DIFFERENCES, n, None)
    except Exception as exc:  # one table's failure must not stop the others
        log.exception("table %s failed", plan.qualified)
        return outcome_record(plan, ERROR, 0, f"{type(exc).__name__}: {exc}")


def run_backfill(spark: SparkSession, root: str | SnapshotExport, out: str,
                 options: BackfillOptions = BackfillOptions(),
                 plans: list[TablePlan] | None = None,
                 stop_after: int | None = None, tables_at_once: int = 4) -> list[dict]:
    """Backfill every table of ``options.publications`` into ``out``; resumable.

    ``root`` is an export's folder or any other source of both snapshots, such
    as ``CatalogTables``. ``plans`` overrides the publication selection (one named table, say).
    ``stop_after`` ends the run after that many tables were processed in this
    call, as an operator stopping a long run would. ``tables_at_once`` tables
    run together, so that small ones don't leave the cluster idle.
    """
    export = root if isinstance(root, SnapshotExport) else SnapshotExport(spark, root)
    run_id = uuid.uuid4().hex[:12]
    started = datetime.now(timezone.utc)
    t0 = time.monotonic()
    log.info("backfill run %s started at %s", run_id, started.isoformat())
    if plans is None:
        plans = plans_for_publications(export, options.publications)
    folder.create(spark, events_dir(out))  # readable even if no table gets there
    # A table that failed is tried again: its cause may be gone.
    done = {k: r for k, r in read_records(spark, out).items() if r["outcome"] != ERROR}
    todo = [p for p in plans if (p.schema_name, p.table_name) not in done]
    if stop_after is not None:
        todo = todo[:stop_after]
    try:
        checks = dict(zip([id(p) for p in todo], validate_pairs(export, todo)))
    except Exception:  # a table that cannot be read is validated again on its own
        log.exception("joint validation failed; validating tables one by one")
        checks = {}

    def finish(plan: TablePlan) -> dict:
        rec = backfill_table(spark, export, plan, out, options, checks.get(id(plan)))
        write_record(spark, out, rec)
        log.info("table %s: %s (%d events)", plan.qualified, rec["outcome"], rec["events"])
        return rec

    with ThreadPoolExecutor(tables_at_once) as pool:
        done |= {(r["schema_name"], r["table_name"]): r for r in pool.map(finish, todo)}
    records = [done[key] for key in ((p.schema_name, p.table_name) for p in plans) if key in done]
    ended = datetime.now(timezone.utc)
    elapsed = time.monotonic() - t0
    log.info("backfill run %s ended at %s after %.1f s", run_id, ended.isoformat(), elapsed)
    folder.write_small_text(spark, f"{out.rstrip('/')}/runs/{run_id}.json", json.dumps({
        "run_id": run_id, "started": started.isoformat(), "ended": ended.isoformat(),
        "elapsed_seconds": round(elapsed, 3), "tables": len(records)}))
    return records


def send_backfill(spark: SparkSession, root: str, out: str, make_producer: Callable[[], Producer],
                  options: BackfillOptions = BackfillOptions(), max_batch_bytes: int = 1_048_576,
                  retries: int = 8, tables_at_once: int = 4) -> list[dict]:
    """Send every table's events straight to a bus; the run summary goes to ``out``.

    Tables are sent independently, a few at once. One that is invalid, or has
    an event the bus refuses, is reported as an error and stops no other. What
    it sent before stays sent, so consumers may see events of a failed table.
    """
    export = SnapshotExport(spark, root)

    def send(plan: TablePlan) -> dict:
        try:
            check = validate_pairs(export, [plan])[0]
            if check.ok:
                report = publish(table_events(export, plan, options), make_producer, max_batch_bytes, retries=retries)
                n = report.agg(F.sum("messages")).first()[0] or 0
                record = outcome_record(plan, SENT if n else NO_DIFFERENCES, n, None)
            else:
                record = outcome_record(plan, ERROR, 0, check.message)
        except Exception as exc:  # one table's failure must not stop the others
            log.exception("table %s failed", plan.qualified)
            record = outcome_record(plan, ERROR, 0, f"{type(exc).__name__}: {exc}")
        write_record(spark, out, record)
        return record

    with ThreadPoolExecutor(tables_at_once) as pool:
        return list(pool.map(send, plans_for_publications(export, options.publications)))


def resume_backfill(spark: SparkSession, root: str, out: str,
                    options: BackfillOptions = BackfillOptions()) -> list[dict]:
    """Finish a stopped run in ``out``: keep finished tables, redo the others.

    Output of finished tables is not rewritten; a table that was stopped part
    way left nothing visible (its staging folder is never read), so redoing it
    replaces its partial output instead of adding to it.
    """
    if not folder.exists(spark, out):
        raise FileNotFoundError(f"no backfill output at {out}")
    return run_backfill(spark, root, out, options)


def single_table_plans(export: SnapshotExport, schema_name: str, table_name: str
                       ) -> list[TablePlan]:
    plans = plans_for_table(export, schema_name, table_name)
    if plans:
        return plans
    # Unknown to the catalog: planned as keyless with no columns, so it fails validation.
    return [TablePlan(schema_name, table_name, [], "keyless", [])]


def summary(spark: SparkSession, out: str) -> DataFrame:
    """The run summary written next to the events: one row per processed table."""
    rows = list(read_records(spark, out).values())
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """Events in an output folder as ``schema_name, table_name, op, value``."""
    return routed(folder.read_lines(spark, events_dir(out)))


def routed(lines: DataFrame, *others: str) -> DataFrame:
    """Event lines with the table and operation each is about, and any ``others`` of their columns."""
    # One pass of the JSON reader per event, keeping only the routing fields.
    head = F.from_json("value", "payload struct<op: string, source: struct<schema: string, "
                                "table: string>>")["payload"]
    return lines.select(head.alias("__h"), "value", *others).select(
        F.col("__h.source.schema").alias("schema_name"),
        F.col("__h.source.table").alias("table_name"), F.col("__h.op").alias("op"), "value", *others)


def published_counts(spark: SparkSession, out: str) -> DataFrame:
    """Events found in the folder per table, against the counts the summary reports."""
    written = (read_events(spark, out).groupBy("schema_name", "table_name")
               .agg(F.count(F.lit(1)).alias("written")))
    reported = summary(spark, out).select("schema_name", "table_name",
                                          F.col("events").alias("reported"))
    return (reported.join(written, ["schema_name", "table_name"], "left")
            .select("schema_name", "table_name",
                    F.coalesce("written", F.lit(0)).cast("long").alias("written"),
                    F.col("reported").cast("long").alias("reported"))
            .withColumn("matches", F.col("written") == F.col("reported")))
