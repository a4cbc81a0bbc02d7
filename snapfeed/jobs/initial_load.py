"""Load a new consumer from the new snapshot alone.

Every row becomes one insert event marked as part of a snapshot, written and
reported in the folder layout of a backfill. No old snapshot is read. In the
whole run one event is marked 'last' and all others 'true'; the folder has no
order, so consumers should take 'last' as "the load is complete" only once
every table has its summary record.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapfeed.jobs import backfill as B
from snapfeed.operators.diff import image
from snapfeed.plans.catalog import TablePlan, plans_for_publications
from snapfeed.plans.validate import duplicate_keys
from snapfeed.sinks import folder
from snapfeed.sources.export import NEW, SnapshotExport
from snapfeed.sources.pair import PairError, project_pair

log = logging.getLogger("snapfeed.initial_load")


def new_rows(export: SnapshotExport, plan: TablePlan) -> DataFrame:
    """The new snapshot's rows; an error if it is missing, lacks columns or repeats a key."""
    if not export.has_side(plan.schema_name, plan.table_name, NEW):
        raise PairError(f"{plan.qualified}: new snapshot missing", missing_side=NEW)
    rows = export.new(plan.schema_name, plan.table_name)
    project_pair(rows, rows, plan.column_names)  # refuses a side that lacks columns
    if plan.key_columns and not duplicate_keys(rows, plan.key_columns).isEmpty():
        raise PairError(f"{plan.qualified}: repeated key values")
    return rows


def snapshot_events(rows: DataFrame, plan: TablePlan, options: B.BackfillOptions, mark_last: bool) -> DataFrame:
    """One insert event per row. With ``mark_last``, one row's event is marked as the load's last.

    That row is told by its place in its file, which a repeated task finds
    again, so even rows that are equal in every column can be told apart.
    """
    snapshot = F.lit("true")
    if mark_last:
        place = F.struct("_metadata.file_path", "_metadata.row_index")
        last = rows.select(place.alias("place")).agg(F.max("place").alias("last")).first()["last"]
        if last is not None:
            rows = rows.select("*", place.alias("__place"))
            is_last = ((F.col("__place.file_path") == last["file_path"]) & (F.col("__place.row_index") == last["row_index"]))
            snapshot = F.when(is_last, "last").otherwise("true")
    row = image(plan.column_names)
    changes = rows.select(F.lit("c").alias("op"), snapshot.alias("snapshot"),
                          F.when(F.lit(False), row).alias("before"), row.alias("after"))
    return B.change_events(changes, plan, replace(options, source=replace(options.source, snapshot=F.col("snapshot"))))


def run_initial_load(spark: SparkSession, root: str | SnapshotExport, out: str,
                     options: B.BackfillOptions = B.BackfillOptions()) -> list[dict]:
    """Write the snapshot events of every published table; returns the summary records.

    A table that fails is reported as an error and stops no other. Run again
    into the same folder, it keeps finished tables and tries the others.
    """
    export = root if isinstance(root, SnapshotExport) else SnapshotExport(spark, root)
    folder.create(spark, B.events_dir(out))
    done = {k: r for k, r in B.read_records(spark, out).items() if r["outcome"] != B.ERROR}
    plans = plans_for_publications(export, options.publications)
    written = {(p.schema_name, p.table_name) for p in plans
               if folder.exists(spark, f"{B.events_dir(out)}/{B.table_dir(p)}")} - set(done)
    records = []
    # Tables written before a stop come first: the first table with rows holds the event marked 'last'.
    for plan in sorted(plans, key=lambda p: (p.schema_name, p.table_name) not in written):
        record = done.get((plan.schema_name, plan.table_name))
        if record is None:
            marked = any(r["events"] for r in [*done.values(), *records])
            record = _load_table(export, plan, out, options, mark_last=not marked)
            B.write_record(spark, out, record)
        records.append(record)
    return records


def _load_table(export: SnapshotExport, plan: TablePlan, out: str, options: B.BackfillOptions, mark_last: bool) -> dict:
    final = f"{B.events_dir(out)}/{B.table_dir(plan)}"
    try:
        if folder.exists(export.spark, final):
            n = folder.read_lines(export.spark, final).count()
        else:
            seen = Observation("rows")
            events = snapshot_events(new_rows(export, plan), plan, options, mark_last)
            folder.write_lines(events.select("value").observe(seen, F.count(F.lit(1)).alias("n")), final,
                               staging_root=f"{out.rstrip('/')}/_staging")
            n = int(seen.get["n"])
        return B.outcome_record(plan, B.SENT if n else B.NO_DIFFERENCES, n, None)
    except Exception as exc:  # one table's failure must not stop the others
        log.exception("table %s failed", plan.qualified)
        return B.outcome_record(plan, B.ERROR, 0, f"{type(exc).__name__}: {exc}")


def read_snapshot_events(spark: SparkSession, out: str) -> DataFrame:
    """The written events: schema_name, table_name, op, snapshot and the row as JSON text."""
    found = F.from_json("value", "payload struct<after: string, source: struct<snapshot: string>>")["payload"]
    return (B.read_events(spark, out).select("schema_name", "table_name", "op", found.alias("found"))
            .select("schema_name", "table_name", "op", "found.source.snapshot", F.col("found.after").alias("after_json")))
