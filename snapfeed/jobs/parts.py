"""Backfill one large table in parts, each committed on its own.

Both snapshots are first split once: rows that the diff may compare with each
other go into the same part. Each part is then diffed and written by itself,
so a stop costs only the parts that were not finished. Working files::

    <out>/parts/<table>/plan.json       the number of parts, fixed by the first run
    <out>/parts/<table>/old, new        both snapshots, split into part folders
    <out>/parts/<table>/events/part=<n> the events of a finished part
    <out>/parts/<table>/done/<n>.json   its record: the number of its events

When every part is there, the events folder moves to where a backfill keeps
the table's events, and the table gets its summary record. The split copies
stay; once the table has its record, nothing reads them.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.jobs import backfill as B
from snapfeed.names import qcol
from snapfeed.operators.compare import comparable, needs_conversion
from snapfeed.operators.diff import any_null
from snapfeed.plans.catalog import TablePlan
from snapfeed.plans.validate import validate_pairs
from snapfeed.sinks import folder
from snapfeed.sources.export import NEW, OLD, SnapshotExport
from snapfeed.sources.pair import PairError, read_pair

log = logging.getLogger("snapfeed.parts")

PART = "__part"


def part_number(schema: T.StructType, keys: list[str], parts: int, source_types: dict[str, str]) -> Column:
    """A row's part, from 1: the same for rows with one key, and for equal rows without a key.

    A key with a NULL part never matches, so such rows spread by all their values.
    """
    plain = [qcol(f.name) for f in schema if not needs_conversion(f.dataType, source_types.get(f.name))]
    # Columns that are equal in several spellings are only parsed if there are no others.
    whole = F.xxhash64(*(plain or [comparable(qcol(f.name), f.dataType, source_types.get(f.name)) for f in schema]))
    if keys:
        whole = F.when(any_null(keys), whole).otherwise(F.xxhash64(*[qcol(k) for k in keys]))
    return (F.pmod(whole, F.lit(parts)) + 1).cast("int")


def parts_dir(out: str, plan: TablePlan) -> str:
    return f"{out.rstrip('/')}/parts/{B.table_dir(plan)}"


def split_side(side: DataFrame, plan: TablePlan, final: str, parts: int) -> DataFrame:
    """One snapshot split into part folders, written unless an earlier run finished it."""
    spark = side.sparkSession
    if not folder.exists(spark, final):
        number = part_number(side.schema, plan.key_columns, parts, {c.name: c.source_type for c in plan.columns})
        folder.write_table(side.withColumn(PART, number), final, partition_by=[PART])
    return spark.read.schema(T.StructType([*side.schema.fields, T.StructField(PART, T.IntegerType())])).parquet(final)


def backfill_in_parts(spark: SparkSession, root: str | SnapshotExport, out: str, schema_name: str, table_name: str,
                      parts: int = 16, options: B.BackfillOptions = B.BackfillOptions(),
                      parts_at_once: int = 4, stop_after: int | None = None) -> dict | None:
    """Backfill one table into ``out`` in ``parts``; returns its summary record.

    Run again into the same folder, it redoes only what was not finished, with
    the number of parts it began with; a finished table stays as it is. A part
    that fails stops no other, but the table is then reported as an error.
    ``stop_after`` ends the run after that many parts, with no record (None).
    """
    export = root if isinstance(root, SnapshotExport) else SnapshotExport(spark, root)
    plan = B.single_table_plans(export, schema_name, table_name)[0]
    final = f"{B.events_dir(out)}/{B.table_dir(plan)}"
    done = B.read_records(spark, out).get((schema_name, table_name))
    if done and done["outcome"] != B.ERROR:
        return done
    try:
        if folder.exists(spark, final):  # stopped between the events and the summary record
            n = folder.read_lines(spark, final).count()
        else:
            work = parts_dir(out, plan)
            n = _write_parts(export, plan, work, parts, options, parts_at_once, stop_after)
            if n is None:
                return None
            folder.commit(spark, f"{work}/events", final)
        record = B.outcome_record(plan, B.SENT if n else B.NO_DIFFERENCES, n, None)
    except Exception as exc:  # reported like any other table that fails
        log.exception("table %s failed", plan.qualified)
        record = B.outcome_record(plan, B.ERROR, 0, f"{type(exc).__name__}: {exc}")
    B.write_record(spark, out, record)
    return record


def _write_parts(export: SnapshotExport, plan: TablePlan, work: str, parts: int, options: B.BackfillOptions,
                 parts_at_once: int, stop_after: int | None) -> int | None:
    """Write every part that has no record yet; returns the table's events, or None if parts are left."""
    spark = export.spark
    if folder.exists(spark, f"{work}/plan.json"):
        parts = json.loads(folder.read_small_text(spark, f"{work}/plan.json"))["parts"]
    else:
        check = validate_pairs(export, [plan])[0]
        if not check.ok:
            raise PairError(check.message)
        folder.write_small_text(spark, f"{work}/plan.json", json.dumps({"parts": parts}))
    old, new = read_pair(export, plan.schema_name, plan.table_name, plan.column_names)
    old, new = split_side(old, plan, f"{work}/{OLD}", parts), split_side(new, plan, f"{work}/{NEW}", parts)

    def write(n: int) -> None:
        target, record = f"{work}/events/part={n}", f"{work}/done/{n}.json"
        if folder.exists(spark, target):  # stopped between the events and their record
            count = folder.read_lines(spark, target).count()
        else:
            seen = Observation(f"part-{n}")
            mine = [side.where(F.col(PART) == n).drop(PART) for side in (old, new)]
            values = B.events_between(*mine, plan, options).select("value").observe(seen, F.count(F.lit(1)).alias("n"))
            folder.write_lines(values, target, staging_root=f"{work}/_staging")
            count = int(seen.get["n"])
        folder.write_small_text(spark, record, json.dumps({"part": n, "events": count}))
        log.info("table %s: part %d of %d, %d events", plan.qualified, n, parts, count)

    todo = [n for n in range(1, parts + 1) if not folder.exists(spark, f"{work}/done/{n}.json")]
    now = todo if stop_after is None else todo[:stop_after]
    with ThreadPoolExecutor(parts_at_once) as pool:
        started = [pool.submit(write, n) for n in now]
    failures = [f.exception() for f in started if f.exception()]
    if failures:
        raise failures[0]
    if len(now) < len(todo):
        return None
    return sum(json.loads(folder.read_small_text(spark, f"{work}/done/{n}.json"))["events"] for n in range(1, parts + 1))


def read_part_events(spark: SparkSession, out: str, schema_name: str, table_name: str) -> DataFrame:
    """A finished table's events with the ``part`` that each belongs to."""
    path = f"{B.events_dir(out)}/{B.table_dir((schema_name, table_name))}"
    if not folder.exists(spark, path):
        return spark.createDataFrame([], "schema_name string, table_name string, op string, value string, part int")
    return B.routed(spark.read.schema("value string, part int").text(path), "part")
