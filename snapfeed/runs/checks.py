"""Checks over the selected tables: validation, key quality, change counts and replay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators.diff import any_null, change_counts, diff_table
from snapfeed.operators.reconcile import replay_check
from snapfeed.plans.catalog import DEFAULT_PUBLICATIONS, plans_for_publications
from snapfeed.plans.validate import duplicate_keys, validate_pairs, validation_row
from snapfeed.runs.common import open_export
from snapfeed.sources.export import NEW, OLD
from snapfeed.sources.pair import PairError, read_pair

VALIDATION_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("missing_side", T.StringType()),
    T.StructField("added_columns", T.ArrayType(T.StringType())),
    T.StructField("dropped_columns", T.ArrayType(T.StringType())),
    T.StructField("repeated_keys_old", T.LongType()),
    T.StructField("repeated_keys_new", T.LongType()),
    T.StructField("ok", T.BooleanType())])


def _plans(spark, root, publications=DEFAULT_PUBLICATIONS):
    export = open_export(spark, root)
    return export, plans_for_publications(export, publications)


def readable_pairs(export, plans):
    """(plan, old, new, keys_repeat) for every planned table that can be diffed.

    Only tables with a missing side or columns the old side lacks are left
    out. ``keys_repeat`` tells whether a keyed table has repeated key values,
    whose rows the diff then pairs one by one.
    """
    keyed = [p for p in plans if p.diff_kind == "keyed"]
    repeated = {id(p) for p, v in zip(keyed, validate_pairs(export, keyed))
                if v.repeated_keys_old or v.repeated_keys_new}
    for p in plans:
        try:
            old, new = read_pair(export, p.schema_name, p.table_name, p.column_names)
        except PairError:
            continue
        yield p, old, new, id(p) in repeated


def _union(parts: list[DataFrame], empty_schema: str, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], empty_schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def validate_snapshot_pair(spark: SparkSession, root: str) -> DataFrame:
    """Per selected table: missing sides, added and dropped columns, repeated keys."""
    export, plans = _plans(spark, root)
    rows = [validation_row(v) for v in validate_pairs(export, plans)]
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def diff_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Change rows per selected table and operation, after each table's own diff."""
    export, plans = _plans(spark, root)
    parts = []
    for p, old, new, keys_repeat in readable_pairs(export, plans):
        st = {c.name: c.source_type for c in p.columns}
        counts = change_counts(old, new, p.key_columns, p.diff_kind, p.compared_columns, st, keys_repeat)
        parts.append(counts.select(F.lit(p.schema_name).alias("schema_name"),
                                   F.lit(p.table_name).alias("table_name"), "op", "changes"))
    return _union(parts, "schema_name string, table_name string, op string, changes long", spark)


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per keyed table and side: rows whose key has a NULL part (always a d plus a c)."""
    export, plans = _plans(spark, root)
    parts = []
    for p in plans:
        if not p.key_columns:
            continue
        for side in (OLD, NEW):
            if not export.has_side(p.schema_name, p.table_name, side):
                continue
            df = export.side(p.schema_name, p.table_name, side)
            parts.append(df.agg(F.count_if(any_null(p.key_columns)).alias("rows"))
                         .select(F.lit(p.schema_name).alias("schema_name"),
                                 F.lit(p.table_name).alias("table_name"),
                                 F.lit(side).alias("side"), "rows"))
    return _union(parts, "schema_name string, table_name string, side string, rows long", spark)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL key values held by more than one row on a side, per keyed table."""
    export, plans = _plans(spark, root)
    parts = []
    for p in plans:
        if not p.key_columns:
            continue
        for side in (OLD, NEW):
            if not export.has_side(p.schema_name, p.table_name, side):
                continue
            df = export.side(p.schema_name, p.table_name, side)
            parts.append(duplicate_keys(df, p.key_columns).select(
                F.lit(p.schema_name).alias("schema_name"), F.lit(p.table_name).alias("table_name"),
                F.lit(side).alias("side"), "key_value", "rows"))
    return _union(parts, "schema_name string, table_name string, side string, "
                         "key_value string, rows long", spark)


def replay_verification(spark: SparkSession, root: str) -> DataFrame:
    """Per selected table: does old minus before images plus after images give new?"""
    export, plans = _plans(spark, root)
    parts = []
    for p, old, new, keys_repeat in readable_pairs(export, plans):
        st = {c.name: c.source_type for c in p.columns}
        changes = diff_table(old, new, p.key_columns, p.diff_kind, p.compared_columns, st, keys_repeat)
        parts.append(replay_check(old, new, changes, st).select(
            F.lit(p.schema_name).alias("schema_name"), F.lit(p.table_name).alias("table_name"),
            "old_rows", "new_rows", "before_images", "after_images", "matches"))
    return _union(parts, "schema_name string, table_name string, old_rows long, new_rows long, "
                         "before_images long, after_images long, matches boolean", spark)


# SQL stating the expected result (DuckDB, tables registered as views under their names).

NULL_KEY_ROW_COUNTS_SQL = """
SELECT 'core' AS schema_name, 'accounts' AS table_name, 'old' AS side,
       count(*) FILTER (WHERE account_id IS NULL) AS rows FROM accounts_old
UNION ALL SELECT 'core', 'accounts', 'new', count(*) FILTER (WHERE account_id IS NULL) FROM accounts_new
UNION ALL SELECT 'core', 'grants', 'old',
       count(*) FILTER (WHERE account_id IS NULL OR role_code IS NULL OR scope IS NULL) FROM grants_old
UNION ALL SELECT 'core', 'grants', 'new',
       count(*) FILTER (WHERE account_id IS NULL OR role_code IS NULL OR scope IS NULL) FROM grants_new
UNION ALL SELECT 'ops', 'devices', 'old', count(*) FILTER (WHERE serial_no IS NULL) FROM devices_old
UNION ALL SELECT 'ops', 'devices', 'new', count(*) FILTER (WHERE serial_no IS NULL) FROM devices_new
"""
