"""Shared plumbing for the ready-made jobs: loading a table with its plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfeed.plans.catalog import TablePlan, plans_for_table
from snapfeed.sources.export import SnapshotExport
from snapfeed.plans.validate import repeated_keys
from snapfeed.sources.pair import PairError, read_pair

ACCOUNTS = ("core", "accounts")
POSTINGS = ("ledger", "postings")
GRANTS = ("core", "grants")
DEVICES = ("ops", "devices")


def open_export(spark: SparkSession, root: str) -> SnapshotExport:
    return SnapshotExport(spark, root)


def table_plan(export: SnapshotExport, schema_name: str, table_name: str) -> TablePlan:
    plans = plans_for_table(export, schema_name, table_name)
    if not plans:
        raise KeyError(f"{schema_name}.{table_name} is not in the catalog")
    return plans[0]


def load_table(spark: SparkSession, root: str, table: tuple[str, str], check_keys: bool = True
               ) -> tuple[TablePlan, DataFrame, DataFrame]:
    """The table's plan and both snapshot sides projected to its catalog columns.

    ``check_keys`` refuses a keyed table with repeated keys; jobs that repeated
    keys cannot mislead leave it out and save a pass over the keys.
    """
    export = open_export(spark, root)
    plan = table_plan(export, *table)
    old, new = read_pair(export, plan.schema_name, plan.table_name, plan.column_names)
    if check_keys and plan.diff_kind == "keyed":
        # A repeated key would pair every old row with every new row of that key.
        dup_old, dup_new = repeated_keys(old, new, plan.key_columns)
        if dup_old or dup_new:
            raise PairError(f"{plan.qualified}: repeated key values (old {dup_old}, "
                            f"new {dup_new}); see the duplicate key report")
    return plan, old, new


def source_types(plan: TablePlan) -> dict[str, str]:
    return {c.name: c.source_type for c in plan.columns}
