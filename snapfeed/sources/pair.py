"""Read one table from both snapshots, projected to the new snapshot's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapfeed.names import qcol
from snapfeed.sources.export import NEW, OLD, SnapshotExport


class PairError(Exception):
    """A snapshot pair that cannot be diffed: a side is missing or columns drifted."""

    def __init__(self, message: str, missing_side: str | None = None,
                 added_columns: list[str] | None = None):
        super().__init__(message)
        self.missing_side = missing_side
        self.added_columns = added_columns or []


def missing_side(export: SnapshotExport, schema_name: str, table_name: str) -> str | None:
    has_old = export.has_side(schema_name, table_name, OLD)
    has_new = export.has_side(schema_name, table_name, NEW)
    if has_old and has_new:
        return None
    if not has_old and not has_new:
        return "both"
    return OLD if not has_old else NEW


def project_pair(old: DataFrame, new: DataFrame, columns: list[str]
                 ) -> tuple[DataFrame, DataFrame]:
    """Project both sides to ``columns`` with the new side's types.

    Columns only the old side holds are dropped; a column the old side lacks
    (or the new side lacks) is an error raised before any job runs.
    """
    new_types = {f.name: f.dataType for f in new.schema.fields}
    old_names = set(old.columns)
    lacking_new = [c for c in columns if c not in new_types]
    if lacking_new:
        raise PairError(f"new side lacks columns {lacking_new}")
    added = [c for c in columns if c not in old_names]
    if added:
        raise PairError(f"old side lacks columns {added}", added_columns=added)
    old_types = {f.name: f.dataType for f in old.schema.fields}
    old_cols = [qcol(c) if old_types[c] == new_types[c]
                else qcol(c).cast(new_types[c]).alias(c) for c in columns]
    return old.select(*old_cols), new.select(*[qcol(c) for c in columns])


def read_pair(export: SnapshotExport, schema_name: str, table_name: str,
              columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides of a table; ``columns`` defaults to the new side's columns."""
    side = missing_side(export, schema_name, table_name)
    if side:
        raise PairError(f"{schema_name}.{table_name}: {side} snapshot missing",
                        missing_side=side)
    old = export.old(schema_name, table_name)
    new = export.new(schema_name, table_name)
    return project_pair(old, new, columns or list(new.columns))
