"""Checks on a snapshot pair before it is diffed.

A pair fails when a side is missing, when the old side lacks a column of the
new side (an added column), or when a non-NULL key value is held by more than
one row on a side (files carry no constraints, so uniqueness must be
checked). Columns only the old side holds (dropped columns) are reported but
do not fail. Key checks shuffle only the key columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.names import qcol
from snapfeed.operators.diff import any_null
from snapfeed.plans.catalog import TablePlan
from snapfeed.sources.export import NEW, OLD, SnapshotExport
from snapfeed.sources.pair import missing_side


@dataclass
class Validation:
    schema_name: str
    table_name: str
    missing_side: str | None = None
    added_columns: list[str] = field(default_factory=list)
    dropped_columns: list[str] = field(default_factory=list)
    repeated_keys_old: int = 0
    repeated_keys_new: int = 0
    new_lacks: list[str] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return (self.missing_side is None and not self.added_columns and not self.new_lacks
                and self.repeated_keys_old == 0 and self.repeated_keys_new == 0)

    @property
    def message(self) -> str | None:
        if self.ok:
            return None
        parts = []
        if self.missing_side:
            parts.append(f"snapshot missing: {self.missing_side}")
        if self.new_lacks:
            parts.append(f"new snapshot lacks catalog columns {self.new_lacks}")
        if self.added_columns:
            parts.append(f"old snapshot lacks columns {self.added_columns}")
        if self.repeated_keys_old or self.repeated_keys_new:
            parts.append(f"repeated key values: old {self.repeated_keys_old}, "
                         f"new {self.repeated_keys_new}")
        return "; ".join(parts)


def key_value_json(keys: list[str]) -> Column:
    """The key as a JSON array in key order: numbers as numbers, text as strings."""
    return F.to_json(F.array(*[qcol(k).cast("variant") for k in keys]))


def repeated_keys(old: DataFrame, new: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Distinct non-NULL key values held by more than one row, per side."""
    got = {r["side"]: r["n"] for r in _repeated_key_counts(old, new, keys).collect()}
    return got.get(OLD, 0), got.get(NEW, 0)


def _repeated_key_counts(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``side, n``: distinct non-NULL key values held by more than one row, per side."""
    sides = (old.select(F.lit(OLD).alias("side"), *[qcol(k) for k in keys])
             .unionByName(new.select(F.lit(NEW).alias("side"), *[qcol(k) for k in keys]))
             .where(~any_null(keys)))
    return (sides.groupBy("side", *[qcol(k) for k in keys]).count()
            .where(F.col("count") > 1).groupBy("side").agg(F.count(F.lit(1)).alias("n")))


def _metadata_checks(export: SnapshotExport, plan: TablePlan):
    """Checks that need no job: sides present, columns added or dropped."""
    v = Validation(plan.schema_name, plan.table_name)
    v.missing_side = missing_side(export, plan.schema_name, plan.table_name)
    if v.missing_side:
        return v, None
    old = export.old(plan.schema_name, plan.table_name)
    new = export.new(plan.schema_name, plan.table_name)
    old_cols, new_cols = list(old.columns), list(new.columns)
    v.new_lacks = [c for c in plan.column_names if c not in new_cols]
    v.added_columns = [c for c in plan.column_names if c in new_cols and c not in old_cols]
    v.dropped_columns = sorted(c for c in old_cols if c not in new_cols)
    keys = plan.key_columns
    if keys and all(k in old_cols and k in new_cols for k in keys):
        return v, _repeated_key_counts(old, new, keys)
    return v, None


def validate_pairs(export: SnapshotExport, plans: list[TablePlan]) -> list[Validation]:
    """Validate many tables; all key checks run as one job with concurrent stages."""
    out, parts = [], []
    for plan in plans:
        v, counts = _metadata_checks(export, plan)
        out.append(v)
        if counts is not None:
            parts.append(counts.select(F.lit(len(out) - 1).alias("i"), "side", "n"))
    if parts:
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        for r in union.collect():
            if r["side"] == OLD:
                out[r["i"]].repeated_keys_old = r["n"]
            else:
                out[r["i"]].repeated_keys_new = r["n"]
    return out


def validate_pair(export: SnapshotExport, plan: TablePlan) -> Validation:
    return validate_pairs(export, [plan])[0]


def validation_row(v: Validation) -> dict:
    return {"schema_name": v.schema_name, "table_name": v.table_name,
            "missing_side": v.missing_side, "added_columns": v.added_columns,
            "dropped_columns": v.dropped_columns,
            "repeated_keys_old": v.repeated_keys_old, "repeated_keys_new": v.repeated_keys_new,
            "ok": v.ok}


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL key values held by more than one row: ``key_value, rows``."""
    return (df.where(~any_null(keys)).groupBy(*[qcol(k) for k in keys])
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(key_value_json(keys).alias("key_value"), "rows"))
