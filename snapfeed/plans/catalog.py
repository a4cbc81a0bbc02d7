"""Catalog queries: which tables, which key, which columns.

All of them answer for every table at once, as joins and aggregations over
the catalog tables (publications, columns, indexes). The catalog has one row
per table column and per index, so it is small next to the data; the only
thing collected to the Spark driver is one ``TablePlan`` per selected table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE = ["schema_name", "table_name"]
TEMPORAL = ["time", "timetz", "timestamp", "timestamptz"]
DEFAULT_PUBLICATIONS = ("pub_core", "pub_ledger", "pub_ops")
# Fractional-second digits assumed when a temporal column declares none.
DEFAULT_PRECISION = 6


def select_tables(publications: DataFrame, columns: DataFrame,
                  names: list[str] | tuple[str, ...]) -> DataFrame:
    """Tables named by any of ``names`` that the catalog holds, each once."""
    wanted = publications.where(F.col("pubname").isin(list(names))) if names else \
        publications.where(F.lit(False))
    known = columns.select(*TABLE).distinct()
    return wanted.select(*TABLE).distinct().join(known, TABLE, "left_semi")


def unresolved_tables(publications: DataFrame, columns: DataFrame) -> DataFrame:
    """Publication entries naming a table the catalog does not hold."""
    known = columns.select(*TABLE).distinct()
    return (publications.join(known, TABLE, "left_anti")
            .select("pubname", *TABLE))


def select_keys(indexes: DataFrame, columns: DataFrame) -> DataFrame:
    """Row identity per catalogued table.

    The primary key wins. Otherwise the unique, valid, non-partial,
    non-expression indexes compete, ranked by: replica identity first, then
    all key columns NOT NULL, then fewer columns, then lower index id. No
    candidate means the table is keyless (empty key, source 'none').
    """
    tables = columns.select(*TABLE).distinct()
    not_null = columns.select(*TABLE, "column_name", "not_null")

    # Whether every key column of an index is declared NOT NULL.
    idx_cols = indexes.select(*TABLE, "index_id",
                              F.explode_outer("key_columns").alias("column_name"))
    all_not_null = (idx_cols.join(not_null, TABLE + ["column_name"], "left")
                    .groupBy("index_id")
                    .agg(F.bool_and(F.coalesce("not_null", F.lit(False))).alias("all_not_null")))

    rank = F.struct(
        (~F.col("is_replica_identity")).alias("r1"),
        (~F.col("all_not_null")).alias("r2"),
        F.size("key_columns").alias("r3"),
        F.col("index_id").alias("r4"))
    primary = (indexes.where("is_primary")
               .groupBy(*TABLE)
               .agg(F.min_by("key_columns", "index_id").alias("primary_key")))
    unique = (indexes
              .where("is_unique AND is_valid AND NOT is_partial AND NOT is_expression "
                     "AND NOT is_primary AND size(key_columns) > 0")
              .join(all_not_null, "index_id")
              .groupBy(*TABLE)
              .agg(F.min_by("key_columns", rank).alias("unique_key")))
    empty = F.array().cast("array<string>")
    return (tables.join(primary, TABLE, "left").join(unique, TABLE, "left")
            .select(*TABLE,
                    F.coalesce("primary_key", "unique_key", empty).alias("key_columns"),
                    F.when(F.col("primary_key").isNotNull(), "primary")
                    .when(F.col("unique_key").isNotNull(), "unique")
                    .otherwise("none").alias("key_source")))


def profile_columns(columns: DataFrame, keys: DataFrame) -> DataFrame:
    """Per column: type, fractional-second precision, unit, and whether it is compared."""
    st = F.col("source_type")
    precision = F.when(st.isin(TEMPORAL),
                       F.coalesce(F.col("precision"), F.lit(DEFAULT_PRECISION)))
    unit = F.when(st.isin("time", "timestamp"),
                  F.when(precision <= 3, "ms").otherwise("us"))
    compared = ((F.col("key_source") != "none")
                & ~F.array_contains("key_columns", F.col("column_name")))
    return (columns.join(keys, TABLE, "left")
            .select(*TABLE, "column_name", "position", "source_type",
                    precision.cast("int").alias("precision"), unit.alias("unit"),
                    F.coalesce(compared, F.lit(False)).alias("compared")))


def plan_diffs(tables: DataFrame, keys: DataFrame, columns: DataFrame) -> DataFrame:
    """Key, diff kind and compared columns for each selected table."""
    ordered = (columns.groupBy(*TABLE)
               .agg(F.sort_array(F.collect_list(F.struct("position", "column_name")))
                    .alias("cols"))
               .select(*TABLE, F.transform("cols", lambda c: c["column_name"]).alias("cols")))
    k = F.col("key_columns")
    non_key = F.filter("cols", lambda c: ~F.array_contains(k, c))
    kind = (F.when(F.size(k) == 0, "keyless")
            .when(F.size(non_key) == 0, "keys_only").otherwise("keyed"))
    return (tables.join(keys, TABLE, "left").join(ordered, TABLE, "left")
            .select(*TABLE, k.alias("key_columns"), kind.alias("diff_kind"),
                    F.when(kind == "keyed", non_key)
                    .otherwise(F.array().cast("array<string>")).alias("compared_columns")))


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    position: int
    source_type: str
    precision: int | None
    not_null: bool


@dataclass
class TablePlan:
    """Everything the Spark driver needs to build one table's diff."""

    schema_name: str
    table_name: str
    key_columns: list[str]
    diff_kind: str
    columns: list[ColumnSpec] = field(default_factory=list)

    @property
    def qualified(self) -> str:
        return f"{self.schema_name}.{self.table_name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def compared_columns(self) -> list[str]:
        if self.diff_kind != "keyed":
            return []
        return [c for c in self.column_names if c not in self.key_columns]

    @property
    def types(self) -> dict[str, tuple[str, int | None]]:
        return {c.name: (c.source_type, c.precision) for c in self.columns}


def collect_plans(plans: DataFrame, columns: DataFrame) -> list[TablePlan]:
    """Collect the per-table plans; bounded by the catalog's size, not the data's."""
    cols = (columns.join(plans.select(*TABLE), TABLE, "left_semi")
            .groupBy(*TABLE)
            .agg(F.sort_array(F.collect_list(F.struct(
                "position", "column_name", "source_type", "precision", "not_null")))
                .alias("cols")))
    rows = plans.join(cols, TABLE, "left").orderBy(*TABLE).collect()
    out = []
    for r in rows:
        specs = [ColumnSpec(c["column_name"], c["position"], c["source_type"],
                            c["precision"], bool(c["not_null"])) for c in (r["cols"] or [])]
        out.append(TablePlan(r["schema_name"], r["table_name"], list(r["key_columns"] or []),
                             r["diff_kind"], specs))
    return out


# Collected plans per export catalog. The catalog of an export does not change
# while its files keep their modification stamps, so a plan is computed once.
_PLAN_CACHE: dict[tuple, list[TablePlan]] = {}


def cached_plans(export, key: tuple, compute) -> list[TablePlan]:
    full_key = (export.catalog_signature(), key)
    if full_key not in _PLAN_CACHE:
        _PLAN_CACHE[full_key] = compute()
    return [TablePlan(p.schema_name, p.table_name, list(p.key_columns), p.diff_kind,
                      list(p.columns)) for p in _PLAN_CACHE[full_key]]


def described_plan(columns: DataFrame, schema_name: str, table_name: str, key_columns: list[str]) -> TablePlan:
    """The plan of one table whose columns are described but whose key is only known to the caller."""
    kind = "keyed" if key_columns else "keyless"
    one = columns.dropDuplicates([*TABLE, "column_name"]).where(
        (F.col("schema_name") == schema_name) & (F.col("table_name") == table_name))
    specs = [ColumnSpec(c["column_name"], c["position"], c["source_type"], c["precision"], bool(c["not_null"]))
             for c in one.orderBy("position").collect()]
    if key_columns and {c.name for c in specs} <= set(key_columns):
        kind = "keys_only"
    return TablePlan(schema_name, table_name, key_columns, kind, specs)


def plans_for_publications(export, names=DEFAULT_PUBLICATIONS) -> list[TablePlan]:
    """Collected plans of the tables of the named publications."""
    return cached_plans(export, ("publications", tuple(names)),
                        lambda: collect_plans(plan_for_tables(export, names), export.columns()))


def plans_for_table(export, schema_name: str, table_name: str) -> list[TablePlan]:
    """Collected plan of one named table (empty if the catalog does not hold it)."""
    return cached_plans(export, ("table", schema_name, table_name),
                        lambda: collect_plans(plan_for_table(export, schema_name, table_name),
                                              export.columns()))


def plan_for_tables(export, names=DEFAULT_PUBLICATIONS) -> DataFrame:
    """``plan_diffs`` for the tables of the named publications in an export."""
    cols = export.columns()
    keys = select_keys(export.indexes(), cols)
    return plan_diffs(select_tables(export.publications(), cols, names), keys, cols)


def plan_for_table(export, schema_name: str, table_name: str) -> DataFrame:
    """``plan_diffs`` for one named table, whether or not it is published."""
    cols = export.columns()
    keys = select_keys(export.indexes(), cols)
    one = (cols.select(*TABLE).distinct()
           .where((F.col("schema_name") == schema_name) & (F.col("table_name") == table_name)))
    return plan_diffs(one, keys, cols)
