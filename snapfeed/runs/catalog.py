"""Catalog jobs: which tables a backfill covers and how each is diffed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfeed.plans import catalog as C
from snapfeed.runs.common import open_export
from snapfeed.sources.export import NEW, OLD
from snapfeed.sources.split import split_table


def select_publication_tables(spark: SparkSession, root: str,
                              publications=C.DEFAULT_PUBLICATIONS) -> DataFrame:
    """Tables named by any of the publications that the catalog holds, each once."""
    export = open_export(spark, root)
    return C.select_tables(export.publications(), export.columns(), publications)


def unresolved_publication_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publication entries naming a table the catalog does not hold."""
    export = open_export(spark, root)
    return C.unresolved_tables(export.publications(), export.columns())


def select_table_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogued table's row identity and where it comes from."""
    export = open_export(spark, root)
    return C.select_keys(export.indexes(), export.columns())


def profile_table_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each column's type, fractional-second precision and unit, and whether it is compared."""
    export = open_export(spark, root)
    cols = export.columns()
    return C.profile_columns(cols, C.select_keys(export.indexes(), cols))


def read_snapshot_jdbc(spark: SparkSession, root: str, num_partitions: int = 64,
                       fetchsize: int = 10_000) -> DataFrame:
    """Per catalogued table, the parallel JDBC read of its snapshots: query and split."""
    from snapfeed.sources.jdbc import read_plans

    export = open_export(spark, root)
    cols = export.columns()
    return read_plans(cols, C.select_keys(export.indexes(), cols), num_partitions, fetchsize)


def split_table_reads(spark: SparkSession, root: str, parts: int = 8,
                      publications=C.DEFAULT_PUBLICATIONS) -> DataFrame:
    """Row filters by which readers load both snapshots of each selected table in even parts.

    A filter goes into ``snapfeed.sources.jdbc.read_parts``. One row per table, side and part.
    """
    export = open_export(spark, root)
    found = []
    for plan in C.plans_for_publications(export, publications):
        for side in (OLD, NEW):
            if export.has_side(plan.schema_name, plan.table_name, side):
                table = export.side(plan.schema_name, plan.table_name, side)
                split = split_table(table, [k for k in plan.key_columns if k in table.columns], parts)
                total = sum(rows for _, _, rows in split)
                found += [(plan.schema_name, plan.table_name, side, *part, total) for part in split]
    return spark.createDataFrame(found, "schema_name string, table_name string, side string, part_no int, "
                                        "condition string, rows long, side_rows long")


def plan_table_diffs(spark: SparkSession, root: str,
                     publications=C.DEFAULT_PUBLICATIONS) -> DataFrame:
    """Key, diff kind and compared columns of each selected table."""
    return C.plan_for_tables(open_export(spark, root), publications)


# SQL stating the expected result (DuckDB, tables registered as views under their names).

PUBLISHED_TABLES_SQL = """
SELECT DISTINCT p.schema_name, p.table_name
FROM meta_publications p
WHERE p.pubname IN ('pub_core', 'pub_ledger', 'pub_ops')
  AND EXISTS (SELECT 1 FROM meta_columns c
              WHERE c.schema_name = p.schema_name AND c.table_name = p.table_name)
"""

UNRESOLVED_PUBLICATION_ENTRIES_SQL = """
SELECT p.pubname, p.schema_name, p.table_name
FROM meta_publications p
WHERE NOT EXISTS (SELECT 1 FROM meta_columns c
                  WHERE c.schema_name = p.schema_name AND c.table_name = p.table_name)
"""
