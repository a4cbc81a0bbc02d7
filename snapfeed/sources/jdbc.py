"""Read snapshots straight from the two restored databases over JDBC.

Each table is read with a sub-query that selects the catalog's columns and
turns types without an exact Spark match (time, timetz, interval, xml, json,
money, enums and other user types) into text, which the encoders then
handle as tagged text. Reads are split into ``num_partitions`` ranges of an
integer key column, each range fetched ``fetchsize`` rows at a time, so both
sides load in parallel across executors. The database driver must be on the
classpath; none ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.plans.catalog import ColumnSpec, TablePlan

# Source types Spark reads natively over JDBC; everything else is cast to text.
NATIVE_TYPES = ("int2", "int4", "int8", "float4", "float8", "numeric", "decimal", "bool",
                "text", "varchar", "bpchar", "date", "timestamp", "timestamptz", "bytea",
                "_text", "_int4", "_int8")
INTEGER_TYPES = ("int2", "int4", "int8")


def ident(name: str) -> str:
    """A double-quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def select_item(c: ColumnSpec) -> str:
    if c.source_type in NATIVE_TYPES:
        return ident(c.name)
    return f"CAST({ident(c.name)} AS text) AS {ident(c.name)}"


def table_query(plan: TablePlan) -> str:
    cols = ", ".join(select_item(c) for c in plan.columns)
    return f"(SELECT {cols} FROM {ident(plan.schema_name)}.{ident(plan.table_name)}) AS t"


def partition_column(plan: TablePlan) -> str | None:
    """The first integer key column, usable for range-split reads."""
    types = {c.name: c.source_type for c in plan.columns}
    for k in plan.key_columns:
        if types.get(k) in INTEGER_TYPES:
            return k
    return None


def read_table(spark: SparkSession, url: str, plan: TablePlan, properties: dict[str, str],
               num_partitions: int = 64, fetchsize: int = 10_000,
               bounds: tuple[int, int] | None = None) -> DataFrame:
    """One side of a table; split by range when an integer key and bounds are known."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table_query(plan))
              .option("fetchsize", str(fetchsize)).options(**properties))
    part = partition_column(plan)
    if part and bounds:
        reader = (reader.option("partitionColumn", part).option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1])).option("numPartitions", str(num_partitions)))
    return reader.load()


def read_parts(spark: SparkSession, url: str, plan: TablePlan, properties: dict[str, str],
               conditions: list[str]) -> DataFrame:
    """One side of a table, a task for each row filter (see ``snapfeed.sources.split``)."""
    return spark.read.jdbc(url, table_query(plan), predicates=conditions, properties=properties)


def read_pair_jdbc(spark: SparkSession, old_url: str, new_url: str, plan: TablePlan,
                   properties: dict[str, str], num_partitions: int = 64,
                   fetchsize: int = 10_000, bounds: tuple[int, int] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Both snapshot sides of a table, read in parallel ranges."""
    old = read_table(spark, old_url, plan, properties, num_partitions, fetchsize, bounds)
    new = read_table(spark, new_url, plan, properties, num_partitions, fetchsize, bounds)
    return old, new


def _quoted(name: str):
    return F.concat(F.lit('"'), F.replace(F.col(name), F.lit('"'), F.lit('""')), F.lit('"'))


def read_plans(columns: DataFrame, keys: DataFrame, num_partitions: int = 64,
               fetchsize: int = 10_000) -> DataFrame:
    """Per catalogued table, the JDBC read it gets: sub-query, split column, sizes."""
    native = F.col("source_type").isin(*NATIVE_TYPES)
    q = F.concat(F.lit('"'), F.replace(F.col("column_name"), F.lit('"'), F.lit('""')), F.lit('"'))
    item = F.when(native, q).otherwise(F.concat(F.lit("CAST("), q, F.lit(" AS text) AS "), q))
    per_table = (columns.groupBy("schema_name", "table_name")
                 .agg(F.sort_array(F.collect_list(F.struct("position", item.alias("item"),
                                                           "column_name", "source_type")))
                      .alias("cols")))
    select_sql = F.concat(F.lit("(SELECT "),
                          F.array_join(F.transform("cols", lambda x: x["item"]), ", "),
                          F.lit(" FROM "), _quoted("schema_name"), F.lit("."),
                          _quoted("table_name"), F.lit(") AS t"))
    int_keys = F.filter(
        F.col("key_columns"),
        lambda k: F.exists("cols", lambda x: (x["column_name"] == k)
                           & x["source_type"].isin(*INTEGER_TYPES)))
    return (per_table.join(keys, ["schema_name", "table_name"], "left")
            .select("schema_name", "table_name", select_sql.alias("dbtable"),
                    F.get(int_keys, 0).alias("partition_column"),
                    F.lit(num_partitions).alias("num_partitions"),
                    F.lit(fetchsize).alias("fetchsize")))
