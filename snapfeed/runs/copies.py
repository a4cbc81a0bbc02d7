"""Keep a consumer's copies of all published tables current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.functions.events import JSON_OPTIONS
from snapfeed.functions.images import encode_image
from snapfeed.operators.copies import whole_key
from snapfeed.operators.diff import image
from snapfeed.plans.catalog import DEFAULT_PUBLICATIONS, TablePlan, plans_for_publications
from snapfeed.runs.common import open_export
from snapfeed.session import scratch_path
from snapfeed.sinks.folder import write_table
from snapfeed.sources.export import SnapshotExport
from snapfeed.streaming.copies import current_copies, start_following

FEEDS = ("feed_raw", "feed_tables")


def snapshot_images(export: SnapshotExport, plan: TablePlan) -> DataFrame:
    """Every row of the new snapshot as events show it, with its key."""
    table = export.new(plan.schema_name, plan.table_name)
    row = encode_image(image(plan.column_names), [table.schema[c] for c in plan.column_names], plan.types)
    key = F.array(*(F.col("row")[k].cast("string") for k in plan.key_columns)).cast("array<string>")
    return table.select(row.alias("row")).select(
        F.lit(plan.schema_name).alias("schema_name"), F.lit(plan.table_name).alias("table_name"),
        whole_key(key).alias("key"), F.to_json("row", JSON_OPTIONS).alias("image"))


def sync_consumer_tables(spark: SparkSession, root: str, publications: tuple[str, ...] = DEFAULT_PUBLICATIONS,
                         work: str | None = None) -> DataFrame:
    """All published tables as the live events leave them: distinct rows and their number.

    A consumer starts from the new snapshot and follows the events of every
    table as a stream. ``work`` holds the stream's checkpoint and what it has
    logged; given again, it goes on from there. The current copies are written
    to a new folder each time.
    """
    export = open_export(spark, root)
    plans = plans_for_publications(export, publications)
    tables = spark.createDataFrame([(p.schema_name, p.table_name, p.key_columns) for p in plans],
                                   "schema_name string, table_name string, key_columns array<string>")
    work = work or scratch_path(spark, "consumer")
    start_following({name: export.feed_stream(name=name) for name in FEEDS}, tables,
                    f"{work}/log", f"{work}/checkpoint").awaitTermination()
    start = reduce(DataFrame.unionByName, (snapshot_images(export, p) for p in plans))
    out = scratch_path(spark, "consumer-tables")
    current = current_copies(start, f"{work}/log")
    write_table(current, out, partition_by=["schema_name", "table_name"])
    return spark.read.schema(current.schema).parquet(out).select(*current.columns)
