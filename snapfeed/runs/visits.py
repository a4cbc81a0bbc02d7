"""The backfill of site visits, a table of a second database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.jobs import backfill as B
from snapfeed.plans.catalog import described_plan
from snapfeed.runs.common import open_export
from snapfeed.session import scratch_path

VISITS = ("field", "visits")
KEY = ["site_id", "visit_no"]


def backfill_visits(spark: SparkSession, root: str, options: B.BackfillOptions = B.BackfillOptions()) -> DataFrame:
    """The change events of the site visits, written to an output folder, each with its visit's key.

    Their database has no index catalog, so the key is named here.
    """
    plan = described_plan(spark.read.parquet(f"{root}/visits_columns.parquet"), *VISITS, KEY)
    out = scratch_path(spark, "backfill-visits")
    B.run_backfill(spark, open_export(spark, root), out, options, plans=[plan])
    image = "struct<site_id: bigint, visit_no: bigint>"
    event = F.from_json("value", f"payload struct<op: string, before: {image}, after: {image}>")["payload"]
    return (B.read_events(spark, out).select(event.alias("event"), "value")
            .select("event.op", *(F.coalesce(F.col("event.after")[k], F.col("event.before")[k]).alias(k) for k in KEY), "value"))
