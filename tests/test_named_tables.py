"""A backfill of named tables against one of the files behind them."""
import json
from collections import Counter

from snapfeed.jobs import backfill as B
from snapfeed.session import scratch_path
from snapfeed.sources.export import NEW, OLD, SnapshotExport
from snapfeed.sources.tables import CatalogTables, quoted


def events(spark, source):
    out = scratch_path(spark, "named")
    records = B.run_backfill(spark, source, out)
    rows = Counter((r.schema_name, r.table_name, r.op, json.dumps(json.loads(r.value), sort_keys=True))
                   for r in B.read_events(spark, out).collect())
    return {r["table_name"]: r["outcome"] for r in records}, rows


def test_named_tables_give_the_same_events_and_stay_as_they_are(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    export, tables = SnapshotExport(spark, root), CatalogTables(spark, root, old_suffix="_before")
    names = [("core", "accounts"), ("ledger", "postings"), ("core", "grants")]
    before = {}
    for schema, table in names:
        for side in (OLD, NEW):
            name = tables.table_name(schema, table, side)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{export.path(schema, table, side)}'")
            before[name] = spark.table(name).count()
    want_outcomes, want = events(spark, root)
    outcomes, got = events(spark, tables)
    assert got == Counter({k: n for k, n in want.items() if k[:2] in names})
    # Devices have no named tables here, which stops no other table.
    assert outcomes == want_outcomes | {"devices": B.ERROR}
    assert before == {name: spark.table(name).count() for name in before}


def test_names_are_quoted():
    assert quoted("core", "Audit `Notes`") == "`core`.`Audit ``Notes```"
