import json
import os
from collections import Counter
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from snapfeed.jobs import backfill as B
from snapfeed.jobs import initial_load, parts
from snapfeed.sinks import bus
from snapfeed.sinks import folder

COLS = ("schema_name string, table_name string, column_name string, position int, "
        "source_type string, precision int, not_null boolean")
IDX = ("schema_name string, table_name string, index_id long, key_columns array<string>, "
       "is_primary boolean, is_unique boolean, is_valid boolean, is_partial boolean, "
       "is_expression boolean, is_replica_identity boolean")
KEYED = "id long, name string, balance decimal(10,2)"
OLD = [(1, "a", Decimal("10.00")), (2, "b", Decimal("20.00")), (3, None, Decimal("30.00")),
       (4, "d", None), (5, "e", Decimal("50.00")), (7, None, None)]
NEW = [(1, "a", Decimal("10.00")), (2, "b", Decimal("25.50")), (3, "c", Decimal("30.00")),
       (4, None, None), (6, "f", Decimal("60.00")), (7, None, None)]


@pytest.fixture()
def export_dir(spark, tmp_dir):
    """A small export: one good table, an unchanged one and three that fail validation."""
    root = f"{tmp_dir}/export"

    def w(rows, schema, name):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    w(OLD, KEYED, "good_old")
    w(NEW, KEYED, "good_new")
    w(OLD, KEYED, "same_old")
    w(OLD, KEYED, "same_new")
    w(NEW, KEYED, "lonely_new")
    w(OLD, KEYED, "grown_old")
    w([r + ("x",) for r in NEW], KEYED + ", extra string", "grown_new")
    w(OLD, KEYED, "dup_old")
    w(NEW + [(6, "again", None)], KEYED, "dup_new")
    tables = ["good", "same", "lonely", "grown", "dup"]
    cols = []
    for t in tables:
        cols += [("s", t, "id", 1, "int8", None, True), ("s", t, "name", 2, "text", None, False),
                 ("s", t, "balance", 3, "numeric", None, False)]
    cols.append(("s", "grown", "extra", 4, "text", None, False))
    w(cols, COLS, "meta_columns")
    w([("s", t, i, ["id"], True, True, True, False, False, False) for i, t in enumerate(tables)],
      IDX, "meta_indexes")
    w([("pub", "s", t) for t in tables], "pubname string, schema_name string, table_name string",
      "meta_publications")
    return root


OPTIONS = B.BackfillOptions(publications=("pub",))


def test_run_isolates_failures_and_reports(spark, export_dir, tmp_dir):
    out = f"{tmp_dir}/out"
    records = {r["table_name"]: r for r in B.run_backfill(spark, export_dir, out, OPTIONS)}
    assert {t: (r["outcome"], r["events"]) for t, r in records.items()} == {
        "good": ("sent", 5), "same": ("no differences", 0), "lonely": ("error", 0),
        "grown": ("error", 0), "dup": ("error", 0)}
    assert "missing" in records["lonely"]["message"]
    assert "extra" in records["grown"]["message"]
    assert "repeated" in records["dup"]["message"]
    events = B.read_events(spark, out)
    assert Counter(r["op"] for r in events.collect()) == Counter({"u": 3, "c": 1, "d": 1})
    counts = {r["table_name"]: r["matches"] for r in B.published_counts(spark, out).collect()}
    assert all(counts.values()) and len(counts) == 5
    # Restarting a finished run changes nothing.
    before = sorted(r["value"] for r in B.read_events(spark, out).collect())
    B.resume_backfill(spark, export_dir, out, OPTIONS)
    assert sorted(r["value"] for r in B.read_events(spark, out).collect()) == before


def test_resume_replaces_partial_output(spark, export_dir, tmp_dir):
    full = f"{tmp_dir}/full"
    B.run_backfill(spark, export_dir, full, OPTIONS)
    want = Counter(json.dumps(json.loads(r["value"]), sort_keys=True)
                   for r in B.read_events(spark, full).collect())
    out = f"{tmp_dir}/stopped"
    B.run_backfill(spark, export_dir, out, OPTIONS, stop_after=0)
    # A writer stopped mid-table leaves part of its lines in staging (made up for the test).
    spark.createDataFrame([('{"partial": true}',)], "value string").write.text(
        f"{out}/_staging/leftover")
    B.resume_backfill(spark, export_dir, out, OPTIONS)
    got = Counter(json.dumps(json.loads(r["value"]), sort_keys=True)
                  for r in B.read_events(spark, out).collect())
    assert got == want


def test_single_unknown_table_is_an_error(spark, export_dir, tmp_dir):
    from snapfeed.sources.export import SnapshotExport
    plans = B.single_table_plans(SnapshotExport(spark, export_dir), "s", "nowhere")
    recs = B.run_backfill(spark, export_dir, f"{tmp_dir}/one", OPTIONS, plans=plans)
    assert recs[0]["outcome"] == "error"


def test_folder_write_is_atomic_and_readable_when_empty(spark, tmp_dir):
    final = f"{tmp_dir}/lines"
    folder.write_lines(spark.createDataFrame([], "value string"), final)
    assert folder.read_lines(spark, final).count() == 0
    with pytest.raises(FileExistsError):
        folder.write_lines(spark.createDataFrame([("x",)], "value string"), final)


class ListProducer:
    """Collects batches in a shared folder so the test can read them back."""

    def __init__(self, path, fail_first=0):
        self.path, self.fail_first, self.calls = path, fail_first, 0

    def send(self, batch):
        self.calls += 1
        if self.calls <= self.fail_first:
            raise ConnectionError("bus unavailable")
        os.makedirs(self.path, exist_ok=True)
        with open(os.path.join(self.path, f"{os.getpid()}-{id(self)}-{self.calls}.txt"), "w") as fh:
            fh.write(json.dumps([b.decode() for b in batch]))

    def close(self):
        pass


def test_bus_batches_by_size_and_retries(spark, tmp_dir):
    events = spark.createDataFrame([(f"e{i}",) for i in range(5)], "value string").coalesce(1)
    path = f"{tmp_dir}/bus"
    report = bus.publish(events, lambda: ListProducer(path, fail_first=1), max_batch_bytes=4,
                         retries=2, backoff_seconds=0).collect()
    assert [r["messages"] for r in report] == [2, 2, 1]
    assert report[0]["attempts"] == 2
    sent = []
    for name in sorted(os.listdir(path)):
        sent += json.load(open(os.path.join(path, name)))
    assert sorted(sent) == [f"e{i}" for i in range(5)]


def test_bus_rejects_event_larger_than_a_batch(spark, tmp_dir):
    events = spark.createDataFrame([("x" * 50,)], "value string")
    with pytest.raises(Exception, match="EventTooLarge|exceeds"):
        bus.publish(events, lambda: ListProducer(f"{tmp_dir}/big"), max_batch_bytes=10).collect()


@pytest.mark.parametrize("limit,good", [(1_048_576, "sent"), (1, "error")])
def test_each_table_is_sent_on_its_own(spark, export_dir, tmp_dir, limit, good):
    target = f"{tmp_dir}/bus-{limit}"
    B.send_backfill(spark, export_dir, f"{tmp_dir}/sent-{limit}", lambda: bus.FolderProducer(target), OPTIONS, limit)
    got = {r["table_name"]: r for r in B.summary(spark, f"{tmp_dir}/sent-{limit}").collect()}
    assert {t: r["outcome"] for t, r in got.items()} == {
        "good": good, "same": "no differences", "lonely": "error", "grown": "error", "dup": "error"}
    if good == "sent":
        assert spark.read.text(target).count() == got["good"]["events"] > 0


def events_of(df):
    return Counter(json.dumps(json.loads(r["value"]), sort_keys=True) for r in df.select("value").collect())


@pytest.mark.parametrize("table", [("ledger", "postings"), ("core", "accounts"), ("ops", "devices"), ("core", "grants")])
def test_parts_give_the_events_of_the_whole_table(spark, data_dir, tmp_dir, table):
    root = f"{data_dir}/sf0.001"
    export = B.SnapshotExport(spark, root)
    plans = B.single_table_plans(export, *table)
    B.run_backfill(spark, root, f"{tmp_dir}/whole", plans=plans)
    record = parts.backfill_in_parts(spark, root, f"{tmp_dir}/parts", *table, parts=3)
    got = parts.read_part_events(spark, f"{tmp_dir}/parts", *table)
    assert events_of(got) == events_of(B.read_events(spark, f"{tmp_dir}/whole"))
    assert record["events"] == got.count() > 0 and record["outcome"] == "sent"
    assert {r["part"] for r in got.select("part").distinct().collect()} <= {1, 2, 3}


def test_parts_resume_only_what_is_missing(spark, export_dir, tmp_dir):
    def written():
        files = spark.read.text(f"{tmp_dir}/parts/parts/s.good/events").select("_metadata.file_path", "_metadata.file_modification_time")
        return {tuple(r) for r in files.distinct().collect()}

    out = f"{tmp_dir}/parts"
    assert parts.backfill_in_parts(spark, export_dir, out, "s", "good", parts=4, parts_at_once=1, stop_after=3) is None
    assert not folder.exists(spark, f"{B.events_dir(out)}/s.good")  # no half table is visible
    before = written()
    # What a killed writer leaves is never read; another number of parts does not count any more.
    spark.range(3).select(F.lit("left over").alias("value")).write.text(f"{out}/parts/s.good/_staging/killed")
    record = parts.backfill_in_parts(spark, export_dir, out, "s", "good", parts=9)
    assert (record["outcome"], record["events"]) == ("sent", 5)
    got = parts.read_part_events(spark, out, "s", "good")
    assert got.count() == 5 and got.agg(F.max("part")).first()[0] <= 4
    after = {(r[0].split("/")[-1], r[1]) for r in spark.read.text(f"{B.events_dir(out)}/s.good").select(
        "_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}
    assert {(path.split("/")[-1], at) for path, at in before} <= after
    assert parts.backfill_in_parts(spark, export_dir, out, "s", "good") == record


@pytest.mark.parametrize("table, part_of_message", [("dup", "repeated"), ("lonely", "missing"), ("nowhere", "missing")])
def test_parts_report_a_table_that_cannot_be_compared(spark, export_dir, tmp_dir, table, part_of_message):
    record = parts.backfill_in_parts(spark, export_dir, f"{tmp_dir}/parts", "s", table)
    assert record["outcome"] == "error" and part_of_message in record["message"]
    assert parts.read_part_events(spark, f"{tmp_dir}/parts", "s", table).count() == 0


def test_equal_rows_share_a_part(spark):
    rows = spark.createDataFrame([(0.0, '{"a": 1, "b": 2}'), (-0.0, '{"b":2,"a":1.0}')], "x double, doc string")
    for columns in (["x", "doc"], ["doc"]):
        side = rows.select(columns)
        number = parts.part_number(side.schema, [], 1000, {"doc": "json"})
        assert side.select(number).distinct().count() == 1


def test_initial_load_sends_every_new_row_once(spark, export_dir, tmp_dir):
    out = f"{tmp_dir}/load"
    records = {r["table_name"]: r for r in initial_load.run_initial_load(spark, export_dir, out, OPTIONS)}
    assert {t: (r["outcome"], r["events"]) for t, r in records.items()} == {
        "good": ("sent", 6), "same": ("sent", 6), "lonely": ("sent", 6), "grown": ("sent", 6), "dup": ("error", 0)}
    got = initial_load.read_snapshot_events(spark, out).collect()
    assert Counter(r["snapshot"] for r in got) == {"last": 1, "true": 23} and {r["op"] for r in got} == {"c"}
    good = sorted((json.loads(r["after_json"]) for r in got if r["table_name"] == "good"), key=lambda r: r["id"])
    assert [(r["id"], r["name"], r["balance"] and Decimal(r["balance"])) for r in good] == NEW
    initial_load.run_initial_load(spark, export_dir, out, OPTIONS)  # a finished table is not loaded again
    assert initial_load.read_snapshot_events(spark, out).count() == 24


def test_initial_load_marks_one_of_equal_rows(spark, data_dir, tmp_dir):
    export = B.SnapshotExport(spark, f"{data_dir}/sf0.001")
    plan = B.single_table_plans(export, "ledger", "postings")[0]
    rows = spark.createDataFrame([export.new("ledger", "postings").first()] * 5, export.new("ledger", "postings").schema)
    rows.repartition(2).write.parquet(f"{tmp_dir}/equal")
    events = initial_load.snapshot_events(spark.read.parquet(f"{tmp_dir}/equal"), plan, B.BackfillOptions(), True)
    found = Counter(json.loads(r["value"])["payload"]["source"]["snapshot"] for r in events.collect())
    assert found == {"last": 1, "true": 4}
