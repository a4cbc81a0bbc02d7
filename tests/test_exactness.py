"""Cases in which rows, changes or tables could go missing without an error."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from snapfeed.functions import encode as E
from snapfeed.jobs import backfill as B
from snapfeed.operators import reconcile as R
from snapfeed.operators.diff import diff_keyed, diff_keys_only
from tests.test_backfill import COLS, IDX, KEYED, NEW, OLD


@pytest.mark.parametrize("parts", [1, 7])
def test_equal_rows_with_a_null_key_part_all_count(spark, parts):
    rows = spark.range(8194).select(F.lit(1).alias("a"), F.lit(None).cast("string").alias("b"))
    none = spark.createDataFrame([], rows.schema)
    assert diff_keys_only(rows.repartition(parts), none).where("op = 'd'").count() == 8194


def test_rows_with_repeated_keys_are_compared_whole(spark):
    old = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "x")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (1, "d"), (2, "x")], "k int, v string")
    changes = diff_keyed(old, new, ["k"], keys_repeat=True)
    assert sorted((r["op"], r["k"], (r["after"] or r["before"])["v"]) for r in changes.collect()) == [
        ("c", 1, "d"), ("d", 1, "b"), ("d", 1, "c")]
    assert R.replay_check(old, new, changes).first()["matches"]


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz", "array<timestamp_ntz>"])
def test_a_change_of_one_microsecond_is_found(spark, kind):
    def table(micros):
        at = F.lit(dt.datetime(2026, 5, 1, 1, 2, 3, micros).isoformat(" ")).cast(kind.removeprefix("array<").removesuffix(">"))
        return spark.range(100).select("id", (F.array(at) if "array" in kind else at).alias("at"))

    old, new = table(123_456), table(123_456).where("id != 70").union(table(123_457).where("id = 70"))
    assert [r["id"] for r in R.bisection_diff(old, new, "id").collect()] == [70]
    assert R.estimated_changes(old, new, ["id"], "keyed").first()["estimate"] == 1


def test_the_top_key_of_a_huge_range_is_compared(spark):
    rows = lambda v: spark.createDataFrame([(0, "a"), (16 ** 13, v)], "id long, v string")
    assert [r["id"] for r in R.bisection_diff(rows("a"), rows("b"), "id").collect()] == [16 ** 13]


def test_impossible_times_and_bare_dates(spark):
    df = spark.createDataFrame([("25:99:99",), ("23:59:59",)], "t string")
    assert [r[0] for r in df.select(E.time_since_midnight(F.col("t"), 3)).collect()] == [None, 86_399_000]
    day = spark.createDataFrame([("2026-05-01",)], "t string")
    from pyspark.sql import types as T
    got = day.select(E.instant_text(F.col("t"), T.StringType(), "America/New_York")).first()[0]
    assert got == "2026-05-01T04:00:00Z"


def small_export(spark, root, schema, sides):
    """An export with one table ``t``; ``sides`` names the snapshots that exist."""
    def write(rows, kind, name):
        spark.createDataFrame(rows, kind).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    for name, rows in (("old", OLD), ("new", NEW)):
        if name in sides:
            write(rows, KEYED, f"t_{name}")
    write([(schema, "t", "id", 1, "int8", None, True), (schema, "t", "name", 2, "text", None, False),
           (schema, "t", "balance", 3, "numeric", None, False)], COLS, "meta_columns")
    write([(schema, "t", 1, ["id"], True, True, True, False, False, False)], IDX, "meta_indexes")
    write([("pub", schema, "t")], "pubname string, schema_name string, table_name string", "meta_publications")


def test_a_failed_table_is_redone_once_its_cause_is_gone(spark, tmp_dir):
    root, out, options = f"{tmp_dir}/in", f"{tmp_dir}/out", B.BackfillOptions(publications=("pub",))
    small_export(spark, root, "_hidden", ["old"])
    assert B.run_backfill(spark, root, out, options)[0]["outcome"] == "error"
    assert B.read_events(spark, out).count() == 0
    spark.createDataFrame(NEW, KEYED).coalesce(1).write.parquet(f"{tmp_dir}/t")
    shutil.copytree(f"{tmp_dir}/t", f"{root}/t_new.parquet")
    [record] = B.resume_backfill(spark, root, out, options)
    assert record["outcome"] == "sent" and record["events"] == B.read_events(spark, out).count() > 0
    assert [(r["outcome"], r["schema_name"]) for r in B.summary(spark, out).collect()] == [("sent", "_hidden")]
