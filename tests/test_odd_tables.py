"""The jobs on the small copy of the tables with NULLs, repeated rows and repeated keys."""

from collections import Counter

import pytest

from snapfeed.runs import analysis, backfill, checks, diffs, feed


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir.rstrip('/')}/odd"


def test_validation_flags_repeated_keys(spark, odd):
    v = {r["table_name"]: r for r in checks.validate_snapshot_pair(spark, odd).collect()}
    assert v["accounts"]["ok"] and v["postings"]["ok"]
    assert v["grants"]["repeated_keys_old"] > 0 and not v["grants"]["ok"]
    assert v["devices"]["repeated_keys_old"] > 0 and not v["devices"]["ok"]


def test_failed_tables_do_not_stop_the_run(spark, odd):
    summary = {r["table_name"]: r for r in backfill.backfill_run_summary(spark, odd).collect()}
    assert summary["grants"]["outcome"] == "error" and summary["grants"]["message"]
    assert summary["accounts"]["outcome"] == "sent"
    assert summary["postings"]["outcome"] == "sent"


def test_replay_holds_where_keys_are_unique(spark, odd):
    replay = {r["table_name"]: r["matches"] for r in checks.replay_verification(spark, odd).collect()}
    assert replay["accounts"] and replay["postings"]


def test_keyless_diff_with_repeated_rows_is_a_multiset_difference(spark, odd):
    old = Counter(tuple(r) for r in spark.read.parquet(f"{odd}/postings_old.parquet").collect())
    new = Counter(tuple(r) for r in spark.read.parquet(f"{odd}/postings_new.parquet").collect())
    got = Counter((r[0], tuple(r[1:])) for r in diffs.diff_keyless_postings(spark, odd).collect())
    want = Counter({("c", k): n for k, n in (new - old).items()})
    want.update({("d", k): n for k, n in (old - new).items()})
    assert got == want


def test_feed_and_journal_jobs_run(spark, odd):
    assert feed.apply_feed_to_snapshot(spark, odd).count() > 0
    for r in analysis.postings_balance_reconcile(spark, odd).collect():
        assert r["new_total"] == r["old_total"] + r["inserted_total"] - r["deleted_total"]


def test_no_table_is_left_out_and_repeated_serials_replay(spark, odd):
    tables = {"accounts", "postings", "grants", "devices"}
    replay = {r["table_name"]: r for r in checks.replay_verification(spark, odd).collect()}
    assert set(replay) == tables and replay["devices"]["matches"]
    counts = Counter()
    for r in checks.diff_table_counts(spark, odd).collect():
        counts[r["table_name"]] += r["changes"]
    assert set(counts) == tables
    estimates = {r["table_name"]: r["estimate"] for r in analysis.approx_changed_keys(spark, odd).collect()}
    assert estimates == dict(counts)
    assert diffs.diff_nullable_key_devices(spark, odd).count() == counts["devices"]
