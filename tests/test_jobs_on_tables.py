"""The ready-made jobs on the sf0.01 export, against SQL stating their expected results and against their own laws."""

import json
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from snapfeed.runs import analysis, backfill, catalog, checks, diffs, feed, streams

TABLES = ["accounts_old", "accounts_new", "postings_old", "postings_new", "grants_old",
          "grants_new", "devices_old", "devices_new", "feed_raw", "meta_publications",
          "meta_columns", "meta_indexes"]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def test_catalog_choices(spark, root):
    keys = {(r["schema_name"], r["table_name"]): (r["key_columns"], r["key_source"])
            for r in catalog.select_table_keys(spark, root).collect()}
    assert keys[("core", "accounts")] == (["account_id"], "primary")
    assert keys[("core", "grants")][1] == "primary"
    assert keys[("ledger", "postings")] == ([], "none")
    assert keys[("ops", "devices")] == (["serial_no"], "unique")
    assert keys[("ledger", "fx_rates")][0] == ["currency", "rate_date"]
    plans = {(r["schema_name"], r["table_name"]): r["diff_kind"]
             for r in catalog.plan_table_diffs(spark, root).collect()}
    assert plans == {("core", "accounts"): "keyed", ("core", "grants"): "keys_only",
                     ("ledger", "postings"): "keyless", ("ops", "devices"): "keyed"}
    v = {r["table_name"]: r for r in checks.validate_snapshot_pair(spark, root).collect()}
    assert v["accounts"]["dropped_columns"] == ["legacy_code"] and all(r["ok"] for r in v.values())


def test_diff_laws_on_tables(spark, root):
    replay = checks.replay_verification(spark, root).collect()
    assert len(replay) == 4 and all(r["matches"] for r in replay)
    counts = Counter()
    for r in checks.diff_table_counts(spark, root).collect():
        counts[r["table_name"]] += r["changes"]
    est = {r["table_name"]: r["estimate"] for r in analysis.approx_changed_keys(spark, root).collect()}
    for t, n in counts.items():
        assert abs(est[t] - n) <= max(0.05 * n, 10)
    keyed = Counter((r["op"], r["account_id"])
                    for r in diffs.diff_keyed_accounts(spark, root).select("op", "account_id").collect())
    bisect = Counter((r["op"], r["account_id"])
                     for r in analysis.key_range_bisection_diff(spark, root).collect())
    assert bisect == keyed
    changed = diffs.changed_pairs(spark, root).collect()
    assert len(changed) == keyed_count(keyed, "u")
    per_col = {r["column_name"]: r["changes"] for r in analysis.column_change_counts(spark, root).collect()}
    assert len(per_col) == 23
    assert sum(per_col.values()) == sum(len(r["changed_columns"]) for r in changed)
    buckets = analysis.bucket_checksum_compare(spark, root).collect()
    changed_buckets = {a // 1_000_000 for _, a in keyed}
    assert {r["bucket"] for r in buckets if r["differs"]} == changed_buckets


def keyed_count(c, op):
    return sum(n for (o, _), n in c.items() if o == op)


def test_merges_reproduce_the_new_snapshot(spark, root):
    merged = analysis.upsert_changes_into_target(spark, root)
    new = spark.read.parquet(f"{root}/accounts_new.parquet")
    cols = [c for c in new.columns if c != "prefs"]
    assert multiset(merged.select(*cols).collect()) == multiset(new.select(*cols).collect())


def test_journal_reconcile_law(spark, root):
    for r in analysis.postings_balance_reconcile(spark, root).collect():
        assert r["new_total"] == r["old_total"] + r["inserted_total"] - r["deleted_total"]


def test_sampled_rate_within_bound(spark, root):
    keyed = Counter(r["op"] for r in diffs.diff_keyed_accounts(spark, root).select("op").collect())
    n = spark.read.parquet(f"{root}/accounts_new.parquet").count() - keyed["c"]
    p = keyed["u"] / n
    r = analysis.sampled_change_rate(spark, root).first()
    assert abs(r["share"] - p) <= 3 * math.sqrt(p * (1 - p) / (0.1 * n)) + 0.005


def test_backfill_events_are_complete_and_well_formed(spark, root):
    events = backfill.backfill_change_feed(spark, root).collect()
    counts = Counter()
    for r in checks.diff_table_counts(spark, root).collect():
        counts[(r["schema_name"], r["table_name"], r["op"])] = r["changes"]
    assert Counter((r["schema_name"], r["table_name"], r["op"]) for r in events) == counts
    sample = json.loads(next(r["value"] for r in events if r["table_name"] == "accounts"))
    assert list(sample["payload"]) == ["before", "after", "ts_ms", "ts_us", "ts_ns", "source", "op"]
    assert "snapshot" not in sample["payload"]["source"]


def test_feed_stream_jobs_match_batch_jobs(spark, root):
    batch = multiset(feed.apply_feed_to_snapshot(spark, root).collect())
    assert multiset(streams.stream_feed_upsert(spark, root).collect()) == batch
    q_batch = {(r["partition_id"], r["seq_no"]) for r in feed.feed_quarantine_malformed(spark, root).collect()}
    q_stream = {(r["partition_id"], r["seq_no"]) for r in streams.stream_feed_quarantine(spark, root).collect()}
    assert q_batch == q_stream
    latest = {r["account_id"]: r for r in feed.feed_latest_state(spark, root).collect()}
    assert all(r["status"] is None for r in latest.values() if r["deleted"])
    assert isinstance(next(iter(latest.values()))["balance"], (Decimal, type(None)))
