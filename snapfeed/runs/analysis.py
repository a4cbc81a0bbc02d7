"""Analyses of the changes: where they concentrate, totals, estimates, merges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.operators import reconcile as R
from snapfeed.operators.diff import diff_keyed, diff_keyless
from snapfeed.plans.catalog import DEFAULT_PUBLICATIONS, plans_for_publications
from snapfeed.runs.checks import readable_pairs
from snapfeed.runs.common import ACCOUNTS, POSTINGS, load_table, open_export, source_types
from snapfeed.session import scratch_path
from snapfeed.sinks.folder import write_table

# Instant of the old snapshot, as a wall clock (journal times are wall clocks).
OLD_SNAPSHOT_INSTANT = "2026-05-01 00:00:00"
# Width of the account id ranges compared by the bucket reconciliation.
BUCKET_WIDTH = 1_000_000


def changes_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Account changes per tenant and operation."""
    plan, old, new = load_table(spark, root, ACCOUNTS)
    ch = diff_keyed(old, new, plan.key_columns, plan.compared_columns, source_types(plan))
    tenant = F.when(F.col("op") == "d", F.col("before.tenant_id")).otherwise(F.col("after.tenant_id"))
    return (ch.select(tenant.alias("tenant_id"), "op").groupBy("tenant_id", "op")
            .agg(F.count(F.lit(1)).alias("changes")))


def column_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each compared account column, how many updated accounts changed it."""
    plan, old, new = load_table(spark, root, ACCOUNTS)
    return R.column_change_counts(old, new, plan.key_columns, plan.compared_columns,
                                  source_types(plan))


def postings_balance_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per account: journal totals of both snapshots and of inserted and deleted rows."""
    plan, old, new = load_table(spark, root, POSTINGS)
    return R.journal_totals(old, new, "account_id", "amount", source_types(plan))


def late_inserted_postings(spark: SparkSession, root: str,
                           old_instant: str = OLD_SNAPSHOT_INSTANT) -> DataFrame:
    """Journal rows only in the new snapshot although booked before the old snapshot.

    The multiset difference restricted to rows booked before the instant is
    the same whether the restriction comes before or after it, so the filter
    goes to both scans (and into the parquet reader).
    """
    plan, old, new = load_table(spark, root, POSTINGS)
    cutoff = F.lit(datetime.fromisoformat(old_instant)).cast("timestamp_ntz")
    before = F.col("booked_at") < cutoff
    ch = diff_keyless(old.where(before), new.where(before), source_types(plan))
    return ch.where(F.col("op") == "c").select(
        *[F.col("after").getField(c).alias(c) for c in plan.column_names])


def bucket_checksum_compare(spark: SparkSession, root: str,
                            bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Per account id range: row counts on both sides and whether the range differs."""
    plan, old, new = load_table(spark, root, ACCOUNTS)
    return R.bucket_compare(old, new, plan.key_columns[0], bucket_width, plan.compared_columns,
                            source_types(plan))


def top_accounts_by_journal_changes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The accounts with most journal rows added or removed between the snapshots."""
    plan, old, new = load_table(spark, root, POSTINGS)
    return R.top_changed_accounts(old, new, k, "account_id", source_types(plan))


def key_range_bisection_diff(spark: SparkSession, root: str) -> DataFrame:
    """Changed accounts found by narrowing into account id ranges that differ."""
    plan, old, new = load_table(spark, root, ACCOUNTS)
    return R.bisection_diff(old, new, plan.key_columns[0], plan.compared_columns,
                            source_types(plan))


def approx_changed_keys(spark: SparkSession, root: str,
                        publications=DEFAULT_PUBLICATIONS) -> DataFrame:
    """Per selected table, a cheap estimate of how many change rows the backfill will give."""
    export = open_export(spark, root)
    plans = plans_for_publications(export, publications)
    parts = []
    for p, old, new, keys_repeat in readable_pairs(export, plans):
        st = {c.name: c.source_type for c in p.columns}
        parts.append(R.estimated_changes(old, new, p.key_columns, p.diff_kind,
                                         p.compared_columns, st, keys_repeat)
                     .select(F.lit(p.schema_name).alias("schema_name"),
                             F.lit(p.table_name).alias("table_name"), "estimate"))
    if not parts:
        return spark.createDataFrame([], "schema_name string, table_name string, estimate double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sampled_change_rate(spark: SparkSession, root: str, fraction: float = 0.1,
                        seed: int = 17) -> DataFrame:
    """Share of accounts on both sides that were updated, estimated from a key sample."""
    plan, old, new = load_table(spark, root, ACCOUNTS)
    return R.sampled_update_share(old, new, plan.key_columns[0], fraction, seed,
                                  plan.compared_columns, source_types(plan))


def upsert_changes_into_target(spark: SparkSession, root: str, out_dir: str | None = None
                               ) -> DataFrame:
    """The old accounts table with the account changes merged in, written as a table."""
    plan, old, new = load_table(spark, root, ACCOUNTS)
    changes = diff_keyed(old, new, plan.key_columns, plan.compared_columns, source_types(plan))
    merged = R.merge_changes(old, changes, plan.key_columns)
    out = out_dir or scratch_path(spark, "accounts-merged")
    write_table(merged, out)
    return spark.read.parquet(out)


# SQL stating the expected result (DuckDB, tables registered as views under their names).

_POSTINGS_NET_COUNTS = """
WITH o AS (SELECT *, count(*) AS m FROM postings_old GROUP BY ALL),
     n AS (SELECT *, count(*) AS n FROM postings_new GROUP BY ALL)
SELECT COALESCE(o.account_id, n.account_id) AS account_id,
       COALESCE(o.amount, n.amount) AS amount, COALESCE(m, 0) AS m, COALESCE(n, 0) AS n
FROM o FULL OUTER JOIN n
  ON o.account_id IS NOT DISTINCT FROM n.account_id AND o.booked_at IS NOT DISTINCT FROM n.booked_at
 AND o.value_date IS NOT DISTINCT FROM n.value_date AND o.amount IS NOT DISTINCT FROM n.amount
 AND o.currency IS NOT DISTINCT FROM n.currency AND o.channel IS NOT DISTINCT FROM n.channel
 AND o.memo IS NOT DISTINCT FROM n.memo AND o.batch_ref IS NOT DISTINCT FROM n.batch_ref
 AND o.seq_in_batch IS NOT DISTINCT FROM n.seq_in_batch
"""

POSTINGS_BALANCE_TOTALS_SQL = f"""
WITH r AS ({_POSTINGS_NET_COUNTS})
SELECT account_id,
       CAST(SUM(m * amount) AS DECIMAL(28,2)) AS old_total,
       CAST(SUM(n * amount) AS DECIMAL(28,2)) AS new_total,
       CAST(SUM(greatest(n - m, 0) * amount) AS DECIMAL(28,2)) AS inserted_total,
       CAST(SUM(greatest(m - n, 0) * amount) AS DECIMAL(28,2)) AS deleted_total
FROM r GROUP BY account_id
"""

TOP_JOURNAL_CHANGE_ACCOUNTS_SQL = f"""
WITH r AS ({_POSTINGS_NET_COUNTS}),
     a AS (SELECT account_id, CAST(SUM(abs(n - m)) AS BIGINT) AS changes FROM r
           GROUP BY account_id HAVING SUM(abs(n - m)) > 0)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, account_id) AS INTEGER) AS rank,
       account_id, changes
FROM a ORDER BY changes DESC, account_id LIMIT 10
"""

LATE_INSERTED_POSTINGS_SQL = """
SELECT * FROM (SELECT * FROM postings_new WHERE booked_at < TIMESTAMP '2026-05-01 00:00:00'
               EXCEPT ALL
               SELECT * FROM postings_old WHERE booked_at < TIMESTAMP '2026-05-01 00:00:00')
"""
