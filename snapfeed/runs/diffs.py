"""Diff jobs over the exported tables: accounts (keyed), grants (keys only),
postings (keyless journal) and devices (nullable unique key)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.functions.images import images_json
from snapfeed.operators import diff as D
from snapfeed.plans.validate import repeated_keys
from snapfeed.runs.common import ACCOUNTS, DEVICES, GRANTS, POSTINGS, load_table, source_types
from snapfeed.sources.export import NEW, OLD


def diff_keyed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of the accounts table: ``op, account_id, before, after``."""
    plan, old, new = load_table(spark, root, ACCOUNTS)
    return D.diff_keyed(old, new, plan.key_columns, plan.compared_columns, source_types(plan))


def changed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Accounts on both sides whose compared columns differ, with the differing columns."""
    plan, old, new = load_table(spark, root, ACCOUNTS)
    return D.changed_pairs(old, new, plan.key_columns, plan.compared_columns, source_types(plan))


def inserted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose key is absent from the old snapshot, all columns as in new."""
    plan, old, new = load_table(spark, root, ACCOUNTS, check_keys=False)
    return D.inserted(old, new, plan.key_columns)


def deleted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose key is absent from the new snapshot, in the new columns."""
    plan, old, new = load_table(spark, root, ACCOUNTS, check_keys=False)
    return D.deleted(old, new, plan.key_columns)


def diff_keys_only_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants revoked (``d``) and added (``c``); every column is in the key."""
    plan, old, new = load_table(spark, root, GRANTS)
    return D.diff_keys_only(old, new, plan.key_columns).select(
        "op", *plan.key_columns)


def grant_change_images(spark: SparkSession, root: str) -> DataFrame:
    """Grants revoked and added, with the row images as change events carry them."""
    plan, old, new = load_table(spark, root, GRANTS)
    return images_json(D.diff_keys_only(old, new, plan.key_columns), plan.types).select(
        "op", *plan.key_columns, "before_json", "after_json")


def diff_keyless_postings(spark: SparkSession, root: str) -> DataFrame:
    """Journal rows added (``c``) and removed (``d``), as a multiset difference."""
    plan, old, new = load_table(spark, root, POSTINGS)
    changes = D.diff_keyless(old, new, source_types(plan))
    img = F.coalesce("after", "before")
    return changes.select("op", *[img.getField(c).alias(c) for c in plan.column_names])


def diff_nullable_key_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device changes keyed by the nullable serial number; rows that share a serial are compared whole."""
    plan, old, new = load_table(spark, root, DEVICES, check_keys=False)
    return D.diff_keyed(old, new, plan.key_columns, plan.compared_columns, source_types(plan),
                        keys_repeat=any(repeated_keys(old, new, plan.key_columns)))


def read_snapshot_pair(spark: SparkSession, root: str) -> DataFrame:
    """Both sides of the accounts table in the catalog's columns, tagged by side."""
    plan, old, new = load_table(spark, root, ACCOUNTS, check_keys=False)
    return (old.select(F.lit(OLD).alias("side"), "*")
            .unionByName(new.select(F.lit(NEW).alias("side"), "*")))


# SQL stating the expected result (DuckDB, tables registered as views under their names).

INSERTED_ACCOUNTS_SQL = """
SELECT n.* FROM accounts_new n
WHERE NOT EXISTS (SELECT 1 FROM accounts_old o WHERE o.account_id = n.account_id)
"""

DELETED_ACCOUNTS_SQL = """
SELECT o.account_id, o.tenant_id, o.external_ref, o.holder_name, o.email, o."riskBand",
       o.status, o.balance, o.rate, o.opened_on, o.birth_date, o.cutoff_time,
       o.contact_window, o.created_at, o.last_login, o.updated_at, o.grace_period, o.tags,
       o.prefs, o.profile_xml, o.avatar, o.score, o.is_verified, o.row_version
FROM accounts_old o
WHERE NOT EXISTS (SELECT 1 FROM accounts_new n WHERE n.account_id = o.account_id)
"""

GRANTS_KEYS_ONLY_DIFF_SQL = """
SELECT 'c' AS op, * FROM (SELECT DISTINCT account_id, role_code, scope FROM grants_new
                          EXCEPT SELECT account_id, role_code, scope FROM grants_old)
UNION ALL
SELECT 'd' AS op, * FROM (SELECT DISTINCT account_id, role_code, scope FROM grants_old
                          EXCEPT SELECT account_id, role_code, scope FROM grants_new)
"""

POSTINGS_KEYLESS_DIFF_SQL = """
SELECT 'c' AS op, * FROM (SELECT * FROM postings_new EXCEPT ALL SELECT * FROM postings_old)
UNION ALL
SELECT 'd' AS op, * FROM (SELECT * FROM postings_old EXCEPT ALL SELECT * FROM postings_new)
"""
