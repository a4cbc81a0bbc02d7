from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from snapfeed.operators import diff as D
from snapfeed.operators import reconcile as R
from snapfeed.operators.diff import change_counts

SCHEMA = "id long, v string"


def _tables(spark):
    old = [(i, f"v{i}") for i in range(0, 400, 3)] + [(None, "n1"), (None, "n2")]
    new = [(i, f"v{i}" if i % 7 else "changed") for i in range(0, 400, 3) if i % 11] + \
          [(1000 + i, "new") for i in range(5)] + [(None, "n1")]
    return spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)


def test_bisection_equals_keyed_diff_over_several_rounds(spark):
    old, new = _tables(spark)
    want = Counter((r["op"], r["id"]) for r in D.diff_keyed(old, new, ["id"]).collect())
    got = R.bisection_diff(old, new, "id", fanout=4, leaf_width=4).collect()
    assert Counter((r["op"], r["id"]) for r in got) == want
    assert got[0]["rounds"] >= 3


def test_bisection_of_identical_tables_finds_nothing(spark):
    old, _ = _tables(spark)
    got = R.bisection_diff(old.where("id IS NOT NULL"), old.where("id IS NOT NULL"), "id",
                           fanout=4, leaf_width=4)
    assert got.count() == 0


def test_estimates_equal_exact_counts_on_small_tables(spark):
    old, new = _tables(spark)
    exact = D.diff_keyed(old, new, ["id"]).count()
    assert R.estimated_changes(old, new, ["id"], "keyed").first()["estimate"] == exact
    exact = D.diff_keys_only(old, new, ["id", "v"]).count()
    assert R.estimated_changes(old, new, ["id", "v"], "keys_only").first()["estimate"] == exact
    exact = D.diff_keyless(old, new).count()
    assert R.estimated_changes(old, new, [], "keyless").first()["estimate"] == exact


def test_sampled_share_with_full_sample_is_exact(spark):
    old, new = _tables(spark)
    old, new = old.where("id IS NOT NULL"), new.where("id IS NOT NULL")
    r = R.sampled_update_share(old, new, "id", fraction=1.0).first()
    pairs = D.changed_pairs(old, new, ["id"]).count()
    matched = old.join(new, "id").count()
    assert r["sampled"] == matched and abs(r["share"] - pairs / matched) < 1e-12


def test_bucket_compare_and_journal_totals(spark):
    old, new = _tables(spark)
    b = {r["bucket"]: r for r in R.bucket_compare(old, new, "id", 100).collect()}
    changed = {r["id"] // 100 for r in D.diff_keyed(old, new, ["id"]).collect() if r["id"] is not None}
    assert {k for k, r in b.items() if r["differs"] and k is not None} == changed
    j_old = spark.createDataFrame([(1, Decimal("1.50")), (1, Decimal("1.50")), (2, Decimal("-3.00"))],
                                  "account_id long, amount decimal(18,2)")
    j_new = spark.createDataFrame([(1, Decimal("1.50")), (2, Decimal("-3.00")), (2, Decimal("4.00"))],
                                  "account_id long, amount decimal(18,2)")
    tot = {r["account_id"]: tuple(r)[1:] for r in R.journal_totals(j_old, j_new).collect()}
    assert tot == {1: (Decimal("3.00"), Decimal("1.50"), Decimal("0.00"), Decimal("1.50")),
                   2: (Decimal("-3.00"), Decimal("1.00"), Decimal("4.00"), Decimal("0.00"))}
    top = R.top_changed_accounts(j_old, j_new, k=1).collect()
    assert [(r["rank"], r["account_id"], r["changes"]) for r in top] == [(1, 1, 1)]


def test_ranges_differ_exactly_where_a_row_does(spark):
    schema = "id long, x double, j string"
    old = spark.createDataFrame([(1, 0.0, "{}"), (12, 1.0, "1e2"), (25, 1.0, None), (31, 1.0, "a"), (None, 1.0, "b")], schema)
    new = spark.createDataFrame([(1, -0.0, "{ }"), (12, 1.0, "100"), (25, 2.0, None), (44, 1.0, "a"), (None, 1.0, "b")], schema)
    found = R.bucket_compare(old, new, "id", 10, source_types={"j": "json"}).collect()
    assert {r["bucket"]: (r["old_rows"], r["new_rows"], r["differs"]) for r in found} == {
        0: (1, 1, False), 1: (1, 1, False), 2: (1, 1, True), 3: (1, 0, True), 4: (0, 1, True), None: (1, 1, True)}
    assert R.estimated_changes(old.where("id < 20"), new.where("id < 20"), ["id"], "keyed", None, {"j": "json"}).first()[0] == 0


def test_changes_of_a_keyless_table_are_counted_without_expanding_them(spark):
    old = spark.range(100_000).select(F.lit("a").alias("v"))
    new = spark.createDataFrame([("b",), ("b",), ("a",)], "v string")
    counts = lambda *sides: {r["op"]: r["changes"] for r in change_counts(*sides, [], "keyless").collect()}
    assert counts(old, new) == {"d": 99_999, "c": 2}
    assert counts(new, new) == {}
