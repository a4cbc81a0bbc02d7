"""Laws of the diffs, checked on generated tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapfeed.operators import diff as D
from snapfeed.operators.reconcile import replay_check

SCHEMA = "k int, v string, n int"
vals = st.one_of(st.none(), st.sampled_from(["a", "b", "A", " a", "é"]))
nums = st.one_of(st.none(), st.integers(-2, 2))
row = st.tuples(st.one_of(st.none(), st.integers(0, 6)), vals, nums)
table = st.lists(row, max_size=12)
unique_keyed = st.lists(st.tuples(st.integers(0, 8), vals, nums), max_size=9,
                        unique_by=lambda r: r[0])
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(old=table, new=table)
def test_keyless_replay_and_swap(spark, old, new):
    o, n = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    ch = D.diff_keyless(o, n)
    assert replay_check(o, n, ch).first()["matches"]
    # Brute force: the multiset difference in both directions.
    want_c = Counter(new) - Counter(old)
    want_d = Counter(old) - Counter(new)
    got = Counter((r["op"], tuple(r["after"] or r["before"])) for r in ch.collect())
    assert got == Counter({("c", r): c for r, c in want_c.items()}) + \
        Counter({("d", r): c for r, c in want_d.items()})
    swapped = D.diff_keyless(n, o)
    flip = {"c": "d", "d": "c"}
    assert Counter((flip[r["op"]], tuple(r["after"] or r["before"])) for r in swapped.collect()) == got


@SETTINGS
@given(old=unique_keyed, new=unique_keyed)
def test_keyed_replay_and_self_diff(spark, old, new):
    o, n = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    ch = D.diff_keyed(o, n, ["k"])
    assert replay_check(o, n, ch).first()["matches"]
    assert D.diff_keyed(o, o, ["k"]).count() == 0
    old_d, new_d = {r[0]: r for r in old}, {r[0]: r for r in new}
    want = Counter()
    for k in old_d.keys() | new_d.keys():
        if k not in old_d:
            want[("c", k)] += 1
        elif k not in new_d:
            want[("d", k)] += 1
        elif old_d[k] != new_d[k]:
            want[("u", k)] += 1
    assert Counter((r["op"], r["k"]) for r in ch.collect()) == want


@SETTINGS
@given(old=table, new=table)
def test_partition_count_does_not_change_results(spark, old, new):
    o, n = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    a = Counter(tuple(r) for r in D.diff_keyless(o, n).collect())
    b = Counter(tuple(r) for r in D.diff_keyless(o.repartition(3), n.repartition(5)).collect())
    assert a == b
