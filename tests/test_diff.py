from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators import diff as D
from snapfeed.operators.reconcile import replay_check
from tests.helpers import image_rows, ops, rows

KEYED = "id long, name string, balance decimal(10,2)"
OLD_KEYED = [(1, "a", Decimal("10.00")), (2, "b", Decimal("20.00")), (3, None, Decimal("30.00")),
             (4, "d", None), (5, "e", Decimal("50.00")), (7, None, None)]
NEW_KEYED = [(1, "a", Decimal("10.00")), (2, "b", Decimal("25.50")), (3, "c", Decimal("30.00")),
             (4, None, None), (6, "f", Decimal("60.00")), (7, None, None)]


def test_keyed_diff_branches(spark):
    old = spark.createDataFrame(OLD_KEYED, KEYED)
    new = spark.createDataFrame(NEW_KEYED, KEYED)
    ch = D.diff_keyed(old, new, ["id"])
    assert rows(ch, "op", "id") == Counter({("u", 2): 1, ("u", 3): 1, ("u", 4): 1,
                                            ("d", 5): 1, ("c", 6): 1})
    upd = ch.where("op = 'u' AND id = 2").first()
    assert upd["before"]["balance"] == Decimal("20.00")
    assert upd["after"]["balance"] == Decimal("25.50")
    assert ch.where("op = 'c'").first()["before"] is None
    assert ch.where("op = 'd'").first()["after"] is None


def test_keyed_diff_empty_sides(spark):
    old = spark.createDataFrame(OLD_KEYED[:6], KEYED)
    empty = spark.createDataFrame([], KEYED)
    assert ops(D.diff_keyed(empty, old, ["id"])) == Counter({"c": 6})
    assert ops(D.diff_keyed(old, empty, ["id"])) == Counter({"d": 6})
    assert D.diff_keyed(empty, empty, ["id"]).count() == 0


def test_keys_only_diff(spark):
    schema = "user_id long, role_id int"
    old = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 1)], schema)
    new = spark.createDataFrame([(1, 1), (1, 3), (2, 1)], schema)
    ch = D.diff_keys_only(old, new, ["user_id", "role_id"])
    assert rows(ch, "op", "user_id", "role_id") == Counter({("d", 1, 2): 1, ("c", 1, 3): 1})


def test_keys_only_null_parts_never_match(spark):
    schema = "a long, b string"
    old = spark.createDataFrame([(1, None), (2, "x")], schema)
    new = spark.createDataFrame([(1, None), (2, "x")], schema)
    assert rows(D.diff_keys_only(old, new, ["a", "b"]), "op", "a") == Counter(
        {("d", 1): 1, ("c", 1): 1})


def test_keyless_multiset_diff(spark):
    schema = "msg string, level int"
    old = spark.createDataFrame([("a", 1)] * 3 + [("b", None), ("c", 2)], schema)
    new = spark.createDataFrame([("a", 1), ("b", None), ("b", None), ("c", 3)], schema)
    ch = D.diff_keyless(old, new)
    assert image_rows(ch, "d", ["msg", "level"]) == Counter({("a", 1): 2, ("c", 2): 1})
    assert image_rows(ch, "c", ["msg", "level"]) == Counter({("b", None): 1, ("c", 3): 1})
    assert "u" not in ops(ch)


def test_keyless_large_duplicate_groups_expand_exactly(spark, monkeypatch):
    monkeypatch.setattr(D, "EXPAND_CHUNK", 7)
    old = spark.createDataFrame([("hot",)] * 3, "v string")
    new = spark.createDataFrame([("hot",)] * 40 + [("cold",)] * 5, "v string")
    ch = D.diff_keyless(old, new)
    assert image_rows(ch, "c", ["v"]) == Counter({("hot",): 37, ("cold",): 5})


def test_nullable_unique_key(spark):
    schema = "code string, note string"
    data = [("k", "y"), (None, "x")]
    ch = D.diff_keyed(spark.createDataFrame(data, schema), spark.createDataFrame(data, schema),
                      ["code"])
    assert rows(ch, "op", "code") == Counter({("d", None): 1, ("c", None): 1})


def test_many_null_keys_spread_and_never_match(spark):
    schema = "code string, note string"
    data = [(None, str(i)) for i in range(200)]
    ch = D.diff_keyed(spark.createDataFrame(data, schema), spark.createDataFrame(data, schema),
                      ["code"])
    assert ops(ch) == Counter({"d": 200, "c": 200})


def test_xml_json_arrays_and_maps(spark):
    schema = T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("doc", T.StringType()),
        T.StructField("body", T.StringType()), T.StructField("tags", T.ArrayType(T.IntegerType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.IntegerType()))])
    base = ("<a/>", '{"a":1,"b":2}', [1, 2], {"x": 1, "y": 2})
    old = spark.createDataFrame([(i, *base) for i in range(1, 5)], schema)
    new = spark.createDataFrame([
        (1, "<a></a>", *base[1:]),
        (2, base[0], '{"b": 2, "a": 1.0}', *base[2:]),
        (3, base[0], base[1], [2, 1], base[3]),
        (4, base[0], base[1], base[2], {"y": 2, "x": 1})], schema)
    types = {"doc": "xml", "body": "json"}
    ch = D.diff_keyed(old, new, ["id"], source_types=types)
    assert rows(ch, "op", "id") == Counter({("u", 1): 1, ("u", 3): 1})
    # Keyless diffs use the same equality.
    kl = D.diff_keyless(old, new, types)
    assert rows(kl, "op") == Counter({("c",): 2, ("d",): 2})


def test_nan_equals_nan(spark):
    schema = "id int, score double"
    old = spark.createDataFrame([(1, float("nan")), (2, 1.0)], schema)
    new = spark.createDataFrame([(1, float("nan")), (2, 1.5)], schema)
    assert rows(D.diff_keyed(old, new, ["id"]), "op", "id") == Counter({("u", 2): 1})


def test_wide_table_with_awkward_names(spark):
    names = ["id"] + [f"c{i:03d}" for i in range(1, 121)] + ["a.b", "Mixed Case", "op", "before"]
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in names])
    row = tuple(range(len(names)))
    changed = row[:120] + (999,) + row[121:]
    old = spark.createDataFrame([row], schema)
    new = spark.createDataFrame([changed], schema)
    ch = D.diff_keyed(old, new, ["id"])
    got = ch.collect()
    assert len(got) == 1 and got[0]["op"] == "u"
    assert len(got[0]["before"]) == len(names) == len(got[0]["after"])
    assert got[0]["after"]["c120"] == 999 and got[0]["after"]["Mixed Case"] == row[122]


def test_changed_pairs_lists_columns_in_order(spark):
    old = spark.createDataFrame(OLD_KEYED, KEYED)
    new = spark.createDataFrame(NEW_KEYED, KEYED)
    got = {r["id"]: r["changed_columns"] for r in D.changed_pairs(old, new, ["id"]).collect()}
    assert got == {2: ["balance"], 3: ["name"], 4: ["name"]}


def test_inserted_and_deleted(spark):
    old = spark.createDataFrame(OLD_KEYED + [(None, "n", None)], KEYED)
    new = spark.createDataFrame(NEW_KEYED + [(None, "n", None)], KEYED)
    assert rows(D.inserted(old, new, ["id"]), "id") == Counter({(6,): 1, (None,): 1})
    assert rows(D.deleted(old, new, ["id"]), "id") == Counter({(5,): 1, (None,): 1})


def test_diff_table_dispatch(spark):
    schema = "a long, b string"
    old = spark.createDataFrame([(1, "x")], schema)
    new = spark.createDataFrame([(1, "y")], schema)
    assert ops(D.diff_table(old, new, ["a"])) == Counter({"u": 1})
    assert ops(D.diff_table(old, new, ["a", "b"])) == Counter({"c": 1, "d": 1})
    assert ops(D.diff_table(old, new, [])) == Counter({"c": 1, "d": 1})


def test_replay_law_on_keyed_and_keyless(spark):
    old = spark.createDataFrame(OLD_KEYED, KEYED)
    new = spark.createDataFrame(NEW_KEYED, KEYED)
    for ch in (D.diff_keyed(old, new, ["id"]), D.diff_keyless(old, new)):
        r = replay_check(old, new, ch).first()
        assert r["matches"] and r["new_rows"] == r["old_rows"] - r["before_images"] + r["after_images"]


def test_single_scan_per_side_and_no_python_in_plan(spark, tmp_dir):
    old = spark.createDataFrame(OLD_KEYED, KEYED)
    new = spark.createDataFrame(NEW_KEYED, KEYED)
    old.write.parquet(f"{tmp_dir}/old")
    new.write.parquet(f"{tmp_dir}/new")
    ch = D.diff_keyed(spark.read.parquet(f"{tmp_dir}/old"), spark.read.parquet(f"{tmp_dir}/new"),
                      ["id"])
    plan = ch.select(F.to_json(F.struct("*")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_merge_changes_reproduces_new_and_is_idempotent(spark):
    from snapfeed.operators.reconcile import merge_changes
    old = spark.createDataFrame(OLD_KEYED, KEYED)
    new = spark.createDataFrame(NEW_KEYED, KEYED)
    ch = D.diff_keyed(old, new, ["id"])
    once = merge_changes(old, ch, ["id"])
    assert rows(once) == rows(new)
    assert rows(merge_changes(once, ch, ["id"])) == rows(new)


def test_event_path_scans_each_side_once_without_python(spark, tmp_dir):
    from snapfeed.functions.events import envelope, serialize
    from snapfeed.functions.images import encode_changes
    spark.createDataFrame(OLD_KEYED, KEYED).write.parquet(f"{tmp_dir}/o")
    spark.createDataFrame(NEW_KEYED, KEYED).write.parquet(f"{tmp_dir}/n")
    ch = D.diff_keyed(spark.read.parquet(f"{tmp_dir}/o"), spark.read.parquet(f"{tmp_dir}/n"), ["id"])
    enc = encode_changes(ch, {"balance": ("numeric", None)})
    ev = enc.select(serialize(envelope(F.col("before"), F.col("after"), F.col("op"), "s", "t")))
    plan = ev._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 2


def test_json_numbers_compare_by_value(spark):
    from snapfeed.operators.compare import canonical_json
    rows = [('{"a": 1e2, "b": "1e2"}', '{"b":"1e2","a":100}', True), ("[1E10, -2.5e-3]", "[10000000000,-0.0025]", True),
            ('{"a": "1e2"}', '{"a": "100"}', False), ("1e2", "100.0", True), ("1e2", "101", False), ("-1e0", "1", False),
            ('["\\"1e2", 12e2]', '["\\"1e2",1200]', True), ("5e-30", "0", False), ("x 1e2", "x 100", False)]
    df = spark.createDataFrame(rows, "a string, b string, same boolean")
    assert [r.same for r in df.collect()] == [r[0] for r in df.select(
        canonical_json(F.col("a")).eqNullSafe(canonical_json(F.col("b")))).collect()]
