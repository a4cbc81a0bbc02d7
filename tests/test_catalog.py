from snapfeed.plans import catalog as C

IDX = ("schema_name string, table_name string, index_id long, key_columns array<string>, "
       "is_primary boolean, is_unique boolean, is_valid boolean, is_partial boolean, "
       "is_expression boolean, is_replica_identity boolean")
COLS = ("schema_name string, table_name string, column_name string, position int, "
        "source_type string, precision int, not_null boolean")


def idx(t, i, keys, primary=False, unique=True, valid=True, partial=False, expr=False, ri=False):
    return ("s", t, i, keys, primary, unique, valid, partial, expr, ri)


def col(t, name, pos, not_null=True, st="int4", p=None):
    return ("s", t, name, pos, st, p, not_null)


def test_key_selection_rules(spark):
    cols = [col("t1", "id", 1), col("t1", "code", 2),
            col("t2", "a", 1), col("t2", "b", 2), col("t2", "c", 3),
            col("t3", "a", 1), col("t3", "b", 2), col("t3", "c", 3, not_null=False),
            col("t4", "a", 1), col("t4", "b", 2), col("t4", "c", 3),
            col("t5", "a", 1), col("t5", "b", 2),
            col("t6", "a", 1), col("t6", "b", 2)]
    idxs = [idx("t1", 1, ["id"], primary=True), idx("t1", 2, ["code"], ri=True),
            idx("t2", 3, ["a", "b"], ri=True), idx("t2", 4, ["c"]),
            idx("t3", 5, ["a", "b"]), idx("t3", 6, ["c"]),
            idx("t4", 7, ["a", "b"]), idx("t4", 8, ["c"]),
            idx("t5", 11, ["a"]), idx("t5", 10, ["b"]),
            idx("t6", 12, ["a"], partial=True), idx("t6", 13, [], expr=True),
            idx("t6", 14, ["b"], valid=False), idx("t6", 15, ["a", "b"], unique=False)]
    keys = C.select_keys(spark.createDataFrame(idxs, IDX), spark.createDataFrame(cols, COLS))
    got = {r["table_name"]: (r["key_columns"], r["key_source"]) for r in keys.collect()}
    assert got == {"t1": (["id"], "primary"), "t2": (["a", "b"], "unique"),
                   "t3": (["a", "b"], "unique"), "t4": (["c"], "unique"),
                   "t5": (["b"], "unique"), "t6": ([], "none")}


def test_publication_selection(spark):
    pubs = spark.createDataFrame([("p1", "s", "t1"), ("p2", "s", "t1"), ("p2", "s", "gone"),
                                  ("P1", "s", "t2")], "pubname string, schema_name string, table_name string")
    cols = spark.createDataFrame([col("t1", "id", 1), col("t2", "id", 1)], COLS)
    def sel(names):
        return sorted(r["table_name"] for r in C.select_tables(pubs, cols, names).collect())
    assert sel(["p1", "p2"]) == ["t1"]
    assert sel([]) == []
    assert sel(["nope"]) == []
    assert sel(["P1"]) == ["t2"]
    assert [tuple(r) for r in C.unresolved_tables(pubs, cols).collect()] == [("p2", "s", "gone")]


def test_profile_and_plan(spark):
    cols = spark.createDataFrame([col("t", "id", 1), col("t", "at", 2, st="timestamp", p=3),
                                  col("t", "tz", 4, st="timestamptz"), col("k", "a", 1),
                                  col("n", "x", 1)], COLS)
    idxs = spark.createDataFrame([idx("t", 1, ["id"], primary=True),
                                  idx("k", 2, ["a"], primary=True)], IDX)
    keys = C.select_keys(idxs, cols)
    prof = {r["column_name"]: (r["precision"], r["unit"], r["compared"])
            for r in C.profile_columns(cols, keys).collect()}
    assert prof == {"id": (None, None, False), "at": (3, "ms", True), "tz": (6, None, True),
                    "a": (None, None, False), "x": (None, None, False)}
    tables = cols.select("schema_name", "table_name").distinct()
    plans = {r["table_name"]: (r["key_columns"], r["diff_kind"], r["compared_columns"])
             for r in C.plan_diffs(tables, keys, cols).collect()}
    assert plans == {"t": (["id"], "keyed", ["at", "tz"]), "k": (["a"], "keys_only", []),
                     "n": ([], "keyless", [])}
