"""JSON numbers and maps, and the backfill that needs both, against plain Python."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapfeed.functions.entries import last_entries
from snapfeed.functions.json_text import canonical_json, exact_json
from snapfeed.runs.visits import backfill_visits

# Spellings made up for this test.
TEXTS = ["1e2", "100", "100.0", "-0", "0", "0e5", "9007199254740993", "9007199254740992", "9007199254740993e0", "12e-1", "1.2",
         "1e60", "10e59", '"1"', '"n1@1"', '{"a": 1, "a": 2}', '{"a":2}', '{"b": [1.50], "a": null}', '{"a":null,"b":[15e-1]}',
         '{}', "null", "true", '"\\u0031"']


def value(text):
    return repr(normal(json.loads(text, parse_float=Decimal, parse_int=Decimal)))


def normal(x):
    if isinstance(x, dict):
        return {k: normal(x[k]) for k in sorted(x)}
    if isinstance(x, list):
        return [normal(v) for v in x]
    return (x.normalize() if x else Decimal(0)) if isinstance(x, Decimal) else x


def test_json_text_is_equal_exactly_if_its_value_is(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select(
        "t", canonical_json(F.col("t")).alias("c"), F.to_json(F.struct(exact_json(F.col("t")).alias("v"))).alias("v")).collect()
    for a in rows:
        assert [b["t"] for b in rows if b["c"] == a["c"]] == [b["t"] for b in rows if value(b["t"]) == value(a["t"])]
        if "e" not in a["t"] or "60" not in a["t"]:
            assert value(a["v"]) == value('{"v": %s}' % a["t"])


def test_text_that_is_not_json_stays(spark):
    df = spark.createDataFrame([("01",), ("{",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(canonical_json(F.col("t"))).collect()] == ["01", "{", "", None]


def test_the_last_of_repeated_map_keys_counts(spark):
    entries = [[("b", "1"), ("a", "2"), ("b", None)], [], None, [(None, "x"), ("c", "3")]]
    df = spark.createDataFrame([(e,) for e in entries], "m array<struct<key: string, value: string>>")
    got = [r[0] if r[0] is None else [tuple(e) for e in r[0]] for r in df.select(last_entries(F.col("m"))).collect()]
    assert got == [[("a", "2"), ("b", None)], [], None, [("c", "3")]]


def visits(folder, side):
    rows = pq.read_table(f"{folder}/visits_{side}.parquet").to_pylist()
    for r in rows:
        r["details"] = r["details"] and value(r["details"])
        r["labels"] = None if r["labels"] is None else {e["key"]: e["value"] for e in r["labels"]}
    return {(r["site_id"], r["visit_no"]): r for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_backfill_of_visits(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    old, new = visits(folder, "old"), visits(folder, "new")
    expected = {k: "d" if k not in new else "c" if k not in old else "u" for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    events = backfill_visits(spark, folder).collect()
    assert len(events) == len(expected)
    assert {(r["site_id"], r["visit_no"]): r["op"] for r in events} == expected
    for r in events:
        payload = json.loads(r["value"], parse_float=Decimal, parse_int=Decimal)["payload"]
        for image, side in ((payload["before"], old), (payload["after"], new)):
            row = side.get((r["site_id"], r["visit_no"]))
            if row is None:
                assert image is None
                continue
            assert list(image) == list(row)
            assert image["labels"] == row["labels"] and image["visit_ref"] == row["visit_ref"]
            assert row["details"] == (image["details"] and repr(normal(image["details"])))
            assert image["planned_days"] == (None if row["planned_days"] is None else [str(d) for d in row["planned_days"]])
            assert (image["address"] or {}).get("fee") == (row["address"] or {}).get("fee")
