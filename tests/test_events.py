import json
from decimal import Decimal

from pyspark.sql import functions as F

from snapfeed.functions.events import EventSource, envelope, instant_ms, serialize
from snapfeed.functions.images import encode_changes
from snapfeed.operators.diff import diff_keyed


def test_envelope_of_an_insert(spark):
    schema = "id long, name string, balance decimal(10,2)"
    old = spark.createDataFrame([], schema)
    new = spark.createDataFrame([(6, "f", Decimal("60.00"))], schema)
    ch = encode_changes(diff_keyed(old, new, ["id"]), {"balance": ("numeric", None)})
    ev = envelope(F.col("before"), F.col("after"), F.col("op"), "public", "accounts",
                  "2025-08-22T14:00:00Z", EventSource(db="db1"))
    got = json.loads(ch.select(serialize(ev)).first()[0])
    assert got == {"payload": {
        "before": None, "after": {"id": 6, "name": "f", "balance": "60.00"},
        "ts_ms": 1755871200000, "ts_us": "1755871200000000", "ts_ns": "1755871200000000000",
        "source": {"ts_ms": 1755871200000, "ts_us": "1755871200000000",
                   "ts_ns": "1755871200000000000", "version": "3.2.0.Final",
                   "connector": "postgresql", "name": "PostgreSQL_server", "db": "db1",
                   "schema": "public", "table": "accounts"},
        "op": "c"}}


def test_snapshot_flag_only_when_given_and_non_ascii_unescaped(spark):
    df = spark.createDataFrame([("Zoë ☕",)], "name string")
    ev = envelope(F.struct("name"), F.struct("name"), F.lit("u"), "s", "t",
                  source=EventSource(snapshot="last"))
    text = df.select(serialize(ev)).first()[0]
    assert "Zoë ☕" in text and json.loads(text)["payload"]["source"]["snapshot"] == "last"


def test_instant_drops_sub_milliseconds():
    assert instant_ms("2025-08-22T14:00:00.123999Z") == 1755871200123
