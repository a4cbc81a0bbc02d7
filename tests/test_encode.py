import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions import encode as E
from snapfeed.functions.images import encode_image, encode_value, parse_image


def one(spark, fn, value, dtype="string"):
    schema = T.StructType([T.StructField("v", T._parse_datatype_string(dtype))])
    return spark.createDataFrame([(value,)], schema).select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


NTZ = "timestamp_ntz"
CASES = [
    (lambda c: E.date_days(c, T.DateType()), dt.date(2025, 8, 22), "date", 20322),
    (lambda c: E.date_days(c, T.DateType()), dt.date(1969, 12, 31), "date", -1),
    (lambda c: E.time_since_midnight(c, 3), "14:30:15.123", "string", 52215123),
    (lambda c: E.time_since_midnight(c, 6), "14:30:15.123456", "string", 52215123456),
    (lambda c: E.time_since_midnight(c, 3), "14:30:15.1", "string", 52215100),
    (E.zoned_time_text, "14:30:15.12+05:30", "string", "14:30:15.120000+05:30"),
    (E.zoned_time_text, "14:30:15Z", "string", "14:30:15+00:00"),
    (E.zoned_time_text, "14:30:15.000-05", "string", "14:30:15-05:00"),
    (E.zoned_time_text, "14:30:15+05:30:10", "string", "14:30:15+05:30"),
    (E.zoned_time_text, "14:30:15", "string", "14:30:15"),
    (lambda c: E.epoch_value(c, T.TimestampNTZType(), 3), dt.datetime(2025, 8, 22, 14, 0, 0, 123000), NTZ, 1755871200123),
    (lambda c: E.epoch_value(c, T.TimestampNTZType(), None), dt.datetime(2025, 8, 22, 14, 0, 0, 123456), NTZ, 1755871200123456),
    (lambda c: E.epoch_value(c, T.TimestampNTZType(), None, "Asia/Kolkata"), dt.datetime(2025, 8, 22, 14, 0, 0, 123456), NTZ, 1755851400123456),
    (lambda c: E.epoch_value(c, T.TimestampNTZType(), None, "America/New_York"), dt.datetime(2025, 11, 2, 1, 30), NTZ, 1762061400000000),
    (lambda c: E.epoch_value(c, T.TimestampNTZType(), None, "America/New_York"), dt.datetime(2025, 3, 9, 2, 30), NTZ, 1741505400000000),
    (lambda c: E.epoch_value(c, T.TimestampNTZType(), 3), dt.datetime(1969, 12, 31, 23, 59, 59, 999500), NTZ, -1),
    (lambda c: E.epoch_value(c, T.StringType(), None), "2025-08-22T14:00:00.1234567+05:30", "string", 1755871200123456),
    (lambda c: E.epoch_value(c, T.StringType(), None), "2025-08-22 14:00:00Z", "string", 1755871200000000),
    (lambda c: E.epoch_value(c, T.StringType(), None), "2025-02-30 10:00:00", "string", None),
    (lambda c: E.epoch_value(c, T.StringType(), None), "2025-08-22", "string", None),
    (lambda c: E.epoch_value(c, T.StringType(), None), "infinity", "string", None),
    (lambda c: E.observed_epoch(c)[0], "2025-08-22T14:00:00.12", "string", 1755871200120),
    (lambda c: E.observed_epoch(c)[1], "2025-08-22T14:00:00.12", "string", "ms"),
    (lambda c: E.observed_epoch(c)[0], "2025-08-22T14:00:00", "string", 1755871200000000),
    (lambda c: E.observed_epoch(c)[1], "2025-08-22T14:00:00.1234", "string", "us"),
    (E.instant_text, dt.datetime(2025, 8, 22, 14, 0, tzinfo=dt.timezone.utc), "timestamp", "2025-08-22T14:00:00Z"),
    (E.instant_text, dt.datetime(2025, 8, 22, 14, 0, 0, 120000, tzinfo=dt.timezone.utc), "timestamp", "2025-08-22T14:00:00.120000Z"),
    (E.instant_text, dt.datetime(2026, 4, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), "timestamp", "2026-04-30T23:59:59.999999Z"),
    (E.instant_text, dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), "timestamp", "1969-12-31T23:59:59.999999Z"),
    (E.exact_text, Decimal("12.50"), "decimal(10,2)", "12.50"),
    (E.exact_text, Decimal("0.012300"), "decimal(9,6)", "0.012300"),
    (E.exact_text, Decimal("-0.50"), "decimal(14,2)", "-0.50"),
    (E.hex_bytes, bytearray(b"\x00\xab"), "binary", "\\x00ab"),
    (E.hex_bytes, bytearray(b""), "binary", "\\x"),
]


@pytest.mark.parametrize("fn,value,dtype,want", CASES)
def test_encoders(zoned, fn, value, dtype, want):
    assert one(zoned, fn, value, dtype) == want


def test_nulls_stay_null(spark):
    for fn, _, dtype, _ in CASES:
        assert one(spark, fn, None, dtype) is None


def test_image_encoding_keeps_failed_text_and_nests_json(spark):
    schema = T.StructType([T.StructField("d", T.StringType()), T.StructField("j", T.StringType()),
                           T.StructField("n", T.DecimalType(10, 2)),
                           T.StructField("s", T.DoubleType()), T.StructField("x", T.StringType())])
    df = spark.createDataFrame([("infinity", '{"b": [1, 2], "a": "é"}', Decimal("12.50"),
                                 float("nan"), None)], schema)
    types = {"d": ("date", None), "j": ("json", None), "n": ("numeric", None)}
    img = encode_image(F.struct(*df.columns), list(schema.fields), types)
    out = json.loads(df.select(F.to_json(img, {"ignoreNullFields": "false"})).first()[0])
    assert out == {"d": "infinity", "j": {"a": "é", "b": [1, 2]}, "n": "12.50", "s": "NaN", "x": None}


def test_parse_image_turns_malformed_into_null(spark):
    schema = T.StructType([T.StructField("id", T.LongType())])
    df = spark.createDataFrame([('{"id": 5}',), ("{broken",), ("[1]",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_image(F.col("t"), schema)).collect()]
    assert got[0]["id"] == 5 and got[1:] == [None, None, None]


def test_observed_units_are_opt_in(spark):
    schema = T.StructType([T.StructField("t", T.StringType())])
    df = spark.createDataFrame([("2025-08-22T14:00:00.12",), ("2025-08-22T14:00:00",)], schema)
    types = {"t": ("timestamp", None)}
    fixed = encode_image(F.struct("t"), list(schema.fields), types)
    per_value = encode_image(F.struct("t"), list(schema.fields), types, observed_units=True)
    got = df.select(F.to_json(fixed).alias("a"), F.to_json(per_value).alias("b")).collect()
    assert [json.loads(r["a"])["t"] for r in got] == [1755871200120000, 1755871200000000]
    assert [json.loads(r["b"])["t"] for r in got] == [1755871200120, 1755871200000000]


def test_text_that_is_no_time_or_timestamp_stays_as_it_was(spark):
    rows = [("25:99:99+00", "10:00:00Z"), ("24:00:00Z", "10:00:00+02"), ("10:00:00Z", "2026-05-01 10:00:00+02")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(F.to_json(F.struct(
        encode_value(F.col("a"), T.StringType(), "timetz").alias("a"),
        encode_value(F.col("b"), T.StringType(), "timestamptz").alias("b"))).alias("j")).collect()
    assert [tuple(json.loads(r.j).values()) for r in got] == [*rows[:2], ("10:00:00+00:00", "2026-05-01T08:00:00Z")]
