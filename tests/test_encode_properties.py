"""Encoders against brute-force Python arithmetic on generated values."""

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions import encode as E

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
EPOCH = dt.datetime(1970, 1, 1)
ZONES = ["UTC", "America/New_York", "Europe/Berlin", "Asia/Kolkata", "Australia/Lord_Howe"]
walls = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1))


def micros(d: dt.timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def expected_epoch_us(wall: dt.datetime, zone: str) -> int:
    # fold=0: a time in a gap takes the offset before it, an ambiguous one the earlier instant.
    offset = wall.replace(tzinfo=ZoneInfo(zone), fold=0).utcoffset()
    return micros(wall - EPOCH) - micros(offset)


@SETTINGS
@given(values=st.lists(walls, min_size=1, max_size=20), zone=st.sampled_from(ZONES))
def test_wall_clock_epoch_matches_zoneinfo(spark, values, zone):
    df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
    us = df.select(E.epoch_value(F.col("v"), T.TimestampNTZType(), 6, zone)).collect()
    ms = df.select(E.epoch_value(F.col("v"), T.TimestampNTZType(), 3, zone)).collect()
    for v, a, b in zip(values, us, ms):
        want = expected_epoch_us(v, zone)
        assert a[0] == want
        assert b[0] == want // 1000


@SETTINGS
@given(values=st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1),
                                    timezones=st.just(dt.timezone.utc)), min_size=1, max_size=20))
def test_instant_text_matches_isoformat(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v timestamp")
    got = [r[0] for r in df.select(E.instant_text(F.col("v"))).collect()]
    for v, g in zip(values, got):
        base = v.strftime("%Y-%m-%dT%H:%M:%S")
        want = base + (f".{v.microsecond:06d}" if v.microsecond else "") + "Z"
        assert g == want


times = st.tuples(st.integers(0, 23), st.integers(0, 59), st.integers(0, 59),
                  st.text(alphabet="0123456789", max_size=9))


@SETTINGS
@given(values=st.lists(times, min_size=1, max_size=20))
def test_time_since_midnight_matches_arithmetic(spark, values):
    texts = [f"{h:02d}:{m:02d}:{s:02d}" + (f".{f}" if f else "") for h, m, s, f in values]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    ms = [r[0] for r in df.select(E.time_since_midnight(F.col("v"), 3)).collect()]
    us = [r[0] for r in df.select(E.time_since_midnight(F.col("v"), 6)).collect()]
    for (h, m, s, f), a, b in zip(values, ms, us):
        secs = h * 3600 + m * 60 + s
        assert a == secs * 1000 + int((f + "000")[:3])
        assert b == secs * 1_000_000 + int((f + "000000")[:6])
