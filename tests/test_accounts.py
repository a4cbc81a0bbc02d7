"""Replica and history of accounts: the laws that tie them to snapshots and live feed."""
import json

import pytest
from pyspark.sql import functions as F

from snapfeed.operators.history import version_history


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def as_parsed(row):
    """A row with its JSON parsed and other spellings of one value made equal."""
    out = row.asDict()
    out["prefs"] = None if row.prefs is None else json.loads(row.prefs)
    out["score"] = str(row.score)
    zone = row.contact_window
    if zone:
        zone = zone.replace("Z", "+00:00")
        out["contact_window"] = zone + ":00" if zone[-3] in "+-" else zone
    return out


def test_history_of_one_busy_row_against_plain_python(spark):
    ops = [(0, 5, 0, None), (1, 9000, 0, "u"), (2, 8000, 1, "u"), (2, 8000, 2, "d"), (2, 8001, 1, "c"), (2, 20000, 1, "d"),
           (2, 20000, 2, "c"), (2, 90000, 1, "u")]
    df = spark.createDataFrame([(7, *o, i) for i, o in enumerate(ops)],
                               "id int, step int, s long, seq int, op string, v int").withColumn("at", F.timestamp_seconds("s"))
    got = version_history(df, "id", ["seq"], ["v"]).orderBy("version_no").select(
        "version_no", "op", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "v").collect()
    want = [(i, op, s, ops[i + 1][1] if i + 1 < len(ops) else None) for i, (_, s, _, op) in enumerate(ops) if op != "d"]
    assert [tuple(r) for r in got] == [(n + 1, op, s, end, i) for n, (i, op, s, end) in enumerate(want)]
