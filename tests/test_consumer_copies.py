"""Copies of tables kept current by events, against a plain Python account of the same events."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from snapfeed.runs.common import open_export
from snapfeed.runs.copies import snapshot_images, sync_consumer_tables
from snapfeed.plans.catalog import plans_for_publications


def spelled(image):
    return json.dumps(image, sort_keys=True)


def expected_copies(spark, folder):
    """Replay the events one by one, oldest first, on rows held in memory."""
    export = open_export(spark, folder)
    keys, rows, loose = {}, {}, Counter()
    for plan in plans_for_publications(export):
        table = (plan.schema_name, plan.table_name)
        keys[table] = plan.key_columns
        for r in snapshot_images(export, plan).collect():
            put(rows, loose, keys, table, json.loads(r["image"]))
    events = {}
    for feed in ("feed_raw", "feed_tables"):
        for m in pq.read_table(f"{folder}/{feed}.parquet").to_pylist():
            try:
                p = json.loads(m["body"])["payload"]
            except ValueError:
                continue
            events[p["ts_ms"], m["seq_no"], m["partition_id"], feed] = p
    for _, p in sorted(events.items(), key=lambda e: e[0]):
        table = (p["source"]["schema"], p["source"]["table"])
        if table not in keys:
            continue
        if p["op"] != "c" and p["before"]:
            key = key_of(keys, table, p["before"])
            if key is None:
                loose[table, spelled(p["before"])] -= 1
            else:
                rows.pop((table, key), None)
        if p["op"] != "d":
            put(rows, loose, keys, table, p["after"])
    return Counter((table, row) for (table, _), row in rows.items()) + loose


def key_of(keys, table, image):
    key = tuple(image[k] for k in keys[table])
    return None if not key or None in key else key


def put(rows, loose, keys, table, image):
    key = key_of(keys, table, image)
    if key is None:
        loose[table, spelled(image)] += 1
    else:
        rows[table, key] = spelled(image)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_copies_follow_the_events_of_every_table(spark, data_dir, tmp_dir, scale):
    def run():
        found = sync_consumer_tables(spark, f"{data_dir}/{scale}", work=tmp_dir).collect()
        got = Counter()
        for r in found:
            assert r["copies"] > 0
            got[(r["schema_name"], r["table_name"]), spelled(json.loads(r["image"]))] += r["copies"]
        assert len(got) == len(found)
        return got

    expected = expected_copies(spark, f"{data_dir}/{scale}")
    assert run() == expected
    assert run() == expected  # goes on from its checkpoint, with nothing new to read
    others = spark.read.parquet(f"{tmp_dir}/log/other_tables")
    assert others.count() > 0 and others.where("schema_name = 'ops' AND table_name = 'devices'").count() == 0
