"""Made-up feed messages for the tests: none of them comes from a real bus."""

import datetime as dt
import json

T0 = dt.datetime(2026, 5, 3, 7, 0, tzinfo=dt.timezone.utc)
T0_MS = int(T0.timestamp() * 1000)
# Normal deliveries arrive five seconds after the commit instant T0.
SENT = T0 + dt.timedelta(seconds=5)


def event(op, account, ts_ms, status="active", balance="10.00", version=1):
    img = {"account_id": account, "status": status, "balance": balance, "row_version": version}
    return json.dumps({"payload": {
        "before": img if op in ("u", "d") else None, "after": img if op != "d" else None,
        "ts_ms": T0_MS + ts_ms, "op": op, "source": {"table": "accounts"}}})


def messages():
    """(seq_no, partition_id, enqueued_at, body) rows with copies and broken bodies."""
    rows = [
        (1, 0, SENT, event("c", 10, 1000, version=1)),
        (2, 0, SENT, event("u", 10, 3000, status="closed", balance="5.50", version=3)),
        (3, 1, SENT, event("u", 10, 2000, status="frozen", version=2)),       # older, arrives later
        (4, 1, SENT, event("d", 11, 1500)),
        (5, 2, SENT, event("u", 12, 4000, version=7)),
        (6, 3, SENT, event("u", 12, 4000, version=8)),                          # tie on ts: seq wins
        (7, 2, T0 + dt.timedelta(hours=3), event("c", 13, 500)),             # delivered late
        (8, 2, SENT, '{"payload": {"before": null, "after": {"account_id": 14'),  # truncated
        (9, 2, SENT, '{"payload": "nope"}'),
        (10, 2, SENT, json.dumps({"payload": {"op": "x", "ts_ms": T0_MS, "after": {"account_id": 1}}})),
        (11, 2, SENT, json.dumps({"payload": {"op": "c", "ts_ms": str(T0_MS), "after": {"account_id": 1}}})),
        (12, 2, SENT, json.dumps({"payload": {"op": "c", "ts_ms": T0_MS, "after": None}})),
        (13, 2, SENT, json.dumps({"payload": {"op": "d", "ts_ms": T0_MS, "before": {"account_id": "1"}}})),
        (14, 2, SENT, json.dumps({"payload": {"op": "u", "ts_ms": T0_MS + 0.5, "after": {"account_id": 1}}})),
    ]
    return rows + [rows[0], rows[4], rows[7]]   # repeated deliveries


SCHEMA = "seq_no long, partition_id int, enqueued_at timestamp, body string"
QUARANTINED_SEQ = {8, 9, 10, 11, 12, 13, 14}
