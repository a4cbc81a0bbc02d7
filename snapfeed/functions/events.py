"""Debezium-style change events: the envelope and its JSON serialisation.

Layout, in field order::

    payload: before, after, ts_ms, ts_us, ts_ns, source, op
    source:  ts_ms, ts_us, ts_ns, version, connector, name, db, schema, table [, snapshot]

One fixed instant stamps the whole run: ``ts_ms`` is a number, ``ts_us`` and
``ts_ns`` are decimal text derived from it (so nothing finer than a
millisecond survives). ``snapshot`` is left out unless given. There is no
top-level schema block.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_INSTANT = "2025-08-22T14:00:00Z"
JSON_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class EventSource:
    """Constant parts of the source block."""

    db: str = "db1"
    version: str = "3.2.0.Final"
    connector: str = "postgresql"
    name: str = "PostgreSQL_server"
    # 'true', 'last' or 'false' when given, or a column that tells it for each row.
    snapshot: str | Column | None = None


def instant_ms(instant: str | datetime = DEFAULT_INSTANT) -> int:
    """Epoch milliseconds of an ISO instant; anything finer is dropped."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def _col(v: str | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def source_block(schema_name: str | Column, table_name: str | Column, ts_ms: int,
                 source: EventSource = EventSource()) -> Column:
    fields = [F.lit(ts_ms).cast("long").alias("ts_ms"),
              F.lit(str(ts_ms * 1000)).alias("ts_us"),
              F.lit(str(ts_ms * 1_000_000)).alias("ts_ns"),
              F.lit(source.version).alias("version"),
              F.lit(source.connector).alias("connector"),
              F.lit(source.name).alias("name"),
              F.lit(source.db).alias("db"),
              _col(schema_name).alias("schema"),
              _col(table_name).alias("table")]
    if source.snapshot is not None:
        fields.append(_col(source.snapshot).alias("snapshot"))
    return F.struct(*fields)


def envelope(before: Column, after: Column, op: Column, schema_name: str | Column,
             table_name: str | Column, instant: str | datetime = DEFAULT_INSTANT,
             source: EventSource = EventSource()) -> Column:
    """The change event of one change row, as a struct ``{payload: {...}}``."""
    ts = instant_ms(instant)
    payload = F.struct(before.alias("before"), after.alias("after"),
                       F.lit(ts).cast("long").alias("ts_ms"),
                       F.lit(str(ts * 1000)).alias("ts_us"),
                       F.lit(str(ts * 1_000_000)).alias("ts_ns"),
                       source_block(schema_name, table_name, ts, source).alias("source"),
                       op.alias("op"))
    return F.struct(payload.alias("payload"))


def serialize(event: Column) -> Column:
    """One JSON document per event; NULL fields kept, non-ASCII left as is."""
    return F.to_json(event, JSON_OPTIONS)
