"""snapfeed: turn two snapshots of the same tables into a change feed, on Spark.

The library compares an old and a new snapshot of each table, finds inserted,
updated and deleted rows (by primary key, by the best unique index, or as a
multiset when a table has no key), encodes the row images the way
change-data-capture consumers expect, wraps every change in a Debezium-style
JSON event and writes the events out, with a per-table run summary.

Everything is expressed as DataFrame operations so that no table, image or
event ever has to pass through the Spark driver.
"""

from snapfeed.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
