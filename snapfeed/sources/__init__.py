"""Readers: snapshot exports, snapshot pairs, JDBC snapshots and the live feed."""

from snapfeed.sources.export import SnapshotExport
from snapfeed.sources.pair import PairError, read_pair

__all__ = ["SnapshotExport", "PairError", "read_pair"]
