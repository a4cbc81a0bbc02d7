"""Row-level operators: comparison, the three diff kinds, merges and reconciliation."""

from snapfeed.operators.diff import (
    changed_pairs, deleted, diff_keyed, diff_keyless, diff_keys_only, diff_table,
    inserted, updated,
)

__all__ = ["changed_pairs", "deleted", "diff_keyed", "diff_keyless",
           "diff_keys_only", "diff_table", "inserted", "updated"]
