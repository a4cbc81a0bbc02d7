"""Ready-made jobs over a snapshot export folder.

Each public function takes a session and the export folder (see
``snapfeed.sources.export``) and returns a DataFrame; jobs that write output
write it under the session's checkpoint root and return what they wrote, read
back. Defaults follow the operational setup: publications ``pub_core``,
``pub_ledger`` and ``pub_ops``; run instant 2025-08-22T14:00:00Z; database
``db1``; wall clocks read in UTC.
"""
