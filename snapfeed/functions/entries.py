"""Maps held as arrays of key and value, as files exported from a database may hold them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_TYPES = ("hstore",)  # database types that are such maps


def last_entries(entries: Column) -> Column:
    """Map entries held as an array, sorted by key; of those with equal keys only the last.

    Entries without a key are left out.
    """
    placed = F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("i"), e["value"].alias("value")))
    ordered = F.array_sort(F.filter(placed, lambda e: e["key"].isNotNull()))
    # The one-element array binds the sorted entries, so that they are sorted once.
    last = F.transform(F.array(ordered), lambda s: F.filter(
        s, lambda e, i: ~F.coalesce(F.get(s, i + 1)["key"] == e["key"], F.lit(False))))
    return F.transform(F.get(last, F.lit(0)), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
