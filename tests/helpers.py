"""Small helpers for building test tables and comparing results as multisets."""

from collections import Counter

from pyspark.sql import functions as F


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return Counter(tuple(r) for r in sel.collect())


def ops(changes):
    return Counter(r["op"] for r in changes.select("op").collect())


def image_rows(changes, op, cols):
    col = "after" if op == "c" else "before"
    return Counter(tuple(r) for r in changes.where(F.col("op") == op)
                   .select(*[F.col(col).getField(c) for c in cols]).collect())
