"""Divide a table into parts of even size, each named by a row filter.

The parts are ranges of the rows' own order: by the first column, equal values
by the second, and so on, with NULL before every value. So they need no key, a
value that a third of all rows share is divided by the columns after it, and
an index on the first columns serves each part. The limits come from a bounded
sample of rows; every row still meets exactly one filter.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.names import qcol

SAMPLED_PER_PART = 2000  # rows from which limits are chosen
# Types whose order and spelling are the same in Spark and in the source database.
ORDERED = (T.IntegralType, T.DecimalType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)

Limit = tuple  # a row's values in the dividing columns


def dividing_columns(schema: T.StructType, key_columns: list[str]) -> list[str]:
    """The key's columns, then all others, as far as they can be ordered."""
    names = key_columns + [n for n in schema.names if n not in key_columns]
    return [n for n in names if isinstance(schema[n].dataType, ORDERED)]


def rank(row: tuple) -> tuple:
    """A sort key that puts NULL first and text in the order of its bytes."""
    return tuple((v is not None, v.encode() if isinstance(v, str) else v) if v is not None else (False,) for v in row)


def choose_limits(rows: list[tuple], parts: int) -> list[Limit]:
    """At most ``parts - 1`` rising limits that divide ``rows`` evenly.

    Each part starts at its limit. Where one row repeats so often that it fills
    a part, the next part starts right after it.
    """
    rows = sorted(rows, key=rank)
    ranks = [rank(r) for r in rows]
    limits, last = [], 0
    for i in range(1, parts):
        at = bisect_left(ranks, ranks[i * len(rows) // parts]) if rows else 0
        if at <= last:  # the same row again: go on behind it
            at = next((j for j in range(last, len(rows)) if ranks[j] != ranks[last]), 0)
        if at > last:
            limits.append(rows[at])
            last = at
    return limits


def sampled_limits(table: DataFrame, columns: list[str], rows: int, parts: int) -> list[Limit]:
    """Limits from a random sample of about ``SAMPLED_PER_PART`` rows a part, or all rows if there are fewer."""
    share = SAMPLED_PER_PART * parts / max(rows, 1)
    some = table.select(*(qcol(c) for c in columns))
    if share < 1:
        some = some.sample(share, seed=1)
    return choose_limits([tuple(r) for r in some.collect()], parts) if columns else []


def literal(v: object) -> str:
    """A value as standard SQL."""
    if isinstance(v, (int, Decimal)):
        return f"{v:f}" if isinstance(v, Decimal) else str(v)
    if isinstance(v, dt.datetime):
        kind = "TIMESTAMP WITH TIME ZONE" if v.tzinfo else "TIMESTAMP"
        return f"{kind} '{v.isoformat(' ')}'"
    if isinstance(v, dt.date):
        return f"DATE '{v.isoformat()}'"
    return "'" + str(v).replace("'", "''") + "'"


def column_sql(name: str, dtype: T.DataType) -> str:
    """A column, text compared byte by byte whatever the database's language."""
    quoted = '"' + name.replace('"', '""') + '"'
    return f'{quoted} COLLATE "C"' if isinstance(dtype, T.StringType) else quoted


def at_or_after(columns: list[str], limit: Limit) -> str:
    c, v, rest = columns[0], limit[0], columns[1:]
    if v is None:
        return f"({c} IS NOT NULL OR {at_or_after(rest, limit[1:])})" if rest else "1 = 1"
    return f"({c} > {literal(v)} OR ({c} = {literal(v)} AND {at_or_after(rest, limit[1:])}))" if rest else f"{c} >= {literal(v)}"


def before(columns: list[str], limit: Limit) -> str:
    c, v, rest = columns[0], limit[0], columns[1:]
    if v is None:
        return f"({c} IS NULL AND {before(rest, limit[1:])})" if rest else "1 = 0"
    equal = f" OR ({c} = {literal(v)} AND {before(rest, limit[1:])})" if rest else ""
    return f"({c} IS NULL OR {c} < {literal(v)}{equal})"


def conditions(columns: list[str], limits: list[Limit], parts: int) -> list[str]:
    """The filter of each part in the source database's SQL; parts without a range are empty."""
    found = []
    for low, high in zip([None, *limits], [*limits, None], strict=True):
        both = [at_or_after(columns, low)] if low else []
        both += [before(columns, high)] if high else []
        found.append(" AND ".join(both) or "1 = 1")
    return found + ["1 = 0"] * (parts - len(found))


def rows_by_part(table: DataFrame, columns: list[str], limits: list[Limit]) -> dict[int, int]:
    """How many rows of the table lie in each part, numbered from 1."""
    row = F.struct(*(qcol(c) for c in columns)) if columns else F.struct(F.lit(0))
    passed = [(row >= F.struct(*(F.lit(v).cast(table.schema[c].dataType).alias(c) for c, v in zip(columns, limit, strict=True)))
               ).cast("int") for limit in limits]
    part = reduce(lambda a, b: a + b, passed, F.lit(1))
    return {r["part"]: r["count"] for r in table.select(part.alias("part")).groupBy("part").count().collect()}


def split_table(table: DataFrame, key_columns: list[str], parts: int = 8) -> list[tuple[int, str, int]]:
    """``parts`` parts of a table: number, filter and rows.

    As few columns divide the table as can do it evenly, since every filter
    names them all. Columns of other types (arrays, floating point, binary)
    divide nothing: rows that differ only in them stay together.
    """
    usable = dividing_columns(table.schema, key_columns)
    total = table.count()
    for n in sorted({min(len(usable), k) for k in (max(1, len(key_columns)), 3, len(usable))}):
        columns = usable[:n]
        limits = sampled_limits(table, columns, total, parts)
        counts = rows_by_part(table, columns, limits)
        if max(counts.values(), default=0) * parts <= 1.6 * total:
            break
    names = [column_sql(c, table.schema[c].dataType) for c in columns]
    return [(i, text, counts.get(i, 0)) for i, text in enumerate(conditions(names, limits, parts), 1)]
