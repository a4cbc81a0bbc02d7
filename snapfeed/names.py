"""Helpers for column names that may hold spaces, dots, quotes or upper case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-quote a column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """Column reference by exact name, whatever characters it holds."""
    return F.col(quote(name))


def field(struct_col: Column, name: str) -> Column:
    """Field of a struct column by exact name."""
    return struct_col.getField(name)
