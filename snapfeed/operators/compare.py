"""Null-safe, type-aware equality of row values.

Two values are equal when both are NULL or both hold the same value by type:
text exactly (case, spaces and Unicode form count), XML as text, arrays
element by element, decimals by value, NaN equal to NaN, timestamps to the
microsecond. JSON text is compared as parsed JSON, so key order, spacing and
``1`` against ``1.0`` do not count. Maps compare by their sorted entries and
variants by their canonical JSON, since Spark cannot compare either directly.
Comparison happens on the raw, unencoded values: encoding to milliseconds
would hide real changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions.entries import ENTRY_TYPES, last_entries
from snapfeed.functions.json_text import canonical_json

JSON_TYPES = ("json", "jsonb")


def needs_conversion(dtype: T.DataType, source_type: str | None = None) -> bool:
    if source_type in JSON_TYPES and isinstance(dtype, T.StringType):
        return True
    if source_type in ENTRY_TYPES and isinstance(dtype, T.ArrayType):
        return True
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return needs_conversion(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(needs_conversion(f.dataType) for f in dtype.fields)
    return False


def comparable(c: Column, dtype: T.DataType, source_type: str | None = None) -> Column:
    """A form of ``c`` on which Spark's null-safe equality is the equality above."""
    if source_type in JSON_TYPES and isinstance(dtype, T.StringType):
        return canonical_json(c)
    if source_type in ENTRY_TYPES and isinstance(dtype, T.ArrayType):
        return last_entries(c)
    if isinstance(dtype, T.VariantType):
        return F.to_json(c)
    if isinstance(dtype, T.MapType):
        vt = dtype.valueType
        entries = F.map_entries(c)
        if needs_conversion(vt):
            entries = F.transform(entries, lambda e: F.struct(
                e["key"].alias("key"), comparable(e["value"], vt).alias("value")))
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType) and needs_conversion(dtype.elementType):
        et = dtype.elementType
        return F.transform(c, lambda x: comparable(x, et))
    if isinstance(dtype, T.StructType) and needs_conversion(dtype):
        return F.when(c.isNotNull(), F.struct(*[
            comparable(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    return c


def comparable_struct(image: Column, fields: list[T.StructField],
                      source_types: dict[str, str] | None = None) -> Column:
    st = source_types or {}
    return F.struct(*[comparable(image.getField(f.name), f.dataType, st.get(f.name)).alias(f.name)
                      for f in fields])


def value_differs(b: Column, a: Column, dtype: T.DataType, source_type: str | None = None
                  ) -> Column:
    """True when two values differ; comparable forms are built only when raw values differ."""
    raw_differs = ~b.eqNullSafe(a) if not isinstance(dtype, (T.MapType, T.VariantType)) \
        else F.lit(True)
    if not needs_conversion(dtype, source_type):
        return raw_differs
    # Identical raw values are equal; only differing ones are parsed or sorted.
    return raw_differs & ~comparable(b, dtype, source_type).eqNullSafe(
        comparable(a, dtype, source_type))


def differs(before: Column, after: Column, fields: list[T.StructField],
            source_types: dict[str, str] | None = None) -> Column:
    """True when any of ``fields`` differs between two row images."""
    if not fields:
        return F.lit(False)
    st = source_types or {}
    plain = [f for f in fields if not needs_conversion(f.dataType, st.get(f.name))]
    special = [f for f in fields if needs_conversion(f.dataType, st.get(f.name))]
    out = None
    if plain:
        # One null-safe struct comparison covers every plain column.
        out = ~F.struct(*[before.getField(f.name).alias(f.name) for f in plain]).eqNullSafe(
            F.struct(*[after.getField(f.name).alias(f.name) for f in plain]))
    for f in special:
        d = value_differs(before.getField(f.name), after.getField(f.name), f.dataType,
                          st.get(f.name))
        out = d if out is None else (out | d)
    return out


def differing_columns(before: Column, after: Column, fields: list[T.StructField],
                      source_types: dict[str, str] | None = None) -> Column:
    """Names of the differing ``fields``, in the order given."""
    st = source_types or {}
    flags = [F.when(value_differs(before.getField(f.name), after.getField(f.name), f.dataType,
                                  st.get(f.name)), F.lit(f.name)) for f in fields]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
