"""Encode whole row images by column type, and load images held as JSON text.

The source type named by the catalog decides each column's encoding:

=================  ==========================================================
``date``           days since 1970-01-01
``time(p)``        ms (p <= 3) or µs since midnight
``timetz``         ``HH:MM:SS[.ffffff]±HH:MM`` text
``timestamp(p)``   epoch ms (p <= 3) or µs, the wall clock read in ``assume_tz``
``timestamptz``    UTC ISO text ending in ``Z``
``numeric``        exact text at the declared scale
``interval``       its text
``bytea``          ``\\x`` and lower-case hex
``json(b)``        the nested JSON value, not a quoted string
``hstore``         an object of its keys and values
others             unchanged (arrays as JSON arrays, NaN as ``"NaN"``)
=================  ==========================================================

Without a catalog type, the Spark type decides (dates, wall-clock and zoned
timestamps, decimals and binary as above). A text value that fails to
convert is kept as it was. NULL images and NULL values stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions import encode as E
from snapfeed.functions.entries import ENTRY_TYPES, last_entries

NUMERIC_TYPES = ("numeric", "decimal")
JSON_TYPES = ("json", "jsonb")


def encode_value(c: Column, dtype: T.DataType, source_type: str | None = None,
                 precision: int | None = None, assume_tz: str = "UTC",
                 observed_units: bool = False) -> Column:
    """Encode one value by its catalog type.

    With ``observed_units``, timestamp text whose column declares no precision
    gets its unit per value from the written fraction (1-3 digits: ms, else µs).
    """
    st = (source_type or "").lower()
    text = isinstance(dtype, T.StringType)
    if observed_units and st == "timestamp" and text and precision is None:
        value, _ = E.observed_epoch(c, assume_tz)
        return E.keep_raw(value, c)
    if st == "date" or (not st and isinstance(dtype, T.DateType)):
        return E.keep_raw(E.date_days(c, dtype), c) if text else E.date_days(c, dtype)
    if st == "time" and text:
        return E.keep_raw(E.time_since_midnight(c, precision), c)
    if st == "timetz" and text:
        return E.keep_raw(E.zoned_time_text(c), c)
    if st == "timestamp" or (not st and isinstance(dtype, T.TimestampNTZType)):
        value = E.epoch_value(c, dtype, precision, assume_tz)
        return E.keep_raw(value, c) if text else value
    if st == "timestamptz" or (not st and isinstance(dtype, T.TimestampType)):
        value = E.instant_text(c, dtype, assume_tz)
        return E.keep_raw(value, c) if text else value
    if st in NUMERIC_TYPES or (not st and isinstance(dtype, T.DecimalType)):
        return E.exact_text(c)
    if st == "interval":
        return c.cast("string")
    if st == "bytea" or (not st and isinstance(dtype, T.BinaryType)):
        return E.hex_bytes(c) if isinstance(dtype, T.BinaryType) else c
    if st in JSON_TYPES and text:
        return E.json_value(c)
    if st in ENTRY_TYPES and isinstance(dtype, T.ArrayType):
        return F.map_from_entries(last_entries(c))
    return c


def encode_image(image: Column, fields: list[T.StructField],
                 types: dict[str, tuple[str, int | None]] | None = None,
                 assume_tz: str = "UTC", observed_units: bool = False) -> Column:
    """Encode every field of a row image; a NULL image stays NULL."""
    types = types or {}
    encoded = []
    for f in fields:
        st, p = types.get(f.name, (None, None))
        encoded.append(encode_value(image.getField(f.name), f.dataType, st, p, assume_tz,
                                    observed_units).alias(f.name))
    return F.when(image.isNotNull(), F.struct(*encoded))


def image_fields(changes: DataFrame) -> list[T.StructField]:
    """The column fields of a change table's images."""
    for name in ("after", "before"):
        dtype = changes.schema[name].dataType
        if isinstance(dtype, T.StructType):
            return list(dtype.fields)
    raise ValueError("change rows carry no image struct")


def encode_changes(changes: DataFrame,
                   types: dict[str, tuple[str, int | None]] | None = None,
                   assume_tz: str = "UTC", observed_units: bool = False) -> DataFrame:
    """Encode both images of every change row in one projection."""
    fields = image_fields(changes)
    others = [c for c in changes.columns if c not in ("before", "after")]
    return changes.select(
        *others,
        encode_image(F.col("before"), fields, types, assume_tz, observed_units).alias("before"),
        encode_image(F.col("after"), fields, types, assume_tz, observed_units).alias("after"))


def images_json(changes: DataFrame,
                types: dict[str, tuple[str, int | None]] | None = None,
                assume_tz: str = "UTC") -> DataFrame:
    """Encoded images as JSON objects (``before_json``, ``after_json``), NULL kept."""
    enc = encode_changes(changes, types, assume_tz)
    opts = {"ignoreNullFields": "false"}
    return (enc.withColumn("before_json", F.to_json("before", opts))
            .withColumn("after_json", F.to_json("after", opts)))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"__end":true}]')), "array<struct<__end: boolean>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
                      & F.get(parsed, F.lit(1))["__end"], F.lit(False))


def parse_image(text: Column, schema: T.StructType) -> Column:
    """A JSON-text image as a struct; malformed or non-object text gives NULL."""
    return F.when(is_json_object(text), F.from_json(text, schema))
