"""Value encoders for change-data-capture consumers.

Every encoder is a built-in Spark expression (no Python UDF), so encoding runs
inside whole-stage code generation on the executors. Results never depend on
the session time zone: wall clocks are decomposed field by field and instants
go through ``unix_micros``.

Each text parser has a strict form that yields NULL when the text does not
parse; ``keep_raw`` turns a strict result into a variant that falls back to
the original text, which is how row images keep values that fail to convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions.json_text import exact_json

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Text patterns accepted by the parsers below.
DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
TIME_RE = r"^(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?$"
CLOCK_RE = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d"  # times that a clock shows
STRICT_DIGITS = r"^\d+$"
TIMETZ_RE = r"^(\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}(?::\d{2}(?::\d{2})?)?)?$"
# Lenient timestamp text: date, space or T, time, optional fraction of any
# length, optional trailing Z or +HH:MM that is discarded rather than applied.
TS_TEXT_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(?:Z|[+-]\d{2}:\d{2})?$"


def floor_div(c: Column, n: int) -> Column:
    """Exact floor division of an integer column (rounds toward minus infinity).

    Subtracting the non-negative remainder first leaves an exact multiple of
    ``n``, so integral division has nothing to round.
    """
    c = c.cast("long")
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def keep_raw(encoded: Column, raw: Column) -> Column:
    """The encoded value, or the raw value where encoding failed, as a variant."""
    return F.coalesce(encoded.cast("variant"), raw.cast("variant"))


# -- dates -----------------------------------------------------------------

def date_days(c: Column, dtype: T.DataType = T.DateType()) -> Column:
    """Signed whole days since 1970-01-01; text that is not a date gives NULL."""
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(DATE_RE), F.unix_date(c.try_cast("date")))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_date(F.to_date(c))
    return F.unix_date(c)


# -- time of day -------------------------------------------------------------

def unit_for(precision: int | None) -> str:
    """'ms' for a declared precision of 3 or less, else 'us' (6 when undeclared)."""
    p = 6 if precision is None else precision
    return "ms" if p <= 3 else "us"


def time_since_midnight(c: Column, precision: int | None = None) -> Column:
    """``HH:MM:SS[.f]`` text as ms or µs since midnight; extra digits are cut.

    NULL for any other text and for times that no clock shows.
    """
    ok = c.rlike(TIME_RE) & c.rlike(CLOCK_RE)
    secs = (F.regexp_extract(c, TIME_RE, 1).cast("long") * 3600
            + F.regexp_extract(c, TIME_RE, 2).cast("long") * 60
            + F.regexp_extract(c, TIME_RE, 3).cast("long"))
    frac = F.regexp_extract(c, TIME_RE, 4)
    if unit_for(precision) == "ms":
        value = secs * 1000 + F.rpad(F.substr(frac, F.lit(1), F.lit(3)), 3, "0").cast("long")
    else:
        value = secs * MICROS_PER_SECOND + F.rpad(F.substr(frac, F.lit(1), F.lit(6)), 6, "0").cast("long")
    return F.when(ok, value)


def zoned_time_text(c: Column) -> Column:
    """Zoned time text as ``HH:MM:SS[.ffffff]±HH:MM``.

    The fraction is padded or cut to six digits and left out when it is zero.
    ``Z`` and ``+00`` become ``+00:00``, ``-05`` becomes ``-05:00``, offset
    seconds are dropped, and no offset in gives none out. NULL for any other
    text and for times that no clock shows.
    """
    ok = c.rlike(TIMETZ_RE) & c.rlike(CLOCK_RE)
    hms = F.regexp_extract(c, TIMETZ_RE, 1)
    frac6 = F.rpad(F.substr(F.regexp_extract(c, TIMETZ_RE, 2), F.lit(1), F.lit(6)), 6, "0")
    off = F.regexp_extract(c, TIMETZ_RE, 3)
    frac_text = F.when(frac6 == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac6))
    off_text = (F.when(off == "", F.lit(""))
                .when(off == "Z", F.lit("+00:00"))
                .when(F.length(off) == 3, F.concat(off, F.lit(":00")))
                .otherwise(F.substr(off, F.lit(1), F.lit(6))))
    return F.when(ok, F.concat(hms, frac_text, off_text))


# -- timestamps ------------------------------------------------------------

def wall_clock_micros(ts: Column) -> Column:
    """Epoch µs of a ``timestamp_ntz`` wall clock read as UTC, exact and zone-free."""
    second = F.extract(F.lit("SECOND"), ts)  # decimal(8,6): seconds with fraction
    return (F.unix_date(F.to_date(ts)).cast("long") * MICROS_PER_DAY
            + (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * MICROS_PER_SECOND
            + (second * MICROS_PER_SECOND).cast("long"))


def wall_clock_in_zone(ts: Column, assume_tz: str) -> Column:
    """The UTC wall clock of a local wall clock in ``assume_tz``.

    A time inside a daylight-saving gap takes the offset in force before the
    gap; an ambiguous time takes the earlier instant.
    """
    if assume_tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return ts
    return F.convert_timezone(F.lit(assume_tz), F.lit("UTC"), ts)


def micros_to_unit(us: Column, unit: str) -> Column:
    """µs as they are, or ms floored toward minus infinity."""
    return floor_div(us, 1000) if unit == "ms" else us


def parse_ts_text(c: Column) -> Column:
    """Lenient timestamp text as ``timestamp_ntz``; NULL when it does not parse.

    Impossible dates or times and a date alone do not parse; an offset is
    discarded, not applied.
    """
    ok = c.rlike(TS_TEXT_RE)
    frac6 = F.rpad(F.substr(F.regexp_extract(c, TS_TEXT_RE, 3), F.lit(1), F.lit(6)), 6, "0")
    text = F.concat(F.regexp_extract(c, TS_TEXT_RE, 1), F.lit(" "),
                    F.regexp_extract(c, TS_TEXT_RE, 2), F.lit("."), frac6)
    return F.when(ok, text.try_cast("timestamp_ntz"))


def ts_text_fraction_digits(c: Column) -> Column:
    return F.length(F.regexp_extract(c, TS_TEXT_RE, 3))


def epoch_value(c: Column, dtype: T.DataType, precision: int | None = None,
                assume_tz: str = "UTC") -> Column:
    """A ``timestamp`` (wall-clock) column as epoch ms (p <= 3) or µs, read in ``assume_tz``."""
    unit = unit_for(precision)
    if isinstance(dtype, T.TimestampType):
        return micros_to_unit(F.unix_micros(c), unit)
    wall = parse_ts_text(c) if isinstance(dtype, T.StringType) else c
    return micros_to_unit(wall_clock_micros(wall_clock_in_zone(wall, assume_tz)), unit)


def observed_epoch(c: Column, assume_tz: str = "UTC") -> tuple[Column, Column]:
    """Timestamp text with no declared precision: (value, unit) chosen per value.

    One to three written fraction digits give epoch ms (floored); none, or
    four and more, give epoch µs.
    """
    us = wall_clock_micros(wall_clock_in_zone(parse_ts_text(c), assume_tz))
    digits = ts_text_fraction_digits(c)
    is_ms = (digits >= 1) & (digits <= 3)
    value = F.when(is_ms, floor_div(us, 1000)).otherwise(us)
    unit = F.when(us.isNotNull(), F.when(is_ms, "ms").otherwise("us"))
    return F.when(us.isNotNull(), value), unit


def micros_iso_utc(us: Column) -> Column:
    """Epoch µs as ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``; the fraction only when non-zero."""
    sod = F.pmod(us, F.lit(MICROS_PER_DAY))
    days = floor_div(us, MICROS_PER_DAY)
    secs = floor_div(sod, MICROS_PER_SECOND)
    frac = F.pmod(sod, F.lit(MICROS_PER_SECOND))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"), F.lit("T"),
        two(floor_div(secs, 3600)), F.lit(":"), two(F.pmod(floor_div(secs, 60), F.lit(60))),
        F.lit(":"), two(F.pmod(secs, F.lit(60))),
        F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))),
        F.lit("Z"))


def instant_text(c: Column, dtype: T.DataType = T.TimestampType(), assume_tz: str = "UTC") -> Column:
    """A zoned timestamp as UTC ISO text; a wall clock is first read in ``assume_tz``.

    Text without a date is no timestamp and gives NULL.
    """
    if isinstance(dtype, T.TimestampType):
        return F.when(c.isNotNull(), micros_iso_utc(F.unix_micros(c)))
    if isinstance(dtype, T.StringType):
        zoned = c.try_cast("timestamp")
        day = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("timestamp_ntz"))
        us = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}.*:.*(Z|[+-]\d{2}(:?\d{2})?)$"), F.unix_micros(zoned)).otherwise(
            wall_clock_micros(wall_clock_in_zone(F.coalesce(parse_ts_text(c), day), assume_tz)))
        return F.when(us.isNotNull(), micros_iso_utc(us))
    return F.when(c.isNotNull(), micros_iso_utc(
        wall_clock_micros(wall_clock_in_zone(c, assume_tz))))


# -- decimals, intervals, binary, JSON -------------------------------------

def exact_text(c: Column) -> Column:
    """Decimals as plain text with every digit of the declared scale; others as text."""
    return c.cast("string")


def hex_bytes(c: Column) -> Column:
    """Binary as ``\\x`` followed by two lower-case hex digits per byte."""
    return F.concat(F.lit("\\x"), F.lower(F.hex(c)))


def json_value(c: Column) -> Column:
    """JSON text as a nested value (variant); text that is not JSON stays a string."""
    return F.coalesce(exact_json(c), c.cast("variant"))
