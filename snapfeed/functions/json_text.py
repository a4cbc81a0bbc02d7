"""Numbers in JSON text, exactly as written.

Spark reads a number with an exponent as a double, which holds only about 15
digits. These expressions work on the written digits instead, so ``1e2``
equals ``100`` and ``9007199254740993`` differs from ``9007199254740992e0``.
Of an object's repeated names the last one counts, if the session allows them
(``snapfeed.session.LAST_NAME_COUNTS``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of JSON text: a string, a number, or what stands between them.
JSON_PART = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"
EXPONENT = "[0-9][eE][+-]?[0-9]"
MOST_DIGITS = 38  # of an exact number in Spark


def _map_parts(text: Column, change: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(JSON_PART), F.lit(0)), change), "")


def _number(text: Column) -> tuple[Column, Column, Column]:
    """A number's sign, its digits, and how many of them stand before the decimal point."""
    sign, whole, fraction, exponent = (F.regexp_extract(text, NUMBER, i) for i in range(1, 5))
    point = F.length(whole) + F.coalesce(exponent.try_cast("decimal(30,0)"), F.lit(0))
    return sign, F.concat(whole, fraction), point


def number_key(text: Column) -> Column:
    """Text that is equal for equal numbers, whatever their length and spelling."""
    sign, digits, point = _number(text)
    kept = F.ltrim(digits, F.lit("0"))
    place = (point - F.length(digits) + F.length(kept)).cast("string")
    return F.when(kept == "", "0").otherwise(F.concat(sign, F.rtrim(kept, F.lit("0")), F.lit("@"), place))


def plain_number(text: Column) -> Column:
    """A number without its exponent; as it is if that would take too many digits."""
    sign, digits, point = _number(text)
    at = F.least(F.greatest(point, F.lit(-MOST_DIGITS)), F.lit(MOST_DIGITS)).cast("int")
    plain = (F.when(at <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -at), digits))
             .when(at >= F.length(digits), F.rpad(digits, at, F.lit("0")))
             .otherwise(F.concat(F.substr(digits, F.lit(1), at), F.lit("."), F.substr(digits, at + 1))))
    short = F.concat(sign, F.regexp_replace(plain, "^0+(?=[0-9])", ""))
    return F.when(text.rlike("[eE]") & (at == point) & (F.length(plain) <= MOST_DIGITS), short).otherwise(text)


def canonical_json(text: Column) -> Column:
    """A form of JSON text that is equal for equal values; text that is not JSON stays as it is.

    Names are sorted and numbers compare by value. Numbers become strings here,
    so a letter before each string keeps the two apart.
    """
    tagged = _map_parts(text, lambda part: F.when(part.startswith('"'), F.concat(F.lit('"s'), F.substr(part, F.lit(2))))
                        .when(part.rlike("^[-0-9]"), F.concat(F.lit('"n'), number_key(part), F.lit('"'))).otherwise(part))
    return F.when(F.try_parse_json(text).isNotNull(), F.to_json(F.try_parse_json(tagged))).otherwise(text)


def exact_json(text: Column) -> Column:
    """JSON text as a nested value with exact numbers; NULL for text that is not JSON."""
    plain = _map_parts(text, lambda part: F.when(part.rlike("^[-0-9]"), plain_number(part)).otherwise(part))
    valid = F.try_parse_json(text)
    return F.when(valid.isNotNull() & text.rlike(EXPONENT), F.try_parse_json(plain)).otherwise(valid)
