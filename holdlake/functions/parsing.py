"""Lenient, row-by-row parsing of landed text values.

Each helper turns a text column into a typed column and yields NULL for a
value that cannot be read, so one bad field never fails or drops a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction (or a
# leading-dot fraction), optional exponent.  Excludes NaN, inf, 1,5 and 1d.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A timestamp text must start with a calendar date; otherwise the parser would
# silently take today's date for a bare time of day.
LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def lenient_double(text: Column) -> Column:
    """Text to DOUBLE; anything but a plain decimal number becomes NULL."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def lenient_utc_timestamp(text: Column) -> Column:
    """ISO date-time text with an optional offset to a UTC TIMESTAMP, else NULL.

    The fraction is optional and parsed per row, so values with and without
    microseconds both read correctly.
    """
    return F.when(text.rlike(LEADING_DATE), F.try_to_timestamp(text))


def lenient_date(text: Column) -> Column:
    """'YYYY-MM-DD' text to DATE; other spellings and impossible dates give NULL."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def _with_digest(text: Column) -> tuple[Column, Column]:
    """The text as the first element of an array whose second is the text's hash, and whether it stands there.

    Parsers stop after the first value.  Only a text that is exactly one JSON
    value has its own hash right after it.
    """
    digest = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    return whole, digest


def single_json(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one JSON value, else NULL.

    Sessions prepared by this library accept repeated keys; the last one counts.
    """
    whole, digest = _with_digest(text)
    # The function's argument is computed once, however often its body names it.
    value = lambda w: F.when(F.try_variant_get(w, "$[1]", "long") == digest, F.try_variant_get(w, "$[0]", "variant"))
    return F.get(F.transform(F.array(whole), value), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object, with nothing but white space around it."""
    whole, digest = _with_digest(text)
    return F.coalesce(opens_with(text, "{") & (F.try_variant_get(whole, "$[1]", "long") == digest), F.lit(False))


def opens_with(text: Column, bracket: str) -> Column:
    """Whether the first character that isn't JSON white space is ``bracket``."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)
