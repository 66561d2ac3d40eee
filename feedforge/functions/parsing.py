"""Lenient, session-independent parsers for the raw text fields of the feed.

Spark's plain casts throw on bad input when ANSI mode is on and read zone-less timestamps
in the session time zone. The feed is dirty by nature, so each parser here first checks the
text against the exact shape it accepts and then uses a ``try_`` conversion: unreadable text
gives NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020 that Java's String.trim removes from both ends.
_BLANKS = "".join(chr(code) for code in range(0x21))

# A number: optional sign, digits with at most one decimal point (at least one digit),
# optional exponent; or NaN / Infinity with an optional sign.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"

# An integer reading: optional sign, digits with at most one decimal point (at least one digit).
INTEGER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# The event-time shapes that read: a date, optionally followed by T or a space, a time of day
# with 1 to 6 fraction digits, and Z or an offset +HH:MM / -HH:MM.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(c: Column | str) -> Column:
    """Remove leading and trailing white space and control characters (U+0000 to U+0020)."""
    return F.trim(_col(c), F.lit(_BLANKS))


def reads_as_number(c: Column | str) -> Column:
    """True when the text, once stripped, is a decimal number, NaN or Infinity; never NULL."""
    return number_shape(strip_blank(c))


def number_shape(text: Column) -> Column:
    """``reads_as_number`` for text already stripped."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """The unrounded double value of text that reads as a number, else NULL."""
    text = strip_blank(c)
    return F.when(number_shape(text), text.try_cast("double"))


def cast_amount(c: Column | str) -> Column:
    """Amount text to a double rounded half away from zero to 2 places, else NULL.

    Rounding is done on the decimal value as written (``1.005`` gives 1.01), through an exact
    decimal; values too large for a decimal, NaN and the infinities go through a double.
    A zero result is always 0.0, never -0.0.
    """
    return amount_from_text(strip_blank(c))


def amount_from_text(text: Column) -> Column:
    """``cast_amount`` for text already stripped."""
    # Digits past the 18th decimal are cut, not rounded: they can't change the second one.
    written = F.regexp_replace(text, r"(\.[0-9]{18})[0-9]+\z", "$1")
    exact = F.round(written.try_cast("decimal(38,18)"), 2).cast("double")
    wide = F.round(text.try_cast("double"), 2)
    return F.when(number_shape(text), F.coalesce(exact, wide))


def cast_int(c: Column | str) -> Column:
    """Text to a 32-bit integer: fractions truncate toward zero; junk or overflow is NULL."""
    return int_from_text(strip_blank(c))


def int_from_text(text: Column) -> Column:
    """``cast_int`` for text already stripped."""
    whole = F.substring_index(text, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(text.rlike(INTEGER_PATTERN), value)


def parse_timestamp(c: Column | str) -> Column:
    """Mixed ISO-8601 text to one UTC instant, independent of the session time zone.

    Zone-less text and a bare date are UTC; an offset is converted. Any other text, or an
    impossible date such as 30 February, gives NULL. Text of an accepted shape is given an
    explicit zone and read by Spark's own timestamp cast.
    """
    return timestamp_from_text(strip_blank(c))


def timestamp_from_text(text: Column) -> Column:
    """``parse_timestamp`` for text already stripped."""
    day = F.substring(text, 1, 10)
    clock = F.when(F.length(text) == 10, F.lit("00:00:00")).otherwise(F.substring(text, 12, 64))
    local = F.concat(day, F.lit("T"), clock)
    has_zone = text.endswith("Z") | (
        (F.length(text) > 19) & F.substring(text, -6, 1).isin("+", "-")
    )
    zoned = F.when(has_zone, local).otherwise(F.concat(local, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros, day = F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY)
    days = ((micros - F.pmod(micros, day)) / day).cast("int")  # a whole number, so the division is exact
    return F.date_from_unix_date(days)


def trim_label(c: Column | str) -> Column:
    """Remove spaces (U+0020 only) from both ends; case, tabs and inner text are kept."""
    return F.trim(_col(c))


def normalize_status(c: Column | str) -> Column:
    """Trim spaces and lower-case by Unicode rules; any value passes through."""
    return F.lower(F.trim(_col(c)))
