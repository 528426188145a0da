"""Column expressions that cut raw text lines into typed fields.

Every function here returns a ``Column`` built from Spark's own SQL functions,
so parsing runs inside whole-stage generated code next to the scan. Nothing is
evaluated in Python.

The text rules are strict on purpose: a field that a person would read as a
number but that carries blanks, thousands separators or a decimal point where
an integer is expected is *not* a number. Invalid values become NULL, and the
record-level functions in :mod:`linewise.operators.records` turn that into an
invalid line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only. ``\z`` is the true end of input:
# Java's ``$`` would also match before a trailing carriage return.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Decimal syntax: optional sign, digits with an optional point (or a point and
# digits), optional exponent; or NaN as Java writes it. Blanks (code points up
# to U+0020) may surround the number.
DECIMAL_TEXT = (r"^[\x00-\x20]*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)"
                r"[\x00-\x20]*\z")

# yyyy-MM-dd HH:mm:ss with two-digit fields; the calendar check follows.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Characters Java's String.trim removes: every code point up to U+0020.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _quoted(separator: str) -> str:
    return r"\Q" + separator + r"\E"


def drop_trailing(text: Column, separator: str) -> Column:
    """Removes every trailing copy of ``separator`` (``a|b||`` becomes ``a|b``).

    A one-character separator uses ``rtrim`` with that character, which
    needs no regular expression.
    """
    if len(separator) == 1:
        return F.rtrim(text, F.lit(separator))
    return F.regexp_replace(text, F.lit(f"(?:{_quoted(separator)})+\\z"), F.lit(""))


def split_fields(text: Column, separator: str) -> Column:
    """Splits on every ``separator``, keeping inner empty fields.

    Trailing separators are dropped first, so trailing empty fields vanish as
    they do with Java's ``String.split``; a blank line gives one empty field.
    """
    return F.split(drop_trailing(text, separator), _quoted(separator), -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position`` of an array of fields, NULL when absent."""
    return F.get(fields, F.lit(position - 1))


def java_trim(text: Column) -> Column:
    """Strips control characters and spaces from both ends, like ``String.trim``."""
    return F.regexp_replace(text, F.lit(_EDGE_BLANKS), F.lit(""))


def parse_integer(text: Column, type_name: str = "int") -> Column:
    """Strict integer: optional sign and ASCII digits; NULL otherwise or on overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """Double in decimal syntax or NaN, blanks around it allowed; NULL otherwise.

    One pattern check and one cast: Spark's cast trims the same blanks and
    reads a signed NaN.
    """
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_utc_timestamp(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` with a real date and time, read as UTC.

    The shape is checked by pattern, the calendar by Spark's strict parser
    (``2015-02-30`` and ``24:00:00`` fail). Appending ``Z`` pins the zone, so
    the instant does not depend on the session time zone.
    """
    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def whole_minutes(seconds: Column) -> Column:
    """Seconds to minutes truncated toward zero: -90 gives -1, 119 gives 1.

    Spark's ``%`` keeps the dividend's sign, so subtracting it leaves an exact
    multiple of 60 on the zero side.
    """
    return ((seconds - seconds % 60) / 60).cast("long")
