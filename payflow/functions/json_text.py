"""Exact conversions between JSON text and typed values.

Spark's JSON reader is too lenient for payment data: it parses ``"12,50"`` as 1250 and interprets
timestamps without a zone in the session time zone. Its writer uses a fixed fractional-second
precision. This module therefore validates, parses and formats individual fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from payflow.functions.time import to_utc_ntz
from payflow.schemas import TIMESTAMP, TEXT

# The string and number tokens of RFC 8259.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# ISO-8601 timestamp with a time zone. The cast validates that the date exists.
_ISO_YEAR_PATTERN = r"(?:\d{4}|\+\d{5}|-\d{4,5})"
_ISO_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_INSTANT_PATTERN = rf"^{_ISO_YEAR_PATTERN}-\d\d-\d\dT{_ISO_TIME_PATTERN}\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only JSON whitespace."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a JSON number, rounding half away from zero. Return null if invalid or on overflow."""
    # Treat tiny values as zero: rescaling 1e-99999999 exactly would take minutes.
    underflows = F.abs(text.try_cast("double")) < 10.0 ** -(data_type.scale + 1)
    number = F.when(underflows, F.lit(0).cast(data_type)).otherwise(
        text.try_cast(data_type)
    )
    return F.when(text.rlike(rf"^{NUMBER_PATTERN}\z"), number)


def decimal_places(number: Column) -> Column:
    """Return a JSON number's scale (fractional digits minus exponent, at least 0) as a double."""
    fraction_digits = F.length(F.regexp_extract(number, r"\.(\d+)", 1))
    exponent = F.regexp_extract(number, r"[eE]([+-]?\d+)", 1).try_cast("double")
    return F.greatest(fraction_digits - F.zeroifnull(exponent), F.lit(0.0))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset, truncating to microseconds.

    Returns null for any other input. Years outside 0000 to 9999 have a sign and up to five digits,
    matching the output of ``format_instant``.
    """
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), with_seconds.try_cast(TIMESTAMP))


def format_text(text: Column) -> Column:
    """Format text as a JSON string, escaping only quotes, backslashes and control characters."""
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(_quote(text))


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with 0, 3 or 6 fractional digits as needed."""
    without_trailing_zeros = F.replace(
        to_utc_ntz(timestamp).cast(TEXT), F.lit(" "), F.lit("T")
    )
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))
    zeros = F.when(fraction == 0, "")
    for unit, padding in (
        (100_000, "00"),
        (10_000, "0"),
        (1_000, ""),
        (100, "00"),
        (10, "0"),
    ):
        zeros = zeros.when(fraction % unit == 0, padding)
    return _quote(without_trailing_zeros, zeros.otherwise(""), F.lit("Z"))


def format_double(number: Column) -> Column:
    """Format a double in its shortest round-trip form: ``12.0``, ``1.25E7``, or quoted ``"NaN"``.

    Before Java 19 the cast prints extra digits for some very large and very small values, such
    as 1.9999999999999998E23 for 2e23. Those are retried with 15, 16 and 17 significant digits.
    """
    default_text = number.cast(TEXT)
    candidates = [F.format_string(f"%.{places}E", number) for places in (14, 15, 16)]
    exact = F.coalesce(
        *(F.when(text.try_cast("double") == number, text) for text in candidates)
    )
    trimmed = F.regexp_replace(exact, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    return (
        F.when(~(F.abs(number) < float("inf")), _quote(default_text))
        .when(default_text.contains("E") & (F.length(default_text) > 17), trimmed)
        .otherwise(default_text)
    )


def _quote(*parts: Column) -> Column:
    return F.concat(F.lit('"'), *parts, F.lit('"'))
