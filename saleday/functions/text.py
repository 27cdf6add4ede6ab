"""Parsers for manually entered text. Malformed input returns null and never raises.

Spark's built-in casts are too lenient for spreadsheet uploads (they accept '2024-10' as a date),
so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, trim, when

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format, returning null otherwise."""
    return when(_matches_fully(text, _DATE), text.try_cast("date"))


def readable_date(text: Column | str) -> Column:
    """Trim surrounding spaces, then parse with `parse_strict_date`."""
    return parse_strict_date(trim(text))


def is_valid_datetime(text: Column) -> Column:
    """Check for a valid datetime in exactly yyyy-MM-dd HH:mm:ss format. Null returns false."""
    has_valid_date = substring_index(text, " ", 1).try_cast("date").isNotNull()
    return has_valid_date & _matches_fully(text, f"{_DATE} {_TIME_OF_DAY}")


def readable_id(text: Column | str) -> Column:
    """Parse a 64-bit id from digits with an optional sign; '17.0' returns null."""
    trimmed = trim(text)
    return when(_matches_fully(trimmed, _INTEGER), trimmed.try_cast("bigint"))


def spreadsheet_id(text: Column | str) -> Column:
    """Parse an id that a spreadsheet coerced to a float: '17.0', '1.7E+01' and '16.6' give 17."""
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    # Reject 2**63 explicitly, because the cast would clamp it to the maximum bigint.
    is_valid = _matches_fully(trimmed, _NUMBER) & (number < 2.0**63)
    return when(is_valid, F.round(number).try_cast("bigint"))
