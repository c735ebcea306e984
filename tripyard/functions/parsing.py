"""Lenient parsers for the numbers, dates and times in the feeds. Invalid input becomes null.

Each parser validates the format with a regex and then casts. Trying date formats in sequence would
cost a JVM exception per mismatch, and would depend on the session time zone and parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.values import finite

# Regex patterns for the formats used in the feeds.
DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
YEAR = r"(?!0000)\d{4}"
ISO_DAY = rf"{YEAR}-\d\d-\d\d"  # 2024-03-04
SLASH_DAY = rf"(\d\d?)/(\d\d?)/({YEAR})"  # 3/4/2024, month first
DOTTED_DAY = r"(\d\d)\.(\d\d)\.(\d\d)"  # 04.03.24, day first
TIME_OF_DAY = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"  # 07:05:00
UNPADDED_TIME_OF_DAY = r"([01]?\d|2[0-3]):[0-5]\d:[0-5]\d"  # 7:05:00 or 07:05:00


def _fully_matches(text: Column, *patterns: str) -> Column:
    return text.rlike(rf"\A(?:{'|'.join(patterns)})\z")


def _slashes_to_iso(text: Column) -> Column:
    return F.regexp_replace(text, rf"\A{SLASH_DAY}", "$3-$1-$2")


def number(column: str) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces."""
    text = F.col(column).cast("string")
    return finite(
        F.when(_fully_matches(text, f" *{DECIMAL} *"), text).try_cast("double")
    )


def parse_int(column: str) -> Column:
    """Parse a number and truncate it to an integer ("4.0" becomes 4); null on 32-bit overflow."""
    return number(column).try_cast("int")


def gps_day(column: Column | str) -> Column:
    """Parse a GPS trip date in M/d/yyyy or ISO format, with an optional trailing time."""
    text = F.trim(column)
    is_valid = _fully_matches(text, rf"({SLASH_DAY}|{ISO_DAY})( {TIME_OF_DAY})?")
    return F.when(is_valid, _slashes_to_iso(text)).try_cast("date")


def parse_gps_time(column: Column | str, day: Column) -> Column:
    """Parse a GPS timestamp, using `day` as the date for time-only values."""
    text = F.trim(column)
    with_date = F.concat(day.cast("string"), F.lit(" "), text)
    is_timestamp = _fully_matches(
        text, f"{SLASH_DAY} {UNPADDED_TIME_OF_DAY}", f"{ISO_DAY} {TIME_OF_DAY}"
    )
    iso = F.when(_fully_matches(text, UNPADDED_TIME_OF_DAY), with_date).when(
        is_timestamp, _slashes_to_iso(text)
    )
    return iso.try_cast("timestamp_ntz")


def service_day(column: Column | str) -> Column:
    """Parse the service date of a passenger count. Two-digit years map to 2000-2099."""
    text = F.trim(column)
    dotted_as_iso = F.regexp_replace(text, rf"\A{DOTTED_DAY}", "20$3-$2-$1")
    return (
        F.when(_fully_matches(text, f"{ISO_DAY}( {TIME_OF_DAY})?"), text)
        .when(_fully_matches(text, f"{DOTTED_DAY} {TIME_OF_DAY}"), dotted_as_iso)
        .try_cast("date")
    )
