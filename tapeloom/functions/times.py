"""Timestamp helpers. A tick's ``timestamp`` is a UTC string; results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    nullif,
    octet_length,
    pmod,
    substring,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# YYYY-MM-DDTHH:MM:SS with an optional fraction of one to six digits.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)
_WHOLE_SECONDS_LENGTH = 19
_HOUR_LENGTH = len("YYYY-MM-DDTHH")


def day_of(timestamp: str = "timestamp") -> Column:
    """Return the UTC date of an already validated timestamp string."""
    return col(timestamp).try_cast("date")


def hour_of(timestamp: str = "timestamp") -> Column:
    """Truncate a valid timestamp string to the hour, as ``YYYY-MM-DDTHH``."""
    return substring(timestamp, 1, _HOUR_LENGTH)


def is_valid_timestamp(timestamp: str = "timestamp") -> Column:
    """Check that the string is a valid timestamp in the expected format. Null input returns false."""
    return day_of(timestamp).isNotNull() & col(timestamp).rlike(_TIMESTAMP_PATTERN)


def try_parse_date(timestamp: str = "timestamp") -> Column:
    """Return the UTC date of a timestamp string, or null if it is invalid."""
    return when(is_valid_timestamp(timestamp), day_of(timestamp))


def epoch_micros(timestamp: str | Column = "timestamp") -> Column:
    """Convert a valid timestamp string to microseconds since the Unix epoch.

    The zone suffix costs more to parse than the rest of the string, so it is omitted when the session is in UTC.
    """
    zone_suffix = when(current_timezone().isin("UTC", "Etc/UTC"), "").otherwise("Z")
    return unix_micros(concat(timestamp, zone_suffix).try_cast("timestamp_ltz"))


def timestamp_sort_key(timestamp: str = "timestamp") -> Column:
    """Return a numeric key that sorts exactly like the timestamp string, allowing hash aggregation.

    An instant has up to seven string representations (``:05``, ``:05.0``, ...), which sort by length.
    """
    return epoch_micros(timestamp) * 8 + (
        octet_length(timestamp) - _WHOLE_SECONDS_LENGTH
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds, including the fractional part, between two valid timestamp strings."""
    return (epoch_micros(end) - epoch_micros(start)) / SECOND


def floor_to(micros: Column, interval_micros: int | Column) -> Column:
    """Round ``micros`` down to a multiple of ``interval_micros``, aligned to the Unix epoch (midnight UTC)."""
    return micros - pmod(micros, lit(interval_micros))


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp-typed column."""
    return date_from_unix_date((floor_to(unix_micros(column), DAY) / DAY).cast("int"))


def format_timestamp(column: str) -> Column:
    """Format a timestamp-typed column as a UTC tick timestamp, with six fractional digits unless all are zero."""
    micros = unix_micros(column)

    def format_field(unit: int, modulus: int, width: int) -> Column:
        return lpad(floor(pmod(micros, lit(modulus)) / unit).cast("string"), width, "0")

    hms = concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    fraction = nullif(format_field(1, SECOND, 6), lit("000000"))
    return concat(
        utc_day(column).cast("string"), lit("T"), concat_ws(".", hms, fraction)
    )
