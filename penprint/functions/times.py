"""Reading dates and times that are written like 2016-07-02T08:15:00."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring, when

_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_TIME_PATTERN = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS_PATTERN = r":[0-5]\d(?:\.\d+)?"
# Group 1 captures the local time and group 2 its UTC offset.
_TIMESTAMP_PATTERN = rf"^((?!0000)\d{{4}}-\d\d-\d\d(?:\z|[T ]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?))(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?\z"


def iso_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd string as a date, returning null if it is invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def iso_timestamp(text: Column) -> Column:
    """Parse a date with an optional time and UTC offset as `timestamp_ntz`, or null if invalid.

    Values with an offset are converted to UTC; values without one are not shifted. Date-only values
    default to midnight, and fractional seconds are truncated to microseconds.
    """
    local_time, offset = (
        regexp_extract(text, _TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    utc_offset = (
        when(offset == "", "00:00").otherwise(offset).cast("interval hour to minute")
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        local_time.try_cast("timestamp_ntz") - utc_offset,
    )


def parse_posting_date(timestamp: Column | str) -> Column:
    """Parse characters 1 to 10 as a date, returning null if they are not a valid date."""
    return iso_date(substring(timestamp, 1, 10))


def parse_posting_hour(timestamp: Column | str) -> Column:
    """Extract the local hour from characters 12 to 19, or null if they are not a valid time."""
    time_str = substring(timestamp, 12, 8)
    return when(
        time_str.rlike(_TIME_PATTERN), substring(time_str, 1, 2).try_cast("int")
    )
