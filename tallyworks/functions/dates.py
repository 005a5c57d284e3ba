"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc, when

CURRENT_UTC_DATE = "CAST(convert_timezone('UTC', localtimestamp()) AS DATE)"


def to_utc_date(timestamp: Column) -> Column:
    """Return the date of a ``TIMESTAMP_NTZ`` value that represents UTC time."""
    return timestamp.cast("date")


def format_iso_date(date: Column) -> Column:
    """Format a date as YYYY-MM-DD."""
    return date.cast("string")


def parse_day(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date. Return null for anything else, including ``2025-3-5``."""
    parsed_date = text.try_cast("date")
    return when(format_iso_date(parsed_date) == text, parsed_date)


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
