"""Strict date parsing and calendar arithmetic."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediatally.schema import column

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Regex for each date pattern field. On its own, Spark's parser would also accept signs and extra digits.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_MAX_TWO_DIGIT_YEAR = 2068
_UTC_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z\z"
)


def parse_date(
    text: Column | str, pattern: str = "yyyy-MM-dd", strict: bool = False
) -> Column:
    """Parse a string that exactly matches a Spark date pattern built from d, dd, M, MM, yy and yyyy.

    Invalid input returns null, or fails the job if ``strict`` is set. Null input always returns null. Two-digit years
    map to 1969 through 2068.
    """
    tokens = re.findall(r"y+|M+|d+|.", pattern)
    if unsupported := [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]:
        raise ValueError(
            f"date pattern {pattern!r} has unsupported fields {unsupported}"
        )
    regex = "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
    text = column(text)
    parsed = F.when(text.rlike(rf"^{regex}\z"), F.try_to_date(text, pattern))
    if "yy" in tokens:
        parsed = F.when(
            F.year(parsed) > _MAX_TWO_DIGIT_YEAR, F.add_months(parsed, -1200)
        ).otherwise(parsed)
    if strict:
        error_message = F.concat(
            F.lit("'"), text, F.lit(f"' is not a date in the pattern {pattern}")
        )
        return F.coalesce(
            parsed, F.when(text.isNotNull(), F.raise_error(error_message))
        )
    return parsed


def parse_utc_timestamp(text: Column | str) -> Column:
    """Read text such as ``2025-01-29T08:30:00Z`` as a timestamp without zone; anything else gives null."""
    text = column(text)
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def utc_literal(timestamp: dt.datetime) -> Column:
    """Return a UTC timestamp literal independent of session and system time zones. Naive datetimes are taken as UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(dt.UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def week_label(day: Column | str, iso_year: bool = False) -> Column:
    """Format a date as ``<year>/KW<ISO week>``, using the calendar year or, with ``iso_year``, the ISO week year."""
    day = column(day)
    year = F.date_part(F.lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    return F.concat(year.cast("string"), F.lit("/KW"), F.weekofyear(day).cast("string"))


def week_start(day: Column | str, weekday: str) -> Column:
    """Return the latest ``weekday`` on or before ``day``."""
    if weekday not in WEEKDAYS:
        raise ValueError(f"weekday must be one of {WEEKDAYS}, not {weekday!r}")
    return F.next_day(F.date_sub(column(day), 7), weekday)


def previous_weekday(day: Column | str, weekday: str) -> Column:
    """Return the latest ``weekday`` strictly before ``day``."""
    return week_start(F.date_sub(column(day), 1), weekday)


def day_span(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return F.datediff(column(end), column(start)) + 1


def whole_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months, minus one if ``end`` has an earlier day of month than ``start``."""
    start, end = column(start), column(end)
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return months - (F.dayofmonth(end) < F.dayofmonth(start)).cast("int")


def flag_recent(day: Column | str, run_date: dt.date, days: int = 7) -> Column:
    """Return ``!`` if ``day`` is no earlier than ``days`` days before ``run_date``, otherwise an empty string."""
    return F.when(column(day) >= run_date - dt.timedelta(days), "!").otherwise("")
