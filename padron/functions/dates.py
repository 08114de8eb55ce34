"""Lenient date and timestamp handling for birth dates and run times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A birth date written as a four-digit year, a one- or two-digit month and a
# one- or two-digit day joined by '-'.
LENIENT_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# ISO-8601 local date-time text: yyyy-MM-ddTHH:mm:ss with an optional fraction.
ISO_DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(c: Column | str) -> Column:
    """A real calendar date when the whole value matches the lenient pattern, else NULL."""
    c = _col(c)
    return F.when(c.rlike(LENIENT_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def iso_date_text(c: Column | str) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO date-time text as a timestamp without time zone, NULL when not ISO."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in seconds with microsecond precision; NULL if either is not ISO.

    Both are read as local date-times, so no time-zone or daylight-saving
    shift enters the difference.
    """
    micros = F.timestamp_diff("MICROSECOND", parse_iso_timestamp(start), parse_iso_timestamp(end))
    return micros / F.lit(1e6)


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ISO UTC text with microseconds, the format of the run ledger."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
