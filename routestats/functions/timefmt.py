"""Time parsing, bucketing and labels. All times are UTC."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted block-time layouts: 'YYYY-MM-DD HH:MM:SS' and ISO 'YYYY-MM-DDTHH:MM:SS[.fff]Z'.
_PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"

# Bounds given to date-range scans must have this exact form.
BOUND_FORMAT = "%Y-%m-%d %H:%M:%S"
_BOUND_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
_DATE_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_block_time(text: Column) -> Column:
    """Block time as a timestamp, NULL for NULL or any other layout."""
    plain = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    iso = F.try_to_timestamp(F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", ""))
    return (
        F.when(text.rlike(_PLAIN_TIME), plain)
        .when(text.rlike(_ISO_TIME), iso)
        .cast("timestamp")
    )


def hour_bucket(ts: Column) -> Column:
    """Truncate a timestamp to its hour."""
    return F.date_trunc("hour", ts)


def time_bucket(ts: Column, unit: str) -> Column:
    """Truncate to the hour for ``'hour'``, otherwise to the day."""
    return F.date_trunc("hour" if unit == "hour" else "day", ts)


def hour_start(date: Column, hour: Column) -> Column:
    """Start of a folder hour: its date plus ``hour`` hours."""
    return F.timestamp_seconds(F.unix_timestamp(date.cast("timestamp")) + hour.cast("long") * 3600)


def day_label(date: Column) -> Column:
    """'YYYY-MM-DD'."""
    return F.date_format(date, "yyyy-MM-dd")


def hour_label(date: Column, hour: Column) -> Column:
    """'YYYY-MM-DD HH:00' with a two-digit hour."""
    return F.concat(day_label(date), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, the exact difference truncated toward zero."""
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return F.call_function("div", micros, F.lit(1_000_000))


def parse_bound(text: str) -> dt.datetime:
    """Parse a range bound, accepting only 'YYYY-MM-DD HH:MM:SS'."""
    if not isinstance(text, str) or not _BOUND_PATTERN.match(text):
        raise ValueError(f"bound must look like YYYY-MM-DD HH:MM:SS, got {text!r}")
    return dt.datetime.strptime(text, BOUND_FORMAT)


def parse_day(value: str | dt.date) -> dt.date:
    """Parse 'YYYY-MM-DD' (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _DATE_PATTERN.match(value):
        raise ValueError(f"date must look like YYYY-MM-DD, got {value!r}")
    return dt.date.fromisoformat(value)


def day_range(begin: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validated inclusive day range."""
    b, e = parse_day(begin), parse_day(end)
    if b > e:
        raise ValueError(f"begin {b} is after end {e}")
    return b, e


def relative_day(as_of: str | dt.date, days_back: int = 1) -> dt.date:
    """The UTC day lying ``days_back`` days before ``as_of``."""
    return parse_day(as_of) - dt.timedelta(days=days_back)
