"""Date parsing, formatting and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.functions.arguments import ColumnOrName, as_column, raise_where

# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 69

_MS_PER_DAY = 86_400_000
_DAY_MONTH_YEAR = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"


def parse_dmy(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse dates such as ``31-03-2020`` or ``1-3-2020``. Invalid input returns null, or raises if ``strict``."""
    text = as_column(text)
    day, month, year = _split_date_parts(text, "-")
    return _build_date(text, _DAY_MONTH_YEAR, year, month, day, strict)


def parse_mdy(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse dates such as ``1/22/20``. Invalid input returns null, or raises if ``strict``."""
    text = as_column(text)
    month, day, year = _split_date_parts(text, "/")
    century = F.when(year >= str(CENTURY_PIVOT), "19").otherwise("20")
    return _build_date(
        text, _MONTH_DAY_YEAR, F.concat(century, year), month, day, strict
    )


def format_iso(date: ColumnOrName) -> Column:
    """Format a date as ISO 8601, e.g. ``2020-04-04``."""
    return as_column(date).cast("string")


def format_long(date: ColumnOrName) -> Column:
    """``April 04, 2020``."""
    return F.date_format(date, "MMMM dd, yyyy")


def epoch_ms(date: ColumnOrName) -> Column:
    """Convert a date to Unix epoch milliseconds at midnight UTC."""
    return F.unix_date(date).cast("long") * _MS_PER_DAY


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(as_column(end).cast("date"), as_column(start).cast("date")).cast(
        "long"
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before ``date``."""
    day = as_column(date).cast("date")
    return F.date_sub(day, F.weekday(day))


def as_instant(local_time: ColumnOrName) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, since watermarks and time windows require an instant."""
    since_epoch = as_column(local_time) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def _split_date_parts(text: Column, separator: str) -> tuple[Column, Column, Column]:
    middle = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    return (
        F.substring_index(text, separator, 1),
        middle,
        F.substring_index(text, separator, -1),
    )


def _build_date(
    text: Column, pattern: str, year: Column, month: Column, day: Column, strict: bool
) -> Column:
    """Build a date with a cast, which is faster than ``to_date`` and independent of time zone and parser policy."""
    date = F.when(text.rlike(pattern), F.concat_ws("-", year, month, day)).try_cast(
        "date"
    )
    return (
        raise_where(text.isNotNull() & date.isNull(), "invalid date", text, date)
        if strict
        else date
    )
