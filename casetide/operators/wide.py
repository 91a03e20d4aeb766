"""Wide-format reports: one row per location and one cumulative column per day.

A single SQL expression packs the date columns into one array, in date order, which keeps query
plans small as the number of date columns grows.
"""

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.dates import CENTURY_PIVOT
from casetide.operators.columns import quote_identifier
from casetide.operators.names import Aliases, apply_aliases

Calendar = Mapping[dt.date, str]

# A date column is named 1/22/20 in a CSV report and d_1_22_20 in a stored table.
_DATE_COLUMN_PATTERN = re.compile(r"(?:d_)?([0-9]{1,2})[/_]([0-9]{1,2})[/_]([0-9]{2})")


def format_date_header(date: dt.date) -> str:
    """Format a date as a wide CSV column header, e.g. ``1/22/20``."""
    return f"{date.month}/{date.day}/{date:%y}"


def find_date_columns(wide_df: DataFrame) -> dict[dt.date, str]:
    """Map valid dates to their column names in ascending date order, keeping the leftmost of any duplicates."""
    date_columns: dict[dt.date, str] = {}
    for name in wide_df.columns:
        if date := _parse_column_date(name):
            date_columns.setdefault(date, name)
    return dict(sorted(date_columns.items()))


def with_country(
    wide_df: DataFrame, aliases: Aliases, column: str = "country_region"
) -> DataFrame:
    """Rename ``column`` to ``country``, drop rows where it is null, and apply aliases."""
    valid_df = wide_df.withColumnRenamed(column, "country").filter(
        F.col("country").isNotNull()
    )
    return apply_aliases(valid_df, "country", aliases)


def packed(date_columns: Calendar, template: str = "{}") -> Column:
    """Pack the date columns into an array, applying the SQL ``template`` to each; non-numeric values cast to null."""
    values_sql = ", ".join(
        template.format(f"try_cast({quote_identifier(name)} AS BIGINT)")
        for name in date_columns.values()
    )
    return F.expr(f"CAST(array({values_sql}) AS ARRAY<BIGINT>)")


def date_at_position(date_columns: Calendar, position: Column | str) -> Column:
    """Return the date for a zero-based position in a :func:`packed` array."""
    dates_sql = ", ".join(f"DATE '{date}'" for date in date_columns)
    return F.get(F.expr(f"CAST(array({dates_sql}) AS ARRAY<DATE>)"), position)


def sum_date_columns(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each date column by ``keys`` into a ``totals`` array, treating nulls as 0."""
    return wide_df.groupBy(*keys).agg(
        packed(find_date_columns(wide_df), "coalesce(sum({}), 0)").alias("totals")
    )


def unpivot(wide_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row of ``id_cols``, ``date`` and ``cumsum`` per input row and date column, preserving nulls."""
    date_columns = find_date_columns(wide_df)
    return _explode_by_date(wide_df, id_cols, packed(date_columns), date_columns)


def daily_totals(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``cumsum`` for each key and date, partitioned by ``keys``.

    Summing before unpivoting costs one hash lookup per row instead of one per cell.
    """
    return _explode_by_date(
        sum_date_columns(wide_df, keys),
        keys,
        F.col("totals"),
        find_date_columns(wide_df),
    )


def _explode_by_date(
    df: DataFrame, id_cols: Sequence[str], values: Column, date_columns: Calendar
) -> DataFrame:
    long_df = df.select(*id_cols, F.posexplode(values).alias("_position", "cumsum"))
    return long_df.select(
        *id_cols, date_at_position(date_columns, "_position").alias("date"), "cumsum"
    )


def _parse_column_date(name: str) -> dt.date | None:
    if not (match := _DATE_COLUMN_PATTERN.fullmatch(name)):
        return None
    month, day, year = map(int, match.groups())
    try:
        return dt.date(year + (1900 if year >= CENTURY_PIVOT else 2000), month, day)
    except ValueError:
        return None
