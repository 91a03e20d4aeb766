"""Operators for manually maintained provincial records: line lists and cumulative totals with raw date strings.

``scope`` lists additional grouping columns that identify a series, such as the source workbook.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions import age_band, is_unreadable_age, parse_dmy, plain_number
from casetide.operators.columns import rename_by_pattern, with_required
from casetide.operators.groups import spread
from casetide.operators.names import Aliases, apply_aliases
from casetide.operators.series import series_from_counts, series_from_reports
from casetide.presets import CUMULATIVE_COLUMN, DATE_COLUMNS


def get_date_column(df: DataFrame) -> str:
    """Return the name of the source's date column."""
    for name in df.columns:
        if name in ("date", *DATE_COLUMNS):
            return name
    raise ValueError(
        f"expected a column named date or one of {DATE_COLUMNS}, found {df.columns}"
    )


def with_date_text(df: DataFrame) -> DataFrame:
    """Rename the source's date column to ``date`` without parsing it."""
    return rename_by_pattern(df, "|".join(DATE_COLUMNS), "date")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return rows with a non-null province and a valid date, parsed into ``date``."""
    with_province = with_date_text(df).filter(F.col("province").isNotNull())
    return with_required(with_province, "date", parse_dmy("date"))


def filter_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the original rows rejected by :func:`filter_valid_rows`, with a ``reason`` column."""
    is_invalid_date = parse_dmy(get_date_column(df)).isNull()
    reason = F.when(F.col("province").isNull(), "no_province").when(
        is_invalid_date, "invalid_date"
    )
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def parse_error_reason(df: DataFrame) -> Column:
    """Return ``bad_date`` or ``bad_age`` when that field is present but unparseable; ``bad_date`` takes precedence."""
    date = F.col(get_date_column(df))
    is_invalid_age = is_unreadable_age("age") if "age" in df.columns else F.lit(False)
    return F.when(date.isNotNull() & parse_dmy(date).isNull(), "bad_date").when(
        is_invalid_age, "bad_age"
    )


def count_by_text(
    df: DataFrame, scope: Sequence[str] = (), bands: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate row counts by province and raw date string so large provinces do not skew the shuffle."""
    return with_date_text(df).groupBy(*scope, "province", "date", *bands).count()


def sum_by_day(
    counts: DataFrame,
    aliases: Aliases = None,
    scope: Sequence[str] = (),
    bands: Sequence[str] = (),
) -> DataFrame:
    """Sum the valid counts from :func:`count_by_text` by day; the result is partitioned by province."""
    entity_keys = [*scope, "province"]
    cleaned = apply_aliases(filter_valid_rows(counts), "province", aliases)
    return (
        spread(cleaned, *entity_keys)
        .groupBy(*entity_keys, "date", *bands)
        .agg(F.sum("count").alias("count"))
    )


def count_by_day(
    df: DataFrame,
    aliases: Aliases = None,
    scope: Sequence[str] = (),
    bands: Sequence[str] = (),
) -> DataFrame:
    """Count valid rows per province, day and band. Dates and aliases are resolved once per group of raw values."""
    return sum_by_day(count_by_text(df, scope, bands), aliases, scope, bands)


def last_report_of_day(reports: DataFrame, *value_cols: str) -> DataFrame:
    """Return ``value_cols`` from the report with the highest ``row_id`` for each province and day."""
    latest_values = [F.max_by(column, "row_id").alias(column) for column in value_cols]
    return reports.groupBy("province", "date").agg(*latest_values)


def line_list_series(
    df: DataFrame, aliases: Aliases = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a line list (one row per event) into a daily series per province."""
    return series_from_counts(count_by_day(df, aliases, scope), [*scope, "province"])


def age_series(
    df: DataFrame, aliases: Aliases = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a line list (one row per event) into a daily series per province and age band."""
    counts = count_by_day(
        df.withColumn("age", age_band("age")), aliases, scope, bands=["age"]
    )
    return series_from_counts(counts, [*scope, "province"], bands=["age"])


def parse_totals(
    df: DataFrame,
    aliases: Aliases = None,
    scope: Sequence[str] = (),
    total: str = CUMULATIVE_COLUMN,
) -> DataFrame:
    """Return valid reports with canonical province names, parsing digit-only totals into ``cumsum``."""
    reports = filter_valid_rows(df).select(
        *scope, "province", "date", "row_id", plain_number(total).alias("cumsum")
    )
    return apply_aliases(reports, "province", aliases)


def cumulative_series(
    df: DataFrame,
    aliases: Aliases = None,
    scope: Sequence[str] = (),
    total: str = CUMULATIVE_COLUMN,
) -> DataFrame:
    """Convert cumulative totals into a series of positive deltas. ``row_id`` breaks ties within a day."""
    return series_from_reports(
        parse_totals(df, aliases, scope, total), [*scope, "province"], "row_id"
    )


def province_series(
    df: DataFrame,
    aliases: Aliases = None,
    scope: Sequence[str] = (),
    total: str = CUMULATIVE_COLUMN,
) -> DataFrame:
    """Build a series per province, treating ``df`` as cumulative if it has the ``total`` column, else as a line list."""
    if total in df.columns:
        return cumulative_series(df, aliases, scope, total)
    return line_list_series(df, aliases, scope)
