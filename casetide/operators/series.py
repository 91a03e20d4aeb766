"""Sparse daily series: a count, a running total and the days since the first active day.

An entity is identified by any number of ``keys``. Except for :func:`series_from_reports`, the input
has one row per entity and day, so window partition size is bounded by the number of days.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casetide.functions import days_between
from casetide.operators.ordered import MIN, OrderedWindow, apply_ordered

RowFilter = Callable[[DataFrame], DataFrame]


def date_window(keys: Sequence[str], date: str = "date") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``date``."""
    return Window.partitionBy(*keys).orderBy(date)


def cumulative_window(keys: Sequence[str], date: str = "date") -> WindowSpec:
    """Return a date-ordered window from an entity's first row through the current row."""
    return date_window(keys, date).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def with_running_total(
    series: DataFrame,
    keys: Sequence[str],
    count: str = "count",
    total: str = "cumsum",
    date: str = "date",
) -> DataFrame:
    """Add the running total of each entity's counts in date order."""
    return series.withColumn(total, F.sum(count).over(cumulative_window(keys, date)))


def with_daily_change(
    totals: DataFrame,
    keys: Sequence[str],
    count: str = "count",
    total: str = "cumsum",
    date: str = "date",
) -> DataFrame:
    """Add the delta from the previous row's total; 0 on the first row or when either total is null."""
    return totals.withColumn(
        count, F.zeroifnull(F.col(total) - F.lag(total).over(date_window(keys, date)))
    )


def with_days_since_first(
    series: DataFrame, keys: Sequence[str], date: str = "date"
) -> DataFrame:
    """Add ``num_days``: the calendar days since the entity's earliest row, starting at 0."""
    return series.withColumn(
        "num_days", days_between(F.min(date).over(cumulative_window(keys, date)), date)
    )


def keep_changed(series: DataFrame) -> DataFrame:
    """Keep rows with a non-zero count, including negative corrections."""
    return series.filter(F.col("count") != 0)


def keep_increased(series: DataFrame) -> DataFrame:
    """Keep rows with a positive count, dropping zero counts and negative corrections."""
    return series.filter(F.col("count") > 0)


def series_from_counts(
    counts: DataFrame, keys: Sequence[str], bands: Sequence[str] = ()
) -> DataFrame:
    """Add ``cumsum`` and ``num_days`` to daily counts.

    With ``bands``, ``cumsum`` is computed per band, while ``num_days`` still starts at the entity's earliest date.
    """
    return with_days_since_first(with_running_total(counts, [*keys, *bands]), keys)


def series_from_totals(
    totals: DataFrame, keys: Sequence[str], row_filter: RowFilter = keep_changed
) -> DataFrame:
    """Compute deltas from one ``cumsum`` per day, apply ``row_filter``, and count days from the first remaining row."""
    return with_days_since_first(row_filter(with_daily_change(totals, keys)), keys)


def series_from_reports(
    reports: DataFrame,
    keys: Sequence[str],
    tiebreaker: str,
    row_filter: RowFilter = keep_increased,
) -> DataFrame:
    """Like :func:`series_from_totals`, but for any number of reports per day, ordered by ``tiebreaker``."""

    def build_series(df: DataFrame, window: OrderedWindow) -> DataFrame:
        df = window.with_previous(df, "_before", F.col("cumsum"))
        df = row_filter(
            df.withColumn("count", F.zeroifnull(F.col("cumsum") - F.col("_before")))
        )
        df = window.with_running(df, "_first", MIN, F.col("date"))
        return df.withColumn("num_days", days_between("_first", "date")).drop(
            "_before", "_first"
        )

    return apply_ordered(reports, keys, ["date", tiebreaker], build_series)
