"""Incremental table maintenance, as an alternative to full rebuilds.

The ``merge_*``, ``extend_*`` and ``publish_*`` functions apply one increment and are the scheduler
entry points. The jobs below them run a full input table through those functions, simulating the
interruptions and duplicate deliveries seen in practice. Each job needs a dedicated ``out_dir``;
rerunning it with the same ``out_dir`` ingests the rows that have arrived since the previous run.
"""

import datetime as dt
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions import days_between, format_iso
from casetide.operators.groups import latest_per_key, get_shuffle_partitions, spread
from casetide.operators.ordered import OrderedWindow, apply_ordered
from casetide.operators.records import count_by_day, line_list_series
from casetide.operators.series import date_window, series_from_counts
from casetide.operators.wide import find_date_columns
from casetide.plans.inputs import Inputs
from casetide.plans.world_series import COUNTRY, country_series
from casetide.sources.deliveries import plan_deliveries
from casetide.sources.stored_tables import (
    BatchLog,
    KeyedTable,
    PartitionedTable,
    by_id_range,
    by_month,
)
from casetide.workspace import materialise, resolve_output_dir, write_table

_SERIES_FIELDS = "date DATE, num_days BIGINT, count BIGINT, cumsum BIGINT"
SERIES_SCHEMA = f"province STRING, {_SERIES_FIELDS}"
MONTHLY_SERIES_SCHEMA = f"month STRING, {SERIES_SCHEMA}"
WORLD_SERIES_SCHEMA = f"report STRING, country STRING, {_SERIES_FIELDS}"

# Deduplication order for a case's reports: latest received, with ties broken by the highest string values.
CASE_PRECEDENCE = [
    "received_at",
    "date_report",
    "province",
    "health_region",
    "age",
    "sex",
]
VERSION_PRECEDENCE = ["date_report", "province", "age"]

# Register partitions merged per task, kept low so that each task can sort them in memory.
_ID_RANGES_PER_TASK = 8


def series_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily series table, partitioned by month. Late reports change totals from their month onward."""

    def collapse_history(history: DataFrame) -> DataFrame:
        return history.groupBy("province").agg(
            F.min("date").alias("date"), F.sum("count").alias("count")
        )

    return KeyedTable(
        spark, path, SERIES_SCHEMA, by_month("date"), opening=collapse_history
    )


def register_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the case register table, which has one row per case."""
    schema = (
        "case_id BIGINT, province STRING, health_region STRING, age STRING, sex STRING, date_report STRING, "
        "received_at TIMESTAMP_NTZ, first_received_at TIMESTAMP_NTZ"
    )
    return KeyedTable(spark, path, schema, _case_id_partition())


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of cumulative totals per province and day, partitioned by month.

    A revision also changes the next delta, which may be in any later partition.
    """

    def get_latest_totals(history: DataFrame) -> DataFrame:
        return latest_per_key(
            history.filter(F.col("cumsum").isNotNull()), ["province"], ["date"]
        )

    schema = "province STRING, date DATE, row_id BIGINT, cumsum BIGINT, received_at TIMESTAMP_NTZ, count BIGINT"
    return KeyedTable(spark, path, schema, by_month("date"), opening=get_latest_totals)


def merge_daily_counts(series: KeyedTable, batch_id: int, counts: DataFrame) -> bool:
    """Add daily counts for any dates to a stored series and recompute the affected provinces' running totals."""

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = spread(
            existing.select(*updates.columns).unionByName(updates), "province"
        )
        daily_counts = combined.groupBy("province", "date").agg(
            F.sum("count").alias("count")
        )
        return series_from_counts(daily_counts, ["province"])

    return series.upsert(batch_id, counts, merge)


def merge_case_reports(register: KeyedTable, batch_id: int, reports: DataFrame) -> bool:
    """Upsert case reports into the register. Reports may be duplicated or arrive out of order.

    A single shuffle on the register's partition key serves both the merge and the write. Only ID ranges
    that are mostly duplicates are pre-aggregated, so that a hot key cannot overload one task.
    """

    def deduplicate_cases(df: DataFrame) -> DataFrame:
        latest_report = F.max(F.struct(*CASE_PRECEDENCE)).alias("newest")
        first_received_at = F.min("first_received_at").alias("first_received_at")
        cases = df.groupBy("id_range", "case_id").agg(latest_report, first_received_at)
        return cases.select("id_range", "case_id", "newest.*", "first_received_at")

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        updates = updates.withColumns(
            {
                "first_received_at": F.col("received_at"),
                "id_range": _case_id_partition(),
            }
        )
        id_ranges = (
            updates.groupBy("id_range")
            .agg(F.count("*") > 2 * F.approx_count_distinct("case_id", 0.1))
            .collect()
        )
        if skewed_ranges := [
            id_range for id_range, mostly_duplicates in id_ranges if mostly_duplicates
        ]:
            is_skewed = F.col("id_range").isin(skewed_ranges)
            updates = updates.filter(~is_skewed).unionByName(
                deduplicate_cases(updates.filter(is_skewed))
            )
        num_partitions = max(
            get_shuffle_partitions(updates.sparkSession),
            len(id_ranges) // _ID_RANGES_PER_TASK,
        )
        return deduplicate_cases(
            existing.withColumn("id_range", _case_id_partition())
            .unionByName(updates)
            .repartition(num_partitions, "id_range")
        )

    return register.upsert(
        batch_id, reports.select("case_id", *CASE_PRECEDENCE), merge, clustered=True
    )


def merge_total_reports(totals: KeyedTable, batch_id: int, reports: DataFrame) -> bool:
    """Apply revisions and retractions of cumulative totals, and recompute the affected daily deltas.

    A retracted total is kept as a tombstone with a null ``cumsum``, so an older report cannot restore it.
    """
    key_cols = ["province", "date"]
    order_cols = ["received_at", "row_id"]

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        latest_reports = latest_per_key(
            existing.drop("count").unionByName(updates), key_cols, order_cols
        )
        preceding_window = date_window(["province"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        delta = F.col("cumsum") - F.last("cumsum", ignorenulls=True).over(
            preceding_window
        )
        return latest_reports.withColumn("count", F.zeroifnull(delta))

    return totals.upsert(
        batch_id, reports.select(*key_cols, *order_cols, "cumsum"), merge
    )


def extend_world_series(table: BatchLog, wide_df: DataFrame) -> list[dt.date]:
    """Append the dates in ``wide_df`` that are not yet stored, as a batch named after their date range.

    Reads only the new date columns and the one preceding them. New dates must follow the last stored date.
    Returns the appended dates.
    """
    date_cols = find_date_columns(wide_df)
    bounds = sorted(
        dt.date.fromisoformat(bound)
        for batch_name in table.finished()
        for bound in batch_name.split("_")
    )
    new_dates = [
        date for date in date_cols if not (bounds and bounds[0] <= date <= bounds[-1])
    ]
    if not new_dates:
        return []
    if bounds and (new_dates[0] < bounds[0] or bounds[-1] not in date_cols):
        raise ValueError(
            f"the report does not continue the series stored from {bounds[0]} to {bounds[-1]}"
        )

    cols_to_drop = [
        name for date, name in date_cols.items() if bounds and date < bounds[-1]
    ]
    start_dates = table.read().groupBy(*COUNTRY).agg(F.min("date").alias("origin"))
    new_rows = (
        country_series(wide_df.drop(*cols_to_drop))
        .join(start_dates, COUNTRY, "left")
        .withColumn("num_days", F.coalesce(days_between("origin", "date"), "num_days"))
    )
    table.append(f"{new_dates[0]}_{new_dates[-1]}", new_rows)
    return new_dates


def list_months(series: DataFrame) -> list[str]:
    """Return the distinct months in the series, oldest first."""
    return sorted(row.month for row in series.select("month").distinct().collect())


def publish_months(
    table: PartitionedTable,
    series: DataFrame,
    stop_after: int | None = None,
    months_per_write: int = 6,
) -> list[str]:
    """Publish the pending month partitions of a series, oldest first, and return those months.

    An interruption loses at most the months of one write; the next call resumes from there.
    """
    published_months = table.finished()
    pending_months = [
        month
        for month in list_months(series)[:stop_after]
        if month not in published_months
    ]
    for months in batched(pending_months, months_per_write):
        table.publish(series, months)
    return pending_months


def backfill_death_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the death series into month partitions, stopping halfway and resuming."""
    path = f"{resolve_output_dir(spark, out_dir, 'backfill')}/death_series"
    series = series_from_counts(Inputs(spark, data_dir).daily_deaths(), ["province"])
    series = materialise(
        series.withColumn("month", F.substring_index(format_iso("date"), "-", 2))
    )
    table = PartitionedTable(spark, path, MONTHLY_SERIES_SCHEMA, "month")
    publish_months(table, series, stop_after=len(list_months(series)) // 2)
    publish_months(table, series)
    return table.read()


def append_world_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 3
) -> DataFrame:
    """Write the world series without its last ``days`` days, then append those one at a time."""
    table = BatchLog(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'world_days')}/world_series",
        WORLD_SERIES_SCHEMA,
    )
    wide_df = Inputs(spark, data_dir).world()
    date_cols = find_date_columns(wide_df)
    latest_dates = sorted(date_cols, reverse=True)[:days]
    for num_excluded in range(len(latest_dates), -1, -1):
        extend_world_series(
            table,
            wide_df.drop(*(date_cols[date] for date in latest_dates[:num_excluded])),
        )
    return table.read().withColumn("appended", F.col("date").isin(latest_dates))


def merge_series_increment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: dt.date = dt.date(2024, 3, 1),
) -> DataFrame:
    """Build the case series from reports received before ``since``, then merge in the remaining reports.

    The ``action`` column marks each row as inserted, updated or unchanged.
    """
    inputs = Inputs(spark, data_dir)
    reports = inputs.table("case_reports").select(
        "province", "date_report", "received_at"
    )
    cutoff_day = (since - dt.date(1970, 1, 1)).days
    base_dir = f"{resolve_output_dir(spark, out_dir, 'increment')}/since-{since}"
    deliveries = plan_deliveries([reports], base_dir, batches=1, cut_day=cutoff_day)
    table = series_table(spark, f"{deliveries.folder}/case_series")
    for batch_id, batch_filter in enumerate(deliveries.conditions()):
        merge_daily_counts(
            table,
            batch_id,
            count_by_day(reports.filter(batch_filter), inputs.aliases()),
        )

    current = F.struct("num_days", "count", "cumsum")
    previous = F.col("was")
    merged = table.read()
    baseline = table.read(before=deliveries.count_before(cutoff_day)).select(
        "province", "date", current.alias("was")
    )
    action = (
        F.when(previous.isNull(), "inserted")
        .when(previous == current, "unchanged")
        .otherwise("updated")
    )
    return merged.join(baseline, ["province", "date"], "left").select(
        *merged.columns, action.alias("action")
    )


def upsert_case_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert each case's latest version into the register in batches, then replay the first batch."""
    reports = (
        Inputs(spark, data_dir)
        .table("case_reports")
        .select("case_id", *CASE_PRECEDENCE)
    )
    deliveries = plan_deliveries(
        [reports], resolve_output_dir(spark, out_dir, "register"), batches
    )
    register = register_table(spark, f"{deliveries.folder}/cases")
    batch_filters = list(enumerate(deliveries.conditions()))
    for batch_id, batch_filter in batch_filters + batch_filters[:1]:
        merge_case_reports(register, batch_id, reports.filter(batch_filter))
    return register.read()


def upsert_recovered_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert one recovery total per province and day in batches, then replay the first batch."""
    inputs = Inputs(spark, data_dir)
    deliveries = plan_deliveries(
        [inputs.table("recovered_totals")],
        resolve_output_dir(spark, out_dir, "totals"),
        batches,
    )
    totals = totals_table(spark, f"{deliveries.folder}/recovered")
    reports = inputs.recovery_reports()
    batch_filters = list(enumerate(deliveries.conditions()))
    for batch_id, batch_filter in batch_filters + batch_filters[:1]:
        merge_total_reports(totals, batch_id, reports.filter(batch_filter))
    return totals.read().filter(F.col("cumsum").isNotNull()).drop("received_at")


def case_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each case's province, age and date with its validity interval (SCD Type 2).

    :func:`case_series_as_of` counts the versions that were valid at a given point in time.
    """
    tracked_fields = F.struct("province", "age", "date_report")

    def build_versions(df: DataFrame, window: OrderedWindow) -> DataFrame:
        df = window.with_previous(df, "before", tracked_fields).filter(
            ~tracked_fields.eqNullSafe(F.col("before"))
        )
        return window.with_next(
            window.with_position(df, "version"), "valid_to", F.col("valid_from")
        )

    reports = (
        Inputs(spark, data_dir)
        .table("case_reports")
        .withColumnRenamed("received_at", "valid_from")
    )
    key_cols = ["case_id", "valid_from"]
    deduplicated = latest_per_key(
        reports.select(*key_cols, *VERSION_PRECEDENCE), key_cols, VERSION_PRECEDENCE
    )
    history = apply_ordered(
        deduplicated, ["case_id"], ["valid_from"], build_versions, sized_by=reports
    ).select(
        "case_id", "version", "province", "age", "date_report", "valid_from", "valid_to"
    )
    return write_table(
        history, f"{resolve_output_dir(spark, out_dir, 'history')}/case_versions"
    )


def case_series_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 3, 1)
) -> DataFrame:
    """Return the point-in-time case series, counting each case once using the version valid at ``as_of``.

    Unlike the published series, which counts every row, it is not inflated by duplicates and corrections.
    """
    inputs = Inputs(spark, data_dir)
    order_cols = ["received_at", *VERSION_PRECEDENCE]
    reports = inputs.table("case_reports").filter(
        F.col("received_at") <= F.lit(str(as_of)).cast("timestamp_ntz")
    )
    cases = latest_per_key(
        reports.select("case_id", *order_cols), ["case_id"], order_cols
    )
    return line_list_series(cases, inputs.aliases()).select(
        "province", "date", "num_days", "count", "cumsum"
    )


def _case_id_partition() -> Column:
    """Return the expression that maps a case ID to its register partition."""
    return by_id_range("case_id", width=100_000)
