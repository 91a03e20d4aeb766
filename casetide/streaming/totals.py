"""Structured Streaming queries over reported totals and downloaded reports.

These queries persist state between micro-batches in tables rather than in the per-key state store,
so the rows of a skewed province or feed are still aggregated and partitioned as in a batch job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casetide.functions import plain_number
from casetide.operators.groups import latest_per_key, look_up, global_aggregate
from casetide.operators.names import Aliases, apply_aliases
from casetide.operators.ordered import MAX, OrderedWindow, apply_ordered
from casetide.operators.records import filter_valid_rows
from casetide.operators.series import date_window
from casetide.plans.inputs import Inputs
from casetide.presets import CUMULATIVE_COLUMN
from casetide.sources import downloads
from casetide.sources.deliveries import plan_deliveries
from casetide.sources.downloads import RECENCY_ORDER, SOURCE_KEYS
from casetide.sources.stored_tables import (
    BatchLog,
    KeyedTable,
    VersionedTable,
    by_id_range,
)
from casetide.streaming.running import replay
from casetide.workspace import run_concurrently, materialise, resolve_output_dir

LAST_TOTALS_SCHEMA = "province STRING, date DATE, received_at TIMESTAMP_NTZ, row_id BIGINT, cumsum BIGINT"
CHANGES_SCHEMA = "row_id BIGINT, province STRING, date DATE, status STRING, cumsum BIGINT, count BIGINT"
SILENCES_SCHEMA = "province STRING, silent_from TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ, alert BOOLEAN"


def country_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of :func:`keep_country_totals`, with one row per feed and report."""
    schema = (
        "feed_id BIGINT, report STRING, fetched_at TIMESTAMP_NTZ, file_id BIGINT, as_of DATE, "
        "totals ARRAY<STRUCT<country: STRING, cumsum: BIGINT>>"
    )
    return KeyedTable(spark, path, schema, by_id_range("feed_id", width=32))


def log_changes(
    reports: DataFrame, aliases: Aliases, last_totals: VersionedTable, changes: BatchLog
) -> DataStreamWriter:
    """Append the delta between each reported total and the province's current total, in arrival order.

    The current total is the last one received for the latest date so far. A total for an earlier date
    is marked ``late`` and does not update it.
    """
    arrival_order = ["received_at", "row_id"]
    report_struct = F.struct("date", *arrival_order, "cumsum")

    def add_previous_report(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.with_earlier(df, "in_batch", MAX, report_struct)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = last_totals.read(before=batch_id).select(
            "province", report_struct.alias("stored")
        )
        joined_df = look_up(
            apply_ordered(batch_df, ["province"], arrival_order, add_previous_report),
            state_df,
            ["province"],
        )
        date = F.col("date")
        current = F.greatest("stored", "in_batch")
        status = (
            F.when(current.isNull(), "first")
            .when(date > current["date"], "new")
            .when(date == current["date"], "revised")
            .otherwise("late")
        )
        delta = F.when(
            F.col("status") != "late", F.zeroifnull(F.col("cumsum") - current["cumsum"])
        )

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            return latest_per_key(
                existing_df.unionByName(batch_df),
                ["province"],
                ["date", *arrival_order],
            )

        run_concurrently(
            batch_df.sparkSession,
            lambda: changes.append(
                batch_id,
                joined_df.withColumn("status", status).withColumn("count", delta),
            ),
            lambda: last_totals.update(batch_id, merge_latest),
        )

    totals = filter_valid_rows(reports).select(
        "province",
        "date",
        *arrival_order,
        plain_number(CUMULATIVE_COLUMN).alias("cumsum"),
    )
    is_valid = F.col("cumsum").isNotNull() & (
        F.col("date") <= F.col("received_at").cast("date")
    )
    return apply_aliases(
        totals.filter(is_valid), "province", aliases
    ).writeStream.foreachBatch(process_batch)


def watch_silences(
    reports: DataFrame,
    aliases: Aliases,
    current: VersionedTable,
    closed: BatchLog,
    hours: int = 72,
) -> DataStreamWriter:
    """Append to ``closed`` each gap of over ``hours`` hours between consecutive rows from a province.

    ``current`` holds the open gap since each province's last row. Its ``alert`` is set as soon as
    arrival times from other provinces show that the threshold has been exceeded.
    """
    is_open = F.col("resumed_at").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        # A gap within one hour cannot exceed the threshold, so each hour's first and last arrival suffice.
        hour_keys = [F.col("received_at").cast("date"), F.hour("received_at")]
        arrivals = (
            apply_aliases(
                batch_df.filter(F.col("province").isNotNull()), "province", aliases
            )
            .groupBy("province", *hour_keys)
            .agg(
                F.min("received_at").alias("active_from"),
                F.max("received_at").alias("silent_from"),
            )
            .select("province", "active_from", "silent_from")
        )
        gap_end = F.coalesce(
            "resumed_at", global_aggregate(batch_df, F.max("received_at"))
        )
        gaps_df = materialise(
            arrivals.unionByName(
                current.read(before=batch_id).select("province", "silent_from"), True
            )
            .withColumn(
                "resumed_at",
                F.lead("active_from").over(date_window(["province"], "silent_from")),
            )
            .withColumn(
                "alert",
                gap_end > F.col("silent_from") + F.make_dt_interval(hours=F.lit(hours)),
            )
            .filter(F.col("alert") | is_open)
        )
        closed.append(batch_id, gaps_df.filter(~is_open))
        current.update(batch_id, lambda _: gaps_df.filter(is_open))

    return reports.writeStream.foreachBatch(process_batch)


def keep_country_totals(
    files: DataFrame, aliases: Aliases, totals: KeyedTable, failures: BatchLog
) -> DataStreamWriter:
    """Upsert the latest country totals from the newest valid file per feed and report, in any arrival order.

    Each file is stored as a single row, even if it has no totals, so that it fully replaces older files.
    """

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return latest_per_key(
            existing_df.unionByName(updates_df), SOURCE_KEYS, RECENCY_ORDER
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_files = downloads.get_latest_valid_downloads(batch_df).dropDuplicates(
            [*SOURCE_KEYS, *RECENCY_ORDER]
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: totals.upsert(
                batch_id, _latest_country_totals(latest_files, aliases), merge_latest
            ),
            lambda: failures.append(
                batch_id, batch_df.filter(~downloads.is_valid_download())
            ),
        )

    return files.writeStream.foreachBatch(process_batch)


def stream_cumulative_to_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Convert cumulative recovery totals to deltas as they arrive, flagging revisions and late reports."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.table("recovered_totals")
    deliveries = plan_deliveries(
        [reports], resolve_output_dir(spark, out_dir, "live_recoveries"), batches
    )
    last_totals = VersionedTable(
        spark, f"{deliveries.folder}/last_totals", LAST_TOTALS_SCHEMA
    )
    changes = BatchLog(spark, f"{deliveries.folder}/changes", CHANGES_SCHEMA)
    build_writer = partial(
        log_changes, aliases=inputs.aliases(), last_totals=last_totals, changes=changes
    )
    replay({"recovered": reports}, build_writer, deliveries)
    return changes.read()


def stream_silent_provinces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Alert when a province sends no testing totals for over three days, until reporting resumes."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.table("testing_totals").select("province", "received_at")
    deliveries = plan_deliveries(
        [reports], resolve_output_dir(spark, out_dir, "live_silences"), batches
    )
    open_gaps = VersionedTable(
        spark, f"{deliveries.folder}/current_silences", SILENCES_SCHEMA
    )
    closed_gaps = BatchLog(
        spark, f"{deliveries.folder}/closed_silences", SILENCES_SCHEMA
    )
    build_writer = partial(
        watch_silences, aliases=inputs.aliases(), current=open_gaps, closed=closed_gaps
    )
    replay({"testing": reports}, build_writer, deliveries)
    return (
        closed_gaps.read().unionByName(open_gaps.read()).filter("alert").drop("alert")
    )


def stream_world_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update each feed's latest country totals, ignoring failed and outdated downloads."""
    inputs = Inputs(spark, data_dir)
    files = inputs.table("report_files")
    deliveries = plan_deliveries(
        [files],
        resolve_output_dir(spark, out_dir, "live_world"),
        batches,
        arrival="fetched_at",
    )
    totals = country_totals_table(spark, f"{deliveries.folder}/country_totals")
    failures = BatchLog(spark, f"{deliveries.folder}/failed_downloads", files.schema)
    build_writer = partial(
        keep_country_totals,
        aliases=inputs.aliases("country"),
        totals=totals,
        failures=failures,
    )
    replay({"downloads": files}, build_writer, deliveries)
    countries = totals.read().select("*", F.inline("totals"))
    return countries.select(*SOURCE_KEYS, "country", "file_id", "as_of", "cumsum")


def _latest_country_totals(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Return each file's latest date and its per-country totals for that date."""
    file_keys = [*SOURCE_KEYS, *RECENCY_ORDER, "as_of"]
    dated_df = downloads.with_header_dates(files).withColumn(
        "as_of", F.array_max("dates")
    )
    dated_df = dated_df.withColumn(
        "position", (F.array_position("dates", F.col("as_of")) - 1).cast("int")
    )
    # Append an empty line so that a file without data still produces a row to aggregate.
    lines_df = downloads.explode_data_lines(
        dated_df.withColumn("records", F.array_append("records", "")),
        [*file_keys, "position"],
    )
    has_country_and_date = F.col("country").isNotNull() & F.col("as_of").isNotNull()
    return (
        apply_aliases(
            lines_df.withColumnRenamed("country_region", "country"), "country", aliases
        )
        .groupBy(*file_keys, "country")
        .agg(
            F.zeroifnull(F.sum(plain_number(F.get("fields", "position")))).alias(
                "cumsum"
            )
        )
        .groupBy(*file_keys)
        .agg(
            F.collect_list(
                F.when(has_country_and_date, F.struct("country", "cumsum"))
            ).alias("totals")
        )
    )
