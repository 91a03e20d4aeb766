"""Structured Streaming queries over case and death reports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casetide.functions import age_band, as_instant, days_between, parse_dmy
from casetide.operators.groups import look_up
from casetide.operators.names import Aliases, apply_aliases
from casetide.operators.population import with_rates
from casetide.operators.records import (
    count_by_day,
    filter_invalid_rows,
    filter_valid_rows,
)
from casetide.plans.incremental import merge_daily_counts, series_table
from casetide.plans.inputs import Inputs
from casetide.sources.deliveries import plan_deliveries
from casetide.sources.stored_tables import BatchLog, KeyedTable, by_month
from casetide.streaming.running import replay, replay_into_table, drop_local_duplicates
from casetide.workspace import run_concurrently, resolve_output_dir

AGE_COUNT_KEYS = ["province", "date", "age"]
WINDOW = ["province", "window_start"]

# Rows with equal values in these columns are duplicates of the same report.
REPORT_DEDUP_KEYS = [
    "case_id",
    "province",
    "health_region",
    "age",
    "sex",
    "date_report",
]

# How far a row may lag behind the latest received_at and still be processed.
WATERMARK_DELAY = "1 day"

_SECONDS_PER_DAY = 86_400
# The initial watermark is the Unix epoch, so older rows are dropped. This offset moves even year 1 past it.
_EVENT_TIME_OFFSET_DAYS = 720_000


def to_shifted_event_time(timestamp_col: str) -> Column:
    """Convert an arrival time to event time for watermarks and windows, shifted forward a fixed number of days."""
    return F.timestamp_micros(
        F.unix_micros(as_instant(timestamp_col))
        + _EVENT_TIME_OFFSET_DAYS * _SECONDS_PER_DAY * 10**6
    )


def age_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of :func:`keep_age_counts`."""
    schema = "province STRING, date DATE, age STRING, count BIGINT, late BIGINT"
    return KeyedTable(spark, path, schema, by_month("date"))


def windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of :func:`keep_sliding_counts`; ``reports`` is the sum of ``head`` and ``tail``."""
    schema = (
        "province STRING, window_start DATE, reports BIGINT, head BIGINT, tail BIGINT"
    )
    return KeyedTable(spark, path, schema, by_month("window_start"))


def arrivals_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log of reports already processed by :func:`keep_matches`."""
    return BatchLog(
        spark,
        path,
        "is_death BOOLEAN, death_id BIGINT, case_id BIGINT, received_at TIMESTAMP_NTZ",
    )


def matches_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log that :func:`keep_matches` appends matched pairs to."""
    timestamp_fields = "death_received_at TIMESTAMP_NTZ, case_received_at TIMESTAMP_NTZ"
    return BatchLog(
        spark,
        path,
        f"death_id BIGINT, case_id BIGINT, {timestamp_fields}, gap_days BIGINT",
    )


def keep_series(
    reports: DataFrame, aliases: Aliases, series: KeyedTable, aside: BatchLog
) -> DataStreamWriter:
    """Merge each micro-batch of reports into the stored series. Late reports always update their day."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: merge_daily_counts(
                series, batch_id, count_by_day(batch_df, aliases)
            ),
            lambda: aside.append(batch_id, filter_invalid_rows(batch_df)),
        )

    return reports.writeStream.foreachBatch(process_batch)


def keep_age_counts(
    reports: DataFrame, counts: KeyedTable, late_rows: BatchLog, open_days: int = 7
) -> DataStreamWriter:
    """Count reports per province, day and age band; route those over ``open_days`` days late to ``late_rows``.

    Lateness is based on each row's own arrival time rather than a watermark, so the result does not
    depend on delivery order.
    """

    def is_late(report_date: Column) -> Column:
        return days_between(report_date, "received_at") > open_days

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("count", "late")]
        return existing_df.unionByName(updates_df).groupBy(*AGE_COUNT_KEYS).agg(*sums)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_condition = is_late(F.col("date"))
        batch_counts_df = (
            filter_valid_rows(batch_df)
            .withColumn("age", age_band("age"))
            .groupBy(*AGE_COUNT_KEYS)
            .agg(
                F.count_if(~late_condition).alias("count"),
                F.count_if(late_condition).alias("late"),
            )
        )
        late_df = batch_df.filter(
            F.col("province").isNotNull() & is_late(parse_dmy("date_report"))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: counts.upsert(batch_id, batch_counts_df, merge_counts),
            lambda: late_rows.append(batch_id, late_df),
        )

    return reports.writeStream.foreachBatch(process_batch)


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports. Duplicates can arrive arbitrarily late, so no watermark evicts the state."""
    return drop_local_duplicates(reports.select(*REPORT_DEDUP_KEYS)).dropDuplicates()


def keep_sliding_counts(
    reports: DataFrame,
    aliases: Aliases,
    windows: KeyedTable,
    days: int = 7,
    disorder: str = WATERMARK_DELAY,
) -> DataStreamWriter:
    """Count arrivals per province in sliding windows of ``days`` days, one starting at each midnight.

    A window is upserted as soon as its count changes. State holds one row per province and tumbling
    window of ``days`` days until the watermark passes it, so each report updates a single state row.
    A sliding window's ``head`` falls in the tumbling window where it starts, and its ``tail`` in the next.
    """

    def to_epoch_day(timestamp_col: str) -> Column:
        return (F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")

    partial_counts = [
        F.count_if(F.col("day").between(start, start + days - 1))
        for start in range(1 - days, days)
    ]
    offset = F.col("position") + 1 - days
    counts = (
        apply_aliases(
            reports.filter(F.col("province").isNotNull()), "province", aliases
        )
        .withColumn("arrival", to_shifted_event_time("received_at"))
        .withWatermark("arrival", disorder)
        .withColumn("day", to_epoch_day("arrival") % days)
        .groupBy("province", F.window("arrival", f"{days} days"))
        .agg(F.array(*partial_counts).alias("shares"))
        .select(
            "province",
            to_epoch_day("window.start").alias("day"),
            F.posexplode("shares").alias("position", "n"),
        )
        .filter(F.col("n") > 0)
        .select(
            "province",
            F.date_from_unix_date(
                F.col("day") + offset - _EVENT_TIME_OFFSET_DAYS
            ).alias("window_start"),
            F.when(offset >= 0, F.col("n")).otherwise(0).alias("head"),
            F.when(offset < 0, F.col("n")).otherwise(0).alias("tail"),
        )
    )

    def merge_max_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        head, tail = F.max("head"), F.max("tail")
        combined_df = existing_df.drop("reports").unionByName(updates_df)
        return combined_df.groupBy(*WINDOW).agg(
            (head + tail).alias("reports"), head.alias("head"), tail.alias("tail")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not windows.upsert(batch_id, batch_df, merge_max_counts):
            # The batch was written before a restart, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return counts.writeStream.outputMode("update").foreachBatch(process_batch)


def join_deaths_to_cases(
    cases: DataFrame,
    deaths: DataFrame,
    days_before: int = 14,
    days_after: int = 60,
    disorder: str = WATERMARK_DELAY,
    case_salt_buckets: int = 8,
    death_salt_buckets: int = 3,
) -> DataFrame:
    """Join each death report to the reports of its case that arrived within the given time range.

    The join is salted so that a skewed ``case_id`` does not overload one task: each case report is hashed
    to one of ``case_salt_buckets`` and replicated across all ``death_salt_buckets``, and vice versa.
    """

    def prepare_join_side(reports: DataFrame, side: str, *id_cols: str) -> DataFrame:
        received_col = f"{side}_received_at"
        event_time_col = f"{side}_instant"
        df = drop_local_duplicates(
            reports.dropna(subset="case_id").select(
                *id_cols, F.col("received_at").alias(received_col)
            )
        )
        return df.withColumn(
            event_time_col, to_shifted_event_time(received_col)
        ).withWatermark(event_time_col, disorder)

    def in_time_range(col_suffix: str, margin_days: int) -> Column:
        return F.expr(
            f"death_{col_suffix} >= case_{col_suffix} - INTERVAL {days_before + margin_days} DAYS "
            f"AND death_{col_suffix} <= case_{col_suffix} + INTERVAL {days_after + margin_days} DAYS"
        )

    def add_salt(
        df: DataFrame, side: str, other_side: str, *hash_cols: str
    ) -> DataFrame:
        num_buckets = {"case": case_salt_buckets, "death": death_salt_buckets}
        df = df.withColumn(
            f"{side}_lane", F.pmod(F.hash(*hash_cols), num_buckets[side])
        )
        return df.withColumn(
            f"meets_{other_side}_lane",
            F.explode(F.lit(list(range(num_buckets[other_side])))),
        )

    case_side = add_salt(
        prepare_join_side(cases, "case", "case_id"), "case", "death", "case_received_at"
    )
    distinct_deaths = prepare_join_side(
        deaths, "death", "death_id", "case_id"
    ).dropDuplicates()
    death_side = add_salt(
        distinct_deaths, "death", "case", "death_id", "death_received_at"
    )
    death_side = death_side.withColumnRenamed("case_id", "death_case_id")
    keys_match = F.expr(
        "case_id = death_case_id AND case_lane = meets_case_lane AND death_lane = meets_death_lane"
    )
    pair_cols = ["death_id", "case_id", "death_received_at", "case_received_at"]
    # The event-time range lets Spark evict join state. It needs a margin because adding days to a TIMESTAMP
    # follows DST changes in the session time zone; the filter on the TIMESTAMP_NTZ columns is exact.
    return (
        case_side.join(death_side, keys_match & in_time_range("instant", margin_days=1))
        .filter(in_time_range("received_at", margin_days=0))
        .select(*pair_cols, "death_instant")
        .dropDuplicates()
        .select(
            *pair_cols,
            days_between("case_received_at", "death_received_at").alias("gap_days"),
        )
    )


def keep_matches(
    cases: DataFrame,
    deaths: DataFrame,
    seen: BatchLog,
    matches: BatchLog,
    days_before: int = 14,
    days_after: int = 60,
) -> DataStreamWriter:
    """Append each micro-batch's new :func:`join_deaths_to_cases` matches. Late reports are never dropped.

    Most cases never match a death, but all must be retained. They are stored as Parquet in ``seen``, at a
    few bytes each, rather than in join state. A batch reads only the arrivals within its join time range.
    """
    max_gap = F.expr(f"INTERVAL {max(days_before, days_after)} DAYS")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen.append(batch_id, batch_df)
        bounds = batch_df.agg(
            F.min("received_at").cast("string"), F.max("received_at").cast("string")
        ).first()
        min_received, max_received = (
            F.lit(bound).cast("timestamp_ntz") for bound in bounds
        )

        def read_in_range(table: BatchLog, timestamp_col: str) -> DataFrame:
            return table.read().filter(
                F.col(timestamp_col).between(
                    min_received - max_gap, max_received + max_gap
                )
            )

        candidates_df = read_in_range(seen, "received_at")
        deaths_df = candidates_df.filter("is_death")
        cases_df = look_up(
            candidates_df.filter("NOT is_death"),
            deaths_df.select("case_id").distinct(),
            ["case_id"],
            "semi",
        )
        pairs_df = join_deaths_to_cases(cases_df, deaths_df, days_before, days_after)
        matches.append(
            batch_id,
            pairs_df.join(
                read_in_range(matches, "death_received_at"), pairs_df.columns, "anti"
            ),
        )

    arrivals = deaths.select(
        F.lit(True).alias("is_death"), "death_id", "case_id", "received_at"
    ).unionByName(
        cases.select(F.lit(False).alias("is_death"), "case_id", "received_at"),
        allowMissingColumns=True,
    )
    return arrivals.dropna(subset="case_id").writeStream.foreachBatch(process_batch)


def stream_province_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update each province's case series from the stream of case reports."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.table("case_reports")
    deliveries = plan_deliveries(
        [reports], resolve_output_dir(spark, out_dir, "live_series"), batches
    )
    series = series_table(spark, f"{deliveries.folder}/case_series")
    quarantine = BatchLog(
        spark, f"{deliveries.folder}/set_aside", filter_invalid_rows(reports).schema
    )
    replay(
        {"cases": reports},
        partial(keep_series, aliases=inputs.aliases(), series=series, aside=quarantine),
        deliveries,
    )
    return with_rates(series.read(), inputs.census(), "province", ["cumsum"])


def stream_age_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Count streaming cases per province, day and age band, logging those over a week late separately."""
    reports = Inputs(spark, data_dir).table("case_reports")
    deliveries = plan_deliveries(
        [reports], resolve_output_dir(spark, out_dir, "live_ages"), batches
    )
    counts = age_counts_table(spark, f"{deliveries.folder}/age_counts")
    late_rows = BatchLog(spark, f"{deliveries.folder}/late_reports", reports.schema)
    replay(
        {"cases": reports},
        partial(keep_age_counts, counts=counts, late_rows=late_rows),
        deliveries,
    )
    return counts.read()


def stream_distinct_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Drop duplicate and re-sent rows from the stream of case reports, keeping corrections."""
    reports = (
        Inputs(spark, data_dir)
        .table("case_reports")
        .select(*REPORT_DEDUP_KEYS, "received_at")
    )
    deliveries = plan_deliveries(
        [reports], resolve_output_dir(spark, out_dir, "live_reports"), batches
    )
    return replay_into_table({"cases": reports}, distinct_reports, deliveries)


def stream_sliding_incidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Compute each province's incoming reports per million residents over seven-day sliding windows."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.table("case_reports").select("province", "received_at")
    deliveries = plan_deliveries(
        [reports],
        f"{resolve_output_dir(spark, out_dir, 'live_incidence')}/weeks",
        batches,
    )
    windows = windows_table(spark, f"{deliveries.folder}/windows")
    replay(
        {"cases": reports},
        partial(keep_sliding_counts, aliases=inputs.aliases(), windows=windows),
        deliveries,
    )
    return with_rates(
        windows.read().drop("head", "tail"), inputs.census(), "province", ["reports"]
    )


def stream_case_death_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Join streaming death reports to streaming case reports, regardless of which arrives first."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "cases": inputs.table("case_reports").select("case_id", "received_at"),
        "deaths": inputs.table("death_reports").select(
            "death_id", "case_id", "received_at"
        ),
    }
    # Include the layout in the checksums, so a directory that holds reports in join state is rebuilt, not resumed.
    tagged_dfs = [df.withColumn("layout", F.lit("seen")) for df in tables.values()]
    deliveries = plan_deliveries(
        tagged_dfs, resolve_output_dir(spark, out_dir, "live_links"), batches
    )
    seen = arrivals_log(spark, f"{deliveries.folder}/seen")
    matches = matches_log(spark, f"{deliveries.folder}/matches")
    replay(tables, partial(keep_matches, seen=seen, matches=matches), deliveries)
    return matches.read()
