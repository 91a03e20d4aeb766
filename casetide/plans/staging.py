"""Stage workbooks, downloads and line lists as CSV, and record the load status of each source."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions import format_long, parse_dmy
from casetide.operators.columns import union_tagged
from casetide.operators.groups import latest_per_key, look_up, top_n_per_key
from casetide.operators.records import cumulative_series, line_list_series
from casetide.presets import (
    CUMULATIVE_COLUMN,
    EXPECTED_TABS,
    REPORTS,
    SERIES_DATE_COLUMNS,
    WORKBOOKS_RETRIEVED_ON,
)
from casetide.sources import downloads, workbooks
from casetide.sources.csv_files import read_csv, write_csv
from casetide.sources.downloads import RECENCY_ORDER, SOURCE_KEYS
from casetide.sources.tables import SCHEMAS, read_table
from casetide.sources.workbooks import TAB_KEYS
from casetide.workspace import (
    run_concurrently,
    materialise,
    resolve_output_dir,
    write_audit_table,
    write_table,
)

STAGED_TABS_DIR = "staged/tabs"
STAGED_REPORTS_DIR = "staged/reports"


def stage_tabs(sheet_rows: DataFrame, out_dir: str) -> DataFrame:
    """Stage valid data tabs, write failures to an audit table, and return the status of every tab."""
    tab_statuses = materialise(workbooks.inspect_tabs(sheet_rows))
    data_tabs = workbooks.filter_data_tabs(tab_statuses)
    failed_tabs = data_tabs.filter(F.col("fault").isNotNull()).select(
        *TAB_KEYS, "fault"
    )
    run_concurrently(
        sheet_rows.sparkSession,
        lambda: workbooks.write_tabs(
            workbooks.filter_data_tabs(sheet_rows),
            data_tabs,
            f"{out_dir}/{STAGED_TABS_DIR}",
        ),
        lambda: write_audit_table(
            failed_tabs, f"{out_dir}/failed/tabs", "tabs could not be loaded"
        ),
    )
    return tab_statuses


def stage_reports(files: DataFrame, out_dir: str) -> DataFrame:
    """Stage each report's latest valid download, write failures to an audit table, and return all attempts."""
    attempts = materialise(downloads.get_download_attempts(files))
    relevant_attempts = attempts.filter(F.col("report").isin(*REPORTS))
    failed_attempts = relevant_attempts.filter("NOT good").drop("good")
    run_concurrently(
        files.sparkSession,
        lambda: downloads.write_reports(
            downloads.get_latest_valid_downloads(files, relevant_attempts),
            f"{out_dir}/{STAGED_REPORTS_DIR}",
        ),
        lambda: write_audit_table(
            failed_attempts, f"{out_dir}/failed/downloads", "downloads failed"
        ),
    )
    return attempts


def write_manifest(
    attempts: DataFrame,
    row_counts: DataFrame,
    tabs: DataFrame,
    retrieved_on: dt.date,
    out_dir: str,
) -> DataFrame:
    """Write the manifest from the download attempts, the ``n_rows`` of the reports in use and the tab statuses."""
    sources = {
        "report": _build_report_status(attempts, row_counts),
        "tab": _build_tab_status(tabs, retrieved_on),
    }
    columns = ["source_id", "source_name", "status", "n_rows", "retrieved"]
    is_in_use = F.col("status").isin("loaded", "stale")
    manifest = union_tagged(
        {kind: df.toDF(*columns) for kind, df in sources.items()}, "kind"
    ).select(
        "kind",
        "source_id",
        "source_name",
        F.coalesce("status", F.lit("missing")).alias("status"),
        F.when(is_in_use, F.zeroifnull("n_rows")).otherwise(0).alias("n_rows"),
        F.when(is_in_use, format_long("retrieved")).alias("retrieved_on"),
    )
    return write_table(manifest, f"{out_dir}/manifest")


def stage_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage every data tab as CSV with its own header, and return the staged rows.

    A tab with no header, or with a row wider than its header, is recorded as failed and keeps its
    previously staged copy.
    """
    sheet_rows = workbooks.filter_data_tabs(read_table(spark, data_dir, "sheet_rows"))
    return workbooks.promote_headers(
        sheet_rows,
        stage_tabs(sheet_rows, resolve_output_dir(spark, out_dir, "staging")),
    )


def stage_world_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the latest valid download of every wide report, and return the staged values unpivoted by date.

    Each file is read with its own header, so a date missing from the file produces no row rather than a zero.
    """
    out_dir = resolve_output_dir(spark, out_dir, "staging")
    attempts = stage_reports(read_table(spark, data_dir, "report_files"), out_dir)
    latest_file_ids = latest_per_key(
        attempts.filter("good"), SOURCE_KEYS, RECENCY_ORDER
    ).select(*SOURCE_KEYS, "file_id")
    staged = downloads.read_reports(spark, f"{out_dir}/{STAGED_REPORTS_DIR}").join(
        latest_file_ids, SOURCE_KEYS
    )
    return downloads.unpivot_files(
        downloads.with_header_dates(staged), [*SOURCE_KEYS, "file_id"]
    )


def ingest_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retrieved_on: dt.date = WORKBOOKS_RETRIEVED_ON,
) -> DataFrame:
    """Record the load status, row count and retrieval date of every expected report and tab.

    A report is ``stale`` if its latest download failed but an earlier one is still in use.
    """
    files = read_table(spark, data_dir, "report_files")
    tabs = workbooks.inspect_tabs(read_table(spark, data_dir, "sheet_rows"))
    attempts = materialise(downloads.get_download_attempts(files))
    n_rows = F.size(downloads.non_empty_records()).cast("long") - 1
    row_counts = downloads.get_latest_valid_downloads(files, attempts).select(
        *SOURCE_KEYS, n_rows.alias("n_rows")
    )
    return write_manifest(
        attempts,
        row_counts,
        tabs,
        retrieved_on,
        resolve_output_dir(spark, out_dir, "staging"),
    )


def dispatch_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a series from every tab with a supported schema, regardless of the tab name.

    A tab with province and date columns is treated as cumulative if it also has the recovery totals
    column, and as a line list otherwise.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    column_headers = {
        "province": ["province"],
        "date": SERIES_DATE_COLUMNS,
        CUMULATIVE_COLUMN: [CUMULATIVE_COLUMN],
    }
    layouts = (
        workbooks.extract_headers(sheet_rows)
        .select(*TAB_KEYS, workbooks.header_positions(column_headers).alias("at"))
        .filter(F.col("at.province").isNotNull() & F.col("at.date").isNotNull())
    )

    def extract_records(tabs: DataFrame) -> DataFrame:
        columns = [
            workbooks.cell_by_header("cells", "at", column) for column in column_headers
        ]
        df = look_up(workbooks.filter_data_rows(sheet_rows), tabs, TAB_KEYS, "inner")
        return df.select(*TAB_KEYS, F.col("row_no").alias("row_id"), *columns)

    has_totals = F.col("at")[CUMULATIVE_COLUMN].isNotNull()
    series_by_type = {
        "cumulative": cumulative_series(
            extract_records(layouts.filter(has_totals)), scope=TAB_KEYS
        ).drop("row_id"),
        "line_list": line_list_series(
            extract_records(layouts.filter(~has_totals)), scope=TAB_KEYS
        ),
    }
    series = union_tagged(series_by_type, "shape")
    return series.select(
        *TAB_KEYS, "shape", "province", "date", "num_days", "count", "cumsum"
    )


def world_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country totals that changed between the two latest valid downloads of each report.

    Only dates present in both files are compared. A total is null if the country is missing from that file.
    """
    valid_files = read_table(spark, data_dir, "report_files").filter(
        downloads.is_valid_download()
    )
    latest_two = top_n_per_key(
        valid_files, SOURCE_KEYS, [F.desc(name) for name in RECENCY_ORDER], 2, "turn"
    )
    window = Window.partitionBy(*SOURCE_KEYS).orderBy("turn")
    files = (
        downloads.with_header_dates(latest_two)
        .withColumn(
            "others",
            F.coalesce(F.lag("dates").over(window), F.lead("dates").over(window)),
        )
        .withColumn(
            "dates",
            F.transform(
                "dates", lambda date: F.when(F.array_contains("others", date), date)
            ),
        )
    )
    is_latest = F.col("turn") == 1
    total = F.zeroifnull("cumsum")
    return (
        downloads.unpivot_files(files, [*SOURCE_KEYS, "turn"])
        .filter(F.col("country_region").isNotNull())
        .groupBy(*SOURCE_KEYS, F.col("country_region").alias("country"), "date")
        .agg(
            F.sum(F.when(~is_latest, total)).alias("old_total"),
            F.sum(F.when(is_latest, total)).alias("new_total"),
        )
        .filter(~F.col("old_total").eqNullSafe(F.col("new_total")))
    )


def line_list_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the case list as CSV and read it back. Empty and ``NA`` strings become null; the rest is unchanged."""
    path = f"{resolve_output_dir(spark, out_dir, 'staging')}/staged/case_reports"
    write_csv(read_table(spark, data_dir, "case_reports"), path)
    return read_csv(spark, path, SCHEMAS["case_reports"]).withColumn(
        "date", parse_dmy("date_report")
    )


def _build_report_status(attempts: DataFrame, row_counts: DataFrame) -> DataFrame:
    expected = (
        attempts.select("feed_id")
        .distinct()
        .withColumn("report", F.explode(F.lit(list(REPORTS))))
    )
    fetched = attempts.groupBy(*SOURCE_KEYS).agg(
        F.max_by("good", F.struct(*RECENCY_ORDER)).alias("current"),
        F.max(F.when(F.col("good"), F.col("fetched_at")))
        .cast("date")
        .alias("retrieved"),
    )
    status = (
        F.when(F.col("current"), "loaded")
        .when(F.col("retrieved").isNull(), "failed")
        .otherwise("stale")
    )
    actual = fetched.join(row_counts, SOURCE_KEYS, "left").select(
        *SOURCE_KEYS, status.alias("status"), "n_rows", "retrieved"
    )
    return expected.join(actual, SOURCE_KEYS, "left")


def _build_tab_status(tabs: DataFrame, retrieved_on: dt.date) -> DataFrame:
    expected = (
        tabs.select("workbook_id")
        .distinct()
        .withColumn("sheet", F.explode(F.lit(list(EXPECTED_TABS))))
    )
    status = (
        F.when(F.col("fault").isNull(), "loaded").otherwise("failed").alias("status")
    )
    actual = workbooks.filter_data_tabs(tabs).select(
        *TAB_KEYS, status, "n_rows", F.lit(retrieved_on).alias("retrieved")
    )
    return expected.join(actual, TAB_KEYS, "full")
