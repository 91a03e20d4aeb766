"""Standalone queries that run each step of the time series jobs over the full input.

Use these to inspect intermediate results when debugging a published value. They also serve as
minimal usage examples for each operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide import functions as fn
from casetide.operators import columns, names, population, records, series, wide
from casetide.plans.inputs import Inputs
from casetide.plans.populations import listed_countries, province_population
from casetide.presets import DATE_COLUMNS
from casetide.sources import downloads, workbooks
from casetide.sources.csv_files import read_csv, write_csv
from casetide.sources.json_files import read_json, write_json
from casetide.sources.tables import SCHEMAS, read_table
from casetide.workspace import resolve_output_dir, write_table

PROVINCE_KEYS = ["province"]


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the Testing tabs of all workbooks, resolving columns from each tab's header."""
    grid = read_table(spark, data_dir, "sheet_rows").filter(F.col("sheet") == "Testing")
    headers_by_column = {
        name: [name] for name in ("province", "date_testing", "cumulative_testing")
    }
    rows = workbooks.promote_headers(grid, workbooks.inspect_tabs(grid))
    cells = [
        workbooks.cell_by_header("fields", "at", name) for name in headers_by_column
    ]
    return rows.withColumn("at", workbooks.header_positions(headers_by_column)).select(
        "workbook_id", "row_no", *cells
    )


def split_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sheet rows partitioned by tab name, skipping excluded tabs."""
    grid = workbooks.filter_data_tabs(read_table(spark, data_dir, "sheet_rows"))
    output_df = grid.withColumn("tab", workbooks.safe_folder_name(F.col("sheet")))
    return write_table(
        output_df, f"{resolve_output_dir(spark, out_dir, 'sheets')}/sheets", "tab"
    ).drop("tab")


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the death reports to CSV and read them back."""
    path = f"{resolve_output_dir(spark, out_dir, 'export')}/death_reports"
    write_csv(read_table(spark, data_dir, "death_reports"), path)
    return read_csv(spark, path, SCHEMAS["death_reports"])


def json_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily case rates as JSON records and read them back."""
    path = f"{resolve_output_dir(spark, out_dir, 'export')}/caseRates"
    write_json(per_million(spark, data_dir), path, ["province", "date"])
    return read_json(
        spark, path, "province STRING, date BIGINT, count BIGINT, count_per_MM DOUBLE"
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three case report columns used to build the time series."""
    return read_table(spark, data_dir, "case_reports").select(
        "province", "age", "date_report"
    )


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report, country and last total column from the wide table by position."""
    return columns.select_by_position(
        read_table(spark, data_dir, "world_totals"),
        {"report": 0, "country": 2, "last_total": -1},
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the recovery report columns to match the time series schema."""
    reports = read_table(spark, data_dir, "recovered_totals")
    return reports.withColumnsRenamed(
        {"date_recovered": "date", "cumulative_recovered": "cumsum"}
    )


def rename_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date column of the death reports by pattern and rename it to ``date``."""
    return columns.rename_by_pattern(
        read_table(spark, data_dir, "death_reports"), "|".join(DATE_COLUMNS), "date"
    )


def constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant ``count`` of 1 to each case report for aggregation."""
    reports = read_table(spark, data_dir, "case_reports")
    return reports.select(
        "case_id", "province", "date_report", F.lit(1).cast("long").alias("count")
    )


def canonicalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and canonical province name for each case report."""
    inputs = Inputs(spark, data_dir)
    return inputs.canonical(
        inputs.table("case_reports").selectExpr(
            "case_id", "province AS spelling", "province"
        )
    )


def parse_date_dmy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date for each case report."""
    reports = read_table(spark, data_dir, "case_reports")
    return reports.select(
        "case_id", "date_report", fn.parse_dmy("date_report").alias("date")
    )


def parse_date_mdy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the header labels of valid downloads as dates, with null for non-date labels."""
    files = read_table(spark, data_dir, "report_files").filter(
        downloads.is_valid_download()
    )
    labels = F.explode(fn.split_fields(F.get(downloads.non_empty_records(), 0)))
    return files.select("file_id", labels.alias("label")).withColumn(
        "date", fn.parse_mdy("label")
    )


def format_date_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each case report's date as the ISO string published in ``date_str``."""
    return parse_date_dmy(spark, data_dir).select(
        "case_id", fn.format_iso("date").alias("date_str")
    )


def date_to_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each case report's date to epoch milliseconds for JSON output."""
    return parse_date_dmy(spark, data_dir).select(
        "case_id", fn.epoch_ms("date").alias("epoch_ms")
    )


def format_date_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each download's retrieval date in the long form used in citations."""
    files = read_table(spark, data_dir, "report_files")
    return files.select(
        "file_id",
        fn.format_long(F.col("fetched_at").cast("date")).alias("retrieved_on"),
    )


def day_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each case's report date and its receipt."""
    delay_days = fn.days_between(fn.parse_dmy("date_report"), "received_at")
    return read_table(spark, data_dir, "case_reports").select(
        "case_id", delay_days.alias("days")
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw age and age band for each case report."""
    return read_table(spark, data_dir, "case_reports").select(
        "case_id", "age", fn.age_band("age").alias("band")
    )


def strip_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name on the province population pages with and without footnote markers."""
    provinces = province_population(spark, data_dir)
    return provinces.select(
        "url", "row_no", "province", fn.strip_footnotes("province").alias("name")
    )


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case reports by province and day."""
    return Inputs(spark, data_dir).daily_cases()


def daily_counts_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count death reports by province, day and age band."""
    inputs = Inputs(spark, data_dir)
    deaths = inputs.table("death_reports").withColumn("band", fn.age_band("age"))
    return records.count_by_day(deaths, inputs.aliases(), bands=["band"])


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases with a running total per province."""
    return series.with_running_total(daily_counts(spark, data_dir), PROVINCE_KEYS)


def running_total_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily deaths with a running total per province and age band."""
    return series.with_running_total(
        daily_counts_by_band(spark, data_dir), ["province", "band"]
    )


def days_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases with the number of days since each province's first case."""
    return series.with_days_since_first(daily_counts(spark, data_dir), PROVINCE_KEYS)


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort daily deaths per age band into publication order; strings sort by code point."""
    return daily_counts_by_band(spark, data_dir).orderBy("province", "date", "band")


def unpivot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide reports to long format, using canonical country names."""
    return wide.unpivot(
        Inputs(spark, data_dir).world(), ["report", "country", "province_state"]
    )


def sum_subregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum subregion totals by report, country and day."""
    return wide.daily_totals(Inputs(spark, data_dir).world(), ["report", "country"])


def cumulative_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily change to each country's cumulative totals, keeping days with no change."""
    return series.with_daily_change(
        sum_subregions(spark, data_dir), ["report", "country"]
    )


def filter_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the days on which a country's total increased or decreased."""
    return series.keep_changed(cumulative_to_daily(spark, data_dir))


def filter_increased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the days on which a country's total increased."""
    return series.keep_increased(cumulative_to_daily(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return testing totals with their daily change, which defaults to 0 where a total is missing."""
    totals = records.last_report_of_day(
        Inputs(spark, data_dir).testing_reports(), "cumsum"
    )
    return series.with_daily_change(totals, PROVINCE_KEYS)


def attach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join census populations onto daily cases, with null for unmatched provinces."""
    return population.with_population(
        daily_counts(spark, data_dir), Inputs(spark, data_dir).census(), "province"
    )


def per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cases per million residents."""
    census = Inputs(spark, data_dir).census()
    return population.with_rates(
        daily_counts(spark, data_dir), census, "province", ["count"]
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct provinces in the case series."""
    return daily_counts(spark, data_dir).select("province").distinct()


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provinces in the case series that have no matching census row."""
    return names.find_unmatched_names(
        daily_counts(spark, data_dir), Inputs(spark, data_dir).census(), "province"
    )


def unmatched_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported countries missing from the country page in one row, as candidates for ``population_extras``."""
    inputs = Inputs(spark, data_dir)
    unmatched = names.find_unmatched_names(
        inputs.world(), listed_countries(inputs.table("population_pages")), "country"
    )
    return names.summarise_unmatched(unmatched, "country")


def append_supplements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the country page's populations with the manual supplements, before subtracting territories."""
    populations = listed_countries(read_table(spark, data_dir, "population_pages"))
    return population.add_supplements(
        populations, read_table(spark, data_dir, "population_extras")
    )


def carve_out_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract territory populations from each country, keeping the original value in ``listed``."""
    populations = append_supplements(spark, data_dir).withColumn(
        "listed", F.col("population")
    )
    return population.subtract_territories(
        populations, read_table(spark, data_dir, "population_extras"), "country"
    )
