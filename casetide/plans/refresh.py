"""Full refresh pipeline, from workbook grids and downloaded files to the eight published datasets."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.groups import spread
from casetide.operators.series import series_from_totals
from casetide.operators.wide import with_country
from casetide.plans.inputs import Inputs
from casetide.plans.populations import country_population, province_population
from casetide.plans.publishing import Publisher, with_entity
from casetide.plans.staging import (
    STAGED_REPORTS_DIR,
    STAGED_TABS_DIR,
    stage_reports,
    stage_tabs,
    write_manifest,
)
from casetide.presets import (
    CUMULATIVE_COLUMN,
    DATE_COLUMN_BY_TAB,
    WORKBOOKS_RETRIEVED_ON,
)
from casetide.sources import downloads, workbooks
from casetide.workspace import (
    run_concurrently,
    materialise,
    resolve_output_dir,
    write_audit_table,
    write_table,
)

_REPORT_KEYS = ["source_id", "report"]


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retrieved_on: dt.date = WORKBOOKS_RETRIEVED_ON,
) -> DataFrame:
    """Stage all sources, build both population tables and publish all eight datasets.

    Each workbook and feed gets its own series, keyed by ``source_id``. A failed or missing source falls
    back to the copy staged by an earlier refresh. If there is none, or a required column is missing, the
    source is excluded from the affected datasets without failing the run. Every step overwrites its output,
    so an interrupted refresh is safe to rerun. Returns the published records, read back from the output.
    """
    inputs, out_dir = Inputs(spark, data_dir), resolve_output_dir(
        spark, out_dir, "refresh"
    )
    (
        (attempts, lines),
        (tab_statuses, records),
        country_populations,
        province_populations,
    ) = run_concurrently(
        spark,
        lambda: (
            stage_reports(inputs.table("report_files"), out_dir),
            _read_staged_lines(spark, out_dir),
        ),
        lambda: (
            stage_tabs(inputs.table("sheet_rows"), out_dir),
            _read_staged_records(spark, out_dir),
        ),
        lambda: write_table(
            country_population(spark, data_dir), f"{out_dir}/population/country"
        ),
        lambda: write_table(
            province_population(spark, data_dir), f"{out_dir}/population/province"
        ),
    )

    publisher = Publisher(spark, out_dir, scope=["source_id"])
    report_row_counts = (
        lines.groupBy(*_REPORT_KEYS).count().toDF(*downloads.SOURCE_KEYS, "n_rows")
    )
    missing_country_df = lines.filter(F.col("country_region").isNull()).drop("dates")
    world_datasets, province_datasets, *_ = run_concurrently(
        spark,
        lambda: publisher.world(
            materialise(_build_country_series(lines, inputs.aliases("country"))),
            country_populations,
        ),
        lambda: publisher.provinces(
            _split_by_tab(records), inputs.aliases(), province_populations
        ),
        lambda: write_manifest(
            attempts, report_row_counts, tab_statuses, retrieved_on, out_dir
        ),
        lambda: write_audit_table(
            missing_country_df,
            f"{out_dir}/set_aside/world",
            "report lines name no country",
        ),
    )
    return with_entity(publisher.records([*world_datasets, *province_datasets]))


def _read_staged_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the data lines of all staged reports, each with the dates from its file's header."""
    staged = downloads.read_reports(
        spark, f"{out_dir}/{STAGED_REPORTS_DIR}"
    ).withColumnRenamed("feed_id", "source_id")
    return materialise(
        downloads.explode_data_lines(
            downloads.with_header_dates(staged), [*_REPORT_KEYS, "dates"]
        )
    )


def _build_country_series(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    country_keys = [*_REPORT_KEYS, "country"]
    unpivoted_df = downloads.unpivot_lines(with_country(lines, aliases), country_keys)
    totals = unpivoted_df.groupBy(*country_keys, "date").agg(
        F.zeroifnull(F.sum("cumsum")).alias("cumsum")
    )
    return series_from_totals(spread(totals, *country_keys), country_keys)


def _split_by_tab(records: DataFrame) -> dict[str, DataFrame]:
    """Split records by tab. Only Recovered keeps the totals column, which marks it as cumulative."""
    records_by_tab = {
        name: records.filter(F.col("sheet") == name) for name in DATE_COLUMN_BY_TAB
    }
    return {
        name: df if name == "Recovered" else df.drop(CUMULATIVE_COLUMN)
        for name, df in records_by_tab.items()
    }


def _read_staged_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the columns needed for the series from the staged tabs, resolving them by header name."""
    date_columns = {sheet: [name] for sheet, name in DATE_COLUMN_BY_TAB.items()}
    data_columns = {name: [name] for name in ("province", "age", CUMULATIVE_COLUMN)}
    dates = [
        F.when(F.col("sheet") == sheet, workbooks.cell_by_header("fields", "at", sheet))
        for sheet in date_columns
    ]
    df = workbooks.read_tabs(spark, f"{out_dir}/{STAGED_TABS_DIR}").filter(
        F.col("sheet").isin(*date_columns)
    )
    return materialise(
        df.withColumn(
            "at", workbooks.header_positions(data_columns | date_columns)
        ).select(
            "sheet",
            F.col("workbook_id").alias("source_id"),
            "row_id",
            *(
                workbooks.cell_by_header("fields", "at", column)
                for column in data_columns
            ),
            F.coalesce(*dates).alias("date"),
            F.col("at.age").isNotNull().alias("has_age"),
        )
    )
