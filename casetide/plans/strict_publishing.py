"""All-or-nothing publishing per workbook, for consumers that prefer no data to partial data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.columns import union_tagged
from casetide.operators.groups import look_up
from casetide.operators.population import with_rates
from casetide.operators.records import (
    age_series,
    cumulative_series,
    parse_error_reason,
    line_list_series,
)
from casetide.plans.inputs import Inputs
from casetide.plans.populations import province_population
from casetide.plans.province_series import AGE_COLUMNS, RATED_COLUMNS, with_date_str
from casetide.presets import CUMULATIVE_COLUMN, DATE_COLUMN_BY_TAB, EXPECTED_TABS
from casetide.sources import workbooks
from casetide.sources.folders import Folder, create_empty_df
from casetide.sources.json_files import json_line, read_json
from casetide.sources.workbooks import TAB_KEYS
from casetide.workspace import (
    run_concurrently,
    materialise,
    resolve_output_dir,
    write_audit_table,
)

WORKBOOK_KEYS = ["workbook_id"]
LINE_LIST_TABS = ("Cases", "Mortality")


def strict_publish_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the five datasets of each valid workbook and report validation errors for the rest.

    A workbook is rejected if a date or age cannot be parsed, or if any of the three expected tabs is
    missing, malformed or lacks a required column. Returns one row per workbook with its ``status``,
    error count (``faults``), first error and published record count (``records``). Datasets are written
    to ``workbooks/workbook_id=<id>/dataset=<name>``; existing partitions of rejected workbooks are left
    unchanged. All errors are written to ``failed/workbooks``.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir, "strict")
    grid = inputs.table("sheet_rows")
    tabs = materialise(workbooks.inspect_tabs(grid))
    workbook_ids = tabs.select(WORKBOOK_KEYS).distinct()
    valid_tabs = _get_valid_tabs(tabs)
    rows, population = run_concurrently(
        spark,
        lambda: materialise(_extract_records(grid, valid_tabs)),
        lambda: materialise(province_population(spark, data_dir)),
    )

    invalid_tabs = workbook_ids.withColumn(
        "sheet", F.explode(F.lit(list(EXPECTED_TABS)))
    ).join(valid_tabs, TAB_KEYS, "left_anti")
    invalid_rows = rows.select(*TAB_KEYS, "row_no", "fault").dropna(subset="fault")
    errors = invalid_rows.unionByName(
        invalid_tabs.withColumn("fault", F.lit("bad_tab")), allowMissingColumns=True
    )
    errors = write_audit_table(
        errors, f"{out_dir}/failed/workbooks", "faults stopped their workbooks"
    )
    tab_order = F.array_position(F.lit(list(EXPECTED_TABS)), F.col("sheet"))
    rejected = errors.groupBy(WORKBOOK_KEYS).agg(
        F.count("*").alias("faults"),
        F.min(F.struct(tab_order, "sheet", "row_no", "fault")).alias("first"),
    )

    datasets = _build_datasets(
        look_up(rows, rejected, WORKBOOK_KEYS, "left_anti"),
        inputs.aliases(),
        population,
    )
    published = _publish_datasets(
        datasets,
        workbook_ids.join(rejected, WORKBOOK_KEYS, "left_anti"),
        f"{out_dir}/workbooks",
    )
    is_rejected = F.col("faults").isNotNull()
    return (
        workbook_ids.join(rejected, WORKBOOK_KEYS, "left")
        .join(
            published.groupBy(WORKBOOK_KEYS).agg(F.count("date").alias("records")),
            WORKBOOK_KEYS,
            "left",
        )
        .select(
            *WORKBOOK_KEYS,
            F.when(is_rejected, "stopped").otherwise("published").alias("status"),
            F.zeroifnull("faults").alias("faults"),
            "first.sheet",
            "first.row_no",
            "first.fault",
            F.when(is_rejected, 0).otherwise(F.zeroifnull("records")).alias("records"),
        )
    )


def _get_valid_tabs(tabs: DataFrame) -> DataFrame:
    """Return the expected tabs that load and have all required columns, with the column positions in ``at``."""

    def get_column_positions(sheet: str, date_column: str) -> Column:
        value_column = "age" if sheet in LINE_LIST_TABS else CUMULATIVE_COLUMN
        positions = workbooks.header_positions(
            {"province": ["province"], "date": [date_column], "value": [value_column]}
        )
        return F.when(F.col("sheet") == sheet, positions)

    tabs_with_positions = tabs.withColumn(
        "at",
        F.coalesce(*(get_column_positions(*tab) for tab in DATE_COLUMN_BY_TAB.items())),
    )
    has_required_columns = (
        F.col("at.province").isNotNull()
        & F.col("at.date").isNotNull()
        & F.col("at.value").isNotNull()
    )
    return tabs_with_positions.filter(
        F.col("fault").isNull() & has_required_columns
    ).select(*TAB_KEYS, "at")


def _extract_records(grid: DataFrame, tabs: DataFrame) -> DataFrame:
    cells = [
        workbooks.cell_by_header("cells", "at", name)
        for name in ("province", "date", "value")
    ]
    rows = look_up(workbooks.filter_data_rows(grid), tabs, TAB_KEYS, "inner").select(
        *TAB_KEYS, "row_no", *cells
    )
    rows = rows.withColumn(
        "age", F.when(F.col("sheet").isin(*LINE_LIST_TABS), F.col("value"))
    )
    return rows.withColumns(
        {"fault": parse_error_reason(rows), "row_id": F.col("row_no")}
    )


def _build_datasets(
    rows: DataFrame, aliases: DataFrame, population: DataFrame
) -> dict[str, DataFrame]:
    """Build each dataset as rows of workbook ID, sort key (``order``) and JSON record (``line``)."""

    def serialise(series: DataFrame, columns: list[str]) -> DataFrame:
        series = with_date_str(series)
        tiebreakers = [
            F.col(name) if name in series.columns else F.lit(None).alias(name)
            for name in ("age", "row_id")
        ]
        sort_key = F.struct("province", "date", *tiebreakers)
        return series.select(
            *WORKBOOK_KEYS,
            sort_key.alias("order"),
            json_line(series, columns).alias("line"),
        )

    def serialise_with_rates(series: DataFrame) -> DataFrame:
        return serialise(with_rates(series, population, "province"), RATED_COLUMNS)

    rows_by_tab = {
        sheet: rows.filter(F.col("sheet") == sheet) for sheet in EXPECTED_TABS
    }
    return {
        **{
            f"province{sheet}": serialise_with_rates(
                line_list_series(rows_by_tab[sheet], aliases, WORKBOOK_KEYS)
            )
            for sheet in LINE_LIST_TABS
        },
        **{
            f"province{sheet}Age": serialise(
                age_series(rows_by_tab[sheet], scope=WORKBOOK_KEYS), AGE_COLUMNS
            )
            for sheet in LINE_LIST_TABS
        },
        "provinceRecovered": serialise_with_rates(
            cumulative_series(
                rows_by_tab["Recovered"], aliases, WORKBOOK_KEYS, total="value"
            )
        ),
    }


def _publish_datasets(
    datasets: dict[str, DataFrame], workbook_ids: DataFrame, path: str
) -> DataFrame:
    """Overwrite all datasets of ``workbook_ids`` in one write and return every workbook's records under ``path``."""
    spark = workbook_ids.sparkSession
    partition_cols = [*WORKBOOK_KEYS, "dataset"]
    json_lines = materialise(union_tagged(datasets, "dataset"))
    # Write a blank line for each empty dataset so dynamic partition overwrite still replaces its old data.
    expected_partitions = workbook_ids.withColumn(
        "dataset", F.explode(F.lit(list(datasets)))
    )
    placeholders = expected_partitions.join(
        json_lines.select(partition_cols).distinct(), partition_cols, "left_anti"
    ).withColumn("line", F.lit(""))
    sorted_lines = (
        json_lines.unionByName(placeholders, allowMissingColumns=True)
        .orderBy(*partition_cols, "order")
        .select(*partition_cols, "line")
    )
    sorted_lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition_cols).text(path)

    schema = "date BIGINT, workbook_id BIGINT"
    return (
        read_json(spark, path, schema)
        if Folder(spark, path).holds("*=*")
        else create_empty_df(spark, schema)
    )
