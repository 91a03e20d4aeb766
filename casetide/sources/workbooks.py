"""Parse and stage spreadsheet workbooks, stored as a grid with one ``cells`` array per tab row.

Every tab has its own header, so columns are resolved per tab using expressions on that header. No
step loops over tabs or requires a whole tab in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import format_record, null_if_token, split_fields, split_records
from casetide.operators.groups import look_up, get_shuffle_partitions
from casetide.operators.names import apply_aliases
from casetide.presets import HEADER_ROW, SKIPPED_TABS
from casetide.sources.folders import Folder, create_empty_df
from casetide.sources.staged_files import read_files, write_files
from casetide.workspace import run_concurrently

TAB_KEYS = ["workbook_id", "sheet"]
ROWS_PER_FILE = 5_000


def filter_data_tabs(
    grid: DataFrame, skipped_tabs: Sequence[str] = SKIPPED_TABS
) -> DataFrame:
    """Filter out the rows that belong to ``skipped_tabs``."""
    return grid.filter(~F.col("sheet").isin(*skipped_tabs))


def safe_folder_name(sheet: Column) -> Column:
    """Return the tab name if it is short and path-safe, else a fixed-length hash that cannot collide with one."""
    hashed_name = F.concat(F.lit("tab-"), F.substring(F.sha2(sheet, 256), 1, 32))
    return F.when(sheet.rlike(r"\A[A-Za-z][A-Za-z0-9_]{0,31}\z"), sheet).otherwise(
        hashed_name
    )


def extract_headers(grid: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return the ``header`` of every tab that has one."""
    return grid.filter(F.col("row_no") == header_row).select(
        *TAB_KEYS, F.col("cells").alias("header")
    )


def filter_data_rows(grid: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return the rows below the header."""
    return grid.filter(F.col("row_no") > header_row)


def inspect_tabs(grid: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return each tab's ``header``, data row count (``n_rows``) and validation error (``fault``, null if valid)."""
    is_data_row = F.col("row_no") > header_row
    tab_stats = grid.groupBy(*TAB_KEYS).agg(
        F.count_if(is_data_row).alias("n_rows"),
        F.max(F.when(is_data_row, F.size("cells"))).alias("widest"),
    )
    exceeds_header = F.col("widest") > F.size("header")
    error_code = F.when(F.col("header").isNull(), "no_header").when(
        exceeds_header, "row_longer_than_header"
    )
    tabs = tab_stats.join(extract_headers(grid, header_row), TAB_KEYS, "left")
    return tabs.select(*TAB_KEYS, "header", "n_rows", error_code.alias("fault"))


def promote_headers(
    grid: DataFrame,
    tabs: DataFrame,
    header_row: int = HEADER_ROW,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the data rows of valid ``tabs``, each with its ``header`` and a ``fields`` array of the same length.

    Empty cells become null and short rows are padded with nulls. ``carried`` lists extra ``tabs`` columns to keep.
    """
    valid_tabs = tabs.filter(F.col("fault").isNull()).select(
        *TAB_KEYS, "header", *carried
    )
    fields = F.transform("header", lambda _, i: null_if_token(F.get("cells", i), [""]))
    rows = look_up(filter_data_rows(grid, header_row), valid_tabs, TAB_KEYS, "inner")
    return rows.select(*TAB_KEYS, "row_no", "header", fields.alias("fields"), *carried)


def header_positions(column_aliases: Mapping[str, Sequence[str]]) -> Column:
    """Build a struct with each column's first ``header`` index matching any of its aliases, or null if none match."""

    def find_first_index(aliases: Sequence[str]) -> Column:
        positions = [F.nullifzero(F.array_position("header", name)) for name in aliases]
        return (F.array_min(F.array(*positions)) - 1).cast("int")

    return F.struct(
        *(
            find_first_index(aliases).alias(column)
            for column, aliases in column_aliases.items()
        )
    )


def cell_by_header(cells_col: str, positions_col: str, column: str) -> Column:
    """Return the cell at the :func:`header_positions` index for ``column``, or null if it is missing, empty or NA."""
    return null_if_token(F.get(cells_col, F.col(positions_col)[column])).alias(column)


def write_tabs(
    grid: DataFrame, tabs: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Stage valid ``tabs`` as CSV, one folder per tab, saving the originals of hashed names to ``<path>_names``.

    Large tabs are split into files numbered in row order, each repeating the header. A tab with no
    data is written as a header-only file so that it still overwrites its previous version.
    """
    rows = promote_headers(grid, tabs, carried=["n_rows"])
    lines = rows.withColumn("line", format_record("fields")).drop("fields")
    empty_tabs = tabs.filter(F.col("fault").isNull() & (F.col("n_rows") == 0)).select(
        *TAB_KEYS, "header", "n_rows"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("row_no", "line")))["line"]
    files = (
        lines.unionByName(empty_tabs, allowMissingColumns=True)
        .withColumns(
            {
                "sheet": safe_folder_name(F.col("sheet")),
                "part": F.floor(F.col("row_no") / rows_per_file),
            }
        )
        .repartitionByRange(
            get_shuffle_partitions(grid.sparkSession), *TAB_KEYS, "part"
        )
        .groupBy(*TAB_KEYS, "part")
        .agg(
            F.concat_ws("\n", format_record(F.first("header")), sorted_lines).alias(
                "csv_text"
            ),
            (F.size(F.collect_set("row_no")) < F.first("n_rows")).alias("is_cut"),
        )
    )
    aliases = tabs.select(
        safe_folder_name(F.col("sheet")).alias("raw_name"),
        F.col("sheet").alias("canonical_name"),
    )
    new_aliases = aliases.filter("raw_name <> canonical_name").subtract(
        _read_tab_name_aliases(grid.sparkSession, path)
    )
    run_concurrently(
        grid.sparkSession,
        lambda: new_aliases.write.parquet(f"{path}_names", mode="append"),
        lambda: write_files(
            files, path, *TAB_KEYS, part=F.when(F.col("is_cut"), F.col("part"))
        ),
    )


def read_tabs(spark: SparkSession, path: str) -> DataFrame:
    """Read staged tabs as ``header`` and ``fields``. Sorting by ``row_id`` restores each tab's row order."""
    staged_files = read_files(spark, path, "workbook_id BIGINT, sheet STRING")
    files = apply_aliases(
        staged_files, "sheet", _read_tab_name_aliases(spark, path)
    ).select(
        *TAB_KEYS,
        F.regexp_extract("file_name", r"^part-([0-9]+)", 1)
        .cast("int")
        .alias("task_no"),
        F.regexp_extract("file_name", r"[.-]c([0-9]+)\.txt", 1)
        .cast("int")
        .alias("file_no"),
        split_records("csv_text").alias("records"),
    )
    lines = files.withColumn("header", split_fields(F.get("records", 0))).select(
        *TAB_KEYS,
        "task_no",
        "file_no",
        "header",
        F.posexplode_outer("records").alias("line_no", "record"),
    )
    return lines.filter(F.col("line_no") > 0).select(
        *TAB_KEYS,
        F.struct("task_no", "file_no", "line_no").alias("row_id"),
        "header",
        F.transform(
            split_fields("record"), lambda field: null_if_token(field, [""])
        ).alias("fields"),
    )


def _read_tab_name_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping from hashed folder names to original tab names."""
    path = f"{path}_names"
    schema = "raw_name STRING, canonical_name STRING"
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else create_empty_df(spark, schema)
    )
