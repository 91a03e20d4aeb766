"""Parse and stage downloaded wide-format reports, stored one file per row in ``csv_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import (
    null_if_token,
    parse_mdy,
    plain_number,
    split_fields,
    split_records,
)
from casetide.operators.columns import with_evaluated
from casetide.operators.groups import latest_per_key, spread
from casetide.presets import WIDE_HEADER_PREFIX
from casetide.sources.staged_files import read_files, write_files

SOURCE_KEYS = ["feed_id", "report"]
RECENCY_ORDER = ["fetched_at", "file_id"]


def is_valid_download() -> Column:
    """Check for the wide report header, which empty downloads and error pages lack. The result is never null."""
    return F.coalesce(F.col("csv_text").startswith(WIDE_HEADER_PREFIX), F.lit(False))


def get_download_attempts(downloads: DataFrame) -> DataFrame:
    """Return each download's metadata and a ``good`` validity flag, without the file contents."""
    return downloads.select(
        *SOURCE_KEYS, *RECENCY_ORDER, is_valid_download().alias("good")
    )


def get_latest_valid_downloads(
    downloads: DataFrame, attempts: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid download for each feed and report.

    Selection uses the metadata from :func:`get_download_attempts` to avoid sorting file contents.
    """
    latest_attempts = latest_per_key(
        (get_download_attempts(downloads) if attempts is None else attempts).filter(
            "good"
        ),
        SOURCE_KEYS,
        RECENCY_ORDER,
    )
    return downloads.join(latest_attempts, [*SOURCE_KEYS, *RECENCY_ORDER], "left_semi")


def non_empty_records() -> Column:
    """Split ``csv_text`` into its header and data records, dropping empty lines."""
    return F.array_remove(split_records("csv_text"), "")


def with_header_dates(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with its ``records`` and add the ``dates`` parsed from the header.

    A column's date is null if its label is not a valid date or duplicates the date of an earlier column.
    """
    files = with_evaluated(files, "records", non_empty_records()).drop("csv_text")
    labels = split_fields(F.get("records", 0))
    files = with_evaluated(
        files, "dates", F.transform(labels, lambda label: parse_mdy(label))
    )
    deduplicated_dates = F.transform(
        "dates", lambda date, i: F.when(F.array_position("dates", date) == i + 1, date)
    )
    return files.withColumn("dates", deduplicated_dates)


def explode_data_lines(files: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode :func:`with_header_dates` output into one row per data line with its number, location and ``fields``."""
    lines = files.select(
        *id_cols, F.posexplode("records").alias("line_no", "record")
    ).filter("line_no > 0")
    return with_evaluated(lines, "fields", split_fields("record")).select(
        *id_cols,
        F.col("line_no").cast("long"),
        null_if_token(F.get("fields", 0)).alias("province_state"),
        null_if_token(F.get("fields", 1)).alias("country_region"),
        "fields",
    )


def unpivot_lines(lines: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot data lines into one ``date`` and ``cumsum`` row per date column. Requires the ``dates`` array."""
    cells = lines.select("*", F.posexplode_outer("dates").alias("position", "date"))
    cumsum = plain_number(F.get("fields", "position"))
    return cells.filter(F.col("date").isNotNull()).select(
        *id_cols, "date", cumsum.alias("cumsum")
    )


def unpivot_files(files: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot :func:`with_header_dates` output into one row per data line and date column."""
    return unpivot_lines(
        explode_data_lines(files, [*id_cols, "dates"]),
        [*id_cols, "line_no", "province_state", "country_region"],
    )


def write_reports(files: DataFrame, path: str) -> None:
    """Stage one wide CSV per feed and report, as it was downloaded."""
    # Strip the trailing newline because the writer appends one to every file.
    stripped_files = files.withColumn(
        "csv_text", F.regexp_replace("csv_text", r"\n\z", "")
    )
    write_files(spread(stripped_files, "feed_id"), path, *SOURCE_KEYS)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged reports, one row per file."""
    return read_files(spark, path, "feed_id BIGINT, report STRING")
