"""Schemas and reader for the input tables, each a ``<table>.parquet`` file or folder in one data directory."""

from pyspark.sql import DataFrame, SparkSession

# world_totals is omitted: it gains a column every day, so its schema is inferred from its files.
SCHEMAS = {
    "case_reports": (
        "case_id BIGINT, province STRING, health_region STRING, age STRING, sex STRING, "
        "date_report STRING, case_source STRING, additional_info STRING, received_at TIMESTAMP_NTZ"
    ),
    "death_reports": (
        "death_id BIGINT, case_id BIGINT, province STRING, health_region STRING, age STRING, sex STRING, "
        "date_death_report STRING, death_source STRING, additional_info STRING, received_at TIMESTAMP_NTZ"
    ),
    "recovered_totals": (
        "row_id BIGINT, date_recovered STRING, province STRING, cumulative_recovered STRING, "
        "province_source STRING, source STRING, received_at TIMESTAMP_NTZ"
    ),
    "testing_totals": (
        "row_id BIGINT, date_testing STRING, province STRING, cumulative_testing STRING, "
        "province_source STRING, source STRING, received_at TIMESTAMP_NTZ"
    ),
    "report_files": "file_id BIGINT, feed_id BIGINT, report STRING, fetched_at TIMESTAMP_NTZ, csv_text STRING",
    "sheet_rows": "workbook_id BIGINT, sheet STRING, row_no BIGINT, cells ARRAY<STRING>",
    "population_pages": "page_id BIGINT, url STRING, topic STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "province_census": "province STRING, age_band STRING, population BIGINT",
    "population_extras": "country STRING, population BIGINT, carved_from STRING",
    "name_aliases": "raw_name STRING, kind STRING, canonical_name STRING",
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if ``as_stored`` is set or none is declared."""
    reader = (
        spark.read
        if as_stored or table_name not in SCHEMAS
        else spark.read.schema(SCHEMAS[table_name])
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")
