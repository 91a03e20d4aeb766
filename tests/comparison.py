"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from casetide.sources.tables import SCHEMAS
from tests.plain_html import extract_table

TABLES = (*SCHEMAS, "world_totals")


def connect(data_dir: str):
    """Return a DuckDB connection with a view per input table and the parsed HTML tables as ``page_rows``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
        )
    pages = connection.sql(
        "SELECT page_id, topic, html FROM population_pages WHERE html IS NOT NULL"
    )
    rows = [
        {"page_id": page_id, "row_no": row_no, "cells": cells}
        for page_id, topic, html in pages.fetchall()
        for row_no, cells in enumerate(extract_table(html, topic))
    ]
    schema = pa.schema(
        {"page_id": pa.int64(), "row_no": pa.int64(), "cells": pa.list_(pa.string())}
    )
    connection.register("page_rows", pa.Table.from_pylist(rows, schema))
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, connection, sql: str) -> int:
    """Assert that ``result`` has the columns and rows of ``sql``, ignoring row order. Return the row count."""
    expected = connection.sql(sql)
    table = result.toArrow() if isinstance(result, DataFrame) else result
    assert table.column_names == expected.columns
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
