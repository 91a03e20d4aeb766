"""Helpers for building test rows and writing small input tables."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casetide.presets import OUTBREAK_PERIOD, WIDE_HEADER_PREFIX
from tests.comparison import TABLES


def build_tables(
    output_dir: Path,
    template_dir: str,
    keep_rows: bool,
    rows_by_table: dict[str, list[dict]],
) -> str:
    """Write all input tables using the schemas in ``template_dir``. Omitted columns default to null."""
    assert set(rows_by_table) <= set(TABLES)
    for name in TABLES:
        template = pq.read_table(f"{template_dir}/{name}.parquet")
        new_rows = pa.Table.from_pylist(rows_by_table.get(name, []), template.schema)
        pq.write_table(
            pa.concat_tables([template, new_rows]) if keep_rows else new_rows,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def format_report_date(day_offset: int) -> str:
    """Format the date ``day_offset`` days after the outbreak start as DD-MM-YYYY, as used in provincial reports."""
    return f"{OUTBREAK_PERIOD.start + dt.timedelta(days=day_offset):%d-%m-%Y}"


def case(
    case_id, province="Arden", date="01-01-2024", received="2024-01-02", **extra_fields
) -> dict:
    return {
        "case_id": case_id,
        "province": province,
        "date_report": date,
        "received_at": parse_timestamp(received),
        **extra_fields,
    }


def death(
    death_id,
    case_id=None,
    province="Arden",
    date="08-01-2024",
    received="2024-01-09",
    **extra_fields,
) -> dict:
    fields = {
        "death_id": death_id,
        "case_id": case_id,
        "province": province,
        "date_death_report": date,
    }
    return {**fields, "received_at": parse_timestamp(received), **extra_fields}


def recovered(row_id, date, total, province="Arden", received="2024-04-01") -> dict:
    fields = {
        "row_id": row_id,
        "date_recovered": date,
        "cumulative_recovered": total,
        "province": province,
    }
    return {**fields, "received_at": parse_timestamp(received)}


def swabbed(row_id, date, total, province="Arden", received="2024-04-01") -> dict:
    fields = {
        "row_id": row_id,
        "date_testing": date,
        "cumulative_testing": total,
        "province": province,
    }
    return {**fields, "received_at": parse_timestamp(received)}


def make_download_row(
    file_id, csv_suffix, feed_id=1, report="confirmed", fetched="2024-04-01"
) -> dict:
    """Build a download row with ``csv_suffix`` appended to the fixed header prefix. Pass None for a failed download."""
    csv_text = "busy" if csv_suffix is None else WIDE_HEADER_PREFIX + csv_suffix
    return {
        "file_id": file_id,
        "feed_id": feed_id,
        "report": report,
        "fetched_at": parse_timestamp(fetched),
        "csv_text": csv_text,
    }


def tab(workbook_id, sheet, *rows) -> list[dict]:
    """Build a worksheet with three banner rows followed by the given header and data rows."""
    grid = [["banner"], [], ["banner"], *rows]
    return [
        {"workbook_id": workbook_id, "sheet": sheet, "row_no": n, "cells": cells}
        for n, cells in enumerate(grid)
    ]


def page(
    page_id, topic, rows, url="https://figures.example/a", fetched="2024-04-01"
) -> dict:
    table_attribute = (
        'id="main"' if topic == "country" else 'class="wikitable sortable"'
    )
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    html = f"<table {table_attribute}>{body}</table>"
    return {
        "page_id": page_id,
        "url": url,
        "topic": topic,
        "fetched_at": parse_timestamp(fetched),
        "html": html,
    }


def alias(raw_name, canonical_name, kind="province") -> dict:
    return {"raw_name": raw_name, "kind": kind, "canonical_name": canonical_name}


def residents(province, population, age_band="40-49") -> dict:
    return {"province": province, "age_band": age_band, "population": population}
