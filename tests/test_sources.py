import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casetide.operators.wide import unpivot
from casetide.sources import workbooks
from casetide.sources.html_tables import parse_body_rows
from casetide.sources.tables import read_table
from tests.table_builder import day, tab


def fail_on_last_row(df):
    """Inject an error on the last row (id 9) to simulate a job failing mid-write."""
    return df.withColumn(
        "id",
        F.when(F.col("id") == 9, F.raise_error(F.lit("stopped"))).otherwise(
            F.col("id")
        ),
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>no table</p>", []),
        (
            '<!-- <table id="t"><tr><td>a</table> --><table data-id="t" id="tt"><tr><td>b</table>',
            [],
        ),
        (
            "<table><tr><td><TABLE ID=t><TR><TD>a</TABLE>outer</table><table id=t><tr><td>second</table>",
            [["a"]],
        ),
        (
            "<table id=t><tr><td>a<table id=t><tr><th>b<td>c</table>d<td>e</table>",
            [["abcd", "e"]],
        ),
        (
            "<table id=t><caption>x</caption><tr><th>h<th>i<tr><th>a<td>b<tr><th>c",
            [["a", "b"], ["c", ""]],
        ),
        (
            "<table id=t><thead><tr><td>h</thead><tfoot><tr><th>sum<tbody><tr><td>a</table>",
            [["sum"], ["a"]],
        ),
        (
            '<table id=t><tr><td>&nbsp;<a title="a > b">R&amp;D</a>\n <sup>[1]</sup> </table>',
            [["R&D [1]"]],
        ),
        (
            "<table id=t><tr><td colspan=2 rowspan=2>a<td>b<td rowspan=9>c<tr><td colspan=x>d<tr><td>e</table>",
            [["a", "a", "b", "c"], ["a", "a", "d", "c"], ["e", "", "", "c"]],
        ),
        (
            "<table id=t><tr><td colspan=1200>a<td colspan=0000000002>b</table>",
            [["a"] * 1200 + ["b"] * 2],
        ),
    ],
)
def test_parses_html_table_body_rows(html, expected):
    assert parse_body_rows(html, "id", "t") == expected


def test_malformed_html_parses_to_equal_width_rows_without_raising():
    # Fuzz the parser with randomly generated markup.
    tags = "<table id=t>|<table>|</table>|<tr>|</tr>|<td>|</td>|<th/>|<thead>|</thead>|<td rowspan=3 colspan=2>"
    noise = "<td colspan>|<td rowspan=0>|<!--|-->|<![x[|<![CDATA[|<!|<?|<script>|<|>|&#|&#xD800;|'|text"
    rng = random.Random(0)
    tokens = f"{tags}|{tags}|{noise}".split("|")
    for _ in range(5000):
        rows = parse_body_rows(
            "<table id=t>" + "".join(rng.choices(tokens, k=20)), "id", "t"
        )
        assert len({len(cells) for cells in rows}) <= 1


def test_staged_tabs_round_trip_preserves_data_and_row_order(
    spark, awkward_dir, out_dir
):
    sheet_rows_df = read_table(spark, awkward_dir, "sheet_rows")
    tabs = workbooks.inspect_tabs(sheet_rows_df)
    workbooks.write_tabs(sheet_rows_df, tabs, out_dir, rows_per_file=25)

    columns = [*workbooks.TAB_KEYS, "header", "fields"]
    expected = (
        workbooks.promote_headers(sheet_rows_df, tabs)
        .orderBy(*workbooks.TAB_KEYS, "row_no")
        .select(*columns)
        .collect()
    )
    assert (
        workbooks.read_tabs(spark, out_dir)
        .orderBy(*workbooks.TAB_KEYS, "row_id")
        .select(*columns)
        .collect()
        == expected
    )

    large_tab_rows = [row for row in expected if row[:2] == (1, "Recovered")]
    paths = sorted(Path(out_dir).glob("workbook_id=1/sheet=Recovered/part-*"))
    part_files = [list(csv.reader(path.read_text().splitlines())) for path in paths]
    assert len(part_files) > 10 and all(
        records[0] == large_tab_rows[0].header for records in part_files
    )
    assert [record[0] for records in part_files for record in records[1:]] == [
        row.fields[0] for row in large_tab_rows
    ]


def test_small_tab_writes_one_file_and_can_be_overwritten_with_more_or_fewer_rows(
    spark, tables, out_dir
):
    def stage_and_verify(n_rows):
        rows = [[f"{n} of {n_rows}"] for n in range(n_rows)]
        sheet_rows_df = read_table(
            spark, tables(sheet_rows=tab(1, "Cases", ["a"], *rows)), "sheet_rows"
        )
        workbooks.write_tabs(
            sheet_rows_df,
            workbooks.inspect_tabs(sheet_rows_df),
            out_dir,
            rows_per_file=10,
        )
        assert [
            row.fields
            for row in workbooks.read_tabs(spark, out_dir).orderBy("row_id").collect()
        ] == rows

    stage_and_verify(2)
    assert len(list(Path(out_dir, "workbook_id=1/sheet=Cases").iterdir())) == 1
    stage_and_verify(30)
    stage_and_verify(1)
