"""Test the files that jobs write to their output directories, including on reruns."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casetide.__main__ import main
from casetide.plans.populations import html_table_extract
from casetide.plans.quality import validate_line_lists
from casetide.plans.refresh import full_refresh
from casetide.plans.staging import stage_workbooks, stage_world_reports
from casetide.plans.steps import split_sheets
from casetide.plans.strict_publishing import strict_publish_workbooks
from casetide.presets import WIDE_HEADER_PREFIX
from casetide.sources.tables import read_table
from casetide.sources.workbooks import read_tabs
from tests.comparison import assert_same_rows
from tests.table_builder import case, day, make_download_row, page, tab

WORLD_DATASETS = ["worldCases", "worldMortality", "worldRecovered"]
RATE_DATASETS = ["provinceCases", "provinceMortality", "provinceRecovered"]
AGE_DATASETS = ["provinceCasesAge", "provinceMortalityAge"]


def stored(path, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    ]


def read_output_text(folder):
    return "".join(
        file.read_bytes().decode() for file in sorted(Path(folder).glob("part-*"))
    )


def published(out_dir, dataset):
    return [
        json.loads(line)
        for line in read_output_text(f"{out_dir}/{dataset}").splitlines()
    ]


def test_restaging_overwrites_valid_tabs_and_keeps_previous_copy_of_failed_tabs(
    spark, tables, out_dir
):
    before = [
        row
        for name in ("Cases", "Mortality", "Notes", "Codebook")
        for row in tab(1, name, ["a", ""], ["old"])
    ]
    after = (
        tab(1, "Cases", ["b"], ["x,y"])
        + tab(1, "Mortality", ["a"], ["too", "long"])
        + tab(1, "Notes", ["c"])
    )
    for sheet_rows in (before, after):
        stage_workbooks(spark, tables(sheet_rows=sheet_rows), out_dir)
    staged = {
        folder.name: read_output_text(folder)
        for folder in Path(out_dir).glob("staged/tabs/workbook_id=1/*")
    }
    assert staged == {
        "sheet=Cases": 'b\n"x,y"\n',
        "sheet=Mortality": "a,\nold,\n",
        "sheet=Notes": "c\n",
    }
    assert stored(f"{out_dir}/failed/tabs", "sheet", "fault") == [
        ("Mortality", "row_longer_than_header")
    ]


def test_latest_valid_download_is_staged_unmodified(spark, tables, out_dir):
    old = make_download_row(1, "1/1/24\n,A,0,0,1")
    new = make_download_row(2, "1/1/24\r\n,A,0,0,2\r\n")
    for files in ([old], [old, new, make_download_row(3, None)]):
        stage_world_reports(spark, tables(report_files=files), out_dir)
    assert (
        read_output_text(f"{out_dir}/staged/reports/feed_id=1/report=confirmed")
        == new["csv_text"]
    )
    assert stored(f"{out_dir}/failed/downloads", "file_id") == [(3,)]


def test_report_staging_reuses_partition_directory_unless_it_has_stale_files(
    spark, tables, out_dir
):
    reused_dir, stale_dir = (
        Path(out_dir, f"staged/reports/feed_id={feed}/report=confirmed")
        for feed in (1, 2)
    )
    for folder in (reused_dir, stale_dir):
        folder.mkdir(parents=True)
    (stale_dir / "part-00007.txt").write_text(
        make_download_row(9, "1/1/24\n,Old,0,0,9")["csv_text"]
    )
    inode = reused_dir.stat().st_ino
    data_dir = tables(
        report_files=[
            make_download_row(feed, "1/1/24\n,Å,0,0,1", feed) for feed in (1, 2)
        ]
    )
    cells_df = stage_world_reports(spark, data_dir, out_dir)
    assert_same_rows(cells_df.select("feed_id", "country_region"), [(1, "Å"), (2, "Å")])
    assert reused_dir.stat().st_ino == inode and len(list(reused_dir.iterdir())) == 1


def test_full_refresh_publishes_eight_sorted_datasets_and_is_idempotent(
    spark, awkward_dir, out_dir
):
    first_run = full_refresh(spark, awkward_dir, out_dir).collect()
    # Simulate a partial file left by an interrupted write.
    Path(out_dir, "worldCases", "part-99999.json").write_text('{"country": "half')
    assert_same_rows(full_refresh(spark, awkward_dir, out_dir), first_run)

    metric_fields = ["count", "cumsum", "count_per_MM", "cumsum_per_MM"]
    expected_schemas = [
        (WORLD_DATASETS, ["source_id", "country", "date", "num_days", *metric_fields]),
        (
            RATE_DATASETS,
            ["source_id", "province", "date", "date_str", "num_days", *metric_fields],
        ),
        (
            AGE_DATASETS,
            [
                "source_id",
                "province",
                "date",
                "date_str",
                "num_days",
                "age",
                "count",
                "cumsum",
            ],
        ),
    ]
    for datasets, fields in expected_schemas:
        for dataset in datasets:
            records = published(out_dir, dataset)
            assert records and all(list(record) == fields for record in records)
            sort_keys = [
                [record.get(name) for name in (*fields[:3], "age")]
                for record in records
            ]
            assert sort_keys == sorted(sort_keys)

    assert ("Mortality", "failed", None) in stored(
        f"{out_dir}/manifest", "source_name", "status", "retrieved_on"
    )
    assert ("ARDEN",) in stored(f"{out_dir}/unmatched/provinceCases", "province")
    assert (1, "no_province") in stored(
        f"{out_dir}/set_aside/provinceCases", "source_id", "reason"
    )


def test_full_refresh_falls_back_to_staged_copies_and_handles_long_unicode_tab_names(
    spark, tables, out_dir
):
    tab_name = ("Случаи по регионам и возрасту/" * 4)[:100]
    cases = tab(1, "Cases", ["province", "date_report"], ["Arden", "1-1-2024"])
    report = make_download_row(1, "1/1/24,1/2/24\n,A,0,0,1,3")
    valid_dir = tables(
        sheet_rows=cases + tab(1, tab_name, ["a"], ["b"]), report_files=[report]
    )
    invalid_dir = tables(
        sheet_rows=tab(1, "Cases", ["province"], ["too", "long"]),
        report_files=[make_download_row(2, None)],
    )
    for data_dir in (valid_dir, invalid_dir):
        records_df = full_refresh(spark, data_dir, out_dir).select(
            "dataset", "entity", "count"
        )
        assert_same_rows(
            records_df, [("provinceCases", "Arden", 1), ("worldCases", "A", 2)]
        )
    assert ("Cases", "failed") in stored(f"{out_dir}/manifest", "source_name", "status")
    for df in (
        read_tabs(spark, f"{out_dir}/staged/tabs"),
        stage_workbooks(spark, valid_dir),
        split_sheets(spark, valid_dir),
    ):
        assert {row.sheet for row in df.collect()} == {"Cases", tab_name}


def test_strict_publishing_overwrites_valid_workbooks_and_skips_invalid_ones(
    spark, tables, out_dir
):
    def make_workbook(workbook_id, *cases):
        return [
            *tab(workbook_id, "Cases", ["age", "province", "date_report"], *cases),
            *tab(workbook_id, "Mortality", ["age", "province", "date_death_report"]),
            *tab(
                workbook_id,
                "Recovered",
                ["province", "date_recovered", "cumulative_recovered"],
            ),
        ]

    valid_cases = [["61", "B", "2-1-2024"], ["NA", "A", "1-1-2024"]]
    strict_publish_workbooks(
        spark,
        tables(
            sheet_rows=make_workbook(1, *valid_cases) + make_workbook(2, *valid_cases)
        ),
        out_dir,
    )
    sheet_rows = (
        make_workbook(1, ["old", "", "1-1-2024"], ["old", "A", "soon"])
        + make_workbook(2)
        + tab(3, "Codebook")
    )
    expected = [
        (1, "stopped", 2, "Cases", 4, "bad_age", 0),
        (2, "published", 0, None, None, None, 0),
        (3, "stopped", 3, "Cases", None, "bad_tab", 0),
    ]
    assert_same_rows(
        strict_publish_workbooks(spark, tables(sheet_rows=sheet_rows), out_dir),
        expected,
    )
    preserved = published(out_dir, "workbooks/workbook_id=1/dataset=provinceCases")
    assert [(record["province"], record["count_per_MM"]) for record in preserved] == [
        ("A", None),
        ("B", None),
    ]
    assert not read_output_text(
        f"{out_dir}/workbooks/workbook_id=2/dataset=provinceCases"
    ).strip()


def test_html_table_with_oversized_colspan_is_reported_as_failed(
    spark, tables, out_dir
):
    oversized_page = {
        **page(2, "country", []),
        "html": "<table id=main><tr><td colspan=99999999999999>a</table>",
    }
    df = html_table_extract(
        spark,
        tables(population_pages=[page(1, "country", [["a"]]), oversized_page]),
        out_dir,
    )
    assert_same_rows(df, [(1, 0, ["a"])])
    assert stored(f"{out_dir}/failed/pages", "page_id") == [(2,)]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir, out_dir):
    validate_line_lists(spark, awkward_dir, out_dir)
    for dataset, table in (("cases", "case_reports"), ("deaths", "death_reports")):
        input_df = read_table(spark, awkward_dir, table)
        outputs = [
            stored(f"{out_dir}/{status}/{dataset}", *input_df.columns)
            for status in ("clean", "quarantine")
        ]
        assert_same_rows(outputs[0] + outputs[1], input_df.collect())


def test_validation_error_names_missing_column(spark, tables):
    data_dir = tables(case_reports=[case(1)])
    path = f"{data_dir}/case_reports.parquet"
    pq.write_table(pq.read_table(path).drop_columns("age"), path)
    with pytest.raises(ValueError, match=r"case_reports lacks the columns \['age'\]"):
        validate_line_lists(spark, data_dir)


def test_cli_publishes_from_csv_and_html_files(spark, tmp_path, out_dir):
    # All values are synthetic test data.
    files = {
        "confirmed.csv": WIDE_HEADER_PREFIX
        + '1/22/20,1/23/20\n,"Korea, South",0,0,1,3\n,Serbia,0,0,0,5\n',
        "deaths.csv": WIDE_HEADER_PREFIX + "1/22/20,1/23/20\n,Kosovo,0,0,2,1\n",
        "Cases.csv": "age,province,date_report\n<50,BC,25-01-2020\n",
        "Recovered.csv": "date_recovered,province,cumulative_recovered,,\n"
        + "".join(
            f"{date}-2-2020,BC,{total},,\n"
            for date, total in [(4, 9), (4, 12), (3, 2), (2, "NA")]
        ),
        "countries.html": page(
            1,
            "country",
            [["Serbia[a]", *"xxx", "2,797,086"], ["South Korea", *"xxx", 4]],
        )["html"],
        "provinces.html": page(
            2, "province", [[1, "British Columbia", "500,000", *"xx"]]
        )["html"],
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    paths = {
        "reports": "{}.csv",
        "tabs": "{}.csv",
        "country-page": "countries.html",
        "province-page": "provinces.html",
    }
    main(
        [
            "publish-files",
            f"--out={out_dir}",
            *(f"--{option}={tmp_path / name}" for option, name in paths.items()),
        ]
    )

    def read_fields(dataset, *fields):
        return [
            tuple(record[name] for name in fields)
            for record in published(out_dir, dataset)
        ]

    assert read_fields("worldCases", "country", "count_per_MM") == [
        ("Serbia", 5.0),
        ("South Korea", 500_000.0),
    ]
    assert read_fields("worldMortality", "country", "count") == [("Kosovo", -1)]
    assert read_fields("provinceCases", "province", "cumsum_per_MM") == [
        ("British Columbia", 2.0)
    ]
    assert read_fields("provinceCasesAge", "province", "age") == [("BC", "40-49")]
    assert read_fields("provinceRecovered", "count", "cumsum") == [(7, 9), (3, 12)]
    assert (
        not Path(out_dir, "worldRecovered").exists()
        and not Path(out_dir, "provinceMortality").exists()
    )
