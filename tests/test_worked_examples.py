"""Small test cases with hand-calculated expected results. All data is synthetic."""

from casetide.plans.delays import delay_adjusted_fatality
from casetide.plans.incremental import case_series_as_of
from casetide.plans.populations import population_discrepancies
from casetide.plans.steps import promote_header
from tests.comparison import assert_same_rows
from tests.table_builder import case, day, death, page, residents, tab, parse_timestamp


def test_fatality_rate_is_adjusted_by_full_delay_distribution(spark, tables):
    """Half of the deaths occur after 10 days and half after 60, so a case reported 50 days ago has weight 0.5."""
    report_dates = ["1-12-2023", "1-12-2023", "11-1-2024", "28-2-2024", "2-3-2024"]
    data_dir = tables(
        case_reports=[
            case(case_id, date=date) for case_id, date in enumerate(report_dates)
        ],
        death_reports=[death(1, 0, date="11-12-2023"), death(2, 1, date="30-1-2024")],
    )
    assert_same_rows(
        delay_adjusted_fatality(spark, data_dir), [("Arden", 4, 2.5, 2, 0.5, 0.8)]
    )


def test_case_series_as_of_excludes_corrections_received_after_cutoff(spark, tables):
    reports = [
        *[case(1)] * 2,
        case(2),
        case(2, date="03-01-2024", received="2024-01-05"),
        case(2, "Other", received="2024-01-05T00:00:01"),
        case(3, received="2024-02-01"),
    ]
    series_df = case_series_as_of(
        spark, tables(case_reports=reports), parse_timestamp("2024-01-05")
    )
    assert_same_rows(
        series_df,
        [("Arden", day("2024-01-01"), 0, 1, 1), ("Arden", day("2024-01-03"), 2, 1, 2)],
    )


def test_population_discrepancies_compares_census_with_population_pages(spark, tables):
    page_populations = [("Arden", "1,100"), ("Twice", "50"), ("Twice", "70")]
    data_dir = tables(
        population_pages=[
            page(
                1,
                "province",
                [
                    [1, name, population, "", ""]
                    for name, population in page_populations
                ],
            )
        ],
        province_census=[
            residents("Arden", 600),
            residents("Arden", 400, "<20"),
            residents("Unlisted", 9),
        ],
    )
    expected = [
        ("Arden", 1000, 1, 1100, 1.1),
        ("Twice", None, 2, 70, None),
        ("Unlisted", 9, 0, None, None),
    ]
    assert_same_rows(population_discrepancies(spark, data_dir), expected)


def test_promote_header_filters_to_testing_tabs_and_uses_per_tab_headers(spark, tables):
    sheet_rows = [
        *tab(
            1,
            "Testing",
            ["date_testing", "province", "cumulative_testing"],
            ["1-2-2024", "A", "9*"],
            ["NA", "B"],
        ),
        *tab(2, "Testing", ["cumulative_testing", "", "province"], ["5", "x", "C"]),
        *tab(2, "Codebook", ["province"], ["not data"]),
    ]
    expected = [
        (1, 4, "A", "1-2-2024", "9*"),
        (1, 5, "B", None, None),
        (2, 4, "C", None, "5"),
    ]
    assert_same_rows(promote_header(spark, tables(sheet_rows=sheet_rows)), expected)
