import csv
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from casetide import functions as fn
from tests.table_builder import day


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``expected`` to its value."""

    def assert_mapping(column_fn, expected, input_type="string"):
        input_df = spark.createDataFrame(
            [(text,) for text in expected], "text STRING"
        ).coalesce(1)
        results = input_df.select(column_fn(F.col("text").cast(input_type))).collect()
        assert dict(zip(expected, (row[0] for row in results))) == expected

    return assert_mapping


def test_age_bands(check):
    inputs_by_band = {
        "N/A": [None, "Not Reported", "", "unknown", "120", "<130", "9" * 30],
        "<20": ["<1", "2", "10-19", "<18", "<20", "<25"],
        "20-29": ["20", "20-29", "<30", "0" * 30 + "21"],
        "40-49": ["45-65", "<50", "<55"],
        "50-59": [" <50"],
        "70-79": [">70", "aged 79 years"],
        "90-99": ["90+"],
        "100-109": ["100-109"],
        "110-119": ["119", "110-119", "<120"],
    }
    check(
        fn.age_band,
        {text: band for band, texts in inputs_by_band.items() for text in texts},
    )


def test_strict_age_band_rejects_invalid_ages_and_allows_missing_values(check):
    check(
        lambda age: fn.age_band(age, strict=True),
        {None: "N/A", "Not Reported": "N/A", "61": "60-69"},
    )
    with pytest.raises(SparkRuntimeException, match="unreadable age: adult"):
        check(lambda age: fn.age_band(age, strict=True), {"adult": None})


def test_parse_dmy(check):
    valid = {
        "31-03-2020": day("2020-03-31"),
        "9-1-2024": day("2024-01-09"),
        "29-2-2024": day("2024-02-29"),
    }
    invalid = [
        None,
        "",
        "29-2-2023",
        "0-1-2024",
        "1-13-2024",
        "1-1-24",
        "2024-01-01",
        "1-1-2024 ",
        "1-1-2024\n",
    ]
    check(fn.parse_dmy, valid | dict.fromkeys(invalid))


def test_parse_mdy_resolves_two_digit_years(check):
    valid = {
        "1/22/20": day("2020-01-22"),
        "12/31/68": day("2068-12-31"),
        "01/01/69": day("1969-01-01"),
        "2/29/00": day("2000-02-29"),
        "2/29/96": day("1996-02-29"),
    }
    check(
        fn.parse_mdy,
        valid | dict.fromkeys([None, "Lat", "2/30/24", "22/1/20", "1/22/2020"]),
    )


def test_strict_date_parsing_rejects_invalid_dates_and_allows_nulls(check):
    check(
        lambda text: fn.parse_dmy(text, strict=True),
        {None: None, "1-1-2024": day("2024-01-01")},
    )
    with pytest.raises(SparkRuntimeException, match="invalid date: 2/30/24"):
        check(lambda text: fn.parse_mdy(text, strict=True), {"2/30/24": None})


def test_date_encodings(check):
    check(fn.format_iso, {"2020-04-04": "2020-04-04", None: None}, "date")
    check(fn.format_long, {"2020-04-04": "April 04, 2020"}, "date")
    check(
        fn.epoch_ms,
        {"2020-03-19": 1_584_576_000_000, "1969-12-31": -86_400_000},
        "date",
    )


def test_timestamp_ntz_preserves_wall_clock_time(check):
    expected_week_starts = {
        "2024-03-10 23:59:59": day("2024-03-04"),
        "2024-03-11 00:00:00": day("2024-03-11"),
    }
    check(fn.week_start, expected_week_starts, "timestamp_ntz")
    expected_micros = {"2024-03-10 02:30:00.000001": 1_710_037_800_000_001}
    check(
        lambda timestamp: F.unix_micros(fn.as_instant(timestamp)),
        expected_micros,
        "timestamp_ntz",
    )


def test_number_parsing(check):
    invalid = [None, "", "NA", "1,234", "938*", "-1", " 1", "1\n", "1.0", "1" * 16]
    check(fn.plain_number, {"007": 7, "9" * 15: 10**15 - 1} | dict.fromkeys(invalid))
    check(fn.grouped_number, {"5,347,798,342": 5_347_798_342, ",": None, "12[a]": None})
    check(fn.starred_number, {"938*": 938, "1,000*": 1000, "5**": None, "*5": None})
    check(fn.is_starred, {"938*": True, "938": False, None: False})


def test_per_million_is_null_for_zero_or_null_population(check):
    check(
        lambda population: fn.per_million(F.lit(3), population),
        {"7": 3 / 7 * 1e6, "0": None, None: None},
        "long",
    )


def test_strip_footnotes_matches_greedily(check):
    check(
        fn.strip_footnotes,
        {
            "A[a] B[b]": "A",
            "\xa0Isle\xa0[b][12]": "Isle",
            "A[]": "A[]",
            "A[1] B": "A B",
        },
    )


def test_cell_at_handles_negative_and_out_of_range_indices(spark):
    cells = F.lit(["a", "b", "c"])
    row = (
        spark.range(1)
        .select(*(fn.cell_at(cells, position) for position in (0, 2, 3, -1, -3, -4)))
        .first()
    )
    assert list(row) == ["a", "c", None, "c", "a", None]


def test_csv_splitting_matches_stdlib_on_malformed_input(check):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(['"', '"', ",", "a", " ", "\\", "\n", "\r\n"], k=n % 14))
        for n in range(3000)
    ]
    texts.append('"' + 'a""' * 100_000 + '",' + "b," * 100_000)
    expected = {
        text: list(csv.reader(io.StringIO(text, newline=""))) for text in texts[:-1]
    }
    expected[texts[-1]] = [['a"' * 100_000, *["b"] * 100_000, ""]]
    check(lambda text: F.transform(fn.split_records(text), fn.split_fields), expected)


def test_csv_format_and_split_round_trip(spark):
    records = [[], [""], ["", ""], ['"'], ["a,b", " c ", "d\r\ne", "f\r", 'g"h', "\\"]]
    records_df = spark.createDataFrame(
        [(fields,) for fields in records], "fields ARRAY<STRING>"
    )
    line = F.concat(fn.format_record("fields"), F.lit("\n"))
    assert [
        row[0]
        for row in records_df.select(
            fn.split_fields(fn.split_records(line)[0])
        ).collect()
    ] == records
