import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetide.operators import ordered
from casetide.operators.columns import rename_by_pattern, select_by_position
from casetide.operators.curves import build_curves
from casetide.operators.names import apply_aliases, summarise_unmatched
from casetide.operators.neighbours import build_leaf_blocks, nearest_neighbours
from casetide.operators.population import (
    add_supplements,
    subtract_territories,
    with_rates,
)
from casetide.operators.records import (
    age_series,
    province_series,
    filter_invalid_rows,
    filter_valid_rows,
)
from casetide.operators.series import keep_changed, keep_increased, series_from_totals
from casetide.operators.wide import daily_totals, find_date_columns
from casetide.period import Period
from casetide.plans.steps import sort_series
from casetide.presets import PROVINCE_ALIASES
from casetide.sources.deliveries import plan_deliveries
from casetide.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.table_builder import day

# Cumulative totals by day of March: an initial value, a correction, an increase, no change, a null and a date gap.
TOTALS = {1: 5, 2: 4, 3: 7, 4: 7, 5: None, 6: 9, 9: 15}


def march_date(day_of_month):
    return day(f"2020-03-{day_of_month:02d}")


def select_daily_changes(series):
    return series.select(F.day("date"), "count", "cumsum", "num_days")


@pytest.mark.parametrize(
    "keep, expected",
    [
        (keep_changed, [(2, -1, 4, 0), (3, 3, 7, 1), (9, 6, 15, 7)]),
        (keep_increased, [(3, 3, 7, 0), (9, 6, 15, 6)]),
    ],
)
def test_changes_skip_initial_and_null_totals_and_count_days_from_first_output_row(
    spark, keep, expected
):
    totals_df = spark.createDataFrame(
        [("A", march_date(n), total) for n, total in TOTALS.items()],
        ["key", "date", "cumsum"],
    )
    assert_same_rows(
        select_daily_changes(series_from_totals(totals_df, ["key"], keep)), expected
    )


def test_wide_report_treats_null_cells_as_zero(spark):
    schema = ", ".join(["key STRING", *(f"`3/{n}/20` INT" for n in reversed(TOTALS))])
    wide_df = spark.createDataFrame([("A", *reversed(TOTALS.values()))], schema)
    assert_same_rows(
        select_daily_changes(
            series_from_totals(daily_totals(wide_df, ["key"]), ["key"])
        ),
        [(2, -1, 4, 0), (3, 3, 7, 1), (5, -7, 0, 3), (6, 9, 9, 4), (9, 6, 15, 7)],
    )


def test_find_date_columns_returns_valid_dates_in_order(spark):
    names = ["Lat", "d_1_2_24", "1/2/24", "2/30/24", "12/31/23", "1/1/70"]
    date_columns = find_date_columns(
        spark.range(1).select(*(F.lit(0).alias(name) for name in names))
    )
    assert [(str(date), name) for date, name in date_columns.items()] == [
        ("1970-01-01", "1/1/70"),
        ("2023-12-31", "12/31/23"),
        ("2024-01-02", "d_1_2_24"),
    ]


def test_age_series_computes_cumsum_per_band_and_num_days_per_province(spark):
    rows = [
        ("BC", "61", "1-3-2020"),
        ("BC", "85", "4-3-2020"),
        ("BC", "60-69", "04-03-2020"),
    ]
    series = age_series(
        spark.createDataFrame(rows, ["province", "age", "date_death_report"])
    )
    assert_same_rows(
        series.select("province", "age", "cumsum", "num_days"),
        [("BC", "60-69", 1, 0), ("BC", "80-89", 1, 3), ("BC", "60-69", 2, 3)],
    )


def test_source_format_is_inferred_from_columns(spark):
    rows = [(1, "BC", "1-3-2020", "4"), (2, "British Columbia", "3-3-2020", "9")]
    totals_df = spark.createDataFrame(
        rows, ["row_id", "province", "date_recovered", "cumulative_recovered"]
    )
    assert_same_rows(
        select_daily_changes(province_series(totals_df, PROVINCE_ALIASES)),
        [(3, 5, 9, 0)],
    )
    line_list_df = totals_df.drop("cumulative_recovered")
    assert_same_rows(
        select_daily_changes(province_series(line_list_df, PROVINCE_ALIASES)),
        [(1, 1, 1, 0), (3, 1, 2, 2)],
    )


def test_union_of_valid_and_invalid_rows_equals_input(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "case_reports")
    union_df = (
        filter_valid_rows(df)
        .select("case_id")
        .union(filter_invalid_rows(df).select("case_id"))
    )
    assert_same_rows(union_df, df.select("case_id").collect())


def test_age_series_sums_to_province_series_regardless_of_row_order(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "case_reports")
    summed_df = (
        age_series(df.repartition(5))
        .groupBy("province", "date", "num_days")
        .sum("count")
    )
    assert_same_rows(
        summed_df,
        province_series(df).select("province", "date", "num_days", "count").collect(),
    )


def test_series_sort_by_code_point(spark, awkward_dir):
    keys = [row[:3] for row in sort_series(spark, awkward_dir).collect()]
    assert keys == sorted(keys)


def test_select_by_position_and_rename_by_pattern(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a.b", "date_report", "date_recovered"])
    assert select_by_position(df, {"last": -1, "first": 0}).first().asDict() == {
        "last": 3,
        "first": 1,
    }
    assert rename_by_pattern(df, "_report", "").columns == [
        "a.b",
        "date",
        "date_recovered",
    ]
    with pytest.raises(ValueError, match="ambiguous"):
        rename_by_pattern(df, "date_report|date_recovered", "date")


@pytest.mark.parametrize("as_table", [False, True])
def test_aliases_replace_exact_matches_without_chaining(spark, as_table):
    aliases = {"a": "b", "b": "c"}
    if as_table:
        aliases = spark.createDataFrame(aliases.items(), ["raw_name", "canonical_name"])
    df = spark.createDataFrame([("a",), ("b",), ("A",), ("ab",), (None,)], ["name"])
    assert_same_rows(
        apply_aliases(df, "name", aliases), [("b",), ("c",), ("A",), ("ab",), (None,)]
    )


def test_unmatched_summary_is_sorted_and_empty_when_all_names_match(spark):
    names_df = spark.createDataFrame([("b",), ("B",), ("a",)], ["name"])
    assert_same_rows(
        summarise_unmatched(names_df, "name"), [(3, "B, a, b not matched.")]
    )
    assert summarise_unmatched(names_df.limit(0), "name").isEmpty()


def test_with_rates_returns_one_row_per_match_and_keeps_unmatched_rows(spark):
    series = spark.createDataFrame(
        [("twice", 1), ("nobody", 1), ("absent", 1)], ["name", "count"]
    )
    population_df = spark.createDataFrame(
        [("twice", 10), ("twice", 20), ("nobody", 0)], ["name", "population"]
    )
    assert_same_rows(
        with_rates(series, population_df, "name", ["count"]),
        [
            ("twice", 1, 1e5),
            ("twice", 1, 5e4),
            ("nobody", 1, None),
            ("absent", 1, None),
        ],
    )


def test_territory_populations_are_subtracted_from_parent_countries(spark):
    population_df = spark.createDataFrame(
        [("Big", 100), ("Vague", None)], ["country", "population"]
    )
    supplements_df = spark.createDataFrame(
        [
            ("North", 10, "Big"),
            ("South", 5, "Big"),
            ("Isle", 1, "Vague"),
            ("Far", 2, "Nowhere"),
            ("Ship", 3, None),
        ],
        ["country", "population", "carved_from"],
    )
    assert_same_rows(
        subtract_territories(
            add_supplements(population_df, supplements_df), supplements_df, "country"
        ),
        [
            ("Big", 85),
            ("Vague", None),
            ("North", 10),
            ("South", 5),
            ("Isle", 1),
            ("Far", 2),
            ("Ship", 3),
        ],
    )


def test_curves_zero_fill_empty_steps_and_ignore_dates_outside_period(spark):
    rows = [("A", march_date(n), n) for n in (1, 2, 3, 8, 20)] + [
        ("B", march_date(30), 1)
    ]
    result = build_curves(
        spark.createDataFrame(rows, ["province", "date", "count"]),
        Period(march_date(2), march_date(8)),
        step_days=2,
    )
    assert_same_rows(result, [("A", [5, 0, 0, 8], 13)])


def test_deliveries_are_chronological_and_balanced(spark, small_dir, out_dir):
    df = read_table(spark, small_dir, "case_reports")
    delivery_stats = [
        df.filter(condition)
        .agg(F.count("*"), F.min("received_at"), F.max("received_at"))
        .first()
        for condition in plan_deliveries([df], out_dir, 3).conditions()
    ]
    sizes = [size for size, _, _ in delivery_stats]
    assert sum(sizes) == df.count() and max(sizes) < 1.2 * min(sizes)
    assert all(
        earlier[2] < later[1]
        for earlier, later in zip(delivery_stats, delivery_stats[1:])
    )


def test_hot_keys_are_split_into_balanced_slices_without_changing_results(
    spark, settings
):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "warm", f"cold {n % 40}", None]),
            n,
            rng.choice([None, *range(9)]),
        )
        for n in rng.sample(range(10**9), 3000)
    ]
    rows = spark.createDataFrame(rows, "key STRING, at LONG, value LONG")
    value = F.col("value")

    def transform(df, window):
        df = window.with_previous(df, "previous", value).filter(
            ~value.eqNullSafe(F.col("previous"))
        )
        df = window.with_next(window.with_position(df, "position"), "next", value)
        df = window.with_running(df, "sum", ordered.SUM, value)
        df = window.with_earlier(df, "lowest", ordered.MIN, value - F.col("at"))
        return df.withColumn("slice", F.col("_slice") if window.sliced else F.lit(None))

    unsliced = ordered.apply_ordered(rows, ["key"], ["at"], transform).collect()
    with settings({ordered.HOT_GROUP_ROWS_KEY: "10"}):
        sliced = ordered.apply_ordered(rows, ["key"], ["at"], transform).collect()
    assert_same_rows([row[:-1] for row in sliced], [row[:-1] for row in unsliced])
    assert {row.slice for row in unsliced} == {None}
    assert {row.key for row in sliced if row.slice is not None} == {"hot", "warm"}
    assert (
        max(Counter(row.slice for row in sliced if row.slice is not None).values())
        < len(sliced) / 100
    )


@pytest.mark.parametrize("size", [0, 1, 3, 400])
def test_nearest_neighbours_approximate_brute_force_with_duplicate_points(spark, size):
    vectors = np.random.default_rng(0).random((size, 4))
    vectors[: size // 3] = 0.5
    rows = [(str(n), vector.tolist()) for n, vector in enumerate(vectors)]
    points_df = spark.createDataFrame(rows, "id STRING, vector ARRAY<DOUBLE>")
    expected = [
        (str(n), rank, distance)
        for n, vector in enumerate(vectors)
        for rank, distance in enumerate(
            sorted(np.linalg.norm(vectors - vector, axis=1).tolist())[1:4], 1
        )
    ]
    actual = (
        nearest_neighbours(points_df, 3, leaf_size=16)
        .filter("id <> neighbour")
        .collect()
    )
    assert_same_rows(
        [(row.id, row.place) for row in actual], [row[:2] for row in expected]
    )
    true_distances = [
        np.linalg.norm(vectors[int(row.id)] - vectors[int(row.neighbour)])
        for row in actual
    ]
    assert [row.distance for row in actual] == pytest.approx(true_distances)
    expected_distances = {
        (point_id, rank): distance for point_id, rank, distance in expected
    }
    assert sum(
        row.distance > expected_distances[row.id, row.place] + 1e-9 for row in actual
    ) <= 0.01 * len(actual)


def test_nearest_neighbour_candidate_pairs_scale_linearly_with_high_recall(spark):
    rng = np.random.default_rng(0)
    weeks = np.arange(20)
    peak = rng.uniform(3, 17, (15_000, 1))
    width = rng.uniform(2, 6, (15_000, 1))
    counts = rng.poisson(0.3 + 12 * np.exp(-(((weeks - peak) / width) ** 2)))
    vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    rows = [(str(n), vector) for n, vector in enumerate(vectors.tolist())]
    small_df, large_df = (
        spark.createDataFrame(rows[:size], "id STRING, vector ARRAY<DOUBLE>")
        for size in (1_500, 15_000)
    )
    pair_counts = [
        build_leaf_blocks(df).select(F.sum(F.size("points") ** 2)).first()[0]
        for df in (small_df, large_df)
    ]
    assert pair_counts[1] < 12 * pair_counts[0]

    actual = nearest_neighbours(large_df, 5).filter("id LIKE '%00'").collect()
    kth_distances = {
        row.id: np.sort(np.linalg.norm(vectors - vectors[int(row.id)], axis=1))[5]
        for row in actual
    }
    assert (
        len(actual) == 5 * 149
        and np.mean([row.distance <= kth_distances[row.id] + 1e-9 for row in actual])
        > 0.95
    )
