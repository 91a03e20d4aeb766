"""Test the modelling jobs against brute-force references, known parameters and held-out data."""

import datetime as dt
import math
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps
from pyspark.sql import functions as F

from casetide.models import forecasts, linkage
from casetide.models.compartments import (
    compartment_model_fit,
    simulate_daily_flows,
    fit_rates,
)
from casetide.models.curve_fits import (
    back_project_infections,
    fit_logistic,
    logistic_curve_fit,
    trend_change_points,
)
from casetide.models.fatality import fatality_risk_model
from casetide.models.forecasts import forecast_next_week, nowcast_late_reports
from casetide.models.linkage import match_unlinked_deaths
from casetide.models.shapes import curve_shape_clusters, similar_province_curves
from casetide.plans.inputs_sql import WITH_INPUTS
from casetide.presets import OUTBREAK_PERIOD
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.table_builder import case, death, read_rows, residents, format_report_date


@cache
def daily_curves(data_dir):
    sql = f"{WITH_INPUTS} SELECT province, list(count ORDER BY date) FROM dense_cases GROUP BY ALL"
    return {
        province: np.array(counts)
        for province, counts in connect(data_dir).sql(sql).fetchall()
    }


def load_weekly_curves(data_dir):
    daily = daily_curves(data_dir)
    return {
        province: curve.reshape(-1, 7).sum(axis=1)
        for province, curve in daily.items()
        if curve.sum() >= 50
    }


def test_back_projection_matches_reference_implementation(spark, awkward_dir):
    weights = dict(enumerate(np.array([1, 2, 3, 4, 3, 2, 1]) / 16, 1))
    actual = defaultdict(dict)
    for row in back_project_infections(spark, awkward_dir).collect():
        actual[row.province][(row.date - OUTBREAK_PERIOD.start).days] = row.infections
    assert actual.keys() == daily_curves(awkward_dir).keys()

    for province, reports in daily_curves(awkward_dir).items():
        infections = dict.fromkeys(range(-7, 139), 1.0)
        for _ in range(10):
            means = [
                sum(w * infections[t - k] for k, w in weights.items())
                for t in range(140)
            ]
            ratios = [y / mean if mean else 0 for y, mean in zip(reports, means)]
            for s in infections:
                observed_weights = {
                    k: w for k, w in weights.items() if 0 <= s + k < 140
                }
                infections[s] *= sum(
                    w * ratios[s + k] for k, w in observed_weights.items()
                ) / sum(observed_weights.values())
        assert actual[province] == pytest.approx(infections, abs=1e-8)


def test_change_points_minimise_segmentation_cost(spark, awkward_dir):
    rows = trend_change_points(spark, awkward_dir).collect()
    assert {row.province for row in rows} == daily_curves(awkward_dir).keys()
    for row in rows:
        values = np.sqrt(daily_curves(awkward_dir)[row.province]).tolist()

        def phase_cost(start, end):
            phase = values[start:end]
            return math.sumprod(phase, phase) - sum(phase) ** 2 / len(phase) + 5

        min_cost_from = {140: 0}
        for start in range(133, -1, -1):
            ends = [end for end in min_cost_from if end >= start + 7]
            min_cost_from[start] = min(
                phase_cost(start, end) + min_cost_from[end] for end in ends
            )

        boundaries = [
            (date - OUTBREAK_PERIOD.start).days for date in row.phase_starts
        ] + [140]
        assert boundaries[0] == 0 and min(np.diff(boundaries)) >= 7
        assert row.cost == pytest.approx(min_cost_from[0], rel=1e-9)
        assert row.cost == pytest.approx(
            sum(map(phase_cost, boundaries, boundaries[1:])), rel=1e-9
        )


def test_logistic_fit_is_as_accurate_as_grid_search(spark, medium_dir):
    rows = logistic_curve_fit(spark, medium_dir).collect()
    assert {row.province for row in rows} == load_weekly_curves(medium_dir).keys()
    days = np.arange(140)
    totals = np.array(
        [daily_curves(medium_dir)[row.province].cumsum() for row in rows], dtype=float
    )

    min_sse = np.full(len(rows), np.inf)
    for rate in np.geomspace(0.01, 1, 150):
        shapes = 1 / (1 + np.exp(-rate * (days - np.arange(0, 280.1, 0.25)[:, None])))
        dot = totals @ shapes.T
        sq_norm = (shapes**2).sum(axis=1)
        capacity = np.clip(dot / sq_norm, 0.5 * totals[:, -1:], 10 * totals[:, -1:])
        min_sse = np.minimum(
            min_sse,
            (totals**2).sum(axis=1)
            + (capacity**2 * sq_norm - 2 * capacity * dot).min(axis=1),
        )

    for row, curve, grid_sse in zip(rows, totals, min_sse):
        assert (
            row.cases == curve[-1] and 0.5 * row.cases <= row.capacity <= 10 * row.cases
        )
        assert 0.01 <= row.rate <= 1 and 0 <= row.midpoint <= 280
        fitted = row.capacity / (1 + np.exp(-row.rate * (days - row.midpoint)))
        assert row.rmse == pytest.approx(np.sqrt(np.mean((fitted - curve) ** 2)))
        assert row.rmse <= 1.01 * math.sqrt(grid_sse / 140)


def test_logistic_fit_recovers_known_parameters():
    totals = 5000 / (1 + np.exp(-0.13 * (np.arange(140) - 101.5)))
    fit = fit_logistic(np.diff(totals, prepend=0)[None])
    assert [fit[name][0] for name in ("capacity", "rate", "midpoint")] == pytest.approx(
        [5000, 0.13, 101.5], rel=0.005
    )


def test_similar_curves_match_exact_nearest_neighbours(spark, medium_dir):
    unit_vectors = {
        name: curve / np.linalg.norm(curve)
        for name, curve in load_weekly_curves(medium_dir).items()
    }
    neighbours = defaultdict(list)
    for row in similar_province_curves(spark, medium_dir).orderBy("place").collect():
        assert row.similarity == pytest.approx(
            unit_vectors[row.province] @ unit_vectors[row.neighbour], abs=1e-12
        )
        neighbours[row.province].append(row)
    assert neighbours.keys() == unit_vectors.keys()
    for province, rows in neighbours.items():
        similarities = [
            unit_vectors[province] @ other
            for name, other in unit_vectors.items()
            if name != province
        ]
        assert [row.place for row in rows] == [1, 2, 3, 4, 5]
        assert [row.similarity for row in rows] == pytest.approx(
            sorted(similarities, reverse=True)[:5], abs=1e-9
        )


def test_shape_clusters_are_compact_and_converged(spark, medium_dir):
    rows = curve_shape_clusters(spark, medium_dir).collect()
    weekly = load_weekly_curves(medium_dir)
    assert {row.province: row.cases for row in rows} == {
        name: curve.sum() for name, curve in weekly.items()
    }
    shapes = np.array([weekly[row.province] / row.cases for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}

    distances = np.linalg.norm(
        shapes[:, None] - [shapes[labels == n].mean(axis=0) for n in range(4)], axis=2
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert (assigned_distances**2).sum() <= 0.45 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_shape_clusters_with_fewer_shapes_than_clusters(spark, tables):
    peaks = {"Early": 5, "Also early": 5, "Late": 100}
    data_dir = tables(
        case_reports=[
            case(1, name, format_report_date(peak)) for name, peak in peaks.items()
        ]
        * 50
    )
    by_province = {
        row.province: row for row in curve_shape_clusters(spark, data_dir).collect()
    }
    assert (
        by_province["Early"].cluster
        == by_province["Also early"].cluster
        != by_province["Late"].cluster
    )
    assert {row.distance for row in by_province.values()} == {0}


def test_forecast_beats_last_week_baseline_without_data_leakage(
    spark, tables, medium_dir
):
    week = (
        forecast_next_week(spark, medium_dir)
        .toPandas()
        .set_index(["province", "date"])
        .sort_index()
    )
    expected = [
        (
            province,
            OUTBREAK_PERIOD.start + dt.timedelta(days=day),
            curve[day - 7],
            curve[day],
        )
        for province, curve in sorted(daily_curves(medium_dir).items())
        for day in range(112, 119)
        if curve[:112].any()
    ]
    assert (
        list(week[["baseline", "actual"]].reset_index().itertuples(index=False))
        == expected
    )
    assert np.isfinite(week.forecast).all() and (week.forecast >= 0).all()
    assert (week.forecast - week.actual).abs().sum() <= 0.7 * (
        week.baseline - week.actual
    ).abs().sum()

    future_cases = [
        case(n, expected[0][0], format_report_date(112 + n % 7)) for n in range(500)
    ]
    rerun = forecast_next_week(
        spark, tables(on_top_of=medium_dir, case_reports=future_cases)
    ).toPandas()
    assert (
        rerun.set_index(["province", "date"])
        .sort_index()
        .forecast.equals(week.forecast)
    )


def test_forecast_training_partitions_scale_with_province_count(
    spark, tables, monkeypatch
):
    original_train = forecasts._train
    partition_sizes = []

    def train_spy(examples):
        partition_sizes.extend(
            row["count"]
            for row in examples.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_train(examples)

    monkeypatch.setattr(forecasts, "_train", train_spy)
    monkeypatch.setattr(forecasts, "EXAMPLES_PER_TASK", 1_000, raising=False)
    forecast_next_week(
        spark,
        tables(
            case_reports=[
                case(n, f"P{n}", format_report_date(n % 112)) for n in range(300)
            ]
        ),
    )
    assert sum(partition_sizes) == 300 * 15 * 7 and max(partition_sizes) <= 2_500


def test_nowcast_beats_known_counts_and_ignores_reports_after_cutoff(
    spark, tables, medium_dir
):
    result = nowcast_late_reports(spark, medium_dir)
    counts_sql = f"""{WITH_INPUTS}
        SELECT province, date, count(*) FILTER (received_at < '2024-03-01') AS known, count(case_id) AS eventual
        FROM (
            SELECT DISTINCT province, DATE '2024-02-23' + unnest(range(7))::INT AS date
            FROM case_rows WHERE received_at < '2024-03-01'
        ) LEFT JOIN case_rows USING (province, date) GROUP BY ALL"""
    assert_matches_sql(result.drop("nowcast"), connect(medium_dir), counts_sql)
    daily = result.orderBy("province", "date").toPandas()
    assert np.isfinite(daily.nowcast).all() and (daily.nowcast >= daily.known).all()
    assert ((daily.nowcast - daily.eventual) ** 2).sum() <= 0.3 * (
        (daily.known - daily.eventual) ** 2
    ).sum()

    late_reports = [
        case(n, daily.province[0], format_report_date(60 + n % 50), "2024-03-01")
        for n in range(500)
    ]
    rerun = nowcast_late_reports(
        spark, tables(on_top_of=medium_dir, case_reports=late_reports)
    )
    assert rerun.orderBy("province", "date").toPandas().nowcast.equals(daily.nowcast)


def test_fatality_risk_auc_and_calibration_on_held_out_cases(spark, tables, medium_dir):
    result = fatality_risk_model(spark, medium_dir)
    outcomes_sql = """SELECT DISTINCT case_id, case_id % 5 = 0 AS held_out, death_id IS NOT NULL AS died
        FROM case_reports LEFT JOIN death_reports USING (case_id)"""
    assert_matches_sql(result.drop("risk"), connect(medium_dir), outcomes_sql)
    cases = result.toArrow().to_pandas().set_index("case_id").sort_index()
    assert cases.risk.between(0, 1).all()
    held_out = cases[cases.held_out]
    num_died = held_out.died.sum()
    num_survived = (~held_out.died).sum()
    auc = (
        held_out.risk.rank()[held_out.died].sum() - num_died * (num_died + 1) / 2
    ) / (num_died * num_survived)
    assert auc >= 0.75
    assert held_out.risk.sum() == pytest.approx(num_died, rel=0.2)

    held_out_deaths = [
        death(n, case_id) for n, case_id in enumerate(held_out.index[:2000])
    ]
    rerun = fatality_risk_model(
        spark, tables(on_top_of=medium_dir, death_reports=held_out_deaths)
    )
    np.testing.assert_allclose(
        rerun.toArrow().sort_by("case_id")["risk"], cases.risk, rtol=1e-12
    )


def test_linkage_recovers_masked_links_with_calibrated_probabilities(
    spark, tables, medium_dir
):
    deaths = read_rows(medium_dir, "death_reports")
    masked_links = {
        row["death_id"]: row["case_id"] for row in deaths[::3] if row["case_id"]
    }
    data_dir = tables(
        death_reports=[
            {**row, "case_id": None} if row["death_id"] in masked_links else row
            for row in deaths
        ],
        case_reports=read_rows(medium_dir, "case_reports"),
        name_aliases=read_rows(medium_dir, "name_aliases"),
    )
    rows = match_unlinked_deaths(spark, data_dir).collect()
    known_links = {
        row["death_id"]: row["case_id"]
        for row in read_rows(data_dir, "death_reports")
        if row["case_id"]
    }
    assert sorted(row.death_id for row in rows) == sorted(
        {row["death_id"] for row in deaths} - set(known_links)
    )
    matches_per_case = Counter(row.case_id for row in rows if row.case_id)
    assert max(matches_per_case.values()) == 1 and not matches_per_case.keys() & set(
        known_links.values()
    )

    masked_rows = [row for row in rows if row.death_id in masked_links]
    recall = np.mean([row.case_id == masked_links[row.death_id] for row in masked_rows])
    assert recall >= 0.45
    assert np.mean([row.probability or 0 for row in masked_rows]) == pytest.approx(
        recall, abs=0.08
    )


def test_linkage_matches_identical_deaths_to_distinct_cases(spark, tables):
    profile = {"age": "80-89", "sex": "Male", "health_region": "Hill"}
    data_dir = tables(
        case_reports=[
            case(1, **profile),
            case(2, **profile),
            case(3, age="85"),
            case(4, date="09-01-2024", **profile),
        ],
        death_reports=[
            *(death(n, **profile) for n in range(1, 5)),
            death(5, province=None),
        ],
    )
    matches = {
        row.death_id: row.case_id
        for row in match_unlinked_deaths(spark, data_dir).collect()
    }
    assert matches == {1: 1, 2: 2, 3: 3, 4: None, 5: None}


def test_grouped_linkage_equals_greedy_matching_of_all_pairs(spark, tables):
    cases = {n: (10 + n % 30, ["Hill", "Vale", None][n % 7 % 3]) for n in range(200)}
    deaths = {
        n: (49, "Hill") if n < 100 else (25 + n % 9, [None, "Vale"][n % 2])
        for n in range(150)
    }
    data_dir = tables(
        case_reports=[
            case(n, date=format_report_date(day), health_region=region)
            for n, (day, region) in cases.items()
        ],
        death_reports=[
            death(n, date=format_report_date(day), health_region=region)
            for n, (day, region) in deaths.items()
        ],
    )
    region_counts = Counter(region for _, region in cases.values())

    def match_weight(death_id, case_id):
        (death_day, region), (case_day, case_region) = deaths[death_id], cases[case_id]
        evidence = (
            1
            if None in (region, case_region)
            else (
                0.9 * 201 / (region_counts[region] + 1)
                if region == case_region
                else 1 - 0.9
            )
        )
        return evidence / (1 + death_day - case_day) if death_day >= case_day else 0

    def sort_key(pair):
        """Sort by descending weight, breaking ties by the death's date and region, then the case's, then their IDs."""
        profiles = [
            (day, region is None, region)
            for day, region in (deaths[pair[0]], cases[pair[1]])
        ]
        return -match_weight(*pair), profiles, pair

    expected = {}
    for death_id, case_id in sorted(product(deaths, cases), key=sort_key):
        if (
            match_weight(death_id, case_id)
            and death_id not in expected
            and case_id not in expected.values()
        ):
            expected[death_id] = case_id
    assert (
        dict(
            match_unlinked_deaths(spark, data_dir)
            .select("death_id", "case_id")
            .collect()
        )
        == expected
    )


def test_linkage_splits_large_province_into_blocks_without_changing_links(
    spark, tables, monkeypatch
):
    regions = ["Hill", "Vale", None]
    data_dir = tables(
        case_reports=[
            case(n, date=format_report_date(10 + n % 20), health_region=regions[n % 3])
            for n in range(80)
        ],
        death_reports=[
            death(
                n, date=format_report_date(8 + n % 4 * 6), health_region=regions[n % 3]
            )
            for n in range(30)
        ],
    )
    expected = match_unlinked_deaths(spark, data_dir).collect()
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_with_size_check(groups, score, schema):
        def score_with_size_check(death_groups, case_groups):
            if death_groups.num_rows * case_groups.num_rows > 12 * 60 / 3:
                raise AssertionError(
                    "one task got over a third of the province's pairs"
                )
            return score(death_groups, case_groups)

        return original_apply(groups, score_with_size_check, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_size_check)
    monkeypatch.setattr("casetide.models.linkage._BLOCK_SIDE", 11, raising=False)
    assert_same_rows(match_unlinked_deaths(spark, data_dir), expected)


@pytest.mark.parametrize("agreement", [0.9, 0.1])
def test_linkage_candidate_pruning_matches_brute_force_with_many_regions(
    monkeypatch, agreement
):
    def make_groups(days, num_regions, count):
        combinations = product(
            OUTBREAK_PERIOD.dates()[days],
            [None, *map(str, range(num_regions))],
            [None, "Male"],
        )
        profiles = [
            dict(province="Arden", date=date, region=region, band="80-89", sex=sex)
            for date, region, sex in combinations
        ]
        stats = {
            "count": count,
            **{f"{field}_by_chance": 0.5 for field in linkage.MATCH_FIELDS},
        }
        return linkage._sort_by_profile(
            pa.Table.from_pylist(
                [{"profile": profile, **stats} for profile in profiles]
            )
        )

    model = linkage.LinkModel(
        {1: 3}, {"80-89": 0.2}, dict.fromkeys(linkage.MATCH_FIELDS, agreement)
    )
    death_groups = make_groups(slice(1, 3), num_regions=9, count=30)
    case_groups = make_groups(slice(3), num_regions=200, count=2)
    block = linkage._MatchBlock(death_groups, case_groups, model)
    weights = np.array(
        [
            block.weights(death_idx, np.arange(len(case_groups)))
            for death_idx in range(len(death_groups))
        ]
    )
    unmatched_deaths = [30] * len(death_groups)
    unmatched_cases = [2] * len(case_groups)
    expected = []
    for death_idx, case_idx in sorted(
        zip(*weights.nonzero()), key=lambda pair: -weights[pair]
    ):
        if count := min(unmatched_deaths[death_idx], unmatched_cases[case_idx]):
            expected.append((death_idx, case_idx, weights[death_idx, case_idx], count))
            unmatched_deaths[death_idx] -= count
            unmatched_cases[case_idx] -= count

    score, candidate_counts = block.weights, []
    monkeypatch.setattr(
        block,
        "weights",
        lambda death_idx, candidates: candidate_counts.append(len(candidates))
        or score(death_idx, candidates),
    )
    totals = [total[2:] for total in linkage._sum_candidate_weights(block)]
    np.testing.assert_allclose(
        totals, 2 * np.c_[weights.sum(axis=1), (weights > 0).sum(axis=1)]
    )
    assert list(linkage._match_greedily(block)) == expected
    assert max(candidate_counts) == 18


def test_linkage_matches_case_reported_sixty_days_before_death(spark, tables):
    data_dir = tables(
        case_reports=[case(7, date=format_report_date(5))],
        death_reports=[death(1, date=format_report_date(65))],
    )
    assert_same_rows(match_unlinked_deaths(spark, data_dir), [(1, 7, 60, 1.0, 1)])


def test_compartment_model_matches_hand_calculated_flows():
    flows = simulate_daily_flows(np.log([0.5, 0.1, 0.02, 100]), np.array(1000), days=2)
    # After the first day, 138 people are infectious and 95% of the population is susceptible.
    assert flows.T.ravel() == pytest.approx([50, 10, 2, 65.55, 13.8, 2.76])


def test_compartment_fit_includes_provinces_without_population_data(spark, tables):
    data_dir = tables(
        case_reports=[case(1), case(2, "Uncounted")],
        province_census=[residents("Arden", 900)],
    )
    summary = compartment_model_fit(spark, data_dir).groupBy("province", "status")
    summary = summary.agg(F.sum("cases"), F.count("transmission_rate"))
    assert_same_rows(
        summary, [("Arden", "fitted", 1, 10), ("Uncounted", "no_population", 1, 0)]
    )


def test_compartment_fit_recovers_known_rates():
    transmission = [0.25, 0.22, 0.15, 0.09, 0.06, 0.08, 0.14, 0.16, 0.08, 0.05]
    true_params = np.array([*transmission, *[0.09] * 10, *[0.01] * 10, 40])
    population = np.array([[1e6]])
    flows = simulate_daily_flows(np.log(true_params)[None, None], population, 140)[
        :, :, 0, 0
    ]
    cases, _, deaths = flows.reshape(3, 20, 7).sum(axis=2)
    recovered_totals = flows[1].cumsum()[3::7]
    recovered_totals[[4, 11]] = np.nan
    fit = fit_rates(
        cases[None], deaths[None], recovered_totals[None], population, phases=10
    )
    assert fit["rates"][0] == pytest.approx(true_params[:-1], rel=0.1)


def test_compartment_fit_approximates_reported_series(spark, small_dir):
    phases = (
        compartment_model_fit(spark, small_dir).where("status = 'fitted'").toPandas()
    )
    assert np.isfinite(phases.select_dtypes("number")).all(axis=None)
    assert (phases.groupby("province").size() == 10).all()
    assert (phases.fitted_cases - phases.cases).abs().sum() <= 0.25 * phases.cases.sum()
    assert phases.fitted_deaths.sum() == pytest.approx(phases.deaths.sum(), rel=0.25)
    assert phases.misfit.median() < 1


def test_compartment_fit_stays_finite_and_reports_misfit_for_implausible_series(
    spark, awkward_dir
):
    phases = (
        compartment_model_fit(spark, awkward_dir).where("status = 'fitted'").toPandas()
    )
    assert np.isfinite(phases.select_dtypes("number")).all(axis=None)
    assert phases.province[phases.misfit.idxmax()] == "Busy"
