"""Test sketch estimates and stratified samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from casetide.plans.delays import QUANTILES, approx_delay_quantiles
from casetide.plans.delays_sql import SORTED_DELAY_MINUTES
from casetide.plans.geography import approx_distinct_cases
from casetide.plans.geography_sql import EXACT_DISTINCT_CASES
from casetide.plans.inputs_sql import WITH_INPUTS
from casetide.plans.quality import stratified_case_sample
from tests.comparison import assert_same_rows, connect
from tests.table_builder import read_rows


def test_merged_sketches_are_close_to_exact_distinct_counts(spark, medium_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in connect(medium_dir).sql(EXACT_DISTINCT_CASES).fetchall()
    }
    rows = approx_distinct_cases(spark, medium_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_rows, cases = exact_counts[row.province, row.week_start]
        assert row.grain == (
            "week" if row.week_start else "all" if row.province is None else "province"
        )
        assert row.n_rows == n_rows and abs(row.cases - cases) <= max(2, 0.03 * cases)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    delays_by_province = dict(connect(medium_dir).sql(SORTED_DELAY_MINUTES).fetchall())
    rows = approx_delay_quantiles(spark, medium_dir).collect()
    assert len(rows) == len(delays_by_province)
    for row in rows:
        delays = delays_by_province[row.province]
        assert row.n_rows == len(delays) and (row.grain == "all") == (
            row.province is None
        )
        for name, fraction in QUANTILES.items():
            assert row[name] in delays
            assert bisect_left(delays, row[name]) <= (fraction + 0.002) * len(delays)
            assert bisect_right(delays, row[name]) >= (fraction - 0.002) * len(delays)


def test_samples_uniformly_from_every_stratum(spark, medium_dir):
    sql = f"""{WITH_INPUTS} SELECT spelling, band, list_sort(list(DISTINCT case_id))
        FROM all_cases WHERE spelling IS NOT NULL GROUP BY ALL"""
    strata = {
        (province, band): ids
        for province, band, ids in connect(medium_dir).sql(sql).fetchall()
    }
    samples_by_stratum = defaultdict(list)
    for row in stratified_case_sample(spark, medium_dir).collect():
        samples_by_stratum[row.province, row.age].append(row)
    assert samples_by_stratum.keys() == strata.keys()

    ranks = []
    for stratum, ids in strata.items():
        rows, sample_size = samples_by_stratum[stratum], min(5, len(ids))
        assert sorted(row.draw_no for row in rows) == list(range(1, sample_size + 1))
        assert len({row.case_id for row in rows} & set(ids)) == sample_size
        assert {(row.stratum_cases, row.weight) for row in rows} == {
            (len(ids), len(ids) / sample_size)
        }
        ranks += [
            (ids.index(row.case_id) + 0.5) / len(ids) for row in rows if len(ids) > 5
        ]
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def test_sample_ignores_row_order_and_duplicates(spark, tables, awkward_dir):
    rows = read_rows(awkward_dir, "case_reports")
    reordered_dir = tables(case_reports=rows[::-1] + rows[::3])
    assert_same_rows(
        stratified_case_sample(spark, reordered_dir),
        stratified_case_sample(spark, awkward_dir).collect(),
    )
