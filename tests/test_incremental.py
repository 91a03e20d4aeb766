"""Stored tables and streams end up right whatever the batches, their order, and the stops between."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from casetide.catalog import get_reference_sql
from casetide.plans import incremental, incremental_sql
from casetide.plans.inputs import Inputs
from casetide.presets import OUTBREAK_PERIOD
from casetide.sources.folders import Folder
from casetide.streaming import cases, totals
from casetide.streaming.running import start
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.table_builder import (
    case,
    day,
    death,
    make_download_row,
    recovered,
    swabbed,
    parse_timestamp,
    format_report_date,
)

BATCH_JOBS = [
    incremental.merge_series_increment,
    incremental.upsert_case_register,
    incremental.upsert_recovered_totals,
]
STREAMING_JOBS = [
    cases.stream_province_series,
    cases.stream_sliding_incidence,
    totals.stream_cumulative_to_daily,
    cases.stream_age_counts,
    cases.stream_distinct_reports,
    cases.stream_case_death_join,
    totals.stream_silent_provinces,
    totals.stream_world_downloads,
]


def get_data_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}


def make_overlapping_batches(rows):
    """The newer rows, then the older ones, then some of both once more."""
    newer = F.col("received_at") >= "2024-03-10"
    return enumerate(
        [
            rows.filter(newer),
            rows.filter(~newer),
            rows.filter(F.hour("received_at") < 12),
        ]
    )


def test_the_register_ignores_order_and_redelivery_under_new_batch_numbers(
    spark, awkward_dir, out_dir
):
    register = incremental.register_table(spark, out_dir)
    for batch, rows in make_overlapping_batches(
        Inputs(spark, awkward_dir).table("case_reports")
    ):
        incremental.merge_case_reports(register, batch, rows)
    assert_matches_sql(
        register.read(), connect(awkward_dir), incremental_sql.UPSERT_CASE_REGISTER
    )


def test_redelivered_totals_revive_no_withdrawn_figure(spark, awkward_dir, out_dir):
    table = incremental.totals_table(spark, out_dir)
    for batch, rows in make_overlapping_batches(
        Inputs(spark, awkward_dir).recovery_reports()
    ):
        incremental.merge_total_reports(table, batch, rows)
    standing = table.read().filter("cumsum IS NOT NULL").drop("received_at")
    assert_matches_sql(
        standing, connect(awkward_dir), incremental_sql.UPSERT_RECOVERED_TOTALS
    )


def make_incremental_rows(days):
    """Rows of every growing table, received on these days of the outbreak and bearing on earlier ones."""
    received = {
        n: f"{OUTBREAK_PERIOD.start + dt.timedelta(days=n)}T{n % 24:02}:30"
        for n in days
    }
    return {
        "case_reports": [
            case(n % 7, f"P{n % 2}", format_report_date(n * n % 97), at)
            for n, at in received.items()
        ],
        "death_reports": [death(n, n % 5, received=at) for n, at in received.items()],
        "recovered_totals": [
            recovered(n, format_report_date(n * n % 59), str(n), received=at)
            for n, at in received.items()
        ],
        "testing_totals": [
            swabbed(n, None, None, f"P{n % 2}", at) for n, at in received.items()
        ],
        "report_files": [
            make_download_row(n, f"1/1/24\n,A,0,0,{n}", n % 3, fetched=at)
            for n, at in received.items()
        ],
    }


def inject_commit_failure(patch, name):
    """Make the next attempt to mark the batch of this name as finished fail."""
    touch = Folder.touch

    def touch_or_stop(folder, marker):
        if marker == name:
            raise OSError("power cut")
        touch(folder, marker)

    patch.setattr(Folder, "touch", touch_or_stop)


def check_jobs_concurrently(jobs, check, out_dir):
    """Call ``check(job, folder)`` for every job. Such small jobs mostly wait, so several run at a time."""

    def check_named(job):
        try:
            check(job, f"{out_dir}/{job.__name__}")
        except BaseException as error:
            error.add_note(f"in {job.__name__}")
            raise

    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(check_named, jobs))


def test_jobs_take_in_new_rows_both_after_a_stop_and_after_a_full_run(
    spark, settings, tables, out_dir, monkeypatch
):
    first, *grown = (
        tables(**make_incremental_rows([60, 65, 105, 110, 111, 122][:known]))
        for known in (3, 5, 6)
    )

    def stops(job, folder):
        with pytest.raises(OSError, match="power cut"):
            job(spark, first, folder)

    def catches_up(job, folder):
        for data_dir in grown:
            assert assert_matches_sql(
                job(spark, data_dir, folder), connect(data_dir), get_reference_sql(job)
            )

    with settings({"spark.sql.shuffle.partitions": 2}):
        with monkeypatch.context() as patch:
            inject_commit_failure(patch, "1")
            check_jobs_concurrently(STREAMING_JOBS + BATCH_JOBS, stops, out_dir)
        check_jobs_concurrently(STREAMING_JOBS + BATCH_JOBS, catches_up, out_dir)
    assert not list(Path(out_dir).rglob("rebuild-*"))


@pytest.mark.parametrize(
    "job", [incremental.merge_series_increment, totals.stream_cumulative_to_daily]
)
def test_rows_slipped_into_or_out_of_a_delivered_span_lead_to_a_rebuild(
    spark, tables, out_dir, caplog, job
):
    for days in ([60, 105], [60, 70, 105], [70, 105], [70, 105]):
        data_dir = tables(**make_incremental_rows(days))
        assert_matches_sql(
            job(spark, data_dir, out_dir), connect(data_dir), get_reference_sql(job)
        )
    assert caplog.text.count("rebuilding") == 2


def test_streams_that_stop_inside_a_batch_repeat_it_without_doubling(
    spark, tables, out_dir, monkeypatch
):
    data_dir = tables(**make_incremental_rows(range(60, 120, 5)))

    def start_unable_to_commit(session, writer, folder):
        query = start(session, writer, folder)
        # A folder in the place of the commit record lets the first batch write its output, and then fail.
        while query.isActive and not Path(folder, "progress/offsets/0").exists():
            sleep(0.005)
        Path(folder, "progress/commits/0").mkdir()
        return query

    def stops(job, folder):
        with pytest.raises(StreamingQueryException):
            job(spark, data_dir, folder, batches=2)
        Path(folder, "progress/commits/0").rmdir()

    def resumes(job, folder):
        assert assert_matches_sql(
            job(spark, data_dir, folder), connect(data_dir), get_reference_sql(job)
        )

    with monkeypatch.context() as patch:
        patch.setattr("casetide.streaming.running.start", start_unable_to_commit)
        check_jobs_concurrently(STREAMING_JOBS[3:], stops, out_dir)
    check_jobs_concurrently(STREAMING_JOBS[3:], resumes, out_dir)


@pytest.mark.parametrize(
    "job", [cases.stream_sliding_incidence, cases.stream_case_death_join]
)
def test_watermarks_keep_rows_from_before_1970(spark, tables, job):
    moments = ["0001-02-01", "1969-12-31T23:59", "9999-11-01"]
    data_dir = tables(
        case_reports=[case(n, received=moment) for n, moment in enumerate(moments)],
        death_reports=[
            death(n, n, received=moment) for n, moment in enumerate(moments)
        ],
    )
    assert assert_matches_sql(
        job(spark, data_dir), connect(data_dir), get_reference_sql(job)
    ) in (3, 21)


def test_cases_that_wait_for_a_death_take_little_disk(spark, tables, out_dir):
    data_dir = tables(
        case_reports=[case(n) for n in range(50_000)], death_reports=[death(1, 7)]
    )
    assert (
        cases.stream_case_death_join(spark, data_dir, out_dir, batches=1).count() == 1
    )
    assert (
        sum(file.stat().st_size for file in Path(out_dir).rglob("*") if file.is_file())
        < 20 * 50_000
    )


def test_an_increment_applied_again_writes_nothing(spark, tables, out_dir):
    data_dir = tables(
        case_reports=[
            case(1),
            case(2, date="30-12-2023", received="2024-03-05"),
            case(3, "Other"),
        ]
    )
    expected = [
        ("Arden", day("2023-12-30"), 0, 1, 1, "inserted"),
        ("Arden", day("2024-01-01"), 2, 1, 2, "updated"),
        ("Other", day("2024-01-01"), 0, 1, 1, "unchanged"),
    ]
    assert_same_rows(
        incremental.merge_series_increment(spark, data_dir, out_dir), expected
    )
    files = get_data_file_mtimes(out_dir)
    assert_same_rows(
        incremental.merge_series_increment(spark, data_dir, out_dir), expected
    )
    assert get_data_file_mtimes(out_dir) == files


def test_a_replay_that_dies_while_delivering_doubles_nothing(
    spark, small_dir, out_dir, monkeypatch
):
    job = cases.stream_age_counts
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_commit_failure(patch, "1")
        job(spark, small_dir, out_dir)
    assert_matches_sql(
        job(spark, small_dir, out_dir), connect(small_dir), get_reference_sql(job)
    )
