"""Test the physical plan properties that the jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from casetide.operators.groups import look_up, top_n_per_key
from casetide.plans.incremental import merge_case_reports, register_table
from casetide.plans.inputs import Inputs
from casetide.plans.refresh import full_refresh
from casetide.plans.surveillance import spike_alerts
from casetide.plans.world_trends import weekly_growth
from casetide.sources.tables import SCHEMAS
from casetide.streaming.cases import join_deaths_to_cases
from casetide.streaming.running import start
from casetide.workspace import materialise, get_shared_dir
from tests.comparison import assert_same_rows
from tests.table_builder import case


@pytest.fixture
def inputs(spark, settings, small_dir):
    with settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    ):
        yield Inputs(spark, small_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(query):
        query.explain()
        return capsys.readouterr().out

    return explain


def shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_line_list_is_pruned_and_aggregated_before_parsing_and_joins(inputs, plan_of):
    plan = plan_of(inputs.daily_cases())
    pre_aggregation_plan = plan[
        plan.index("partial_count") : plan.index("ReadSchema: struct<province")
    ]
    assert "RLIKE" not in pre_aggregation_plan and "Join" not in pre_aggregation_plan
    assert "ReadSchema: struct<province:string,date_report:string>" in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    ("job", "raw_tables"),
    [
        (full_refresh, ["sheet_rows", "report_files"]),
    ],
)
def test_publishing_reads_each_raw_table_in_two_actions(
    inputs, monkeypatch, job, raw_tables
):
    df_class = type(inputs.spark.range(0))
    files_read = []

    def track_input_files(action):
        return lambda df: files_read.extend(df.inputFiles()) or action(df)

    monkeypatch.setattr(
        df_class, "write", property(track_input_files(df_class.write.fget))
    )
    for name in ("collect", "count"):
        monkeypatch.setattr(df_class, name, track_input_files(getattr(df_class, name)))
    job(inputs.spark, inputs.data_dir).count()
    assert [
        sum(file.endswith(f"/{table}.parquet") for file in files_read)
        for table in raw_tables
    ] == [2] * len(raw_tables)


def test_weekly_growth_pushes_down_report_filter_and_reads_only_sunday_columns(
    inputs, plan_of
):
    plan = plan_of(weekly_growth(inputs.spark, inputs.data_dir))
    assert "EqualTo(report,confirmed)" in plan
    assert len(re.findall(r"d_\d+_\d+_\d+:bigint", plan)) == 20


def test_top_n_applies_window_group_limit_before_shuffle(inputs, plan_of):
    plan = plan_of(
        top_n_per_key(
            inputs.table("case_reports"), ["province"], ["case_id"], 5, "place"
        )
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_look_up_uses_skew_join_when_lookup_table_cannot_be_broadcast(
    spark, settings, plan_of
):
    df = spark.range(60_000).select(
        "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    ):
        joined_df = look_up(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_stream_join_evicts_state_on_both_sides(inputs, plan_of, out_dir):
    def read_stream(table):
        reader = inputs.spark.readStream.schema(SCHEMAS[table])
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(
            inputs.data_dir
        )

    joined_df = join_deaths_to_cases(
        read_stream("case_reports"), read_stream("death_reports")
    )
    query = start(
        inputs.spark,
        joined_df.writeStream.format("noop").trigger(availableNow=True),
        out_dir,
    )
    query.awaitTermination()
    assert re.search("left value predicate: .*right value predicate: ", plan_of(query))


@pytest.mark.parametrize(("versions", "limit"), [(1, 1), (9, 2)])
def test_register_merge_shuffles_once_unless_most_case_ids_are_duplicated(
    spark, tables, plan_of, out_dir, monkeypatch, versions, limit
):
    rows = [
        case(n, received=f"2024-01-0{version + 1}")
        for n in range(50)
        for version in range(versions)
    ]
    reports_df = Inputs(spark, tables(case_reports=[*rows, case(500_000)])).table(
        "case_reports"
    )
    register = register_table(spark, out_dir)
    original_write = type(reports_df).write.fget
    plans = []
    monkeypatch.setattr(
        type(reports_df),
        "write",
        property(lambda df: plans.append(plan_of(df)) or original_write(df)),
    )
    merge_case_reports(register, 0, reports_df)
    assert sum(map(shuffles, plans)) == limit
    received_days_df = register.read().select(
        "case_id", F.day("first_received_at"), F.day("received_at")
    )
    assert_same_rows(
        received_days_df, [*((n, 1, versions) for n in range(50)), (500_000, 2, 2)]
    )


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialise(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
