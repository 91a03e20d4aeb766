"""Case aggregations by health region, province and week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import days_between, week_start
from casetide.operators.groups import global_aggregate
from casetide.operators.records import count_by_day
from casetide.operators.series import date_window, cumulative_window
from casetide.plans.inputs import Inputs
from casetide.presets import NOT_REPORTED
from casetide.workspace import resolve_output_dir, write_table

# Sketches with 2**14 registers have a standard error of about 0.8 %.
SKETCH_PRECISION = 14


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly reports and exact distinct cases per health region, with province, week and grand totals."""
    rollup_cols = ["week_start", "province", "health_region"]
    grain = F.get(
        F.lit(["region", "province", "week", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        Inputs(spark, data_dir)
        .cleaned("case_reports")
        .fillna(NOT_REPORTED, ["health_region"])
        .withColumn("week_start", week_start("date"))
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_rows"),
            F.count_distinct("case_id").alias("n_cases"),
        )
        .select("grain", *rollup_cols, "n_rows", "n_cases")
    )


def approx_distinct_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cases per province, per week and overall by merging stored sketches.

    One HyperLogLog sketch is stored per province and week; a case in multiple sketches is counted once.
    """
    sketches = (
        Inputs(spark, data_dir)
        .cleaned("case_reports")
        .groupBy("province", week_start("date").alias("week_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("case_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    merged = (
        write_table(
            sketches, f"{resolve_output_dir(spark, out_dir, 'sketches')}/case_sketches"
        )
        .groupingSets([["province"], ["week_start"], []], "province", "week_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cases"),
        )
    )
    grain = F.when(F.col("province").isNotNull(), "province").when(
        F.col("week_start").isNotNull(), "week"
    )
    return merged.select(grain.otherwise("all").alias("grain"), "*")


def heavy_health_regions(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return health regions with at least ``min_share`` of all reports with a known region, using exact counts."""
    inputs = Inputs(spark, data_dir)
    has_region = F.col("province").isNotNull() & (
        F.col("health_region") != NOT_REPORTED
    )
    reports = inputs.table("case_reports").filter(has_region)
    return (
        inputs.tally(reports, "health_region")
        .withColumnRenamed("n_rows", "reports")
        .withColumn("total_reports", global_aggregate(reports, F.count("*")))
        .filter(F.col("reports") / F.col("total_reports") >= min_share)
    )


def outbreak_episodes(
    spark: SparkSession, data_dir: str, min_gap_days: int = 14
) -> DataFrame:
    """Sessionise each health region's cases into outbreaks separated by at least ``min_gap_days`` case-free days."""
    inputs = Inputs(spark, data_dir)
    region_keys = ["province", "health_region"]
    reports = inputs.table("case_reports").fillna(NOT_REPORTED, ["health_region"])
    is_new_episode = (
        days_between(F.lag("date").over(date_window(region_keys)), "date")
        > min_gap_days
    )
    return (
        count_by_day(reports, inputs.aliases(), scope=["health_region"])
        .withColumn("after_quiet", is_new_episode)
        .withColumn(
            "episode_no",
            F.count_if("after_quiet").over(cumulative_window(region_keys)) + 1,
        )
        .groupBy(*region_keys, "episode_no")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("count").alias("cases"),
            F.count("*").alias("active_days"),
            F.min_by("date", F.struct(-F.col("count"), "date")).alias("peak_date"),
            F.max("count").alias("peak_count"),
        )
    )
