"""Case reporting delays and case-to-death intervals."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions import days_between, parse_dmy
from casetide.operators.columns import with_required
from casetide.operators.groups import look_up
from casetide.operators.series import with_running_total
from casetide.plans.inputs import Inputs
from casetide.sources.tables import read_table
from casetide.workspace import materialise

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def reporting_delay_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new and cumulative case counts by report date and delay, using each case's first received report."""
    reports = with_required(
        read_table(spark, data_dir, "case_reports"), "date", parse_dmy("date_report")
    )
    delay_counts = (
        reports.groupBy("case_id")
        .agg(F.min(F.struct("received_at", "date")).alias("first"))
        .groupBy(
            "first.date",
            days_between("first.date", "first.received_at").alias("delay_days"),
        )
        .agg(F.count("*").alias("cases"))
    )
    triangle = with_running_total(
        delay_counts, ["date"], count="cases", total="known", date="delay_days"
    )
    return triangle.withColumn(
        "known_share", F.col("known") / F.sum("cases").over(Window.partitionBy("date"))
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Estimate quantiles of the delay in minutes from report date to receipt, per province and overall.

    Estimates come from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    delay_hours = days_between("date", "received_at") * 24 + F.hour("received_at")
    quantiles = F.percentile_approx(
        delay_hours * 60 + F.minute("received_at"), list(QUANTILES.values()), accuracy
    )
    reports = Inputs(spark, data_dir).cleaned("case_reports")
    delay_stats = reports.rollup("province").agg(
        F.count("*").alias("n_rows"), quantiles.alias("quantiles")
    )
    return delay_stats.select(
        F.when(F.col("province").isNull(), "all").otherwise("province").alias("grain"),
        "province",
        "n_rows",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )


def link_deaths_to_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each death's ``case_id`` against the case reports and compute the days from case to death report."""
    case_id = F.col("case_id")
    latest_case_id = F.max(
        F.when(case_id.isNotNull(), F.struct("received_at", "case_id"))
    )["case_id"]
    deaths = materialise(
        read_table(spark, data_dir, "death_reports")
        .groupBy("death_id")
        .agg(
            latest_case_id.alias("case_id"),
            F.min(parse_dmy("date_death_report")).alias("death_date"),
        )
    )
    deaths_per_case = deaths.groupBy("case_id").agg(F.count("*").alias("claims"))
    cases = (
        look_up(
            read_table(spark, data_dir, "case_reports"),
            deaths_per_case,
            ["case_id"],
            "inner",
        )
        .groupBy("case_id", "claims")
        .agg(F.min(parse_dmy("date_report")).alias("case_date"))
    )
    delay_days = days_between("case_date", "death_date")
    status = (
        F.when(case_id.isNull(), "no_link")
        .when(F.col("claims").isNull(), "unknown_case")
        .when(F.col("claims") > 1, "shared_case")
        .when(delay_days.isNull(), "undated")
        .when(delay_days < 0, "before_case")
        .otherwise("linked")
    )
    return look_up(deaths, cases, ["case_id"]).select(
        "death_id",
        "case_id",
        "death_date",
        "case_date",
        delay_days.alias("days"),
        status.alias("status"),
    )


def delay_adjusted_fatality(
    spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 3, 1)
) -> DataFrame:
    """Compute each province's case fatality ratio as of ``today``, adjusted for the case-to-death delay.

    While an outbreak grows, most cases are too recent to have a known outcome, so the ``naive`` ratio
    is biased low. The ``adjusted`` ratio weights each case by the share of linked deaths whose delay is
    at most the number of days since that case was reported.
    """
    inputs = Inputs(spark, data_dir)
    linked_deaths = link_deaths_to_cases(spark, data_dir).filter(
        (F.col("status") == "linked") & (F.col("death_date") <= today)
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    delay_pmf = (
        linked_deaths.groupBy("days").count().select("days", share.alias("share"))
    )
    cases = materialise(
        inputs.daily_cases()
        .withColumn("days", days_between("date", F.lit(today)))
        .filter("days >= 0")
    )
    # One row per delay in days, so these unpartitioned windows are bounded by the date range.
    delay_grid = cases.select("days").distinct().join(delay_pmf, "days", "full")
    delay_cdf = delay_grid.select(
        "days",
        F.zeroifnull(F.sum("share").over(Window.orderBy("days"))).alias(
            "outcome_known"
        ),
    )

    within_cutoff = F.col("date") <= today
    deaths = (
        inputs.daily_deaths()
        .filter(within_cutoff)
        .groupBy("province")
        .agg(F.sum("count").alias("deaths"))
    )
    return (
        look_up(cases, delay_cdf, ["days"])
        .withColumn("resolved", F.col("count") * F.col("outcome_known"))
        .groupBy("province")
        .agg(F.sum("count").alias("cases"), F.sum("resolved").alias("resolved_cases"))
        .join(deaths, "province", "left")
        .fillna(0, ["deaths"])
        .withColumns(
            {
                "naive": F.col("deaths") / F.col("cases"),
                "adjusted": F.try_divide("deaths", "resolved_cases"),
            }
        )
    )
