"""Outbreak surveillance metrics: hot spots, spikes, reproduction number, case-to-death lag and test positivity."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from casetide.functions import week_start
from casetide.operators.curves import build_curves, densify_daily_counts
from casetide.operators.groups import top_n_per_key
from casetide.operators.population import with_rates
from casetide.operators.series import date_window
from casetide.period import Period
from casetide.plans.inputs import Inputs
from casetide.presets import DELAY_WEIGHTS, OUTBREAK_PERIOD

# Tolerance so that floating-point error does not trigger an alert for a score equal to the threshold.
_SCORE_MARGIN = 1e-6


def top_provinces_per_day(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    top_n: int = 10,
) -> DataFrame:
    """Return each day's ``top_n`` provinces by rolling seven-day cases per million."""
    inputs = Inputs(spark, data_dir)
    rolling_cases = densify_daily_counts(inputs.daily_cases(), period).withColumn(
        "cases_7d", F.sum("count").over(_province_day_window(-6, 0))
    )
    rates = with_rates(rolling_cases, inputs.census(), "province", ["cases_7d"]).filter(
        F.col("cases_7d_per_MM") > 0
    )
    top_provinces = top_n_per_key(
        rates, ["date"], [F.desc("cases_7d_per_MM"), "province"], top_n, "place"
    )
    return top_provinces.select(
        "date", "place", "province", "cases_7d", "cases_7d_per_MM"
    )


def spike_alerts(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    baseline_days: int = 14,
    min_count: int = 5,
    min_score: float = 3.0,
) -> DataFrame:
    """Return the days on which a province's case z-score against the trailing baseline exceeds ``min_score``.

    The standard deviation has a lower bound of 1, so that a flat baseline does not make every case a spike.
    """
    baseline_window = _province_day_window(-baseline_days, -1)
    return (
        densify_daily_counts(Inputs(spark, data_dir).daily_cases(), period)
        .withColumn("baseline", F.avg("count").over(baseline_window))
        .withColumn(
            "spread",
            F.greatest(F.stddev_samp("count").over(baseline_window), F.lit(1.0)),
        )
        .withColumn("score", (F.col("count") - F.col("baseline")) / F.col("spread"))
        .filter((F.col("day") >= baseline_days) & (F.col("count") >= min_count))
        .filter(F.col("score") > min_score + _SCORE_MARGIN)
        .select("province", "date", "count", "baseline", "spread", "score")
    )


def reproduction_number(
    spark: SparkSession, data_dir: str, period: Period = OUTBREAK_PERIOD
) -> DataFrame:
    """Estimate the reproduction number by province and day, using the renewal equation over a seven-day window.

    Infection pressure is the mean of the preceding days' cases, weighted by the generation
    interval distribution.
    """
    province_window = date_window(["province"])
    weighted_sum = sum(
        weight * F.lag("count", delay).over(province_window)
        for delay, weight in enumerate(DELAY_WEIGHTS, 1)
    )
    return (
        densify_daily_counts(Inputs(spark, data_dir).daily_cases(), period)
        .withColumn("pressure", weighted_sum / sum(DELAY_WEIGHTS))
        .withColumn("cases_7d", F.sum("count").over(_province_day_window(-6, 0)))
        .withColumn("pressure_7d", F.sum("pressure").over(_province_day_window(-6, 0)))
        .filter((F.col("day") >= len(DELAY_WEIGHTS) + 6) & (F.col("pressure_7d") > 0))
        .withColumn("r", F.col("cases_7d") / F.col("pressure_7d"))
        .select("province", "date", "cases_7d", "pressure_7d", "r")
    )


def case_death_lag(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    max_lag: int = 21,
) -> DataFrame:
    """Correlate each province's daily cases with its deaths 0 to ``max_lag`` days later."""
    inputs = Inputs(spark, data_dir)
    cases = build_curves(inputs.daily_cases(), period).select(
        "province", F.col("curve").alias("cases")
    )
    deaths = build_curves(inputs.daily_deaths(), period).select(
        "province", F.col("curve").alias("deaths")
    )
    lagged_pairs = (
        cases.join(deaths, "province")
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .select("*", F.posexplode_outer("cases").alias("day", "x"))
        .withColumn("y", F.get("deaths", F.col("day") + F.col("lag_days")))
        .filter(F.col("y").isNotNull())
    )
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    grouped_by_lag = lagged_pairs.groupBy(
        "province", F.col("lag_days").cast("long").alias("lag_days")
    )
    return grouped_by_lag.agg(correlation.alias("correlation"))


def weekly_test_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases per test by province and week, where that week and the previous one both have a testing total."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["province", week_start("date").alias("week_start")]
    week_window = date_window(["province"], "week_start")
    has_previous_week = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    weekly_tests = (
        inputs.testing_reports()
        .filter(F.col("cumsum").isNotNull())
        .groupBy(*group_keys)
        .agg(F.max_by("cumsum", F.struct("date", "row_id")).alias("closing"))
        .withColumn(
            "tests",
            F.when(
                has_previous_week, F.col("closing") - F.lag("closing").over(week_window)
            ),
        )
        .filter(F.col("tests").isNotNull())
    )
    weekly_cases = (
        inputs.daily_cases().groupBy(*group_keys).agg(F.sum("count").alias("cases"))
    )
    return (
        weekly_tests.join(weekly_cases, ["province", "week_start"], "left")
        .select("province", "week_start", "tests", F.zeroifnull("cases").alias("cases"))
        .withColumn(
            "positivity", F.when(F.col("tests") > 0, F.col("cases") / F.col("tests"))
        )
    )


def _province_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-province window from day offset ``start`` to ``end``. Requires a dense daily series."""
    return date_window(["province"]).rowsBetween(start, end)
