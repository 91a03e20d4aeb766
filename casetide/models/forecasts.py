"""Forecasts of next week's cases and nowcasts of recent counts affected by late-arriving reports."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import days_between
from casetide.operators.curves import build_curves
from casetide.operators.series import date_window
from casetide.period import DAYS_PER_WEEK, Period
from casetide.plans.inputs import Inputs
from casetide.presets import OUTBREAK_PERIOD
from casetide.workspace import materialise, resolve_output_dir

# Days after which a date's count is treated as complete when estimating reporting delays.
SETTLED_AFTER = 21
# Number of settled reports at which a province's delay distribution has equal weight with the global one.
PRIOR_REPORTS = 30
# Half-width of the smoothing window for a day's expected count. Weights halve with each day of distance.
SMOOTHING_DAYS = 3
# Number of training examples that each task caches and scans, about 60 MB.
EXAMPLES_PER_TASK = 250_000


def forecast_next_week(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history: Period = Period(OUTBREAK_PERIOD.start, dt.date(2024, 3, 10)),
) -> DataFrame:
    """Forecast each province's daily cases for the week after ``history``, alongside the actual counts.

    A single Poisson regression is trained on all provinces and past weeks, using the level and growth
    of the preceding weeks as features. The forecast is the median of the predicted distribution, and
    ``baseline`` is the count a week earlier. The model is saved, then reloaded for prediction.
    """
    history_days = history.days
    extended_period = Period(
        history.start, history.end + dt.timedelta(days=DAYS_PER_WEEK)
    )
    provinces = build_curves(Inputs(spark, data_dir).daily_cases(), extended_period)
    provinces = materialise(
        provinces.filter(F.array_max(F.slice("curve", 1, history_days)) > 0)
    )

    predictions = _build_forecast_features(provinces, [history_days]).withColumn(
        "mean", F.lit(0.0)
    )
    if num_provinces := provinces.count():
        model_path = f"{resolve_output_dir(spark, out_dir, 'forecast')}/forecast_model"
        origins = range(history_days - DAYS_PER_WEEK, 0, -DAYS_PER_WEEK)
        # Size partitions by example count, not input bytes: a curve is hundreds of times smaller than its examples.
        num_partitions = math.ceil(
            num_provinces * len(origins) * DAYS_PER_WEEK / EXAMPLES_PER_TASK
        )
        repartitioned = provinces.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), "province"
        )
        _train(
            _build_forecast_features(repartitioned, origins)
        ).write().overwrite().save(model_path)
        predictions = GeneralizedLinearRegressionModel.load(model_path).transform(
            predictions.drop("mean")
        )

    # Choi's approximation of the median of a Poisson distribution.
    median = F.greatest(
        F.floor(F.col("mean") + 1 / 3 - F.try_divide(F.lit(0.02), "mean")), F.lit(0.0)
    )
    date = extended_period.date_of("day")
    return predictions.select(
        "province", date.alias("date"), median.alias("forecast"), "baseline", "actual"
    )


def nowcast_late_reports(
    spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 3, 1)
) -> DataFrame:
    """Estimate the final counts for the last seven days from the reports received before ``today``.

    The nowcast is the ``known`` count plus the unreported fraction of the expected count. That fraction
    depends on the date's age and is estimated per province from settled dates. The expected count is
    based on neighbouring days and the weekday. ``eventual`` is the actual final count.
    """
    is_received = F.col("received_at").cast("date") < today
    delay = F.when(
        is_received, F.least(days_between("date", "received_at"), F.lit(SETTLED_AFTER))
    )
    reports = Inputs(spark, data_dir).cleaned("case_reports")
    reporting_triangle = materialise(
        reports.groupBy("province", "date", delay.alias("delay")).count()
    )
    received = reporting_triangle.filter(F.col("delay").isNotNull())

    recent = reporting_triangle.filter(
        F.col("date") >= today - dt.timedelta(days=DAYS_PER_WEEK + SMOOTHING_DAYS)
    )
    counts = recent.groupBy("province", "date").agg(
        F.sum(F.when(F.col("delay").isNotNull(), F.col("count"))).alias("known"),
        F.sum("count").alias("eventual"),
    )
    daily_stats = (
        _estimate_completeness(received, today)
        .join(counts, ["province", "date"], "left")
        .fillna(0, ["known", "eventual"])
    )

    def weighted_window_sum(value: Column) -> Column:
        offsets = range(-SMOOTHING_DAYS, SMOOTHING_DAYS + 1)
        return sum(
            F.lag(value, offset, 0).over(date_window(["province"])) / 2 ** abs(offset)
            for offset in offsets
        )

    level = weighted_window_sum(F.col("known")) / weighted_window_sum(
        F.col("complete") * F.col("weekday_volume")
    )
    nowcast = F.col("known") + (1 - F.col("complete")) * F.col("weekday_volume") * level
    estimates = daily_stats.select(
        "province", "date", "known", nowcast.alias("nowcast"), "eventual"
    )
    return estimates.filter(F.col("date") >= today - dt.timedelta(days=DAYS_PER_WEEK))


def _train(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual",
        offsetCol="level",
        predictionCol="mean",
        regParam=1e-4,
        tol=1e-4,
    )
    # Persist the examples because the estimator scans them on every iteration and does not cache them.
    examples = examples.select("features", "level", "actual").persist()
    try:
        return regression.fit(examples)
    finally:
        examples.unpersist()


def _build_forecast_features(provinces: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Build one row per day of the week starting at each forecast origin, with features from before that origin."""

    def get_count(day: Column) -> Column:
        return F.zeroifnull(F.get("curve", day))

    def log_cases(max_lag: int, min_lag: int) -> Column:
        return F.log(
            sum(get_count(F.col("origin") - lag) for lag in range(min_lag, max_lag + 1))
            + 0.5
        )

    def soft_clip(growth: Column) -> Column:
        return 2 * F.tanh(growth / 2)

    level, horizon = F.col("level"), F.col("ahead")
    reliability = 1 / (1 + 20 * F.exp(-level))
    signals = {
        "growth": soft_clip(level - log_cases(14, 8)),
        "earlier_growth": soft_clip(log_cases(14, 8) - log_cases(21, 15)),
        "latest_growth": soft_clip(log_cases(3, 1) - log_cases(10, 8)),
        "late_in_week": soft_clip(log_cases(3, 1) - log_cases(7, 4)),
    }
    # Small counts are mostly noise, so add each signal's interaction with a weight that grows with the level.
    terms = [
        reliability,
        *map(F.col, signals),
        *(F.col(signal) * reliability for signal in signals),
    ]
    weekday_indicators = [
        (horizon == day).cast("double") for day in range(1, DAYS_PER_WEEK)
    ]
    features = F.array(*weekday_indicators, *terms, *(term * horizon for term in terms))
    day = F.col("origin") + horizon
    return (
        provinces.withColumn("origin", F.explode(F.lit(list(origins))))
        .withColumn("level", log_cases(7, 1))
        .withColumns(signals)
        .withColumn("ahead", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .select(
            "province",
            day.alias("day"),
            "level",
            array_to_vector(features).alias("features"),
            get_count(day - DAYS_PER_WEEK).alias("baseline"),
            get_count(day).alias("actual"),
        )
    )


def _estimate_completeness(seen: DataFrame, today: dt.date) -> DataFrame:
    """Estimate the fraction of reports received so far, and the weekday's volume, per province and recent date."""
    settled_count = F.when(
        F.datediff(F.lit(today), "date") > SETTLED_AFTER, F.col("count")
    ).otherwise(0)
    arrival_counts = (
        seen.groupBy("province", "delay")
        .agg(F.sum(settled_count).alias("rows"))
        .withColumn(
            "age", F.explode(F.lit(list(range(DAYS_PER_WEEK + SMOOTHING_DAYS))))
        )
        .groupBy("province", F.date_sub(F.lit(today), F.col("age") + 1).alias("date"))
        .agg(
            F.sum(
                F.when(F.col("delay") <= F.col("age"), F.col("rows")).otherwise(0)
            ).alias("in_time"),
            F.sum("rows").alias("rows"),
        )
    )
    global_completeness = arrival_counts.groupBy("date").agg(
        ((F.sum("in_time") + 1) / (F.sum("rows") + 1)).alias("usual")
    )
    weekday_volumes = seen.groupBy(F.weekday("date").alias("weekday")).agg(
        (F.sum(settled_count) + PRIOR_REPORTS).alias("volume")
    )
    completeness = (F.col("in_time") + PRIOR_REPORTS * F.col("usual")) / (
        F.col("rows") + PRIOR_REPORTS
    )
    # Both broadcast tables have at most one row per recent date.
    return (
        arrival_counts.join(F.broadcast(global_completeness), "date")
        .join(
            F.broadcast(weekday_volumes), F.weekday("date") == F.col("weekday"), "left"
        )
        .select(
            "province",
            "date",
            completeness.alias("complete"),
            F.coalesce("volume", F.lit(PRIOR_REPORTS)).alias("weekday_volume"),
        )
    )
