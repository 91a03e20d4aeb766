"""Trend comparisons across countries and between provinces and countries."""

import datetime as dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions import days_between
from casetide.operators.ordered import MIN, SUM, OrderedWindow, apply_ordered
from casetide.operators.population import with_rates
from casetide.operators.series import date_window, series_from_counts, cumulative_window
from casetide.operators.wide import (
    daily_totals,
    date_at_position,
    find_date_columns,
    packed,
    sum_date_columns,
)
from casetide.plans.inputs import Inputs
from casetide.plans.populations import country_population
from casetide.plans.world_series import COUNTRY, country_series
from casetide.presets import REPORTS
from casetide.workspace import materialise

ALIGNMENT_THRESHOLDS = {"confirmed": 100, "deaths": 10}
HORIZONS = (7, 14, 28, 56)

_SUNDAY = 6


def world_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily decreases in each country's total, split into revisions and the effect of null cells.

    ``regained_on`` is the first later date on which the total reached its value before the decrease.
    """
    wide_df = Inputs(spark, data_dir).world()
    date_columns = find_date_columns(wide_df)
    day = F.col("day")

    prev_total = F.get("totals", day - 1)
    regained_mask = F.transform(
        "totals", lambda total, index: (index > day) & (total >= prev_total)
    )
    decreases = (
        sum_date_columns(wide_df, COUNTRY)
        .select("*", F.posexplode_outer("totals").alias("day", "cumsum"))
        .filter(F.col("cumsum") < prev_total)
        .withColumn("count", F.col("cumsum") - prev_total)
        .withColumn(
            "regained_day", (F.array_position(regained_mask, True) - 1).cast("int")
        )
    )

    cell = F.col("cell")
    prev_cell = F.get("cells", day - 1)
    null_deltas = (
        wide_df.select(*COUNTRY, packed(date_columns).alias("cells"))
        .select("*", F.posexplode_outer("cells").alias("day", "cell"))
        .filter(cell.isNull() != prev_cell.isNull())
        .groupBy(*COUNTRY, "day")
        .agg(F.sum(F.zeroifnull(cell) - F.zeroifnull(prev_cell)).alias("from_blanks"))
    )
    return decreases.join(
        null_deltas.filter(day > 0), [*COUNTRY, "day"], "left"
    ).select(
        *COUNTRY,
        date_at_position(date_columns, day).alias("date"),
        "cumsum",
        "count",
        (F.col("count") - F.zeroifnull("from_blanks")).alias("from_revisions"),
        F.zeroifnull("from_blanks").alias("from_blanks"),
        date_at_position(date_columns, "regained_day").alias("regained_on"),
    )


def aligned_world_curves(
    spark: SparkSession,
    data_dir: str,
    thresholds: Mapping[str, int] = ALIGNMENT_THRESHOLDS,
) -> DataFrame:
    """Express each country's total as a multiple of its total on first reaching the report's threshold.

    ``median_multiple`` is the median across countries at the same number of days since reaching the threshold.
    """
    totals = daily_totals(Inputs(spark, data_dir).world(*thresholds), COUNTRY)
    threshold = F.create_map(
        *(F.lit(item) for pair in thresholds.items() for item in pair)
    )[F.col("report")]
    origin_candidate = F.when(F.col("cumsum") >= threshold, F.struct("date", "cumsum"))
    aligned = (
        totals.withColumn(
            "origin",
            F.first(origin_candidate, ignorenulls=True).over(
                cumulative_window(COUNTRY)
            ),
        )
        .filter(F.col("origin").isNotNull())
        .select(
            *COUNTRY,
            days_between("origin.date", "date").alias("day_no"),
            "date",
            "cumsum",
            F.try_divide("cumsum", "origin.cumsum").alias("multiple"),
        )
    )
    report_day_window = Window.partitionBy("report", "day_no")
    return aligned.withColumn(
        "median_multiple", F.median("multiple").over(report_day_window)
    )


def world_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by confirmed cases on the latest date; ties share a rank."""
    wide_df = Inputs(spark, data_dir).world(*REPORTS)
    date_columns = find_date_columns(wide_df)
    latest_date = max(date_columns)

    def get_total(report: str, date: dt.date) -> Column:
        cell = (
            F.zeroifnull(date_columns[date])
            if date in date_columns
            else F.lit(None).cast("long")
        )
        return F.sum(F.when(F.col("report") == report, cell))

    def with_rank(df: DataFrame, window: OrderedWindow) -> DataFrame:
        df = window.with_earlier(df, "ahead", SUM, F.col("count"))
        return df.withColumn("place", F.zeroifnull("ahead") + 1)

    confirmed = F.col("confirmed")
    countries = materialise(
        wide_df.groupBy("country").agg(
            *(get_total(report, latest_date).alias(report) for report in REPORTS),
            (
                get_total("confirmed", latest_date)
                - get_total("confirmed", latest_date - dt.timedelta(days=7))
            ).alias("new_7d"),
        )
    )
    counts_by_total = (
        countries.filter(confirmed.isNotNull()).groupBy("confirmed").count()
    )
    counts_by_total = counts_by_total.withColumns(
        {"league": F.lit("world"), "descending": -confirmed}
    )
    ranks = apply_ordered(counts_by_total, ["league"], ["descending"], with_rank)
    return countries.join(ranks, "confirmed", "left").select(
        "country",
        *REPORTS,
        "new_7d",
        (confirmed - F.zeroifnull("deaths") - F.zeroifnull("recovered")).alias(
            "active"
        ),
        F.try_divide("deaths", confirmed).alias("fatality"),
        "place",
    )


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's new cases, week-over-week growth and doubling time for weeks ending on Sunday."""
    wide_df = Inputs(spark, data_dir).world("confirmed")
    sunday_columns = [
        name
        for date, name in find_date_columns(wide_df).items()
        if date.weekday() == _SUNDAY
    ]
    week_window = date_window(["country"])

    def lag_one_week(name: str) -> Column:
        return F.when(
            F.lag("date").over(week_window) == F.date_sub("date", 7),
            F.lag(name).over(week_window),
        )

    total = F.col("cumsum")
    prev_total = F.col("earlier")
    prev_new_cases = F.col("earlier_new")
    doubling_days = F.when(
        (prev_total > 0) & (total > prev_total),
        7 * math.log(2) / F.log(total / prev_total),
    )
    return (
        daily_totals(wide_df.select("country", *sunday_columns), ["country"])
        .withColumn("earlier", lag_one_week("cumsum"))
        .withColumn("new_cases", total - prev_total)
        .withColumn("earlier_new", lag_one_week("new_cases"))
        .filter(prev_total.isNotNull())
        .select(
            "country",
            F.col("date").alias("week_end"),
            "cumsum",
            "new_cases",
            F.when(prev_new_cases > 0, F.col("new_cases") / prev_new_cases).alias(
                "growth"
            ),
            doubling_days.alias("doubling_days"),
        )
    )


def provinces_versus_world(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Rank each province against countries by cases per million at the same number of days into the outbreak.

    Provinces and countries are unioned and sorted by descending rate within each horizon. A running
    count of countries then gives the rank, which avoids a cross join of provinces and countries.
    """
    inputs = Inputs(spark, data_dir)
    province_cases = series_from_counts(inputs.daily_cases(), ["province"])
    country_cases = country_series(inputs.world("confirmed"))
    province_rates = _get_rates_at_horizons(
        province_cases, inputs.census(), "province", horizons
    )
    country_rates = _get_rates_at_horizons(
        country_cases, country_population(spark, data_dir), "country", horizons
    )
    is_country = F.col("country").isNotNull()
    all_rates = materialise(
        province_rates.unionByName(country_rates, allowMissingColumns=True)
    )

    def count_countries_above(df: DataFrame, window: OrderedWindow) -> DataFrame:
        df = window.with_running(df, "countries_above", SUM, is_country.cast("long"))
        return window.with_running(
            df, "next", MIN, F.when(is_country, F.struct("level", "country"))
        )

    # Province rows have a null country and nulls sort first, so they precede countries with the same rate.
    sort_keys = ["descending", "country", "province"]
    ranked = apply_ordered(
        all_rates.withColumn("descending", -F.col("level")),
        ["horizon"],
        sort_keys,
        count_countries_above,
    )
    counts_by_horizon = all_rates.groupBy("horizon").agg(
        F.count("country").alias("countries")
    )
    return (
        ranked.filter(~is_country)
        .join(F.broadcast(counts_by_horizon), "horizon")
        .select(
            "province",
            "horizon",
            F.col("level").alias("cumsum_per_MM"),
            "countries",
            "countries_above",
            F.col("next.country").alias("next_country"),
        )
    )


def _get_rates_at_horizons(
    series: DataFrame, population: DataFrame, key: str, horizons: Sequence[int]
) -> DataFrame:
    """Return the latest cumulative cases per million for each ``key`` within each horizon."""
    rates = with_rates(series, population, key, ["cumsum"]).filter(
        F.col("cumsum_per_MM").isNotNull()
    )
    rates_by_day = rates.groupBy(key, "num_days").agg(
        F.min("cumsum_per_MM").alias("level")
    )
    return (
        rates_by_day.withColumn(
            "horizon", F.explode(F.lit(list(horizons)).cast("array<long>"))
        )
        .filter(F.col("num_days") <= F.col("horizon"))
        .groupBy(key, "horizon")
        .agg(F.max_by("level", "num_days").alias("level"))
    )
