"""Case and death rates relative to each province's age distribution and population."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions import UNKNOWN_BAND, age_band, per_million, week_start
from casetide.operators.groups import look_up, global_aggregate
from casetide.operators.population import with_population
from casetide.operators.records import count_by_day
from casetide.plans.inputs import Inputs
from casetide.workspace import materialise

STRATUM_KEYS = ["province", "age"]


def fatality_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case fatality ratio and deaths per million residents by province and age band."""
    inputs = Inputs(spark, data_dir)
    cases = _count_by_age_band(inputs, "case_reports", "cases")
    deaths = _count_by_age_band(inputs, "death_reports", "deaths")
    strata = cases.join(deaths, STRATUM_KEYS, "full").fillna(0, ["cases", "deaths"])
    return with_population(strata, _read_census_by_age(inputs), *STRATUM_KEYS).select(
        *strata.columns,
        F.try_divide("deaths", "cases").alias("fatality"),
        per_million("deaths").alias("deaths_per_MM"),
    )


def age_standardised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and age-standardised case rates per province, using the pooled population as the standard.

    Cases with an unknown age band, or in a band with no census population, are counted as ``unplaced``.
    """
    inputs = Inputs(spark, data_dir)
    census = _read_census_by_age(inputs).filter(F.col("population") > 0)
    population_share = F.sum("population") / global_aggregate(
        census, F.sum("population")
    )
    weights = census.groupBy("age").agg(population_share.alias("weight"))
    strata = look_up(census, weights, ["age"]).join(
        _count_by_age_band(inputs, "case_reports", "n"), STRATUM_KEYS, "full"
    )

    has_population = F.col("population").isNotNull()
    cases = F.zeroifnull("n")
    provinces = strata.groupBy("province").agg(
        F.sum("population").alias("population"),
        F.sum(F.when(has_population, cases).otherwise(0)).alias("cases"),
        F.sum(F.when(has_population, 0).otherwise(cases)).alias("unplaced"),
        F.sum(F.col("weight") * per_million(cases)).alias("standardised_per_MM"),
    )
    crude_rate = per_million("cases").alias("crude_per_MM")
    return provinces.filter(has_population).select(
        "province", "population", "cases", "unplaced", crude_rate, "standardised_per_MM"
    )


def age_mix_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age band's share of a province's weekly cases; ``allocated`` prorates cases of unknown age."""
    inputs = Inputs(spark, data_dir)
    banded_df = inputs.table("case_reports").withColumn("age", age_band("age"))
    weekly_counts = (
        count_by_day(banded_df, inputs.aliases(), bands=["age"])
        .groupBy("province", week_start("date").alias("week_start"), "age")
        .agg(F.sum("count").alias("count"))
    )
    week_window = Window.partitionBy("province", "week_start")
    count = F.col("count")
    is_known = F.col("age") != UNKNOWN_BAND
    known_total = F.sum(F.when(is_known, count).otherwise(0)).over(week_window)
    unknown_total = F.sum(F.when(is_known, 0).otherwise(count)).over(week_window)
    share = F.when(is_known, count / known_total)
    allocated = (
        F.when(is_known, count + share * unknown_total)
        .when(known_total == 0, count)
        .otherwise(0.0)
    )
    return weekly_counts.withColumns({"share": share, "allocated": allocated})


def smoothed_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink provincial death rates towards the overall rate, with more shrinkage for smaller populations.

    Uses Marshall's empirical Bayes estimator: a province's ``weight`` is the share of its rate's
    variance explained by between-province variance rather than sampling noise.
    """
    inputs = Inputs(spark, data_dir)
    population = F.col("population")
    provinces = materialise(
        inputs.census()
        .filter(population > 0)
        .join(inputs.tally(inputs.table("death_reports")), "province", "left")
        .select("province", "population", F.zeroifnull("n_rows").alias("deaths"))
    )
    rate = F.col("deaths") / population
    mean = F.col("mean")
    variance = F.col("variance")
    with_mean = provinces.withColumn(
        "mean", global_aggregate(provinces, F.sum("deaths") / F.sum(population))
    )
    prior_variance = F.sum(population * (rate - mean) ** 2 - mean) / F.sum(population)
    weight = F.when(variance > 0, variance / (variance + mean / population)).otherwise(
        0.0
    )
    return with_mean.withColumn(
        "variance", global_aggregate(with_mean, prior_variance)
    ).select(
        *provinces.columns,
        per_million("deaths").alias("raw_per_MM"),
        weight.alias("weight"),
        ((mean + weight * (rate - mean)) * 1e6).alias("smoothed_per_MM"),
    )


def _count_by_age_band(inputs: Inputs, table_name: str, count_col: str) -> DataFrame:
    banded_df = inputs.table(table_name).withColumn("age", age_band("age"))
    return inputs.tally(banded_df, "age").withColumnRenamed("n_rows", count_col)


def _read_census_by_age(inputs: Inputs) -> DataFrame:
    return inputs.table("province_census").withColumnRenamed("age_band", "age")
