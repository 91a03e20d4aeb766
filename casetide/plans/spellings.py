"""Find province names missing from the census and suggest likely matches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import plain_form
from casetide.operators.columns import union_tagged
from casetide.operators.graphs import follow_chains, with_component
from casetide.operators.groups import look_up
from casetide.operators.records import cumulative_series
from casetide.operators.spelling import find_fuzzy_matches, build_one_edit_edges
from casetide.plans.inputs import Inputs
from casetide.workspace import materialise

PROVINCE_TABLES = (
    "case_reports",
    "death_reports",
    "recovered_totals",
    "testing_totals",
)


def unmatched_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provinces in each series with no census match, and the number of rows left without rates."""
    inputs = Inputs(spark, data_dir)
    series = {
        "cases": inputs.daily_cases(),
        "deaths": inputs.daily_deaths(),
        "recovered": cumulative_series(
            inputs.table("recovered_totals"), inputs.aliases()
        ),
    }
    aggs = [
        F.count("*").alias("series_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    summaries = {
        dataset: df.groupBy("province").agg(*aggs) for dataset, df in series.items()
    }
    provinces = union_tagged(summaries, "dataset")
    return provinces.join(inputs.census(), "province", "left_anti").select(
        *provinces.columns
    )


def alias_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest census name within ``max_edits`` for each unmatched spelling in the case list.

    Matching ignores case and surrounding whitespace. Ties are broken by the name's sort order.
    """
    inputs = Inputs(spark, data_dir)
    census = inputs.census()
    normalised_name = plain_form("province").alias("form")
    unmatched_df = inputs.tally(inputs.table("case_reports")).join(
        census, "province", "left_anti"
    )
    unmatched_df = materialise(unmatched_df.select("*", normalised_name))
    census_names = census.groupBy(normalised_name).agg(
        F.min("province").alias("suggestion")
    )
    best_matches = (
        find_fuzzy_matches(
            unmatched_df.select("form").distinct(), census_names, max_edits
        )
        .join(census_names.withColumnRenamed("form", "candidate"), "candidate")
        .groupBy("form")
        .agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    )
    return look_up(unmatched_df, best_matches, ["form"]).select(
        "province", "n_rows", "best.suggestion", "best.distance"
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases transitively for each spelling in the case list, and detect cycles."""
    inputs = Inputs(spark, data_dir)
    chains = follow_chains(inputs.aliases()).withColumnRenamed("raw_name", "province")
    census_names = inputs.census().select(
        F.col("province").alias("resolved"), F.lit(True).alias("in_census")
    )
    has_no_alias = F.col("looped").isNull()
    return (
        _count_spellings(inputs.table("case_reports"))
        .join(chains, "province", "left")
        .withColumn(
            "resolved",
            F.when(has_no_alias, F.col("province")).otherwise(F.col("resolved")),
        )
        .withColumn("hops", F.when(has_no_alias, 0).otherwise(F.col("hops")))
        .transform(look_up, census_names, ["resolved"])
        .fillna(False, ["looped", "in_census"])
        .select("province", "resolved", "hops", "looped", "in_census", "n_rows")
    )


def name_variant_groups(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Group the spellings in all province tables, and label each group with its most frequent spelling.

    Groups are connected components. Two spellings are linked if one is an alias of the other, if they
    differ only in case and surrounding whitespace, or if they are one edit apart and both have
    at least ``min_length`` characters.
    """
    inputs = Inputs(spark, data_dir)
    names = reduce(
        DataFrame.union,
        (inputs.table(table).select("province") for table in PROVINCE_TABLES),
    )
    spellings = materialise(
        _count_spellings(names).withColumn("form", plain_form("province"))
    )

    normalised_names = spellings.select("province", "form")
    alias_edges = (
        inputs.aliases()
        .join(normalised_names.toDF("raw_name", "a"), "raw_name")
        .join(normalised_names.toDF("canonical_name", "b"), "canonical_name")
    )
    typo_edges = build_one_edit_edges(
        normalised_names.filter(F.length("form") >= min_length)
        .select("form")
        .distinct()
    )
    members = with_component(
        spellings, "form", typo_edges.unionByName(alias_edges.select("a", "b"))
    )

    groups = members.groupBy("component").agg(
        F.min_by("province", F.struct(-F.col("n_rows"), "province")).alias(
            "group_name"
        ),
        F.count("*").alias("spellings"),
    )
    return look_up(members, groups, ["component"]).select(
        "province", "n_rows", "group_name", "spellings"
    )


def _count_spellings(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.count("*").alias("n_rows"))
    )
