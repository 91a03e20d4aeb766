"""Population lookups and per-capita rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions import per_million
from casetide.operators.groups import look_up


def with_population(series: DataFrame, population: DataFrame, *keys: str) -> DataFrame:
    """Left join ``population`` on ``keys``, returning one row per match and null for unmatched rows."""
    return look_up(series, population.select(*keys, "population"), keys)


def with_rates(
    series: DataFrame,
    population: DataFrame,
    join_key: str,
    measures: Sequence[str] = ("count", "cumsum"),
) -> DataFrame:
    """Add ``<measure>_per_MM`` columns. Apply this last so duplicate population keys cannot inflate totals."""
    rates = {f"{measure}_per_MM": per_million(measure) for measure in measures}
    return (
        with_population(series, population, join_key)
        .withColumns(rates)
        .drop("population")
    )


def add_supplements(population: DataFrame, supplements: DataFrame) -> DataFrame:
    """Append manually supplied population rows without deduplicating against existing names."""
    return population.unionByName(supplements.select(*population.columns))


def subtract_territories(
    population: DataFrame, supplements: DataFrame, join_key: str
) -> DataFrame:
    """Subtract each territory's population from its ``carved_from`` parent to avoid double counting."""
    territory_totals = supplements.groupBy(F.col("carved_from").alias(join_key)).agg(
        F.sum("population").alias("_carved")
    )
    remaining = F.col("population") - F.zeroifnull("_carved")
    return (
        population.join(territory_totals, join_key, "left")
        .withColumn("population", remaining)
        .drop("_carved")
    )
