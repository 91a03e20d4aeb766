"""Access to the raw input tables in a data directory and the cleaned versions shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import is_starred, plain_number, starred_number
from casetide.operators.names import apply_aliases
from casetide.operators.records import (
    count_by_day,
    last_report_of_day,
    filter_valid_rows,
)
from casetide.operators.wide import with_country
from casetide.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def aliases(self, kind: str = "province") -> DataFrame:
        return self.table("name_aliases").filter(F.col("kind") == kind).drop("kind")

    def census(self) -> DataFrame:
        """Return each province's population, summed over the age bands that are not suppressed."""
        return (
            self.table("province_census")
            .groupBy("province")
            .agg(F.sum("population").alias("population"))
        )

    def canonical(self, df: DataFrame) -> DataFrame:
        """Normalise province names with a single, non-recursive alias lookup."""
        return apply_aliases(df, "province", self.aliases())

    def cleaned(self, table_name: str) -> DataFrame:
        """Return the table's rows that have a province and a valid ``date``, with canonical province names."""
        return self.canonical(filter_valid_rows(self.table(table_name)))

    def tally(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Compute ``n_rows`` per canonical province and ``group_cols``, pre-aggregating before the alias lookup."""
        raw_counts = (
            df.filter(F.col("province").isNotNull())
            .groupBy("province", *group_cols)
            .count()
        )
        return (
            self.canonical(raw_counts)
            .groupBy("province", *group_cols)
            .agg(F.sum("count").alias("n_rows"))
        )

    def daily_cases(self) -> DataFrame:
        return count_by_day(self.table("case_reports"), self.aliases())

    def daily_deaths(self) -> DataFrame:
        return count_by_day(self.table("death_reports"), self.aliases())

    def recovery_reports(self) -> DataFrame:
        """Return valid recovery reports, with the total parsed into ``cumsum`` if it contains only digits."""
        return self.cleaned("recovered_totals").withColumn(
            "cumsum", plain_number("cumulative_recovered")
        )

    def daily_recovered(self) -> DataFrame:
        """Return the last parseable recovery total for each province and day."""
        return last_report_of_day(
            self.recovery_reports().filter(F.col("cumsum").isNotNull()), "cumsum"
        )

    def testing_reports(self) -> DataFrame:
        """Return valid testing reports, with the total as ``cumsum`` and ``flagged`` set if it has an asterisk."""
        return self.cleaned("testing_totals").withColumns(
            {
                "cumsum": starred_number("cumulative_testing"),
                "flagged": is_starred("cumulative_testing"),
            }
        )

    def world(self, *report_types: str) -> DataFrame:
        """Return the wide-format rows that have a ``country``, for the given report types (all by default)."""
        wide_df = self.table("world_totals")
        if report_types:
            wide_df = wide_df.filter(F.col("report").isin(*report_types))
        return with_country(wide_df, self.aliases("country"))
