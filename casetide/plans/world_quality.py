"""Consistency checks across the three wide-format world reports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.names import apply_aliases
from casetide.operators.wide import date_at_position, find_date_columns, packed
from casetide.plans.inputs import Inputs
from casetide.presets import REPORTS

SUBREGION_KEYS = ["country", "province_state"]


def validate_world_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues that distort country totals, with one row per subregion, report and issue.

    A subregion may be missing from a report (``absent``), have a null country (``no_country``) or be
    duplicated (``repeated``). The remaining issues include the number of affected ``days`` and their
    ``first_date``: a total is null temporarily (``gap``) or through the end of the series (``stopped``),
    or deaths plus recoveries exceed confirmed cases (``outnumbered``).
    """
    inputs = Inputs(spark, data_dir)
    wide_df = inputs.table("world_totals").filter(F.col("report").isin(*REPORTS))
    date_columns = find_date_columns(wide_df)
    report_stats = F.struct(
        F.count("*").alias("n_rows"), packed(date_columns, "sum({})").alias("totals")
    )
    subregion_reports = (
        apply_aliases(
            wide_df.withColumnRenamed("country_region", "country"),
            "country",
            inputs.aliases("country"),
        )
        .groupBy(*SUBREGION_KEYS, "report")
        .agg(report_stats.alias("figures"))
        .groupBy(*SUBREGION_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("report", "figures"))).alias(
                "reports"
            )
        )
        .withColumn("report", F.explode(F.lit(list(REPORTS))))
        .withColumn("own", F.try_element_at("reports", "report"))
    )

    def find_days(predicate: Callable[[Column, Column], Column]) -> Column:
        return F.array_compact(
            F.transform(
                "own.totals", lambda total, day: F.when(predicate(total, day), day)
            )
        )

    def sum_outcomes(day: Column) -> Column:
        totals = (
            F.try_element_at("reports", F.lit(report))["totals"]
            for report in ("deaths", "recovered")
        )
        return sum(F.zeroifnull(F.get(total, day)) for total in totals)

    def flag_issue(issue: str, condition: Column, days: Column | None = None) -> Column:
        condition = condition if days is None else condition & (F.size(days) > 0)
        return F.when(
            condition,
            F.struct(
                F.lit(issue).alias("issue"), F.lit(days).cast("array<int>").alias("on")
            ),
        )

    is_present = F.col("own").isNotNull()
    last_non_null_day = F.coalesce(
        F.array_max(find_days(lambda total, _: total.isNotNull())), F.lit(-1)
    )
    issues = F.array(
        flag_issue("absent", ~is_present),
        flag_issue("no_country", is_present & F.col("country").isNull()),
        flag_issue("repeated", F.col("own.n_rows") > 1),
        flag_issue(
            "gap",
            is_present,
            find_days(lambda total, day: total.isNull() & (day < F.col("last_known"))),
        ),
        flag_issue(
            "stopped", is_present, find_days(lambda _, day: day > F.col("last_known"))
        ),
        flag_issue(
            "outnumbered",
            F.col("report") == "confirmed",
            find_days(lambda total, day: total < sum_outcomes(day)),
        ),
    )
    return (
        subregion_reports.withColumn("last_known", last_non_null_day)
        .select("report", *SUBREGION_KEYS, F.inline(F.array_compact(issues)))
        .withColumns(
            {
                "days": F.array_size("on").cast("long"),
                "first_date": date_at_position(date_columns, F.get("on", 0)),
            }
        )
        .drop("on")
    )
