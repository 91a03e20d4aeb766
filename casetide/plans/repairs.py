"""Repair reported recovery totals so that daily counts sum to them."""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.groups import spread
from casetide.operators.series import date_window
from casetide.period import Period
from casetide.plans.inputs import Inputs
from casetide.presets import OUTBREAK_PERIOD


def interpolate_missing_totals(
    spark: SparkSession, data_dir: str, period: Period = OUTBREAK_PERIOD
) -> DataFrame:
    """Return one row per day from each province's first to last total, linearly interpolating gaps."""
    observed_df = Inputs(spark, data_dir).daily_recovered().where(period.contains())
    window = date_window(["province"])
    span_days = F.coalesce(F.datediff("date", F.lag("date").over(window)), F.lit(1))
    slope = F.zeroifnull((F.col("cumsum") - F.lag("cumsum").over(window)) / span_days)
    day_offset = F.col("back")
    return (
        observed_df.withColumns({"span": span_days, "count": slope})
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "province",
            F.date_sub("date", day_offset).alias("date"),
            (day_offset == 0).alias("observed"),
            (F.col("cumsum") - day_offset * F.col("count")).alias("cumsum"),
            "count",
        )
    )


def monotone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's totals with their non-decreasing least-squares (isotonic) fit."""

    @F.pandas_udf("array<double>")
    def fit(totals: pd.Series) -> pd.Series:
        return totals.map(lambda values: fit_isotonic_regression(values.tolist()))

    # There is one total per day, so each province's array size is bounded by the date range.
    daily_totals = F.sort_array(F.collect_list(F.struct("date", "cumsum")))
    by_province = spread(Inputs(spark, data_dir).daily_recovered(), "province").groupBy(
        "province"
    )
    arrays_df = by_province.agg(
        daily_totals["date"].alias("date"), daily_totals["cumsum"].alias("cumsum")
    )
    fitted_df = arrays_df.withColumn("fitted", fit("cumsum"))
    return fitted_df.select(
        "province", F.inline(F.arrays_zip("date", "cumsum", "fitted"))
    )


def fit_isotonic_regression(values: Iterable[int]) -> list[float]:
    """Fit a non-decreasing sequence using the pool adjacent violators algorithm (PAVA)."""
    blocks: list[tuple[int, int]] = []
    for total in values:
        size = 1
        while blocks and blocks[-1][0] * size > total * blocks[-1][1]:
            prev_total, prev_size = blocks.pop()
            total, size = total + prev_total, size + prev_size
        blocks.append((total, size))
    return [total / size for total, size in blocks for _ in range(size)]
