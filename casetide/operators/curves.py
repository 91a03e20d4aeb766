"""Dense curves: an entity's counts over a period as a single zero-filled array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.period import Period


def build_curves(
    counts: DataFrame, period: Period, key: str = "province", step_days: int = 1
) -> DataFrame:
    """Return one row per entity with data in the period, holding its ``curve`` and the curve's ``total``.

    The curve has one element per ``step_days`` days, so its length is bounded by the period.
    """
    num_steps = period.steps(step_days)
    step = (period.day_of() / step_days).cast("int").alias("step")
    step_counts = (
        counts.filter(period.contains())
        .groupBy(key, step)
        .agg(F.sum("count").alias("count"))
    )

    zero_map = F.map_from_arrays(
        F.sequence(F.lit(0), F.lit(num_steps - 1)), F.array_repeat(F.lit(0), num_steps)
    )
    count_map = F.map_from_entries(F.collect_list(F.struct("step", "count")))
    filled_map = F.map_zip_with(
        zero_map, count_map, lambda _, zero, count: F.coalesce(count, zero)
    )
    curve = F.sort_array(F.map_entries(filled_map))["value"]
    return step_counts.groupBy(key).agg(
        curve.alias("curve"), F.sum("count").alias("total")
    )


def densify_daily_counts(
    counts: DataFrame, period: Period, key: str = "province"
) -> DataFrame:
    """Return ``day``, ``date`` and a zero-filled ``count`` for every day, for each entity with data in the period."""
    daily_counts = build_curves(counts, period, key).select(
        key, F.posexplode_outer("curve").alias("day", "count")
    )
    return daily_counts.withColumn("date", period.date_of("day"))
