"""Skew-tolerant per-key selection, joins and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.workspace import is_local

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    A local session with no explicit setting uses its core count instead: unlike a cluster, it cannot scale out.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition, round-robin or by ``keys``, before a step that multiplies rows or is expensive per row.

    Adaptive query execution (AQE) sizes partitions by their bytes before that step and would coalesce
    them into too few tasks. An explicit partition count prevents this.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Partial aggregation means that each task shuffles only one row per key.
    """
    value_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*value_cols)).alias("_winner"))
    return latest.select(*keys, "_winner.*").select(*rows.columns)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so no single
    partition receives all the rows of a hot key.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def look_up(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the lookup table ``facts`` onto ``rows``, whose join keys may be skewed.

    Spark broadcasts the lookup table if it is small enough. Otherwise AQE splits the skewed
    partition, which it can do only if both sides come directly from a shuffle. The rebalance hint
    ensures this even when the lookup table was just aggregated by the same keys.
    """
    return rows.join(facts.hint("rebalance"), list(keys), how)


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a whole-table aggregate as a scalar subquery, usable in expressions on any DataFrame."""
    return rows.select(aggregate).scalar()
