"""Compute global prefix sums without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casetide.operators.groups import get_shuffle_partitions
from casetide.workspace import materialise


def with_totals_before(
    df: DataFrame, order_by: Sequence[str], **value_columns: Column
) -> DataFrame:
    """Add a column per keyword argument with its exclusive prefix sum, ordered by ``order_by``.

    Rows are range-partitioned, one range per shuffle partition. Only the partition totals go through a single task.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    range_partitioned = df.withColumns(value_columns).repartitionByRange(
        n_partitions, *order_by
    )
    with_partition_ids = materialise(
        range_partitioned.withColumn("_range", F.spark_partition_id())
    )

    def sum_preceding_rows(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.zeroifnull(F.sum(name).over(preceding_window))
            for name in value_columns
        }

    totals = with_partition_ids.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    offsets = totals.withColumns(sum_preceding_rows(Window.orderBy("_range"))).select(
        "_range", F.struct(*value_columns).alias("_offset")
    )
    local_sums = sum_preceding_rows(Window.partitionBy("_range").orderBy(*order_by))
    return (
        with_partition_ids.repartitionById(n_partitions, "_range")
        .join(F.broadcast(offsets), "_range")
        .withColumns(
            {
                name: F.col("_offset")[name] + local_sum
                for name, local_sum in local_sums.items()
            }
        )
        .drop("_range", "_offset")
    )
