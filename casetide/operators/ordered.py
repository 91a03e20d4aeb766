"""Skew-aware window operations over groups of unbounded size.

A window sends each group to one task. That is fine for one row per calendar day, but not for raw
reports, where a single province or case can have any number of rows. :func:`apply_ordered` computes
group sizes first. Non-skewed keys use regular windows. Hot keys are split into contiguous, evenly
sized slices; windows run within each slice, and one aggregate row per slice carries values across
slice boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casetide.operators.groups import get_shuffle_partitions
from casetide.workspace import materialise

# Groups with at most this many rows are never split. The session config overrides the default.
HOT_GROUP_ROWS_KEY = "casetide.hotGroupRows"
HOT_GROUP_ROWS = 20_000

# Slices are hash-partitioned, so keep them small enough to distribute evenly across tasks.
_SLICES_PER_PARTITION = 16
_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class Fold:
    """An aggregate function and a combiner for two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Fold(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MIN = Fold(F.min, F.least)
MAX = Fold(F.max, F.greatest)


@dataclass(frozen=True)
class OrderedWindow:
    """Window operations partitioned by ``keys`` and sorted ascending by ``order``, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the previous row (lag); null on each key's first row."""
        return self._with_neighbour(df, name, value, offset=1)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the next row (lead); null on each key's last row."""
        return self._with_neighbour(df, name, value, offset=-1)

    def with_running(
        self, df: DataFrame, name: str, fold: Fold, value: Column
    ) -> DataFrame:
        """Add the running aggregate of ``value``, including the current row."""
        return self._with_fold(df, name, fold, value, through=Window.currentRow)

    def with_earlier(
        self, df: DataFrame, name: str, fold: Fold, value: Column
    ) -> DataFrame:
        """Add the aggregate of ``value`` over all preceding rows; null on each key's first row."""
        return self._with_fold(df, name, fold, value, through=-1)

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.with_running(df, name, SUM, F.lit(1))

    def _window(self) -> WindowSpec:
        partition_cols = [*self.keys, _SLICE_COLUMN] if self.sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _with_neighbour(
        self, df: DataFrame, name: str, value: Column, offset: int
    ) -> DataFrame:
        local_value = F.lag(value, offset).over(self._window())
        if not self.sliced:
            return df.withColumn(name, local_value)
        is_boundary = F.lag(_SLICE_COLUMN, offset).over(self._window()).isNull()
        boundary_fold, direction = (MAX, F.asc) if offset > 0 else (MIN, F.desc)
        df = self._with_carried(
            df, boundary_fold, F.struct(*self.order, value.alias("_value")), direction
        )
        return df.withColumn(
            name,
            F.when(is_boundary, F.col(_CARRY_COLUMN)["_value"]).otherwise(local_value),
        ).drop(_CARRY_COLUMN)

    def _with_fold(
        self, df: DataFrame, name: str, fold: Fold, value: Column, through: int
    ) -> DataFrame:
        local_agg = fold.aggregate(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, through)
        )
        if not self.sliced:
            return df.withColumn(name, local_agg)
        df = self._with_carried(df, fold, value, F.asc)
        return df.withColumn(name, fold.combine(F.col(_CARRY_COLUMN), local_agg)).drop(
            _CARRY_COLUMN
        )

    def _with_carried(
        self,
        df: DataFrame,
        fold: Fold,
        value: Column,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Add the aggregate of ``value`` over the key's preceding slices, ordered by ``direction``."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        slice_window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE_COLUMN))
        prefix_agg = fold.aggregate(F.col(_CARRY_COLUMN)).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            df.groupBy(*slice_keys)
            .agg(fold.aggregate(value).alias(_CARRY_COLUMN))
            .withColumn(_CARRY_COLUMN, prefix_agg)
        )
        # Safe to broadcast: one row per (hot key, slice), bounded by a fixed multiple of the shuffle partition count.
        return df.join(F.broadcast(carry_df), slice_keys)


def apply_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, OrderedWindow], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to each key's ordered rows, splitting hot keys across tasks to avoid skew.

    ``transform`` must preserve its input columns for as long as it uses the window. Group sizes are
    computed eagerly, from ``df`` or from ``sized_by``, a cheaper DataFrame with equally large groups.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    group_sizes = (
        (df if sized_by is None else sized_by)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .count()
    )
    max_group_size, total_rows = group_sizes.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    skew_threshold = max(
        total_rows / num_partitions,
        int(spark.conf.get(HOT_GROUP_ROWS_KEY, str(HOT_GROUP_ROWS))),
    )
    if max_group_size <= skew_threshold:
        return transform(df, OrderedWindow(keys, order_by))

    # Safe to broadcast: each hot key exceeds the average partition size, so there are fewer of them than partitions.
    hot_keys = F.broadcast(
        materialise(group_sizes.filter(F.col("count") > skew_threshold).select(*keys))
    )
    sliced_df = _assign_slices(
        df.join(hot_keys, list(keys), "left_semi"),
        [*keys, *order_by],
        skew_threshold / _SLICES_PER_PARTITION,
    )
    hot_result = transform(sliced_df, OrderedWindow(keys, order_by, sliced=True)).drop(
        _SLICE_COLUMN
    )
    return transform(
        df.join(hot_keys, list(keys), "left_anti"), OrderedWindow(keys, order_by)
    ).unionByName(hot_result)


def _assign_slices(
    df: DataFrame, order_by: Sequence[str], slice_size: float
) -> DataFrame:
    """Assign ascending slice IDs to runs of at most ``slice_size`` consecutive rows.

    The sort's range boundaries come from sampling, so the IDs are materialised before use to keep them stable.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        _SLICE_COLUMN, F.monotonically_increasing_id()
    )
    return materialise(
        sorted_df.withColumn(
            _SLICE_COLUMN,
            F.col(_SLICE_COLUMN) - F.col(_SLICE_COLUMN) % math.ceil(slice_size),
        )
    )
