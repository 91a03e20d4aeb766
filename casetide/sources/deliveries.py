"""Split growing tables into numbered deliveries (batches) by arrival time and persist the cutoffs.

Each delivery is recorded before it is applied, so its number identifies the same rows on every rerun.
Rows that arrive later are assigned to new deliveries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from casetide.functions import as_instant
from casetide.sources.folders import Folder
from casetide.workspace import log

_MICROS_PER_DAY = 86_400_000_000
_MIN_TIMESTAMP_MICROS = -(1 << 63)


class DeliveryCutoff(NamedTuple):
    """A delivery's latest arrival time in epoch microseconds, and the cumulative checksum of all rows up to it."""

    through: int
    checksum: int


@dataclass(frozen=True)
class DeliveryPlan:
    """All deliveries recorded so far, and the output ``folder`` for the tables built from them."""

    folder: str
    arrival: str
    cuts: Sequence[DeliveryCutoff]

    def conditions(self) -> list[Column]:
        """Return one filter predicate per delivery, in delivery order."""
        arrival_micros = _to_epoch_micros(self.arrival)
        upper_bounds = [cutoff.through for cutoff in self.cuts]
        return [
            (arrival_micros > lower) & (arrival_micros <= upper)
            for lower, upper in zip(
                [_MIN_TIMESTAMP_MICROS, *upper_bounds], upper_bounds
            )
        ]

    def count_before(self, epoch_day: int) -> int:
        """Count the deliveries that end before ``epoch_day`` (days since the Unix epoch)."""
        return sum(cutoff.through < epoch_day * _MICROS_PER_DAY for cutoff in self.cuts)


def plan_deliveries(
    tables: Sequence[DataFrame],
    out_dir: str,
    batches: int,
    arrival: str = "received_at",
    cut_day: int | None = None,
) -> DeliveryPlan:
    """Load the deliveries recorded under ``out_dir`` and record up to ``batches`` more for newly arrived rows.

    New deliveries are split between days into roughly equal row counts, with an extra split before ``cut_day``.

    Inserts, updates or deletes within an already recorded time range cannot be applied incrementally.
    In that case, log a warning and redeliver all rows into a new ``rebuild-<n>`` folder.
    """
    spark = tables[0].sparkSession
    rebuild_count = sum(
        name.startswith("rebuild-") for name in Folder(spark, out_dir).names()
    )
    folder = f"{out_dir}/rebuild-{rebuild_count}" if rebuild_count else out_dir
    cutoffs = sorted(
        DeliveryCutoff(*map(int, name.split("_")))
        for name in Folder(spark, f"{folder}/_deliveries").names()
    )
    last_cutoff = cutoffs[-1] if cutoffs else DeliveryCutoff(_MIN_TIMESTAMP_MICROS, 0)

    daily_stats = _collect_daily_stats(tables, arrival, last_cutoff.through)
    if (
        sum(
            int(day.checksum)
            for day in daily_stats
            if day.through <= last_cutoff.through
        )
        != last_cutoff.checksum
    ):
        folder, cutoffs, last_cutoff = (
            f"{out_dir}/rebuild-{rebuild_count + 1}",
            [],
            DeliveryCutoff(_MIN_TIMESTAMP_MICROS, 0),
        )
        log.warning(
            "rows that were delivered earlier have changed: rebuilding in %s", folder
        )

    new_days = [day for day in daily_stats if day.through > last_cutoff.through]
    row_offsets = [0, *accumulate(day.n_rows for day in new_days)]
    batch_keys = [
        (
            offset * batches // row_offsets[-1],
            cut_day is not None and day.through >= cut_day * _MICROS_PER_DAY,
        )
        for offset, day in zip(row_offsets, new_days)
    ]
    for _, group in groupby(zip(batch_keys, new_days), key=lambda pair: pair[0]):
        for _, day in group:
            last_cutoff = DeliveryCutoff(
                day.through, last_cutoff.checksum + int(day.checksum)
            )
        Folder(spark, f"{folder}/_deliveries").touch(
            f"{last_cutoff.through}_{last_cutoff.checksum}"
        )
        cutoffs.append(last_cutoff)
    return DeliveryPlan(folder, arrival, cutoffs)


def _collect_daily_stats(
    tables: Sequence[DataFrame], arrival: str, cutoff_micros: int
) -> list[Row]:
    """Collect each day's latest arrival, row count and checksum in order, splitting the cutoff day at the cutoff."""
    hashed_dfs = [
        df.select(
            _to_epoch_micros(arrival).alias("clock"),
            F.xxhash64(*df.columns).alias("hash"),
        )
        for df in tables
    ]
    daily_stats = (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy(
            F.col("clock") - F.pmod("clock", F.lit(_MICROS_PER_DAY)),
            F.col("clock") > cutoff_micros,
        )
        .agg(
            F.max("clock").alias("through"),
            F.count("*").alias("n_rows"),
            F.sum(F.col("hash").cast("decimal(28)")).alias("checksum"),
        )
    )
    return sorted(daily_stats.select("through", "n_rows", "checksum").collect())


def _to_epoch_micros(arrival: str) -> Column:
    return F.unix_micros(as_instant(arrival))
