"""An inclusive date range."""

import datetime as dt
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive. Day offsets are zero-based from ``start``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse an ISO date interval such as ``2024-01-01/2024-03-31``."""
        start, end = map(dt.date.fromisoformat, text.split("/"))
        return cls(start, end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def steps(self, step_days: int) -> int:
        """Return the number of intervals of ``step_days`` days needed to cover the period."""
        return math.ceil(self.days / step_days)

    def dates(self) -> list[dt.date]:
        return [
            self.start + dt.timedelta(days=day_offset)
            for day_offset in range(self.days)
        ]

    def contains(self, date: str = "date") -> Column:
        return F.col(date).between(self.start, self.end)

    def day_of(self, date: Column | str = "date") -> Column:
        return F.datediff(date, F.lit(self.start))

    def date_of(self, day_offset: Column | str) -> Column:
        return F.date_add(F.lit(self.start), day_offset)
