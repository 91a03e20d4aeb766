"""Parse manually entered numbers and compute per-capita rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.functions.arguments import ColumnOrName, as_column


def plain_number(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 15 digits as a long; return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{1,15}\z"), text.try_cast("long"))


def grouped_number(text: ColumnOrName) -> Column:
    """Like :func:`plain_number`, but allow commas as thousands separators."""
    return plain_number(F.replace(text, F.lit(",")))


def starred_number(text: ColumnOrName) -> Column:
    """Like :func:`grouped_number`, but allow one trailing ``*``."""
    return plain_number(F.regexp_replace(text, r",|\*\z", ""))


def is_starred(text: ColumnOrName) -> Column:
    """Return whether a value ends with ``*``, which flags a change in counting methodology. Never null."""
    return F.coalesce(as_column(text).endswith("*"), F.lit(False))


def per_million(
    value: ColumnOrName, population: ColumnOrName = "population", per: float = 1e6
) -> Column:
    """Return the rate per ``per`` residents (one million by default), or null if the population is null or 0."""
    return F.try_divide(value, population) * per
