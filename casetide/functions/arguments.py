"""Shared argument handling for column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def raise_where(
    condition: Column, message: str, text: ColumnOrName, otherwise: Column
) -> Column:
    """Fail the query on the first row matching ``condition``, with ``text`` in the error. Used by strict parsers."""
    return F.when(
        condition, F.raise_error(F.concat(F.lit(f"{message}: "), text))
    ).otherwise(otherwise)
