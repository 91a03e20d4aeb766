"""Finding, naming and adding columns."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """A column name made safe for SQL, whatever dots, slashes or spaces it holds."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(rows: DataFrame, names: Iterable[str], what: str) -> None:
    """Raise unless ``rows`` has all the named columns."""
    if absent := sorted(set(names) - set(rows.columns)):
        raise ValueError(f"{what} lacks the columns {absent}")


def select_by_position(rows: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Keep and name columns by zero-based position; negatives count from the end."""
    return rows.select(
        *(
            F.col(quote_identifier(rows.columns[at])).alias(name)
            for name, at in positions.items()
        )
    )


def rename_by_pattern(rows: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace a regular expression in every column name. Raises if two names become the same."""
    names = [re.sub(pattern, replacement, name) for name in rows.columns]
    if clashes := sorted(name for name, uses in Counter(names).items() if uses > 1):
        raise ValueError(
            f"renaming {pattern!r} to {replacement!r} makes these names ambiguous: {clashes}"
        )
    return rows.toDF(*names)


def with_evaluated(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``withColumn`` for a costly expression that must be computed here, once per row.

    Catalyst copies an ordinary projection into every filter and lambda that uses it, and pushes
    those filters below aggregations. It does not look through a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def with_required(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a parsed column and keep the rows on which it has a value."""
    return with_evaluated(rows, name, value).filter(F.col(name).isNotNull())


def union_tagged(tables: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Stack tables by column name, under a first column ``tag`` that names each row's table."""
    tagged = [rows.select(F.lit(name).alias(tag), "*") for name, rows in tables.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
