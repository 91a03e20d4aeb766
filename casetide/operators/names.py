"""Map names through an alias table and find names that are missing from a dimension table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Either a mapping, or a table of raw_name and canonical_name with one row per raw name.
Aliases = DataFrame | Mapping[str, str] | None


def apply_aliases(df: DataFrame, column: str, aliases: Aliases) -> DataFrame:
    """Replace exact matches with their canonical names, non-transitively; other names are unchanged.

    There is no broadcast hint, so Spark broadcasts an alias table only if it is small enough.
    """
    if not isinstance(aliases, DataFrame):
        return df.replace(dict(aliases), subset=[column]) if aliases else df
    alias_lookup = aliases.select(
        F.col("raw_name").alias("_raw"), F.col("canonical_name").alias("_canonical")
    )
    return (
        df.join(alias_lookup, F.col(column) == F.col("_raw"), "left")
        .withColumn(column, F.coalesce("_canonical", column))
        .drop("_raw", "_canonical")
    )


def find_unmatched_names(
    series: DataFrame, dimension: DataFrame, name_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct names in ``series``, per ``group_by`` group, that have no match in ``dimension``."""
    return (
        series.select(*group_by, name_col)
        .distinct()
        .join(dimension, name_col, "left_anti")
        .select(*group_by, name_col)
    )


def summarise_unmatched(
    unmatched: DataFrame, name_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Build one warning message per group listing its sorted unmatched names; no rows if all matched.

    The message includes every name, so it suits low-cardinality columns such as country. For an
    unbounded set of names, use the DataFrame from :func:`find_unmatched_names` instead.
    """
    joined_names = F.array_join(F.sort_array(F.collect_list(name_col)), ", ")
    return (
        unmatched.groupBy(*group_by)
        .agg(
            F.count("*").alias("unmatched"),
            F.concat(joined_names, F.lit(" not matched.")).alias("message"),
        )
        .filter(F.col("unmatched") > 0)
    )
