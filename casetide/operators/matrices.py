"""Apply NumPy functions to array columns, for computations that iterate within a row."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits memory use per call, regardless of Spark's Arrow batch size.
_BATCH_SIZE = 256


def with_computed(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Sequence]],
    schema: str,
    *array_cols: str
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute`` on small batches of rows in a pandas UDF.

    ``compute`` receives each of the fixed-length ``array_cols`` as a matrix, with NaN for null elements,
    and returns one value per row for each new column.
    """

    @F.pandas_udf(schema)
    def compute_udf(*columns: pd.Series) -> pd.DataFrame:
        matrices = [np.stack(column.to_numpy()).astype(float) for column in columns]
        frames = []
        for start in range(0, len(matrices[0]), _BATCH_SIZE):
            result = compute(
                *(matrix[start : start + _BATCH_SIZE] for matrix in matrices)
            )
            frames.append(
                pd.DataFrame({name: list(values) for name, values in result.items()})
            )
        return pd.concat(frames, ignore_index=True)

    return df.withColumn("_computed", compute_udf(*array_cols)).select(
        *df.columns, "_computed.*"
    )
