"""Shards of roughly equal size, clustered along a Hilbert curve over several metadata columns.

Each column is quantised by rank, the documents are sorted by the Hilbert index of their cell, and the
sorted rows are split into runs, one per file. A run covers a compact region of the space, so the file's
min/max statistics enable data skipping for a filter on any of the columns.

Run boundaries are computed from metadata alone. The texts are then shuffled once, directly to their runs.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.llm.documents import KEY, unwrap_documents, wrap_documents
from casetide.llm.hilbert import hilbert_index
from casetide.llm.prefix_sums import with_totals_before
from casetide.llm.shared import SelfContainedBroadcast
from casetide.operators.groups import get_shuffle_partitions
from casetide.workspace import materialise, resolve_output_dir

DOC_HEADER_BYTES = 8

_SORT_KEY = ["home", "digest", *KEY]
# Caps the size of the runs table, which is broadcast to every task. Past this limit, the files get larger instead.
_MAX_RUNS = 1_000_000


def stored_size(text: Column | str) -> Column:
    """Return a document's size in bytes: the UTF-8 length of its text (0 for null) plus a header."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + DOC_HEADER_BYTES


def write_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    path: str | None = None,
    bits: int = 8,
    file_bytes: int = 128 << 20,
    max_broadcast_groups: int = 1_000_000,
) -> DataFrame:
    """Write all rows to ``n_shards`` directories under the new directory ``path``, and return the written rows.

    Each of the ``dimensions`` is split into up to ``2**bits`` equal-frequency bins. Adds the columns ``shard``,
    ``slot`` (contiguous 0-based position in the shard) and ``displaced``, replacing any with the same names.

    Duplicate texts are co-located in one shard, so that a shard can be held out. They are placed at their
    lowest cell; copies from other cells are flagged ``displaced`` and written to separate files, so they do not
    widen other files' min/max ranges. A shard deviates from its target size by at most the largest duplicate
    group, and a group larger than the target size is split like any other rows. Up to ``max_broadcast_groups``
    groups are broadcast; any more require a second shuffle of the texts, with the same result.

    Nulls sort first in each dimension, a null text is treated as empty, and ties are broken by id, nulls last.
    Every row is written; rows with the same id and text are adjacent. Empty input gives empty output.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "shards must be positive, and the dimensions must have 1 to 63 bits in all"
        )
    spark = docs.sparkSession
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    keyed_docs = wrap_documents(docs).withColumns(
        {
            "size": stored_size("text"),
            "digest": F.xxhash64(F.coalesce("text", F.lit(""))),
            **{
                axis: F.col("rest")[name]
                for axis, name in zip(axes, dimensions, strict=True)
            },
        }
    )
    metadata = materialise(keyed_docs.drop("text", "rest"))
    n_rows, n_bytes = metadata.select(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    shard_bytes = max(n_bytes, 1) / n_shards
    runs_per_shard = ceil(
        min(max(n_bytes / file_bytes, get_shuffle_partitions(spark)), _MAX_RUNS)
        / n_shards
    )

    curve_index = _build_curve_index(metadata, axes, n_rows, bits)
    groups = materialise(
        _find_duplicate_groups(metadata.withColumn("curve", curve_index))
    )
    groups = F.broadcast(groups) if groups.count() <= max_broadcast_groups else groups

    def colocate_duplicates(df: DataFrame) -> DataFrame:
        joined = df.join(groups, "digest", "left").withColumn("curve", curve_index)
        return joined.withColumn("home", F.coalesce("home", "curve"))

    runs = materialise(
        _compute_run_boundaries(
            colocate_duplicates(metadata), shard_bytes, n_shards, runs_per_shard
        )
    )
    offset_in_run = (
        F.row_number().over(Window.partitionBy("run").orderBy(*_SORT_KEY, "curve")) - 1
    )
    partitioned = (
        colocate_duplicates(keyed_docs)
        .select(*_SORT_KEY, "curve", "text", "rest", _lookup_run(runs).alias("run"))
        .repartitionById(n_shards * runs_per_shard, "run")
        .join(F.broadcast(runs.select("run", "shard", "first_slot")), "run")
        .withColumn("slot", F.col("first_slot") + offset_in_run)
    )
    output = unwrap_documents(
        partitioned,
        docs.columns,
        shard=F.col("shard"),
        slot=F.col("slot"),
        displaced=F.col("home") != F.col("curve"),
    )
    path = resolve_output_dir(spark, path, "shards")
    output.sortWithinPartitions("shard", "displaced", "slot").write.partitionBy(
        "shard", "displaced"
    ).parquet(path)
    return spark.read.schema(output.schema).parquet(path)


def _build_curve_index(
    df: DataFrame, axes: Sequence[str], n_rows: int, bits: int
) -> Column:
    """Build the Hilbert index column. Each value is binned by its mid-rank among all rows."""
    axis_structs = [
        F.struct(
            F.lit(index).alias("axis"),
            *(
                F.when(F.lit(axis == active_axis), F.col(axis)).alias(axis)
                for axis in axes
            ),
        )
        for index, active_axis in enumerate(axes)
    ]
    value_counts = (
        df.select(F.inline(F.array(*axis_structs))).groupBy("axis", *axes).count()
    )
    rank = F.col("before") - F.col("axis").cast("long") * n_rows + F.col("count") / 2
    lower_bounds = (
        with_totals_before(value_counts, ["axis", *axes], before=F.col("count"))
        .groupBy("axis", F.floor(rank / max(n_rows, 1) * 2**bits).alias("cell"))
        .agg(*(F.min(axis).alias(axis) for axis in axes))
        .toArrow()
        .sort_by("cell")
    )
    axis_bins = [lower_bounds.select([axis, "cell"]).drop_null() for axis in axes]
    axis_bins = [
        (bins[0].to_numpy(), np.append(0, bins["cell"].to_numpy()))
        for bins in axis_bins
    ]

    @F.arrow_udf("long")
    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        cells = np.zeros((len(columns), len(columns[0])), np.int64)
        for cell, column, (edges, bin_ids) in zip(
            cells, columns, axis_bins, strict=True
        ):
            non_null = column.drop_null().to_numpy(zero_copy_only=False)
            cell[column.is_valid().to_numpy(zero_copy_only=False)] = bin_ids[
                np.searchsorted(edges, non_null, "right")
            ]
        return pa.array(hilbert_index(cells, bits))

    return compute_curve_index(*axes)


def _find_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return each group of duplicate texts with its lowest curve index (``home``), total size and first key."""
    return (
        df.groupBy("digest")
        .agg(
            F.min("curve").alias("home"),
            F.sum("size").alias("group_size"),
            F.min(F.struct(*KEY)).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )


def _compute_run_boundaries(
    df: DataFrame, shard_bytes: float, n_shards: int, runs_per_shard: int
) -> DataFrame:
    """Return each non-empty ``run`` with its ``shard``, its ``first_slot`` and the sort key of its ``first`` row."""
    aggregates = F.sum("size").alias("size"), F.count("*").alias("copies")
    documents = df.groupBy(*_SORT_KEY, "group_size", "first").agg(*aggregates)

    # A group that fits in one shard puts all its weight on its first document, and its midpoint determines the shard.
    fits_in_shard = F.coalesce(F.col("group_size") <= shard_bytes, F.lit(False))
    unit_size = F.when(fits_in_shard, F.col("group_size")).otherwise(F.col("size"))
    weight = F.when(fits_in_shard & (F.struct(*KEY) != F.col("first")), 0).otherwise(
        unit_size
    )
    shard = F.least(
        F.floor((F.col("weight_before") + weight - unit_size / 2) / shard_bytes),
        F.lit(n_shards - 1),
    ).cast("int")
    run = F.floor(F.col("bytes_before") / shard_bytes * runs_per_shard)
    run = F.least(
        F.greatest(run, shard * runs_per_shard), (shard + 1) * runs_per_shard - 1
    ).cast("int")

    prefix_sum_cols = {
        "weight_before": weight,
        "bytes_before": F.col("size"),
        "rows_before": F.col("copies"),
    }
    return (
        with_totals_before(documents, _SORT_KEY, **prefix_sum_cols)
        .groupBy(shard.alias("shard"), run.alias("run"))
        .agg(
            F.min(F.struct(*_SORT_KEY)).alias("first"),
            F.min("rows_before").alias("rows_before"),
        )
        .withColumn(
            "first_slot",
            F.col("rows_before")
            - F.min("rows_before").over(Window.partitionBy("shard")),
        )
    )


def _lookup_run(runs: DataFrame) -> Column:
    """Look up each row's run by binary search over the runs' first sort keys (one key per output file)."""
    boundaries = runs.select("run", "first.*").toArrow().sort_by("run")
    broadcast_runs = SelfContainedBroadcast(
        runs.sparkSession,
        (
            boundaries["run"].to_numpy(),
            _encode_sort_keys([boundaries[name] for name in _SORT_KEY]),
        ),
    )

    @F.arrow_udf("int")
    def find_run_id(*key: pa.Array) -> pa.Array:
        run_ids, first_keys = broadcast_runs.value
        return pa.array(
            run_ids[np.searchsorted(first_keys, _encode_sort_keys(key), "right") - 1]
        )

    return find_run_id(*_SORT_KEY)


def _encode_sort_keys(columns: Sequence[pa.Array]) -> np.ndarray:
    """Encode rows of integers as order-preserving byte strings."""
    unsigned = np.column_stack([column.to_numpy() for column in columns]).view(
        np.uint64
    ) ^ np.uint64(1 << 63)
    return unsigned.astype(">u8").view(f"S{8 * len(columns)}").ravel()
