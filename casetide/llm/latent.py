"""Distributed matrix aggregation and a randomised SVD built on top of it."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casetide.llm.arrays import Batches, chunks

_BLOCK_VALUES = 1 << 12
_BLOCK_SCHEMA = "block INT, values BINARY"


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate ``df`` into an array of ``shape``, calling ``accumulate`` to add each batch in place.

    Each task computes a partial sum. The partial sums are merged block by block on the executors, so
    only the final result is collected to the driver.
    """

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(shape, np.float32)
        for chunk in chunks(batches):
            accumulate(chunk, partial_sum)
        blocks = np.split(
            partial_sum.ravel(),
            np.arange(_BLOCK_VALUES, partial_sum.size, _BLOCK_VALUES),
        )
        yield _blocks_to_record_batch(
            {block_id: block for block_id, block in enumerate(blocks) if block.any()}
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for block_id, values in zip(
                batch["block"].to_pylist(), batch["values"], strict=True
            ):
                totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                    values.as_buffer(), np.float32
                ).astype(float)
        yield _blocks_to_record_batch(totals)

    result = np.zeros(np.prod(shape), np.float32)
    partial_sums = df.mapInArrow(sum_partition, _BLOCK_SCHEMA).repartition("block")
    for block_id, values in partial_sums.mapInArrow(
        merge_partial_sums, _BLOCK_SCHEMA
    ).collect():
        result[block_id * _BLOCK_VALUES :][:_BLOCK_VALUES] = np.frombuffer(
            values, np.float32
        )
    return result.reshape(shape)


def right_singular_vectors(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    probe: np.ndarray,
    rank: int,
    passes: int = 1,
) -> np.ndarray:
    """Return up to ``rank`` leading right singular vectors of ``A`` as columns, without materialising ``A``.

    ``gram_matmul(X)`` returns ``A'A X`` and is called once per pass; ``probe`` is a random matrix with
    slightly more columns than ``rank``. All passes but the last are power iterations. The last product
    gives the Nystrom approximation of ``A'A`` (Halko, Martinsson and Tropp, 2011, section 5.4).
    """
    for _ in range(passes):
        basis = _orthonormalize(probe.astype(float))
        probe = gram_matmul(basis.astype(np.float32))
    return _orthonormalize(probe @ _inverse_sqrt(basis.T @ probe))[:, :rank].astype(
        np.float32
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return a tall matrix's left singular vectors by descending singular value, dropping negligible ones."""
    return matrix @ _inverse_sqrt(matrix.T @ matrix)


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    significant_indices = np.flatnonzero(
        eigenvalues > 1e-6 * eigenvalues.max(initial=0)
    )[::-1]
    return eigenvectors[:, significant_indices] / np.sqrt(
        eigenvalues[significant_indices]
    )


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = [block.astype(np.float32).tobytes() for block in blocks.values()]
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int32()),
            "values": pa.array(values, pa.binary()),
        }
    )
