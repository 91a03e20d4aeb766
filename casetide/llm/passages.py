"""Represent overlapping passages from a batch of texts as rows of a sparse TF-IDF matrix.

A passage is two adjacent blocks of terms, so any run up to one block long is fully contained in some
passage. Term frequency is the number of the passage's blocks containing the term, which dampens
repetition. IDF is computed over all blocks in the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetide.llm.arrays import (
    counts_to_bounds,
    owners,
    concat_ranges,
    sum_selected_rows,
    segment_sums,
)
from casetide.llm.latent import aggregate_array
from casetide.llm.texts import Spans, TextBuffer, terms

BLOCK_TERMS = 16

_BUCKETS = 1 << 18


def lowercase_terms(column: pa.Array) -> Spans:
    """Lowercase the texts and split them into terms."""
    return terms(TextBuffer(pc.utf8_lower(column)))


@dataclass(frozen=True)
class TermWeighting:
    """IDF weights for all terms by hash bucket, and the vocabulary of term hashes used as matrix columns."""

    idf: np.ndarray
    vocabulary: pd.Index


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed block-level IDF of each term hash bucket over the ``text`` column."""

    def accumulate_counts(chunk: pa.RecordBatch, counts: np.ndarray) -> None:
        term_spans = lowercase_terms(chunk["text"])
        hashes, bounds = _distinct_per_block(
            term_spans, term_spans.blocks(BLOCK_TERMS)[0]
        )
        counts[:-1] += np.bincount(_hash_to_bucket(hashes), minlength=_BUCKETS)
        counts[-1] += len(bounds) - 1

    counts = aggregate_array(texts, accumulate_counts, (_BUCKETS + 1,))
    return np.log1p((1 + counts[-1]) / (1 + counts[:-1]))


class Passages:
    """A sparse TF-IDF matrix that tracks each passage's source row (``text``), starting term offset and norm.

    Out-of-vocabulary terms have no column but still contribute to ``norms``.
    """

    def __init__(self, term_spans: Spans, weighting: TermWeighting):
        term_bounds, block_bounds = term_spans.blocks(BLOCK_TERMS)
        hashes, bounds = _distinct_per_block(term_spans, term_bounds)
        columns = weighting.vocabulary.get_indexer(hashes)
        self._columns = columns[columns >= 0]
        self._bounds = counts_to_bounds(segment_sums(columns >= 0, bounds))
        self._weights = weighting.idf[
            _hash_to_bucket(weighting.vocabulary.to_numpy()), None
        ]

        n_blocks = np.diff(block_bounds)
        n_passages = np.maximum(n_blocks - 1, 1)
        self.text = owners(counts_to_bounds(n_passages))
        self.start = BLOCK_TERMS * concat_ranges(0, n_passages)
        self._first = concat_ranges(block_bounds[:-1], n_passages)
        # Append an empty sentinel block to serve as the second block of single-block texts.
        self._bounds = np.append(self._bounds, self._bounds[-1])
        self._second = np.where(
            n_blocks[self.text] > 1, self._first + 1, block_bounds[-1]
        )
        squared_norms = np.append(
            segment_sums(
                weighting.idf[_hash_to_bucket(hashes)] ** 2, bounds, np.float32
            ),
            np.float32(0),
        )
        self.norms = np.sqrt(
            np.maximum(squared_norms[self._first] + squared_norms[self._second], 1e-12)
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix``, where the rows of ``A`` are the passage vectors divided by their norms."""
        blocks = sum_selected_rows(self._weights * matrix, self._columns, self._bounds)
        rows = blocks[self._first]
        rows += blocks[self._second]
        rows /= self.norms[:, None]
        return rows

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ matrix``."""
        scaled = matrix / self.norms[:, None]
        blocks = np.zeros((len(self._bounds) - 1, matrix.shape[1]), np.float32)
        blocks[self._first] = scaled
        blocks[self._second] += scaled
        column_block_keys = np.sort(self._columns << 32 | owners(self._bounds))
        bounds = np.searchsorted(
            column_block_keys, np.arange(len(self._weights) + 1) << 32
        )
        return self._weights * sum_selected_rows(
            blocks, column_block_keys & 0xFFFFFFFF, bounds
        )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _BUCKETS - 1).view(np.int64)


def _distinct_per_block(
    term_spans: Spans, term_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate term hashes within each block, returning the hashes and their block bounds."""
    mask = np.arange(BLOCK_TERMS) < np.diff(term_bounds)[:, None]
    padded_hashes = np.full(mask.shape, np.iinfo(np.uint64).max)
    padded_hashes[mask] = term_spans.hashes
    padded_hashes.sort(axis=1)
    mask[:, 1:] &= padded_hashes[:, 1:] != padded_hashes[:, :-1]
    return padded_hashes[mask], counts_to_bounds(mask.sum(axis=1))
