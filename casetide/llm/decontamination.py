"""Detect quoted or paraphrased benchmark items in documents using latent semantic retrieval.

1. Documents and items are split into passages and weighted by TF-IDF over the whole corpus. The
   vocabulary is limited to the items' terms, as no other term contributes to a dot product with an item.
2. A randomised SVD of all passages gives the latent space. The benchmark and the corpus get equal total
   weight, so the space distinguishes the items regardless of corpus size.
3. Every document passage is compared with the item passages by cosine similarity in that space.
   A short quotation of common terms can have any similarity, so n-grams are also looked up by hash.
4. Each hit is verified by checking its context for the item's answer and for the longest common
   subsequence with the item.

Each step is one scan. No text is shuffled, and only matrices of a bounded size are collected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.arrays import (
    ROW_BYTES,
    counts_to_bounds,
    chunks,
    owners,
    concat_ranges,
    run_bounds,
)
from casetide.llm.documents import unwrap_documents, wrap_documents
from casetide.llm.hashing import run_hashes
from casetide.llm.latent import right_singular_vectors, aggregate_array
from casetide.llm.passages import (
    BLOCK_TERMS,
    Passages,
    TermWeighting,
    lowercase_terms,
    inverse_frequencies,
)
from casetide.llm.shared import SelfContainedBroadcast
from casetide.llm.texts import Spans

_LEAKS_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, overlap: DOUBLE, answer_found: BOOLEAN>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "overlap": pa.float64(), "answer_found": pa.bool_()}
)
_CHUNK_BYTES = 1 << 18
_OVERSAMPLING = 8
_COSINE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class SearchConfig:
    """Candidate retrieval settings.

    The latent space has up to ``rank`` dimensions and takes ``passes`` scans to fit. A hit must reach
    ``min_cosine``, relative to the maximum similarity an item passage can have within a longer one. Items
    are processed in blocks of about ``block_bytes`` to bound memory; each block needs its own scans.

    These settings only affect retrieval of paraphrased items. Quotations are found regardless of similarity.
    """

    rank: int = 192
    passes: int = 1
    min_cosine: float = 0.25
    block_bytes: int = 1 << 19


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a candidate as a leak. Case, punctuation and whitespace are ignored.

    An item is quoted if it appears in full or for ``min_quoted_terms`` consecutive terms. It is paraphrased
    if at least ``min_reworded_terms`` of its terms occur in order and cover ``min_overlap`` of it, or
    ``min_overlap_with_answer`` if its answer is also present. An item without an answer uses its last
    ``closing_terms`` terms instead, and an item with fewer than ``min_item_terms`` terms never matches.
    """

    min_quoted_terms: int = 13
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_reworded_terms: int = 9
    min_item_terms: int = 4
    closing_terms: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Add a ``leaks`` array (``item_id``, ``overlap``, ``answer_found``) and a ``contaminated`` flag to each row.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an ``answer``. The new columns
    replace existing columns with the same names.

    Each row is evaluated independently on its full text, regardless of its id. Null and empty texts are
    clean, null and empty items match nothing, and items are deduplicated. With an empty benchmark all
    rows are clean; empty input returns an empty result.
    """
    text = F.make_valid_utf8("text").alias("text")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), text, answer.cast("string").alias("answer")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws("", "text", "answer")) + ROW_BYTES
    n_blocks = ceil(
        (items.select(F.sum(item_bytes)).first()[0] or 0) / config.block_bytes
    )

    corpus = docs.select(text)
    idf = inverse_frequencies(corpus)
    leak_arrays = [F.array().cast(_LEAKS_SCHEMA)]
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_id
        ).toArrow()
        if block.num_rows:
            block = block.sort_by([(name, "ascending") for name in items.columns])
            leak_arrays.append(
                _detect_leaks(
                    text,
                    SelfContainedBroadcast(
                        docs.sparkSession,
                        _BenchmarkIndex(block, corpus, idf, config, criteria),
                    ),
                )
            )
    leaks = F.sort_array(reduce(F.concat, leak_arrays))
    return docs.withColumn("leaks", leaks).withColumn(
        "contaminated", F.size("leaks") > 0
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all input columns."""
    return unwrap_documents(
        find_leaks(wrap_documents(docs), benchmark, config, criteria).where(
            ~F.col("contaminated")
        ),
        docs.columns,
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length. Bit-parallel: each dynamic programming row is one integer."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for term in right:
        matches = row & position_masks.get(term, 0)
        row = (row + matches | row - matches) & full_mask
    return len(left) - row.bit_count()


class _QuotationIndex:
    """Hash index of the shortest n-grams that count as quoting a benchmark item."""

    def __init__(self, items: Spans, criteria: LeakCriteria):
        widths = np.minimum(items.counts, criteria.min_quoted_terms)
        counts = np.where(
            items.counts >= max(criteria.min_item_terms, 1),
            items.counts - widths + 1,
            0,
        )
        item_indexes = owners(counts_to_bounds(counts))
        offsets = concat_ranges(0, counts)
        starts = items.bounds[item_indexes] + offsets
        hashes = run_hashes(items.hashes, starts, starts + widths[item_indexes])
        order = np.argsort(hashes, kind="stable")
        order = order[run_bounds(hashes[order], item_indexes[order])[:-1]]
        self._hashes = pd.Index(np.unique(hashes))
        self._bounds = run_bounds(hashes[order])
        self._items = item_indexes[order]
        self._offsets = offsets[order]
        self._widths = np.unique(widths[item_indexes])

    def candidates(self, doc_terms: Spans) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, term offset where the item would start) for n-gram matches."""
        for width in self._widths:
            starts = doc_terms.windows(width)
            ngram_ids = self._hashes.get_indexer(
                run_hashes(doc_terms.hashes, starts, starts + width)
            )
            starts = starts[ngram_ids >= 0]
            ngram_ids = ngram_ids[ngram_ids >= 0]
            counts = self._bounds[ngram_ids + 1] - self._bounds[ngram_ids]
            starts = np.repeat(starts, counts)
            hits = concat_ranges(self._bounds[ngram_ids], counts)
            doc_indexes = np.searchsorted(doc_terms.bounds, starts, "right") - 1
            matches = np.column_stack(
                [
                    doc_indexes,
                    self._items[hits],
                    starts - doc_terms.bounds[doc_indexes] - self._offsets[hits],
                ]
            )
            yield from map(tuple, np.unique(matches, axis=0).tolist())


class _BenchmarkIndex:
    """Index of one block of benchmark items, embedded in a latent space shared with the corpus."""

    def __init__(
        self,
        items: pa.Table,
        corpus: DataFrame,
        idf: np.ndarray,
        config: SearchConfig,
        criteria: LeakCriteria,
    ):
        self._min_cosine = config.min_cosine
        self._evidence = criteria
        texts, answers = (
            lowercase_terms(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self._ids = items["item_id"].to_pylist()
        self._terms, self._answers = (
            np.split(terms.hashes, terms.bounds[1:-1]) for terms in (texts, answers)
        )
        self._weighting = TermWeighting(idf, pd.Index(np.unique(texts.hashes)))
        self._items = Passages(texts, self._weighting)
        self._quotations = _QuotationIndex(texts, criteria)
        self._basis = _fit_latent_basis(corpus, self._items, self._weighting, config)

        # Divide by the squared norm to compensate for the part of a passage lost in the projection.
        embeddings = self._items.times(self._basis)
        self._directions = embeddings / np.maximum(
            (embeddings**2).sum(axis=1, keepdims=True), 1e-6
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        doc_terms = lowercase_terms(texts)
        candidates = {
            *self._candidates(Passages(doc_terms, self._weighting)),
            *self._quotations.candidates(doc_terms),
        }
        best_matches: list[dict[int, tuple[float, bool]]] = [{} for _ in texts]
        for doc_index, item_index, start in candidates:
            if result := self._check(
                item_index,
                _get_context_terms(
                    doc_terms, doc_index, start, len(self._terms[item_index])
                ),
            ):
                best_matches[doc_index][item_index] = max(
                    result, best_matches[doc_index].get(item_index, result)
                )
        return [
            [(self._ids[item_index], *result) for item_index, result in leaks.items()]
            for leaks in best_matches
        ]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, term offset where the item would start) for cosine similarity hits."""
        embeddings = passages.times(self._basis)
        items = self._items
        batch_size = max(_COSINE_BATCH_SIZE // len(items.norms), 1)
        for batch_start in range(0, len(embeddings), batch_size):
            norms = passages.norms[batch_start : batch_start + batch_size]
            cosines = (
                embeddings[batch_start : batch_start + batch_size] @ self._directions.T
            )
            min_thresholds = self._min_cosine * np.minimum(items.norms / norms.max(), 1)
            rows, hits = np.divmod(
                np.flatnonzero(cosines >= min_thresholds), len(items.norms)
            )
            is_match = cosines[rows, hits] >= self._min_cosine * np.minimum(
                items.norms[hits] / norms[rows], 1
            )
            rows = batch_start + rows[is_match]
            hits = hits[is_match]
            matches = np.column_stack(
                [
                    passages.text[rows],
                    items.text[hits],
                    passages.start[rows] - items.start[hits],
                ]
            )
            yield from set(map(tuple, matches.tolist()))

    def _check(self, item_index: int, context: np.ndarray) -> tuple[float, bool] | None:
        """Return (overlap, answer found) if the context leaks the item, otherwise None."""
        terms = self._terms[item_index]
        criteria = self._evidence
        if len(terms) < max(criteria.min_item_terms, 1):
            return None
        item_terms = terms.tolist()
        context_terms = context.tolist()
        width = min(len(terms), criteria.min_quoted_terms)
        n_matched = lcs_length(item_terms, context_terms)
        is_quoted = n_matched >= width and not _ngrams(item_terms, width).isdisjoint(
            _ngrams(context_terms, width)
        )
        answer = (
            self._answers[item_index]
            if len(self._answers[item_index])
            else terms[-criteria.closing_terms :]
        )
        answer_found = answer.tobytes() in context.tobytes()
        min_matched = len(terms) * (
            criteria.min_overlap_with_answer if answer_found else criteria.min_overlap
        )
        return (
            (n_matched / len(terms), answer_found)
            if is_quoted or n_matched >= max(min_matched, criteria.min_reworded_terms)
            else None
        )


def _ngrams(terms: list[int], width: int) -> set[tuple[int, ...]]:
    return {
        tuple(terms[start : start + width]) for start in range(len(terms) - width + 1)
    }


def _get_context_terms(
    doc_terms: Spans, doc_index: int, start: int, length: int
) -> np.ndarray:
    """Return the terms around a candidate match, with a margin for passage misalignment, insertions and an answer."""
    margin = 2 * BLOCK_TERMS + length // 2
    return doc_terms.hashes[
        doc_terms.bounds[doc_index] : doc_terms.bounds[doc_index + 1]
    ][max(start - margin, 0) : start + length + margin]


def _fit_latent_basis(
    corpus: DataFrame, items: Passages, weighting: TermWeighting, config: SearchConfig
) -> np.ndarray:
    """Compute the leading right singular vectors of the combined corpus and item passages."""

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        broadcast = SelfContainedBroadcast(corpus.sparkSession, (weighting, matrix))

        def accumulate_batch(batch: pa.RecordBatch, total: np.ndarray) -> None:
            weights, factor = broadcast.value
            for chunk in chunks([batch], _CHUNK_BYTES):
                passages = Passages(lowercase_terms(chunk["text"]), weights)
                total[:-1] += passages.transposed_times(passages.times(factor))
                total[-1] += len(passages.norms)

        total = aggregate_array(
            corpus, accumulate_batch, (len(matrix) + 1, matrix.shape[1])
        )
        return total[:-1] / np.maximum(total[-1], 1) + items.transposed_times(
            items.times(matrix)
        ) / len(items.norms)

    # Initialising with random linear combinations of the items gains one power iteration without a scan.
    coefficients = np.random.default_rng(0).standard_normal(
        (len(items.norms), config.rank + _OVERSAMPLING), np.float32
    )
    return right_singular_vectors(
        multiply_by_gram,
        items.transposed_times(coefficients),
        config.rank,
        config.passes,
    )


def _detect_leaks(
    text: Column, index: SelfContainedBroadcast[_BenchmarkIndex]
) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def find_batch_leaks(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.array(
            [
                leaks
                for chunk in text_chunks
                for leaks in index.value.leaks(chunk["text"])
            ],
            pa.list_(_LEAK_ARROW_TYPE),
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when its result is both filtered on and selected.
    return find_batch_leaks.asNondeterministic()(text)
