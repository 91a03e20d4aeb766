"""Passage deduplication using a sparse suffix array over words.

Only suffixes that start at a minimiser, the word n-gram with the smallest hash in a passage, are indexed.
Identical passages have the same minimiser, so about one suffix in 18 is enough. The suffixes are
sorted, adjacent ones are compared, and their matches are extended in both directions.
"""

from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.arrays import Batches, chunks, owners, run_bounds
from casetide.llm.documents import KEY, KEY_SCHEMA, unwrap_documents, wrap_documents
from casetide.llm.hashing import run_hashes
from casetide.llm.repeats import Matcher, Units, find_repeated_runs, remove_runs
from casetide.llm.texts import TextBuffer
from casetide.operators.groups import look_up

# Suffixes sort by a hash of their first words (head), then by a hash of a passage-length prefix (tail).
_SUFFIX_ORDER = ["head", "tail", *KEY, "position"]
_SEED_SCHEMA = f"{KEY_SCHEMA}, position INT, source_doc BIGINT, source_version BIGINT, source_position INT, crowded BOOLEAN"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, head_words: int = 16
) -> DataFrame:
    """Remove every word that belongs to a sequence of ``min_words`` words that occurred earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Words are
    compared exactly, ignoring the whitespace between them. ``head_words`` is the minimiser length and
    affects only performance: a smaller value indexes fewer suffixes but produces more false-positive seeds.

    Returns every row with its deduplicated ``text``, the number of ``removed_words``, and the
    ``removed_spans`` as ``start`` and ``end`` in code points of the original text. These replace any
    existing columns with the same names.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Null ids sort last,
    and texts that share an id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Texts are never truncated; empty input gives empty output.
    """
    if not 1 <= head_words <= min_words:
        raise ValueError("head_words must be from 1 to min_words")
    get_units = partial(_compute_minimisers, min_words=min_words, head_words=head_words)
    matcher = Matcher(get_units, left=min_words - head_words, right=min_words - 1)
    keyed_docs = wrap_documents(docs)
    suffix_array = (
        _extract_suffixes(
            keyed_docs.select(*KEY, "text"), matcher, min_words, head_words
        )
        .repartitionByRange(*_SUFFIX_ORDER)
        .sortWithinPartitions(*_SUFFIX_ORDER)
    )
    # All three joins with the texts use the same columns, so Spark shuffles the texts only once.
    runs = find_repeated_runs(
        keyed_docs, suffix_array.mapInArrow(_compare_neighbours, _SEED_SCHEMA), matcher
    )
    deduped = remove_runs(look_up(keyed_docs, runs, KEY), attrgetter("words"))
    return unwrap_documents(
        deduped,
        docs.columns,
        removed_words=F.col("cut.removed"),
        removed_spans=F.col("cut.spans"),
    )


def _compute_minimisers(
    chunk: pa.RecordBatch, min_words: int, head_words: int
) -> Units:
    """Anchor each window of ``min_words`` words at its leftmost minimum-hash n-gram of ``head_words`` words."""
    words = TextBuffer(chunk["text"]).words
    ngram_starts = np.arange(max(len(words.hashes) - head_words + 1, 0))
    # Pack the position into the low bits, so that the minimum also gives the argmin.
    minima = run_hashes(
        words.hashes, ngram_starts, ngram_starts + head_words
    ) >> 32 << 32 | ngram_starts.view(np.uint64)
    width = 1
    ngrams_per_window = min_words - head_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = words.windows(min_words)
    return Units(
        words.hashes,
        words.bounds,
        starts,
        starts + min_words,
        (minima[starts] & 0xFFFFFFFF).view(np.int64),
    )


def _extract_suffixes(
    texts: DataFrame, matcher: Matcher, min_words: int, head_words: int
) -> DataFrame:
    def hash_suffixes(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            units = matcher.units(chunk)
            starts = units.anchors[run_bounds(units.anchors)[:-1]]
            row_indices = np.searchsorted(units.bounds, starts, "right") - 1
            ends = np.stack(
                [
                    starts + head_words,
                    np.minimum(starts + min_words, units.bounds[row_indices + 1]),
                ]
            )
            head, tail = run_hashes(units.hashes, starts, ends)
            yield pa.record_batch(
                {
                    "head": head.view(np.int64),
                    "tail": tail.astype(np.int16),
                    **{name: chunk[name].take(row_indices) for name in KEY},
                    "position": (starts - units.bounds[row_indices]).astype(np.int32),
                }
            )

    return texts.mapInArrow(
        hash_suffixes, f"head BIGINT, tail SMALLINT, {KEY_SCHEMA}, position INT"
    )


def _compare_neighbours(batches: Batches) -> Batches:
    """Pair each suffix whose head matches a neighbour's with the earliest suffix sharing the longest prefix.

    A run of equal heads may span batches or tasks, which avoids skew from very frequent passages.
    Runs at a batch boundary are therefore flagged ``crowded``, so that their windows are checked by hash.
    """
    for batch in batches:
        columns = [batch[name].to_numpy() for name in _SUFFIX_ORDER]
        unique_indices = run_bounds(*columns)[:-1]
        head, tail, *location = (column[unique_indices] for column in columns)

        head_bounds = run_bounds(head)
        tail_bounds = run_bounds(head, tail)
        run_ids = owners(head_bounds)
        earliest_by_head = np.lexsort((*location[::-1], run_ids))[head_bounds[run_ids]]
        earliest_by_tail = tail_bounds[owners(tail_bounds)]
        source_indices = np.where(
            earliest_by_tail < np.arange(len(head)), earliest_by_tail, earliest_by_head
        )

        run_sizes = np.diff(head_bounds)[run_ids]
        crowded = (run_sizes > 2) | (run_ids == run_ids[0]) | (run_ids == run_ids[-1])
        seed_indices = np.flatnonzero(crowded | (run_sizes > 1))
        location_cols = dict(zip([*KEY, "position"], location, strict=True))
        yield pa.record_batch(
            {
                **{
                    name: values[seed_indices] for name, values in location_cols.items()
                },
                **{
                    f"source_{name}": values[source_indices[seed_indices]]
                    for name, values in location_cols.items()
                },
                "crowded": crowded[seed_indices],
            }
        )
