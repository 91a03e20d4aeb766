"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window is selected as a fingerprint, which guarantees that identical
runs share one. Each occurrence of a fingerprint is joined to the first, the match is extended in both
directions, and the later run is removed. Only line hashes are shuffled until that last step.

Most boilerplate is only one or two lines, too short to fill a window. These short runs are counted
by hash across all documents, and all but the first occurrence are removed.
"""

from dataclasses import dataclass
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.arrays import (
    Batches,
    counts_to_bounds,
    chunks,
    from_lists,
    owners,
    to_lists,
)
from casetide.llm.documents import KEY, KEY_SCHEMA, unwrap_documents, wrap_documents
from casetide.llm.hashing import run_hashes
from casetide.llm.repeats import Matcher, Units, find_repeated_runs, remove_runs
from casetide.llm.texts import TextBuffer
from casetide.operators.groups import look_up
from casetide.workspace import materialise


@dataclass(frozen=True)
class RepeatTolerance:
    """Thresholds for coincidental repeats: runs of up to ``words`` words are kept.

    A line found in more than ``documents`` documents is treated as boilerplate regardless of length.
    """

    words: int = 2
    documents: int = 9


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    chance: RepeatTolerance | None = RepeatTolerance(),
) -> DataFrame:
    """Remove lines and runs of whole lines that occurred earlier, except repeats tolerated by ``chance``.

    Repeats of at least ``min_lines`` lines or ``min_words`` words are always removed. With
    ``chance=None``, all shorter ones are kept.

    Occurrences are ordered by document id, then by start position. Lines are compared exactly; blank
    lines are ignored, and removed only inside or directly after a removed run. Every row is returned
    with its deduplicated ``text``, the ``removed_lines`` count, and ``removed_spans`` as ``start`` and
    ``end`` code point offsets into the original text. Existing columns with these names are overwritten.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Null ids sort last,
    and ties on id are broken by text hash. Rows with the same id and text are treated as one document
    and get the same result. Long texts are processed in full. Empty input produces empty output.
    """
    removal_columns = {
        "removed_lines": F.col("cut.removed"),
        "removed_spans": F.col("cut.spans"),
    }
    return unwrap_documents(
        _deduplicate_lines(docs, min_lines, min_words, chance),
        docs.columns,
        **removal_columns,
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    chance: RepeatTolerance | None = RepeatTolerance(),
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows whose lines were all removed."""
    deduplicated = _deduplicate_lines(docs, min_lines, min_words, chance)
    return unwrap_documents(
        deduplicated.filter(F.col("runs").isNull() | (F.col("text") != "")),
        docs.columns,
    )


def _deduplicate_lines(
    docs: DataFrame, min_lines: int, min_words: int, chance: RepeatTolerance | None
) -> DataFrame:
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be positive")
    keyed_docs = wrap_documents(docs)
    hashed = keyed_docs.select(*KEY, "text").mapInArrow(
        _hash_lines, f"{KEY_SCHEMA}, hashes ARRAY<BIGINT>, words ARRAY<INT>"
    )
    lines = materialise(hashed)
    matcher = Matcher(
        partial(_winnow, min_lines=min_lines, min_words=min_words),
        min_lines - 1,
        min_lines - 1,
    )
    runs = find_repeated_runs(
        lines, _join_first_occurrences(_compute_fingerprints(lines, matcher)), matcher
    )
    if chance:
        all_runs = runs.select(*KEY, F.inline("runs")).unionByName(
            _find_repeated_short_runs(lines, min_words, chance)
        )
        runs = all_runs.groupBy(KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("runs")
        )
    return remove_runs(look_up(keyed_docs, runs, KEY), attrgetter("lines"))


def _hash_lines(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        texts = TextBuffer(chunk["text"])
        lines = texts.lines
        word_starts = texts.words.starts
        word_counts = np.searchsorted(word_starts, lines.ends) - np.searchsorted(
            word_starts, lines.starts
        )
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in KEY},
                "hashes": to_lists(lines.hashes.view(np.int64), lines.bounds),
                "words": to_lists(word_counts.astype(np.int32), lines.bounds),
            }
        )


def _winnow(chunk: pa.RecordBatch, min_lines: int, min_words: int) -> Units:
    """Build the shortest window from each line that meets either threshold, anchored at its leftmost minimum hash."""
    hashes, bounds = from_lists(chunk["hashes"])
    hashes = hashes.to_numpy().view(np.uint64)
    word_offsets = counts_to_bounds(chunk["words"].flatten().to_numpy())
    ends = np.minimum(
        np.arange(len(hashes)) + min_lines,
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words),
    )
    starts = np.flatnonzero(ends <= bounds[owners(bounds) + 1])
    ends, anchors = ends[starts], starts
    for step in range(1, (ends - starts).max(initial=0)):
        candidates = np.minimum(starts + step, ends - 1)
        anchors = np.where(hashes[candidates] < hashes[anchors], candidates, anchors)
    return Units(hashes, bounds, starts, ends, anchors)


def _compute_fingerprints(lines: DataFrame, matcher: Matcher) -> DataFrame:
    def extract_fingerprints(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            units = matcher.units(chunk)
            anchors = np.unique(units.anchors)
            doc_indices = np.searchsorted(units.bounds, anchors, "right") - 1
            yield pa.record_batch(
                {
                    "fingerprint": units.hashes[anchors].view(np.int64),
                    **{name: chunk[name].take(doc_indices) for name in KEY},
                    "position": (anchors - units.bounds[doc_indices]).astype(np.int32),
                }
            )

    return lines.mapInArrow(
        extract_fingerprints, f"fingerprint BIGINT, {KEY_SCHEMA}, position INT"
    )


def _join_first_occurrences(fingerprints: DataFrame) -> DataFrame:
    """Join each occurrence of a repeated fingerprint to its first occurrence, found by aggregation."""
    location = F.struct(
        *(F.col(name).alias(f"source_{name}") for name in (*KEY, "position"))
    )
    first_occurrences = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min(location).alias("place"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("fingerprint", "place.*", (F.col("occurrences") > 2).alias("crowded"))
    )
    return look_up(fingerprints, first_occurrences, ["fingerprint"], "inner")


def _find_repeated_short_runs(
    lines: DataFrame, min_words: int, chance: RepeatTolerance
) -> DataFrame:
    """Return the key, ``start`` and ``end`` of short runs that occurred earlier, unless tolerated by ``chance``."""

    def extract_runs(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            for length in range(1, chance.words + 2):
                yield _extract_short_runs(chunk, length, min_words, chance)

    runs = lines.mapInArrow(
        extract_runs, f"hash BIGINT, {KEY_SCHEMA}, start INT, end INT, slight BOOLEAN"
    )
    location = F.struct(*KEY, "start")
    is_trivial = F.col("slight")
    duplicates = (
        runs.groupBy("hash", "slight")
        .agg(
            F.min(location).alias("earliest"),
            F.count("*").alias("occurrences"),
            F.count_distinct(F.when(is_trivial, F.col("version"))).alias("documents"),
        )
        .filter(
            (F.col("occurrences") > 1)
            & (~is_trivial | (F.col("documents") > chance.documents))
        )
        .select("hash", "earliest")
    )
    return (
        look_up(runs, duplicates, ["hash"], "inner")
        .filter(location != F.col("earliest"))
        .select(*KEY, "start", "end")
    )


def _extract_short_runs(
    chunk: pa.RecordBatch, length: int, min_words: int, chance: RepeatTolerance
) -> pa.RecordBatch:
    """Extract candidate runs of ``length`` lines; ``slight`` flags trivial runs of at most ``chance.words`` words.

    Candidates are single lines too short to fill a window, and trivial runs extended by one line that makes
    them non-trivial. Every other repeated run is covered by these candidates and by the winnowing windows.
    """
    hashes, bounds = from_lists(chunk["hashes"])
    word_offsets, doc_indices = counts_to_bounds(
        chunk["words"].flatten().to_numpy()
    ), owners(bounds)
    starts = np.flatnonzero(np.arange(len(hashes)) + length <= bounds[doc_indices + 1])

    def count_words(start: int, end: int) -> np.ndarray:
        return word_offsets[starts + end] - word_offsets[starts + start]

    is_trivial = count_words(0, length) <= chance.words
    if length == 1:
        is_candidate = count_words(0, 1) < min_words
    else:
        is_candidate = ~is_trivial & (
            np.minimum(count_words(0, length - 1), count_words(1, length))
            <= chance.words
        )
    run_starts, doc_indices = starts[is_candidate], doc_indices[starts[is_candidate]]
    return pa.record_batch(
        {
            "hash": run_hashes(
                hashes.to_numpy().view(np.uint64), run_starts, run_starts + length
            ).view(np.int64),
            **{name: chunk[name].take(doc_indices) for name in KEY},
            "start": (run_starts - bounds[doc_indices]).astype(np.int32),
            "end": (run_starts + length - bounds[doc_indices]).astype(np.int32),
            "slight": is_trivial[is_candidate],
        }
    )
