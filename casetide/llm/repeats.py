"""Seed-and-extend matching and span removal, shared by line and passage deduplication.

A text is a sequence of *units* (lines or words). A *window* is a minimal run of units that counts as
a repeat. Each window has one *anchor*, a content-defined position, so identical windows have the same
anchor. A *seed* is an anchor that also occurs elsewhere, with an earlier occurrence as its source.
Matches are extended from the seeds in both directions, one unit at a time.

A seed with three or more occurrences is flagged ``crowded``: a window may differ from the source but match
a third occurrence. To avoid extending all pairs, these unmatched windows are grouped by hash (``leftover``).
Barring hash collisions, a unit is reported if and only if it is in a window that has an earlier occurrence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.llm.arrays import (
    Batches,
    counts_to_bounds,
    chunks,
    from_lists,
    matrix_to_lists,
    merge_ranges,
    owners,
    run_bounds,
    segment_sums,
    to_lists,
    to_structs,
)
from casetide.llm.documents import KEY, KEY_SCHEMA
from casetide.llm.hashing import run_hashes
from casetide.llm.texts import Spans, TextBuffer
from casetide.operators.groups import look_up
from casetide.workspace import materialise

_BLOCK_SIZE = 32
_SEED_BATCH_SIZE = 1 << 13
_WINDOW_BATCH_SIZE = 1 << 19
_SOURCE_KEY = ["source_doc", "source_version"]


@dataclass(frozen=True)
class Units:
    """The unit ``hashes`` and per-text ``bounds`` of a batch, with the start, end and anchor of every window."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def around(
        self, text_indices: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return 32-bit hash codes of the units at ``offsets`` from each position, or 0 outside the text."""
        start = self.bounds[text_indices, None]
        end = self.bounds[text_indices + 1, None]
        indices = start + positions[:, None] + offsets
        codes = np.maximum(
            self.hashes.take(indices, mode="clip").astype(np.uint32), 1
        ).view(np.int32)
        return codes * ((indices >= start) & (indices < end))


@dataclass(frozen=True)
class Matcher:
    """A function that extracts units from a batch, and a window's extent ``left`` and ``right`` of its anchor."""

    units: Callable[[pa.RecordBatch], Units]
    left: int
    right: int


def find_repeated_runs(
    sequences: DataFrame, seeds: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the ``runs`` (``start``, ``end``) of previously seen units for each document with repeats.

    ``sequences`` has the document key and the columns that ``matcher.units`` reads. ``seeds`` has the key,
    ``position``, ``crowded``, ``source_doc``, ``source_version`` and ``source_position``; the
    earliest known occurrence is its own source. The returned runs may overlap.
    """
    is_first = F.struct(*KEY, "position") == F.struct(*_SOURCE_KEY, "source_position")
    seed = F.struct(
        "position",
        "crowded",
        *_SOURCE_KEY,
        "source_position",
        is_first.alias("is_first"),
    )
    doc_seeds = materialise(
        seeds.filter(F.col("crowded") | ~is_first)
        .groupBy(KEY)
        .agg(F.collect_set(seed).alias("seeds"))
    )

    def extend_matches(batches: Batches) -> Batches:
        yield from _combine_within_partition(
            _extend_seeds(chunk, matcher) for chunk in chunks(batches)
        )

    candidates = sequences.join(
        doc_seeds.join(
            _fetch_source_blocks(sequences, doc_seeds, matcher), KEY, "left"
        ),
        KEY,
    ).mapInArrow(extend_matches, f"{KEY_SCHEMA}, start INT, end INT, leftover BIGINT")
    # Confirmed matches pass through the ranking under their own partition keys, so seed extension runs only once.
    window_spec = Window.partitionBy(
        F.coalesce("leftover", F.xxhash64("version", "start"))
    ).orderBy(*KEY, "start")
    return (
        candidates.withColumn("rank", F.rank().over(window_spec))
        .filter(F.col("leftover").isNull() | (F.col("rank") > 1))
        .groupBy(KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    )


def remove_runs(docs: DataFrame, get_units: Callable[[TextBuffer], Spans]) -> DataFrame:
    """Remove the ``runs`` of units from ``text``, each with its trailing whitespace up to the next unit.

    For a run at the end of the text, the preceding whitespace is removed instead. Adds the struct ``cut`` with
    the number of ``removed`` units and their ``spans`` (``start``, ``end``) in code points of the original text.
    Texts without runs are not sent to the Python workers.
    """

    @F.arrow_udf(
        "text STRING, removed BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    )
    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts, "runs": runs})])
        return pa.concat_arrays(
            [
                _remove_text_spans(TextBuffer(batch["text"]), batch["runs"], get_units)
                for batch in batches
            ]
        )

    # Mark the UDF nondeterministic so that a downstream filter on the text does not run it twice.
    has_runs = F.col("runs").isNotNull()
    return docs.withColumn(
        "cut",
        remove_spans.asNondeterministic()(F.when(has_runs, F.col("text")), "runs"),
    ).withColumn("text", F.when(has_runs, F.col("cut.text")).otherwise(F.col("text")))


def _fetch_source_blocks(
    sequences: DataFrame, doc_seeds: DataFrame, matcher: Matcher
) -> DataFrame:
    """Fetch the ``blocks`` of units around each document's seed sources, reading each source only once."""

    def get_block_keys(seed: Column) -> Column:
        position = seed["source_position"]
        first = F.greatest(position - matcher.left, F.lit(0))
        last = position + matcher.right
        block_ids = F.sequence(
            F.floor(first / _BLOCK_SIZE), F.floor(last / _BLOCK_SIZE)
        )
        source_key = seed["source_doc"].alias("doc"), seed["source_version"].alias(
            "version"
        )
        return F.transform(
            block_ids, lambda block_id: F.struct(*source_key, block_id.alias("block"))
        )

    def read_blocks(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            block_ids, bounds = from_lists(chunk["wanted"])
            text_indices = owners(bounds)
            codes = matcher.units(chunk).around(
                text_indices, block_ids.to_numpy() * _BLOCK_SIZE, np.arange(_BLOCK_SIZE)
            )
            key = {name: chunk[name].take(text_indices) for name in KEY}
            yield pa.record_batch(
                {**key, "block": block_ids, "codes": matrix_to_lists(codes)}
            )

    block_keys = F.flatten(
        F.transform(F.filter("seeds", lambda seed: ~seed["is_first"]), get_block_keys)
    )
    requests = doc_seeds.select(
        F.struct(*KEY).alias("target"), F.inline(block_keys)
    ).distinct()
    source_requests = requests.groupBy(KEY).agg(F.collect_set("block").alias("wanted"))
    blocks = sequences.join(source_requests, KEY).mapInArrow(
        read_blocks, f"{KEY_SCHEMA}, block BIGINT, codes ARRAY<INT>"
    )
    return (
        look_up(
            requests, blocks.dropDuplicates([*KEY, "block"]), [*KEY, "block"], "inner"
        )
        .select("target.*", F.struct("version", "block", "codes").alias("block"))
        .groupBy(KEY)
        .agg(F.collect_list("block").alias("blocks"))
    )


class _SourceBlockIndex:
    """The blocks fetched for a batch of documents, indexed by source and position."""

    def __init__(self, column: pa.ListArray):
        blocks = column.flatten()
        addresses = (
            blocks.field("version").to_numpy() + blocks.field("block").to_numpy()
        )
        self._addresses, unique_indices = np.unique(addresses, return_index=True)
        codes = blocks.field("codes").flatten().to_numpy().reshape(-1, _BLOCK_SIZE)
        self._codes = np.vstack(
            [codes[unique_indices], np.zeros((1, _BLOCK_SIZE), np.int32)]
        )

    def around(
        self, versions: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        first_block, block_offset = np.divmod(positions + offsets[0], _BLOCK_SIZE)
        addresses = (versions + first_block)[:, None] + np.arange(
            len(offsets) // _BLOCK_SIZE + 2
        )
        lower, upper = (
            np.searchsorted(self._addresses, addresses, side)
            for side in ("left", "right")
        )
        codes = self._codes[np.where(lower < upper, lower, -1)].reshape(
            len(positions), -1
        )
        return np.take_along_axis(
            codes, block_offset[:, None] + np.arange(len(offsets)), axis=1
        )


def _extend_seeds(chunk: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Extend a batch's seeds into matches, and also return the unmatched ``crowded`` windows with their hashes."""
    units = matcher.units(chunk)
    sources = _SourceBlockIndex(chunk["blocks"])
    seeds, bounds = from_lists(chunk["seeds"])
    position, crowded, is_first, version, source_position = (
        seeds.field(name).to_numpy(zero_copy_only=False)
        for name in (
            "position",
            "crowded",
            "is_first",
            "source_version",
            "source_position",
        )
    )
    text_indices = owners(bounds)
    anchors = units.bounds[text_indices] + position
    offsets = np.arange(-matcher.left, matcher.right + 1)

    match_end = np.zeros(len(units.hashes) + 1, np.int64)
    repeat_indices = np.flatnonzero(~is_first)
    for batch_start in range(0, len(repeat_indices), _SEED_BATCH_SIZE):
        indices = repeat_indices[batch_start : batch_start + _SEED_BATCH_SIZE]
        codes = units.around(text_indices[indices], position[indices], offsets)
        is_equal = (codes != 0) & (
            codes == sources.around(version[indices], source_position[indices], offsets)
        )
        left_lengths = np.logical_and.accumulate(
            is_equal[:, : matcher.left][:, ::-1], axis=1
        ).sum(axis=1)
        right_lengths = np.logical_and.accumulate(
            is_equal[:, matcher.left :], axis=1
        ).sum(axis=1)
        np.maximum.at(
            match_end, anchors[indices] - left_lengths, anchors[indices] + right_lengths
        )

    matched = units.ends <= np.maximum.accumulate(match_end)[units.starts]
    unresolved = ~matched & np.isin(units.anchors, anchors[crowded], kind="table")
    match_starts, match_ends = merge_ranges(units.starts[matched], units.ends[matched])
    starts = np.append(match_starts, units.starts[unresolved])
    ends = np.append(match_ends, units.ends[unresolved])
    row_indices = np.searchsorted(units.bounds, starts, "right") - 1
    hashes = run_hashes(units.hashes, starts, ends).view(np.int64)
    return pa.record_batch(
        {
            **{name: chunk[name].take(row_indices) for name in KEY},
            "start": (starts - units.bounds[row_indices]).astype(np.int32),
            "end": (ends - units.bounds[row_indices]).astype(np.int32),
            "leftover": pa.array(
                hashes, mask=np.arange(len(starts)) < len(match_starts)
            ),
        }
    )


def _combine_within_partition(batches: Iterator[pa.RecordBatch]) -> Batches:
    """Resolve duplicate unmatched windows map-side, so that a frequent window is not a hot key in the shuffle."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > _WINDOW_BATCH_SIZE:
            yield _resolve_duplicate_windows(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _resolve_duplicate_windows(pa.concat_batches(buffer))


def _resolve_duplicate_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop duplicate rows, and mark all but the earliest unmatched window for each hash as matches."""
    columns = [
        batch[name].fill_null(0).to_numpy() for name in ("leftover", *KEY, "start")
    ]
    order = np.lexsort(columns[::-1])
    order = order[run_bounds(*(column[order] for column in columns))[:-1]]
    hashes = columns[0][order]
    is_match = np.ones(len(order), bool)
    is_match[run_bounds(hashes)[:-1]] = False
    unresolved_hashes = pa.array(hashes, mask=is_match | (hashes == 0))
    return (
        batch.drop_columns("leftover")
        .take(order)
        .append_column("leftover", unresolved_hashes)
    )


def _remove_text_spans(
    texts: TextBuffer, run_lists: pa.ListArray, get_units: Callable[[TextBuffer], Spans]
) -> pa.StructArray:
    units = get_units(texts)
    runs, bounds = from_lists(run_lists)
    # Leave a gap of one index between texts so that runs from adjacent texts are not merged.
    padded_bounds = units.bounds + np.arange(len(units.bounds))
    starts, ends = (
        runs.field(name).to_numpy() + padded_bounds[owners(bounds)]
        for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts, ends = merge_ranges(starts[order], ends[order], gap=1)
    bounds = np.searchsorted(starts, padded_bounds)
    text_indices = owners(bounds)
    starts = starts - text_indices
    ends = ends - text_indices

    at_start = starts == units.bounds[text_indices]
    at_end = ends == units.bounds[text_indices + 1]
    trailing_starts = np.where(
        at_start, texts.bounds[text_indices], units.ends[starts - 1]
    )
    trailing_ends = np.where(
        at_start, texts.bounds[text_indices + 1] - 1, units.ends[ends - 1]
    )
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[np.where(at_end, trailing_starts, units.starts[starts])] = True
    is_boundary[np.where(at_end, trailing_ends, units.starts[ends - at_end])] = True
    keep_mask = ~np.logical_xor.accumulate(is_boundary)
    keep_mask[texts.bounds[1:] - 1] = False
    remaining = texts.data[keep_mask].tobytes()

    char_offsets = np.cumsum(texts.begins_character, dtype=np.int32)
    base_offsets = char_offsets[texts.bounds[text_indices]]
    start = char_offsets[units.starts[starts]] - base_offsets
    end = char_offsets[units.ends[ends - 1]] - base_offsets
    return to_structs(
        text=pa.array(
            [
                remaining[a:b]
                for a, b in pairwise(counts_to_bounds(texts.count(keep_mask)))
            ]
        ).view(pa.string()),
        removed=segment_sums(ends - starts, bounds),
        spans=to_lists(
            to_structs(start=start.astype(np.int64), end=end.astype(np.int64)), bounds
        ),
    )
