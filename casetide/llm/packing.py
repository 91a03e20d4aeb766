"""Hierarchical multi-length packing of documents into training sequences.

Short documents go into short context windows, where attention is cheap, and long ones stay intact in
long windows. A single shuffle hash-partitions documents into bounded-size pools, which also mixes the
sources. Each pool is tokenized and packed independently, and has at most one partially filled sequence.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.arrays import (
    ROW_BYTES,
    Batches,
    counts_to_bounds,
    chunks,
    list_views,
    concat_ranges,
    run_bounds,
    segment_sums,
    to_binaries,
    to_lists,
    to_structs,
)
from casetide.llm.shared import SelfContainedBroadcast
from casetide.llm.tokens import Encoder
from casetide.operators.groups import get_shuffle_partitions

ID_BYTES = 4

_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, tier BIGINT, step BIGINT, rank BIGINT, ids BINARY, "
    "pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"
)
_SEQUENCE_IDS_PER_POOL = 1 << 32
# Tokenization costs far more per byte than the workloads that shuffle partitions are sized for.
_TASKS_PER_PARTITION = 4


class Piece(NamedTuple):
    length: int
    document: int
    start: int


@dataclass(frozen=True)
class PackingLayout:
    """Context lengths in ascending order, and the number of data-parallel ranks per training step.

    Each rank's token budget per step equals the longest context length.
    """

    tiers: Sequence[int] = (512, 1024, 2048, 4096)
    ranks: int = 8

    def __post_init__(self):
        if (
            list(self.tiers) != sorted(set(self.tiers))
            or min(self.tiers, default=0) < 1
            or self.ranks < 1
        ):
            raise ValueError("tiers must be positive and rising, and ranks positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    layout: PackingLayout = PackingLayout(),
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each row, append the EOS token ``end_id``, and pack into sequences with these columns:

    - ``sequence_id`` (unique but not consecutive) and ``tier`` (the context length);
    - ``step`` and ``rank``: the assigned training step and data-parallel rank;
    - ``ids``: unpadded token ids, encoded as little-endian uint32;
    - ``pieces``: slices of ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens,
      placed at ``offset`` in the sequence.

    ``tokenizer_file`` is read on the machine that submits the job. Each pool holds about ``pool_bytes`` of text.

    Every row is packed, including duplicates and rows with a null id. A null or empty text produces only
    ``end_id``, and a text longer than the largest tier is split across sequences. Other columns are
    ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    encoder = SelfContainedBroadcast(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total_bytes = texts.select(
        F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)
    ).first()[0]
    n_pools = ceil((total_bytes or 1) / pool_bytes)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused, so release idle Arrow memory from earlier tasks to make room for the tokenizer.
        pa.default_memory_pool().release_unused()
        first_sequence_id = key[0].as_py() * _SEQUENCE_IDS_PER_POOL
        for documents in _tokenize_pool(batches, encoder.value, max_ids=2 * pool_bytes):
            sequences = _build_sequences(documents, end_id, layout, first_sequence_id)
            first_sequence_id += sequences.num_rows
            yield sequences

    return (
        texts.withColumn("version", F.xxhash64("doc_id", "text"))
        .withColumn("pool", F.pmod("version", F.lit(n_pools)).cast("int"))
        .repartitionById(
            min(n_pools, _TASKS_PER_PARTITION * get_shuffle_partitions(spark)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, _SEQUENCE_SCHEMA)
    )


def pack_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths into context windows, yielding each window's tier and pieces.

    Each document belongs to the smallest tier it fits in. Tiers are packed longest first using
    first-fit decreasing, and leftover space is filled with the longest shorter-tier documents that fit.
    Only if none fits is the shortest one split, so every window except the last is full.
    """
    max_tier = tiers[-1]
    pending = []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield max_tier, [Piece(max_tier, doc_index, start)]
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()

    while pending:
        tier = free_space = tiers[bisect_left(tiers, pending[-1].length)]
        window = []
        while free_space and pending:
            n_fitting = bisect_left(pending, (free_space + 1,))
            piece = pending.pop(max(n_fitting - 1, 0))
            if not n_fitting:
                insort(
                    pending,
                    Piece(
                        piece.length - free_space,
                        piece.document,
                        piece.start + free_space,
                    ),
                )
                piece = piece._replace(length=free_space)
            window.append(piece)
            free_space -= piece.length
        yield tier, window


def balance_steps(
    tiers: np.ndarray, costs: np.ndarray, layout: PackingLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence a training step and rank, balancing the load to avoid stragglers.

    Each step takes sequences from one tier with similar attention costs and distributes them across
    the ranks in snake order (round-robin with alternating direction).
    """
    order = np.lexsort((-costs, tiers))
    sequences_per_step = layout.ranks * (layout.tiers[-1] // tiers[order])
    positions = concat_ranges(0, np.diff(run_bounds(tiers[order]))) % sequences_per_step
    rounds, slots = np.divmod(positions, layout.ranks)
    steps = np.empty_like(order)
    ranks = np.empty_like(order)
    steps[order] = np.cumsum(positions == 0) - 1
    ranks[order] = np.where(rounds % 2, layout.ranks - 1 - slots, slots)
    return steps, ranks


def _tokenize_pool(
    batches: Batches, encoder: Encoder, max_ids: int
) -> Iterator[pa.Table]:
    """Yield a pool's documents with their token ``ids``, in multiple tables only if duplicate rows overflow it."""
    buffered_batches, buffered_size = [], 0
    for chunk in chunks(batches):
        ids, bounds = encoder.encode(chunk["text"])
        buffered_batches.append(
            chunk.select(["doc_id", "version"]).append_column(
                "ids", to_lists(ids, bounds)
            )
        )
        buffered_size += len(ids) + ROW_BYTES * chunk.num_rows
        if buffered_size > max_ids:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_size = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _build_sequences(
    documents: pa.Table, end_id: int, layout: PackingLayout, first_sequence_id: int
) -> pa.RecordBatch:
    """Pack tokenized documents into sequences, copying token ids only once, directly into the output."""
    order = np.argsort(documents["version"].to_numpy())
    unsorted_ids = list_views(documents["ids"])
    encoded_docs = [unsorted_ids[row] for row in order]
    doc_tokens = np.array([len(ids) + 1 for ids in encoded_docs])

    tiers, windows = zip(*pack_windows(doc_tokens.tolist(), layout.tiers), strict=True)
    piece_counts = np.array([len(window) for window in windows])
    bounds = counts_to_bounds(piece_counts)
    lengths, doc_indices, starts = np.array(list(chain.from_iterable(windows))).T
    token_offsets = counts_to_bounds(lengths)
    pieces = to_structs(
        doc_id=documents["doc_id"].combine_chunks().take(order[doc_indices]),
        start=starts,
        length=lengths,
        doc_tokens=doc_tokens[doc_indices],
        offset=token_offsets[:-1] - np.repeat(token_offsets[bounds[:-1]], piece_counts),
    )
    steps, ranks = balance_steps(
        np.array(tiers), segment_sums(lengths**2, bounds), layout
    )
    # Prefill with end_id: each document's last piece has one extra slot, which is left as the EOS token.
    ids = np.full(token_offsets[-1], end_id, f"<u{ID_BYTES}")
    for offset, piece in zip(
        token_offsets[:-1].tolist(), chain.from_iterable(windows), strict=True
    ):
        piece_tokens = encoded_docs[piece.document][
            piece.start : piece.start + piece.length
        ]
        ids[offset : offset + len(piece_tokens)] = piece_tokens
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(windows)),
            "tier": np.array(tiers),
            "step": first_sequence_id + steps,
            "rank": ranks,
            "ids": to_binaries(ids, token_offsets[bounds]),
            "pieces": to_lists(pieces, bounds),
        }
    )
