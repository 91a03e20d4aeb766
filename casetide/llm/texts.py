"""Vectorized splitting of a batch of texts into words, terms and lines, using their UTF-8 bytes."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casetide.llm.arrays import counts_to_bounds, owners, concat_ranges, segment_sums
from casetide.llm.hashing import byte_hashes


def byte_set(characters: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


_IS_TERM_BYTE = byte_set(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges of ``data``. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return owners(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return byte_hashes(self.data, self.starts, self.ends)

    def windows(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``window_size`` spans within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def blocks(self, block_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Split each text into one or more blocks of at most ``block_size`` spans.

        Return the span offsets of each block and the block offsets of each text.
        """
        block_counts = np.maximum(-(-self.counts // block_size), 1)
        block_starts = np.repeat(
            self.bounds[:-1], block_counts
        ) + block_size * concat_ranges(0, block_counts)
        return np.append(block_starts, self.bounds[-1]), counts_to_bounds(block_counts)


class TextBuffer:
    """A string column as a contiguous buffer of newline-terminated texts. Nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.bounds = counts_to_bounds(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.bounds[-1])

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    @cached_property
    def begins_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    @cached_property
    def words(self) -> Spans:
        """The spans of words, delimited by ASCII whitespace."""
        return self.runs(self.in_word)

    @cached_property
    def lines(self) -> Spans:
        """The spans of non-blank lines, excluding the trailing newline."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([[0], ends[:-1] + 1])
        non_blank = np.logical_or.reduceat(self.in_word, starts)
        return self._spans(starts[non_blank], ends[non_blank])

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the spans of consecutive bytes selected by ``mask``, which must be false for newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(edges[::2].copy(), edges[1::2].copy())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segment_sums(mask, self.bounds, np.int32).astype(np.int64)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def terms(texts: TextBuffer) -> Spans:
    """Return the spans of consecutive letters and digits.

    All non-ASCII characters count as letters, except Latin-1 controls and symbols (U+0080 to U+00BF),
    general punctuation (U+2000 to U+203F) and CJK punctuation (U+3000 to U+303F).
    """
    data = texts.data
    term_mask = _IS_TERM_BYTE.take(data)
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data & 0xFE) == 0xE2)
    punctuation = punctuation[data[punctuation + 1] == 0x80]
    term_mask[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return texts.runs(term_mask)
