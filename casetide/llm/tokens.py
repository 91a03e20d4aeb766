"""Batch encoding of texts to token ids, with per-word caching when it does not change the result."""

import os
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from casetide.llm.arrays import counts_to_bounds, concat_ranges
from casetide.llm.texts import Spans, TextBuffer

_SLOTS = 1 << 22
_REMEMBERED_IDS = 1 << 23
# Batch to limit memory use: the tokenizer's output for a text is far larger than the ids kept from it.
_TEXT_BATCH_SIZE = 1 << 10

# A tokenizer is considered whitespace-insensitive if this text gets the same ids whole as word by word.
_PROBE_TEXT = (
    " It's  a\tprobe,\r\n\nof 12 3 wörds . . \x0bhere\x0cand \u0301 there ' s "
)


class Encoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens.

    Send it to the executors as a ``SelfContainedBroadcast`` so that each Python worker reuses one
    encoder and its fixed-size word cache across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Nulls are treated as empty."""
        if not self._ignores_white_space:
            return self._tokenize(column.fill_null("").to_pylist())
        return self._by_word(TextBuffer(column).words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so a machine-wide thread pool in every worker wastes time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory()

    @cached_property
    def _ignores_white_space(self) -> bool:
        return np.array_equal(
            self._tokenize([_PROBE_TEXT])[0], self._tokenize(_PROBE_TEXT.split())[0]
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for batch in batched(texts, _TEXT_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_bounds(
            np.fromiter(map(len, ids), np.int64)
        )

    def _by_word(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        offsets, counts = self._memory.recall(words.hashes)
        cache_misses = np.flatnonzero(counts < 0)
        hashes, first_indices, inverse = np.unique(
            words.hashes[cache_misses], return_index=True, return_inverse=True
        )
        data = words.data.tobytes()
        new_indices = cache_misses[first_indices]
        spans = zip(
            words.starts[new_indices].tolist(),
            words.ends[new_indices].tolist(),
            strict=True,
        )
        new_ids, new_bounds = self._tokenize(
            [data[start:end].decode(errors="replace") for start, end in spans]
        )
        offsets[cache_misses] = self._memory.remember(hashes, new_ids, new_bounds)[
            inverse
        ]
        counts[cache_misses] = np.diff(new_bounds)[inverse]
        return (
            self._memory.ids[concat_ranges(offsets, counts)],
            counts_to_bounds(counts)[words.bounds],
        )


class _WordMemory:
    """Direct-mapped cache of token ids by word hash. Evicts on slot collision and resets when nearly full."""

    def __init__(self):
        self.ids = np.zeros(_REMEMBERED_IDS, np.uint32)
        self._used = 0
        self._slots = np.zeros(
            _SLOTS, [("hash", np.uint64), ("place", np.int32), ("count", np.int32)]
        )

    def recall(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset in ``ids`` and its token count. The count is -1 on a cache miss."""
        if self._used > 0.9 * _REMEMBERED_IDS:
            self._slots[:] = self._used = 0
        slots = self._slots.take((hashes % _SLOTS).view(np.int64))
        return slots["place"], np.where(slots["hash"] == hashes, slots["count"], -1)

    def remember(
        self, hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Cache the words' token ids and return each word's offset in ``self.ids``."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.resize(self.ids, self._used)
        self.ids[start : self._used] = ids
        offsets = start + bounds[:-1]
        self._slots[hashes % _SLOTS] = np.rec.fromarrays(
            [hashes, offsets, np.diff(bounds)], self._slots.dtype
        )
        return offsets
