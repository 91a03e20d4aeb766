"""Quality rules learned as gradient-boosted trees over document statistics.

Scoring is one pass without a shuffle. Only the statistics of a bounded sample are collected to the driver.
"""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from casetide.llm.arrays import Batches, chunks, matrix_to_lists, segment_sums
from casetide.llm.boosting import Forest, fit_forest
from casetide.llm.documents import sample_labelled_documents
from casetide.llm.hashing import run_hashes
from casetide.llm.texts import TextBuffer, byte_set

# Each feature's monotonic constraint on the score: increasing (1), decreasing (-1) or unconstrained (0).
MONOTONE_CONSTRAINTS = {
    "n_words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "digit_share": 0,
    "distinct_word_share": 1,
    "symbol_share": -1,
    "punctuation_share": -1,
    "capital_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
}

_OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_COUNTED_BYTES = {
    "n_symbols": byte_set("#*$%&|<>"),
    "n_punctuation": byte_set(string.punctuation),
    "n_capitals": byte_set(string.ascii_uppercase),
    "n_digits": byte_set(string.digits),
}
_REPEAT_NGRAM_SIZE = 3


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
) -> Forest:
    """Fit the trees to ``labels`` (``doc_id`` and ``label_col``, 1 for good) on up to ``max_examples`` documents.

    Null labels are ignored. With no training examples, every document scores 0.5.
    """

    def extract_features(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            features = matrix_to_lists(
                _features(compute_text_statistics(TextBuffer(chunk["text"])))
            )
            yield pa.record_batch(
                {
                    "version": chunk["version"],
                    "label": chunk[label_col],
                    "features": features,
                }
            )

    sample = sample_labelled_documents(docs, labels, [label_col], max_examples)
    examples = sample.mapInArrow(
        extract_features, "version BIGINT, label DOUBLE, features ARRAY<DOUBLE>"
    ).toArrow()
    examples = examples.sort_by("version")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(MONOTONE_CONSTRAINTS))
    )
    return fit_forest(
        features, examples["label"].to_numpy(), list(MONOTONE_CONSTRAINTS.values())
    )


def apply_rules(
    docs: DataFrame,
    forest: Forest,
    min_score: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Score every row and return ``doc_id``, five text statistics, ``base_failed``, ``kept`` and ``score``.

    ``base_failed`` flags a text with fewer than ``min_words`` words, or with more than ``max_repeat_percent``
    percent of its words in repeated trigrams. Any other text is ``kept`` if it scores at least ``min_score``.

    A null text is treated as empty, so its counts are 0 and it fails. Rows are scored independently, regardless
    of their ids, and texts are never truncated. Other columns are ignored; empty input gives empty output.
    """

    def score_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            counts = compute_text_statistics(TextBuffer(chunk["text"]))
            n_words = counts["n_words"]
            failed = (n_words < min_words) | (
                100 * counts["n_repeat_words"] > max_repeat_percent * n_words
            )
            scores = forest.score(_features(counts))
            results = {
                "base_failed": failed,
                "kept": ~failed & (scores >= min_score),
                "score": scores,
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **{name: counts[name] for name in _OUTPUT_STATISTICS},
                    **results,
                }
            )

    stats_schema = ", ".join(
        f"{name} BIGINT" for name in ("doc_id", *_OUTPUT_STATISTICS)
    )
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        score_batches,
        f"{stats_schema}, base_failed BOOLEAN, kept BOOLEAN, score DOUBLE",
    )


def compute_text_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    """Compute counts for each text, including:

    - ``word_chars``: code points within words;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any trigram that occurs more than once in the text.
    """
    words, lines = texts.words, texts.lines
    starts = words.windows(_REPEAT_NGRAM_SIZE)
    ngrams = _scope_hashes_by_text(
        run_hashes(words.hashes, starts, starts + _REPEAT_NGRAM_SIZE),
        words.owners[starts],
    )
    in_repeat = np.zeros(len(words.starts), bool)
    in_repeat[
        starts[ngrams.duplicated(keep=False), None] + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return {
        "n_words": words.counts,
        "n_distinct_words": segment_sums(
            ~_scope_hashes_by_text(words.hashes, words.owners).duplicated(),
            words.bounds,
        ),
        "n_repeat_words": segment_sums(in_repeat, words.bounds),
        "word_chars": texts.count(texts.in_word & texts.begins_character),
        "n_lines": lines.counts,
        "n_dup_lines": segment_sums(
            _scope_hashes_by_text(lines.hashes, lines.owners).duplicated(), lines.bounds
        ),
        **{
            name: texts.count(byte_mask.take(texts.data))
            for name, byte_mask in _COUNTED_BYTES.items()
        },
    }


def _scope_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> pd.Index:
    """Salt each hash with its text index, so that equal hashes match only within the same text."""
    return pd.Index(hashes + text_indices.view(np.uint64))


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    features = {
        "n_words": counts["n_words"],
        "word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "digit_share": counts["n_digits"] / n_chars,
        "distinct_word_share": counts["n_distinct_words"] / n_words,
        "symbol_share": counts["n_symbols"] / n_chars,
        "punctuation_share": counts["n_punctuation"] / n_chars,
        "capital_share": counts["n_capitals"] / n_chars,
        "dup_line_share": counts["n_dup_lines"] / n_lines,
        "repeat_word_share": counts["n_repeat_words"] / n_words,
    }
    return np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])
