"""An attention-based document classifier that learns passage weights from document-level labels.

Scoring is one pass without a shuffle. The model is fitted on a bounded sample and has a bounded size.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from casetide.llm.arrays import (
    Batches,
    counts_to_bounds,
    chunks,
    from_lists,
    owners,
    segment_sums,
    to_lists,
    to_structs,
)
from casetide.llm.attention import Bags, Weights, forward, train
from casetide.llm.documents import sample_labelled_documents
from casetide.llm.shared import SelfContainedBroadcast
from casetide.llm.texts import TextBuffer, byte_set, terms

PASSAGE_TERMS = 32

# Each byte maps to exactly one class; unlisted bytes map to class 0.
_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_CLASS_OF_BYTE = sum(
    class_id * byte_set(chars) for class_id, chars in enumerate(_CLASSES, 1)
)
_N_CLASSES = len(_CLASSES) + 1
_N_SHAPES = _N_CLASSES + 3


@dataclass(frozen=True)
class Classifier:
    """A vocabulary of term hashes and one attention network per label."""

    vocabulary: pd.Index
    networks: dict[str, Weights]

    def bags(self, texts: pa.Array) -> Bags:
        """Split the texts into passages and encode them as network input."""
        return _encode_terms(_split_passages(texts), self.vocabulary)

    def scores(self, text: Column | str) -> Column:
        """Return a struct column with the probability of each label for the full, untruncated ``text``.

        The score depends only on the text. Null is treated as empty and scored as one empty passage.
        """
        broadcast_model = SelfContainedBroadcast(SparkSession.active(), self)

        @F.arrow_udf(
            StructType([StructField(label, DoubleType()) for label in self.networks])
        )
        def score(texts: pa.Array) -> pa.Array:
            batches = chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [broadcast_model.value._score(batch["text"]) for batch in batches]
            )

        # Mark the UDF nondeterministic so Spark does not run it twice when a score is both filtered on and selected.
        return score.asNondeterministic()(text)

    def _score(self, texts: pa.Array) -> pa.StructArray:
        bags = self.bags(texts)
        return to_structs(
            **{
                label: forward(weights, bags).scores
                for label, weights in self.networks.items()
            }
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str] = ("quality",),
    max_examples: int = 4_000,
    max_example_bytes: int = 32_000,
    max_terms: int = 10_000,
    min_doc_freq: int = 5,
) -> Classifier:
    """Fit a classifier on the texts of ``docs`` to predict ``label_cols`` of ``labels``, each 0 or 1 per ``doc_id``.

    The training sample has at most ``max_examples`` documents of at most ``max_example_bytes`` each. The
    vocabulary is its ``max_terms`` most frequent terms that occur in at least ``min_doc_freq`` documents.
    Null labels are ignored, and a label with no training examples always scores 0.5.
    """

    def extract_features(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            bags = _split_passages(chunk["text"])
            yield pa.record_batch(
                {
                    "version": chunk["version"],
                    "labels": chunk["labels"],
                    "shapes": to_lists(bags.shapes.ravel(), bags.bounds * _N_SHAPES),
                    "terms": to_lists(bags.terms, bags.term_bounds[bags.bounds]),
                    "lengths": to_lists(np.diff(bags.term_bounds), bags.bounds),
                }
            )

    schema = "version BIGINT, labels ARRAY<DOUBLE>, shapes ARRAY<FLOAT>, terms ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
    examples = (
        sample_labelled_documents(docs, labels, label_cols, max_examples)
        .where(F.zeroifnull(F.octet_length("text")) <= max_example_bytes)
        .select("version", "text", F.array(*label_cols).alias("labels"))
        .mapInArrow(extract_features, schema)
    )
    bags, targets = _build_training_data(examples.toArrow().sort_by("version"))
    vocabulary = _build_vocabulary(bags, max_terms, min_doc_freq)
    bags, targets = _encode_terms(bags, vocabulary), targets.reshape(
        -1, len(label_cols)
    )
    networks = {
        label: train(bags, targets[:, index], len(vocabulary) + 1)
        for index, label in enumerate(label_cols)
    }
    return Classifier(vocabulary, networks)


def _split_passages(column: pa.Array) -> Bags:
    """Split texts into passages that cover every byte, each with its term hashes and shape features.

    The shape features are the byte class distribution, repeated term ratio, padding ratio and log bytes per term.
    """
    texts = TextBuffer(column)
    term_spans = terms(TextBuffer(pc.ascii_lower(column)))
    term_bounds, bounds = term_spans.blocks(PASSAGE_TERMS)
    byte_bounds = np.append(term_spans.starts, 0)[term_bounds]
    byte_bounds[bounds] = texts.bounds
    n_terms = np.diff(term_bounds)
    n_bytes = np.diff(byte_bounds)

    bin_ids = np.repeat(
        np.arange(len(n_bytes)) * _N_CLASSES, n_bytes
    ) + _CLASS_OF_BYTE.take(texts.data)
    class_counts = np.bincount(bin_ids, minlength=len(n_bytes) * _N_CLASSES).reshape(
        -1, _N_CLASSES
    )
    n_repeats = segment_sums(
        pd.Index(term_spans.hashes + owners(term_bounds).view(np.uint64)).duplicated(),
        term_bounds,
    )
    features = [
        np.sqrt(class_counts / n_bytes[:, None]),
        n_repeats / PASSAGE_TERMS,
        1 - n_terms / PASSAGE_TERMS,
        np.log10(n_bytes / np.maximum(n_terms, 1)),
    ]
    return Bags(
        np.column_stack(features).astype(np.float32),
        term_spans.hashes.view(np.int64),
        term_bounds,
        bounds,
    )


def _build_training_data(examples: pa.Table) -> tuple[Bags, np.ndarray]:
    labels, features, hashes = (
        pc.list_flatten(examples[name]).to_numpy()
        for name in ("labels", "shapes", "terms")
    )
    lengths, bounds = from_lists(examples["lengths"].combine_chunks())
    return (
        Bags(
            features.reshape(-1, _N_SHAPES),
            hashes,
            counts_to_bounds(lengths.to_numpy()),
            bounds,
        ),
        labels,
    )


def _build_vocabulary(bags: Bags, max_terms: int, min_doc_freq: int) -> pd.Index:
    is_first_in_bag = ~pd.Index(
        bags.terms + owners(bags.term_bounds[bags.bounds])
    ).duplicated()
    hashes, doc_freqs = np.unique(bags.terms[is_first_in_bag], return_counts=True)
    top_indices = np.argsort(-doc_freqs, kind="stable")[:max_terms]
    return pd.Index(hashes[top_indices[doc_freqs[top_indices] >= min_doc_freq]])


def _encode_terms(bags: Bags, vocabulary: pd.Index) -> Bags:
    """Replace term hashes with 1-based vocabulary ids; out-of-vocabulary terms map to 0."""
    return replace(bags, terms=vocabulary.get_indexer(bags.terms) + 1)
