"""Test the boosted quality rules and attention classifier against brute-force references and held-out documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casetide.llm.arrays import counts_to_bounds
from casetide.llm.attention import Bags, forward, compute_gradients, init_weights
from casetide.llm.boosting import fit_forest
from casetide.llm.documents import sample_labelled_documents
from casetide.llm.quality_classifier import PASSAGE_TERMS, fit_classifier
from casetide.llm.quality_rules import apply_rules, fit_rules
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    generate_corrupted_text,
    create_labels_df,
    generate_prose,
    split,
    with_conflicting_columns,
    words,
)

MIXED_QUALITY_DOCS = [
    (n, generate_prose(n, 60 + n) if n % 4 else generate_corrupted_text(n, 60 + n))
    for n in range(400)
]
FIRST_HALF_LABELS = [(n, int(n % 4 > 0)) for n in range(200)] + [
    (None, 0),
    (201, None),
    (1, 1),
    (77777, 0),
]


def compute_base_statistics(text):
    tokens = split(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_token_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * repeated_token_count > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_token_count,
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    half_repeated = " ".join(words(1, 15) * 2 + words(2, 30))
    rows = [
        *EDGE_CASE_ROWS,
        *MIXED_QUALITY_DOCS[:8],
        *enumerate(
            ["a a a a", "a b\n\n \n \na b\na b \na b", half_repeated, "<é> 5% #"]
        ),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_rows = apply_rules(
        docs_df, fit_rules(docs_df, create_labels_df(spark, []))
    ).collect()
    assert_same_rows(
        [row[:7] for row in scored_rows],
        [(doc_id, *compute_base_statistics(text)) for doc_id, text in rows],
    )
    assert all(row.score == 0.5 and row.kept != row.base_failed for row in scored_rows)


def test_rules_generalize_to_held_out_documents(spark):
    docs_df = documents(spark, MIXED_QUALITY_DOCS)
    scored_rows = (
        apply_rules(
            docs_df, fit_rules(docs_df, create_labels_df(spark, FIRST_HALF_LABELS))
        )
        .filter("doc_id >= 200")
        .collect()
    )
    assert not any(row.base_failed for row in scored_rows)
    assert all(row.kept == (row.doc_id % 4 > 0) for row in scored_rows)


def test_trees_respect_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((2_000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1] > 0.5
    ).astype(float)
    unconstrained, constrained = (
        fit_forest(features, labels, constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert np.mean((unconstrained.score(features) > 0.5) == labels) > 0.9

    def compute_score_deltas(forest, feature_index):
        sweeps = [
            np.where(np.arange(3) == feature_index, value, features[:200])
            for value in np.linspace(0, 1, 40)
        ]
        return np.diff([forest.score(sweep) for sweep in sweeps], axis=0)

    assert (
        compute_score_deltas(unconstrained, 0).min()
        < 0
        < compute_score_deltas(unconstrained, 1).max()
    )
    assert (
        compute_score_deltas(constrained, 0).min()
        >= 0
        >= compute_score_deltas(constrained, 1).max()
    )
    assert (
        compute_score_deltas(constrained, 0).max()
        > 0
        > compute_score_deltas(constrained, 2).min()
    )


def test_sample_respects_max_examples_and_deduplicates_ids(spark):
    docs_df = documents(spark, MIXED_QUALITY_DOCS * 3)
    labels_df = create_labels_df(
        spark, [(n, quality) for n in range(100) for quality in (0, 1)]
    )
    sample = sample_labelled_documents(
        docs_df, labels_df, ["quality"], max_examples=30
    ).collect()
    assert len({row.text for row in sample}) == len(sample) == 30 and {
        row.quality for row in sample
    } == {0.5}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, initial.shape)
        for name, initial in init_weights(3, 5, 4, rng).items()
    }
    lengths = np.array([2, 0, 3, 1, 4, 2])
    bags = Bags(
        rng.random((6, 3)),
        rng.integers(0, 5, lengths.sum()),
        counts_to_bounds(lengths),
        np.array([0, 3, 4, 6]),
    )
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, index, delta):
        perturbed = weights[name].copy()
        perturbed[index] += delta
        scores = forward({**weights, name: perturbed}, bags).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in compute_gradients(weights, bags, labels).items():
        for index in np.ndindex(gradient.shape):
            numerical_gradient = (
                compute_loss(name, index, 1e-6) - compute_loss(name, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-7)


def test_classifier_generalizes_to_held_out_documents_and_scores_edge_cases(spark):
    docs_df = with_conflicting_columns(
        documents(spark, MIXED_QUALITY_DOCS + EDGE_CASE_ROWS)
    )
    classifier = fit_classifier(
        docs_df,
        create_labels_df(spark, FIRST_HALF_LABELS + [(9001, 0), (9007, 1), (9010, 1)]),
    )
    scored_rows = docs_df.select(
        "doc_id", classifier.scores("text")["quality"]
    ).collect()
    assert len(scored_rows) == len(MIXED_QUALITY_DOCS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert all((scores[n] > 0.5) == (n % 4 > 0) for n in range(200, 400))
    assert scores[9001] == scores[9002]


def test_spam_passage_gets_highest_attention_weight(spark):
    def generate_spam_text(seed, word_count, offset):
        tokens = words(seed, word_count)
        tokens[offset : offset + 2] = ["cheap", "pills"]
        return " ".join(tokens)

    rows = [
        (n, " ".join(words(n, 300)) if n % 2 else generate_spam_text(n, 300, n % 290))
        for n in range(300)
    ]
    classifier = fit_classifier(
        documents(spark, rows),
        create_labels_df(spark, [(n, n % 2) for n in range(300)]),
    )
    length = 100 * PASSAGE_TERMS
    bags = classifier.bags(
        pa.array(
            [generate_spam_text(999, length, length - 5), " ".join(words(999, length))]
        )
    )
    output = forward(classifier.networks["quality"], bags)
    assert output.scores[0] < 0.3 < 0.7 < output.scores[1]
    assert output.attention[:100].argmax() == 99


def test_empty_input_produces_no_rows(spark):
    docs_df = documents(spark, [])
    labels_df = create_labels_df(spark, [])
    assert apply_rules(docs_df, fit_rules(docs_df, labels_df)).collect() == []
    untrained_score = fit_classifier(docs_df, labels_df).scores("text")["quality"]
    assert docs_df.select(untrained_score).collect() == []
    assert documents(spark, [(1, "any text")]).select(untrained_score).first()[0] == 0.5
