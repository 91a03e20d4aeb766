"""Test that near-duplicate groups match the connected components of a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from casetide.llm.arrays import counts_to_bounds
from casetide.llm.bridges import SimilarityConfig, find_component_links
from casetide.llm.hashing import GOLDEN_RATIO_64, mix
from casetide.llm.near_duplicates import (
    LSHConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from casetide.llm.superminhash import ShingleSets, compute_signatures
from casetide.llm.union_find import components
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def is_near_duplicate(left, right):
    return bool(left & right) and 100 * len(left & right) >= 80 * len(left | right)


def brute_force_dedup(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and is_near_duplicate(
            shingle_sets[a], shingle_sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, label in zip(rows, labels)
            if label == component and row[0] is not None
        ]
        for component in labels
    ]
    canonical_ids = [min(members, default=None) for members in member_ids]
    return [
        (row[0], len(shingle_set), canonical_id, row[0] == canonical_id)
        for row, shingle_set, canonical_id in zip(rows, shingle_sets, canonical_ids)
    ]


def generate_near_duplicates(count, length):
    """Generate texts by applying small edits to earlier ones, so many pairs lie near the similarity threshold."""
    rng = random.Random(length)
    texts = [words(seed, length) for seed in range(3)]
    while len(texts) < count:
        variant = rng.choice(texts).copy()
        for _ in range(rng.randrange(7)):
            variant[rng.randrange(length)] = rng.choice(
                ["and", "AND", "Or", f"new{len(texts)}"]
            )
        texts.append(variant)
    return list(zip(rng.sample(range(1_000), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "length", "banding"),
    [(2, 60, LSHConfig()), (5, 150, LSHConfig()), (2, 50, LSHConfig(12, 1))],
)
def test_groups_match_brute_force(spark, width, length, banding):
    rows = generate_near_duplicates(250, length)
    expected = brute_force_dedup(rows, width)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 200
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), SimilarityConfig(width), banding),
        expected,
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark, settings):
    texts = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "ONE",
        "É x",
        "é x",
        EDGE_CASE_ROWS[-1][1] + " more",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), (50, EDGE_CASE_ROWS[5][1])]
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        groups_df = near_duplicate_groups(
            with_conflicting_columns(documents(spark, rows)), SimilarityConfig(2)
        )
        assert_same_rows(groups_df, brute_force_dedup(rows, 2))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, generate_prose(2)),
        (9, None),
        (10, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        deduplicated_df,
        with_conflicting_columns(documents(spark, [rows[1], *rows[4:]])).collect(),
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_finds_all_component_links_with_small_tiles(spark):
    members = [
        (node, node % 7 if node % 3 else node, text, node % 5)
        for node, text in generate_near_duplicates(120, 40)
    ]
    members_df = spark.createDataFrame(
        members, "node BIGINT, component BIGINT, text STRING, family BIGINT"
    )
    expected = {
        frozenset((a[1], b[1]))
        for a, b in combinations(members, 2)
        if a[1] != b[1] and is_near_duplicate(shingles(a[2], 2), shingles(b[2], 2))
    }
    assert (
        set(
            map(
                frozenset,
                find_component_links(
                    members_df, SimilarityConfig(2), tile_bytes=2_000
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("links_per_task", [1_000, 40])
def test_union_find_merges_long_chains_across_tasks(spark, links_per_task):
    nodes = random.Random(0).sample(range(200), 200)
    chains = [nodes[:120], nodes[120:198], nodes[198:]]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "a BIGINT, b BIGINT",
    )
    labels = dict(components(edges_df, links_per_task).collect())
    assert all(
        {labels[node] for node in chain} == {labels[chain[0]]} <= set(chain)
        for chain in chains
    )


def test_signatures_match_reference_without_early_stopping():
    signature_size = 16
    counts = np.array([1, 0, 3, 200])
    shingle_sets = ShingleSets(
        np.random.default_rng(0).integers(0, 2**64, counts.sum(), np.uint64),
        counts_to_bounds(counts),
    )
    expected = [[2**64 - 1] * signature_size for _ in counts]
    for row, signature in enumerate(expected):
        for shingle_hash in shingle_sets[row]:
            permutation = list(range(signature_size))
            for rank, random_bits in enumerate(
                mix(
                    shingle_hash
                    + GOLDEN_RATIO_64
                    * np.arange(1, signature_size + 1, dtype=np.uint64)
                ).tolist()
            ):
                swap_index = rank + (
                    (random_bits >> 32) * (signature_size - rank) >> 32
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 32 | random_bits % 2**32
                )
    assert compute_signatures(shingle_sets, signature_size).tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    num_pairs = 2_000
    signature_size = 64
    similarity = 0.5
    unions = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 20), np.uint64)
    bounds = np.arange(num_pairs + 1) * 15
    left, right = (
        compute_signatures(ShingleSets(hashes.ravel(), bounds), signature_size)
        for hashes in (unions[:, :15], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.var() < 0.65 * similarity * (1 - similarity) / signature_size
