"""Test fuzzy name matching and graph operators against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from casetide.operators.graphs import follow_chains, with_component
from casetide.operators.spelling import find_fuzzy_matches, build_one_edit_edges
from casetide.plans.spellings import (
    PROVINCE_TABLES,
    alias_suggestions,
    name_variant_groups,
)
from tests.comparison import assert_same_rows
from tests.table_builder import read_rows


def edit_distance(left, right):
    """Return the Levenshtein distance, short-circuiting to 3 if the lengths differ by more than 2."""
    if abs(len(left) - len(right)) > 2:
        return 3
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def compute_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def collect_components(components_df, node_col):
    rows = components_df.collect()
    return {
        frozenset(other[node_col] for other in rows if other.component == row.component)
        for row in rows
    }


def generate_misspelled_words(seed, count):
    """Generate synthetic words with random typos, spanning the length threshold where the indexing strategy changes."""
    alphabet = "ab\xe9\U0001f30d"
    base_rng = random.Random(0)
    base_words = [
        "".join(base_rng.choices(alphabet, k=length))
        for length in (0, 1, 3, 6, 30, 31, 32, 33, 34, 35, 50)
    ]
    rng, variants = random.Random(seed), set()
    for word in rng.choices(base_words, k=count):
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randrange(2) :]
            )
        variants.add(word)
    return sorted(variants)


def forms(spark, words):
    return spark.createDataFrame([(word,) for word in words], "form STRING")


def load_province_aliases(data_dir):
    rows = read_rows(data_dir, "name_aliases")
    return {
        row["raw_name"]: row["canonical_name"]
        for row in rows
        if row["kind"] == "province"
    }


@pytest.mark.parametrize("edits", [1, 2])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, edits):
    names = generate_misspelled_words(1, 150)
    candidates = generate_misspelled_words(2, 150)
    pairs = [
        (name, candidate, edit_distance(name, candidate))
        for name in names
        for candidate in candidates
    ]
    matches_df = find_fuzzy_matches(
        forms(spark, names), forms(spark, candidates), edits
    )
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= edits])


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    words = generate_misspelled_words(3, 200)
    edges = build_one_edit_edges(forms(spark, words)).collect()
    brute_force_edges = [
        pair for pair in combinations(words, 2) if edit_distance(*pair) == 1
    ]
    assert compute_connected_components(words, edges) == compute_connected_components(
        words, brute_force_edges
    )


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    edges = [(n, n + 1) for n in range(120)] + [(200, n) for n in range(200, 260)]
    nodes = [*range(121), *range(200, 260), 999]
    components_df = with_component(
        spark.createDataFrame([(n,) for n in nodes], "node INT"),
        "node",
        spark.createDataFrame(edges, "a INT, b INT"),
    )
    assert collect_components(components_df, "node") == compute_connected_components(
        nodes, edges
    )


def test_follow_chains_resolves_aliases_and_detects_cycles(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "c"), ("x", "y"), ("y", "x"), ("w", "x")]
    assert_same_rows(
        follow_chains(
            spark.createDataFrame(pairs, "raw_name STRING, canonical_name STRING")
        ),
        [
            ("a", "c", 2, False),
            ("b", "c", 1, False),
            *((name, None, None, True) for name in "wxy"),
        ],
    )


def test_alias_suggestions_equal_brute_force(spark, awkward_dir):
    aliases = load_province_aliases(awkward_dir)
    census_names = {
        row["province"] for row in read_rows(awkward_dir, "province_census")
    }
    name_counts = Counter(
        aliases.get(row["province"], row["province"])
        for row in read_rows(awkward_dir, "case_reports")
    )
    expected = []
    for name in name_counts.keys() - census_names - {None}:
        distance, nearest = min(
            (edit_distance(name.lower().strip(), other.lower().strip()), other)
            for other in census_names
        )
        expected.append(
            (
                name,
                name_counts[name],
                *((nearest, distance) if distance <= 2 else (None, None)),
            )
        )
    assert_same_rows(alias_suggestions(spark, awkward_dir), expected)


def test_name_variant_groups_equal_brute_force(spark, awkward_dir):
    name_counts = Counter(
        row["province"]
        for table in PROVINCE_TABLES
        for row in read_rows(awkward_dir, table)
    )
    del name_counts[None]

    def is_fuzzy_match(*pair):
        a, b = (name.lower().strip() for name in pair)
        return a == b or (min(len(a), len(b)) >= 6 and edit_distance(a, b) == 1)

    edges = [pair for pair in combinations(name_counts, 2) if is_fuzzy_match(*pair)]
    edges += [
        pair
        for pair in load_province_aliases(awkward_dir).items()
        if set(pair) <= name_counts.keys()
    ]
    expected = [
        (
            name,
            name_counts[name],
            min(component, key=lambda other: (-name_counts[other], other)),
            len(component),
        )
        for component in compute_connected_components(name_counts, edges)
        for name in component
    ]
    assert_same_rows(name_variant_groups(spark, awkward_dir), expected)
