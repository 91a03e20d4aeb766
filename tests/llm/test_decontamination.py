"""Test on synthetic benchmark items that quotations and paraphrases are detected without false positives."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetide.llm.decontamination import (
    SearchConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from casetide.llm.latent import right_singular_vectors, aggregate_array
from casetide.llm.passages import (
    Passages,
    TermWeighting,
    lowercase_terms,
    inverse_frequencies,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEMS = [words(10_000 + n, [15, 25, 40, 120][n % 4]) for n in range(120)]


def make_contaminated_text(seed, passage):
    base_words = words(seed, 200)
    offset = seed * 7 % 201
    return " ".join([*base_words[:offset], *passage, *base_words[offset:]])


def perturb_item(item, seed):
    """Simulate a paraphrase by replacing every fifth word and inserting a few filler words."""
    perturbed = [
        new if position % 5 == seed % 5 else old
        for position, (old, new) in enumerate(zip(item, words(-seed, 200)))
    ]
    for position in random.Random(seed).sample(range(len(item)), len(item) // 12):
        perturbed.insert(position, "indeed")
    return perturbed


def collect_leak_pairs(leaks_df):
    return {
        (row.doc_id, leak.item_id) for row in leaks_df.collect() for leak in row.leaks
    }


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(rank=64, passes=2), SearchConfig(block_bytes=40_000)],
)
def test_recall_of_injected_items_without_false_positives(spark, search):
    quoted_rows = [
        (
            n,
            make_contaminated_text(
                n, [word.upper() + "," for word in item] if n % 3 else item
            ),
        )
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    paraphrased_rows = [
        (200 + n, make_contaminated_text(200 + n, perturb_item(item, 700 + n)))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    reversed_rows = [
        (400 + n, make_contaminated_text(400 + n, item[::-1]))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    short_overlap_rows = [
        (600 + n, make_contaminated_text(600 + n, item[3:8]))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    benchmark_df = benchmark(
        spark, [(n, " ".join(item)) for n, item in enumerate(BENCHMARK_ITEMS)]
    )
    detected = collect_leak_pairs(
        find_leaks(
            documents(
                spark,
                quoted_rows + paraphrased_rows + reversed_rows + short_overlap_rows,
            ),
            benchmark_df,
            search,
        )
    )
    exact, paraphrases = (
        {(id_offset + n, n) for n in range(len(BENCHMARK_ITEMS))}
        for id_offset in (0, 200)
    )
    assert exact <= detected <= exact | paraphrases
    assert len(detected & paraphrases) >= 0.97 * len(paraphrases)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question, answer = words(1, 30), ["forty", "two"]
    paraphrase = [
        word if position % 2 else "so" for position, word in enumerate(question)
    ]
    docs_df = documents(
        spark,
        [
            (1, make_contaminated_text(5, paraphrase + answer)),
            (2, make_contaminated_text(6, paraphrase)),
            (3, make_contaminated_text(7, answer)),
        ],
    )
    benchmark_df = spark.createDataFrame(
        [(8, " ".join(question), "Forty-two")],
        "item_id INT, text STRING, answer STRING",
    )
    leaks_df = (
        find_leaks(docs_df, benchmark_df)
        .where("contaminated")
        .selectExpr("doc_id", "inline(leaks)")
    )
    assert_same_rows(leaks_df, [(1, 8, 0.5, True)])


def test_long_partial_quotation_is_flagged(spark):
    docs_df = documents(
        spark,
        [
            (1, make_contaminated_text(5, BENCHMARK_ITEMS[3][40:70])),
            (2, make_contaminated_text(6, BENCHMARK_ITEMS[3][40:52])),
        ],
    )
    leaks_df = find_leaks(
        docs_df, benchmark(spark, [(3, " ".join(BENCHMARK_ITEMS[3]))])
    )
    assert collect_leak_pairs(leaks_df) == {(1, 3)}


def test_detects_minimum_length_quotations_at_every_offset(spark, small_dir):
    benchmark_df = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    quotations = [
        (item_id, item[start : start + 13])
        for item_id, item in (
            (row.item_id, row.text.split()) for row in benchmark_df.collect()
        )
        for start in range(len(item) - 12)
    ]
    docs_df = documents(
        spark,
        [
            (n, make_contaminated_text(n, quotation))
            for n, (_, quotation) in enumerate(quotations)
        ],
    )
    expected = {(n, item_id) for n, (item_id, _) in enumerate(quotations)}
    assert expected <= collect_leak_pairs(find_leaks(docs_df, benchmark_df))


def test_detects_quotations_of_common_terms(spark):
    common_terms = words(3, 13)
    items = {
        1: [*words(4, 20), *common_terms, *words(5, 20)],
        2: [*common_terms, *words(6, 30)],
        3: common_terms[4:9],
    }
    reversed_rows = [(n, " ".join(common_terms[::-1] * 20)) for n in range(100, 200)]
    quoted_rows = [
        (n, make_contaminated_text(1_000 + n, common_terms)) for n in range(16)
    ]
    split_quote_rows = [
        (20, " ".join(common_terms[:7])),
        (21, " ".join(common_terms[7:])),
    ]
    docs_df = documents(
        spark,
        [
            *reversed_rows,
            *quoted_rows,
            *split_quote_rows,
            (22, make_contaminated_text(22, common_terms[:12])),
        ],
    )
    detected = collect_leak_pairs(
        find_leaks(
            docs_df,
            benchmark(spark, [(n, " ".join(item)) for n, item in items.items()]),
        )
    )
    assert detected == {(n, item_id) for n in range(16) for item_id in items} | {
        (22, 3)
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = " ".join(BENCHMARK_ITEMS[0])
    benchmark_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, generate_prose(77, 20)),
            (2, None),
            (3, ""),
            (4, "one"),
            (5, "?!"),
        ],
    )
    contaminated_rows = [
        (1, EDGE_CASE_ROWS[-1][1] + " " + item),
        (2, item),
        (2, item),
        (None, generate_prose(77, 20)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    leaks_df = (
        find_leaks(docs_df, benchmark_df)
        .where("contaminated")
        .select("doc_id", "leaks.item_id")
    )
    assert_same_rows(leaks_df, [(1, [1]), (2, [1]), (2, [1]), (None, [None])])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).collect(),
    )


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, generate_prose(1))]])
def test_empty_tables(spark, items):
    assert find_leaks(documents(spark, []), benchmark(spark, items)).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_prose(2))]), benchmark(spark, items)
        ).count()
        == 1
    )


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=30)
)
@settings(database=None, deadline=None)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        dp[i + 1, j + 1] = (
            dp[i, j] + 1 if left[i] == right[j] else max(dp[i, j + 1], dp[i + 1, j])
        )
    assert lcs_length(left, right) == dp[-1, -1]


def test_distributed_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 4)) * [9, 7, 5, 3] @ rng.normal(
        size=(4, 500)
    ) + rng.normal(size=(600, 500))
    matrix_df = spark.createDataFrame(
        [(row,) for row in matrix.tolist()], "row ARRAY<DOUBLE>"
    )

    def multiply_by_gram_matrix(factor):
        def accumulate(batch, total):
            block = np.array(batch["row"].to_pylist())
            total += block.T @ (block @ factor)

        return aggregate_array(matrix_df, accumulate, factor.shape)

    vectors = right_singular_vectors(
        multiply_by_gram_matrix, rng.normal(size=(500, 12)), rank=4, passes=2
    )
    assert np.abs(np.linalg.svd(matrix)[2][:4] @ vectors) == pytest.approx(
        np.eye(4), abs=0.01
    )


def test_passage_matrix_has_unit_norm_rows_and_consistent_transpose(spark):
    texts = [" ".join(f"w{n}" for n in range(70)), "w3 w80", "w1 " * 5]
    terms = lowercase_terms(pa.array(texts))
    idf = inverse_frequencies(documents(spark, list(enumerate(texts))).select("text"))
    passages = Passages(terms, TermWeighting(idf, pd.Index(np.unique(terms.hashes))))
    matrix = passages.times(np.eye(71, dtype=np.float32))
    assert list(zip(passages.text, passages.start)) == [
        (0, 0),
        (0, 16),
        (0, 32),
        (0, 48),
        (1, 0),
        (2, 0),
    ]
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1)
    assert passages.transposed_times(np.eye(6, dtype=np.float32)) == pytest.approx(
        matrix.T
    )
