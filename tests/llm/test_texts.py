"""Test that batched word splitting, line splitting and hashing match the per-text results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casetide.llm.arrays import counts_to_bounds, chunks, sum_selected_rows
from casetide.llm.hashing import run_hashes
from casetide.llm.texts import Spans, TextBuffer, terms
from tests.llm.made_up import split

TEXTS = st.lists(
    st.none() | st.text("ab \n\r\t\x00é\u00a0\U0001f600", max_size=40),
    min_size=1,
    max_size=6,
)


def pieces(spans: Spans) -> list[list[str]]:
    decoded = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [decoded[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_batched_words_and_lines_match_per_text_split(texts):
    buffer = TextBuffer(pa.array(["sliced off", *texts], pa.string())[1:])
    assert pieces(buffer.words) == [split(text) for text in texts]
    assert pieces(buffer.lines) == [
        [line for line in (text or "").split("\n") if split(line)] for text in texts
    ]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_hashes_are_equal_for_equal_lines_only(texts):
    lines = TextBuffer(pa.array(texts * 2, pa.string())).lines
    line_texts = sum(pieces(lines), [])
    assert (
        len(set(line_texts))
        == len(set(lines.hashes))
        == len(set(zip(line_texts, lines.hashes)))
    )


def test_run_hashes_depend_on_content_and_order_but_not_offset():
    words = TextBuffer(pa.array(["a b c x a b c b a c"])).words
    original, duplicate, permuted, prefix = run_hashes(
        words.hashes, np.array([0, 4, 7, 0]), np.array([3, 7, 10, 2])
    )
    assert original == duplicate and len({original, permuted, prefix}) == 3


def test_terms_split_on_unicode_punctuation():
    assert pieces(
        terms(TextBuffer(pa.array(["“Naïve”—l’été, 3.5\u00a0km。東京", None])))
    ) == [
        ["Naïve", "l", "été", "3", "5", "km", "東京"],
        [],
    ]


def test_chunks_do_not_split_rows():
    texts = ["x" * 700, None, "y" * 5_000, "", "z" * 300]
    batches = list(chunks([pa.record_batch({"text": texts})], 1_000))
    assert (
        len(batches) > 1
        and sum((batch["text"].to_pylist() for batch in batches), []) == texts
    )


def test_sum_selected_rows_computes_sparse_dense_product():
    matrix = np.arange(8.0).reshape(4, 2)
    totals = sum_selected_rows(
        matrix, np.array([3, 0, 0, 1]), counts_to_bounds(np.array([1, 0, 3]))
    )
    assert totals.tolist() == [[6, 7], [0, 0], [2, 5]]
