"""Test line and passage deduplication against a brute-force sliding-window implementation."""

import random
import re
from collections import Counter

import pytest

from casetide.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from casetide.llm.suffix_dedup import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    split,
    with_conflicting_columns,
    words,
)

WORD = re.compile(r"[^\x20\x09-\x0d]+")
LINE = re.compile(r"[^\n]+")


def brute_force_dedup(rows, unit_pattern, *window_fns):
    """Return (doc_id, deduplicated text, removed unit count, removed spans) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        matches = [
            match for match in unit_pattern.finditer(text or "") if split(match[0])
        ]
        units, duplicate_indices = [match[0] for match in matches], set()
        for start in range(len(matches)):
            for window in {window_at(units, start) for window_at in window_fns} - {
                None
            }:
                duplicate_indices.update(
                    range(start, start + len(window)) if window in seen else ()
                )
                seen.add(window)
        run_starts = [
            index
            for index in sorted(duplicate_indices)
            if index - 1 not in duplicate_indices
        ]
        runs = list(
            zip(
                run_starts,
                (
                    index
                    for index in sorted(duplicate_indices)
                    if index + 1 not in duplicate_indices
                ),
            )
        )
        deduped = text
        for first, last in reversed(runs):
            if last + 1 < len(matches):
                deduped = (
                    deduped[: matches[first].start()]
                    + deduped[matches[last + 1].start() :]
                )
            else:
                deduped = (
                    deduped[: matches[first - 1].end()] + deduped[matches[last].end() :]
                    if first
                    else ""
                )
        results[doc_id, text] = (
            deduped,
            len(duplicate_indices),
            [(matches[first].start(), matches[last].end()) for first, last in runs],
        )
    return [(row[0], *results[row]) for row in rows]


def make_word_window_fn(window_size):
    return lambda units, start: (
        tuple(units[start : start + window_size])
        if start + window_size <= len(units)
        else None
    )


def make_line_window_fn(min_lines, min_words):
    def window_at(lines, start):
        windows = (
            tuple(lines[start:end])
            for end in range(start + 1, min(start + min_lines, len(lines)) + 1)
        )
        return next(
            (
                window
                for window in windows
                if len(window) == min_lines or len(split(" ".join(window))) >= min_words
            ),
            None,
        )

    return window_at


def make_boilerplate_window_fn(rows, window_size):
    """Return a function that selects line windows with at least three words, or lines found in at least ten documents."""
    doc_frequency = Counter(
        (line,) for _, text in set(rows) for line in set(LINE.findall(text or ""))
    )

    def window_at(lines, start):
        window = tuple(lines[start : start + window_size])
        return (
            window
            if len(split(" ".join(window))) >= 3 or doc_frequency[window] >= 10
            else None
        )

    return window_at


def generate_overlapping_texts(units, separators, max_slice_length):
    """Generate (doc_id, text) rows from overlapping slices of ``units``, with a few random substitutions."""
    rng = random.Random(0)
    rows = []
    for doc_id in rng.sample(range(1_000), 150):
        starts = [rng.randrange(len(units)) for _ in range(rng.randrange(4))]
        sampled = [
            unit
            for start in starts
            for unit in units[start : start + rng.randrange(max_slice_length)]
        ]
        mutated = [
            rng.choice(units[:3]) if rng.random() < 0.6 / max_slice_length else unit
            for unit in sampled
        ]
        rows.append(
            (
                doc_id,
                "".join(unit + rng.choice(separators) for unit in mutated)[
                    : rng.choice([None, -1])
                ],
            )
        )
    return rows


def collect_dedup_results(result_df):
    return [
        (row.doc_id, row.text, row[-2], [tuple(span) for span in row.removed_spans])
        for row in result_df.collect()
    ]


@pytest.mark.parametrize(
    ("min_words", "head_words", "batch"), [(50, 16, 10_000), (9, 2, 7), (4, 4, 100)]
)
def test_passage_dedup_matches_brute_force(
    spark, settings, min_words, head_words, batch
):
    rows = generate_overlapping_texts(
        words(1, 60 * min_words), [" ", " ", "\n", "\t "], 3 * min_words
    ) + [(2_000, "so on " * 90 + "end")]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch}):
        actual = collect_dedup_results(
            remove_repeated_passages(documents(spark, rows), min_words, head_words)
        )
    assert_same_rows(
        actual, brute_force_dedup(rows, WORD, make_word_window_fn(min_words))
    )
    assert sum(removed_count > 0 for _, _, removed_count, _ in actual) > 30


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 12), (1, 50)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_words):
    lines = [
        " ".join(words(n % 120, [1, 2, 5, 9, 30, 55][n % 6]))
        for n in random.Random(1).sample(range(300), 300)
    ]
    rows = generate_overlapping_texts(lines, ["\n", "\n", "\n\n", "\n \n"], 9)
    actual = collect_dedup_results(
        remove_repeated_lines(documents(spark, rows), min_lines, min_words)
    )
    boilerplate_window_fns = [
        make_boilerplate_window_fn(rows, window_size) for window_size in range(1, 25)
    ]
    assert_same_rows(
        actual,
        brute_force_dedup(
            rows,
            LINE,
            make_line_window_fn(min_lines, min_words),
            *boilerplate_window_fns,
        ),
    )

    actual = collect_dedup_results(
        remove_repeated_lines(documents(spark, rows), min_lines, min_words, chance=None)
    )
    assert_same_rows(
        actual, brute_force_dedup(rows, LINE, make_line_window_fn(min_lines, min_words))
    )
    assert sum(removed_count > 0 for _, _, removed_count, _ in actual) > 30


def test_removes_short_boilerplate_and_keeps_coincidental_duplicates(spark):
    # The notices and menu entries are synthetic test data.
    boilerplate = {"All rights reserved.": 2, "Home\nContact us": 2, "Read more": 10}
    rows, expected = [], []
    for shared_text, num_copies in (boilerplate | {"Thank you.": 9}).items():
        for copy_index in range(num_copies):
            n = len(rows)
            rows.append(
                (
                    n,
                    f"{generate_prose(n, 7)}\n{shared_text}\n{generate_prose(n + 500, 7)}",
                )
            )
            expected.append(
                (n, f"{generate_prose(n, 7)}\n{generate_prose(n + 500, 7)}")
                if copy_index and shared_text in boilerplate
                else rows[n]
            )
    # Duplicate input rows count as a single document.
    assert_same_rows(drop_repeated_lines(documents(spark, rows * 2)), expected * 2)


@pytest.mark.parametrize(
    ("remove", "unit", "window_at"),
    [
        (remove_repeated_passages, WORD, make_word_window_fn(50)),
        (remove_repeated_lines, LINE, make_line_window_fn(3, 50)),
    ],
)
def test_dedup_handles_edge_cases_and_high_frequency_passage(
    spark, settings, remove, unit, window_at
):
    skewed_rows = [
        (
            n,
            f"{generate_prose(n, 7)}\n{generate_prose(-1, 60)}\n{generate_prose(n + 500, 7)}",
        )
        for n in range(2, 300)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *skewed_rows,
        *skewed_rows[5:6] * 3,
        (9020, EDGE_CASE_ROWS[-1][1][50_000:] + " tail"),
        (5, EDGE_CASE_ROWS[5][1]),
    ]
    rows.remove(skewed_rows[3])
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = remove(with_conflicting_columns(documents(spark, rows)))
        assert result_df.columns[:-2] == ["doc_id", "text", *CONFLICTING_COLUMNS]
        assert_same_rows(
            collect_dedup_results(result_df), brute_force_dedup(rows, unit, window_at)
        )
    assert remove(documents(spark, [])).collect() == []


def test_keeps_passage_one_word_below_threshold(spark):
    shared_words = words(1, 50)
    rows = [
        (1, " ".join(shared_words)),
        (2, " ".join(["new", *shared_words[1:]])),
        (3, " ".join(["é", *shared_words, "b"])),
    ]
    actual = collect_dedup_results(remove_repeated_passages(documents(spark, rows)))
    assert_same_rows(
        actual,
        [
            (*rows[0], 0, []),
            (*rows[1], 0, []),
            (3, "é b", 50, [(2, len(rows[2][1]) - 2)]),
        ],
    )


def test_drops_only_documents_emptied_by_line_dedup(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "a\nb\nc\nd"),
        (4, "a\nb"),
        (5, ""),
        (6, None),
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows)), [rows[0], (3, "d"), *rows[3:]]
    )
